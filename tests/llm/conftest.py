import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, set_id string, part string"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: copies, near copies, NULLs, blanks, repeated rows, a
    long text, special strings, and columns whose names operators use inside."""
    words = [f"w{i % 97}x{i % 89}" for i in range(4000)]
    base = " ".join(words[:120])
    texts = {1: base, 2: base, 3: base.replace("w5x5", "changed"), 4: None, 5: "", 6: " \t\n ", 7: "one two",
             8: "ONE two", 9: " ".join(words), 10: "Ñandú café ’tis <|endoftext|> 　 x y  z\r\n\n end 123",
             11: "prefix words here " + " ".join(words[200:260]), 12: "other start " + " ".join(words[200:260]) + " tail"}
    rows = [(i, t, "en", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[6], (None, base, None, None, None), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
