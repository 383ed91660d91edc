"""Encoding: against the tokenizers library, and round trips through files."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanbook.llm import bpe, huffman, token_files


def test_bpe_equals_library(corpus, nothing, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = sorted((r["text"] or "") for r in corpus.collect())
    rows = sorted(bpe.encode_and_decode(corpus, path).collect(), key=lambda r: r["decoded"])
    assert [r["decoded"] for r in rows] == texts
    assert [r["ids"] for r in rows] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert bpe.encode_and_decode(nothing, path).isEmpty()


def test_bpe_of_one_long_pretoken(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    model, text = bpe.Vocabulary(open(path, encoding="utf-8").read()), "abracadabra" * 900
    assert np.frombuffer(model.encode([text])[0], np.int32).tolist() == Tokenizer.from_file(path).encode(text).ids


def test_token_files_round_trip(spark, corpus, nothing, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    token_files.write_tokens(corpus, f"{tmp_path}/a", path, end_id=2)
    rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/a").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10, 11, 12]
    texts, at = {r["doc_id"]: r["text"] or "" for r in corpus.where("doc_id is not null").collect()}, 0
    for row in rows:
        ids = np.frombuffer(bytes(row["ids"]), "<u4").tolist()
        assert row["start"] == at
        at += len(ids)
        if row["doc_id"]:
            assert ids == [*library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
    token_files.write_tokens(nothing, f"{tmp_path}/b", path, end_id=2)
    assert token_files.read_tokens(spark, f"{tmp_path}/b").isEmpty()


@pytest.mark.parametrize("symbols", [1, 2, 300, 40_000])
def test_codes_are_complete_bounded_and_decodable(symbols):
    rng = np.random.default_rng(symbols)
    ids = np.concatenate([np.arange(symbols), np.minimum(rng.zipf(1.3, 5000) - 1, symbols - 1)]).astype(np.uint32)
    lengths = huffman.code_lengths(np.bincount(ids))
    assert lengths.max() <= huffman.MAX_BITS and (symbols == 1 or (0.5 ** lengths[lengths > 0].astype(float)).sum() == 1)
    book = huffman.CodeBook(lengths)
    payload, checkpoints = book.encode(ids)
    assert (book.decode(payload, checkpoints, len(ids)) == ids).all()


def test_words_that_share_pieces_equal_library(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library, model = Tokenizer.from_file(path), token_files.ChunkTokenizer(open(path, encoding="utf-8").read())
    stems = ["Word", "don't", "it'S", "caf\u00e9", "cafe\u0301", "\ufb1d", "\u0130x", "a\u00a0b", "\u00a0", "42nd", "x" * 70, "--", "'t", "\u212a9", ""]
    texts = [" ".join(s + m for s in stems) for m in ["", ".", "'", "'s", "?!...", "\u0301", "''t", "</w>", "\u0338", ">\u0338"]]
    for _ in range(2):
        got = model.encode([t.encode() for t in texts], "<u4")
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [library.encode(t, add_special_tokens=False).ids for t in texts]
