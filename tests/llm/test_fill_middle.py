"""Cuts against a plain regular expression, and texts against their round trip."""

import hashlib
import re

import numpy as np
import pytest

from loanbook.llm.fill_middle import WaveletMatrix, fill_in_middle, restore_texts


def expected(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_plain_rule_and_texts_are_restored(spark, corpus, nothing):
    odd = ["<P", "a<S>b", "<<M>>", "<", "P>x<S", "naïve\U0001f600 cafés", "x" * 3000, "́́", "A1b2C3", "\x00 z", "<M>"]
    more = spark.createDataFrame([(1000 + 50 * k + i, t) for k in range(12) for i, t in enumerate(odd)], "doc_id bigint, text string")
    docs = corpus.select("doc_id", "text", "lang").unionByName(more, allowMissingColumns=True)
    rows = restore_texts(fill_in_middle(docs)).collect()
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], bytes(r["output"]).decode()) for r in rows]
    assert sorted(got, key=str) == sorted((expected(*t) for t in texts), key=str)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert sorted((r["doc_id"], r["restored"]) for r in rows if r["doc_id"] is not None) == sorted(t for t in texts if t[0] is not None)
    assert fill_in_middle(nothing).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 64, 1000])
def test_ranks_equal_counts(size):
    symbols = np.random.default_rng(size).integers(0, 8, size).astype(np.uint8)
    matrix, places = WaveletMatrix(symbols, digits=3), np.arange(size + 1)
    for symbol in range(8):
        assert matrix.rank(symbol, places).tolist() == [int((symbols[:p] == symbol).sum()) for p in places]
