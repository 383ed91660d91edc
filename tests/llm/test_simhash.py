"""Fingerprints and links against a plain comparison of all pairs. Texts are made up."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loanbook.llm import simhash
from loanbook.llm.skew import join_by_key


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components_of(values):
    """The smallest place that close values lead to, for each place."""
    component = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= 4 and component[i] != component[j]:
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    return component


def test_near_copies_equal_brute_force(spark, corpus, nothing):
    rng, long = random.Random(2), [f"word{k}" for k in range(400)]
    made = []
    for k in range(60):
        changed = long.copy()
        for _ in range(k % 7):
            changed[rng.randrange(400)] = f"new{k}"
        made.append((1000 + k, " ".join(changed)))
    docs = corpus.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(made, "doc_id bigint, text string"), allowMissingColumns=True)
    rows = docs.collect()
    values = [plain_fingerprint(r["text"]) for r in rows]
    component = components_of(values)
    expected = [(r["doc_id"], f"{v:016x}", min((o["doc_id"] for o, d in zip(rows, component) if d == c and o["doc_id"] is not None), default=None))
                for r, v, c in zip(rows, values, component)]
    got = [(r["doc_id"], f"{r['fingerprint'] % 2**64:016x}", r["component_id"]) for r in simhash.near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len({c for _, _, c in got}) < len(rows) - 20
    assert simhash.near_copies(nothing).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_every_guaranteed_match_is_in_a_list(size):
    sets = simhash.position_sets(size)
    assert all(any(set(s) <= set(shared) for s in sets) for shared in combinations(range(8), 4))


@pytest.mark.parametrize("limits", [(64, 8192), (0, 8192), (64, 7)])
def test_links_join_all_close_fingerprints(spark, monkeypatch, limits):
    """Many positions in a list's name, and lists in many blocks, give the same components."""
    monkeypatch.setattr(simhash, "LIST_ENTRIES", limits[0])
    monkeypatch.setattr(simhash, "BLOCK", limits[1])
    monkeypatch.setattr(simhash, "GATHERED", 50)
    rng = random.Random(6)
    values = list({base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
                   for base in [rng.getrandbits(64) for _ in range(12)] for _ in range(20)} | {0, 2**64 - 1, 2**63})
    rows = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint bigint")
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.close_links(rows, len(values)).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    component = dict(zip(values, range(len(values))))
    for a, b in links:
        low, high = sorted((component[a], component[b]))
        component = {v: low if c == high else c for v, c in component.items()}
    assert [component[v] for v in values] == components_of(values)


def test_frequent_keys_are_joined_like_others(spark):
    rows = spark.createDataFrame([(0, i) for i in range(3000)] + [(k, k) for k in range(1, 50)], "key bigint, row bigint")
    table = rows.groupBy("key").count().selectExpr("key", "count as times", "key * 2 as twice")
    got = join_by_key(rows, table, "key", "times", rows.count())
    assert got.columns == ["key", "row", "twice"] and got.count() == 3049 and got.where("twice != key * 2").isEmpty()
