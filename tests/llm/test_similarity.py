"""Copies, repeats and leaks against brute force on small made-up rows."""

import itertools

import numpy as np
import pytest

from loanbook.llm import decontaminate, jaccard, nearest, repeats, shards
from loanbook.llm.components import connected_components
from loanbook.llm.windows import Windows


def test_near_copies_equal_brute_force(corpus, nothing):
    rows = corpus.collect()
    sets = []
    for row in rows:
        words = (row["text"] or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                component = [component[j] if c == component[i] else c for c in component]
    expected = []
    for i, row in enumerate(rows):
        ids = [r["doc_id"] for r, c in zip(rows, component) if c == component[i] and r["doc_id"] is not None]
        expected.append((row["doc_id"], len(sets[i]), min(ids, default=None)))
    got = [tuple(r) for r in jaccard.similar_documents(corpus, width=4, percent=85).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert jaccard.similar_documents(nothing).isEmpty()


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("length", [50, 100])
def test_repeats_equal_brute_force(corpus, nothing, length):
    rows = sorted(((r["doc_id"] if r["doc_id"] is not None else 10 ** 9, (r["text"] or "").encode()) for r in corpus.collect()))
    expected = []
    for doc, text in rows:
        earlier = {t[i:i + length] for d, t in rows if d < doc for i in range(len(t) - length + 1)}
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in earlier:
                covered[i:i + length] = True
        expected.append((doc, bytes(np.frombuffer(text, np.uint8)[~covered])))
    got = repeats.cut_repeats(corpus, length, carry=["lang"]).collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else 10 ** 9, bytes(r["kept"])) for r in got) == sorted(expected)
    assert repeats.cut_repeats(nothing, length).isEmpty()


def test_windows_are_sorted_and_grouped():
    rng = np.random.default_rng(3)
    data = bytes(rng.integers(97, 99, 300, dtype=np.uint8)) * 3 + b"a" * 200
    starts = rng.permutation(len(data) - 50)
    order, groups = Windows(data, starts, 50).sort()
    found = [data[starts[i]:starts[i] + 50] for i in order]
    assert sorted(order) == list(range(len(starts))) and len(set(found)) == len(groups)
    assert all(len(set(part)) == 1 for part in np.split(np.array(found, object), groups[1:]))


def test_leaks_are_found_and_clean_texts_left_alone(spark, corpus, nothing):
    item = "the quick brown fox jumps over a lazy dog while seven wizards brew strong coffee near an old mill"
    docs = spark.createDataFrame([(1, "Intro text. " + item.upper() + "! More."), (2, "nothing of the kind"), (3, None),
                                  (4, item.replace("mill", "barn") + " tail"), (5, "the quick brown fox jumps")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, None), (None, "x"), (9, "two words")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(got) == {(1, 7), (4, 7)} and got[1, 7] == 1.0 and 0.8 <= got[4, 7] < 1
    assert decontaminate.find_leaks(nothing, items).isEmpty() and decontaminate.find_leaks(docs, items.limit(0)).isEmpty()


def test_leaks_in_documents_shorter_than_the_item(spark):
    words = [f"term{k}" for k in range(20)]
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[2:])), (3, " ".join(words[:12])), (4, "term1")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string")
    got = {tuple(r) for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {(1, 7, 15 / 16, 0, 19), (2, 7, 14 / 16, 0, 18)}


def test_every_text_of_the_benchmark_is_searched(spark):
    """Items that share an id, and items without one."""
    texts = [" ".join(f"{name}{k}" for k in range(20)) for name in ("first", "second", "third")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, None)], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()} == {(0, 7), (1, 7), (2, None)}


def test_shards_hold_copies_together_at_the_least_capacity(corpus, nothing):
    rows, text = shards.assign_shards(corpus, 3).collect(), {}
    for row in rows:
        assert text.setdefault((row["text_crc32"], row["size"]), row["shard"]) == row["shard"]
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert len(rows) == corpus.count() and shards.assign_shards(nothing).isEmpty()
    assert shards.smallest_capacity(np.array([7, 2, 5, 10, 8]), 2) == 18


def test_nearest_vectors_equal_exact_search(spark):
    rng = np.random.default_rng(5)
    made = rng.normal(size=(900, 8))
    made[100:400] = made[100]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [
        (2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (None, made[0].tolist()), (5, made[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest.search_neighbours(vectors, "vec_id % 20 = 0", k=10).toPandas()
    hits = 0
    for query in range(0, 900, 20):
        scores = (made * made[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:10]
        own = got[got.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and (own.score.values == scores[own.vec_id]).all()
        hits += len(set(own.vec_id) & set(best))
    assert hits >= 0.9 * 450
    assert nearest.search_neighbours(vectors.limit(0), "vec_id % 20 = 0").isEmpty()


def test_queries_in_tiny_clusters_get_all_neighbours(spark):
    """Most queries lie in crowded clusters, for which one leaf is enough; two
    lie in clusters of three vectors."""
    rng = np.random.default_rng(8)
    centers = 50 * np.eye(10)
    made = np.concatenate([centers[i % 8] + rng.normal(size=10) for i in range(4000)]
                          + [centers[8 + i // 3] + 0.01 * rng.normal(size=10) for i in range(6)]).reshape(-1, 10)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id bigint, embedding array<double>")
    got = nearest.search_neighbours(vectors, "vec_id % 20 = 0 or vec_id = 4003", k=20, recall=0.5).groupBy("query_id").count().collect()
    assert len(got) == 202 and {r["count"] for r in got} == {20}


def test_shard_cuts_equal_brute_force(spark):
    rng = np.random.default_rng(3)

    def least(sizes, n):
        """Over all ways to cut, the smallest largest shard."""
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), n - 1)
        return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)

    for _ in range(200):
        sizes, n = rng.integers(1, rng.choice([4, 1000]), rng.integers(1, 10)), int(rng.integers(1, 5))
        assert shards.smallest_capacity(sizes, n) == least(sizes.tolist(), n)
    # Places that share their leading bits need finer ranges to be told apart.
    for step in (1, 1 << 53):
        places, sizes = np.sort(rng.integers(-1000, 1000, 12)) * step, rng.integers(1, 50, 12)
        frame = spark.createDataFrame([(int(p), int(s)) for p, s in zip(places, sizes)], "place bigint, size bigint")
        groups = {}
        for p, s in zip(places.tolist(), sizes.tolist()):
            groups[p] = groups.get(p, 0) + s
        cuts = [c for c in shards.cut_points(frame, 3) if c is not None]
        filled = np.bincount(np.searchsorted(cuts, list(groups), side="right"), list(groups.values()))
        assert filled.max() == least(list(groups.values()), 3)
