"""Classifiers by held-out accuracy, the language model against exact counts.
All texts and insults here are made up for the tests."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm import jobs, ngram_lm, quality, toxicity
from loanbook.llm.labels import fold_of


def test_language_model(corpus, nothing):
    rows = corpus.collect()
    tokens = [[*(r["text"] or "").encode().lower().split(), None] for r in rows]
    counts = Counter(t for r, ts in zip(rows, tokens) if (r["doc_id"] or 0) % 3 for t in ts)
    total, size = sum(counts.values()), len(counts)
    expected = sorted((r["doc_id"] or 0, len(ts), sum(counts[t] > 0 for t in ts),
                       round(sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in ts), 6)) for r, ts in zip(rows, tokens))
    scored = ngram_lm.score_texts(corpus, "coalesce(doc_id, 0) % 3 != 0").collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in scored) == expected
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in scored)
    assert ngram_lm.score_texts(nothing, "true").isEmpty()


def test_pair_filter_has_room_for_all_pairs(spark, monkeypatch):
    """Many distinct words: the filter grows with them, and slices of it give
    the same scores as one piece."""
    monkeypatch.setattr(ngram_lm, "LEAST_BITS", 1 << 10)
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(500))) for i in range(40)], "doc_id bigint, text string")
    unseen = ngram_lm.mix(np.arange(1, 20_001, dtype=np.uint64))
    scores, shares = [], []
    for most in (1 << 31, 1 << 17):
        monkeypatch.setattr(ngram_lm, "SLICE_BITS", most)
        made, build = [], ngram_lm._count_filter
        with monkeypatch.context() as patch:
            patch.setattr(ngram_lm, "_count_filter", lambda *a: made.append(build(*a)) or made[-1])
            scores.append({r["doc_id"]: r["score"] for r in ngram_lm.score_texts(docs, "doc_id < 30").collect()})
        assert (len(made[0].slices) > 1) == (most < 1 << 31)
        shares.append((made[0].counts(unseen) > 0).mean())
    assert scores[0] == scores[1] and max(shares) < 0.03


def test_disguised_words_are_restored():
    insults = ["dunce", "oafish", "nitwit"]
    restorer = toxicity.Restorer(toxicity.with_words({"the": 1.0}, dict.fromkeys(insults, 1.0)))
    assert [toxicity.plain_word(w, restorer) for w in ("n1twit", "d.u.n.c.e", "oaaaafish", "plain,")] == ["nitwit", "dunce", "oafish", "plain"]
    assert toxicity.joined_letters("you d u n c e there", restorer) == ["dunce"]


def test_spaced_and_long_disguises_are_restored():
    plain = toxicity.with_words({}, {"a": 4.0, "what": 1.0, "and": 1.0, "all": 1.0})
    restorer = toxicity.Restorer(toxicity.with_words(plain, dict.fromkeys(["dunce", "oaf", "nitwit"], 1.0)))
    assert "dunce" in toxicity.joined_letters("what a d u n c e", restorer)
    assert "oaf" in toxicity.joined_letters("such an o a f he is", restorer)
    assert "nitwit" in toxicity.joined_letters("a n 1 t w i t", restorer)
    assert toxicity.plain_word("du" + "u" * 60 + "nce", restorer) == "dunce"
    assert toxicity.plain_word("d" + "." * 60 + "unce", restorer) == "dunce"
    assert toxicity.plain_word("1000000", restorer) == "1000000"


def test_toxicity_of_unseen_texts(spark, nothing):
    rng = np.random.default_rng(1)
    def text(toxic):
        words = [f"word{k}" for k in rng.integers(0, 300, 40)]
        return " ".join(words + (["dunce", "nitwit"] if toxic else []))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None, None)], "doc_id bigint, text string, label int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[300:])
    assert scores[None] == min(scores.values())
    assert toxicity.score_toxicity(nothing, model).isEmpty()


def test_toxicity_learns_from_all_labelled_texts(spark, tmp_path, monkeypatch):
    """More labelled texts than any sample had: words of a few of them count, and
    neither many labels nor many words change the model."""
    rows = [(i, f"plain words {i % 50}" + (" dunce" if i % 3000 == 7 else ""), int(i % 3000 == 7)) for i in range(60_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(4)
    for name in ("documents", "labels"):
        docs.write.parquet(str(tmp_path / f"{name}.parquet"))
    taught = []
    with monkeypatch.context() as patch:
        fit = toxicity._fit_texts
        patch.setattr(toxicity, "_fit_texts", lambda *a: taught.append(fit(*a)) or taught[-1])
        jobs.toxicity_model(spark, str(tmp_path), docs)
    assert taught[0].count() == sum(fold_of(i, 3) != 1 for i, _, _ in rows)
    some = docs.where("doc_id % 10 = 7")
    labelled = some.select("doc_id", F.col("toxic").alias("label"))
    whole = toxicity.fit_toxicity(some, labelled)
    monkeypatch.setattr(toxicity, "MOST_SENT_LABELS", 10)
    monkeypatch.setattr(toxicity, "MOST_COUNTS", 5)
    parted = toxicity.fit_toxicity(some, labelled)
    assert parted.lexicon == whole.lexicon and np.allclose(parted.weights, whole.weights)


def test_every_toxic_text_teaches_the_lexicon(spark):
    """Six texts have the insult, which is enough together but not in either half alone."""
    rows = [(i, f"plain words {i % 50}" + (" dunce" if i % 50 == 7 else ""), int(i % 50 == 7)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    halves = docs.where("label = 1").groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(2))).count().collect()
    assert max(r["count"] for r in halves) <= toxicity.LEAST_TOXIC
    assert "dunce" in toxicity.fit_toxicity(docs, docs.select("doc_id", "label")).lexicon


def test_quality_of_unseen_texts(spark, corpus, nothing):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"word{k}" for k in rng.integers(0, 300, 60)) if i % 2 else f"SPAM{i}!! " * 50, i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, docs.where("doc_id < 200").select("doc_id", "label")).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[200:])
    unlabelled = docs.select("doc_id", "label").limit(0)
    assert {r["score"] for r in quality.score_quality(corpus, unlabelled).collect()} == {0.5}
    assert quality.score_quality(nothing, unlabelled).isEmpty()


def test_folds():
    assert fold_of(None, 3) == 0 and {fold_of(i, 3) for i in range(50)} == {0, 1, 2}
