"""The bigram model gives probabilities, and better ones than single words do. Texts are made up."""

from collections import Counter

import numpy as np

from loanbook.llm import ngram_lm


def rounded(counts):
    """As the filter keeps them: down to a power of two."""
    counts = np.asarray(counts, float)
    return np.where(counts > 0, 2.0 ** np.floor(np.log2(np.maximum(counts, 1))), 0)


def test_chances_after_any_word_sum_to_one_at_most():
    words = np.minimum(np.random.default_rng(3).zipf(1.3, 20_000), 400)
    single, pairs = Counter(words.tolist()), Counter(zip(words[:-1].tolist(), words[1:].tolist()))
    vocabulary = sorted(single)
    denominator = len(words) + len(vocabulary) + 1
    own = rounded([single[w] for w in vocabulary])
    for word in vocabulary:
        after = rounded([pairs[word, w] for w in vocabulary])
        chances = ngram_lm.chances(after, rounded([single[word]] * len(own)), own, denominator)
        assert (chances > 0).all() and chances.sum() <= 1


def test_unseen_texts_of_known_phrases_score_better_than_by_single_words(spark):
    rng = np.random.default_rng(4)
    phrases = [" ".join(f"word{k}" for k in rng.integers(0, 400, 9)) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(phrases[k] for k in rng.integers(0, 60, 12))) for i in range(300)], "doc_id bigint, text string")
    rows = ngram_lm.score_texts(docs, "doc_id < 250").where("doc_id >= 250").collect()
    assert len(rows) == 50 and all(r["base_score"] < r["score"] < 0 for r in rows)


def test_frequent_words_are_looked_up_once():
    class Filter:
        asked = 0

        def counts(self, hashes):
            self.asked += len(hashes)
            return (hashes % np.uint64(7)).astype(float)

    known, words = Filter(), np.arange(150_000, dtype=np.uint64)
    kept = ngram_lm.kept_counts(known, words)
    assert known.asked == len(words) and (kept == ngram_lm.mix(words) % np.uint64(7)).all()
    assert len(ngram_lm.kept_counts(known, words[:0])) == 0
