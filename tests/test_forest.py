"""The random forest: splits against brute force, counts over parts, saving."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.operators import forest as FO
from loanbook.operators import models as MO


def gini(labels):
    share = labels.mean() if len(labels) else 0
    return len(labels) * 2 * share * (1 - share)


def test_best_split_equals_brute_force():
    rng = np.random.default_rng(1)
    cells, label, node = rng.integers(0, 6, (400, 3)), rng.integers(0, 2, 400), rng.integers(0, 2, 400)
    counts = np.zeros((2, 3, FO.RANGES, 2), np.int64)
    for i in range(3):
        np.add.at(counts, (node, i, cells[:, i], label), 1)
    candidate, cut, gain, share = FO.best_splits(counts, min_leaf=30)
    for n in range(2):
        x, y = cells[node == n], label[node == n]
        gains = {(i, c): gini(y) - gini(y[x[:, i] <= c]) - gini(y[x[:, i] > c]) for i in range(3) for c in range(6)
                 if min((x[:, i] <= c).sum(), (x[:, i] > c).sum()) >= 30}
        left = x[:, candidate[n]] <= cut[n]
        assert gain[n] == pytest.approx(max(gains.values())) == pytest.approx(gains[candidate[n], cut[n]])
        assert share[2 * n:2 * n + 2] == pytest.approx([y[left].mean(), y[~left].mean()])


def test_node_without_a_split_keeps_its_loans_together():
    counts = np.zeros((1, 1, FO.RANGES, 2), np.int64)
    counts[0, 0, 3] = 5, 15
    _, cut, gain, share = FO.best_splits(counts, min_leaf=1)
    assert cut[0] == FO.RANGES - 1 and gain[0] == 0 and share[0] == 0.75


def test_forest_learns_from_all_parts_and_scores_the_same_when_loaded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FO, "LEAST_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(FO, "BLOCK_ROWS", 300)
    rows = spark.range(4000).select("id", (F.col("id") % 2).cast("double").alias("a"), F.floor(F.col("id") / 2000).cast("double").alias("b"),
                                    F.rand(3).alias("noise"))
    rows = rows.withColumn("label", (F.col("a") != F.col("b")).cast("int"))
    features = ["a", "b", "noise"]
    forest = MO.train_forest(rows, features, "label", n_trees=10, max_depth=5, features_per_split=2)
    scored = {r.id: r for r in MO.predict(forest, rows, features).collect()}
    assert np.mean([r.prediction == r.label for r in scored.values()]) > 0.99
    assert forest.featureImportances.toArray().sum() == pytest.approx(1)
    forest.save(spark, str(tmp_path / "forest"))
    again = MO.predict(FO.Forest.load(spark, str(tmp_path / "forest")), rows, features)
    assert {r.id: r.default_prob for r in again.collect()} == {i: r.default_prob for i, r in scored.items()}


def test_forest_refuses_loans_without_a_value(spark):
    with pytest.raises(ValueError):
        FO.to_ranges(spark.sql("select 1d a, cast(null as double) b").toPandas(), [np.array([0.0]), np.array([0.0])])


def test_each_tree_draws_its_own_loans_as_often_as_a_bootstrap():
    cells = np.zeros(20_000 * 3, np.uint8)
    _, firsts, starts, times = FO.with_draws(cells, 3, 40, [1, 2, 3])
    drawn = np.zeros((40, 20_000))
    for tree, first in enumerate(firsts):
        places, often = FO.turned(starts, times, first * 3, len(cells))
        assert (np.diff(places) > 0).all() and places[0] >= 0 and (places % 3 == 0).all()
        drawn[tree, places // 3] = often
    assert drawn.mean() == pytest.approx(1, abs=0.03) and drawn.var() == pytest.approx(1, abs=0.05)
    assert np.abs(np.corrcoef(drawn) - np.eye(40)).max() < 0.05
