"""Exact split and balancing, feature-preparation errors, and the models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.operators import features as FE
from loanbook.operators import models as MO
from loanbook.operators import sampling as SA
from loanbook.plans import modeling


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, 1 if i % 7 in (0, 3) else 0) for i in range(1, 2001)]
    return spark.createDataFrame(rows, "loan_id long, loan_status int")


def test_split_quotas_are_exact(labelled):
    split = SA.stratified_split(labelled).cache()
    n = 2000
    n1 = labelled.where("loan_status = 1").count()
    counts = {(r.split, r.loan_status): r["count"] for r in
              split.groupBy("split", "loan_status").count().collect()}
    n_test = math.ceil(0.2 * n)
    assert counts[("test", 0)] + counts[("test", 1)] == n_test
    assert counts[("test", 1)] in (math.floor(n_test * n1 / n), math.floor(n_test * n1 / n) + 1)
    assert split.count() == n and split.select("loan_id").distinct().count() == n


def test_split_ignores_partitioning(labelled):
    a = {r.loan_id for r in SA.stratified_split(labelled).where("split = 'test'").collect()}
    b = {r.loan_id for r in SA.stratified_split(labelled.repartition(7))
         .where("split = 'test'").collect()}
    assert a == b


def test_split_uses_buckets_when_large(labelled, monkeypatch):
    from loanbook.functions import ranking
    small = ranking.running_totals

    def tiny_buckets(*args, **kwargs):
        kwargs["rows_per_bucket"] = 50
        return small(*args, **kwargs)

    plain = {r.loan_id for r in SA.stratified_split(labelled).where("split = 'test'").collect()}
    monkeypatch.setattr(SA, "running_totals", tiny_buckets)
    bucketed = {r.loan_id for r in SA.stratified_split(labelled).where("split = 'test'").collect()}
    assert plain == bucketed


def test_quotas_by_largest_remainder():
    assert SA.class_quotas({0: 7, 1: 3}, 5) == {0: 4, 1: 1} or \
        SA.class_quotas({0: 7, 1: 3}, 5) == {0: 3, 1: 2}
    assert SA.class_quotas({0: 8, 1: 2}, 3) == {0: 2, 1: 1}
    assert sum(SA.class_quotas({0: 10, 1: 5, 2: 4}, 6).values()) == 6


def test_upsample_balances_without_test_loans(labelled):
    split = SA.stratified_split(labelled)
    up = SA.upsample_minority(split).cache()
    n0 = split.where("split = 'train' and loan_status = 0").count()
    assert up.where("loan_status = 0").count() == n0
    drawn = up.where("loan_status = 1")
    assert drawn.count() == n0
    assert sorted(r.draw for r in drawn.collect()) == list(range(n0))
    test_ids = split.where("split = 'test'").select("loan_id")
    assert up.join(test_ids, "loan_id").count() == 0
    again = SA.upsample_minority(split)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in up.collect())


def test_more_defaults_than_paid_draws_down(spark):
    rows = [(i, 0 if i % 5 == 0 else 1) for i in range(1, 501)]
    split = SA.stratified_split(spark.createDataFrame(rows, "loan_id long, loan_status int"))
    up = SA.upsample_minority(split)
    n0 = split.where("split = 'train' and loan_status = 0").count()
    assert up.where("loan_status = 1").count() == n0


def test_one_class_cannot_be_balanced(spark):
    split = SA.stratified_split(spark.createDataFrame([(i, 0) for i in range(50)],
                                                      "loan_id long, loan_status int"))
    with pytest.raises(ValueError, match="balance"):
        SA.upsample_minority(split)


def _loans(spark, rows):
    cols = ("loan_id long, loan_amnt double, term string, int_rate double, grade string, "
            "emp_length string, home_ownership string, annual_inc double, purpose string, "
            "dti double, delinq_2yrs double, fico_range_low double, open_acc double, "
            "pub_rec double, revol_util double, loan_status int")
    return spark.createDataFrame(rows, cols)


def test_all_null_feature_is_named(spark):
    rows = [(i, 1000.0 + i, "36 months", 10.0, "A", "1 year", "RENT", 5e4, "car", 10.0, None,
             700.0, 5.0, 0.0, 30.0, i % 2) for i in range(6)]
    with pytest.raises(ValueError, match="delinq_2yrs"):
        FE.fit_preparation(_loans(spark, rows))


def test_zero_amount_and_constant_feature(spark):
    rows = [(i, 0.0 if i == 0 else 1000.0 * i, "36 months", 10.0, "A", "1 year", "RENT", 5e4,
             "car", 10.0, 0.0, 700.0, 5.0, 0.0, 30.0, i % 2) for i in range(6)]
    loans = _loans(spark, rows)
    feats = FE.fit_preparation(loans).transform(loans)
    first = feats.where("loan_id = 0").first()
    assert first.inc_to_loan == pytest.approx(np.median([5e4 / (1000.0 * i) for i in range(1, 6)]))
    scaled = MO.PopulationScaler.fit(feats).transform(feats)
    assert {r.delinq_2yrs for r in scaled.collect()} == {0.0}
    from loanbook.operators.profiling import correlation_matrix, loan_amount_histogram
    corr = {(r.a, r.b): r.corr for r in correlation_matrix(feats).collect()}
    assert corr[("delinq_2yrs", "annual_inc")] is None
    assert corr[("loan_status", "loan_amnt")] is not None
    const = loans.withColumn("loan_amnt", F.lit(5.0))
    hist = loan_amount_histogram(const).where("class = 'Default'").orderBy("bin").collect()
    assert hist[0].bin_start == 4.5 and hist[-1].bin_end == pytest.approx(5.5)
    assert sum(r.density * (r.bin_end - r.bin_start) for r in hist) == pytest.approx(1.0)


def test_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 + x @ np.array([1.0, -2.0, 0.5]))))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, loan_status int")
    model = MO.train_logistic(df, features=("a", "b", "c"), C=0.5)
    got = np.array([model.intercept, *model.coefficients.toArray()])
    X = np.hstack([np.ones((400, 1)), x])
    w = np.zeros(4)
    penalty = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ w))
        grad = penalty @ w + 0.5 * X.T @ (p - y)
        hess = penalty + 0.5 * X.T @ (X * (p * (1 - p))[:, None])
        w -= np.linalg.solve(hess, grad)
    assert got == pytest.approx(w, abs=1e-5)


def test_forest_on_tables(spark, sf001):
    from loanbook.operators.evaluation import roc_auc
    from loanbook.plans import modeling
    run = modeling.fitted_run(spark, sf001)
    preds = modeling.test_predictions(run).cache()
    assert preds.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = {r.model: r.roc_auc for r in roc_auc(preds, group_col="model").collect()}
    assert auc["random_forest"] > 0.65 and auc["logistic_regression"] > 0.65
    imp = run.forest.featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0) and (imp >= 0).all()
    test_ids = run.split.where("split = 'test'").select("loan_id")
    assert run.balanced.join(test_ids, "loan_id").count() == 0


@pytest.mark.parametrize("present, least, expected", [(1, 1, 4), (4, 1, 4), (5, 1, 4), (9, 1, 8), (3, 6, 8), (8, 3, 8)])
def test_training_parts_fill_all_cores(spark, present, least, expected):
    rows = spark.range(100).select(F.col("id").alias("x"), (F.col("id") % 2).alias("label")).repartition(present)
    data = MO.training_input(rows, ["x"], "label", least)
    assert spark.sparkContext.defaultParallelism == 4
    assert data.rdd.getNumPartitions() == expected and data.count() == 100
    data.unpersist()


def test_large_logistic_fits_read_little_per_task(spark, monkeypatch):
    rows = spark.range(1000).select(F.sin("id").alias("x"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    parts, make = [], MO.training_input
    monkeypatch.setattr(MO, "training_input", lambda *a: parts.append(make(*a).rdd.getNumPartitions()) or make(*a))
    monkeypatch.setattr(MO, "LOGISTIC_ROWS_PER_TASK", 50)
    MO.train_logistic(rows, ["x"], "label")
    assert parts == [20]


def test_preparation_joins_the_split_once(spark, sf0001, monkeypatch):
    seen, fit = [], modeling.FE.fit_preparation
    monkeypatch.setattr(modeling.FE, "fit_preparation", lambda loans, **more: seen.append(loans) or fit(loans, **more))
    modeling.fit_feature_preparation(spark, sf0001)
    assert "Join" not in seen[-1]._jdf.queryExecution().optimizedPlan().toString()
