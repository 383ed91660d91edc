"""Pricing, tiers, the cutoff sweep and evaluation on hand-worked loans."""

import math

import pytest
from pyspark.sql import functions as F

from loanbook.operators import evaluation as EV
from loanbook.operators import portfolio as PO
from loanbook.operators import scoring as SC

# loan_id, default_prob, actual_default, loan_amnt, int_rate, term_num
BOUNDARY = [
    (1, 0.04, 0, 10000.0, 10.0, 36),
    (2, 0.15, 0, 20000.0, 10.0, 60),
    (3, 0.15, 1, 10000.0, 12.0, None),
    (4, 0.35, 0, 5000.0, 20.0, 36),
    (5, 0.55, 1, 10000.0, 10.0, 36),
    (6, 0.60, 1, 10000.0, 15.0, 60),
]
SCHEMA = ("loan_id long, default_prob double, actual_default int, loan_amnt double, "
          "int_rate double, term_num int")


@pytest.fixture(scope="module")
def priced(spark):
    df = spark.createDataFrame(BOUNDARY, SCHEMA)
    return PO.price(df.withColumn("risk_tier", SC.risk_tier())).cache()


def test_tiers_loss_and_revenue(priced):
    rows = {r.loan_id: r for r in priced.collect()}
    assert [rows[i].risk_tier for i in range(1, 7)] == ["Low", "Medium", "Medium", "High",
                                                        "High", "High"]
    assert [rows[i].EL for i in range(1, 7)] == pytest.approx([240, 1800, 900, 1050, 3300, 3600])
    assert [rows[i].revenue_est for i in range(1, 7)] == pytest.approx(
        [2880, 8500, 3060, 1950, 1350, 3000])


def test_tier_profit(priced):
    got = {r.risk_tier: r.Net_Profit for r in PO.tier_business_summary(priced).collect()}
    assert got == {"Low": 2640.0, "Medium": 8860.0, "High": -1650.0}


def test_sweep_plateaus_and_optimum(priced):
    sweep = PO.threshold_sweep(priced).collect()
    assert len(sweep) == 50
    by_t = {r.threshold: r for r in sweep}
    assert by_t[0.05].n_approved == 1 and by_t[0.05].net_profit == pytest.approx(2640)
    assert by_t[0.151].n_approved == 3 and by_t[0.151].net_profit == pytest.approx(11500)
    assert by_t[0.3531].n_approved == 4 and by_t[0.3531].net_profit == pytest.approx(12400)
    assert by_t[0.5551].n_approved == 5 and by_t[0.5551].net_profit == pytest.approx(10450)
    assert by_t[0.6].n_approved == 5
    counts = [r.n_approved for r in sweep]
    assert counts == sorted(counts)
    best = PO.optimal_threshold(PO.threshold_sweep(priced)).first()
    assert best.threshold == 0.3531


def test_sweep_grid_matches_even_spacing():
    grid = PO.sweep_grid()
    assert len(grid) == 50 and grid[0] == 0.05 and grid[-1] == 0.60
    step = (0.60 - 0.05) / 49
    assert all(abs(grid[i] - (0.05 + i * step)) < 1e-15 for i in range(49))


def test_evaluation_on_boundary(priced):
    labelled = priced.select(F.lit("m").alias("model_name"), "loan_id",
                             F.col("actual_default").alias("label"),
                             F.col("default_prob").alias("score"))
    assert EV.roc_auc(labelled).first().roc_auc == pytest.approx(7.5 / 9)
    assert EV.average_precision(labelled).first().average_precision == pytest.approx(13 / 15)
    cc = EV.confusion_counts(labelled).first()
    assert (cc.tp, cc.fp, cc.fn, cc.tn) == (2, 0, 1, 3)
    report = {r.label: r for r in EV.classification_report(labelled).collect()}
    assert report["Default"].precision == 1.0
    assert report["Default"].recall == pytest.approx(2 / 3)
    assert report["accuracy"].f1 == pytest.approx(5 / 6) and report["accuracy"].precision is None


def test_null_and_nan_pd(spark):
    rows = [(1, None, 0, 1000.0, 10.0, 36), (2, float("nan"), 1, 1000.0, 10.0, 36),
            (3, 0.1, 0, 1000.0, None, 36)]
    priced = PO.price(spark.createDataFrame(rows, SCHEMA).withColumn("risk_tier", SC.risk_tier()))
    tiers = {r.loan_id: r.risk_tier for r in priced.collect()}
    assert tiers == {1: "High", 2: "High", 3: "Low"}
    last = PO.threshold_sweep(priced).orderBy(F.desc("threshold")).first()
    # Only loan 3 is approved; its EL counts, its revenue is unknown.
    assert last.n_approved == 1 and last.approval_rate == pytest.approx(1 / 3)
    assert last.total_el == pytest.approx(0.1 * 0.6 * 1000) and last.total_revenue == 0.0


def test_all_pd_above_grid(spark):
    rows = [(i, 0.6 + i / 100, 0, 1000.0, 10.0, 36) for i in range(3)]
    priced = PO.price(spark.createDataFrame(rows, SCHEMA).withColumn("risk_tier", SC.risk_tier()))
    sweep = PO.threshold_sweep(priced).collect()
    assert all(r.n_approved == 0 and r.net_profit == 0.0 for r in sweep)
    assert PO.optimal_threshold(PO.threshold_sweep(priced)).first().threshold == 0.05
    assert [r.risk_tier for r in PO.tier_business_summary(priced).collect()] == ["High"]


def test_rounding_is_half_even_on_binary_value(spark):
    from loanbook.functions.numeric import round_half_even
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 0.12, 2.5, -0.12]
    assert math.isclose(df.select(round_half_even("x", 0)).collect()[2][0], 2.0)


def test_model_without_real_scores_keeps_its_row(spark):
    labelled = spark.createDataFrame(
        [("a", 1, 0.9), ("a", 0, 0.2), ("a", 0, None), ("b", 1, None), ("b", 0, float("nan"))],
        "model_name string, label int, score double")
    assert {r.model_name: (r.n_pos, r.n_neg, r.roc_auc) for r in EV.roc_auc(labelled).collect()} == \
        {"a": (1, 1, 1.0), "b": (0, 0, None)}
    assert {r.model_name: r.average_precision for r in EV.average_precision(labelled).collect()} == {"a": 1.0, "b": None}
    assert {r.model_name: (r.n, r.best) for r in EV.evaluate_models(labelled).collect()} == {"a": (2, True), "b": (0, False)}
    assert {r.model_name for r in EV.roc_curve(labelled).collect()} == {"a"}
