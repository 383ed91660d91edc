"""Jobs without expected-result SQL, checked against brute force, round trips and
the laws their results must obey."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanbook.plans import applications as A
from loanbook.plans import features as FT
from loanbook.plans import ingest as I
from loanbook.plans import modeling as M
from loanbook.plans import portfolio as P


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def loans(spark, folder):
    return I.clean_loan_table(spark, folder).toPandas()


def _rank_ok(values, v, p, tol):
    values = np.sort(values)
    n = len(values)
    below, above = np.sum(values < v), np.sum(values > v)
    return v in values and below <= (p + tol) * n and above <= (1 - p + tol) * n


def test_approx_medians_within_rank_error(spark, folder, loans):
    got = {r.column: r for r in FT.approx_impute_median(spark, folder).collect()}
    for c in ("annual_inc", "dti", "revol_util"):
        vals = loans[c].dropna().to_numpy()
        assert got[c].n_nonnull == len(vals)
        assert _rank_ok(vals, got[c].median_approx, 0.5, 0.001)


def test_approx_quartiles_within_rank_error(spark, folder, loans):
    for r in FT.approx_int_rate_box_stats(spark, folder).collect():
        label = 0 if r["class"] == "Fully paid" else 1
        vals = loans.loc[loans.loan_status == label, "int_rate"].dropna().to_numpy()
        assert r.n == len(vals)
        for p, v in ((0.25, r.q1_approx), (0.5, r.median_approx), (0.75, r.q3_approx)):
            assert _rank_ok(vals, v, p, 0.005)


def test_binned_auc_close_to_exact(spark, folder):
    exact = {r.model_name: r.roc_auc for r in P.roc_auc(spark, folder).collect()}
    for r in P.binned_roc_auc(spark, folder).collect():
        assert abs(r.roc_auc_approx - exact[r.model_name]) <= 0.005


def test_metrics_json_round_trip(spark, folder):
    record = P.run_metrics(spark, folder).first().asDict(recursive=True)
    back = P.write_metrics_json(spark, folder).first().asDict(recursive=True)
    assert back == record
    assert back["nrows_used"] is None
    sweep_best = P.optimal_threshold(spark, folder).first()
    assert back["optimal_threshold"] == round(sweep_best.threshold, 4)
    tiers = {r.risk_tier: r for r in P.tier_metrics(spark, folder).collect()}
    assert back["risk_tier_counts"] == {k: v.n_loans for k, v in tiers.items()}
    assert sum(back["risk_tier_counts"].values()) == back["test_size"]


def test_attach_context_keeps_raw_values(spark, folder, loans):
    got = P.attach_context(spark, folder).toPandas().set_index("loan_id")
    raw = loans.set_index("loan_id")
    for c in ("loan_amnt", "int_rate", "annual_inc"):
        a, b = got[c], raw.loc[got.index, c]
        assert ((a == b) | (a.isna() & b.isna())).all()
    assert got["term_num"].notna().all()


def test_standardize_laws(spark, folder):
    scaled = M.standardize_features(spark, folder).toPandas()
    from loanbook.operators.features import FEATURES
    for c in FEATURES:
        col = scaled[c].to_numpy()
        assert abs(col.mean()) < 1e-9
        sd = col.std()
        assert sd == pytest.approx(1.0, abs=1e-9) or sd == pytest.approx(0.0, abs=1e-12)


def test_train_only_preparation(spark, folder, loans):
    prepared = M.fit_feature_preparation(spark, folder).toPandas().set_index("loan_id")
    split = M.stratified_split(spark, folder).toPandas().set_index("loan_id")
    train_ids = split.index[split.split == "train"]
    train = loans.set_index("loan_id").loc[train_ids]
    for c in ("annual_inc", "dti", "revol_util"):
        med = train[c].median()
        missing = loans.set_index("loan_id")[c].isna()
        filled = prepared.loc[missing[missing].index, c]
        assert (filled == med).all()
    assert prepared.notna().all().all()
    assert (prepared.split == split.loc[prepared.index, "split"]).all()


def test_application_scores_and_weekly_mix(spark, folder):
    scored = A.score_applications(spark, folder).toPandas()
    clean = A.clean_applications(spark, folder).toPandas()
    assert sorted(scored.app_id) == sorted(clean.app_id)
    assert scored.default_prob.between(0, 1).all()
    tier = np.where(scored.default_prob < 0.15, "Low",
                    np.where(scored.default_prob < 0.35, "Medium", "High"))
    assert (tier == scored.risk_tier).all()
    mix = A.application_tier_mix(spark, folder).toPandas()
    assert np.allclose(mix.groupby("week_start").share.sum(), 1.0)
    ts = pd.to_datetime(clean.received_at)
    if ts.dt.tz is None:
        ts = ts.dt.tz_localize("UTC")
    days = ts.dt.tz_convert("UTC").dt.normalize()
    monday = (days - pd.to_timedelta(days.dt.weekday, unit="D")).dt.date
    want = monday.value_counts().sort_index()
    got = mix.groupby("week_start").n_applications.sum().sort_index()
    assert list(got.index) == list(want.index) and list(got) == list(want)


def test_hold_out_quality(spark, folder):
    quality = {r.model: r for r in M.train_and_evaluate_models(spark, folder).collect()}
    split = M.stratified_split(spark, folder)
    n_test = split.where("split = 'test'").count()
    assert n_test == math.ceil(0.2 * split.count())
    for r in quality.values():
        assert r.n_test == n_test and 0.5 < r.roc_auc <= 1.0
    importance = M.feature_importance(spark, folder).collect()
    values = [r.importance for r in importance]
    assert values == sorted(values, reverse=True) and sum(values) <= 1.0 + 1e-9
    assert [r.rank for r in importance] == list(range(1, 13))
    preds = M.predict_default(spark, folder)
    assert preds.where((F.col("prediction") == 1) != (F.col("default_prob") > 0.5)).count() == 0


def test_whole_run_writes_every_report(spark, folder):
    from loanbook.plans import run
    from loanbook.session import latest_output
    record = run.run_credit_risk(spark, folder, nrows=800).first()
    assert record.nrows_used == 800 and record.data_source == "loan_exports"
    assert sum(record.risk_tier_counts.values()) == record.test_size
    version = latest_output(spark, "run")
    expected = {"clean_loans": "parquet", "features": "parquet", "scored_loans": "parquet",
                "threshold_sweep": "csv", "tier_summary": "csv", "roc_curve": "csv",
                "correlation_matrix": "csv", "feature_importance": "csv",
                "business_curves": "csv", "model_metrics": "json"}
    for name, fmt in expected.items():
        df = spark.read.option("header", True).format(fmt).load(f"{version}/{name}")
        assert df.count() > 0, name
    sweep = spark.read.option("header", True).option("inferSchema", True).csv(
        f"{version}/threshold_sweep").collect()
    assert len(sweep) == 50
    best = max(sweep, key=lambda r: (r.net_profit, -r.threshold))
    assert record.optimal_threshold == round(best.threshold, 4)
    assert spark.read.parquet(f"{version}/clean_loans").count() == record.dataset_size
