"""Every job that has expected-result SQL gives the same rows as DuckDB running
that SQL over the same Parquet tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from loanbook.plans import applications as A
from loanbook.plans import features as FT
from loanbook.plans import ingest as I
from loanbook.plans import portfolio as P
from loanbook.plans import expected_sql as S

CASES = {
    "audit_export_files": (I.audit_export_files, S.EXPORT_FILE_AUDIT_SQL),
    "default_timing_by_grade": (I.default_timing_by_grade, S.DEFAULT_TIMING_SQL),
    "backtest_approval_policy": (P.backtest_approval_policy, S.POLICY_BACKTEST_SQL),
    "republish_portfolio_run": (P.republish_portfolio_run, S.REPUBLISHED_CHANGES_SQL),
    "ingest_loan_exports": (I.ingest_loan_exports, S.CLEAN_LOAN_TABLE_SQL),
    "read_loan_exports": (I.read_loan_exports, S.READ_LOAN_EXPORTS_SQL),
    "drop_banner_rows": (I.drop_banner_rows, S.DROP_BANNER_ROWS_SQL),
    "limit_rows": (I.limit_rows, S.FIRST_ROWS_SQL),
    "dedupe_loan_snapshots": (I.dedupe_loan_snapshots, S.LATEST_SNAPSHOT_PER_LOAN_SQL),
    "quarantine_export_rows": (I.quarantine_export_rows, S.QUARANTINED_ROWS_SQL),
    "merge_export_batch": (I.merge_export_batch, S.CLEAN_LOAN_TABLE_SQL),
    "normalize_headers": (I.normalize_headers, S.HEADER_NAMES_SQL),
    "parse_percent": (I.parse_percent, S.PERCENT_FIELDS_SQL),
    "fico_fallback": (I.fico_fallback, S.FICO_FALLBACK_SQL),
    "coerce_numeric": (I.coerce_numeric, S.NUMERIC_FIELDS_SQL),
    "normalize_emp_length": (I.normalize_emp_length, S.EMP_LENGTH_TEXT_SQL),
    "normalize_term": (I.normalize_term, S.TERM_TEXT_SQL),
    "normalize_grade": (I.normalize_grade, S.GRADE_TEXT_SQL),
    "normalize_home_ownership": (I.normalize_home_ownership, S.HOME_OWNERSHIP_TEXT_SQL),
    "label_status": (I.label_status, S.STATUS_LABEL_SQL),
    "drop_unresolved": (I.drop_unresolved, S.LABELLED_ROWS_SQL),
    "conform_schema": (I.conform_schema, S.CONFORMED_WITHOUT_DTI_PURPOSE_SQL),
    "impute_median": (FT.impute_median, S.MEDIAN_FILLED_SQL),
    "fill_emp_length": (FT.fill_emp_length, S.EMP_LENGTH_FILLED_SQL),
    "encode_emp_length": (FT.encode_emp_length, S.EMP_YEARS_SQL),
    "encode_term": (FT.encode_term, S.TERM_MONTHS_SQL),
    "encode_grade": (FT.encode_grade, S.GRADE_RANK_SQL),
    "income_to_loan": (FT.income_to_loan, S.INCOME_TO_LOAN_SQL),
    "monthly_payment_est": (FT.monthly_payment_est, S.MONTHLY_PAYMENT_SQL),
    "label_encode_categories": (FT.label_encode_categories, S.CATEGORY_CODES_SQL),
    "select_features": (FT.select_features, S.SELECTED_FEATURES_SQL),
    "impute_residual": (FT.impute_residual, S.RESIDUAL_MEDIANS_SQL),
    "build_feature_table": (FT.build_feature_table, S.FEATURE_TABLE_SQL),
    "dataset_summary": (FT.dataset_summary, S.SUMMARY_SQL),
    "missing_value_report": (FT.missing_value_report, S.MISSING_VALUES_SQL),
    "status_label": (FT.status_label, S.STATUS_TEXT_SQL),
    "income_histogram": (FT.income_histogram, S.INCOME_HISTOGRAM_SQL),
    "loan_amount_histogram": (FT.loan_amount_histogram, S.LOAN_AMOUNT_HISTOGRAM_SQL),
    "int_rate_box_stats": (FT.int_rate_box_stats, S.INT_RATE_BOX_SQL),
    "default_rate_by_emp_length": (FT.default_rate_by_emp_length, S.EMP_LENGTH_RATES_SQL),
    "default_rate_by_grade": (FT.default_rate_by_grade, S.GRADE_RATES_SQL),
    "default_rate_by_purpose": (FT.default_rate_by_purpose, S.PURPOSE_RATES_SQL),
    "correlation_matrix": (FT.correlation_matrix, S.CORRELATIONS_SQL),
    "roc_auc": (P.roc_auc, S.ROC_AUC_SQL),
    "average_precision": (P.average_precision, S.AVERAGE_PRECISION_SQL),
    "roc_curve": (P.roc_curve, S.ROC_POINTS_SQL),
    "evaluate_models": (P.evaluate_models, S.MODEL_COMPARISON_SQL),
    "confusion_counts": (P.confusion_counts, S.CONFUSION_SQL),
    "score_loans": (P.score_loans, S.SCORED_LOANS_SQL),
    "assign_risk_tier": (P.assign_risk_tier, S.RISK_TIERS_SQL),
    "expected_loss": (P.expected_loss, S.EXPECTED_LOSS_SQL),
    "revenue_estimate": (P.revenue_estimate, S.REVENUE_SQL),
    "price_scored_portfolio": (P.price_scored_portfolio, S.PRICED_LOANS_SQL),
    "risk_tier_summary": (P.risk_tier_summary, S.TIER_SUMMARY_SQL),
    "score_histogram": (P.score_histogram, S.SCORE_HISTOGRAM_SQL),
    "tier_shares": (P.tier_shares, S.TIER_SHARES_SQL),
    "tier_calibration_by_model": (P.tier_calibration_by_model, S.TIER_CALIBRATION_SQL),
    "threshold_sweep": (P.threshold_sweep, S.SWEEP_SQL),
    "optimal_threshold": (P.optimal_threshold, S.OPTIMUM_SQL),
    "tier_business_summary": (P.tier_business_summary, S.BUSINESS_SUMMARY_SQL),
    "tier_metrics": (P.tier_metrics, S.TIER_METRICS_SQL),
    "business_curves": (P.business_curves, S.CURVES_SQL),
    "sweep_by_model": (P.sweep_by_model, S.SWEEP_BY_MODEL_SQL),
    "stressed_threshold_sweep": (P.stressed_threshold_sweep, S.STRESSED_SWEEP_SQL),
    "recovery_rate_sensitivity": (P.recovery_rate_sensitivity, S.RECOVERY_SENSITIVITY_SQL),
    "compare_model_policies": (P.compare_model_policies, S.POLICY_COMPARISON_SQL),
    "approval_policy_run": (P.approval_policy_run, S.POLICY_SUMMARY_SQL),
    "write_scored_loans": (P.write_scored_loans, S.PRICED_LOANS_SQL),
    "write_sweep_csv": (P.write_sweep_csv, S.SWEEP_SQL),
    "clean_applications": (A.clean_applications, S.CLEAN_APPLICATIONS_SQL),
    "late_application_report": (A.late_application_report, S.LATE_ARRIVALS_SQL),
    "default_rate_by_issue_year": (FT.default_rate_by_issue_year, S.ISSUE_YEAR_RATES_SQL),
    "default_rate_by_state": (FT.default_rate_by_state, S.STATE_RATES_SQL),
    "loan_status_migration": (I.loan_status_migration, S.STATUS_MIGRATION_SQL),
    "calibrate_scored_portfolio": (P.calibrate_scored_portfolio, S.CALIBRATED_PORTFOLIO_SQL),
    "score_drift_by_month": (P.score_drift_by_month, S.SCORE_DRIFT_SQL),
    "application_feature_drift": (A.application_feature_drift, S.FEATURE_DRIFT_SQL),
}


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]) and getattr(df[c].dt, "tz", None):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                              else str(v))
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def _same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g, w = _normalise(got), _normalise(want)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)) | (a.isna() & b.isna())
        assert ok.all(), (c, a[~ok].head(3).tolist(), b[~ok].head(3).tolist())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("loan_exports", "loan_scores", "loan_applications"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    _same(job(spark, folder).toPandas(), con.sql(sql).df())
