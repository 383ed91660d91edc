"""Feature and profiling jobs over the clean loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import cleaning as C
from loanbook.operators import features as FE
from loanbook.operators import profiling as P
from loanbook.plans.ingest import clean_loan_table, exports_key
from loanbook.session import materialize, output_dir
from loanbook.sources.tables import read_exports


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = clean_loan_table(spark, data_dir)
    return FE.impute_median(loans).select("loan_id", *FE.FIRST_IMPUTE)


def fill_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = clean_loan_table(spark, data_dir)
    return loans.select("loan_id", F.coalesce("emp_length", F.lit("Unknown")).alias("emp_length"))


def encode_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loan_table(spark, data_dir).select(
        "loan_id", FE.emp_length_num().alias("emp_length_num"))


def encode_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loan_table(spark, data_dir).select("loan_id", FE.term_num().alias("term_num"))


def encode_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loan_table(spark, data_dir).select("loan_id", FE.grade_num().alias("grade_num"))


def income_to_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = FE.impute_median(clean_loan_table(spark, data_dir), ["annual_inc"])
    return loans.select("loan_id", FE.income_to_loan().alias("inc_to_loan"))


def monthly_payment_est(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loan_table(spark, data_dir).select(
        "loan_id", FE.monthly_payment_est().alias("monthly_payment_est"))


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.category_codes(clean_loan_table(spark, data_dir))


_PREP: dict = {}


def fitted_preparation(spark: SparkSession, data_dir: str,
                       nrows: int | None = None) -> FE.Preparation:
    """Medians and codes learned from all clean loans, once per session."""
    key = exports_key(spark, data_dir, nrows or None)
    if key not in _PREP:
        _PREP[key] = FE.fit_preparation(clean_loan_table(spark, data_dir, nrows), strict=False)
    return _PREP[key]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 features before residual imputation (NULLs remain)."""
    return fitted_preparation(spark, data_dir).derive(clean_loan_table(spark, data_dir))


def impute_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.residual_report(select_features(spark, data_dir))


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_medians(clean_loan_table(spark, data_dir), FE.FIRST_IMPUTE)


_FEATURES: dict = {}


def feature_table(spark: SparkSession, data_dir: str, nrows: int | None = None,
                  write_to: str | None = None) -> DataFrame:
    """The 16 complete features and the label, fitted on all clean loans;
    materialised once per session in the checkpoint folder (or first at
    ``write_to``; later calls with ``write_to`` copy it there)."""
    key = exports_key(spark, data_dir, nrows or None)
    if key not in _FEATURES:
        prep = fitted_preparation(spark, data_dir, nrows)
        FE.require_complete(prep)
        _FEATURES[key] = materialize(prep.transform(clean_loan_table(spark, data_dir, nrows)),
                                     "features", path=write_to)
    elif write_to:
        _FEATURES[key].write.parquet(write_to)
    return _FEATURES[key]


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and write the feature table; returns the written table."""
    path = output_dir(spark, "features")
    feature_table(spark, data_dir, write_to=path)
    return spark.read.parquet(path)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_summary(clean_loan_table(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_value_report(clean_loan_table(spark, data_dir))


def status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loan_table(spark, data_dir).select("loan_id", P.status_label().alias("status_label"))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.income_histogram(clean_loan_table(spark, data_dir))


def loan_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.loan_amount_histogram(clean_loan_table(spark, data_dir))


def int_rate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.int_rate_box_stats(clean_loan_table(spark, data_dir))


def approx_int_rate_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quartiles(clean_loan_table(spark, data_dir))


def default_rate_by_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_rate_by_emp_length(clean_loan_table(spark, data_dir))


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_rate_by_grade(clean_loan_table(spark, data_dir))


def default_rate_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per stated loan purpose (text as delivered), with the
    overall rate; missing purposes count only in the overall row."""
    return P.default_rate_by_purpose(clean_loan_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(feature_table(spark, data_dir))


def labelled_loans(spark: SparkSession, data_dir: str, column: str, name: str, rule) -> DataFrame:
    """The status of every clean loan and one more field of its export row."""
    rows = read_exports(spark, data_dir).select("id", "loan_status", column, *C.SNAPSHOT_ORDER)
    return C.clean_loans(rows, warn=False, extra={name: rule(column)}).select("loan_status", name)


def default_rate_by_issue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_rate_by_issue_year(labelled_loans(spark, data_dir, "issue_d", "issue_year", C.issue_year_expr))


def default_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_rate_by_state(labelled_loans(spark, data_dir, "addr_state", "addr_state", C.state_expr))
