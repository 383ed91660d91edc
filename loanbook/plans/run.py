"""The whole credit-risk run over the loan exports.

Clean and write the loan table, profile it, prepare and write the features,
train the two classifiers, evaluate them on the hold-out loans, score the
hold-out loans with the forest, price them, sweep the approval cutoffs and
write the scored loans, the sweep, the tier summaries, the data behind every
chart (histograms, box statistics, default rates, correlations, ROC points,
feature importances, business curves) and the metrics record. Everything
goes under a new ``<output>/run`` version folder; the metrics record is
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.numeric import round_half_even
from loanbook.operators import features as FE
from loanbook.operators import models as MO
from loanbook.operators import portfolio as PO
from loanbook.operators import profiling as P
from loanbook.operators import scoring as SC
from loanbook.operators import evaluation as EV
from loanbook.operators.cleaning import clean_loans
from loanbook.plans.modeling import FOREST, LOGISTIC, FittedRun, TableRun, fitted_run, test_predictions
from loanbook.plans.portfolio import write_csv, write_json
from loanbook.session import output_dir
from loanbook.sources.tables import read_export_csv_rows


def score_test_loans(run, model) -> DataFrame:
    """Hold-out loans scored by ``model`` with raw amount, rate and term
    brought back from the clean table (missing values included)."""
    test = run.test_rows()
    scored = MO.predict(model, test).select(
        "loan_id", F.col("loan_status").alias("actual_default"), "default_prob")
    context = run.loans.select("loan_id", "loan_amnt", "int_rate",
                               FE.term_num().alias("term_num"))
    return scored.join(context, "loan_id").select(
        "loan_id", "loan_amnt", "int_rate", "term_num", "actual_default", "default_prob",
        SC.risk_tier().alias("risk_tier"))


def run_credit_risk(spark: SparkSession, data_dir: str, nrows: int | None = None,
                    recovery_rate: float = PO.RECOVERY_RATE, seed: int = 42,
                    fit_rows_per_class: int = MO.FIT_ROWS_PER_CLASS) -> DataFrame:
    return write_run(fitted_run(spark, data_dir, nrows=nrows, seed=seed, fit_rows_per_class=fit_rows_per_class), recovery_rate)


def run_from_csv(spark: SparkSession, csv_path: str, recovery_rate: float = PO.RECOVERY_RATE,
                 seed: int = 42) -> DataFrame:
    """The whole run from delivered CSV exports. Columns are matched by name; a
    file without ``loan_status`` is an error."""
    rows = read_export_csv_rows(spark, csv_path, required=["loan_status"])
    return run_on_clean_loans(clean_loans(rows), recovery_rate, seed)


def run_on_clean_loans(loans: DataFrame, recovery_rate: float = PO.RECOVERY_RATE, seed: int = 42) -> DataFrame:
    """The whole run from a loan table that is already clean."""
    return write_run(TableRun(loans, seed=seed), recovery_rate)


def write_run(run: FittedRun, recovery_rate: float) -> DataFrame:
    """Write every result of a run; returns the metrics record."""
    spark, loans, nrows = run.spark, run.loans, run.nrows
    out = output_dir(spark, "run")
    loans.write.parquet(out + "/clean_loans")
    run.features.write.parquet(out + "/features")
    # Profile of the clean table before imputation, and of the features.
    reports = {
        "missing_values": P.missing_value_report(loans),
        "income_histogram": P.income_histogram(loans),
        "loan_amount_histogram": P.loan_amount_histogram(loans),
        "int_rate_box_stats": P.int_rate_box_stats(loans),
        "default_rate_by_emp_length": P.default_rate_by_emp_length(loans),
        "default_rate_by_grade": P.default_rate_by_grade(loans),
        "correlation_matrix": P.correlation_matrix(run.features),
    }
    for name, report in reports.items():
        write_csv(report.coalesce(1), f"{out}/{name}")

    preds = test_predictions(run).cache()
    auc = {r["model"]: r["roc_auc"] for r in EV.roc_auc(preds, group_col="model").collect()}
    write_csv(EV.roc_curve(preds, group_col="model"), out + "/roc_curve")
    importance = spark.createDataFrame(MO.feature_importance(run.forest),
                                       "rank int, feature string, importance double")
    write_csv(importance.coalesce(1), out + "/feature_importance")

    priced = PO.price(score_test_loans(run, run.forest), recovery_rate).cache()
    sweep = PO.threshold_sweep(priced).cache()
    priced.write.parquet(out + "/scored_loans")
    write_csv(sweep.coalesce(1).sortWithinPartitions("threshold"), out + "/threshold_sweep")
    write_csv(PO.tier_business_summary(priced).coalesce(1), out + "/tier_summary")
    write_csv(SC.risk_tier_summary(priced).coalesce(1), out + "/risk_tier_summary")
    write_csv(SC.score_histogram(priced).coalesce(1), out + "/score_histogram")
    write_csv(PO.business_curves(sweep).coalesce(1), out + "/business_curves")

    best = PO.optimal_threshold(sweep)
    sizes = loans.agg(F.count("*").alias("dataset_size"),
                      F.avg(F.col("loan_status").cast("double")).alias("_dr"))
    test = priced.agg(F.count("*").alias("test_size"))
    maps = PO.tier_maps(PO.tier_metrics(priced))
    row = best.withColumn("_k", F.lit(1))
    for part in (sizes, test, maps):
        # Single-row aggregates meet on a constant key.
        row = row.join(part.withColumn("_k", F.lit(1)), "_k")
    metrics = row.select(
        F.lit("loan_exports").alias("data_source"),
        F.lit(nrows).cast("bigint").alias("nrows_used"),
        F.struct(round_half_even(F.lit(auc.get(LOGISTIC)), 4).alias("auc")).alias("logistic_regression"),
        F.struct(round_half_even(F.lit(auc.get(FOREST)), 4).alias("auc")).alias("random_forest"),
        round_half_even("threshold", 4).alias("optimal_threshold"),
        round_half_even("approval_rate", 4).alias("optimal_approval_rate"),
        round_half_even("net_profit", 2).alias("estimated_net_profit"),
        "dataset_size", round_half_even("_dr", 4).alias("default_rate"), "test_size",
        "risk_tier_counts", "tier_avg_pd", "tier_total_el")
    write_json(metrics, out + "/model_metrics")
    return spark.read.json(out + "/model_metrics", schema=metrics.schema)
