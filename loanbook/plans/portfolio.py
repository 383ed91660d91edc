"""Scoring, evaluation, pricing and approval-policy jobs.

They read the clean loans (from the exports) and the delivered default
scores. Unless stated, pricing uses the forest model's scores and a 40%
recovery rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.numeric import round_half_even
from loanbook.operators import evaluation as EV
from loanbook.operators import features as FE
from loanbook.operators import losses as LO
from loanbook.operators import monitoring as MN
from loanbook.operators import portfolio as PO
from loanbook.operators import scoring as SC
from loanbook.plans.features import feature_table
from loanbook.operators.cleaning import clean_loans, issue_year_expr
from loanbook.plans.ingest import clean_loan_table, is_new_batch
from loanbook.session import materialize, output_dir
from loanbook.sources.stored import StoredFolder, stored_output
from loanbook.sources.tables import read_exports, read_scores

FOREST = "forest_2019q1"
LOGISTIC = "logistic_2019q1"
SENSITIVITY_RATES = (0.2, 0.3, 0.4, 0.5, 0.6)

PRICED_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()), T.StructField("loan_amnt", T.DoubleType()),
    T.StructField("int_rate", T.DoubleType()), T.StructField("term_num", T.IntegerType()),
    T.StructField("actual_default", T.IntegerType()), T.StructField("default_prob", T.DoubleType()),
    T.StructField("risk_tier", T.StringType()), T.StructField("LGD", T.DoubleType()),
    T.StructField("EL", T.DoubleType()), T.StructField("revenue_est", T.DoubleType()),
])
SWEEP_SCHEMA = T.StructType([
    T.StructField("threshold", T.DoubleType()), T.StructField("n_approved", T.LongType()),
    T.StructField("approval_rate", T.DoubleType()), T.StructField("n_defaults", T.LongType()),
    T.StructField("total_el", T.DoubleType()), T.StructField("total_revenue", T.DoubleType()),
    T.StructField("net_profit", T.DoubleType()),
])
METRICS_SCHEMA = T.StructType([
    T.StructField("data_source", T.StringType()), T.StructField("nrows_used", T.LongType()),
    T.StructField("logistic_regression", T.StructType([T.StructField("auc", T.DoubleType())])),
    T.StructField("random_forest", T.StructType([T.StructField("auc", T.DoubleType())])),
    T.StructField("optimal_threshold", T.DoubleType()),
    T.StructField("optimal_approval_rate", T.DoubleType()),
    T.StructField("estimated_net_profit", T.DoubleType()),
    T.StructField("dataset_size", T.LongType()), T.StructField("default_rate", T.DoubleType()),
    T.StructField("test_size", T.LongType()),
    T.StructField("risk_tier_counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("tier_avg_pd", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("tier_total_el", T.MapType(T.StringType(), T.DoubleType())),
])


# ------------------------------------------------------------ inputs

def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.labelled_scores(clean_loan_table(spark, data_dir), read_scores(spark, data_dir))


def scored_inputs(loans: DataFrame, scores: DataFrame, model_name: str | None) -> DataFrame:
    """Clean loans joined to the latest score of one model (or of every
    model, keeping model_name) with the fields pricing needs."""
    latest = SC.latest_scores(scores, model_name)
    base = loans.select("loan_id", "loan_amnt", "int_rate", FE.term_num().alias("term_num"),
                        F.col("loan_status").alias("actual_default"))
    joined = base.join(latest, "loan_id")
    cols = ["loan_id", "loan_amnt", "int_rate", "term_num", "actual_default", "default_prob",
            SC.risk_tier().alias("risk_tier")]
    if model_name is None:
        cols.insert(0, "model_name")
    return joined.select(*cols)


def priced_loans(spark: SparkSession, data_dir: str, model_name: str | None = FOREST,
                 recovery_rate: float = PO.RECOVERY_RATE) -> DataFrame:
    loans = clean_loan_table(spark, data_dir)
    scored = scored_inputs(loans, read_scores(spark, data_dir), model_name)
    return PO.price(scored, recovery_rate)


# -------------------------------------------------------- evaluation

def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.roc_auc(labelled_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.average_precision(labelled_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.classification_report(labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.roc_curve(labelled_scores(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.evaluate_models(labelled_scores(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.binned_roc_auc(labelled_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.confusion_counts(labelled_scores(spark, data_dir))


# ------------------------------------------------------------ scoring

def score_loans(spark: SparkSession, data_dir: str, model_name: str = FOREST) -> DataFrame:
    return SC.score_loans(clean_loan_table(spark, data_dir), read_scores(spark, data_dir),
                          model_name)


def assign_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered (loan, model) score, orphans included, with its tier."""
    latest = SC.latest_scores(read_scores(spark, data_dir))
    return latest.select("loan_id", "model_name", "default_prob",
                         SC.risk_tier().alias("risk_tier"))


def attach_context(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = clean_loan_table(spark, data_dir)
    scored = SC.score_loans(loans, read_scores(spark, data_dir), FOREST)
    return SC.attach_context(scored, loans, feature_table(spark, data_dir))


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_loans(spark, data_dir).select("loan_id", "LGD", "EL")


def revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_loans(spark, data_dir).select("loan_id", "revenue_est")


def price_scored_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the forest-scored loans and write the scored loan table."""
    path = output_dir(spark, "scored_loans")
    priced_loans(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.risk_tier_summary(priced_loans(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.score_histogram(priced_loans(spark, data_dir))


def tier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.tier_shares(priced_loans(spark, data_dir, model_name=None))


def tier_calibration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.tier_calibration(priced_loans(spark, data_dir, model_name=None))


# -------------------------------------------------------- approval policy

def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.threshold_sweep(priced_loans(spark, data_dir))


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.optimal_threshold(threshold_sweep(spark, data_dir))


def tier_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.tier_business_summary(priced_loans(spark, data_dir))


def tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.tier_metrics(priced_loans(spark, data_dir))


def business_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.business_curves(threshold_sweep(spark, data_dir))


def sweep_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.threshold_sweep(priced_loans(spark, data_dir, model_name=None), ["model_name"])


def stressed_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep with every PD doubled and capped at 1 (NULL and NaN kept)."""
    loans = clean_loan_table(spark, data_dir)
    scored = scored_inputs(loans, read_scores(spark, data_dir), FOREST)
    p = F.col("default_prob")
    stressed = scored.withColumn("default_prob",
                                 F.when(p.isNull() | F.isnan(p), p).otherwise(F.least(2 * p, F.lit(1.0))))
    return PO.mark_optimal(PO.threshold_sweep(PO.price(stressed))).orderBy("threshold")


def recovery_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimal cutoff and profit for each assumed recovery rate; one sweep
    pass grouped by the rate."""
    loans = clean_loan_table(spark, data_dir)
    scored = scored_inputs(loans, read_scores(spark, data_dir), FOREST)
    rates = F.explode(F.array(*[F.lit(float(r)) for r in SENSITIVITY_RATES])).alias("recovery_rate")
    per_rate = scored.select("*", rates).withColumns({
        "LGD": 1 - F.col("recovery_rate"),
        "EL": F.col("default_prob") * (1 - F.col("recovery_rate")) * F.col("loan_amnt"),
        "revenue_est": PO.revenue_estimate(),
    })
    best = PO.optimal_threshold(PO.threshold_sweep(per_rate, ["recovery_rate"]), ["recovery_rate"])
    return best.select("recovery_rate", "threshold", "n_approved", "approval_rate", "total_el",
                       "net_profit").orderBy("recovery_rate")


def compare_model_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    auc = EV.roc_auc(labelled_scores(spark, data_dir)).select("model_name", "roc_auc")
    best = PO.optimal_threshold(sweep_by_model(spark, data_dir), ["model_name"])
    return auc.join(best, "model_name", "right").select(
        "model_name", "roc_auc", "threshold", "approval_rate", "n_defaults", "net_profit")


def approval_cutoff(spark: SparkSession, data_dir: str) -> float:
    """The most profitable cutoff of the forest-priced loan book."""
    return float(PO.optimal_threshold(PO.threshold_sweep(priced_loans(spark, data_dir))).first()["threshold"])


def calibrated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest-scored loans with ``calibrated_prob``."""
    loans = clean_loan_table(spark, data_dir)
    return PO.calibrate(scored_inputs(loans, read_scores(spark, data_dir), FOREST),
                        loans.agg(F.avg("loan_status")).first()[0])


def calibrate_scored_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio priced with probabilities corrected to the real share of
    defaults; the delivered models saw as many defaults as repayments."""
    corrected = calibrated_loans(spark, data_dir) \
        .withColumnsRenamed({"default_prob": "delivered_prob", "calibrated_prob": "default_prob"})
    return PO.price(corrected).select(
        "loan_id", F.col("delivered_prob").alias("default_prob"), F.col("default_prob").alias("calibrated_prob"),
        SC.risk_tier().alias("risk_tier"), "EL", "revenue_est")


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the portfolio can lose when many loans default together, at
    four confidences, beside the loss expected on average."""
    return LO.loss_distribution(calibrated_loans(spark, data_dir), "calibrated_prob")


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return MN.score_drift_by_month(read_scores(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str, priced: DataFrame | None = None,
                sweep: DataFrame | None = None) -> DataFrame:
    """One record of the scoring run: both delivered models' AUC, the chosen
    cutoff, profit, sizes and the tier maps. A caller that already priced
    the loans or swept the cutoffs passes them in."""
    return metrics_record(clean_loan_table(spark, data_dir), read_scores(spark, data_dir), priced, sweep)


def metrics_record(loans: DataFrame, scores: DataFrame, priced: DataFrame | None = None,
                   sweep: DataFrame | None = None) -> DataFrame:
    """The record of :func:`run_metrics` for given clean loans and scores."""
    if priced is None:
        priced = PO.price(scored_inputs(loans, scores, FOREST))
    auc = EV.roc_auc(SC.labelled_scores(loans, scores)).agg(
        F.max(F.when(F.col("model_name") == LOGISTIC, F.col("roc_auc"))).alias("_lr"),
        F.max(F.when(F.col("model_name") == FOREST, F.col("roc_auc"))).alias("_rf"))
    best = PO.optimal_threshold(sweep if sweep is not None else PO.threshold_sweep(priced))
    sizes = loans.agg(F.count("*").alias("dataset_size"),
                      F.avg(F.col("loan_status").cast("double")).alias("_dr"))
    test = priced.agg(F.count("*").alias("test_size"))
    maps = PO.tier_maps(PO.tier_metrics(priced))
    one = F.lit(1)
    parts = [auc, best, sizes, test, maps]
    row = parts[0].withColumn("_k", one)
    for part in parts[1:]:
        # Every part is a single-row aggregate; they meet on a constant key.
        row = row.join(part.withColumn("_k", one), "_k")
    return row.select(
        F.lit("loan_exports").alias("data_source"), F.lit(None).cast("bigint").alias("nrows_used"),
        F.struct(round_half_even("_lr", 4).alias("auc")).alias("logistic_regression"),
        F.struct(round_half_even("_rf", 4).alias("auc")).alias("random_forest"),
        round_half_even("threshold", 4).alias("optimal_threshold"),
        round_half_even("approval_rate", 4).alias("optimal_approval_rate"),
        round_half_even("net_profit", 2).alias("estimated_net_profit"),
        "dataset_size", round_half_even("_dr", 4).alias("default_rate"), "test_size",
        "risk_tier_counts", "tier_avg_pd", "tier_total_el")


def approval_policy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep, choose the cutoff and write the sweep, the tier summary and the
    run record; returns the chosen policy."""
    priced = priced_loans(spark, data_dir).cache()
    sweep = PO.threshold_sweep(priced).cache()
    write_csv(sweep.coalesce(1).sortWithinPartitions("threshold"),
              output_dir(spark, "threshold_sweep"))
    write_csv(PO.tier_business_summary(priced).coalesce(1), output_dir(spark, "tier_summary"))
    write_json(run_metrics(spark, data_dir, priced, sweep), output_dir(spark, "model_metrics"))
    return PO.policy_summary(clean_loan_table(spark, data_dir), sweep)


def backtest_approval_policy(spark: SparkSession, data_dir: str, test_from: int = 2016) -> DataFrame:
    """Choose the cutoff on loans issued before ``test_from`` and compare, before
    and after, the profit that the scores promise with what the outcomes gave."""
    loans = materialize(clean_loans(read_exports(spark, data_dir), extra={"issue_year": issue_year_expr()}), "loans-by-year")
    part = F.when(F.col("issue_year") < test_from, "choice").otherwise("test")
    years = loans.where("issue_year is not null").select("loan_id", part.alias("part"))
    priced = materialize(PO.price(scored_inputs(loans, read_scores(spark, data_dir), FOREST)).join(years, "loan_id"), "priced-parts")
    best = PO.optimal_threshold(PO.threshold_sweep(priced.where("part = 'choice'"))).first()
    cutoff = float(best["threshold"]) if best else PO.SWEEP_LOW
    approved = F.coalesce(F.col("default_prob") < cutoff, F.lit(False))  # NaN is above every cutoff

    def total(value):
        return F.coalesce(F.sum(F.when(approved, value)), F.lit(0.0))

    results = priced.groupBy("part").agg(
        F.count("*").alias("n_loans"), F.count_if(approved).alias("n_approved"),
        (total(F.col("revenue_est")) - total(F.col("EL"))).alias("promised_profit"),
        (total(PO.revenue_estimate("actual_default")) - total(PO.expected_loss("actual_default"))).alias("realised_profit"))
    both = spark.createDataFrame([("choice",), ("test",)], "part string")
    return both.join(results, "part", "left").fillna(0).select(
        "part", round_half_even(F.lit(cutoff), 4).alias("threshold"), "n_loans", "n_approved",
        F.when(F.col("n_loans") > 0, F.col("n_approved") / F.col("n_loans")).alias("approval_rate"),
        "promised_profit", "realised_profit")


# ------------------------------------------------------------ published runs

def publish_portfolio(loans: DataFrame, scores: DataFrame, output: StoredFolder) -> DataFrame:
    """Price the loans and publish the scored loans, the cutoff sweep and the
    metrics record together, in place of the former run. Readers of ``output``
    find one complete run at any time. Returns the published loans."""
    def write(folder: str) -> None:
        priced = materialize(PO.price(scored_inputs(loans, scores, FOREST)), "scored-loans", path=f"{folder}/scored_loans")
        sweep = materialize(PO.threshold_sweep(priced), "sweep")
        write_csv(sweep.coalesce(1).sortWithinPartitions("threshold"), f"{folder}/threshold_sweep")
        write_json(metrics_record(loans, scores, priced, sweep), f"{folder}/model_metrics")

    return loans.sparkSession.read.parquet(f"{output.replace(write)}/scored_loans")


def portfolio_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loans whose published row differs between two runs: added, removed or changed."""
    columns = [c for c in after.columns if c != "loan_id"]
    sides = [df.select("loan_id", F.struct(*columns).alias(name)) for df, name in ((before, "old"), (after, "new"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed") \
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return sides[0].join(sides[1], "loan_id", "full").withColumn("change", change).where("change is not null").select(
        "loan_id", "change", F.col("old.actual_default").alias("default_before"), F.col("old.EL").alias("el_before"),
        F.col("new.actual_default").alias("default_after"), F.col("new.EL").alias("el_after"))


def republish_portfolio_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run over the exports delivered before April 2019, replace it by
    the run over all of them, and list the loans that differ."""
    exports, scores = read_exports(spark, data_dir), read_scores(spark, data_dir)
    output = StoredFolder(spark, output_dir(spark, "published_portfolio"))
    early = materialize(clean_loans(exports.where(~is_new_batch())), "early-loans")
    before = publish_portfolio(early, scores, output)
    return portfolio_changes(before, publish_portfolio(clean_loan_table(spark, data_dir), scores, output))


# ------------------------------------------------------------ sinks

def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row into a new folder (see ``output_dir``)."""
    df.write.option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines that keep NULL fields (Spark leaves them out by default)."""
    df.coalesce(1).write.option("ignoreNullFields", False).json(path)


def write_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every priced loan to a CSV folder with a header, read back. The folder
    replaces the previous output in one step."""
    priced = priced_loans(spark, data_dir).select(*PRICED_SCHEMA.fieldNames())
    return read_csv(spark, stored_output(spark, "scored_loans_csv").replace(lambda path: write_csv(priced, path)), PRICED_SCHEMA)


def write_sweep_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep as one CSV file in threshold order, read back."""
    sweep = threshold_sweep(spark, data_dir).select(*SWEEP_SCHEMA.fieldNames()).coalesce(1).sortWithinPartitions("threshold")
    return read_csv(spark, stored_output(spark, "threshold_sweep_csv").replace(lambda path: write_csv(sweep, path)), SWEEP_SCHEMA)


def write_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = run_metrics(spark, data_dir)
    path = stored_output(spark, "model_metrics_json").replace(lambda path: write_json(metrics, path))
    return spark.read.schema(METRICS_SCHEMA).json(path)
