"""Watching delivered files, loans, scores and incoming applications."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import utc_date, utc_week_start
from loanbook.functions.numeric import finite_or_null, mean_skipna
from loanbook.functions.ranking import exact_quantiles
from loanbook.functions.text import NULL_TOKENS, parse_integer_id, parse_number_columns, trim_ws
from loanbook.operators import cleaning as C
from loanbook.operators.scoring import TIERS, risk_tier

DRIFT_NUMBERS = ("loan_amnt", "int_rate", "annual_inc", "dti", "fico_range_low", "revol_util")
DRIFT_TEXTS = ("term", "grade", "emp_length", "home_ownership", "purpose")
DECILES = tuple(k / 10 for k in range(1, 10))
#: Stands in for a share below it, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def score_drift_by_month(scores: DataFrame) -> DataFrame:
    """Per model and UTC month of scoring: loans, mean probability of default and
    the share of each risk tier. A loan counts once a month, with its latest score."""
    month = F.trunc(utc_date("scored_at"), "month").alias("month")
    latest = (scores.groupBy("model_name", month, "loan_id")
              .agg(F.max(F.struct("scored_at", "score")).alias("_s"))
              .select("model_name", "month", F.col("_s.score").alias("score")))
    tier = risk_tier("score")
    return latest.groupBy("model_name", "month").agg(
        F.count("*").alias("n_loans"), mean_skipna("score").alias("mean_pd"),
        *[(F.count_if(tier == name) / F.count("*")).alias(f"{name.lower()}_share") for name in TIERS])


def decision_summary(scored: DataFrame, cutoff: float) -> DataFrame:
    """Per week of submission and channel: applications and amounts asked for,
    split by whether the probability of default is strictly below the cutoff."""
    approved = F.coalesce(F.col("default_prob") < cutoff, F.lit(False))

    def amount(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("loan_amnt"))), F.lit(0.0))

    return scored.groupBy(utc_week_start("received_at").alias("week_start"), "channel").agg(
        F.count("*").alias("n_applications"), F.count_if(approved).alias("n_approved"),
        F.count_if(~approved).alias("n_declined"), amount(F.lit(True)).alias("requested_amount"),
        amount(approved).alias("approved_amount"), amount(~approved).alias("declined_amount"))


def feature_bins(rows: DataFrame, edges: dict[str, Sequence[float]]) -> DataFrame:
    """feature and bin, one row per row and feature. The bin of a number is how
    many edges lie below it, that of a text is the text; NULL stays NULL."""
    def number(name: str) -> Column:
        value = finite_or_null(F.col(name).cast("double"))
        below = reduce(add, [(F.lit(e) < value).cast("int") for e in edges[name]], F.lit(0))
        return F.when(value.isNotNull(), below).cast("string")

    bins = [F.struct(F.lit(c).alias("feature"), number(c).alias("bin")) for c in DRIFT_NUMBERS]
    bins += [F.struct(F.lit(c).alias("feature"), F.col(c).alias("bin")) for c in DRIFT_TEXTS]
    return rows.select(F.explode(F.array(*bins)).alias("_b")).select("_b.*")


def feature_drift(base: DataFrame, incoming: DataFrame) -> DataFrame:
    """Population stability index of each feature of ``incoming`` against ``base``.

    Numbers are cut at the deciles of ``base``. A feature has
    sum((a - b) * ln(a / b)) over its bins, with b and a the bin's shares in the
    two tables. Without rows in one of them the index is NULL."""
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), finite_or_null(F.col(c).cast("double")).alias("value"))
        for c in DRIFT_NUMBERS])).alias("_v")
    deciles = exact_quantiles(base.select(values).select("_v.*").where("value is not null"),
                              "feature", "value", DECILES, interpolate=False)
    edges = {c: [deciles[c][p] for p in DECILES] if c in deciles else [] for c in DRIFT_NUMBERS}
    both = feature_bins(base, edges).withColumn("_new", F.lit(0)).unionByName(
        feature_bins(incoming, edges).withColumn("_new", F.lit(1)))
    counts = both.groupBy("feature", "bin").agg(
        F.count_if(F.col("_new") == 0).alias("_b"), F.count_if(F.col("_new") == 1).alias("_a"))
    # Every row has one bin of each feature.
    n_base, n_incoming = base.count(), incoming.count()
    shares = counts.withColumns({"_b": F.try_divide("_b", F.lit(n_base)), "_a": F.try_divide("_a", F.lit(n_incoming))})
    a, b = (F.when(F.col(c) < LEAST_SHARE, LEAST_SHARE).otherwise(F.col(c)) for c in ("_a", "_b"))

    def missing(share: str, n: int) -> Column:
        return F.coalesce(F.max(F.when(F.col("bin").isNull(), F.col(share))), F.lit(0.0 if n else None).cast("double"))

    return shares.groupBy("feature").agg(
        F.sum((a - b) * F.ln(a / b)).alias("psi"), missing("_b", n_base).alias("missing_loans"),
        missing("_a", n_incoming).alias("missing_applications"))


def audit_files(exports: DataFrame) -> DataFrame:
    """One row for each delivered file: lines lost or repeated, loan lines with
    an unknown status, and number fields that hold unreadable text.

    Lines are counted by file and number first, so copies collapse in the tasks
    that read them and a very large file is spread over many tasks."""
    numbers = (*C.NUMERIC_COLUMNS, *C.PERCENT_COLUMNS)
    given = {f"given_{c}": ~F.coalesce(trim_ws(c), F.lit("")).isin(*NULL_TOKENS) for c in numbers}
    status = F.coalesce(trim_ws("loan_status"), F.lit(""))
    rows = exports.withColumns(given | {
        "is_loan": parse_integer_id("id").isNotNull(),
        "unknown": C.label_status_expr().isNull() & ~status.isin(*C.OPEN_STATUSES)})
    parsed = parse_number_columns(rows, C.NUMERIC_COLUMNS, C.PERCENT_COLUMNS, keep=[*C.ROW_KEY, "is_loan", "unknown", *given])
    unreadable = sum((F.col(f"given_{c}") & F.col(c).isNull()).cast("int") for c in numbers)
    lines = parsed.select(*C.ROW_KEY, F.struct("is_loan", "unknown", unreadable.alias("unreadable")).alias("line")) \
        .groupBy(*C.ROW_KEY).agg(F.count("*").alias("times"), F.max("line").alias("line"))
    loans = F.col("line.is_loan")
    return lines.groupBy("source_file").agg(
        F.count("*").alias("n_lines"), (F.sum("times") - F.count("*")).alias("n_repeated"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") > 0)).alias("n_missing_lines"),
        F.count_if(loans).alias("n_loans"), F.count_if(loans & F.col("line.unknown")).alias("n_unknown_status"),
        F.coalesce(F.sum(F.when(loans, F.col("line.unreadable"))), F.lit(0)).cast("bigint").alias("n_unreadable"))


def default_timing(exports: DataFrame) -> DataFrame:
    """For each grade and number of months after issue, the loans observed that
    long, those that default or are repaid then, and the shares of the grade that
    have ended either way. Open loans count for as long as they were observed."""
    months = C.month_number_expr("last_pymnt_d") - C.month_number_expr("issue_d")
    loans = C.latest_clean_rows(exports, extra={
        "months": months, "open": F.coalesce(trim_ws("loan_status").isin(*C.OPEN_STATUSES), F.lit(False))})
    counts = loans.where((F.col("months") >= 0) & F.col("grade").isin(*"ABCDEFG") & (F.col("loan_status").isNotNull() | F.col("open"))) \
        .groupBy("grade", "months").agg(F.count("*").alias("n"), F.count_if(F.col("loan_status") == 1).alias("n_defaults"),
                                        F.count_if(F.col("loan_status") == 0).alias("n_repaid"))
    # From here on there is one row for each grade and month.
    by_month = Window.partitionBy("grade").orderBy("months")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    left = 1 - (F.col("n_defaults") + F.col("n_repaid")) / F.col("n_at_risk")

    def product(window):
        return F.aggregate(F.collect_list("left").over(window), F.lit(1.0), lambda total, x: total * x)

    curve = counts.withColumn("n_at_risk", F.sum("n").over(Window.partitionBy("grade").orderBy(F.desc("months")))) \
        .withColumn("left", left).withColumns({"open_share": product(by_month), "before": product(earlier)})
    shares = {f"{kind}_share": F.sum(F.col("before") * F.col(f"n_{column}") / F.col("n_at_risk")).over(by_month)
              for kind, column in (("default", "defaults"), ("repaid", "repaid"))}
    return curve.withColumns(shares).where("n_defaults + n_repaid > 0").select(
        "grade", "months", "n_at_risk", "n_defaults", "n_repaid", "open_share", "default_share", "repaid_share")
