"""Profiling of the clean loan table: sizes, gaps, distributions, rates and
correlations. Each report is one or two aggregations over the table; only
per-class or per-column summaries are ever brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import round_half_even
from loanbook.functions.ranking import exact_quantiles
from loanbook.operators.cleaning import LOAN_COLUMN_NAMES
from loanbook.operators.features import FEATURES, LABEL

# Outcome class names shown for the 0/1 label.
STATUS_LABELS = {0: "Fully paid", 1: "Default"}
GRADES = ("A", "B", "C", "D", "E", "F", "G")
HIST_BINS = 40
INCOME_CLAMP = (0.0, 200_000.0)
WHISKER = 1.5


def status_label(label_col: str = LABEL):
    return (F.when(F.col(label_col) == 0, F.lit(STATUS_LABELS[0]))
            .when(F.col(label_col) == 1, F.lit(STATUS_LABELS[1])))


def dataset_summary(loans: DataFrame, columns=LOAN_COLUMN_NAMES) -> DataFrame:
    """One row: rows, loan columns, default rate and missing cells."""
    missing = sum((F.count_if(F.col(c).isNull()) for c in columns), F.lit(0))
    return loans.agg(F.count("*").alias("n_rows"),
                     F.lit(len(columns)).cast("int").alias("n_columns"),
                     F.avg(LABEL).alias("default_rate"),
                     missing.cast("bigint").alias("missing_cells"))


def missing_value_report(loans: DataFrame, columns=LOAN_COLUMN_NAMES) -> DataFrame:
    """Per column with gaps: missing_count and missing_pct (2 dp, halves to
    even), highest share first, ties by name."""
    counts = loans.agg(F.count("*").alias("_n"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("missing_count")) for c in columns]))
        .alias("_kv")).select("_n", "_kv.*")
    return (stacked.where(F.col("missing_count") > 0)
            .select("column", "missing_count",
                    round_half_even(F.col("missing_count") * 100.0 / F.col("_n"), 2)
                    .alias("missing_pct"))
            .orderBy(F.desc("missing_pct"), "column"))


def density_histogram(df: DataFrame, class_col: str, value_col: str,
                      bins: int = HIST_BINS, clamp: tuple | None = None) -> DataFrame:
    """Per class, an equal-width density histogram over the class's own range.

    NULL values are left out before any clamping. A constant class widens to
    [v - 0.5, v + 0.5]; the maximum falls in the last bin; empty bins are
    kept with n = 0. density = n / (class rows x width)."""
    x = F.col(value_col).cast("double")
    rows = df.select(F.col(class_col).alias("class"), x.alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x") & F.col("class").isNotNull())
    if clamp is not None:
        rows = rows.withColumn("x", F.least(F.greatest(F.col("x"), F.lit(clamp[0])), F.lit(clamp[1])))
    stats = rows.groupBy("class").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"),
                                      F.count("*").alias("total"))
    stats = stats.select(
        "class", "total",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    # One row per class: broadcast to the scan, no shuffle of the rows.
    binned = rows.join(F.broadcast(stats), "class").select(
        "class", F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")),
                         F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("class", "bin").agg(F.count("*").alias("n"))
    grid = stats.select("class", "lo", "width", "total",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["class", "bin"], "left").select(
        "class", "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / (F.col("total") * F.col("width"))).alias("density"))
    return out


def income_histogram(loans: DataFrame) -> DataFrame:
    return density_histogram(loans.withColumn("_class", status_label()), "_class", "annual_inc",
                             clamp=INCOME_CLAMP)


def loan_amount_histogram(loans: DataFrame) -> DataFrame:
    return density_histogram(loans.withColumn("_class", status_label()), "_class", "loan_amnt")


def box_stats(df: DataFrame, class_col: str, value_col: str) -> DataFrame:
    """Per class: n, interpolated quartiles, whiskers at the furthest values
    within 1.5 IQR of the box, and the number of values beyond them."""
    rows = df.select(F.col(class_col).alias("class"), F.col(value_col).cast("double").alias("x")) \
        .where(F.col("x").isNotNull() & ~F.isnan("x") & F.col("class").isNotNull())
    q = exact_quantiles(rows, "class", "x", [0.25, 0.5, 0.75])
    spark = df.sparkSession
    qrows = [(g, v["n"], v[0.25], v[0.5], v[0.75]) for g, v in q.items() if v["n"] > 0]
    qdf = spark.createDataFrame(qrows, "class string, n long, q1 double, median double, q3 double")
    qdf = qdf.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - WHISKER * F.col("iqr")
    hi_fence = F.col("q3") + WHISKER * F.col("iqr")
    whiskers = (rows.join(F.broadcast(qdf), "class").groupBy("class").agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("whisker_high")))
    bounded = rows.join(F.broadcast(whiskers), "class").groupBy("class").agg(
        F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high")))
        .alias("n_outliers"))
    return (qdf.join(whiskers, "class").join(bounded, "class")
            .select("class", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "n_outliers"))


def int_rate_box_stats(loans: DataFrame) -> DataFrame:
    return box_stats(loans.withColumn("_class", status_label()), "_class", "int_rate")


def approx_quartiles(loans: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of int_rate per class (rank error 1/accuracy)."""
    rows = loans.withColumn("class", status_label()).where(
        F.col("class").isNotNull() & F.col("int_rate").isNotNull() & ~F.isnan("int_rate"))
    q = F.percentile_approx("int_rate", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("class").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "class", "n", F.col("_q")[0].alias("q1_approx"), F.col("_q")[1].alias("median_approx"),
        F.col("_q")[2].alias("q3_approx"))


def approx_medians(loans: DataFrame, columns, accuracy: int = 10_000) -> DataFrame:
    """Per column: exact non-NULL count and an approximate median."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]))
    long = loans.select(stack.alias("_kv")).select("_kv.*").where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    return long.groupBy("column").agg(
        F.count("*").alias("n_nonnull"),
        F.percentile_approx("v", 0.5, accuracy).alias("median_approx"))


def default_rate_by(loans: DataFrame, key: str, keep=None, null_group: bool = False) -> DataFrame:
    """Default rate per value of ``key`` (level 'group') and over all loans
    (level 'overall'); ``keep`` restricts the groups shown, not the total.
    NULL keys count in the overall rate, and form a group with ``null_group``."""
    rolled = loans.rollup(key).agg(F.grouping(key).alias("_total"),
                                   F.count("*").alias("n_loans"),
                                   F.avg(LABEL).alias("default_rate"))
    groups = rolled.where((F.col("_total") == 0) & (F.lit(null_group) | F.col(key).isNotNull()))
    if keep is not None:
        groups = groups.where(F.col(key).isin(list(keep)))
    out = groups.select(F.lit("group").alias("level"), key, "n_loans", "default_rate").unionByName(
        rolled.where(F.col("_total") == 1).select(
            F.lit("overall").alias("level"), F.lit(None).cast(loans.schema[key].dataType).alias(key),
            "n_loans", "default_rate"))
    return out.orderBy(F.col(key).asc_nulls_last())


def default_rate_by_emp_length(loans: DataFrame) -> DataFrame:
    return default_rate_by(loans, "emp_length")


def default_rate_by_grade(loans: DataFrame) -> DataFrame:
    return default_rate_by(loans, "grade", keep=GRADES)


def default_rate_by_purpose(loans: DataFrame) -> DataFrame:
    return default_rate_by(loans, "purpose")


def default_rate_by_issue_year(loans: DataFrame) -> DataFrame:
    return default_rate_by(loans, "issue_year", null_group=True)


def default_rate_by_state(loans: DataFrame) -> DataFrame:
    """The rates by state with each state's share of the book."""
    rates = default_rate_by(loans, "addr_state", null_group=True)
    total = F.sum(F.when(F.col("level") == "overall", F.col("n_loans"))).over(Window.partitionBy(F.lit(1)))
    return rates.select("level", "addr_state", "n_loans", (F.col("n_loans") / total).alias("loan_share"), "default_rate")


def correlation_matrix(features: DataFrame, variables=(*FEATURES, LABEL)) -> DataFrame:
    """Pearson correlation of every pair (a after b in ``variables``) over the
    rows where both are present; NULL for a constant side or < 2 rows.

    When no variable has a gap (one counting pass checks), MLlib computes the
    whole matrix in one tree aggregation of the Gram matrix; otherwise each
    pair's co-moments are aggregated over its complete rows."""
    variables = list(variables)
    pairs = [(variables[i], variables[j]) for i in range(len(variables)) for j in range(i)]
    gaps = features.agg(F.count("*").alias("_n"), *[
        F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c)
        for c in variables]).first()
    if gaps["_n"] >= 2 and not any(gaps[c] for c in variables):
        return _dense_correlations(features, variables, pairs)
    return _pairwise_correlations(features, pairs)


def _dense_correlations(features: DataFrame, variables, pairs) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    vec = VectorAssembler(inputCols=variables, outputCol="_v").transform(
        features.select(*[F.col(c).cast("double").alias(c) for c in variables]))
    m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    index = {c: i for i, c in enumerate(variables)}
    rows = []
    for a, b in pairs:
        v = float(m[index[a], index[b]])
        rows.append((a, b, None if v != v else max(-1.0, min(1.0, v))))
    return features.sparkSession.createDataFrame(rows, "a string, b string, corr double")


def _pairwise_correlations(features: DataFrame, pairs) -> DataFrame:
    aggs = []
    for k, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"n{k}"), F.regr_sxy(ya, xb).alias(f"sxy{k}"),
                 F.regr_sxx(ya, xb).alias(f"sxx{k}"), F.regr_syy(ya, xb).alias(f"syy{k}")]
    sums = features.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"n{k}"), F.col(f"sxy{k}"), F.col(f"sxx{k}"), F.col(f"syy{k}"))
        corr = F.when((n >= 2) & (sxx > 0) & (syy > 0),
                      F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), corr.alias("corr")))
    return sums.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
