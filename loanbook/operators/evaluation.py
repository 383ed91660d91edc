"""Evaluation of default scores against observed outcomes.

Every metric starts from one table: per model and distinct score, the number
of defaults ``p`` and repaid loans ``n``, with running totals ``tp`` and
``fp`` from the highest score down. The running totals come from
:func:`loanbook.functions.ranking.running_totals`, so no model's scores are
ever gathered into one task, however many distinct scores there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.ranking import running_totals
from loanbook.session import materialize

CUTOFF = 0.5
CLASS_NAMES = {0: "Paid", 1: "Default"}


def usable(labelled: DataFrame, score_col: str = "score") -> DataFrame:
    """Rows with a real score (NULL and NaN are left out)."""
    return labelled.where(F.col(score_col).isNotNull() & ~F.isnan(score_col))


def score_counts(labelled: DataFrame, group_col: str = "model_name", label_col: str = "label",
                 score_col: str = "score") -> DataFrame:
    """Per group and distinct score: defaults p and repaid loans n. Rows without
    a real score count nothing and stand under a NULL score, so that every
    group has a row. Written once, since the running totals read it often."""
    real = F.col(score_col).isNotNull() & ~F.isnan(score_col)
    return materialize(
        labelled.groupBy(group_col, F.when(real, F.col(score_col)).alias(score_col))
        .agg(F.count_if(real & (F.col(label_col) == 1)).alias("p"),
             F.count_if(real & (F.col(label_col) == 0)).alias("n")), "score-counts")


def score_table(counts: DataFrame, group_col: str = "model_name", score_col: str = "score") -> DataFrame:
    """:func:`score_counts` with the running tp, fp (score >= s) and rank of
    each score; they are NULL for a NULL score."""
    scored = F.col(score_col).isNotNull()
    cum = running_totals(counts.where(scored).withColumn("k", F.lit(1)), [group_col], [score_col],
                         ["p", "n", "k"], descending=True)
    return (cum.withColumnsRenamed({"p_cum": "tp", "n_cum": "fp", "k_cum": "rank"})
            .unionByName(counts.where(~scored), allowMissingColumns=True))


def precision_step() -> Column:
    """One score's part of the average precision; in doubles, as the product of
    two counts can pass the range of a bigint."""
    return F.try_divide(F.col("p").cast("double") * F.col("tp"), F.col("tp") + F.col("fp"))


def roc_auc(labelled: DataFrame, group_col: str = "model_name", label_col: str = "label",
            score_col: str = "score") -> DataFrame:
    """Per group: n_pos, n_neg and the ROC AUC, ties counting one half.

    AUC = sum over distinct scores of n_s * (tp_s - p_s / 2) / (P * N)."""
    table = score_table(score_counts(labelled, group_col, label_col, score_col), group_col, score_col)
    sums = table.groupBy(group_col).agg(
        F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)).alias("_area"),
        F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return sums.select(group_col, F.col("n_pos").cast("bigint").alias("n_pos"),
                       F.col("n_neg").cast("bigint").alias("n_neg"), auc.alias("roc_auc"))


def average_precision(labelled: DataFrame, group_col: str = "model_name",
                      label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Step-wise average precision: sum of precision(s) x recall gain(s)."""
    table = score_table(score_counts(labelled, group_col, label_col, score_col), group_col, score_col)
    sums = table.groupBy(group_col).agg(
        F.sum(precision_step()).alias("_s"),
        F.sum("p").alias("_P"))
    return sums.select(group_col, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P"))
                       .alias("average_precision"))


def roc_curve(labelled: DataFrame, group_col: str = "model_name", label_col: str = "label",
              score_col: str = "score") -> DataFrame:
    """Thinned ROC points per group, from (0, 0).

    A point is dropped when its tp and fp steps in both equal its steps out;
    the first and last distinct scores stay. Neighbours are found by joining
    on the running rank, not by a window over the whole group."""
    counts = score_counts(labelled, group_col, label_col, score_col).where(F.col(score_col).isNotNull())
    table = score_table(counts, group_col, score_col).select(
        group_col, F.col(score_col).alias("threshold"), "tp", "fp", "rank")
    prev = table.select(group_col, (F.col("rank") + 1).alias("rank"),
                        F.col("tp").alias("tp_prev"), F.col("fp").alias("fp_prev"))
    nxt = table.select(group_col, (F.col("rank") - 1).alias("rank"),
                       F.col("tp").alias("tp_next"), F.col("fp").alias("fp_next"))
    linked = table.join(prev, [group_col, "rank"], "left").join(nxt, [group_col, "rank"], "left")
    inner = F.col("tp_prev").isNotNull() & F.col("tp_next").isNotNull()
    straight = ((F.col("tp") - F.col("tp_prev") == F.col("tp_next") - F.col("tp")) &
                (F.col("fp") - F.col("fp_prev") == F.col("fp_next") - F.col("fp")))
    kept = linked.where(~(inner & straight)).select(group_col, "threshold", "tp", "fp", "rank")
    totals = counts.groupBy(group_col).agg(F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"))
    origin = totals.select(group_col, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
                           F.lit(0).cast("bigint").alias("rank"))
    points = kept.unionByName(origin)
    # Number the kept points 0.. by rank; per group this is a running count.
    numbered = running_totals(points.withColumn("_one", F.lit(1)), [group_col], ["rank"], ["_one"])
    # One row per model: the class totals are joined without a broadcast
    # hint, so Spark's size-checked join choice decides.
    return numbered.join(totals, group_col).select(
        group_col, (F.col("_one_cum") - 1).cast("int").alias("point"), "threshold",
        F.when(F.col("n_neg") > 0, F.col("fp") / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, F.col("tp") / F.col("n_pos")).alias("tpr"))


def confusion_counts(labelled: DataFrame, group_col: str = "model_name",
                     label_col: str = "label", score_col: str = "score",
                     cutoff: float = CUTOFF) -> DataFrame:
    """tp, fp, fn, tn per group; a score strictly above the cutoff predicts 1."""
    pred = F.col(score_col) > F.lit(cutoff)
    y = F.col(label_col) == 1
    return usable(labelled, score_col).groupBy(group_col).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))


def classification_report(labelled: DataFrame, group_col: str = "model_name",
                          label_col: str = "label", score_col: str = "score",
                          cutoff: float = CUTOFF) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and
    weighted averages; an empty denominator gives 0."""
    cc = confusion_counts(labelled, group_col, label_col, score_col, cutoff)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    # Class 1 ("Default") and class 0 ("Paid") views of the same counts.
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1 = ratio(2 * p1 * r1, p1 + r1)
    f0 = ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    base = cc.select(group_col, p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), s0.alias("s0"),
                     p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), s1.alias("s1"),
                     total.alias("t"), ratio(tp + tn, total).alias("acc"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    c = F.col
    rows = F.array(
        row(CLASS_NAMES[0], c("p0"), c("r0"), c("f0"), c("s0")),
        row(CLASS_NAMES[1], c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), c("acc"), c("t")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2,
            c("t")),
        row("weighted avg", ratio(c("p0") * c("s0") + c("p1") * c("s1"), c("t")),
            ratio(c("r0") * c("s0") + c("r1") * c("s1"), c("t")),
            ratio(c("f0") * c("s0") + c("f1") * c("s1"), c("t")), c("t")))
    return base.select(group_col, F.explode(rows).alias("_r")).select(group_col, "_r.*")


def binned_roc_auc(labelled: DataFrame, group_col: str = "model_name",
                   label_col: str = "label", score_col: str = "score",
                   n_bins: int = 16_384) -> DataFrame:
    """Approximate AUC from equal-width score bins over [0, 1].

    The per-bin table has at most ``n_bins`` rows per group, so its running
    sums are a small window; scores within a bin count as ties."""
    bin_ = F.least(F.greatest(F.floor(F.col(score_col) * n_bins), F.lit(0)),
                   F.lit(n_bins - 1)).cast("int")
    counts = (usable(labelled, score_col).groupBy(group_col, bin_.alias("bin"))
              .agg(F.count_if(F.col(label_col) == 1).alias("p"),
                   F.count_if(F.col(label_col) == 0).alias("n")))
    w = (Window.partitionBy(group_col).orderBy(F.desc("bin"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = counts.withColumn("tp", F.sum("p").over(w))
    sums = cum.groupBy(group_col).agg(
        F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)).alias("_area"),
        F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"))
    return sums.select(group_col, F.col("n_pos").cast("bigint").alias("n_pos"),
                       F.col("n_neg").cast("bigint").alias("n_neg"),
                       F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                              F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg")))
                       .alias("roc_auc_approx"))


def evaluate_models(labelled: DataFrame, group_col: str = "model_name",
                    label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Per group: n, roc_auc, average_precision and ``best`` for the highest
    AUC (ties to the first name in text order)."""
    table = score_table(score_counts(labelled, group_col, label_col, score_col), group_col, score_col)
    sums = table.groupBy(group_col).agg(
        F.sum(F.col("n").cast("double") * (F.col("tp") - F.col("p") / 2.0)).alias("_area"),
        F.sum(precision_step()).alias("_s"),
        F.sum("p").alias("_P"), F.sum("n").alias("_N"))
    out = sums.select(
        group_col, (F.col("_P") + F.col("_N")).cast("bigint").alias("n"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0),
               F.col("_area") / (F.col("_P").cast("double") * F.col("_N"))).alias("roc_auc"),
        F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))
    # One row per model: a tiny window.
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col(group_col))
    return out.withColumn("best", F.row_number().over(w) == 1)
