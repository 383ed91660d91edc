"""Scores, risk tiers and the scored-loan reports.

Delivered scores may repeat (rescoring, exact copies). The score of a loan
for a model is the one with the latest ``scored_at``; it is picked with a
partially aggregated ``max(struct(scored_at, score))`` keyed by loan and
model, so no repeated key is ever gathered into one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import mean_skipna, round_half_even
from loanbook.operators.profiling import STATUS_LABELS, density_histogram

# Default tier cutoffs on the probability of default.
LOW_CUTOFF = 0.15
MEDIUM_CUTOFF = 0.35
TIERS = ("Low", "Medium", "High")


def latest_scores(scores: DataFrame, model_name: str | None = None) -> DataFrame:
    """loan_id, model_name, default_prob (NULL and NaN kept) from the latest
    score row of each (loan, model)."""
    if model_name is not None:
        scores = scores.where(F.col("model_name") == model_name)
    best = F.max(F.struct("scored_at", "score")).alias("_b")
    return (scores.groupBy("loan_id", "model_name").agg(best)
            .select("loan_id", "model_name", F.col("_b.score").alias("default_prob")))


def risk_tier(pd_col: str = "default_prob", low: float = LOW_CUTOFF,
              medium: float = MEDIUM_CUTOFF):
    """'Low' below ``low``, 'Medium' below ``medium``, else 'High' (NULL and
    NaN included); a PD on a cutoff goes to the higher tier."""
    p = F.col(pd_col)
    return (F.when(p < low, F.lit(TIERS[0])).when(p < medium, F.lit(TIERS[1]))
            .otherwise(F.lit(TIERS[2])))


def tier_rank(tier_col: str = "risk_tier"):
    return F.when(F.col(tier_col) == TIERS[0], 0).when(F.col(tier_col) == TIERS[1], 1).otherwise(2)


def labelled_scores(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """model_name, loan_id, label and score for every clean loan scored by a
    model (latest score per model); the input of model evaluation."""
    latest = latest_scores(scores)
    return latest.join(loans.select("loan_id", F.col("loan_status").alias("label")), "loan_id") \
        .select("model_name", "loan_id", "label", F.col("default_prob").alias("score"))


def score_loans(loans: DataFrame, scores: DataFrame, model_name: str,
                low: float = LOW_CUTOFF, medium: float = MEDIUM_CUTOFF) -> DataFrame:
    """Clean loans that the model scored: actual_default, default_prob, tier."""
    latest = latest_scores(scores, model_name).drop("model_name")
    joined = loans.select("loan_id", F.col("loan_status").alias("actual_default")).join(
        latest, "loan_id")
    return joined.select("loan_id", "actual_default", "default_prob",
                         risk_tier("default_prob", low, medium).alias("risk_tier"))


def attach_context(scored: DataFrame, loans: DataFrame, features: DataFrame) -> DataFrame:
    """Raw amount, rate and income (NULLs kept) and the prepared term."""
    return (scored.select("loan_id")
            .join(loans.select("loan_id", "loan_amnt", "int_rate", "annual_inc"), "loan_id", "left")
            .join(features.select("loan_id", "term_num"), "loan_id", "left"))


def risk_tier_summary(priced: DataFrame) -> DataFrame:
    """Per tier with loans, Low to High: Count (non-NULL amounts), Avg_Loan,
    Avg_PD and Actual_Default_Rate, each rounded to 3 dp."""
    agg = priced.groupBy("risk_tier").agg(
        F.count("loan_amnt").alias("Count"),
        mean_skipna("loan_amnt").alias("Avg_Loan"),
        mean_skipna("default_prob").alias("Avg_PD"),
        F.avg(F.col("actual_default").cast("double")).alias("Actual_Default_Rate"))
    return agg.select(
        "risk_tier", "Count",
        *[round_half_even(c, 3).alias(c) for c in ("Avg_Loan", "Avg_PD", "Actual_Default_Rate")]
    ).orderBy(tier_rank())


def score_histogram(priced: DataFrame) -> DataFrame:
    cls = (F.when(F.col("actual_default") == 0, F.lit(STATUS_LABELS[0]))
           .when(F.col("actual_default") == 1, F.lit(STATUS_LABELS[1])))
    return density_histogram(priced.withColumn("_class", cls), "_class", "default_prob")


def tier_shares(scored: DataFrame, group_col: str = "model_name") -> DataFrame:
    """Per group and tier: n_loans and its share of the group's loans."""
    counts = scored.groupBy(group_col, "risk_tier").agg(F.count("*").alias("n_loans"))
    totals = scored.groupBy(group_col).agg(F.count("*").alias("_total"))
    return counts.join(totals, group_col).select(
        group_col, "risk_tier", "n_loans", (F.col("n_loans") / F.col("_total")).alias("share"))


def tier_calibration(scored: DataFrame, group_col: str = "model_name") -> DataFrame:
    """Per group and tier: mean PD against the observed default rate."""
    agg = scored.groupBy(group_col, "risk_tier").agg(
        F.count("*").alias("n_loans"), mean_skipna("default_prob").alias("avg_pd"),
        F.avg(F.col("actual_default").cast("double")).alias("default_rate"))
    return agg.withColumn("gap", F.col("avg_pd") - F.col("default_rate"))
