"""Pricing and approval policy: expected loss, revenue, the cutoff sweep and
the most profitable cutoff.

The sweep never filters the portfolio once per cutoff. Each loan is put in
the bucket of the first cutoff that approves it (a CASE over the sorted
cutoffs, code-generated), the buckets are aggregated in one pass, and a
running sum over at most ``n_steps + 1`` bucket rows per group turns them
into the outcome at every cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import mean_skipna, round_half_even, sum_skipna
from loanbook.operators.scoring import TIERS, tier_rank

RECOVERY_RATE = 0.40
# Default sweep: 50 evenly spaced cutoffs from 0.05 to 0.60, both included.
SWEEP_STEPS = 50
SWEEP_LOW = 0.05
SWEEP_HIGH = 0.60
DEFAULT_TERM_MONTHS = 36

SWEEP_COLUMNS = ("threshold", "n_approved", "approval_rate", "n_defaults", "total_el",
                 "total_revenue", "net_profit")


def expected_loss(pd_col="default_prob", amount="loan_amnt", recovery_rate=RECOVERY_RATE):
    """EL = PD x LGD x amount with LGD = 1 - recovery rate."""
    return F.col(pd_col) * F.lit(1.0 - recovery_rate) * F.col(amount)


def revenue_estimate(pd_col="default_prob", amount="loan_amnt", rate="int_rate", term="term_num"):
    """Interest revenue over the term, discounted by the PD; a missing term
    counts as 36 months."""
    months = F.coalesce(F.col(term).cast("double"), F.lit(float(DEFAULT_TERM_MONTHS)))
    return (F.col(amount) * (F.col(rate) / 100) * (months / 12) * (1 - F.col(pd_col)))


def price(scored: DataFrame, recovery_rate: float = RECOVERY_RATE) -> DataFrame:
    """Add LGD, EL and revenue_est to loans with default_prob, loan_amnt,
    int_rate and term_num."""
    return scored.withColumns({
        "LGD": F.lit(1.0 - recovery_rate),
        "EL": expected_loss(recovery_rate=recovery_rate),
        "revenue_est": revenue_estimate(),
    })


def calibrate(scored: DataFrame, default_rate: float | None) -> DataFrame:
    """Add ``calibrated_prob``: the PD of a model trained with as many defaults as
    repayments, corrected to the real share of defaults."""
    p, r = F.col("default_prob"), F.lit(default_rate).cast("double")
    total = p * r + (1 - p) * (1 - r)
    return scored.withColumn("calibrated_prob", F.when(total != 0, p * r / total))


def sweep_grid(n_steps: int = SWEEP_STEPS, low: float = SWEEP_LOW,
               high: float = SWEEP_HIGH) -> list[float]:
    """``low + i * step`` for i = 0..n-1, the last point exactly ``high``."""
    if n_steps == 1:
        return [float(low)]
    step = (high - low) / (n_steps - 1)
    grid = [low + i * step for i in range(n_steps)]
    grid[-1] = float(high)
    return grid


def first_approving(grid: list[float], pd_col: str = "default_prob"):
    """Index of the first cutoff above the PD (approval is PD < cutoff);
    ``len(grid)`` when none, which is also where NULL and NaN go."""
    p = F.col(pd_col)
    expr = None
    for i, t in enumerate(grid):
        cond = p < F.lit(t)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(grid)))


def threshold_sweep(priced: DataFrame, group_cols=(), n_steps: int = SWEEP_STEPS,
                    low: float = SWEEP_LOW, high: float = SWEEP_HIGH) -> DataFrame:
    """Outcome of approving loans with PD strictly below each cutoff.

    Per group and cutoff: n_approved, approval_rate (over all the group's
    loans), n_defaults, total_el and total_revenue (NULL and NaN skipped, 0
    when none), net_profit = revenue - EL. threshold is shown at 4 dp; the
    comparison uses the unrounded cutoff."""
    group_cols = list(group_cols)
    grid = sweep_grid(n_steps, low, high)
    buckets = (priced.withColumn("_j", first_approving(grid))
               .groupBy(*group_cols, "_j")
               .agg(F.count("*").alias("_n"), F.sum("actual_default").alias("_d"),
                    F.sum(F.when(~F.isnan("EL"), F.col("EL"))).alias("_el"),
                    F.sum(F.when(~F.isnan("revenue_est"), F.col("revenue_est"))).alias("_rev")))
    totals = buckets.groupBy(*group_cols).agg(F.sum("_n").alias("_all"))
    # groups x cutoffs: the grid is joined to each group's total, at most
    # n_steps rows per group, without a cross join.
    grid_rows = totals.select(*group_cols, "_all", F.explode(
        F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(t).alias("_t")) for i, t in enumerate(grid)]))
        .alias("_g")).select(*group_cols, "_all", "_g.*")
    per_cut = grid_rows.join(buckets.withColumnRenamed("_j", "_i"), [*group_cols, "_i"], "left")
    w = (Window.partitionBy(*group_cols).orderBy("_i")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = per_cut.select(
        *group_cols, "_i", "_t", "_all",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("n_approved"),
        F.coalesce(F.sum("_d").over(w), F.lit(0)).alias("n_defaults"),
        F.coalesce(F.sum("_el").over(w), F.lit(0.0)).alias("total_el"),
        F.coalesce(F.sum("_rev").over(w), F.lit(0.0)).alias("total_revenue"))
    return run.select(
        *group_cols,
        round_half_even("_t", 4).alias("threshold"),
        F.col("n_approved").cast("bigint").alias("n_approved"),
        (F.col("n_approved") / F.col("_all")).alias("approval_rate"),
        F.col("n_defaults").cast("bigint").alias("n_defaults"),
        "total_el", "total_revenue",
        (F.col("total_revenue") - F.col("total_el")).alias("net_profit"),
    ).orderBy(*group_cols, "threshold")


def mark_optimal(sweep: DataFrame, group_cols=()) -> DataFrame:
    """Add is_optimal: the highest net_profit per group, ties to the lowest
    cutoff. The sweep has a fixed number of rows per group."""
    group_cols = list(group_cols)
    w = Window.partitionBy(*group_cols).orderBy(F.desc("net_profit"), F.asc("threshold"))
    return sweep.withColumn("is_optimal", F.row_number().over(w) == 1)


def optimal_threshold(sweep: DataFrame, group_cols=()) -> DataFrame:
    marked = mark_optimal(sweep, group_cols)
    return marked.where("is_optimal").drop("is_optimal")


def tier_business_summary(priced: DataFrame) -> DataFrame:
    """Per tier with loans, Low to High: Count, Avg_Loan, Avg_PD, Avg_EL,
    Total_EL, Est_Revenue and Net_Profit (subtracted before rounding), all
    at 2 dp."""
    agg = priced.groupBy("risk_tier").agg(
        F.count("loan_amnt").alias("Count"), mean_skipna("loan_amnt").alias("Avg_Loan"),
        mean_skipna("default_prob").alias("Avg_PD"), mean_skipna("EL").alias("Avg_EL"),
        sum_skipna("EL").alias("Total_EL"), sum_skipna("revenue_est").alias("Est_Revenue"))
    agg = agg.withColumn("Net_Profit", F.col("Est_Revenue") - F.col("Total_EL"))
    money = ("Avg_Loan", "Avg_PD", "Avg_EL", "Total_EL", "Est_Revenue", "Net_Profit")
    return agg.select("risk_tier", "Count", *[round_half_even(c, 2).alias(c) for c in money]) \
        .orderBy(tier_rank())


def tier_metrics(priced: DataFrame) -> DataFrame:
    """Per tier: every loan counted, mean PD (4 dp) and total EL (2 dp)."""
    agg = priced.groupBy("risk_tier").agg(
        F.count("*").alias("n_loans"), mean_skipna("default_prob").alias("avg_pd"),
        sum_skipna("EL").alias("total_el"))
    return agg.select("risk_tier", "n_loans", round_half_even("avg_pd", 4).alias("avg_pd"),
                      round_half_even("total_el", 2).alias("total_el")).orderBy(tier_rank())


def business_curves(sweep: DataFrame) -> DataFrame:
    """Profit in millions and approval rate in percent per cutoff, with the
    optimum marked."""
    marked = mark_optimal(sweep)
    return marked.select("threshold", (F.col("net_profit") / 1e6).alias("net_profit_millions"),
                         (F.col("approval_rate") * 100).alias("approval_rate_pct"),
                         "is_optimal").orderBy("threshold")


def policy_summary(loans: DataFrame, sweep: DataFrame) -> DataFrame:
    """One row: the chosen cutoff (4 dp), its approval rate (4 dp) and net
    profit (2 dp), and the size and default rate (4 dp) of all clean ``loans``,
    scored or not."""
    best = optimal_threshold(sweep)
    port = loans.agg(F.count("*").alias("dataset_size"),
                     F.avg(F.col("loan_status").cast("double")).alias("_dr"))
    # Both sides hold one row; they meet on a constant key.
    return best.withColumn("_k", F.lit(1)).join(port.withColumn("_k", F.lit(1)), "_k").select(
        round_half_even("threshold", 4).alias("optimal_threshold"),
        round_half_even("approval_rate", 4).alias("optimal_approval_rate"),
        round_half_even("net_profit", 2).alias("estimated_net_profit"),
        "dataset_size", round_half_even("_dr", 4).alias("default_rate"))


def tier_maps(metrics: DataFrame) -> DataFrame:
    """The three tier maps of the run record from :func:`tier_metrics`."""
    def to_map(v):
        return F.map_from_entries(F.collect_list(F.struct("risk_tier", v)))
    return metrics.agg(to_map(F.col("n_loans").cast("bigint")).alias("risk_tier_counts"),
                       to_map(F.col("avg_pd")).alias("tier_avg_pd"),
                       to_map(F.col("total_el")).alias("tier_total_el"))


__all__ = ["TIERS", "price", "threshold_sweep", "optimal_threshold", "mark_optimal",
           "tier_business_summary", "tier_metrics", "business_curves", "policy_summary"]
