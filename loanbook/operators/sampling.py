"""Exact, repeatable sampling: a stratified train/test split and minority
upsampling.

Membership depends only on the seed and the loan ids, never on partitioning
or row order. Each loan gets a 64-bit hash of (seed, loan_id); within its
class, loans are ranked by (hash, loan_id) with the bounded running count of
:func:`loanbook.functions.ranking.running_totals`, and the lowest ranks up
to the class's quota form the test set.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.ranking import running_totals
from loanbook.functions.text import lookup

TEST_SIZE = 0.2
SEED = 42


def class_quotas(counts: dict, n_test: int) -> dict:
    """Test rows per class: floor of the proportional share, then the rows
    still missing one each to the largest fractional parts (ties to the
    smaller class label)."""
    n = sum(counts.values())
    exact = {c: n_test * k / n for c, k in counts.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    left = n_test - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def ranked_by_class(df: DataFrame, label_col: str, id_col: str, seed: int) -> DataFrame:
    """Add ``_rank``: 0-based position of the row within its class in
    (hash(seed, id), id) order."""
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    base = df.select(id_col, label_col, h.alias("_h"), F.lit(1).alias("_one"))
    ranked = running_totals(base, [label_col], ["_h", id_col], ["_one"], hashed=True)
    return ranked.select(id_col, label_col, (F.col("_one_cum") - 1).alias("_rank"))


def stratified_split(df: DataFrame, label_col: str = "loan_status", id_col: str = "loan_id",
                     test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """id, label, split ('test' or 'train') and ``_rank`` (within class).

    The test set has ceil(test_size x n) rows, each class its proportional
    quota by largest remainder."""
    counts = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    n_test = int(math.ceil(test_size * n))
    quotas = class_quotas(counts, n_test)
    ranked = ranked_by_class(df, label_col, id_col, seed)
    quota = lookup(label_col, quotas, 0)
    return ranked.select(id_col, label_col,
                         F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train"))
                         .alias("split"),
                         "_rank", quota.cast("bigint").alias("_quota"))


def ranked_split(df: DataFrame, label_col: str = "loan_status", id_col: str = "loan_id",
                 seed: int = SEED) -> DataFrame:
    """A split that ``df`` brings as its column ``split``, in the form of
    :func:`stratified_split`: training rows are ranked within their class."""
    train = ranked_by_class(df.where("split = 'train'"), label_col, id_col, seed)
    return (train.select(id_col, label_col, F.lit("train").alias("split"), "_rank", F.lit(0).cast("bigint").alias("_quota"))
            .unionByName(df.where("split = 'test'").select(id_col, label_col, "split"), allowMissingColumns=True))


def bounded_training(split: DataFrame, most_per_class: int) -> DataFrame:
    """The split with at most ``most_per_class`` training rows of each class:
    those with the lowest ranks, so the sample depends on the seed and the ids
    alone, and a smaller training set is kept whole. Test rows stay."""
    return split.where((F.col("split") != "train") | (F.col("_rank") - F.col("_quota") < most_per_class))


def bounded_rows(df: DataFrame, most_per_class: int, label_col: str = "loan_status", id_col: str = "loan_id",
                 seed: int = SEED) -> DataFrame:
    """``df`` itself if no class has more rows than ``most_per_class``; otherwise
    exactly that many rows of each larger class, chosen by a seeded hash of the id."""
    if not df.groupBy(label_col).count().where(F.col("count") > most_per_class).count():
        return df
    chosen = ranked_by_class(df, label_col, id_col, seed).where(F.col("_rank") < most_per_class)
    return df.join(chosen.select(id_col), id_col, "left_semi")


def upsample_minority(split: DataFrame, label_col: str = "loan_status",
                      id_col: str = "loan_id", seed: int = SEED,
                      rows_per_partition: int = 1_000_000,
                      broadcast_bytes: int = 64_000_000) -> DataFrame:
    """Training rows balanced: every class-0 row once (draw NULL) and n0
    draws with replacement from the class-1 rows (draw 0..n0-1).

    Draw i takes the class-1 training row whose index (rank among the class's
    training rows) is hash(seed, i) mod n1, so the draws are repeatable and
    are generated and joined in parallel. Every column of ``split`` other
    than the split bookkeeping is carried, so a split already joined to its
    features yields the balanced training rows directly (no second join on
    a repeatedly drawn loan id)."""
    train = split.where(F.col("split") == "train")
    counts = {r[label_col]: r["n"] for r in
              train.groupBy(label_col).agg(F.count("*").alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        raise ValueError(f"cannot balance classes: {n0} repaid and {n1} defaulted training loans")
    spark: SparkSession = split.sparkSession
    parts = max(1, math.ceil(n0 / rows_per_partition))
    draws = spark.range(0, n0, 1, parts).select(
        F.col("id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("draw"), F.col("id")), F.lit(n1)).alias("_idx"))
    carried = [c for c in split.columns if c not in ("split", "_rank", "_quota")]
    minority = train.where(F.col(label_col) == 1).select(
        *carried, (F.col("_rank") - F.col("_quota")).alias("_idx"))
    # With few minority rows every index is drawn very often; the counted
    # minority side is then small enough to broadcast, so no task receives
    # a hot index's draws. Otherwise draws spread evenly over n1 indexes.
    if n1 * 8 * len(minority.columns) <= broadcast_bytes:
        minority = F.broadcast(minority)
    drawn = draws.join(minority, "_idx").select(*carried, "draw")
    majority = train.where(F.col(label_col) == 0).select(
        *carried, F.lit(None).cast("bigint").alias("draw"))
    return majority.unionByName(drawn)
