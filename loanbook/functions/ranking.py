"""Distributed running totals and exact order statistics.

A window partitioned by a handful of groups (two classes, two models) puts a
whole group in one task. These helpers keep every window bounded instead:

* :func:`running_totals` splits the ordered values into buckets of roughly
  equal size, totals each bucket, turns the small table of bucket totals into
  offsets, and finishes with a window inside each bucket.
* :func:`exact_quantiles` narrows each wanted rank to a bracket of values with
  approximate quantiles and exact counts, then ranks only inside the bracket.
* :func:`exact_medians` does the same for the medians of many columns, without a
  row for each value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.text import lookup

BUCKET_COL = "_bucket"
# Largest offsets table (groups x buckets) that is broadcast.
BROADCAST_OFFSET_ROWS = 2_000_000


def _bucketize(df: DataFrame, order_col: str, n_buckets: int) -> DataFrame:
    """Add ``_bucket``: contiguous value ranges of ``order_col`` holding about
    equal numbers of rows (boundaries from approximate quantiles)."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))
    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    tmp = "_bucket_input"
    with_input = df.withColumn(tmp, F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET_COL,
                          handleInvalid="keep").transform(with_input)
    return bucketed.drop(tmp)


def _bucketize_hashes(df: DataFrame, hash_col: str, n_buckets: int) -> DataFrame:
    """Add ``_bucket`` for a column of 64-bit hashes. They are spread evenly over
    their range, so equal parts of the range hold about equal numbers of rows."""
    return df.withColumn(BUCKET_COL, F.floor(F.col(hash_col).cast("double") * (n_buckets / 2.0 ** 64)))


def running_totals(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   sum_cols: Sequence[str], descending: bool = False,
                   rows_per_bucket: int = 200_000, max_buckets: int = 20_000, hashed: bool = False) -> DataFrame:
    """Add ``<c>_cum`` for each ``c`` in ``sum_cols``: the total of ``c`` over
    the rows of the same group that come at or before this row in
    ``order_cols`` order (descending when asked).

    Rows must be unique in ``group_cols + order_cols``. The first order column
    decides the bucket, so its ties always share a bucket. ``hashed`` says that
    it is a 64-bit hash: buckets then need no quantiles, whose summaries grow
    with the number of tasks and of buckets and meet in the driver.
    """
    group_cols, order_cols, sum_cols = list(group_cols), list(order_cols), list(sum_cols)
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    groups = F.approx_count_distinct(F.struct(*group_cols)) if group_cols else F.lit(1)
    sizes = df.agg(F.count("*").alias("n"), groups.alias("groups")).first()
    n, n_groups = sizes["n"], max(1, sizes["groups"] or 1)
    n_buckets = min(max_buckets, max(1, math.ceil(n / rows_per_bucket)))
    if n_buckets == 1:
        w = (Window.partitionBy(*group_cols).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.select("*", *[F.sum(c).over(w).alias(f"{c}_cum") for c in sum_cols])

    bucketed = (_bucketize_hashes if hashed else _bucketize)(df, order_cols[0], n_buckets)
    totals = bucketed.groupBy(*group_cols, BUCKET_COL).agg(
        *[F.sum(c).alias(c) for c in sum_cols])
    bucket_order = F.col(BUCKET_COL).desc() if descending else F.col(BUCKET_COL).asc()
    before = (Window.partitionBy(*group_cols).orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    # One row per group and bucket. Broadcast when that count (groups are
    # estimated with 2% error, hence the margin) is small; otherwise it is
    # an ordinary join.
    offsets = totals.select(
        *group_cols, BUCKET_COL,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sum_cols])
    if n_groups * 1.1 * n_buckets <= BROADCAST_OFFSET_ROWS:
        offsets = F.broadcast(offsets)
    joined = bucketed.join(offsets, [*group_cols, BUCKET_COL])
    inside = (Window.partitionBy(*group_cols, BUCKET_COL).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cums = [(F.col(f"{c}_before") + F.sum(c).over(inside)).alias(f"{c}_cum") for c in sum_cols]
    return joined.select(*df.columns, *cums)


def _ranks_for(n: int, probs: Sequence[float], interpolate: bool) -> dict[float, tuple[int, int, float]]:
    out = {}
    for p in probs:
        if not interpolate:
            # In whole numbers, as n * p in doubles can land just above one.
            k = max(0, math.ceil(n * Fraction(p).limit_denominator(1_000_000)) - 1)
            out[p] = (k, k, 0.0)
            continue
        pos = (n - 1) * p
        k0 = int(math.floor(pos))
        k1 = min(k0 + 1, n - 1)
        out[p] = (k0, k1, pos - k0)
    return out


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str,
                    probs: Sequence[float], max_bracket: int = 500_000,
                    accuracy: int = 1_000, interpolate: bool = True) -> dict:
    """Exact quantiles of ``value_col`` per ``group_col`` with linear
    interpolation at position ``(n - 1) * p``; without ``interpolate``, the
    smallest value that at least a share ``p`` of the values does not exceed.

    ``long_df`` holds one row per value (NULL and NaN already removed).
    Returns ``{group: {"n": n, p: value, ...}}``; ``p = 0.5`` of an even count
    is the mean of the two middle values. Only bounded summaries reach the
    driver: counts, bracket edges and the selected values.

    ``accuracy`` only sets how far one approximate pass narrows a bracket, not
    the result. One task merges the summaries of all tasks for a group, and
    their size is in proportion to it.
    """
    spark = long_df.sparkSession
    data = long_df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v"))
    counts = {r["g"]: r["n"] for r in data.groupBy("g").agg(F.count("*").alias("n")).collect()}
    result: dict = {g: {"n": n} for g, n in counts.items()}
    # targets: (group, rank) -> bracket (lo, hi, below, inside)
    targets: dict[tuple, list] = {}
    plan: dict = {}
    for g, n in counts.items():
        if n == 0:
            continue
        plan[g] = _ranks_for(n, probs, interpolate)
        for k0, k1, _ in plan[g].values():
            for k in (k0, k1):
                targets[(g, k)] = [float("-inf"), float("inf"), 0, n]
    if not targets:
        return result

    d = 4.0 / accuracy
    wide = _too_wide(targets, max_bracket)
    if wide:
        # First narrowing: one approximate pass per group at p -/+ d.
        fracs = sorted({min(1.0, max(0.0, p + s * d)) for p in probs for s in (-1, 1)})
        approx = {r["g"]: r["q"] for r in data.groupBy("g").agg(
            F.percentile_approx("v", fracs, accuracy).alias("q")).collect()}
        for (g, k) in wide:
            n = counts[g]
            q = dict(zip(fracs, approx[g]))
            p_est = k / max(n - 1, 1)
            lo_f = max([f for f in fracs if f <= max(0.0, p_est - d / 2)] or [0.0])
            hi_f = min([f for f in fracs if f >= min(1.0, p_est + d / 2)] or [1.0])
            targets[(g, k)][0] = float("-inf") if lo_f <= 0.0 else float(q[lo_f])
            targets[(g, k)][1] = float("inf") if hi_f >= 1.0 else float(q[hi_f])
        _count_brackets(spark, data, targets, wide)
        # Further narrowing inside brackets that are still too wide.
        for _ in range(6):
            wide = _too_wide(targets, max_bracket)
            if not wide:
                break
            _narrow(spark, data, targets, wide, accuracy)
            _count_brackets(spark, data, targets, wide)

    rows = [(g, k, b[0], b[1], b[2]) for (g, k), b in targets.items()]
    tdf = spark.createDataFrame(rows, "g " + _type_of(data, "g") +
                                ", k long, lo double, hi double, below long")
    inside = (data.join(F.broadcast(tdf), "g")
              .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
              .groupBy("g", "k", "below", "v").agg(F.count("*").alias("c")))
    w = (Window.partitionBy("g", "k").orderBy("v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (inside.withColumn("upto", F.col("below") + F.sum("c").over(w))
              .where(F.col("upto") > F.col("k"))
              .groupBy("g", "k").agg(F.min("v").alias("v")))
    values = {(r["g"], r["k"]): r["v"] for r in picked.collect()}
    for g, ranks in plan.items():
        for p, (k0, k1, frac) in ranks.items():
            a, b = values[(g, k0)], values[(g, k1)]
            if frac == 0.0 or a == b:
                result[g][p] = a
            elif frac == 0.5:
                result[g][p] = (a + b) / 2.0
            elif frac > 0.5:
                result[g][p] = b - (b - a) * (1.0 - frac)
            else:
                result[g][p] = a + (b - a) * frac
    return result


def exact_medians(df: DataFrame, columns: Sequence[str], pivot_rows: int = 500_000) -> dict:
    """Exact median of each column, NULL and NaN left out: ``{column: (n, median)}``.

    The selection of Floyd and Rivest: about ``pivot_rows`` rows suggest two values
    around each median, one pass over all rows counts the values below the lower
    one, and only those between the two are ranked. Should a median lie elsewhere,
    its whole column is ranked by :func:`exact_quantiles`."""
    names = {f"v{i}": c for i, c in enumerate(columns)}
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(v) for v, c in names.items()])
    n = values.agg(F.count("*").alias("rows"), *[F.count(v).alias(v) for v in names]).first()
    share = min(1.0, pivot_rows / max(n["rows"], 1))
    # Six standard deviations of a median's rank among the pivots.
    margin = {v: min(0.5, 3 / math.sqrt(max(n[v] * share, 1))) for v in names}
    around = (values.sample(share, seed=1) if share < 1 else values).agg(*[
        F.percentile_approx(v, [0.5 - margin[v], 0.5 + margin[v]], 10_000).alias(v) for v in names]).first()
    bracket = {v: around[v] if around[v] and margin[v] < 0.5 else (float("-inf"), float("inf")) for v in names if n[v]}
    if not bracket:
        return {c: (0, None) for c in columns}
    below = values.agg(*[F.count_if(F.col(v) < low).alias(v) for v, (low, _) in bracket.items()]).first()
    inside = values.select(F.explode(F.array_compact(F.array(*[
        F.when(F.col(v).between(*ends), F.struct(F.lit(v).alias("g"), F.col(v).alias("v")))
        for v, ends in bracket.items()]))).alias("_v"))
    counted = inside.groupBy("_v.g", "_v.v").agg(F.count("*").alias("c"))
    w = Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Places of the two middle values among those inside; they are one for an odd number.
    places = [{v: k - below[v] for v, k in middle.items()} for middle in (
        {v: (n[v] - 1) // 2 for v in bracket}, {v: n[v] // 2 for v in bracket})]
    picked = {r["g"]: (r["low"], r["high"]) for r in counted.withColumn("upto", F.sum("c").over(w)).groupBy("g").agg(*[
        F.min(F.when(F.col("upto") > lookup("g", place), F.col("v"))).alias(name)
        for name, place in zip(("low", "high"), places)]).collect()}
    medians = {c: (0, None) for c in columns}
    for v in bracket:
        low, high = picked.get(v, (None, None))
        if places[0][v] < 0 or low is None or high is None:
            whole = values.select(F.lit(v).alias("g"), F.col(v).alias("v")).where("v is not null")
            low = high = exact_quantiles(whole, "g", "v", [0.5])[v][0.5]
        medians[names[v]] = n[v], low if low == high else (low + high) / 2.0
    return medians


def _too_wide(targets: dict, max_bracket: int) -> list:
    """Targets to narrow further. A bracket of one value is finished, however
    many rows share the value."""
    return [t for t, (lo, hi, _, inside) in targets.items() if inside > max_bracket and lo != hi]


def _type_of(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def _targets_df(spark, data: DataFrame, targets: dict, keys: list) -> DataFrame:
    rows = [(g, k, targets[(g, k)][0], targets[(g, k)][1], targets[(g, k)][2],
             targets[(g, k)][3]) for (g, k) in keys]
    return spark.createDataFrame(
        rows, "g " + _type_of(data, "g") +
        ", k long, lo double, hi double, below long, inside long")


def _count_brackets(spark, data: DataFrame, targets: dict, keys: list) -> None:
    tdf = _targets_df(spark, data, targets, keys)
    got = (data.join(F.broadcast(tdf.select("g", "k", "lo", "hi")), "g")
           .groupBy("g", "k").agg(
               F.count_if(F.col("v") < F.col("lo")).alias("below"),
               F.count_if((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))).alias("inside"))
           .collect())
    for r in got:
        targets[(r["g"], r["k"])][2] = r["below"]
        targets[(r["g"], r["k"])][3] = r["inside"]


def _narrow(spark, data: DataFrame, targets: dict, keys: list, accuracy: int) -> None:
    d = 2.0 / accuracy
    tdf = _targets_df(spark, data, targets, keys)
    fr = tdf.select("g", "k", "lo", "hi",
                    F.greatest(F.lit(0.0), (F.col("k") - F.col("below")) / F.col("inside") - d)
                    .alias("f_lo"),
                    F.least(F.lit(1.0), (F.col("k") - F.col("below")) / F.col("inside") + d)
                    .alias("f_hi"))
    inside = (data.join(F.broadcast(fr), "g")
              .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))))
    # percentile_approx takes constant percentages, so each target's share is
    # widened to the enclosing points of a fixed 1/64 grid read from one sketch.
    grid = [i / 64 for i in range(65)]
    sk = {(r["g"], r["k"]): r["q"] for r in inside.groupBy("g", "k").agg(
        F.percentile_approx("v", grid, accuracy).alias("q")).collect()}
    for r in fr.collect():
        t = targets[(r["g"], r["k"])]
        q = dict(zip(grid, sk[(r["g"], r["k"])]))
        lo_f = max([f for f in grid if f <= r["f_lo"]] or [0.0])
        hi_f = min([f for f in grid if f >= r["f_hi"]] or [1.0])
        if lo_f > 0.0:
            t[0] = float(q[lo_f])
        if hi_f < 1.0:
            t[1] = float(q[hi_f])
