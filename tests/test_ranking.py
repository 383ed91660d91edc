"""Bounded running totals and exact quantiles against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.functions import ranking
from loanbook.functions.ranking import exact_medians, exact_quantiles, running_totals


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_running_totals_match_cumsum(spark, rows_per_bucket):
    rng = np.random.default_rng(3)
    rows = [(g, float(s), int(rng.integers(0, 5))) for g in ("a", "b")
            for s in rng.choice(1000, 120, replace=False)]
    df = spark.createDataFrame(rows, "g string, s double, v long").repartition(5)
    out = running_totals(df, ["g"], ["s"], ["v"], descending=True,
                         rows_per_bucket=rows_per_bucket).collect()
    for g in ("a", "b"):
        mine = sorted(((r.s, r.v_cum) for r in out if r.g == g), reverse=True)
        vals = sorted(((s, v) for gg, s, v in rows if gg == g), reverse=True)
        assert [c for _, c in mine] == list(np.cumsum([v for _, v in vals]))


@pytest.mark.parametrize("max_bracket", [500_000, 40])
def test_exact_quantiles_match_numpy(spark, max_bracket):
    rng = np.random.default_rng(5)
    data = {"x": rng.normal(size=2001).round(2), "y": rng.integers(0, 7, size=1000).astype(float),
            "z": np.array([1.0, 2.0, 3.0, 4.0])}
    rows = [(k, float(v)) for k, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75], max_bracket=max_bracket,
                          accuracy=200)
    for k, vs in data.items():
        assert got[k]["n"] == len(vs)
        assert got[k][0.5] == pytest.approx(np.median(vs), abs=1e-12)
        for p in (0.25, 0.75):
            assert got[k][p] == pytest.approx(np.percentile(vs, p * 100), abs=1e-12)
    assert got["z"][0.5] == 2.5


def test_median_ignores_nulls(spark):
    from loanbook.operators.features import column_medians
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "a double")
    assert column_medians(df, ["a"]) == {"a": (4, 2.5)}
    filled = [r[0] for r in df.select(F.coalesce("a", F.lit(2.5))).collect()]
    assert filled[-1] == 2.5


def test_running_totals_ties_in_first_order_column(spark):
    rows = [("g", i // 10, i, 1) for i in range(300)]  # 30 distinct first keys, 10 ties each
    df = spark.createDataFrame(rows, "g string, h long, id long, v long").repartition(4)
    out = running_totals(df, ["g"], ["h", "id"], ["v"], rows_per_bucket=25).collect()
    ranks = {r.id: r.v_cum for r in out}
    assert [ranks[i] for i in range(300)] == list(range(1, 301))


def test_hashes_are_ranked_without_quantiles(spark, monkeypatch):
    """Even parts of the range of hashes are the buckets: few rows in each, and
    the same totals as over all rows in order."""
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("h"), "id", F.lit(1).alias("v"))
    monkeypatch.delattr(ranking, "_bucketize")
    got = running_totals(df, ["g"], ["h", "id"], ["v"], rows_per_bucket=100, hashed=True).collect()
    for g in (0, 1):
        assert [r["v_cum"] for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["h"])] == list(range(1, 1501))
    sizes = [r["count"] for r in ranking._bucketize_hashes(df, "h", 30).groupBy(ranking.BUCKET_COL).count().collect()]
    assert len(sizes) == 30 and max(sizes) < 200


@pytest.mark.parametrize("pivot_rows", [500_000, 900, 1])
def test_medians_of_many_columns_match_numpy(spark, pivot_rows, monkeypatch):
    if pivot_rows == 900:  # Pivots must do without ranking a whole column.
        monkeypatch.setattr(ranking, "exact_quantiles", None)
    rng = np.random.default_rng(7)
    data = {"a": rng.normal(size=6000), "b": rng.integers(0, 3, 6000).astype(float), "c": np.full(6000, np.nan)}
    data["d"] = np.where(rng.random(6000) < 0.3, np.nan, rng.normal(size=6000))
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*data.values())], "a double, b double, c double, d double")
    got = exact_medians(df.repartition(3), list(data), pivot_rows=pivot_rows)
    assert got.pop("c") == (0, None)
    assert got == {k: ((~np.isnan(data[k])).sum(), np.nanmedian(data[k])) for k in got}


def test_median_outside_its_pivots_is_still_found(spark, monkeypatch):
    df = spark.range(4001).select(F.col("id").cast("double").alias("a"))
    monkeypatch.setattr(type(df), "sample", lambda rows, *_, **__: rows.where("a < 900"))
    assert exact_medians(df, ["a"], pivot_rows=900) == {"a": (4001, 2000.0)}
