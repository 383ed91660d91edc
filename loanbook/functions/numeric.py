"""Numeric helpers: NumPy-style rounding and NaN-aware aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.text import col_of


def round_half_even(c: str | Column, decimals: int) -> Column:
    """Round like NumPy: ``rint(x * 10^d) / 10^d`` on the binary value.

    Spark's ``round`` rounds halves up and ``bround`` works on the decimal
    text of the double (1.015 -> 1.02); this gives 1.01, as NumPy does.
    """
    scale = float(10 ** decimals)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def finite_or_null(c: str | Column) -> Column:
    """NaN becomes NULL so that averages and sums skip it."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def mean_skipna(c: str | Column) -> Column:
    return F.avg(finite_or_null(c))


def sum_skipna(c: str | Column) -> Column:
    """Sum skipping NULL and NaN; 0 over no values."""
    return F.coalesce(F.sum(finite_or_null(c)), F.lit(0.0))
