"""Column expressions for the text rules of loan exports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-field tokens that mean "missing" in delivered CSV files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A")

# Whole-field tokens that the common CSV readers take for "missing".
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NaN", "nan", "-NaN", "-nan",
                   "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

# Characters removed from both ends of a field by trimming.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Rejects '1,250', '12d', '5f', '∞', 'NaN'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the whole field equals a null-like token (exact, untrimmed)."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def trim_ws(c: str | Column) -> Column:
    """Strip spaces, tabs and line breaks from both ends (``trim`` keeps tabs)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clean_text(c: str | Column) -> Column:
    """Null-token rule, then trim."""
    return trim_ws(null_tokens(c))


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text read as a finite double; anything else is NULL.

    ``try_cast`` alone would accept 'NaN', 'Infinity', '12d' and '5f', so the
    text must match a plain decimal first; overflow ('1e400') becomes NULL.
    """
    t = trim_ws(col_of(c))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    # NaN compares above infinity in Spark, so one test drops NaN and +-inf.
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_percent(c: str | Column) -> Column:
    """Percent text in percent units: every '%' removed, no division by 100."""
    return parse_decimal(F.replace(null_tokens(c), F.lit("%"), F.lit("")))


def parse_number_columns(df: DataFrame, numeric=(), percent=(), keep=(),
                         prefix: str = "") -> DataFrame:
    """Parse text columns into finite doubles in three projections.

    Layer one applies the null-token rule and trims (percent columns also
    lose every '%'); layer two reads plain decimals; layer three drops
    non-finite values. Each layer references the previous one's columns
    twice, so Catalyst keeps the layers apart instead of repeating the regex
    and the cast in one expression; this runs several times faster than the
    single nested expression of :func:`parse_decimal`. Output: ``keep``
    columns, then ``<prefix><name>`` for every parsed column."""
    keep, numeric, percent = list(keep), list(numeric), list(percent)
    names = numeric + percent
    trimmed = df.select(*keep, *[trim_ws(null_tokens(c)).alias(c) for c in numeric],
                        *[trim_ws(F.replace(null_tokens(c), F.lit("%"), F.lit(""))).alias(c)
                          for c in percent])
    read = trimmed.select(*keep, *[
        F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double")).alias(c)
        for c in names])
    return read.select(*keep, *[
        F.when(F.abs(F.col(c)) < F.lit(float("inf")), F.col(c)).alias(prefix + c)
        for c in names])


def parse_integer_id(c: str | Column) -> Column:
    """The trimmed text as a BIGINT when it is an integer, else NULL."""
    t = trim_ws(col_of(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def lookup(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Literal map lookup as a CASE expression (code-generated, no join)."""
    c = col_of(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
