"""The Spark text rules against a plain-Python reading of the same rules,
on generated strings."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.functions.text import (
    DECIMAL_PATTERN, NULL_TOKENS, WHITESPACE, parse_decimal, parse_number_columns,
)

PIECES = st.sampled_from(["1", "0", "12", ".", "5", "e", "E", "+", "-", "%", " ", "\t", "d", "f",
                          ",", "NaN", "inf", "1e400", "∞", "x", "9", "00"])
TEXT = st.one_of(st.sampled_from(list(NULL_TOKENS) + [" NA", "na", "%", "12.5%%"]),
                 st.lists(PIECES, max_size=6).map("".join))


def expected_number(text, percent=False):
    if text is None or text in NULL_TOKENS:
        return None
    if percent:
        text = text.replace("%", "")
    t = text.strip(WHITESPACE)
    if not re.fullmatch(DECIMAL_PATTERN, t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


@settings(max_examples=4, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=120))
def test_number_parsing_matches_rule(spark, values):
    df = spark.createDataFrame([(v, v) for v in values], "a string, b string")
    layered = parse_number_columns(df, numeric=["a"], percent=["b"]).collect()
    nested = [r[0] for r in df.select(parse_decimal("a")).collect()]
    for v, row, one in zip(values, layered, nested):
        assert row.a == expected_number(v), v
        assert row.b == expected_number(v, percent=True), v
        # The nested expression has no null-token step; tokens fail the
        # decimal pattern anyway, so both forms agree.
        assert one == expected_number(v), v


WORDS = st.sampled_from(["36 months", "60 Months", "b", "B3", "any", "NONE", "Own", "n/a",
                         "N/A", "nan", "NaN", "NA", "", "10+ years", "Fully Paid", "fully paid",
                         "Charged Off", "Default", "Late (16-30 days)", "Current", "ten years"])
PADDED = st.tuples(st.sampled_from(["", " ", "\t", " \t", "\n"]), WORDS,
                   st.sampled_from(["", " ", "\t", "  "])).map("".join)
FIELD = st.one_of(st.none(), PADDED)

DEFAULT_TEXT = {"Charged Off", "Default", "Late (31-120 days)", "Late (16-30 days)",
                "Does not meet the credit policy. Status:Charged Off"}
PAID_TEXT = {"Fully Paid", "Does not meet the credit policy. Status:Fully Paid"}


def _clean(v):
    return None if v is None or v in NULL_TOKENS else v.strip(WHITESPACE)


@settings(max_examples=4, deadline=None)
@given(st.lists(FIELD, min_size=40, max_size=80))
def test_text_rules_match_plain_rules(spark, values):
    from loanbook.operators import cleaning as C
    df = spark.createDataFrame([(v,) * 4 for v in values],
                               "term string, grade string, home_ownership string, x string")
    got = df.select(C.term_expr(), C.grade_expr(), C.home_ownership_expr(),
                    C.emp_length_expr("x"), C.label_status_expr("x")).collect()
    for v, (term, grade, home, emp, label) in zip(values, got):
        t = _clean(v)
        assert term == t
        assert grade == (t.upper() if t is not None else None)
        up = t.upper() if t is not None else None
        assert home == ("OTHER" if up in ("ANY", "NONE") else up)
        assert emp == ("Unknown" if t is None or t in ("nan", "n/a", "N/A") else t)
        assert label == (1 if t in DEFAULT_TEXT else 0 if t in PAID_TEXT else None)
