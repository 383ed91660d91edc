"""Feature preparation: imputation, encodings and the 16-feature table.

Preparation is split into a fit step (exact medians and category codes,
learned from some set of loans) and an apply step (a projection plus, for
category codes, a join against a small code table). Fitting on all loans
reproduces the classic single-table preparation; fitting on training loans
only avoids leaking test data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.ranking import exact_medians
from loanbook.functions.text import lookup
from loanbook.session import materialize

# Model features, in vector order.
FEATURES = (
    "loan_amnt", "term_num", "int_rate", "grade_num", "emp_length_num", "home_enc",
    "annual_inc", "purpose_enc", "dti", "delinq_2yrs", "fico_range_low", "open_acc",
    "pub_rec", "revol_util", "inc_to_loan", "monthly_payment_est",
)
LABEL = "loan_status"

# Columns median-filled before the features are derived.
FIRST_IMPUTE = ("annual_inc", "dti", "revol_util")

# Loan term text to months.
TERM_MONTHS = {"36 months": 36, "60 months": 60}
# Grade letter to its rank.
GRADE_RANK = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}
# Employment-length text to years; anything else is -1.
EMP_LENGTH_YEARS = {
    "< 1 year": 0, "1 year": 1, "2 years": 2, "3 years": 3, "4 years": 4, "5 years": 5,
    "6 years": 6, "7 years": 7, "8 years": 8, "9 years": 9, "10+ years": 10,
}
UNKNOWN_YEARS = -1

# Category columns coded by sorted value; a NULL takes the text shown.
CATEGORY_NULLS = {"home_ownership": "NAN", "purpose": "nan"}
CODE_COLUMNS = {"home_ownership": "home_enc", "purpose": "purpose_enc"}

# Code tables up to this many values become literal lookups; up to the
# second limit they are broadcast to a join; beyond it they are shuffled.
LITERAL_CODES_LIMIT = 1_000
BROADCAST_CODES_LIMIT = 100_000


# ------------------------------------------------------------- encodings

def term_num(c="term"):
    return lookup(c, TERM_MONTHS, None).cast("int")


def grade_num(c="grade"):
    return lookup(c, GRADE_RANK, None).cast("int")


def emp_length_num(c="emp_length"):
    return lookup(c, EMP_LENGTH_YEARS, UNKNOWN_YEARS).cast("int")


def income_to_loan(income="annual_inc", amount="loan_amnt"):
    """Income over amount; NULL (never infinite) for a zero or NULL amount."""
    return F.when(F.col(amount) != 0, F.col(income) / F.col(amount))


def monthly_payment_est(amount="loan_amnt", rate="int_rate"):
    """Interest-only monthly payment: amount x (rate / 100) / 12."""
    return F.col(amount) * (F.col(rate) / 100) / 12


def category_value(column: str):
    return F.coalesce(F.col(column), F.lit(CATEGORY_NULLS[column]))


# ------------------------------------------------------------- medians

def column_medians(df: DataFrame, columns) -> dict:
    """Exact median of each column's non-NULL, non-NaN values.

    Returns {column: (n_nonnull, median)}; median is None when all values are
    missing."""
    columns = list(columns)
    return exact_medians(df, columns) if columns else {}


def fill_with(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULL (and NaN) in each column by the given value."""
    return df.withColumns({
        c: F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(v).cast("double"))
            .otherwise(F.col(c))
        for c, v in values.items() if v is not None})


def impute_median(df: DataFrame, columns=FIRST_IMPUTE) -> DataFrame:
    medians = column_medians(df, columns)
    return fill_with(df, {c: m for c, (_, m) in medians.items()})


# ------------------------------------------------------- category codes

def category_codes(df: DataFrame, columns=tuple(CODE_COLUMNS)) -> DataFrame:
    """Code table: column, value (NULL shown as its text), code = 0-based rank
    in code-point order, and n_loans with that value."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), category_value(c).alias("value")) for c in columns]))
    counts = (df.select(stack.alias("_kv")).select("_kv.*")
              .groupBy("column", "value").agg(F.count("*").alias("n_loans")))
    # One row per distinct category value: a small table, ranked per column.
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy("value")
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"),
                         "n_loans")


def code_maps(codes: DataFrame, limit: int = LITERAL_CODES_LIMIT) -> dict | None:
    """{column: {value: code}} when the code table is small enough to inline
    as literal lookups (at most ``limit`` rows are fetched to check), else
    None."""
    rows = codes.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    maps: dict = {}
    for r in rows:
        maps.setdefault(r["column"], {})[r["value"]] = r["code"]
    return maps


def apply_codes(df: DataFrame, codes: DataFrame, column: str, out: str,
                maps: dict | None = None) -> DataFrame:
    """Add ``out``: the code of ``column``'s value; a value the table lacks
    gets one past the last code. Small tables become a literal lookup; large
    ones are joined (broadcast when their size allows)."""
    if maps is not None:
        known = maps.get(column, {})
        return df.withColumn(out, lookup(category_value(column), known, len(known)).cast("double"))
    table = codes.where(F.col("column") == column).select(
        F.col("value").alias("_cv"), F.col("code").alias("_code"))
    size = table.count()
    unseen = F.lit(size)
    small = F.broadcast(table) if size <= BROADCAST_CODES_LIMIT else table
    joined = df.withColumn("_cv", category_value(column)).join(small, "_cv", "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), unseen).cast("double")).drop("_cv", "_code")


# ------------------------------------------------------------ preparation

@dataclass
class Preparation:
    """Fitted preparation: first medians, category codes, residual medians."""

    first_medians: dict = field(default_factory=dict)
    codes: DataFrame | None = None
    residual_medians: dict = field(default_factory=dict)
    residual_counts: dict = field(default_factory=dict)
    maps: dict | None = None

    def derive(self, loans: DataFrame) -> DataFrame:
        """Steps 1-2: fill the first medians and derive the 16 features
        (doubles, NULL where an input or encoding is missing)."""
        filled = fill_with(loans, self.first_medians)
        derived = filled.withColumns({
            "term_num": term_num(), "grade_num": grade_num(),
            "emp_length_num": emp_length_num(),
            "inc_to_loan": income_to_loan(), "monthly_payment_est": monthly_payment_est(),
        })
        for column, out in CODE_COLUMNS.items():
            derived = apply_codes(derived, self.codes, column, out, self.maps)
        ids = [c for c in ("loan_id", "app_id") if c in derived.columns]
        tail = [c for c in (LABEL, "split") if c in derived.columns]
        return derived.select(*ids, *[F.col(f).cast("double").alias(f) for f in FEATURES], *tail)

    def transform(self, loans: DataFrame) -> DataFrame:
        """All steps: derived features with every remaining NULL filled."""
        return fill_with(self.derive(loans), self.residual_medians)

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"first_medians": self.first_medians, "residual_medians": self.residual_medians}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.json(path + "/meta")
        self.codes.write.parquet(path + "/codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        meta = json.loads(spark.read.json(path + "/meta").first()["meta"])
        codes = spark.read.parquet(path + "/codes")
        return cls(meta["first_medians"], codes, meta["residual_medians"], {}, code_maps(codes))


def fit_preparation(loans: DataFrame, strict: bool = True) -> Preparation:
    """Learn medians and codes from ``loans``.

    With ``strict``, a feature that is NULL on every row after derivation is
    an error naming it (a median cannot be learned for it)."""
    first = column_medians(loans, FIRST_IMPUTE)
    codes = category_codes(loans).cache()
    prep = Preparation({c: m for c, (_, m) in first.items()}, codes, {}, {}, code_maps(codes))
    # Medians take several passes; the features are derived once for all of them.
    derived = materialize(prep.derive(loans).select(*FEATURES), "derived-features")
    nulls = derived.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES]).first()
    need = [f for f in FEATURES if nulls[f] > 0]
    # Rows prepared later may lack a feature that is complete here, so all medians are learned.
    residual = column_medians(derived, FEATURES)
    prep.residual_medians = {f: m for f, (_, m) in residual.items() if m is not None}
    prep.residual_counts = {f: (nulls[f], residual[f][1]) for f in need}
    if strict:
        require_complete(prep)
    return prep


def require_complete(prep: Preparation) -> None:
    """Fail naming every feature that was NULL on all rows it was fitted on."""
    empty = [f for f, (_, m) in prep.residual_counts.items() if m is None]
    if empty:
        raise ValueError("feature is NULL on every row: " + ", ".join(empty))


def residual_report(derived: DataFrame) -> DataFrame:
    """Per feature still holding NULLs: how many are filled and the median."""
    spark = derived.sparkSession
    nulls = derived.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in FEATURES]).first()
    need = [f for f in FEATURES if nulls[f] > 0]
    med = column_medians(derived, need)
    empty = [f for f in need if med[f][1] is None]
    if empty:
        raise ValueError("feature is NULL on every row: " + ", ".join(empty))
    rows = [(f, int(nulls[f]), float(med[f][1])) for f in need]
    return spark.createDataFrame(rows, "feature string, n_filled bigint, median double")
