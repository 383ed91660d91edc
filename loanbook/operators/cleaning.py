"""Cleaning raw loan export rows into the clean loan table.

Raw rows keep every loan field as text. Cleaning normalises headers, turns
null-like tokens into NULL, parses numbers and percents, normalises the
categorical text, labels the loan status, keeps the latest snapshot of every
loan and drops loans whose status is not resolved (paid or defaulted).

Everything is a projection, a filter or one aggregation keyed by ``loan_id``.
The latest snapshot is picked with ``max(struct(version, fields))``, which
Spark aggregates partially on the map side, so a loan id that is repeated a
huge number of times never lands in one task as raw rows.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.text import (
    clean_text, lookup, null_tokens, parse_decimal, parse_integer_id, parse_number_columns, trim_ws,
)

# Status texts (after trimming, case-sensitive) that mean the loan defaulted.
DEFAULT_STATUSES = (
    "Charged Off",
    "Default",
    "Late (31-120 days)",
    "Late (16-30 days)",
    "Does not meet the credit policy. Status:Charged Off",
)
# Status texts that mean the loan was repaid.
PAID_STATUSES = (
    "Fully Paid",
    "Does not meet the credit policy. Status:Fully Paid",
)

# Status texts of loans that are still being repaid in time.
OPEN_STATUSES = ("Current", "In Grace Period")
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# FICO score assumed from the first letter of the grade when no FICO column exists.
GRADE_FICO = {"A": 760, "B": 720, "C": 690, "D": 660, "E": 640, "F": 620, "G": 600}
DEFAULT_FICO = 670
# Offset from fico_range_high to the low end of the range.
FICO_HIGH_OFFSET = 4

# An issue month: English month name of three letters, hyphen, year.
ISSUE_MONTH_PATTERN = r"^(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-([0-9]{4})$"

# Employment-length markers that mean "unknown" after trimming.
UNKNOWN_EMP_LENGTH = ("nan", "n/a", "N/A")
UNKNOWN = "Unknown"

# Home-ownership values folded into OTHER.
OTHER_HOME = ("ANY", "NONE")

NUMERIC_COLUMNS = ("loan_amnt", "annual_inc", "dti", "delinq_2yrs", "fico_range_low",
                   "open_acc", "pub_rec")
PERCENT_COLUMNS = ("int_rate", "revol_util")

# The clean loan table: loan_id, then the 15 loan columns in this order.
LOAN_COLUMNS = (
    ("loan_amnt", "double"), ("term", "string"), ("int_rate", "double"),
    ("grade", "string"), ("emp_length", "string"), ("home_ownership", "string"),
    ("annual_inc", "double"), ("purpose", "string"), ("dti", "double"),
    ("delinq_2yrs", "double"), ("fico_range_low", "double"), ("open_acc", "double"),
    ("pub_rec", "double"), ("revol_util", "double"), ("loan_status", "int"),
)
LOAN_COLUMN_NAMES = tuple(name for name, _ in LOAN_COLUMNS)

ROW_KEY = ("source_file", "line_no")
SNAPSHOT_ORDER = ("exported_at", "source_file", "line_no")


# ---------------------------------------------------------------- headers

def normalize_header(name: str) -> str:
    return name.strip().lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its trimmed, lower-cased name."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def header_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position and normalised name."""
    rows = [(i + 1, normalize_header(c)) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "position int, name string")


# ------------------------------------------------------------ row filters

def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per delivered line: exact repeats share (source_file, line_no)."""
    return df.dropDuplicates(list(ROW_KEY))


def is_banner(id_col="id"):
    """The prospectus banner: the id text, lower-cased, names notes or an offer."""
    low = F.lower(F.col(id_col))
    return low.contains("notes") | low.contains("offered")


def drop_banner_rows(df: DataFrame) -> DataFrame:
    """Remove banner lines wherever they sit; footers and loans stay."""
    return df.where(~F.coalesce(is_banner(), F.lit(False)))


def limit_rows(df: DataFrame, nrows: int | None) -> DataFrame:
    """The first ``nrows`` rows in delivery order (export time, file, line);
    0 or None keeps all. The cut ignores the status."""
    if not nrows:
        return df
    return df.orderBy(*SNAPSHOT_ORDER).limit(int(nrows))


# ----------------------------------------------------------- field rules

def label_status_expr(c="loan_status"):
    """1 for a default status, 0 for a paid one, NULL otherwise."""
    t = clean_text(c)
    return (F.when(t.isin(list(DEFAULT_STATUSES)), F.lit(1))
            .when(t.isin(list(PAID_STATUSES)), F.lit(0))
            .cast("int"))


def emp_length_expr(c="emp_length"):
    t = clean_text(c)
    return F.when(t.isNull() | t.isin(list(UNKNOWN_EMP_LENGTH)), F.lit(UNKNOWN)).otherwise(t)


def term_expr(c="term"):
    return clean_text(c)


def grade_expr(c="grade"):
    return F.upper(clean_text(c))


def home_ownership_expr(c="home_ownership"):
    t = F.upper(clean_text(c))
    return F.when(t.isin(list(OTHER_HOME)), F.lit("OTHER")).otherwise(t)


def fico_from_high_expr(c="fico_range_high"):
    return parse_decimal(null_tokens(c)) - F.lit(float(FICO_HIGH_OFFSET))


def fico_from_grade_expr(c="grade"):
    """First character of the raw grade (no trimming or case change)."""
    first = F.substring(null_tokens(c), 1, 1)
    return lookup(first, {k: float(v) for k, v in GRADE_FICO.items()}, float(DEFAULT_FICO))


def fico_fallback_expr(columns: Sequence[str]):
    """fico_range_low from the columns an export has: the column itself, else
    fico_range_high - 4, else the grade's letter, else 670."""
    if "fico_range_low" in columns:
        return parse_decimal(null_tokens("fico_range_low"))
    if "fico_range_high" in columns:
        return fico_from_high_expr()
    if "grade" in columns:
        return fico_from_grade_expr()
    return F.lit(float(DEFAULT_FICO))


def issue_year_expr(c="issue_d"):
    """The year of a month text such as Dec-2017; NULL for any other text."""
    month = F.regexp_extract(trim_ws(c), ISSUE_MONTH_PATTERN, 1)
    return F.when(month != "", month).cast("int")


def month_number_expr(c="issue_d"):
    """Months since year 0 of a month text such as Dec-2017; NULL for any other text."""
    name = F.lower(F.substring(trim_ws(c), 1, 3))
    return issue_year_expr(c) * 12 + F.array_position(F.array(*[F.lit(m) for m in MONTHS]), name).cast("int") - 1


def state_expr(c="addr_state"):
    return F.nullif(F.upper(clean_text(c)), F.lit(""))


def text_field_exprs(columns: Sequence[str]) -> dict:
    """Clean-column expressions for the text fields an export has (and the
    FICO fallback when the export lacks fico_range_low). Numeric and
    percent fields are parsed separately by :func:`parse_number_columns`."""
    present = set(columns)
    out = {}
    if "fico_range_low" not in present:
        out["fico_range_low"] = fico_fallback_expr(columns)
    if "term" in present:
        out["term"] = term_expr()
    if "grade" in present:
        out["grade"] = grade_expr()
    if "emp_length" in present:
        out["emp_length"] = emp_length_expr()
    if "home_ownership" in present:
        out["home_ownership"] = home_ownership_expr()
    if "purpose" in present:
        out["purpose"] = null_tokens("purpose")
    if "loan_status" in present:
        out["loan_status"] = label_status_expr()
    return out


def require_status(df: DataFrame) -> None:
    if "loan_status" not in df.columns:
        raise ValueError("the export has no loan_status column; loans cannot be labelled")


def conform_schema(df: DataFrame, warn: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """loan_id and the 15 loan columns in fixed order (then any ``keep``
    columns); absent columns are added as typed NULLs, with a warning naming
    each."""
    missing = [name for name in LOAN_COLUMN_NAMES if name not in df.columns]
    if missing and warn:
        warnings.warn("clean loans lack columns filled with NULL: " + ", ".join(missing),
                      stacklevel=2)
    cols = [F.col("loan_id").cast("bigint")]
    for name, dtype in LOAN_COLUMNS:
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols, *keep)


# -------------------------------------------------------- snapshots

def with_loan_id(df: DataFrame) -> DataFrame:
    return df.withColumn("loan_id", parse_integer_id("id"))


def latest_snapshots(df: DataFrame, payload: Sequence[str]) -> DataFrame:
    """One row per loan_id (rows with an integer id only): the row with the
    latest export time, ties by the greatest file name, then line number.

    Implemented as ``max(struct(version, payload))`` grouped by loan_id, a
    partially aggregated hash aggregate: one shuffle, skew-safe."""
    rows = df.where(F.col("loan_id").isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in SNAPSHOT_ORDER],
                          *[F.col(c) for c in payload if c not in SNAPSHOT_ORDER]))
    return (rows.groupBy("loan_id").agg(best.alias("_best"))
            .select("loan_id", "_best.*"))


def prepare_rows(df: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Raw export rows with normalised headers, loan_id and clean fields
    (status as its 0/1 label) next to the snapshot version columns. ``extra``
    names further fields as expressions over the raw row.

    Text rules run in one projection; numbers are parsed by the layered
    projections of :func:`parse_number_columns`, which keep each regex and
    cast to a single evaluation per field."""
    df = normalize_headers(df)
    require_status(df)
    present = set(df.columns)
    numeric = [c for c in NUMERIC_COLUMNS if c in present]
    percent = [c for c in PERCENT_COLUMNS if c in present]
    text = text_field_exprs(df.columns) | dict(extra or {})
    version = [c for c in SNAPSHOT_ORDER if c in present]
    base = df.select(parse_integer_id("id").alias("loan_id"), *version,
                     *[expr.alias(name) for name, expr in text.items()], *numeric, *percent)
    return parse_number_columns(base, numeric, percent, keep=["loan_id", *version, *text])


def latest_clean_rows(exports: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """The newest row of each loan with clean fields, resolved or not."""
    rows = prepare_rows(exports, extra)
    return latest_snapshots(rows, [c for c in rows.columns if c != "loan_id"])


def clean_loans(exports: DataFrame, warn: bool = True,
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Raw export rows -> one clean, labelled row per resolved loan.

    Steps: null tokens and text rules, integer ids only (banners and footers
    fall out here), latest snapshot per loan, then only loans whose latest
    status is a default or a repayment. Output: loan_id, the 15 loan columns
    and the ``extra`` ones (see :func:`prepare_rows`)."""
    latest = latest_clean_rows(exports, extra)
    return conform_schema(latest.where(F.col("loan_status").isNotNull()), warn=warn, keep=tuple(extra or ()))


def clean_loans_versioned(exports: DataFrame) -> DataFrame:
    """Latest snapshot per loan, resolved or not, keeping the version columns
    (exported_at, source_file, line_no); the upsert target of merges."""
    return conform_schema(latest_clean_rows(exports), warn=False, keep=SNAPSHOT_ORDER)


def merge_snapshots(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of cleaned snapshots into a versioned loan table.

    Both inputs hold loan_id, the loan columns and the version columns.
    A loan takes whichever row is newer; running the same batch twice gives
    the same table. Unresolved rows are kept so that a newer unresolved
    snapshot can remove a loan; :func:`resolved` drops them."""
    cols = ["loan_id", *SNAPSHOT_ORDER, *LOAN_COLUMN_NAMES]
    both = current.select(*cols).unionByName(batch.select(*cols))
    best = F.max(F.struct(*[F.col(c) for c in SNAPSHOT_ORDER], *[F.col(c) for c in LOAN_COLUMN_NAMES]))
    return both.groupBy("loan_id").agg(best.alias("_b")).select("loan_id", "_b.*")


def resolved(versioned: DataFrame) -> DataFrame:
    """The clean loan table from a versioned one: labelled loans only."""
    return conform_schema(versioned.where(F.col("loan_status").isNotNull()), warn=False)


def file_snapshots(exports: DataFrame) -> DataFrame:
    """For each loan and delivered file its newest line there, with the raw
    status text, and the number of its distinct lines (``n_lines``)."""
    rows = (exports.select(parse_integer_id("id").alias("loan_id"), "loan_status",
                           *SNAPSHOT_ORDER)
            .where(F.col("loan_id").isNotNull()))
    # Exact repeats collapse first (partial aggregation keeps hot keys cheap);
    # each remaining row is one distinct delivered line of its loan.
    lines = rows.groupBy("loan_id", *ROW_KEY).agg(
        F.max(F.struct("exported_at", "loan_status")).alias("_r"))
    lines = lines.select("loan_id", *ROW_KEY, "_r.exported_at", "_r.loan_status")
    best = F.max(F.struct("exported_at", "line_no", "loan_status"))
    return (lines.groupBy("loan_id", "source_file").agg(best.alias("_b"), F.count("*").alias("n_lines"))
            .select("loan_id", "source_file", "_b.*", "n_lines"))


def merge_file_snapshots(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert by loan and file; of two deliveries of a file the fuller one counts."""
    fuller = F.max(F.struct("n_lines", "exported_at", "line_no", "loan_status"))
    return (current.unionByName(batch).groupBy("loan_id", "source_file").agg(fuller.alias("_b"))
            .select("loan_id", "source_file", "_b.*"))


def newest_snapshots(files: DataFrame) -> DataFrame:
    """Latest raw snapshot per loan (resolved or not) with its raw status text
    and the number of distinct delivered lines of that loan."""
    best = F.max(F.struct(*[F.col(c) for c in SNAPSHOT_ORDER], F.col("loan_status")))
    return (files.groupBy("loan_id").agg(best.alias("_b"), F.sum("n_lines").alias("n_snapshots"))
            .select("loan_id", "_b.loan_status", "_b.source_file", "_b.line_no", "_b.exported_at", "n_snapshots"))


def quarantine_rows(exports: DataFrame) -> DataFrame:
    """Every distinct delivered line that does not become a clean loan, with
    the first reason that applies: banner, not_a_loan, superseded (another
    line of the loan is newer) or unresolved_status."""
    def shaped(df):
        return df.select(parse_integer_id("id").alias("loan_id"),
                         F.coalesce(is_banner(), F.lit(False)).alias("_banner"),
                         label_status_expr().alias("_label"), *SNAPSHOT_ORDER)

    raw = exports.select("id", "loan_status", *SNAPSHOT_ORDER)
    rows = shaped(distinct_rows(raw))
    # The newest line per loan straight from the raw rows: exact copies
    # give the same maximum, so they need no deduplication first.
    chosen = (shaped(raw).where(F.col("loan_id").isNotNull())
              .groupBy("loan_id")
              .agg(F.max(F.struct(*[F.col(c) for c in SNAPSHOT_ORDER], F.col("_label")))
                   .alias("_c"))
              .select("loan_id", F.col("_c.source_file").alias("_c_file"),
                      F.col("_c.line_no").alias("_c_line"), F.col("_c._label").alias("_c_label")))
    # The chosen side is unique per key; adaptive skew-join splitting covers a
    # loan id with very many lines. Lines without a loan id would all meet in
    # one task, so they stay out of the join.
    is_loan = F.col("loan_id").isNotNull()
    joined = (rows.where(is_loan).join(chosen, "loan_id", "left")
              .unionByName(rows.where(~is_loan), allowMissingColumns=True))
    is_chosen = ((F.col("source_file") == F.col("_c_file")) & (F.col("line_no") == F.col("_c_line")))
    reason = (F.when(F.col("_banner"), F.lit("banner"))
              .when(F.col("loan_id").isNull(), F.lit("not_a_loan"))
              .when(~is_chosen, F.lit("superseded"))
              .when(F.col("_c_label").isNull(), F.lit("unresolved_status")))
    return (joined.select("source_file", "line_no", "loan_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def status_migration(exports: DataFrame, lines_per_group: int = 100_000) -> DataFrame:
    """How often loans move from one status to the next one exported.

    Each loan's lines are ordered by export time, file and line; every line with
    a successor is one move. Missing and empty statuses are one status, NULL.
    A loan's lines are gathered in groups of neighbouring lines of one file, so
    that no task holds a whole loan that has very many lines; only the first
    status of the next group is fetched across groups."""
    group = ["exported_at", "source_file", "_group"]
    status = F.nullif(clean_text("loan_status"), F.lit(""))
    lines = (exports.select(parse_integer_id("id").alias("loan_id"), "exported_at", "source_file",
                            F.floor(F.col("line_no") / lines_per_group).alias("_group"),
                            F.struct("line_no", status.alias("status")).alias("_line"))
             .where(F.col("loan_id").isNotNull()))
    # A set, since lines may be delivered twice.
    groups = lines.groupBy("loan_id", *group).agg(F.sort_array(F.collect_set("_line")).alias("_lines"))
    following = F.lead(F.array(F.get("_lines", F.lit(0)))).over(Window.partitionBy("loan_id").orderBy(*group))
    chain = groups.select(F.concat("_lines", F.coalesce(following, F.slice("_lines", 1, 0))).alias("_lines"))
    moves = chain.select(F.explode(F.transform(
        F.slice("_lines", F.lit(1), F.size("_lines") - 1),
        lambda line, i: F.struct(line["status"].alias("from_status"),
                                 F.get(F.col("_lines"), i + 1)["status"].alias("to_status")))).alias("_m"))
    counts = moves.groupBy("_m.from_status", "_m.to_status").agg(F.count("*").alias("n_moves"))
    total = F.sum("n_moves").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", F.col("n_moves") / total)
