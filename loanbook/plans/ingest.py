"""Ingestion jobs: raw export rows to the clean loan table, and the reports
that show each cleaning rule on its own."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.text import CSV_NULL_TOKENS, clean_text, null_tokens, parse_number_columns
from loanbook.operators import cleaning as C
from loanbook.operators import monitoring as MN
from loanbook.session import input_state, join_path, materialize, output_dir
from loanbook.sources.stored import StoredTable
from loanbook.sources.tables import EXPORTS, read_exports, read_exports_as_text

# Rows of an export, one per delivered line, kept apart by this key.
KEY = ["source_file", "line_no"]


_CLEAN: dict = {}


def exports_key(spark: SparkSession, data_dir: str, *more) -> tuple:
    """Names a result derived from the exports as they are now."""
    return spark.sparkContext.applicationId, data_dir, input_state(spark, join_path(data_dir, f"{EXPORTS}.parquet")), *more


def clean_loan_table(spark: SparkSession, data_dir: str, nrows: int | None = None,
                     write_to: str | None = None) -> DataFrame:
    """The clean loan table computed from the exports.

    Many jobs start from it, so it is computed once per session and state of
    the delivered files and checkpointed to the shared checkpoint folder: later jobs read
    the materialised table instead of re-cleaning the exports, and its
    lineage is cut."""
    key = exports_key(spark, data_dir, nrows or None)
    if key not in _CLEAN:
        exports = read_exports(spark, data_dir)
        if nrows:
            exports = C.limit_rows(C.drop_banner_rows(C.distinct_rows(exports)), nrows)
        _CLEAN[key] = materialize(C.clean_loans(exports), "clean-loans", path=write_to)
    elif write_to:
        _CLEAN[key].write.parquet(write_to)
    return _CLEAN[key]


def ingest_loan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exports and write the clean loan table as Parquet; returns
    the written table, which also cuts the lineage for later steps."""
    path = output_dir(spark, "clean_loans")
    clean_loan_table(spark, data_dir, write_to=path)
    return spark.read.parquet(path)


def ingest_export_csv(spark: SparkSession, csv_path: str, table_path: str,
                      multi_line: bool = True, mode: str = "errorifexists") -> DataFrame:
    """Clean delivered export CSV files (a file, folder or glob) and write
    the clean loan table to ``table_path``; returns the written table. An
    existing table is kept unless the caller passes another save ``mode``."""
    from loanbook.sources.tables import read_export_csv_rows
    C.clean_loans(read_export_csv_rows(spark, csv_path, multi_line, required=["loan_status"])) \
        .write.mode(mode).parquet(table_path)
    return spark.read.parquet(table_path)


def read_loan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines as text. What the common CSV readers take for missing is
    NULL; other text is kept."""
    fields = ("id", "loan_amnt", "int_rate", "emp_length", "loan_status")
    rows = C.distinct_rows(read_exports_as_text(spark, data_dir).select(*KEY, *fields))
    return rows.select(*KEY, *[null_tokens(c, CSV_NULL_TOKENS).alias(c) for c in fields])


def drop_banner_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.distinct_rows(read_exports(spark, data_dir).select(*KEY, "id", "loan_status"))
    return C.drop_banner_rows(rows)


def limit_rows(spark: SparkSession, data_dir: str, nrows: int = 100_000) -> DataFrame:
    rows = C.distinct_rows(read_exports(spark, data_dir).select(*KEY, "id", "exported_at"))
    return C.limit_rows(C.drop_banner_rows(rows), nrows).select(*KEY, "id")


def upsert_snapshots(exports: DataFrame, table: StoredTable) -> DataFrame:
    """Upsert delivered files into the loan snapshot table and return its loans.
    The table has a row for each loan and file, so a file that is delivered
    again changes nothing; a batch holds whole files."""
    return C.newest_snapshots(table.merge(C.file_snapshots(exports), C.merge_file_snapshots))


def dedupe_loan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot per loan, upserted into a new loan snapshot table."""
    return upsert_snapshots(read_exports(spark, data_dir), StoredTable(spark, output_dir(spark, "loan_snapshots")))


def loan_status_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans move between statuses from one export to the next."""
    return C.status_migration(read_exports(spark, data_dir))


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signs of a broken delivery, for each delivered file."""
    return MN.audit_files(read_exports(spark, data_dir))


def default_timing_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the loans of each grade default or are repaid."""
    return MN.default_timing(read_exports(spark, data_dir))


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not become clean loans, written apart from the table."""
    path = output_dir(spark, "quarantine")
    C.quarantine_rows(read_exports(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# Export time (UTC) that separates the existing table from the new batch.
BATCH_START = datetime(2019, 4, 1, tzinfo=timezone.utc)


def merge_exports(exports: DataFrame, table: StoredTable) -> DataFrame:
    """Merge delivered rows into a stored loan table by loan id and return its
    clean loans. The table also keeps unresolved loans, so that a newer
    unresolved snapshot removes a loan, and an older one does not; merging the
    same rows again changes nothing."""
    return C.resolved(table.merge(C.clean_loans_versioned(exports), C.merge_snapshots))


def is_new_batch():
    """Whether a row was exported from April 2019 on."""
    return F.col("exported_at") >= F.timestamp_micros(F.lit(int(BATCH_START.timestamp()) * 1_000_000))


def merge_export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports delivered from April 2019 into the table made from
    the earlier ones."""
    exports = read_exports(spark, data_dir)
    late = is_new_batch()
    table = StoredTable(spark, output_dir(spark, "merged_loans"))
    merge_exports(exports.where(~late), table)
    return merge_exports(exports.where(late), table)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.header_report(read_exports(spark, data_dir))


def _rows(spark, data_dir, *cols):
    return C.distinct_rows(read_exports(spark, data_dir).select(*KEY, *cols))


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir, *C.PERCENT_COLUMNS)
    return parse_number_columns(rows, percent=C.PERCENT_COLUMNS, keep=KEY)


def fico_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """fico_range_low as derived when the export lacks that column."""
    rows = _rows(spark, data_dir, "fico_range_high", "grade")
    return rows.select(*KEY, C.fico_fallback_expr(["fico_range_high", "grade"]).alias("fico_range_low"),
                       C.fico_from_grade_expr().alias("fico_from_grade"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _rows(spark, data_dir, *C.NUMERIC_COLUMNS)
    return parse_number_columns(rows, numeric=C.NUMERIC_COLUMNS, keep=KEY)


def normalize_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "emp_length").select(*KEY, C.emp_length_expr().alias("emp_length"))


def normalize_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "term").select(*KEY, C.term_expr().alias("term"))


def normalize_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "grade").select(*KEY, C.grade_expr().alias("grade"))


def normalize_home_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "home_ownership").select(
        *KEY, C.home_ownership_expr().alias("home_ownership"))


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "loan_status").select(*KEY, C.label_status_expr().alias("label"))


def drop_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose status maps to a label; no dedupe by loan id here."""
    rows = _rows(spark, data_dir, "id", "loan_status")
    labelled = rows.select(*KEY, clean_text("id").alias("id"),
                           C.label_status_expr().alias("loan_status"))
    return labelled.where(F.col("loan_status").isNotNull())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean loans of an export without dti and purpose, conformed to the
    15 loan columns (the two come back as NULL, with a warning)."""
    exports = read_exports(spark, data_dir).drop("dti", "purpose")
    return C.clean_loans(exports)
