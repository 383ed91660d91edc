"""Readers for the three loan tables and for raw export CSV files.

Export rows keep every loan field as text: the schema is declared, never
inferred, so a junk value cannot change a column's type and the CSV parser
prunes the columns a job does not use.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.cleaning import normalize_header
from loanbook.session import join_path

EXPORTS = "loan_exports"
SCORES = "loan_scores"
APPLICATIONS = "loan_applications"

# Loan fields of an export, in file order; all are read as text.
EXPORT_TEXT_FIELDS = (
    "id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment",
    "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc",
    "verification_status", "issue_d", "loan_status", "purpose", "title", "desc",
    "zip_code", "addr_state", "dti", "delinq_2yrs", "fico_range_low", "fico_range_high",
    "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc", "last_pymnt_d",
)

EXPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in EXPORT_TEXT_FIELDS]
    + [T.StructField("source_file", T.StringType(), False),
       T.StructField("line_no", T.LongType(), False),
       T.StructField("exported_at", T.TimestampType(), False)])

SCORES_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType(), False),
    T.StructField("model_name", T.StringType(), False),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("scored_at", T.TimestampType(), False),
])

APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("loan_amnt", T.DoubleType(), True),
    T.StructField("term", T.StringType(), True),
    T.StructField("int_rate", T.DoubleType(), True),
    T.StructField("grade", T.StringType(), True),
    T.StructField("emp_title", T.StringType(), True),
    T.StructField("emp_length", T.StringType(), True),
    T.StructField("home_ownership", T.StringType(), False),
    T.StructField("annual_inc", T.DoubleType(), True),
    T.StructField("purpose", T.StringType(), False),
    T.StructField("dti", T.DoubleType(), True),
    T.StructField("delinq_2yrs", T.IntegerType(), True),
    T.StructField("fico_range_low", T.DoubleType(), True),
    T.StructField("open_acc", T.IntegerType(), True),
    T.StructField("pub_rec", T.IntegerType(), True),
    T.StructField("revol_util", T.DoubleType(), True),
    T.StructField("addr_state", T.StringType(), False),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORTS)


def read_exports_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports by their declared schema: every loan field is text, whatever
    the files say."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(join_path(data_dir, f"{EXPORTS}.parquet"))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATIONS)


def header_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of every CSV file under ``path``, all read in one job. Each
    file is a partition of its own, and its task stops after the first rows."""
    most, opening = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = spark.conf.get(opening)

    def first_of_file(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return

    # Without separator and quote the line is one field; a multi-line file is never split.
    lines = (spark.read.schema("line string").option("multiLine", True).option("sep", "\u0001").option("quote", "")
             .option("recursiveFileLookup", True).csv(path).select(F.col("_metadata.file_path").alias("file"), "line"))
    spark.conf.set(opening, spark.conf.get(most))
    try:
        found = lines.mapInArrow(first_of_file, "file string, line string").collect()
    finally:
        spark.conf.set(opening, before)

    def readable(name: str) -> str:
        """Spark names files as encoded URIs but takes plain paths."""
        return re.sub("^file:/+", "file:/", unquote(name))

    return {readable(f): "" for f in lines.inputFiles()} | {readable(r["file"]): r["line"] for r in found}


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = False,
                    schema: T.StructType | None = None, with_file: bool = False,
                    required: Sequence[str] = ()) -> DataFrame:
    """Read delivered export CSV files with every column as text. Columns are
    matched across files by trimmed, lower-cased header name; one that a file
    lacks is NULL there, or an error if it is ``required``. ``with_file`` adds
    ``_file_name`` and ``_file_time``.

    Quoted fields may hold commas, doubled quotes and, with ``multi_line``,
    line breaks; a multi-line file cannot be split across tasks, so large
    deliveries should be converted to Parquet once. Null-like tokens are left
    as text here; the cleaning rules decide what they mean.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line).option("mode", "PERMISSIVE")
              .option("nullValue", None).option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        return reader.schema(schema).csv(path)
    # Files may order or omit columns differently; those with one header are read together.
    layouts: dict[tuple, list[str]] = {}
    for file, line in sorted(header_lines(spark, path).items()):
        header = tuple(normalize_header(c) for c in next(csv.reader([line]), []))
        absent = [c for c in required if c not in header]
        if absent:
            raise ValueError(f"{file} has no column {', '.join(absent)}")
        layouts.setdefault(header, []).append(file)
    parts = [reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in header])).csv(files)
             .withColumns({"_file_name": F.col("_metadata.file_name"),
                           "_file_time": F.col("_metadata.file_modification_time")} if with_file else {})
             for header, files in layouts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_export_csv_rows(spark: SparkSession, path: str, multi_line: bool = True,
                         required: Sequence[str] = ()) -> DataFrame:
    """Delivered export CSV files as export rows: every field as text plus
    ``source_file`` (the file name), ``exported_at`` (the file's modification
    time) and ``line_no``, increasing with the position in the file. Files that
    deliver these three as columns keep their own.

    With ``multi_line`` each file is read by one task, so ``line_no`` follows
    the file order (it is not the literal line number when quoted fields
    span lines)."""
    raw = read_export_csv(spark, path, multi_line=multi_line, with_file=True, required=required)
    place = {"source_file": F.col("_file_name"), "exported_at": F.col("_file_time"),
             "line_no": F.monotonically_increasing_id() + 1}
    return raw.withColumns({
        name: F.coalesce(F.col(name).try_cast(EXPORT_SCHEMA[name].dataType), found) if name in raw.columns else found
        for name, found in place.items()}).drop("_file_name", "_file_time")
