"""Prepare a text corpus for training: drop toxic documents, near copies and
benchmark leaks, cut repeated passages, and encode what is left.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import bpe, decontaminate, jaccard, jobs, repeats, toxicity
from loanbook.session import materialize

#: Row keys are sent to every task up to this number, 8 bytes each; more are joined by a shuffle.
MOST_SENT_KEYS = 200_000
#: Names a row by its id and text: ids may be missing or repeated.
KEY = "row_key"
TOXIC_SCORE = 0.7
#: Shortest repeated passage to cut, in bytes. A passage of 51 words has at least 101.
PASSAGE_BYTES = 100


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose key is in ``keys`` (``left_semi``) or is not (``left_anti``)."""
    keys = materialize(keys.distinct(), "row-keys")
    return keyed(docs).join(F.broadcast(keys) if keys.count() <= MOST_SENT_KEYS else keys, KEY, how).select(docs.columns)


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows that ``found`` does not name; its ``doc_id`` holds row keys."""
    return matching(docs, found.select(F.col("doc_id").alias(KEY)), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    scored = toxicity.score_toxicity(keyed(docs), jobs.toxicity_model(spark, data_dir, docs), id_col=KEY)
    return without(docs, scored.where(F.col("score") >= TOXIC_SCORE))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 over five-word shingles, the
    one with the smallest id, or one without an id if none has any; rows that
    share id and text count as one."""
    linked = jaccard.similar_documents(keyed(docs), width=5, percent=80, id_col=KEY)
    rows = materialize(linked.groupBy(F.col("doc_id").alias(KEY)).agg(
        F.min("component_id").alias("component"), F.count("*").alias("times")), "near-copies")
    first = rows.join(keyed(docs).select(KEY, "doc_id").distinct(), KEY).groupBy("component") \
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", KEY)).alias("first"))
    kept = matching(docs, first.select(f"first.{KEY}"), "left_semi")
    if rows.where("times > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has. A document of which
    nothing is left goes."""
    others = [c for c in docs.columns if c != "text"]
    cut = repeats.cut_repeats(docs, length=PASSAGE_BYTES, whole_characters=True, carry=others)
    text = F.decode("kept", "UTF-8")
    columns = {c: F.col("carried")[c] for c in others} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.where((F.size("spans") == 0) | (F.trim(text) != "")).select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, decontaminate.find_leaks(keyed(docs), jobs.table(spark, data_dir, "benchmark"), id_col=KEY))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_and_decode(docs, jobs.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
