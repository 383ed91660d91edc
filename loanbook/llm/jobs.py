"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one row
per document or match. Digest columns (checksums, counts) are derived here;
the operators return texts, spans, ids and files."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import (bpe, decontaminate, fill_middle, jaccard, nearest, ngram_lm, quality, repeats, shards, simhash,
                          token_files, toxicity)
from loanbook.llm.labels import fold, labelled_ids, labelled_sample
from loanbook.session import join_path, scratch_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and give each document's
    place, length and checksum, so that two copies of the files can be compared."""
    folder = scratch_dir(spark, "tokens")
    token_files.write_tokens(table(spark, data_dir, "documents"), folder,
                             tokenizer_path("word_bpe_49k.json"), end_id=2)

    def checksums(batches):
        for batch in batches:
            values = [v.as_buffer() for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([v.size // 4 for v in values], pa.int64()),
                 pa.array([zlib.crc32(v) for v in values], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_tokens(spark, folder).mapInArrow(
        checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text with a byte-level vocabulary and give
    digests of the ids and of the decoded text."""
    coded = bpe.encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return nearest.search_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; copies stay together."""
    placed = shards.assign_shards(table(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on all labelled documents of folds 0 and 2 of 3; fold 1 stays unseen."""
    return toxicity.fit_toxicity(docs, labelled_ids(table(spark, data_dir, "labels"), "toxic", fold("doc_id", 3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a score of 0.7 or more is called toxic."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a score of 0.5 or more is called good."""
    labelled = labelled_sample(table(spark, data_dir, "labels"), "quality", quality.FIT_DOCUMENTS, fold("doc_id", 3) != 1)
    scored = quality.score_quality(table(spark, data_dir, "documents"), labelled)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents linked by a similarity of 0.85 over four-word shingles."""
    return jaccard.similar_documents(table(spark, data_dir, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text once each run of 50 bytes that an earlier
    document has is cut out."""
    cut = repeats.cut_repeats(table(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["last"] - s["first"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside documents, with the place of the best match."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every text under a model of six sevenths of the corpus."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    return ngram_lm.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fingerprint_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose fingerprints differ in at most four bits."""
    copies = simhash.near_copies(table(spark, data_dir, "documents"))
    return copies.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text rearranged for fill-in-the-middle training, with digests of
    the new text and of the text restored from it."""
    texts = fill_middle.restore_texts(fill_middle.fill_in_middle(table(spark, data_dir, "documents")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
