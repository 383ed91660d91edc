"""Decisions of the corpus stages hold for rows, not for ids."""

import corpus_pipeline


def made_text(name):
    return " ".join(f"{name}{k}" for k in range(30))


def rows_of(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_missing_and_repeated_ids(spark, tmp_path):
    leaked, clean, other = map(made_text, ("leaked", "clean", "other"))
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, leaked), (None, clean), (5, leaked), (5, other)], "doc_id bigint, text string")
    assert rows_of(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted([(None, clean), (5, other)], key=str)

    docs = spark.createDataFrame([(3, clean), (5, clean), (5, other), (None, other), (None, leaked), (None, leaked), (7, None)],
                                 "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert rows_of(kept) == sorted([(3, clean), (5, other), (None, leaked), (7, None)], key=str)
