"""Output versions, the newest-version lookup and Parquet materialisation."""

from loanbook.session import latest_output, materialize, output_dir


def test_output_versions_are_new_and_found(spark):
    first = output_dir(spark, "versions_check")
    second = output_dir(spark, "versions_check")
    assert first != second
    spark.range(3).write.parquet(first)
    spark.range(5).write.parquet(second)
    newest = latest_output(spark, "versions_check")
    assert newest.endswith(second.rsplit("/", 1)[1])
    assert spark.read.parquet(newest).count() == 5
    assert latest_output(spark, "never_written") is None


def test_materialize_round_trips(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    back = materialize(df, "roundtrip")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert "FileScan parquet" in back._jdf.queryExecution().executedPlan().toString()
