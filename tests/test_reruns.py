"""Results follow their input, whatever ran before and however it arrives."""

from pyspark.sql import functions as F

from loanbook.functions import ranking
from loanbook.operators import features as FE
from loanbook.plans import ingest, modeling
from loanbook.sources.tables import read_export_csv_rows


def test_ingest_sees_appended_rows(spark, sf0001, tmp_path):
    exports = spark.read.parquet(f"{sf0001}/loan_exports.parquet")
    target = f"{tmp_path}/loan_exports.parquet"
    early = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    exports.where(early).write.parquet(target)
    before = ingest.ingest_loan_exports(spark, str(tmp_path)).count()
    exports.where(~early | early.isNull()).write.mode("append").parquet(target)
    after = ingest.ingest_loan_exports(spark, str(tmp_path))
    assert 0 < before < after.count()
    assert after.exceptAll(ingest.clean_loan_table(spark, sf0001)).isEmpty()


def test_split_and_scaling_fit_no_model(spark, sf0001, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a model was fitted")

    modeling._RUNS.clear()
    monkeypatch.setattr(modeling.MO, "train_forest", refuse)
    assert modeling.predict_default(spark, sf0001).count()
    modeling._RUNS.clear()
    monkeypatch.setattr(modeling.MO, "train_logistic", refuse)
    for job in (modeling.stratified_split, modeling.upsample_minority, modeling.standardize_features,
                modeling.fit_feature_preparation):
        assert job(spark, sf0001).count()
    modeling._RUNS.clear()


def test_preparation_fills_features_complete_when_fitted(spark, sf0001):
    loans = ingest.clean_loan_table(spark, sf0001)
    prep = FE.fit_preparation(loans.where("open_acc is not null"))
    later = prep.transform(loans.withColumn("open_acc", F.lit(None).cast("double")))
    assert later.where("open_acc is null").isEmpty()


def test_tied_values_need_no_further_rounds(spark, monkeypatch):
    rounds = []
    narrow = ranking._narrow
    monkeypatch.setattr(ranking, "_narrow", lambda *a: rounds.append(1) or narrow(*a))
    values = spark.range(3000).select(F.lit("x").alias("g"), F.when(F.col("id") % 3 == 0, 36.0).otherwise(60.0).alias("v"))
    got = ranking.exact_quantiles(values, "g", "v", [0.25, 0.5], max_bracket=100)
    assert (got["x"][0.25], got["x"][0.5]) == (36.0, 60.0)
    assert len(rounds) <= 1


def test_csv_files_are_matched_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,loan_amnt,annual_inc\n1,1000,50000\n")
    (tmp_path / "b.csv").write_text("annual_inc,id\n70000,2\n")
    rows = {r["id"]: (r["loan_amnt"], r["annual_inc"], r["source_file"]) for r in read_export_csv_rows(spark, str(tmp_path)).collect()}
    assert rows == {"1": ("1000", "50000", "a.csv"), "2": (None, "70000", "b.csv")}
