"""Runs over given tables and delivered files, and scoring with a saved run."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators import models as MO
from loanbook.operators import monitoring as MN
from loanbook.operators.portfolio import calibrate
from loanbook.plans import ingest, modeling
from loanbook.sources.tables import read_export_csv_rows


def test_saved_run_scores_as_before(spark, sf0001):
    loans = ingest.clean_loan_table(spark, sf0001)
    run = modeling.TableRun(loans, forest_trees=5, forest_depth=4)
    run.save_scorer()
    before = {r.loan_id: r.default_prob for r in MO.predict(run.forest, run.prep.transform(loans)).collect()}
    after = {r.loan_id: r.default_prob for r in modeling.score_with_saved_run(spark, run.folder, loans).collect()}
    assert before == after and len(after) == loans.count()


def test_open_loans_are_scored_whole(spark, sf0001, monkeypatch):
    run = modeling.fitted_run(spark, sf0001, forest_trees=5, forest_depth=4)
    monkeypatch.setattr(modeling, "fitted_run", lambda *a: run)
    loans = modeling.price_open_loans(spark, sf0001)
    assert loans.count() and loans.where("default_prob is null or default_prob not between 0 and 1").isEmpty()
    assert loans.join(ingest.clean_loan_table(spark, sf0001), "loan_id").isEmpty()


def test_given_split_keeps_test_loans_out_of_the_fit(spark, sf0001):
    loans = ingest.clean_loan_table(spark, sf0001)
    split = F.when(F.col("loan_id") % 4 == 0, "test").otherwise("train")
    marked = loans.withColumn("split", split)
    spoiled = marked.withColumn("annual_inc", F.when(split == "test", 1e9).otherwise(F.col("annual_inc")))
    runs = [modeling.TableRun(t) for t in (marked, spoiled)]
    assert runs[0].prep.first_medians == runs[1].prep.first_medians
    assert runs[0].scaler == runs[1].scaler
    assert runs[0].test_rows().where("loan_id % 4 != 0").isEmpty()


def test_csv_headers_may_differ_but_status_is_needed(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,loan_status,title\n1,Current," a ""b"",\nc "\n')
    (tmp_path / "b.csv").write_text(" LOAN_STATUS ,Id\nFully Paid,2\n")
    rows = {r["id"]: (r["loan_status"], r["title"]) for r in
            read_export_csv_rows(spark, str(tmp_path), required=["loan_status"]).collect()}
    assert rows == {"1": ("Current", ' a "b",\nc '), "2": ("Fully Paid", None)}
    (tmp_path / "c.csv").write_text("id\n3\n")
    with pytest.raises(ValueError, match="loan_status"):
        read_export_csv_rows(spark, str(tmp_path), required=["loan_status"])


def test_calibration_keeps_ends_and_missing_values(spark):
    given = [(0.5,), (0.8,), (0.0,), (1.0,), (None,), (float("nan"),)]
    got = [r.calibrated_prob for r in calibrate(spark.createDataFrame(given, "default_prob double"), 0.2).collect()]
    assert got[:5] == [pytest.approx(0.2), pytest.approx(0.5), 0.0, 1.0, None] and got[5] != got[5]


def test_decisions_split_every_application(spark):
    rows = [(0.1, 100.0), (0.3, 50.0), (0.2, -5.0), (0.05, None)]
    apps = spark.createDataFrame(rows, "default_prob double, loan_amnt double").selectExpr(
        "*", "timestamp'2019-01-09 12:00:00' as received_at", "'web' as channel")
    row = MN.decision_summary(apps, 0.2).first()
    assert str(row.week_start) == "2019-01-07"
    assert tuple(row)[2:] == (4, 2, 2, 145.0, 100.0, 45.0)


def test_status_moves_across_groups_of_lines(spark):
    rows = [(str(i % 2), f"s{i // 2 % 3}", i) for i in range(24)]
    lines = spark.createDataFrame(rows + rows[:5], "id string, loan_status string, line_no long").selectExpr(
        "*", "'a.csv' as source_file", "timestamp'2019-01-09 12:00:00' as exported_at")
    whole, grouped = (sorted(map(tuple, ingest.C.status_migration(lines, n).collect())) for n in (1000, 3))
    assert whole == grouped and sum(r[2] for r in whole) == 22
