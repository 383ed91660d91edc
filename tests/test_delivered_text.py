"""What delivered files hold, read as text. The lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from loanbook.functions.text import CSV_NULL_TOKENS
from loanbook.plans import ingest, portfolio
from loanbook.sources.tables import header_lines, read_export_csv


def test_null_like_tokens_of_csv_readers(spark, tmp_path):
    kept = [" NA", "na", "NAN", "0", "N/A ", "1.#INF", "#N/A N/A N/A"]
    rows = [("a.csv", k, t) for k, t in enumerate([*CSV_NULL_TOKENS, *kept])]
    fields = ("loan_amnt", "int_rate", "emp_length", "loan_status")
    spark.createDataFrame(rows, "source_file string, line_no bigint, id string").withColumns({c: F.col("id") for c in fields}) \
        .write.parquet(str(tmp_path / "loan_exports.parquet"))
    got = {r["line_no"]: tuple(r)[2:] for r in ingest.read_loan_exports(spark, str(tmp_path)).collect()}
    n = len(CSV_NULL_TOKENS)
    assert n == 19 and got == {k: (None,) * 5 if k < n else (t,) * 5 for _, k, t in rows}


def test_policy_run_agrees_with_run_metrics(spark, sf0001):
    policy = portfolio.approval_policy_run(spark, sf0001).first()
    metrics = portfolio.run_metrics(spark, sf0001).first()
    assert policy.asDict() == {name: metrics[name] for name in policy.asDict()}
    assert policy["dataset_size"] == ingest.clean_loan_table(spark, sf0001).count()


def test_headers_are_read_in_one_job(spark, tmp_path):
    """Also from long files with quoted line breaks, and names with spaces."""
    long = "x" * 200 + ',"a\nb"\n'
    for k in range(7):
        (tmp_path / f"part {k}.csv").write_text(f'id,"note, {k % 2}"\n' + long * (1 + 20_000 * (k == 3)))
    (tmp_path / "empty.csv").write_text("")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    found = header_lines(spark, str(tmp_path))
    assert len(set(tracker.getJobIdsForGroup(None)) - before) == 1
    assert sorted(found.values()) == ["", *['id,"note, 0"'] * 4, *['id,"note, 1"'] * 3]
    (tmp_path / "empty.csv").write_text("id\n")
    rows = read_export_csv(spark, str(tmp_path), multi_line=True)
    assert set(rows.columns) == {"id", "note, 0", "note, 1"} and rows.count() == 7 + 20_000
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="no column id"):
        read_export_csv(spark, str(tmp_path), multi_line=True, required=["id"])
