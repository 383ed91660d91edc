"""Physical plans stay in the JVM and keep windows bounded."""

import os

import pytest

from loanbook.functions import ranking
from loanbook.plans import features as FT
from loanbook.plans import ingest as I
from loanbook.plans import portfolio as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [I.read_loan_exports, I.quarantine_export_rows,
                                 FT.build_feature_table, FT.correlation_matrix,
                                 P.price_scored_portfolio, P.threshold_sweep, P.roc_curve,
                                 P.evaluate_models])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns_and_pushes_model_filter(spark, data_root):
    plan = _plan(P.score_loans(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "score" in line][0]
    assert "model_name" in scan and "PushedFilters: [IsNotNull(model_name), EqualTo(model_name" in scan
    assert "ReadSchema: struct<loan_id:bigint,model_name:string,score:double,scored_at:" in scan


def test_large_running_totals_window_by_bucket(spark):
    df = spark.range(0, 5000).selectExpr("id % 2 AS g", "id AS s", "1L AS v")
    out = ranking.running_totals(df, ["g"], ["s"], ["v"], rows_per_bucket=500)
    plan = _plan(out)
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all(ranking.BUCKET_COL in line for line in windows
                           if "v_cum" in line or "sum(v" in line)
    rows = out.where("g = 1").orderBy("s").collect()
    assert [r.v_cum for r in rows] == list(range(1, 2501))
