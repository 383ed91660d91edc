"""Models learn from a bounded, repeatable sample of each class."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators import sampling as SA
from loanbook.plans import ingest, modeling


def counts(df):
    return {r["loan_status"]: r["count"] for r in df.groupBy("loan_status").count().collect()}


def test_training_rows_are_bounded_for_each_class(spark, sf0001):
    loans = ingest.clean_loan_table(spark, sf0001)
    whole, same, less = (modeling.TableRun(loans, forest_trees=3, forest_depth=3, fit_rows_per_class=n) for n in (5_000_000, 700, 100))
    training = counts(whole.split.where("split = 'train'"))
    assert 100 < training[1] < 700 and training[0] > 600
    assert whole.balanced.exceptAll(same.balanced).isEmpty() == (training[0] <= 700)
    assert counts(less.balanced) == {0: 100, 1: 100}
    again = modeling.TableRun(loans.repartition(7), fit_rows_per_class=100)
    assert less.balanced.exceptAll(again.balanced).isEmpty()
    assert less.balanced.join(less.test_rows(), "loan_id").isEmpty()
    assert less.test_rows().count() == whole.test_rows().count()
    assert modeling.model_quality(less).count() == 2


@pytest.mark.parametrize("most", [50, 10_000])
def test_rows_below_the_bound_are_unchanged(spark, most):
    rows = spark.range(400).select(F.col("id").alias("loan_id"), (F.col("id") % 10 == 0).cast("int").alias("loan_status"))
    got = SA.bounded_rows(rows, most)
    assert counts(got) == ({0: 50, 1: 40} if most == 50 else {0: 360, 1: 40})
    assert got.subtract(rows).isEmpty() and got.exceptAll(SA.bounded_rows(rows.repartition(5), most)).isEmpty()
