"""Stored tables and outputs: one current version, replaced in one step."""

import pytest
from pyspark.sql import functions as F

from loanbook.plans import ingest, portfolio
from loanbook.session import output_root
from loanbook.sources.stored import ReplacedMeanwhile, StoredFolder, StoredTable, stored_output
from loanbook.sources.tables import read_exports


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_failed_write_leaves_the_former_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    assert table.current() is None and table.read() is None
    first = table.replace(lambda path: spark.range(3).write.parquet(path))

    def fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("made-up failure after the data was written")

    with pytest.raises(OSError):
        table.replace(fail)
    assert table.current() == first and table.read().count() == 3
    second = table.replace(lambda path: spark.range(5).write.parquet(path))
    assert table.current() == second and StoredTable(spark, str(tmp_path / "table")).read().count() == 5


def test_of_two_writers_the_later_one_must_start_again(spark, tmp_path):
    folder = StoredFolder(spark, str(tmp_path / "f"))

    def overtaken(path):
        StoredFolder(spark, folder.path).replace(lambda own: spark.range(1).write.parquet(own))
        spark.range(2).write.parquet(path)

    with pytest.raises(ReplacedMeanwhile):
        folder.replace(overtaken)
    assert spark.read.parquet(folder.current()).count() == 1


def test_scored_loans_have_one_current_output(spark, sf0001, tmp_path):
    first = rows_of(portfolio.write_scored_loans(spark, sf0001))
    output = stored_output(spark, "scored_loans_csv")
    former = output.current()
    assert rows_of(portfolio.write_scored_loans(spark, sf0001)) == first
    assert output.current() != former and output.path.startswith(output_root(spark))
    assert rows_of(portfolio.read_csv(spark, output.current(), portfolio.PRICED_SCHEMA)) == first


@pytest.mark.parametrize("merge", [ingest.merge_exports, ingest.upsert_snapshots])
def test_merging_batches_equals_one_delivery(spark, sf0001, tmp_path, merge):
    exports = read_exports(spark, sf0001)
    late = F.col("source_file").contains("refresh")
    whole = rows_of(merge(exports, StoredTable(spark, str(tmp_path / "whole"))))
    table = StoredTable(spark, str(tmp_path / "batches"))
    merge(exports.where(late), table)
    assert rows_of(merge(exports.where(~late), table)) == whole  # older rows that arrive later change no newer one
    assert rows_of(merge(exports.where(late), table)) == whole
