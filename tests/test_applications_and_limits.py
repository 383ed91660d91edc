"""Row limits on export deliveries and application cleaning on small rows
built here (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F
from loanbook.operators import cleaning as C
from loanbook.sources.tables import APPLICATIONS_SCHEMA


def test_limit_counts_unlabelled_rows_and_skips_banners(spark):
    rows = [("Notes offered by Prospectus", None, "b.csv", 1, "2019-01-01 00:00:00"),
            ("10", "Current", "b.csv", 2, "2019-01-01 00:00:00"),
            ("11", "Fully Paid", "a.csv", 5, "2019-01-01 00:00:00"),
            ("Total amount funded in policy code 1: 9", None, "a.csv", 9, "2019-01-01 00:00:00"),
            ("12", "Charged Off", "c.csv", 1, "2018-12-01 00:00:00"),
            ("12", "Charged Off", "c.csv", 1, "2018-12-01 00:00:00")]
    df = spark.createDataFrame(rows, "id string, loan_status string, source_file string, "
                               "line_no long, exported_at string") \
        .withColumn("exported_at", F.to_timestamp("exported_at"))
    kept = C.limit_rows(C.drop_banner_rows(C.distinct_rows(df)), 3).collect()
    assert [(r.source_file, r.line_no) for r in kept] == [("c.csv", 1), ("a.csv", 5), ("a.csv", 9)]
    assert C.limit_rows(df, 0).count() == df.count()


def _app(app_id, recv, ingest, **fields):
    base = {f.name: None for f in APPLICATIONS_SCHEMA.fields}
    return {**base, "app_id": app_id, "received_at": dt.datetime.fromisoformat(recv),
            "ingested_at": dt.datetime.fromisoformat(ingest), "channel": "web",
            "home_ownership": "rent", "purpose": "car", "addr_state": "CA", **fields}
