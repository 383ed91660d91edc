"""Cleaning rules on a hand-made dirty export and on single fields."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators import cleaning as C
from loanbook.operators import features as FE
from loanbook.sources.tables import read_export_csv

# A made-up export file with a banner, quoting, padding, junk and a footer.
DIRTY_CSV = """id, Loan_Amnt ,term,int_rate,grade,emp_length,home_ownership,annual_inc,purpose,dti,delinq_2yrs,fico_range_high,open_acc,pub_rec,revol_util,desc,loan_status
Notes offered by Prospectus
1,10000, 36 months,10.65%,B,10+ years,RENT,50000,credit_card,12.5,0,704,8,0,83.7%,plain,Fully Paid
2,20000, 60 months, 18.00%, d ,n/a,any,oops,medical,30,1,664,12,1,,"said ""hi"", then
left",Charged Off
3,5000, 36 months,7.50%,A,2 years,OWN,90000,other,5,0,784,5,0,10%,,Current
4,8000, 36 months,12.00%,C,< 1 year,NONE,40000,,NA,0,694,9,0,40.3%,,Late (16-30 days)
5,12000,48 months,9.00%,,3 years,,70000,other,20,0,,7,0,20%,,Does not meet the credit policy. Status:Fully Paid
Total amount funded: 55000
"""


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "export.csv"
    path.write_text(DIRTY_CSV)
    raw = read_export_csv(spark, str(path), multi_line=True)
    return raw.select("*", F.lit("export.csv").alias("source_file"),
                      F.monotonically_increasing_id().alias("line_no"),
                      F.current_timestamp().alias("exported_at"))


def test_dirty_export_cleans_to_expected_rows(dirty):
    rows = {r["loan_id"]: r for r in C.clean_loans(dirty, warn=False).collect()}
    assert sorted(rows) == [1, 2, 4, 5]
    one, two, four, five = rows[1], rows[2], rows[4], rows[5]
    assert (one.term, one.int_rate, one.grade, one.emp_length, one.home_ownership) == \
        ("36 months", 10.65, "B", "10+ years", "RENT")
    assert (one.annual_inc, one.fico_range_low, one.revol_util, one.loan_status) == \
        (50000.0, 700.0, 83.7, 0)
    assert (two.term, two.int_rate, two.grade, two.emp_length, two.home_ownership) == \
        ("60 months", 18.0, "D", "Unknown", "OTHER")
    assert (two.annual_inc, two.fico_range_low, two.revol_util, two.loan_status) == \
        (None, 660.0, None, 1)
    assert (four.purpose, four.dti, four.home_ownership, four.loan_status) == (None, None, "OTHER", 1)
    assert (five.term, five.grade, five.home_ownership, five.fico_range_low, five.loan_status) == \
        ("48 months", None, None, None, 0)


def test_dirty_export_features(dirty):
    loans = C.clean_loans(dirty, warn=False)
    feats = {r["loan_id"]: r for r in FE.fit_preparation(loans).transform(loans).collect()}
    expected = {
        1: dict(term_num=36, grade_num=2, emp_length_num=10, home_enc=2, purpose_enc=0,
                annual_inc=50000, dti=12.5, fico_range_low=700, revol_util=83.7,
                inc_to_loan=5, monthly_payment_est=88.75),
        2: dict(term_num=60, grade_num=4, emp_length_num=-1, home_enc=1, purpose_enc=1,
                annual_inc=50000, dti=30, fico_range_low=660, revol_util=40.3,
                inc_to_loan=2.5, monthly_payment_est=300),
        4: dict(term_num=36, grade_num=3, emp_length_num=0, home_enc=1, purpose_enc=2,
                annual_inc=40000, dti=20, fico_range_low=690, revol_util=40.3,
                inc_to_loan=5, monthly_payment_est=80),
        5: dict(term_num=36, grade_num=3, emp_length_num=3, home_enc=0, purpose_enc=3,
                annual_inc=70000, dti=20, fico_range_low=690, revol_util=20,
                inc_to_loan=70000 / 12000, monthly_payment_est=90),
    }
    for loan, want in expected.items():
        for col, value in want.items():
            assert feats[loan][col] == pytest.approx(value, rel=1e-12), (loan, col)


def test_missing_status_column_raises(dirty):
    with pytest.raises(ValueError, match="loan_status"):
        C.clean_loans(dirty.drop("loan_status"))


def test_conform_schema_adds_absent_columns_with_warning(dirty):
    with pytest.warns(UserWarning, match="dti"):
        out = C.clean_loans(dirty.drop("dti"))
    assert out.columns == ["loan_id", *C.LOAN_COLUMN_NAMES]
    assert out.where(F.col("dti").isNotNull()).count() == 0


def _one_column(spark, name, values):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_fico_from_grade_letters(spark):
    df = _one_column(spark, "grade", ["A", "B3", "b", None, " B"])
    got = [r[0] for r in df.select(C.fico_from_grade_expr()).collect()]
    assert got == [760.0, 720.0, 670.0, 670.0, 670.0]


def test_fico_without_any_source_is_670(spark):
    df = _one_column(spark, "other", ["x", "y"])
    assert [r[0] for r in df.select(C.fico_fallback_expr(df.columns)).collect()] == [670.0, 670.0]


def test_status_labels(spark):
    statuses = ["Charged Off", "Default", "Late (31-120 days)", "Late (16-30 days)",
                "Does not meet the credit policy. Status:Charged Off", "Fully Paid",
                "Does not meet the credit policy. Status:Fully Paid", "Current", "fully paid",
                " Fully Paid\t", "NA", None]
    got = [r[0] for r in _one_column(spark, "loan_status", statuses)
           .select(C.label_status_expr()).collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, None, None, 0, None, None]


def test_numbers_and_percents(spark):
    from loanbook.functions.text import parse_decimal, parse_percent
    raw = ["12", " -3.5 ", "1e3", "oops", "1,250", "12d", "5f", "1e400", "∞", "NaN", "", ".5",
           "--", None]
    got = [r[0] for r in _one_column(spark, "x", raw).select(parse_decimal("x")).collect()]
    assert got == [12.0, -3.5, 1000.0, None, None, None, None, None, None, None, None, 0.5,
                   None, None]
    pct = [" 10.65%", "83.7", "7.5 %", "12.5%%", "abc%", "%", "N/A"]
    got = [r[0] for r in _one_column(spark, "x", pct).select(parse_percent("x")).collect()]
    assert got == [10.65, 83.7, 7.5, 12.5, None, None, None]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("\t36 months ", " b ", " any", " n/a "), ("36 Months", "B3", "none", "ten years"),
         (None, None, None, None), ("60 months", "h", "Own", "NAN")],
        "term string, grade string, home_ownership string, emp_length string")
    got = df.select(C.term_expr(), C.grade_expr(), C.home_ownership_expr(),
                    C.emp_length_expr()).collect()
    assert [tuple(r) for r in got] == [
        ("36 months", "B", "OTHER", "Unknown"), ("36 Months", "B3", "OTHER", "ten years"),
        (None, None, None, "Unknown"), ("60 months", "H", "OWN", "NAN")]


def test_latest_snapshot_wins_and_unresolved_latest_drops(spark):
    rows = [
        ("7", "1000", "Fully Paid", "a.csv", 1, "2019-01-01 00:00:00"),
        ("7", "1000", "Current", "b.csv", 3, "2019-02-01 00:00:00"),
        ("8", "2000", "Current", "a.csv", 2, "2019-01-01 00:00:00"),
        ("8", "2000", "Charged Off", "b_refresh.csv", 1, "2019-02-01 00:00:00"),
        ("8", "2000", "Charged Off", "b_refresh.csv", 1, "2019-02-01 00:00:00"),
        ("9", "3000", "Fully Paid", "a.csv", 5, "2019-01-01 00:00:00"),
        ("9", "3000", "Charged Off", "b.csv", 5, "2019-01-01 00:00:00"),
        ("Total amount funded in policy code 1: 5", None, None, "a.csv", 9, "2019-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "id string, loan_amnt string, loan_status string, "
                               "source_file string, line_no long, exported_at string") \
        .withColumn("exported_at", F.to_timestamp("exported_at"))
    clean = {r.loan_id: r.loan_status for r in C.clean_loans(df, warn=False).collect()}
    # 7's newest snapshot is unresolved; 9 ties on time and takes the greater file name.
    assert clean == {8: 1, 9: 1}
    snaps = {r.loan_id: (r.loan_status, r.n_snapshots)
             for r in C.newest_snapshots(C.file_snapshots(df)).collect()}
    assert snaps == {7: ("Current", 2), 8: ("Charged Off", 2), 9: ("Charged Off", 2)}
    reasons = {(r.source_file, r.line_no): r.reason for r in C.quarantine_rows(df).collect()}
    assert reasons == {("a.csv", 1): "superseded", ("b.csv", 3): "unresolved_status",
                       ("a.csv", 2): "superseded", ("a.csv", 5): "superseded",
                       ("a.csv", 9): "not_a_loan"}


def test_merge_is_idempotent(spark):
    rows = [("7", "1000", "Fully Paid", "a.csv", 1, "2019-01-01 00:00:00"),
            ("8", "2000", "Fully Paid", "a.csv", 2, "2019-01-01 00:00:00"),
            ("8", "2000", "Current", "b.csv", 1, "2019-05-01 00:00:00"),
            ("9", "3000", "Default", "b.csv", 2, "2019-05-01 00:00:00")]
    df = spark.createDataFrame(rows, "id string, loan_amnt string, loan_status string, "
                               "source_file string, line_no long, exported_at string") \
        .withColumn("exported_at", F.to_timestamp("exported_at"))
    old = C.clean_loans_versioned(df.where("source_file = 'a.csv'"))
    batch = C.clean_loans_versioned(df.where("source_file = 'b.csv'"))
    once = C.merge_snapshots(old, batch)
    twice = C.merge_snapshots(once, batch)
    expected = sorted(tuple(r) for r in C.clean_loans(df, warn=False).collect())
    assert sorted(tuple(r) for r in C.resolved(once).collect()) == expected
    assert sorted(tuple(r) for r in C.resolved(twice).collect()) == expected


def test_csv_delivery_end_to_end(spark, tmp_path):
    from loanbook.plans.ingest import ingest_export_csv
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export_a.csv").write_text(DIRTY_CSV)
    table = ingest_export_csv(spark, str(tmp_path / "in"), str(tmp_path / "clean"))
    assert sorted(r.loan_id for r in table.collect()) == [1, 2, 4, 5]
    assert table.columns == ["loan_id", *C.LOAN_COLUMN_NAMES]
