"""Expected-result SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result straight from the tables
``loan_exports``, ``loan_scores`` and ``loan_applications``, in the plain,
naive form (a theta join for the sweep, rank sums for the AUC, window
functions over whole groups), so it checks the distributed plans
independently. The tests compare every job with its SQL.
"""

from __future__ import annotations

from loanbook.operators.cleaning import NUMERIC_COLUMNS, PERCENT_COLUMNS
from loanbook.operators.features import FEATURES
from loanbook.operators.portfolio import sweep_grid

# Whitespace trimmed from fields, and the null-like tokens.
WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A')"
# What the common CSV readers take for missing.
CSV_TOKENS = ("('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', "
              "'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')")
DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
DEFAULTS = ("('Charged Off', 'Default', 'Late (31-120 days)', 'Late (16-30 days)', "
            "'Does not meet the credit policy. Status:Charged Off')")
PAID = "('Fully Paid', 'Does not meet the credit policy. Status:Fully Paid')"


def tok(c: str, tokens: str = TOKENS) -> str:
    return f"(CASE WHEN {c} IN {tokens} THEN NULL ELSE {c} END)"


def trim(c: str) -> str:
    return f"trim({c}, {WS})"


def num(c: str) -> str:
    t = trim(c)
    v = f"(CASE WHEN regexp_full_match({t}, {DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def pct(c: str) -> str:
    return num(f"replace({tok(c)}, '%', '')")


def label(c: str = "loan_status") -> str:
    t = trim(tok(c))
    return f"(CASE WHEN {t} IN {DEFAULTS} THEN 1 WHEN {t} IN {PAID} THEN 0 END)::INTEGER"


def emp(c: str = "emp_length") -> str:
    t = trim(tok(c))
    return f"(CASE WHEN {t} IS NULL OR {t} IN ('nan', 'n/a', 'N/A') THEN 'Unknown' ELSE {t} END)"


def home(c: str = "home_ownership", tokens: bool = True) -> str:
    t = f"upper({trim(tok(c) if tokens else c)})"
    return f"(CASE WHEN {t} IN ('ANY', 'NONE') THEN 'OTHER' ELSE {t} END)"


def loan_id(c: str = "id") -> str:
    t = trim(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def rint(x: str, d: int) -> str:
    """NumPy rounding of a double: halves to even on the binary value."""
    s = f"{10 ** d}.0"
    y = f"(({x}) * {s})"
    return (f"((CASE WHEN {y} - floor({y}) = 0.5 THEN "
            f"(CASE WHEN floor({y}) % 2 = 0 THEN floor({y}) ELSE floor({y}) + 1 END) "
            f"ELSE round({y}) END) / {s})")


def finite(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


BANNER = "(lower(id) LIKE '%notes%' OR lower(id) LIKE '%offered%')"
ROWS = "(SELECT DISTINCT ON (source_file, line_no) * FROM loan_exports)"
NUM_FIELDS = ",\n  ".join(
    [f"{num(tok(c))} AS {c}" for c in NUMERIC_COLUMNS]
    + [f"{pct(c)} AS {c}" for c in PERCENT_COLUMNS]
    + [f"{trim(tok('term'))} AS term", f"upper({trim(tok('grade'))}) AS grade",
       f"{emp()} AS emp_length", f"{home()} AS home_ownership", f"{tok('purpose')} AS purpose",
       f"{label()} AS loan_status"])

LATEST_SNAPSHOTS = f"""
SELECT {loan_id()} AS loan_id, *
FROM loan_exports
WHERE {loan_id()} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {loan_id()}
                           ORDER BY exported_at DESC, source_file DESC, line_no DESC) = 1
"""

CLEAN_LOANS = f"""
SELECT loan_id, loan_amnt, term, int_rate, grade, emp_length, home_ownership, annual_inc,
       purpose, dti, delinq_2yrs, fico_range_low, open_acc, pub_rec, revol_util, loan_status
FROM (SELECT loan_id,
  {NUM_FIELDS}
  FROM ({LATEST_SNAPSHOTS}))
WHERE loan_status IS NOT NULL
"""

CLEAN_LOAN_TABLE_SQL = CLEAN_LOANS

READ_LOAN_EXPORTS_SQL = f"""
SELECT DISTINCT source_file, line_no,
       {", ".join(f"{tok(c, CSV_TOKENS)} AS {c}" for c in ("id", "loan_amnt", "int_rate", "emp_length", "loan_status"))}
FROM loan_exports
"""

DROP_BANNER_ROWS_SQL = f"""
SELECT DISTINCT source_file, line_no, id, loan_status FROM loan_exports WHERE NOT {BANNER}
"""

FIRST_ROWS_SQL = f"""
SELECT source_file, line_no, id FROM (
  SELECT DISTINCT source_file, line_no, id, exported_at FROM loan_exports WHERE NOT {BANNER})
ORDER BY exported_at, source_file, line_no
LIMIT 100000
"""

LATEST_SNAPSHOT_PER_LOAN_SQL = f"""
WITH r AS (SELECT DISTINCT {loan_id()} AS loan_id, loan_status, source_file, line_no, exported_at
           FROM loan_exports WHERE {loan_id()} IS NOT NULL)
SELECT loan_id, loan_status, source_file, line_no, exported_at,
       count(*) OVER (PARTITION BY loan_id) AS n_snapshots
FROM r
QUALIFY row_number() OVER (PARTITION BY loan_id
                           ORDER BY exported_at DESC, source_file DESC, line_no DESC) = 1
"""

QUARANTINED_ROWS_SQL = f"""
WITH r AS (SELECT source_file, line_no, exported_at, id, loan_status, {loan_id()} AS loan_id
           FROM {ROWS}),
c AS (SELECT loan_id, source_file AS cf, line_no AS cl, {label()} AS lab FROM r
      WHERE loan_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY loan_id
                                 ORDER BY exported_at DESC, source_file DESC, line_no DESC) = 1)
SELECT source_file, line_no, r.loan_id,
  CASE WHEN {BANNER} THEN 'banner'
       WHEN r.loan_id IS NULL THEN 'not_a_loan'
       WHEN NOT (source_file = cf AND line_no = cl) THEN 'superseded'
       ELSE 'unresolved_status' END AS reason
FROM r LEFT JOIN c ON r.loan_id = c.loan_id
WHERE {BANNER} OR r.loan_id IS NULL OR NOT (source_file = cf AND line_no = cl) OR lab IS NULL
"""

HEADER_NAMES_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, lower(trim(column_name)) AS name
FROM information_schema.columns WHERE table_name = 'loan_exports'
"""

PERCENT_FIELDS_SQL = f"""
SELECT source_file, line_no, {pct('int_rate')} AS int_rate, {pct('revol_util')} AS revol_util
FROM {ROWS}
"""

FICO_FALLBACK_SQL = f"""
SELECT source_file, line_no, {num(tok('fico_range_high'))} - 4 AS fico_range_low,
  CASE substr({tok('grade')}, 1, 1) WHEN 'A' THEN 760.0 WHEN 'B' THEN 720.0 WHEN 'C' THEN 690.0
       WHEN 'D' THEN 660.0 WHEN 'E' THEN 640.0 WHEN 'F' THEN 620.0 WHEN 'G' THEN 600.0
       ELSE 670.0 END AS fico_from_grade
FROM {ROWS}
"""

NUMERIC_FIELDS_SQL = f"""
SELECT source_file, line_no, {", ".join(f"{num(tok(c))} AS {c}" for c in NUMERIC_COLUMNS)}
FROM {ROWS}
"""

EMP_LENGTH_TEXT_SQL = f"SELECT source_file, line_no, {emp()} AS emp_length FROM {ROWS}"
TERM_TEXT_SQL = f"SELECT source_file, line_no, {trim(tok('term'))} AS term FROM {ROWS}"
GRADE_TEXT_SQL = f"SELECT source_file, line_no, upper({trim(tok('grade'))}) AS grade FROM {ROWS}"
HOME_OWNERSHIP_TEXT_SQL = f"SELECT source_file, line_no, {home()} AS home_ownership FROM {ROWS}"
STATUS_LABEL_SQL = f"SELECT source_file, line_no, {label()} AS label FROM {ROWS}"
LABELLED_ROWS_SQL = f"""
SELECT source_file, line_no, {trim(tok('id'))} AS id, {label()} AS loan_status
FROM {ROWS} WHERE {label()} IS NOT NULL
"""

CONFORMED_WITHOUT_DTI_PURPOSE_SQL = f"""
SELECT loan_id, loan_amnt, term, int_rate, grade, emp_length, home_ownership, annual_inc,
       CAST(NULL AS VARCHAR) AS purpose, CAST(NULL AS DOUBLE) AS dti, delinq_2yrs,
       fico_range_low, open_acc, pub_rec, revol_util, loan_status
FROM ({CLEAN_LOANS})
"""

# ------------------------------------------------------------------ features

FILLED = f"""
SELECT *, coalesce(annual_inc, (SELECT median(annual_inc) FROM ({CLEAN_LOANS}))) AS inc_f,
          coalesce(dti, (SELECT median(dti) FROM ({CLEAN_LOANS}))) AS dti_f,
          coalesce(revol_util, (SELECT median(revol_util) FROM ({CLEAN_LOANS}))) AS ru_f
FROM ({CLEAN_LOANS})
"""

MEDIAN_FILLED_SQL = f"SELECT loan_id, inc_f AS annual_inc, dti_f AS dti, ru_f AS revol_util FROM ({FILLED})"
EMP_LENGTH_FILLED_SQL = f"SELECT loan_id, coalesce(emp_length, 'Unknown') AS emp_length FROM ({CLEAN_LOANS})"
EMP_YEARS = ("CASE emp_length WHEN '< 1 year' THEN 0 WHEN '1 year' THEN 1 WHEN '2 years' THEN 2 "
             "WHEN '3 years' THEN 3 WHEN '4 years' THEN 4 WHEN '5 years' THEN 5 "
             "WHEN '6 years' THEN 6 WHEN '7 years' THEN 7 WHEN '8 years' THEN 8 "
             "WHEN '9 years' THEN 9 WHEN '10+ years' THEN 10 ELSE -1 END")
TERM_MONTHS = "CASE term WHEN '36 months' THEN 36 WHEN '60 months' THEN 60 END"
GRADE_RANK = ("CASE grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 "
              "WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 END")
EMP_YEARS_SQL = f"SELECT loan_id, CAST({EMP_YEARS} AS INTEGER) AS emp_length_num FROM ({CLEAN_LOANS})"
TERM_MONTHS_SQL = f"SELECT loan_id, CAST({TERM_MONTHS} AS INTEGER) AS term_num FROM ({CLEAN_LOANS})"
GRADE_RANK_SQL = f"SELECT loan_id, CAST({GRADE_RANK} AS INTEGER) AS grade_num FROM ({CLEAN_LOANS})"
INCOME_TO_LOAN_SQL = f"""
SELECT loan_id, CASE WHEN loan_amnt <> 0 THEN inc_f / loan_amnt END AS inc_to_loan FROM ({FILLED})
"""
MONTHLY_PAYMENT_SQL = f"""
SELECT loan_id, loan_amnt * (int_rate / 100) / 12 AS monthly_payment_est FROM ({CLEAN_LOANS})
"""
CATEGORY_CODES_SQL = f"""
WITH v AS (
  SELECT 'home_ownership' AS "column", coalesce(home_ownership, 'NAN') AS value FROM ({CLEAN_LOANS})
  UNION ALL
  SELECT 'purpose', coalesce(purpose, 'nan') FROM ({CLEAN_LOANS}))
SELECT "column", value,
       CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code,
       count(*) AS n_loans
FROM v GROUP BY "column", value
"""

DERIVED = f"""
WITH f AS ({FILLED}),
h AS (SELECT value, code FROM ({CATEGORY_CODES_SQL}) WHERE "column" = 'home_ownership'),
p AS (SELECT value, code FROM ({CATEGORY_CODES_SQL}) WHERE "column" = 'purpose')
SELECT f.loan_id,
  CAST(loan_amnt AS DOUBLE) AS loan_amnt, CAST({TERM_MONTHS} AS DOUBLE) AS term_num,
  CAST(int_rate AS DOUBLE) AS int_rate, CAST({GRADE_RANK} AS DOUBLE) AS grade_num,
  CAST({EMP_YEARS} AS DOUBLE) AS emp_length_num, CAST(h.code AS DOUBLE) AS home_enc,
  inc_f AS annual_inc, CAST(p.code AS DOUBLE) AS purpose_enc, dti_f AS dti,
  delinq_2yrs, fico_range_low, open_acc, pub_rec, ru_f AS revol_util,
  CASE WHEN loan_amnt <> 0 THEN inc_f / loan_amnt END AS inc_to_loan,
  loan_amnt * (int_rate / 100) / 12 AS monthly_payment_est, loan_status
FROM f
JOIN h ON h.value = coalesce(f.home_ownership, 'NAN')
JOIN p ON p.value = coalesce(f.purpose, 'nan')
"""
SELECTED_FEATURES_SQL = DERIVED

FEATURE_TABLE_SQL = f"""
WITH d AS ({DERIVED})
SELECT loan_id, {", ".join(f"coalesce({c}, (SELECT median({c}) FROM d)) AS {c}" for c in FEATURES)},
       loan_status
FROM d
"""

RESIDUAL_MEDIANS_SQL = "WITH d AS (" + DERIVED + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) - count({c}) AS n_filled, median({c}) AS median FROM d "
    f"HAVING count(*) > count({c})" for c in FEATURES)

SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, 15 AS n_columns, avg(loan_status) AS default_rate,
  {" + ".join(f"(count(*) - count({c}))" for c in (
      "loan_amnt", "term", "int_rate", "grade", "emp_length", "home_ownership", "annual_inc",
      "purpose", "dti", "delinq_2yrs", "fico_range_low", "open_acc", "pub_rec", "revol_util",
      "loan_status"))} AS missing_cells
FROM ({CLEAN_LOANS})
"""

MISSING_VALUES_SQL = f"""
WITH c AS ({CLEAN_LOANS}),
m AS (
{" UNION ALL ".join(f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS missing_count, count(*) AS n FROM c"
                    for c in ("loan_amnt", "term", "int_rate", "grade", "emp_length",
                              "home_ownership", "annual_inc", "purpose", "dti", "delinq_2yrs",
                              "fico_range_low", "open_acc", "pub_rec", "revol_util", "loan_status"))})
SELECT "column", missing_count, {rint("100.0 * missing_count / n", 2)} AS missing_pct
FROM m WHERE missing_count > 0
ORDER BY missing_pct DESC, "column"
"""

STATUS_TEXT_SQL = f"""
SELECT loan_id, CASE loan_status WHEN 0 THEN 'Fully paid' WHEN 1 THEN 'Default' END AS status_label
FROM ({CLEAN_LOANS})
"""


def histogram_sql(source: str, value: str, class_expr: str, clamp: bool = False) -> str:
    x = f"least(greatest({value}, 0.0), 200000.0)" if clamp else value
    return f"""
WITH r AS (SELECT {class_expr} AS class, {x} AS x FROM ({source})
           WHERE {value} IS NOT NULL AND NOT isnan({value}) AND {class_expr} IS NOT NULL),
s AS (SELECT class, count(*) AS total,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM r GROUP BY class),
b AS (SELECT r.class, CAST(least(floor((x - lo) / ((hi - lo) / 40)), 39) AS INTEGER) AS bin
      FROM r JOIN s USING (class)),
g AS (SELECT class, lo, (hi - lo) / 40 AS width, total, CAST(i AS INTEGER) AS bin
      FROM s, range(40) t(i))
SELECT g.class, g.bin, lo + g.bin * width AS bin_start, lo + g.bin * width + width AS bin_end,
       count(b.bin) AS n, count(b.bin) / (total * width) AS density
FROM g LEFT JOIN b ON g.class = b.class AND g.bin = b.bin
GROUP BY g.class, g.bin, lo, width, total
"""


CLASS_OF_STATUS = "CASE loan_status WHEN 0 THEN 'Fully paid' WHEN 1 THEN 'Default' END"
INCOME_HISTOGRAM_SQL = histogram_sql(CLEAN_LOANS, "annual_inc", CLASS_OF_STATUS, clamp=True)
LOAN_AMOUNT_HISTOGRAM_SQL = histogram_sql(CLEAN_LOANS, "loan_amnt", CLASS_OF_STATUS)

INT_RATE_BOX_SQL = f"""
WITH r AS (SELECT {CLASS_OF_STATUS} AS class, int_rate AS x FROM ({CLEAN_LOANS})
           WHERE int_rate IS NOT NULL),
q AS (SELECT class, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM r GROUP BY class),
w AS (SELECT r.class, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM r JOIN q USING (class) GROUP BY r.class)
SELECT q.class, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM r WHERE r.class = q.class AND (x < whisker_low OR x > whisker_high))
         AS n_outliers
FROM q JOIN w USING (class)
"""

EMP_LENGTH_RATES_SQL = f"""
SELECT 'group' AS level, emp_length, count(*) AS n_loans, avg(loan_status) AS default_rate
FROM ({CLEAN_LOANS}) WHERE emp_length IS NOT NULL GROUP BY emp_length
UNION ALL
SELECT 'overall', NULL, count(*), avg(loan_status) FROM ({CLEAN_LOANS})
"""

GRADE_RATES_SQL = f"""
SELECT 'group' AS level, grade, count(*) AS n_loans, avg(loan_status) AS default_rate
FROM ({CLEAN_LOANS}) WHERE grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') GROUP BY grade
UNION ALL
SELECT 'overall', NULL, count(*), avg(loan_status) FROM ({CLEAN_LOANS})
"""

PURPOSE_RATES_SQL = f"""
SELECT 'group' AS level, purpose, count(*) AS n_loans, avg(loan_status) AS default_rate
FROM ({CLEAN_LOANS}) WHERE purpose IS NOT NULL GROUP BY purpose
UNION ALL
SELECT 'overall', NULL, count(*), avg(loan_status) FROM ({CLEAN_LOANS})
"""

_VARS = (*FEATURES, "loan_status")
CORRELATIONS_SQL = "WITH t AS (" + FEATURE_TABLE_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 "
    f"AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) "
    f"END AS corr FROM t"
    for i, a in enumerate(_VARS) for b in _VARS[:i])

# ------------------------------------------------------ scores and pricing

LATEST_SCORES = """
SELECT loan_id, model_name, score AS default_prob FROM loan_scores
QUALIFY row_number() OVER (PARTITION BY loan_id, model_name ORDER BY scored_at DESC) = 1
"""

LABELLED = f"""
SELECT s.model_name, c.loan_id, c.loan_status AS label, s.default_prob AS score
FROM ({CLEAN_LOANS}) c JOIN ({LATEST_SCORES}) s USING (loan_id)
WHERE s.default_prob IS NOT NULL AND NOT isnan(s.default_prob)
"""

AUC = f"""
WITH r AS (SELECT model_name, label, rank() OVER (PARTITION BY model_name ORDER BY score) AS lo,
                  count(*) OVER (PARTITION BY model_name, score) AS ties FROM ({LABELLED})),
s AS (SELECT model_name, sum(label) AS n_pos, sum(1 - label) AS n_neg,
             sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum
      FROM r GROUP BY model_name)
SELECT model_name, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_auc
FROM s
"""
ROC_AUC_SQL = AUC

STEPS = f"""
WITH d AS (SELECT model_name, score, sum(label) AS p, sum(1 - label) AS n
           FROM ({LABELLED}) GROUP BY model_name, score)
SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp,
       sum(p) OVER (PARTITION BY model_name) AS n_pos, sum(n) OVER (PARTITION BY model_name) AS n_neg,
       row_number() OVER w AS k, count(*) OVER (PARTITION BY model_name) AS n_scores
FROM d WINDOW w AS (PARTITION BY model_name ORDER BY score DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

AVERAGE_PRECISION_SQL = f"""
SELECT model_name, CASE WHEN max(n_pos) > 0 THEN sum(p * tp / (tp + fp)) / max(n_pos) END
       AS average_precision
FROM ({STEPS}) GROUP BY model_name
"""

ROC_POINTS_SQL = f"""
WITH s AS ({STEPS}),
l AS (SELECT *, lag(tp) OVER o AS tp0, lag(fp) OVER o AS fp0, lead(tp) OVER o AS tp1,
             lead(fp) OVER o AS fp1 FROM s WINDOW o AS (PARTITION BY model_name ORDER BY k)),
kept AS (SELECT model_name, score, tp, fp, k, n_pos, n_neg FROM l
         WHERE tp0 IS NULL OR tp1 IS NULL OR NOT (tp - tp0 = tp1 - tp AND fp - fp0 = fp1 - fp)
         UNION ALL
         SELECT DISTINCT model_name, NULL, 0, 0, 0, n_pos, n_neg FROM s)
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY k) - 1 AS INTEGER) AS point,
       score AS threshold, fp / n_neg AS fpr, tp / n_pos AS tpr
FROM kept
"""

CONFUSION_SQL = f"""
SELECT model_name, count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
       count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
       count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn
FROM ({LABELLED}) GROUP BY model_name
"""

MODEL_COMPARISON_SQL = f"""
WITH a AS ({AUC}), p AS ({AVERAGE_PRECISION_SQL})
SELECT a.model_name, n_pos + n_neg AS n, roc_auc, average_precision,
       row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, a.model_name) = 1 AS best
FROM a JOIN p USING (model_name)
"""

SCORED_LOANS_SQL = f"""
SELECT c.loan_id, c.loan_status AS actual_default, s.default_prob,
       CASE WHEN s.default_prob < 0.15 THEN 'Low' WHEN s.default_prob < 0.35 THEN 'Medium'
            ELSE 'High' END AS risk_tier
FROM ({CLEAN_LOANS}) c JOIN ({LATEST_SCORES}) s USING (loan_id)
WHERE s.model_name = 'forest_2019q1'
"""

RISK_TIERS_SQL = f"""
SELECT loan_id, model_name, default_prob,
       CASE WHEN default_prob < 0.15 THEN 'Low' WHEN default_prob < 0.35 THEN 'Medium'
            ELSE 'High' END AS risk_tier
FROM ({LATEST_SCORES})
"""


def priced_sql(model: str | None = "forest_2019q1", recovery: str = "0.4",
               pd_expr: str = "s.default_prob") -> str:
    where = f"WHERE s.model_name = '{model}'" if model else ""
    return f"""
SELECT s.model_name, c.loan_id, c.loan_amnt, c.int_rate,
       CAST({TERM_MONTHS} AS INTEGER) AS term_num, c.loan_status AS actual_default,
       {pd_expr} AS default_prob,
       CASE WHEN {pd_expr} < 0.15 THEN 'Low' WHEN {pd_expr} < 0.35 THEN 'Medium'
            ELSE 'High' END AS risk_tier,
       1 - {recovery} AS "LGD", {pd_expr} * (1 - {recovery}) * c.loan_amnt AS "EL",
       c.loan_amnt * (c.int_rate / 100) * (coalesce({TERM_MONTHS}, 36) / 12)
         * (1 - {pd_expr}) AS revenue_est
FROM ({CLEAN_LOANS}) c JOIN ({LATEST_SCORES}) s USING (loan_id)
{where}
"""


PRICED = priced_sql()
PRICED_LOANS_SQL = f"""
SELECT loan_id, loan_amnt, int_rate, term_num, actual_default, default_prob, risk_tier, "LGD",
       "EL", revenue_est FROM ({PRICED})
"""
EXPECTED_LOSS_SQL = f'SELECT loan_id, "LGD", "EL" FROM ({PRICED})'
REVENUE_SQL = f"SELECT loan_id, revenue_est FROM ({PRICED})"

TIER_SUMMARY_SQL = f"""
SELECT risk_tier, count(loan_amnt) AS "Count", {rint(f"avg({finite('loan_amnt')})", 3)} AS "Avg_Loan",
       {rint(f"avg({finite('default_prob')})", 3)} AS "Avg_PD",
       {rint("avg(actual_default)", 3)} AS "Actual_Default_Rate"
FROM ({PRICED}) GROUP BY risk_tier
"""

BUSINESS_SUMMARY_SQL = f"""
WITH a AS (SELECT risk_tier, count(loan_amnt) AS n, avg({finite('loan_amnt')}) AS al,
                  avg({finite('default_prob')}) AS ap, avg({finite('"EL"')}) AS ae,
                  coalesce(sum({finite('"EL"')}), 0) AS te,
                  coalesce(sum({finite('revenue_est')}), 0) AS er
           FROM ({PRICED}) GROUP BY risk_tier)
SELECT risk_tier, n AS "Count", {rint('al', 2)} AS "Avg_Loan", {rint('ap', 2)} AS "Avg_PD",
       {rint('ae', 2)} AS "Avg_EL", {rint('te', 2)} AS "Total_EL", {rint('er', 2)} AS "Est_Revenue",
       {rint('er - te', 2)} AS "Net_Profit"
FROM a
"""

TIER_METRICS_SQL = f"""
SELECT risk_tier, count(*) AS n_loans, {rint(f"avg({finite('default_prob')})", 4)} AS avg_pd,
       {rint(f"coalesce(sum({finite('\"EL\"')}), 0)", 2)} AS total_el
FROM ({PRICED}) GROUP BY risk_tier
"""

TIER_SHARES_SQL = f"""
SELECT model_name, risk_tier, count(*) AS n_loans,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share
FROM ({priced_sql(None)}) GROUP BY model_name, risk_tier
"""

TIER_CALIBRATION_SQL = f"""
SELECT model_name, risk_tier, count(*) AS n_loans, avg({finite('default_prob')}) AS avg_pd,
       avg(actual_default) AS default_rate,
       avg({finite('default_prob')}) - avg(actual_default) AS gap
FROM ({priced_sql(None)}) GROUP BY model_name, risk_tier
"""

SCORE_HISTOGRAM_SQL = histogram_sql(
    PRICED, "default_prob",
    "CASE actual_default WHEN 0 THEN 'Fully paid' WHEN 1 THEN 'Default' END")

GRID_VALUES = ", ".join(f"({i}, {t!r})" for i, t in enumerate(sweep_grid()))


def sweep_sql(priced: str, group: str | None = None) -> str:
    """The naive sweep: every loan against every cutoff."""
    g = f"{group}, " if group else ""
    return f"""
WITH grid(i, t) AS (VALUES {GRID_VALUES}),
p AS ({priced}),
tot AS (SELECT {g}count(*) AS n_all FROM p {"GROUP BY " + group if group else ""})
SELECT {("p." + group + ", ") if group else ""}{rint("grid.t", 4)} AS threshold,
       count(*) FILTER (WHERE p.default_prob < grid.t) AS n_approved,
       count(*) FILTER (WHERE p.default_prob < grid.t) / max(tot.n_all) AS approval_rate,
       CAST(coalesce(sum(p.actual_default) FILTER (WHERE p.default_prob < grid.t), 0) AS BIGINT)
         AS n_defaults,
       coalesce(sum({finite('p."EL"')}) FILTER (WHERE p.default_prob < grid.t), 0) AS total_el,
       coalesce(sum({finite('p.revenue_est')}) FILTER (WHERE p.default_prob < grid.t), 0)
         AS total_revenue,
       coalesce(sum({finite('p.revenue_est')}) FILTER (WHERE p.default_prob < grid.t), 0)
       - coalesce(sum({finite('p."EL"')}) FILTER (WHERE p.default_prob < grid.t), 0) AS net_profit
FROM grid CROSS JOIN p JOIN tot {"USING (" + group + ")" if group else "ON TRUE"}
GROUP BY {("p." + group + ", ") if group else ""}grid.i, grid.t
"""


SWEEP_SQL = sweep_sql(PRICED)
SWEEP_BY_MODEL_SQL = sweep_sql(priced_sql(None), "model_name")
OPTIMUM_SQL = f"SELECT * FROM ({SWEEP_SQL}) ORDER BY net_profit DESC, threshold LIMIT 1"
CURVES_SQL = f"""
SELECT threshold, net_profit / 1e6 AS net_profit_millions, approval_rate * 100 AS approval_rate_pct,
       row_number() OVER (ORDER BY net_profit DESC, threshold) = 1 AS is_optimal
FROM ({SWEEP_SQL})
"""
_STRESSED_PD = ("(CASE WHEN isnan(s.default_prob) THEN s.default_prob "
                "ELSE least(2 * s.default_prob, 1.0) END)")
STRESSED_SWEEP_SQL = f"""
SELECT *, row_number() OVER (ORDER BY net_profit DESC, threshold) = 1 AS is_optimal
FROM ({sweep_sql(priced_sql(pd_expr=_STRESSED_PD))})
"""
RECOVERY_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT {r} AS recovery_rate, threshold, n_approved, approval_rate, total_el, "
    f"net_profit FROM ({sweep_sql(priced_sql(recovery=str(r)))}) "
    f"ORDER BY net_profit DESC, threshold LIMIT 1)" for r in (0.2, 0.3, 0.4, 0.5, 0.6))
POLICY_COMPARISON_SQL = f"""
WITH a AS ({AUC}),
b AS (SELECT * FROM ({SWEEP_BY_MODEL_SQL})
      QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY net_profit DESC, threshold) = 1)
SELECT b.model_name, roc_auc, threshold, approval_rate, n_defaults, net_profit
FROM b LEFT JOIN a USING (model_name)
"""
POLICY_SUMMARY_SQL = f"""
SELECT {rint('o.threshold', 4)} AS optimal_threshold, {rint('o.approval_rate', 4)} AS optimal_approval_rate,
       {rint('o.net_profit', 2)} AS estimated_net_profit,
       (SELECT count(*) FROM ({CLEAN_LOAN_TABLE_SQL})) AS dataset_size,
       {rint(f"(SELECT avg(loan_status) FROM ({CLEAN_LOAN_TABLE_SQL}))", 4)} AS default_rate
FROM ({OPTIMUM_SQL}) o
"""

# ------------------------------------------------------------- applications

CLEAN_APPLICATIONS_SQL = f"""
SELECT app_id, received_at, channel, loan_amnt, {trim('term')} AS term, int_rate,
       upper({trim('grade')}) AS grade,
       CASE WHEN {trim('emp_length')} IS NULL OR {trim('emp_length')} IN ('nan', 'n/a', 'N/A')
            THEN 'Unknown' ELSE {trim('emp_length')} END AS emp_length,
       {home(tokens=False)} AS home_ownership, annual_inc, purpose, dti, fico_range_low, revol_util
FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY received_at DESC, ingested_at) = 1
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(received_at AS DATE) AS day, channel, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(received_at) > 3600 * 1e6) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(received_at)) / 1e6) AS max_delay_s
FROM loan_applications GROUP BY 1, 2
"""

APPLICATION_VERSIONS_SQL = """
SELECT app_id, received_at, ingested_at, channel, loan_amnt
FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY app_id, received_at ORDER BY ingested_at) = 1
"""

HOURLY_APPLICATIONS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, channel,
       count(DISTINCT app_id) AS n_applications, count(*) AS n_versions,
       sum(loan_amnt) AS total_amount
FROM ({APPLICATION_VERSIONS_SQL}) GROUP BY 1, 2
"""

# --------------------------------------------------------------- monitoring

LABELLED_LATEST = f"""
SELECT *, {label()} AS label,
       TRY_CAST(regexp_extract(lower({trim('issue_d')}),
         '^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-([0-9]{{4}})$', 2) AS INTEGER) AS issue_year,
       nullif(upper({trim(tok('addr_state'))}), '') AS state
FROM ({LATEST_SNAPSHOTS}) WHERE {label()} IS NOT NULL
"""

ISSUE_YEAR_RATES_SQL = f"""
SELECT 'group' AS level, issue_year, count(*) AS n_loans, avg(label) AS default_rate
FROM ({LABELLED_LATEST}) GROUP BY issue_year
UNION ALL
SELECT 'overall', NULL, count(*), avg(label) FROM ({LABELLED_LATEST})
"""

STATE_RATES_SQL = f"""
SELECT 'group' AS level, state AS addr_state, count(*) AS n_loans,
       count(*) / (SELECT count(*) FROM ({LABELLED_LATEST})) AS loan_share, avg(label) AS default_rate
FROM ({LABELLED_LATEST}) GROUP BY state
UNION ALL
SELECT 'overall', NULL, count(*), 1.0, avg(label) FROM ({LABELLED_LATEST})
"""

STATUS_MIGRATION_SQL = f"""
WITH lines AS (SELECT {loan_id()} AS loan_id, nullif({trim(tok('loan_status'))}, '') AS status,
                      exported_at, source_file, line_no
               FROM {ROWS} WHERE {loan_id()} IS NOT NULL),
moves AS (SELECT status AS from_status, lead(status) OVER w AS to_status, lead(line_no) OVER w AS next_line
          FROM lines WINDOW w AS (PARTITION BY loan_id ORDER BY exported_at, source_file, line_no))
SELECT from_status, to_status, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves WHERE next_line IS NOT NULL GROUP BY from_status, to_status
"""

_REAL_RATE = f"(SELECT avg(loan_status) FROM ({CLEAN_LOANS}))"
_CALIBRATED = (f"(CASE WHEN s.default_prob * {_REAL_RATE} + (1 - s.default_prob) * (1 - {_REAL_RATE}) <> 0 THEN "
               f"s.default_prob * {_REAL_RATE} / (s.default_prob * {_REAL_RATE} + (1 - s.default_prob) * (1 - {_REAL_RATE})) END)")
CALIBRATED_PORTFOLIO_SQL = f"""
SELECT loan_id, p.default_prob, c.default_prob AS calibrated_prob, c.risk_tier, c."EL", c.revenue_est
FROM ({PRICED}) p JOIN ({priced_sql(pd_expr=_CALIBRATED)}) c USING (loan_id)
"""

SCORE_DRIFT_SQL = f"""
SELECT model_name, month, count(*) AS n_loans, avg({finite('score')}) AS mean_pd,
       avg((coalesce(score, 1) < 0.15)::INTEGER) AS low_share,
       avg((coalesce(score, 1) >= 0.15 AND coalesce(score, 1) < 0.35)::INTEGER) AS medium_share,
       avg((coalesce(score, 1) >= 0.35)::INTEGER) AS high_share
FROM (SELECT *, CAST(date_trunc('month', scored_at) AS DATE) AS month FROM loan_scores
      QUALIFY row_number() OVER (PARTITION BY model_name, date_trunc('month', scored_at), loan_id
                                 ORDER BY scored_at DESC) = 1)
GROUP BY model_name, month
"""


def drift_sql(feature: str, number: bool) -> str:
    """Stability index of one feature; a number is cut at the deciles of the loans."""
    value = finite(feature) if number else feature
    edges = ", ".join(f"quantile_disc({value}, {k / 10})" for k in range(1, 10)) if number else "NULL"
    cut = (f"CASE WHEN {value} IS NOT NULL THEN len(list_filter((SELECT e FROM edges), lambda x: x < {value})) END"
           if number else value)
    return f"""
SELECT '{feature}' AS feature, sum((a - b) * ln(a / b)) AS psi,
       coalesce(max(raw_b) FILTER (WHERE bin IS NULL), 0) AS missing_loans,
       coalesce(max(raw_a) FILTER (WHERE bin IS NULL), 0) AS missing_applications
FROM (WITH edges AS (SELECT [{edges}] AS e FROM loans),
      bins AS (SELECT {cut} AS bin, 1 AS loan FROM loans UNION ALL SELECT {cut}, 0 FROM applications)
      SELECT *, greatest(raw_b, 0.0001) AS b, greatest(raw_a, 0.0001) AS a
      FROM (SELECT bin, sum(loan) / (SELECT count(*) FROM loans) AS raw_b,
                   sum(1 - loan) / (SELECT count(*) FROM applications) AS raw_a
            FROM bins GROUP BY bin))
"""


FEATURE_DRIFT_SQL = (f"WITH loans AS MATERIALIZED ({CLEAN_LOANS}), applications AS MATERIALIZED ({CLEAN_APPLICATIONS_SQL})\n"
                     + "\nUNION ALL\n".join(
                         [drift_sql(c, True) for c in ("loan_amnt", "int_rate", "annual_inc", "dti", "fico_range_low", "revol_util")]
                         + [drift_sql(c, False) for c in ("term", "grade", "emp_length", "home_ownership", "purpose")]))


def _unreadable(c: str, value: str) -> str:
    t = f"coalesce({trim(c)}, '')"
    return f"({t} NOT IN {TOKENS} AND {value} IS NULL)::INTEGER"


_UNREADABLE = " + ".join([_unreadable(c, num(tok(c))) for c in NUMERIC_COLUMNS] + [_unreadable(c, pct(c)) for c in PERCENT_COLUMNS])
_IS_LOAN = f"{loan_id()} IS NOT NULL"
EXPORT_FILE_AUDIT_SQL = f"""
SELECT source_file, count(*) AS n_lines,
       (SELECT count(*) FROM loan_exports e WHERE e.source_file = l.source_file) - count(*) AS n_repeated,
       max(line_no) - count(*) AS n_missing_lines, count(*) FILTER (WHERE {_IS_LOAN}) AS n_loans,
       count(*) FILTER (WHERE {_IS_LOAN} AND {label()} IS NULL
                        AND coalesce({trim('loan_status')}, '') NOT IN ('Current', 'In Grace Period')) AS n_unknown_status,
       CAST(coalesce(sum({_UNREADABLE}) FILTER (WHERE {_IS_LOAN}), 0) AS BIGINT) AS n_unreadable
FROM {ROWS} l GROUP BY source_file
"""


def _month(c: str) -> str:
    """Months since year 0 of a text such as Dec-2017."""
    t = f"lower({trim(c)})"
    names = "'^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{{4}}$'".replace("{{", "{").replace("}}", "}")
    place = f"(position({t}[1:3] IN 'janfebmaraprmayjunjulaugsepoctnovdec') - 1) // 3"
    return f"(CASE WHEN regexp_matches({t}, {names}) THEN CAST({t}[5:8] AS INTEGER) * 12 + {place} END)"


DEFAULT_TIMING_SQL = f"""
WITH loans AS (SELECT upper({trim(tok('grade'))}) AS grade, {_month('last_pymnt_d')} - {_month('issue_d')} AS months, {label()} AS label
               FROM ({LATEST_SNAPSHOTS}) WHERE {label()} IS NOT NULL OR {trim('loan_status')} IN ('Current', 'In Grace Period')),
ends AS (SELECT grade, months, count(*) FILTER (WHERE label = 1) AS n_defaults, count(*) FILTER (WHERE label = 0) AS n_repaid
         FROM loans WHERE months >= 0 AND grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AND label IS NOT NULL GROUP BY ALL),
risk AS (SELECT *, (SELECT count(*) FROM loans l WHERE l.grade = e.grade AND l.months >= e.months) AS n_at_risk FROM ends e),
open AS (SELECT *, product(1 - (n_defaults + n_repaid) / n_at_risk) OVER (PARTITION BY grade ORDER BY months) AS open_share FROM risk),
before AS (SELECT *, lag(open_share, 1, 1.0) OVER (PARTITION BY grade ORDER BY months) AS was_open FROM open)
SELECT grade, CAST(months AS INTEGER) AS months, n_at_risk, n_defaults, n_repaid, open_share,
       sum(was_open * n_defaults / n_at_risk) OVER w AS default_share, sum(was_open * n_repaid / n_at_risk) OVER w AS repaid_share
FROM before WINDOW w AS (PARTITION BY grade ORDER BY months)
"""

_PRICED_YEARS = f"SELECT p.*, issue_year FROM ({PRICED}) p JOIN ({LABELLED_LATEST}) y USING (loan_id) WHERE issue_year IS NOT NULL"
_OUTCOME = priced_sql(pd_expr="c.loan_status")
POLICY_BACKTEST_SQL = f"""
WITH p AS MATERIALIZED ({_PRICED_YEARS}),
cut AS (SELECT threshold AS t FROM ({sweep_sql(_PRICED_YEARS + " AND issue_year < 2016")}) ORDER BY net_profit DESC, threshold LIMIT 1),
parts AS (SELECT * FROM (VALUES ('choice', TRUE), ('test', FALSE)) v(part, early)),
rows AS (SELECT p.*, o."EL" AS real_el, o.revenue_est AS real_revenue,
                p.default_prob IS NOT NULL AND NOT isnan(p.default_prob) AND p.default_prob < (SELECT t FROM cut) AS approved
         FROM p JOIN ({_OUTCOME}) o USING (loan_id))
SELECT part, {rint('(SELECT t FROM cut)', 4)} AS threshold, count(loan_id) AS n_loans, count(*) FILTER (WHERE approved) AS n_approved,
       count(*) FILTER (WHERE approved) / nullif(count(loan_id), 0) AS approval_rate,
       coalesce(sum(revenue_est) FILTER (WHERE approved), 0) - coalesce(sum("EL") FILTER (WHERE approved), 0) AS promised_profit,
       coalesce(sum(real_revenue) FILTER (WHERE approved), 0) - coalesce(sum(real_el) FILTER (WHERE approved), 0) AS realised_profit
FROM parts LEFT JOIN rows ON early = (issue_year < 2016) GROUP BY part
"""

_EARLY = PRICED_LOANS_SQL.replace("FROM loan_exports", "FROM (SELECT * FROM loan_exports WHERE exported_at < TIMESTAMPTZ '2019-04-01 00:00:00+00')")
REPUBLISHED_CHANGES_SQL = f"""
SELECT loan_id, CASE WHEN b.risk_tier IS NULL THEN 'added' WHEN a.risk_tier IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.actual_default AS default_before, b."EL" AS el_before, a.actual_default AS default_after, a."EL" AS el_after
FROM ({_EARLY}) b FULL JOIN ({PRICED_LOANS_SQL}) a USING (loan_id)
WHERE b IS DISTINCT FROM a
"""
