"""What the batch jobs return, stated as DuckDB SQL over the input tables.

Each constant states in plain SQL what one job returns; the tests run it in
DuckDB over the same Parquet tables (registered as views under their table
names) and compare the results with the Spark jobs.  Exact rounding is spelled
with decimal sums and integer division, as the Spark measures do it.
"""

from __future__ import annotations


def _rounded_mean(expr: str, places: int, *, integral: bool, factor: int = 1) -> str:
    """SQL for a mean rounded half away from zero from its exact value."""
    unit = 1 if integral else 10**18
    if integral:
        s = f"sum(({expr})::HUGEINT)"
    else:
        s = f"sum((({expr})::VARCHAR::DECIMAL(38,18) * {unit})::HUGEINT)"
    n = f"count({expr})"
    q = f"((abs({s}) * {2 * factor * 10**places} + {n}::HUGEINT * {unit}) // (2 * {n}::HUGEINT * {unit}))"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * {q}::DOUBLE / {float(10**places)} END"


# Silver: loan_records cleaned (NaN as NULL, filters, fills, labels, bucket);
# an empty grade is NULL, as the grade-partitioned layer reads it back.
SILVER_SQL = """
WITH src AS (
    SELECT loan_id, branch_id, person_age, person_income, person_home_ownership,
           CASE WHEN NOT isnan(person_emp_length) THEN person_emp_length END AS person_emp_length,
           loan_intent, loan_grade, loan_amnt,
           CASE WHEN NOT isnan(loan_int_rate) THEN loan_int_rate END AS loan_int_rate,
           loan_status,
           CASE WHEN NOT isnan(loan_percent_income) THEN loan_percent_income END AS loan_percent_income,
           cb_person_default_on_file, cb_person_cred_hist_length, application_ts, ingested_at,
           source_file, officer_notes
    FROM loan_records
), kept AS (
    SELECT * REPLACE (coalesce(person_emp_length, 0.0) AS person_emp_length)
    FROM src
    WHERE person_age BETWEEN 18 AND 100 AND coalesce(person_emp_length, 0.0) <= 60
), fill AS (
    SELECT (sum(loan_int_rate::VARCHAR::DECIMAL(38,18)) / count(loan_int_rate))::DOUBLE AS m FROM kept
)
SELECT loan_id, branch_id, person_age, person_income, person_home_ownership, person_emp_length,
       loan_intent, nullif(loan_grade, '') AS loan_grade, loan_amnt,
       coalesce(loan_int_rate, (SELECT m FROM fill)) AS loan_int_rate,
       loan_status, loan_percent_income, cb_person_default_on_file, cb_person_cred_hist_length,
       application_ts, ingested_at, source_file, officer_notes,
       CASE WHEN loan_status = 1 THEN 'default' ELSE 'paid' END AS loan_status_label,
       CASE WHEN loan_percent_income < 0.2 THEN 'low'
            WHEN loan_percent_income < 0.4 THEN 'medium' ELSE 'high' END AS risk_bucket
FROM kept
"""

# Gold: the 13-column risk summary with its position.
GOLD_SQL = f"""
WITH silver AS ({SILVER_SQL}), seg AS (
    SELECT loan_grade, risk_bucket, loan_intent,
           count(*)::BIGINT AS total_loans,
           sum(loan_status)::BIGINT AS defaulted_loans,
           {_rounded_mean("loan_status", 2, integral=True, factor=100)} AS default_rate_pct,
           {_rounded_mean("loan_amnt", 2, integral=True)} AS avg_loan_amount,
           sum(loan_amnt)::BIGINT AS total_loan_amount,
           {_rounded_mean("loan_int_rate", 2, integral=False)} AS avg_interest_rate,
           {_rounded_mean("person_income", 2, integral=True)} AS avg_person_income,
           {_rounded_mean("loan_percent_income", 4, integral=False)} AS avg_loan_percent_income
    FROM silver GROUP BY ALL
)
SELECT loan_grade, risk_bucket, loan_intent, total_loans,
       total_loans - defaulted_loans AS paid_loans, defaulted_loans, default_rate_pct,
       avg_loan_amount, total_loan_amount, avg_interest_rate, avg_person_income,
       avg_loan_percent_income, coalesce(default_rate_pct >= 25, false) AS high_default_flag,
       row_number() OVER (ORDER BY default_rate_pct DESC NULLS LAST, total_loans DESC NULLS LAST,
                          loan_grade ASC NULLS FIRST, risk_bucket ASC NULLS FIRST,
                          loan_intent ASC NULLS FIRST)::INTEGER AS position
FROM seg
"""

GLOBAL_MEAN_RATE_SQL = """
WITH kept AS (
    SELECT CASE WHEN NOT isnan(loan_int_rate) THEN loan_int_rate END AS r
    FROM loan_records
    WHERE person_age BETWEEN 18 AND 100
      AND coalesce(CASE WHEN NOT isnan(person_emp_length) THEN person_emp_length END, 0.0) <= 60
)
SELECT (sum(r::VARCHAR::DECIMAL(38,18)) / count(r))::DOUBLE AS mean_rate,
       count(r)::BIGINT AS rate_count, count(*)::BIGINT AS kept_rows
FROM kept
"""

# Portfolio answers rebuilt from gold's counts, ranked by rate then key (NULL last).
def _default_rate_by_sql(key: str) -> str:
    return f"""
WITH gold AS ({GOLD_SQL}), agg AS (
    SELECT {key}, sum(total_loans)::BIGINT AS total_loans,
           coalesce(sum(defaulted_loans), 0)::BIGINT AS defaulted_loans,
           sum(total_loan_amount)::BIGINT AS exposure
    FROM gold GROUP BY {key}
)
SELECT {key}, total_loans, defaulted_loans,
       defaulted_loans::DOUBLE * 100.0 / total_loans AS default_rate_pct, exposure,
       row_number() OVER (ORDER BY defaulted_loans::DOUBLE * 100.0 / total_loans DESC NULLS LAST,
                          {key} ASC NULLS LAST)::INTEGER AS rate_rank
FROM agg
"""


DEFAULT_BY_GRADE_SQL = _default_rate_by_sql("loan_grade")
DEFAULT_BY_INTENT_SQL = _default_rate_by_sql("loan_intent")

# The first 30 gold rows by position.
TOP_SEGMENTS_SQL = f"SELECT * FROM ({GOLD_SQL}) WHERE position <= 30"

# Flagged segments with at least 30 loans, largest exposure first.
MONITORING_WATCHLIST_SQL = f"""
SELECT * EXCLUDE (position),
       row_number() OVER (ORDER BY total_loan_amount DESC NULLS LAST, loan_grade ASC NULLS LAST,
                          risk_bucket ASC NULLS LAST, loan_intent ASC NULLS LAST)::INTEGER AS position
FROM ({GOLD_SQL}) WHERE high_default_flag AND total_loans >= 30
"""

# Silver breakdowns: loans, defaults and unrounded rates per group.
RATE_BY_SEGMENT_SQL = f"""
SELECT loan_grade, risk_bucket, count(*)::BIGINT AS loans, count(loan_int_rate)::BIGINT AS rate_count,
       avg(loan_int_rate) AS avg_rate, min(loan_int_rate) AS min_rate, max(loan_int_rate) AS max_rate
FROM ({SILVER_SQL}) GROUP BY ALL
"""

INCOME_VS_RISK_SQL = f"""
SELECT CASE WHEN person_income IS NULL THEN NULL WHEN person_income < 40000 THEN 1
            WHEN person_income < 60000 THEN 2 WHEN person_income < 100000 THEN 3 ELSE 4 END::INTEGER AS income_band,
       count(*)::BIGINT AS loans, sum(loan_status)::BIGINT AS defaulted_loans,
       100.0 * avg(loan_status) AS default_rate_pct,
       avg(loan_percent_income) AS avg_loan_percent_income, avg(person_income) AS avg_income
FROM ({SILVER_SQL}) GROUP BY ALL
"""

# Per landing date: rows, late (> 7 days) and very late (> 60 days) rows.
LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (
    SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date,
           floor((epoch_us(ingested_at) - epoch_us(application_ts)) / 86400000000.0)::INTEGER AS lag
    FROM loan_records
)
SELECT ingest_date, count(*)::BIGINT AS rows_landed, count(*) FILTER (WHERE lag > 7)::BIGINT AS late_rows,
       count(*) FILTER (WHERE lag > 60)::BIGINT AS very_late_rows, max(lag)::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE lag > 7)::DOUBLE / count(*) AS late_share
FROM t GROUP BY ALL
"""

# Distinct changes naming a loan that never landed.
ORPHAN_STATUS_UPDATES_SQL = """
SELECT DISTINCT u.* FROM loan_status_updates u
WHERE NOT EXISTS (SELECT 1 FROM loan_records r WHERE r.loan_id = u.loan_id)
"""

# Rows the cleaning drops, with the first reason that applies.
QUARANTINE_REJECTED_LOANS_SQL = """
SELECT *, CASE WHEN person_age IS NULL THEN 'age_missing'
               WHEN person_age < 18 OR person_age > 100 THEN 'age_out_of_range'
               ELSE 'emp_length_over_60' END AS reason
FROM loan_records
WHERE person_age IS NULL OR person_age < 18 OR person_age > 100
   OR coalesce(CASE WHEN NOT isnan(person_emp_length) THEN person_emp_length END, 0.0) > 60
"""

_SILVER_CTE = f"WITH silver AS ({SILVER_SQL})"
_GOLD_CTE = f"WITH gold AS ({GOLD_SQL})"


def _breakdown_sql(keys: str, extra: str = "") -> str:
    return f"""{_SILVER_CTE}
SELECT {keys}, count(*)::BIGINT AS loans, sum(loan_status)::BIGINT AS defaulted_loans,
       100.0 * avg(loan_status) AS default_rate_pct{extra}
FROM silver GROUP BY ALL
"""


DEFAULT_BY_HOME_OWNERSHIP_SQL = _breakdown_sql(
    "person_home_ownership", ", sum(loan_amnt)::BIGINT AS exposure, avg(loan_int_rate) AS avg_rate"
)

CREDIT_HISTORY_RISK_SQL = _breakdown_sql(
    "cb_person_default_on_file, CASE WHEN cb_person_cred_hist_length IS NULL THEN NULL "
    "WHEN cb_person_cred_hist_length < 5 THEN 1 WHEN cb_person_cred_hist_length < 10 THEN 2 "
    "ELSE 3 END::INTEGER AS history_band"
)

MONTHLY_SEGMENT_TREND_SQL = f"""{_SILVER_CTE}
SELECT date_trunc('month', application_ts AT TIME ZONE 'UTC')::DATE AS month, loan_grade,
       count(*)::BIGINT AS loans, sum(loan_status)::BIGINT AS defaulted_loans,
       100.0 * avg(loan_status) AS default_rate_pct, sum(loan_amnt)::BIGINT AS exposure,
       avg(loan_int_rate) AS avg_rate
FROM silver GROUP BY ALL
"""

DEFAULT_BY_BRANCH_REGION_SQL = f"""{_SILVER_CTE}
SELECT b.region, b.channel, count(*)::BIGINT AS loans, sum(s.loan_status)::BIGINT AS defaulted_loans,
       100.0 * avg(s.loan_status) AS default_rate_pct, sum(s.loan_amnt)::BIGINT AS exposure,
       count(DISTINCT s.branch_id)::BIGINT AS branches_seen
FROM silver s LEFT JOIN branches b ON s.branch_id = b.branch_id
GROUP BY ALL
"""

BRANCH_EXPOSURE_CONCENTRATION_SQL = f"""{_SILVER_CTE}, per AS (
    SELECT branch_id, count(*)::BIGINT AS loans, sum(loan_amnt)::BIGINT AS exposure,
           100.0 * avg(loan_status) AS default_rate_pct
    FROM silver GROUP BY branch_id
)
SELECT p.branch_id, b.branch_name, b.region, b.channel, p.loans, p.exposure,
       p.exposure::DOUBLE / sum(p.exposure) OVER () AS exposure_share, p.default_rate_pct,
       row_number() OVER (ORDER BY p.exposure DESC NULLS LAST, p.branch_id ASC NULLS LAST)::INTEGER AS exposure_rank
FROM per p LEFT JOIN branches b ON p.branch_id = b.branch_id
"""

PORTFOLIO_KPIS_SQL = f"""{_SILVER_CTE}, gold AS ({GOLD_SQL})
SELECT count(*)::BIGINT AS loans, sum(loan_status)::BIGINT AS defaulted_loans,
       100.0 * avg(loan_status) AS default_rate_pct, sum(loan_amnt)::BIGINT AS exposure,
       avg(loan_int_rate) AS avg_rate,
       (SELECT count(*) FROM gold WHERE high_default_flag)::BIGINT AS flagged_segments,
       (SELECT coalesce(sum(total_loan_amount), 0) FROM gold WHERE high_default_flag)::BIGINT AS flagged_exposure
FROM silver
"""

RISK_SUMMARY_ROLLUP_SQL = f"""{_SILVER_CTE}
SELECT (3 - grouping(loan_grade) - grouping(risk_bucket) - grouping(loan_intent))::INTEGER AS level,
       loan_grade, risk_bucket, loan_intent, count(*)::BIGINT AS total_loans,
       sum(loan_status)::BIGINT AS defaulted_loans, 100.0 * avg(loan_status) AS default_rate_pct,
       sum(loan_amnt)::BIGINT AS exposure
FROM silver GROUP BY ROLLUP (loan_grade, risk_bucket, loan_intent)
"""

DEFAULT_RATE_PIVOT_SQL = f"""{_SILVER_CTE}
SELECT loan_grade,
       {_rounded_mean("CASE WHEN loan_intent = 'DEBTCONSOLIDATION' THEN loan_status END", 2, integral=True, factor=100)} AS debtconsolidation,
       {_rounded_mean("CASE WHEN loan_intent = 'EDUCATION' THEN loan_status END", 2, integral=True, factor=100)} AS education,
       {_rounded_mean("CASE WHEN loan_intent = 'HOMEIMPROVEMENT' THEN loan_status END", 2, integral=True, factor=100)} AS homeimprovement,
       {_rounded_mean("CASE WHEN loan_intent = 'MEDICAL' THEN loan_status END", 2, integral=True, factor=100)} AS medical,
       {_rounded_mean("CASE WHEN loan_intent = 'PERSONAL' THEN loan_status END", 2, integral=True, factor=100)} AS personal,
       {_rounded_mean("CASE WHEN loan_intent = 'VENTURE' THEN loan_status END", 2, integral=True, factor=100)} AS venture,
       {_rounded_mean("loan_status", 2, integral=True, factor=100)} AS all_intents
FROM silver GROUP BY loan_grade
"""

AMOUNT_PERCENTILES_BY_GRADE_SQL = f"""{_SILVER_CTE}
SELECT loan_grade, count(loan_amnt)::BIGINT AS amount_count, min(loan_amnt)::INTEGER AS min_amount,
       quantile_disc(loan_amnt, 0.25)::INTEGER AS p25, quantile_disc(loan_amnt, 0.5)::INTEGER AS p50,
       quantile_disc(loan_amnt, 0.75)::INTEGER AS p75, quantile_disc(loan_amnt, 0.9)::INTEGER AS p90,
       max(loan_amnt)::INTEGER AS max_amount
FROM silver GROUP BY loan_grade
"""

EXPOSURE_CONCENTRATION_SQL = f"""{_GOLD_CTE}, ranked AS (
    SELECT loan_grade, risk_bucket, loan_intent, total_loan_amount AS exposure,
           total_loan_amount::DOUBLE / sum(total_loan_amount) OVER () AS exposure_share,
           row_number() OVER (ORDER BY total_loan_amount DESC NULLS LAST, loan_grade ASC NULLS LAST,
                              risk_bucket ASC NULLS LAST, loan_intent ASC NULLS LAST)::INTEGER AS exposure_rank
    FROM gold
)
SELECT *, sum(exposure_share) OVER (ORDER BY exposure_rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS cumulative_share
FROM ranked
"""

PREVIEW_GOLD_SQL = f"""{_GOLD_CTE}, keyed AS (
    SELECT * EXCLUDE (position),
           row_number() OVER (ORDER BY loan_grade ASC NULLS FIRST, risk_bucket ASC NULLS FIRST,
                              loan_intent ASC NULLS FIRST)::INTEGER AS preview_position
    FROM gold
)
SELECT * EXCLUDE (preview_position), preview_position AS position FROM keyed WHERE preview_position <= 20
"""

GRADE_SORT_KEY_SQL = f"""{_GOLD_CTE}
SELECT loan_grade, risk_bucket, loan_intent,
       CASE loan_grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                       WHEN 'F' THEN 6 WHEN 'G' THEN 7 END::INTEGER AS grade_sort
FROM gold
"""

RISK_SORT_KEY_SQL = f"""{_GOLD_CTE}
SELECT loan_grade, risk_bucket, loan_intent,
       CASE risk_bucket WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END::INTEGER AS risk_sort
FROM gold
"""

REPORT_LABELS_SQL = f"""{_GOLD_CTE}
SELECT loan_grade, risk_bucket, loan_intent,
       CASE loan_intent WHEN 'DEBTCONSOLIDATION' THEN 'Debt Consolidation' WHEN 'EDUCATION' THEN 'Education'
            WHEN 'HOMEIMPROVEMENT' THEN 'Home Improvement' WHEN 'MEDICAL' THEN 'Medical'
            WHEN 'PERSONAL' THEN 'Personal' WHEN 'VENTURE' THEN 'Venture' ELSE loan_intent END AS intent_label,
       CASE risk_bucket WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
            ELSE risk_bucket END AS risk_label,
       CASE WHEN loan_grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN 'Grade ' || loan_grade
            ELSE loan_grade END AS grade_label
FROM gold
"""

SILVER_PARTITION_COUNTS_SQL = f"""{_SILVER_CTE}
SELECT loan_grade, count(*)::BIGINT AS row_count, sum(loan_amnt)::BIGINT AS exposure,
       count(*)::DOUBLE / sum(count(*)) OVER () AS row_share
FROM silver GROUP BY loan_grade
"""

LAND_RAW_LOANS_SQL = "SELECT file_name, line_no, line FROM loan_feed_lines"

STREAM_DROP_DUPLICATE_UPDATES_SQL = "SELECT DISTINCT * FROM loan_status_updates"

STREAM_BRANCH_DAILY_INTAKE_SQL = """
SELECT branch_id, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*)::BIGINT AS loans,
       sum(loan_amnt)::BIGINT AS exposure, count(*) FILTER (WHERE loan_status = 1)::BIGINT AS defaulted
FROM loan_records GROUP BY ALL
"""

_LOAN_COLS = (
    "loan_id, branch_id, person_age, person_income, person_home_ownership, person_emp_length, loan_intent, "
    "loan_grade, loan_amnt, loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file, "
    "cb_person_cred_hist_length, application_ts, ingested_at, source_file, officer_notes"
)

# Latest landed version per loan, with distinct versions and input copies.
DEDUPE_LOAN_RECORDS_SQL = f"""
WITH per AS (
    SELECT loan_id, arg_max(r, (r.ingested_at, r.source_file)) AS latest,
           count(DISTINCT r)::BIGINT AS versions, count(*)::BIGINT AS copies
    FROM (SELECT loan_id, struct_pack({_LOAN_COLS}) AS r FROM loan_records) GROUP BY loan_id
)
SELECT latest.*, versions, copies FROM per
"""

LATEST_LOANS_SQL = f"SELECT {_LOAN_COLS} FROM ({DEDUPE_LOAN_RECORDS_SQL})"

NORMALIZE_LOAN_CATEGORIES_SQL = """
WITH t AS (
    SELECT *, upper(regexp_replace(loan_grade, '[\\s_]', '', 'g')) AS g,
              upper(regexp_replace(loan_intent, '[\\s_]', '', 'g')) AS i,
              upper(regexp_replace(person_home_ownership, '[\\s_]', '', 'g')) AS h
    FROM loan_records
)
SELECT loan_id, branch_id, person_age, person_income,
       CASE WHEN h IN ('RENT', 'MORTGAGE', 'OWN', 'OTHER') THEN h END AS person_home_ownership,
       person_emp_length,
       CASE WHEN i IN ('DEBTCONSOLIDATION', 'EDUCATION', 'HOMEIMPROVEMENT', 'MEDICAL', 'PERSONAL', 'VENTURE')
            THEN i END AS loan_intent,
       CASE WHEN g IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN g END AS loan_grade,
       loan_amnt, loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file,
       cb_person_cred_hist_length, application_ts, ingested_at, source_file, officer_notes
FROM t
"""

RECONCILE_GOLD_WITH_SILVER_SQL = f"""{_SILVER_CTE}, gold AS ({GOLD_SQL}),
s AS (SELECT loan_grade, count(*)::BIGINT AS silver_rows, sum(loan_amnt)::BIGINT AS silver_amount,
             sum(loan_status)::BIGINT AS silver_defaults FROM silver GROUP BY loan_grade),
g AS (SELECT loan_grade, sum(total_loans)::BIGINT AS gold_total_loans, sum(total_loan_amount)::BIGINT AS gold_amount,
             sum(defaulted_loans)::BIGINT AS gold_defaults FROM gold GROUP BY loan_grade)
SELECT s.loan_grade, silver_rows, gold_total_loans, silver_amount, gold_amount, silver_defaults, gold_defaults,
       (silver_rows IS NOT DISTINCT FROM gold_total_loans AND silver_amount IS NOT DISTINCT FROM gold_amount
        AND silver_defaults IS NOT DISTINCT FROM gold_defaults) AS matches
FROM s LEFT JOIN g ON s.loan_grade IS NOT DISTINCT FROM g.loan_grade
"""


def _gold_over(source: str) -> str:
    """The gold statement with loan_records replaced by another row source."""
    return GOLD_SQL.replace("FROM loan_records", f"FROM ({source})")


LATEST_VERSION_RISK_SUMMARY_SQL = _gold_over(LATEST_LOANS_SQL)

GOLD_SNAPSHOT_DIFF_SQL = f"""
WITH b AS ({_gold_over("SELECT * FROM loan_records WHERE ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}),
a AS ({GOLD_SQL})
SELECT coalesce(a.loan_grade, b.loan_grade) AS loan_grade, coalesce(a.risk_bucket, b.risk_bucket) AS risk_bucket,
       coalesce(a.loan_intent, b.loan_intent) AS loan_intent,
       b.total_loans AS loans_before, a.total_loans AS loans_after,
       b.default_rate_pct AS rate_before, a.default_rate_pct AS rate_after,
       b.total_loan_amount AS exposure_before, a.total_loan_amount AS exposure_after,
       a.default_rate_pct - b.default_rate_pct AS rate_change,
       coalesce(b.high_default_flag, false) <> coalesce(a.high_default_flag, false) AS flag_changed
FROM b FULL OUTER JOIN a
  ON a.loan_grade IS NOT DISTINCT FROM b.loan_grade AND a.risk_bucket IS NOT DISTINCT FROM b.risk_bucket
 AND a.loan_intent IS NOT DISTINCT FROM b.loan_intent
"""

# Servicing changes applied to the latest loan versions.
CURRENT_LOANS_SQL = f"""
WITH base AS ({LATEST_LOANS_SQL}),
ch AS (
    SELECT DISTINCT update_id, loan_id, event_ts, change_type, new_status, new_int_rate,
           upper(trim(change_type, ' ' || chr(9) || chr(10) || chr(13))) AS kind
    FROM loan_status_updates
),
ok AS (SELECT * FROM ch WHERE kind IN ('STATUS', 'RATE', 'WITHDRAW', 'CORRECTION')),
per AS (
    SELECT loan_id, bool_or(kind = 'WITHDRAW') AS withdrawn,
           arg_max(new_status, (event_ts, update_id)) FILTER (WHERE kind IN ('STATUS', 'CORRECTION')
                                                             AND new_status IS NOT NULL) AS st,
           arg_max(new_int_rate, (event_ts, update_id)) FILTER (WHERE kind IN ('RATE', 'CORRECTION')
                                                               AND new_int_rate IS NOT NULL) AS rt,
           max(event_ts) AS last_event_ts, count(*)::BIGINT AS applied_updates
    FROM ok GROUP BY loan_id
)
SELECT base.* REPLACE (coalesce(per.st, base.loan_status)::INTEGER AS loan_status,
                       coalesce(per.rt, base.loan_int_rate) AS loan_int_rate),
       per.last_event_ts, coalesce(per.applied_updates, 0)::BIGINT AS applied_updates
FROM base LEFT JOIN per USING (loan_id)
WHERE NOT coalesce(per.withdrawn, false)
"""

CURRENT_RISK_SUMMARY_SQL = _gold_over(
    f"SELECT * EXCLUDE (last_event_ts, applied_updates) FROM ({CURRENT_LOANS_SQL})"
)

ROLLING_90D_DEFAULT_RATE_SQL = f"""{_SILVER_CTE}, daily AS (
    SELECT loan_grade, (application_ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS day_loans,
           count(loan_status)::BIGINT AS n, sum(loan_status)::BIGINT AS s
    FROM silver GROUP BY ALL
)
SELECT loan_grade, day, day_loans,
       sum(day_loans) OVER w::BIGINT AS window_loans, sum(n) OVER w::BIGINT AS window_status_count,
       coalesce(sum(s) OVER w, 0)::BIGINT AS window_defaults,
       CASE WHEN sum(n) OVER w > 0 THEN coalesce(sum(s) OVER w, 0)::DOUBLE * 100.0 / sum(n) OVER w END
           AS rolling_default_rate_pct
FROM daily
WINDOW w AS (PARTITION BY loan_grade ORDER BY day RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""

VINTAGE_DEFAULT_CURVE_SQL = f"""
WITH loans AS ({LATEST_LOANS_SQL}),
ev AS (
    SELECT loan_id, min(event_ts) AS default_ts FROM (SELECT DISTINCT * FROM loan_status_updates)
    WHERE upper(trim(change_type)) IN ('STATUS', 'CORRECTION') AND new_status = 1 GROUP BY loan_id
),
l AS (
    SELECT date_trunc('month', application_ts AT TIME ZONE 'UTC')::DATE AS cohort_month,
           (year(default_ts AT TIME ZONE 'UTC') * 12 + month(default_ts AT TIME ZONE 'UTC'))
         - (year(application_ts AT TIME ZONE 'UTC') * 12 + month(application_ts AT TIME ZONE 'UTC')) AS mtd
    FROM loans LEFT JOIN ev USING (loan_id)
),
m AS (SELECT range::INTEGER AS months_on_book FROM range(0, 25))
SELECT cohort_month, months_on_book, count(*)::BIGINT AS cohort_loans,
       count(*) FILTER (WHERE mtd <= months_on_book)::BIGINT AS cumulative_defaults,
       count(*) FILTER (WHERE mtd <= months_on_book)::DOUBLE / count(*) AS cumulative_default_rate
FROM l CROSS JOIN m GROUP BY ALL
"""

RATE_OUTLIERS_WITHIN_GRADE_SQL = f"""{_SILVER_CTE}, st AS (
    SELECT loan_grade, avg(loan_int_rate) AS grade_mean, stddev_pop(loan_int_rate) AS grade_std
    FROM silver WHERE loan_int_rate IS NOT NULL GROUP BY loan_grade
)
SELECT s.loan_id, s.loan_grade, s.loan_int_rate, st.grade_mean, st.grade_std,
       (s.loan_int_rate - st.grade_mean) / st.grade_std AS z
FROM silver s JOIN st ON s.loan_grade IS NOT DISTINCT FROM st.loan_grade
WHERE s.loan_int_rate IS NOT NULL AND st.grade_std > 0 AND abs(s.loan_int_rate - st.grade_mean) > 3 * st.grade_std
"""

_PROFILED = [
    ("loan_id", False, None), ("branch_id", False, None),
    ("person_age", False, "person_age < 18 OR person_age > 100"),
    ("person_income", False, "person_income < 0"),
    ("person_home_ownership", False, "person_home_ownership NOT IN ('RENT', 'MORTGAGE', 'OWN', 'OTHER')"),
    ("person_emp_length", True, "person_emp_length < 0 OR person_emp_length > 60"),
    ("loan_intent", False, "loan_intent NOT IN ('DEBTCONSOLIDATION', 'EDUCATION', 'HOMEIMPROVEMENT', "
                           "'MEDICAL', 'PERSONAL', 'VENTURE')"),
    ("loan_grade", False, "loan_grade NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')"),
    ("loan_amnt", False, "loan_amnt < 0"),
    ("loan_int_rate", True, "loan_int_rate < 0"),
    ("loan_status", False, "loan_status NOT IN (0, 1)"),
    ("loan_percent_income", True, "loan_percent_income < 0"),
    ("cb_person_default_on_file", False, "cb_person_default_on_file NOT IN ('Y', 'N')"),
    ("cb_person_cred_hist_length", False, "cb_person_cred_hist_length < 0"),
    ("application_ts", False, None), ("ingested_at", False, None), ("source_file", False, None),
    ("officer_notes", False, None),
]


def _profile_row(name: str, is_double: bool, rule: str | None) -> str:
    nan = f"count(*) FILTER (WHERE isnan({name}))" if is_double else "0"
    not_nan = f" AND NOT isnan({name})" if is_double else ""
    invalid = f"count(*) FILTER (WHERE {name} IS NOT NULL{not_nan} AND ({rule}))" if rule else "0"
    return (f"SELECT '{name}' AS column_name, count(*)::BIGINT AS total_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS null_count, ({nan})::BIGINT AS nan_count, "
            f"({invalid})::BIGINT AS invalid_count, count(DISTINCT {name})::BIGINT AS distinct_count "
            f"FROM loan_records")


RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_row(*p) for p in _PROFILED)

_COMPARED = sorted(c for c, _, _ in _PROFILED if c not in ("loan_id", "ingested_at", "source_file"))

DUPLICATE_LOAN_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loan_records),
per AS (
    SELECT loan_id, count(*)::BIGINT AS distinct_rows, count(DISTINCT source_file)::BIGINT AS files,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
           [{", ".join(
               f"CASE WHEN count(DISTINCT {c}) + (count({c}) > 0 AND count({c}) < count(*))::INTEGER > 1 "
               f"THEN '{c}' END" for c in _COMPARED)}] AS flags
    FROM d GROUP BY loan_id
),
n AS (SELECT loan_id, count(*)::BIGINT AS copies FROM loan_records GROUP BY loan_id HAVING count(*) > 1)
SELECT n.loan_id, n.copies, distinct_rows, files, first_ingested_at, last_ingested_at,
       list_filter(flags, lambda x: x IS NOT NULL) AS changed_columns
FROM n JOIN per USING (loan_id)
"""

LAYER_COUNTS_SQL = f"""{_SILVER_CTE}, gold AS ({GOLD_SQL})
SELECT * FROM (VALUES
    ('raw', (SELECT count(*) FROM loan_records)::BIGINT),
    ('cleaned', (SELECT count(*) FROM silver)::BIGINT),
    ('silver', (SELECT count(*) FROM silver)::BIGINT),
    ('gold', (SELECT count(*) FROM gold)::BIGINT),
    ('export', (SELECT count(*) FROM gold)::BIGINT)) AS t(stage, row_count)
"""

EXPORT_GOLD_CSV_SQL = f"""{_GOLD_CTE}
SELECT risk_bucket, loan_intent, total_loans, paid_loans, defaulted_loans, default_rate_pct, avg_loan_amount,
       total_loan_amount, avg_interest_rate, avg_person_income, avg_loan_percent_income, high_default_flag,
       loan_grade, position
FROM gold
"""


def _band_sql(col: str, edges: tuple) -> str:
    a, b, c = edges
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} < {a} THEN 1 WHEN {col} < {b} THEN 2 "
            f"WHEN {col} < {c} THEN 3 ELSE 4 END::INTEGER")


GOLD_REPORTING_TABLE_SQL = f"""{_GOLD_CTE}, labels AS ({REPORT_LABELS_SQL.replace(_GOLD_CTE, "")})
SELECT g.* EXCLUDE (position),
       CASE g.loan_grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
                         WHEN 'F' THEN 6 WHEN 'G' THEN 7 END::INTEGER AS grade_sort,
       CASE g.risk_bucket WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END::INTEGER AS risk_sort,
       {_band_sql("g.avg_interest_rate", (10, 15, 20))} AS rate_band,
       {_band_sql("g.total_loans", (30, 100, 500))} AS count_band,
       {_band_sql("g.avg_loan_amount", (10000, 15000, 20000))} AS amount_band,
       l.intent_label, l.risk_label, l.grade_label,
       g.default_rate_pct / 100.0 AS default_rate_share
FROM gold g JOIN labels l
  ON g.loan_grade IS NOT DISTINCT FROM l.loan_grade AND g.risk_bucket IS NOT DISTINCT FROM l.risk_bucket
 AND g.loan_intent IS NOT DISTINCT FROM l.loan_intent
"""

_IV_BINS = {
    "loan_grade": "loan_grade", "loan_intent": "loan_intent", "person_home_ownership": "person_home_ownership",
    "cb_person_default_on_file": "cb_person_default_on_file", "risk_bucket": "risk_bucket",
    "income_band": "(CASE WHEN person_income IS NULL THEN NULL WHEN person_income < 40000 THEN 1 "
                   "WHEN person_income < 60000 THEN 2 WHEN person_income < 100000 THEN 3 ELSE 4 END)::VARCHAR",
    "history_band": "(CASE WHEN cb_person_cred_hist_length IS NULL THEN NULL WHEN cb_person_cred_hist_length < 5 "
                    "THEN 1 WHEN cb_person_cred_hist_length < 10 THEN 2 ELSE 3 END)::VARCHAR",
}

INFORMATION_VALUE_BY_FEATURE_SQL = f"""{_SILVER_CTE}, rows AS (SELECT * FROM silver WHERE loan_status IN (0, 1)),
pairs AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, {b} AS bin, loan_status FROM rows" for f, b in _IV_BINS.items())}),
c AS (SELECT feature, bin, count(*) FILTER (WHERE loan_status = 0)::BIGINT AS goods,
             count(*) FILTER (WHERE loan_status = 1)::BIGINT AS bads FROM pairs GROUP BY ALL),
d AS (SELECT *, goods / sum(goods) OVER (PARTITION BY feature) AS dist_good,
                bads / sum(bads) OVER (PARTITION BY feature) AS dist_bad FROM c),
w AS (SELECT *, CASE WHEN dist_good > 0 AND dist_bad > 0 THEN ln(dist_good / dist_bad) END AS woe FROM d)
SELECT feature, bin, goods, bads, dist_good, dist_bad, woe, (dist_good - dist_bad) * woe AS iv_part,
       coalesce(sum((dist_good - dist_bad) * woe) OVER (PARTITION BY feature), 0.0) AS feature_iv
FROM w
"""

RATE_IMPUTATION_QUALITY_SQL = f"""
WITH kept AS (
    SELECT nullif(loan_grade, '') AS loan_grade,
           CASE WHEN NOT isnan(loan_int_rate) THEN loan_int_rate END AS r
    FROM loan_records
    WHERE person_age BETWEEN 18 AND 100
      AND coalesce(CASE WHEN NOT isnan(person_emp_length) THEN person_emp_length END, 0.0) <= 60
), known AS (SELECT * FROM kept WHERE r IS NOT NULL),
m AS (SELECT (sum(r::VARCHAR::DECIMAL(38,18)) / count(r))::DOUBLE AS m, avg(r) AS overall FROM known),
g AS (SELECT loan_grade, avg(r) AS gm FROM known GROUP BY loan_grade)
SELECT k.loan_grade, count(*)::BIGINT AS rows, any_value(g.gm) AS mean_rate_grade,
       avg(abs(k.r - (SELECT m FROM m))) AS mae_global, avg(abs(k.r - g.gm)) AS mae_grade
FROM known k JOIN g ON k.loan_grade IS NOT DISTINCT FROM g.loan_grade GROUP BY k.loan_grade
UNION ALL
SELECT 'ALL', count(*)::BIGINT, avg(r), avg(abs(r - (SELECT m FROM m))), avg(abs(r - (SELECT overall FROM m)))
FROM known
"""

# Streaming results stated over the whole table in arrival (ingested_at) order.
STREAM_SILVER_SQL = SILVER_SQL.replace(
    "coalesce(loan_int_rate, (SELECT m FROM fill)) AS loan_int_rate",
    "coalesce(loan_int_rate, (sum(loan_int_rate::VARCHAR::DECIMAL(38,18)) OVER arrivals"
    " / count(loan_int_rate) OVER arrivals)::DOUBLE) AS loan_int_rate",
).replace(
    "FROM kept\n",
    "FROM kept\nWINDOW arrivals AS (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)\n",
)

STREAM_RISK_SUMMARY_SQL = GOLD_SQL.replace(f"WITH silver AS ({SILVER_SQL})", f"WITH silver AS ({STREAM_SILVER_SQL})")

_WATERMARKED = """
WITH per AS (SELECT ingested_at, max(application_ts) AS m FROM loan_records GROUP BY ingested_at),
marks AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL 30 DAYS AS watermark_ts FROM per),
tagged AS (SELECT r.*, marks.watermark_ts FROM loan_records r JOIN marks USING (ingested_at))
"""

STREAM_DAILY_INTAKE_WATERMARK_SQL = _WATERMARKED + """
SELECT (application_ts AT TIME ZONE 'UTC')::DATE AS application_date, count(*)::BIGINT AS applications,
       count(*) FILTER (WHERE loan_status = 1)::BIGINT AS defaulted, sum(loan_amnt)::BIGINT AS requested,
       count(loan_status)::BIGINT AS status_count
FROM tagged WHERE watermark_ts IS NULL OR application_ts >= watermark_ts GROUP BY ALL
"""

STREAM_LATE_LOAN_QUARANTINE_SQL = _WATERMARKED + f"""
SELECT {_LOAN_COLS}, watermark_ts FROM tagged WHERE application_ts < watermark_ts
"""

STREAM_DEFAULT_ALERTS_SQL = f"""
WITH silver AS ({STREAM_SILVER_SQL}),
per AS (SELECT loan_grade, risk_bucket, loan_intent, ingested_at, count(*) AS l, sum(loan_status) AS s,
               count(loan_status) AS n FROM silver GROUP BY ALL),
cum AS (SELECT *, sum(l) OVER w AS cl, coalesce(sum(s) OVER w, 0) AS cs, sum(n) OVER w AS cn FROM per
        WINDOW w AS (PARTITION BY loan_grade, risk_bucket, loan_intent ORDER BY ingested_at
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT *, cs::DOUBLE * 100.0 / cn AS rate FROM cum WHERE cn > 0 AND cl >= 30 AND cs::DOUBLE * 100.0 / cn >= 25)
SELECT loan_grade, risk_bucket, loan_intent, arg_min(ingested_at, ingested_at) AS alert_at,
       arg_min(cl, ingested_at)::BIGINT AS loans_at_alert, arg_min(cs, ingested_at)::BIGINT AS defaults_at_alert,
       arg_min(rate, ingested_at) AS rate_at_alert
FROM q GROUP BY ALL
"""

BRANCH_MONTHLY_DEFAULT_TREND_SQL = f"""{_SILVER_CTE}
SELECT branch_id, date_trunc('month', application_ts AT TIME ZONE 'UTC')::DATE AS month,
       count(*)::BIGINT AS loans, sum(loan_status)::BIGINT AS defaulted_loans,
       100.0 * avg(loan_status) AS default_rate_pct, sum(loan_amnt)::BIGINT AS exposure
FROM silver GROUP BY ALL
"""

RATE_CHANGE_IMPACT_SQL = f"""
WITH l AS ({LATEST_VERSION_RISK_SUMMARY_SQL}), c AS ({CURRENT_RISK_SUMMARY_SQL})
SELECT coalesce(c.loan_grade, l.loan_grade) AS loan_grade, coalesce(c.risk_bucket, l.risk_bucket) AS risk_bucket,
       coalesce(c.loan_intent, l.loan_intent) AS loan_intent,
       l.total_loans AS loans_landed, c.total_loans AS loans_current,
       l.avg_interest_rate AS avg_rate_landed, c.avg_interest_rate AS avg_rate_current,
       c.avg_interest_rate - l.avg_interest_rate AS rate_delta,
       l.default_rate_pct AS default_rate_landed, c.default_rate_pct AS default_rate_current,
       c.default_rate_pct - l.default_rate_pct AS default_rate_delta
FROM l FULL OUTER JOIN c
  ON c.loan_grade IS NOT DISTINCT FROM l.loan_grade AND c.risk_bucket IS NOT DISTINCT FROM l.risk_bucket
 AND c.loan_intent IS NOT DISTINCT FROM l.loan_intent
"""

# Single gold steps: the 13 columns, each measure with the keys, and the paid and flag steps.
PROJECT_GOLD_SQL = f"{_GOLD_CTE} SELECT * EXCLUDE (position) FROM gold"

_SEGMENT_MEASURES = ["total_loans", "defaulted_loans", "default_rate_pct", "avg_loan_amount", "total_loan_amount",
                     "avg_interest_rate", "avg_person_income", "avg_loan_percent_income"]

MEASURE_SQL = {
    m: f"{_GOLD_CTE} SELECT loan_grade, risk_bucket, loan_intent, {m} FROM gold" for m in _SEGMENT_MEASURES
}

DERIVE_PAID_SQL = (f"{_GOLD_CTE} SELECT loan_grade, risk_bucket, loan_intent, {', '.join(_SEGMENT_MEASURES)}, "
                   f"paid_loans FROM gold")

FLAG_HIGH_DEFAULT_SQL = (f"{_GOLD_CTE} SELECT loan_grade, risk_bucket, loan_intent, {', '.join(_SEGMENT_MEASURES)}, "
                         f"paid_loans, high_default_flag FROM gold")

BRANCH_WATCHLIST_SQL = f"""{_SILVER_CTE}, w AS (
    SELECT * FROM (SELECT *, application_ts::DATE AS day, max(application_ts::DATE) OVER () AS as_of FROM silver)
    WHERE day BETWEEN as_of - 89 AND as_of
), p AS (SELECT 100.0::DOUBLE * sum(loan_status) / count(loan_status) AS portfolio_rate_pct FROM w),
b AS (
    SELECT branch_id, any_value(as_of) AS as_of, count(*)::BIGINT AS window_loans, sum(loan_status)::BIGINT AS window_defaults,
           100.0::DOUBLE * sum(loan_status) / nullif(count(loan_status), 0) AS branch_rate_pct
    FROM w WHERE branch_id IS NOT NULL GROUP BY branch_id
), names AS (SELECT branch_id, any_value(branch_name) AS branch_name, any_value(region) AS region, any_value(channel) AS channel
             FROM branches GROUP BY branch_id)
SELECT b.branch_id, branch_name, region, channel, as_of, window_loans, window_defaults, branch_rate_pct, portfolio_rate_pct,
       branch_rate_pct - portfolio_rate_pct AS excess_pct,
       row_number() OVER (ORDER BY branch_rate_pct DESC, b.branch_id)::INTEGER AS watch_rank
FROM b CROSS JOIN p LEFT JOIN names ON names.branch_id = b.branch_id
WHERE window_loans >= 30 AND branch_rate_pct - portfolio_rate_pct > 1
"""

STATUS_TRANSITION_MATRIX_SQL = f"""
WITH loans AS ({LATEST_LOANS_SQL}), changes AS (
    SELECT update_id, any_value(loan_id) AS loan_id, any_value(event_ts) AS event_ts,
           any_value(upper(trim(change_type, E' \\t\\r\\n'))) AS kind, any_value(new_status) AS new_status
    FROM loan_status_updates GROUP BY update_id
), steps AS (
    SELECT c.loan_id, l.loan_grade, c.new_status AS to_status,
           coalesce(lag(c.new_status) OVER (PARTITION BY c.loan_id ORDER BY c.event_ts, c.update_id), l.loan_status) AS from_status
    FROM changes c JOIN loans l ON l.loan_id = c.loan_id
    WHERE c.kind IN ('STATUS', 'CORRECTION') AND c.new_status IS NOT NULL
), m AS (
    SELECT loan_grade, from_status, to_status, count(*)::BIGINT AS moves, count(DISTINCT loan_id)::BIGINT AS loans
    FROM steps WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
)
SELECT *, moves::DOUBLE / sum(moves) OVER (PARTITION BY to_status) AS share_of_inflow FROM m
"""
