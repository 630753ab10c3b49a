"""What the jobs in ``plans.book`` return, stated as DuckDB SQL over the input tables."""

from __future__ import annotations

from riskgrain.plans.duckdb_sql import CURRENT_LOANS_SQL, LATEST_LOANS_SQL, SILVER_SQL

_CHANGES = f"""loans AS ({LATEST_LOANS_SQL}), changes AS (
    SELECT DISTINCT update_id, loan_id, event_ts, new_status, new_int_rate,
           upper(trim(change_type, ' ' || chr(9) || chr(10) || chr(13))) AS kind
    FROM loan_status_updates
)"""


def _cleaned(loans: str) -> str:
    return SILVER_SQL.replace("FROM loan_records", f"FROM ({loans})")


LOAN_STATE_HISTORY_SQL = f"""
WITH {_CHANGES}, ends AS (SELECT loan_id, min(event_ts) AS ended FROM changes WHERE kind = 'WITHDRAW' GROUP BY loan_id),
base AS (SELECT * FROM loans LEFT JOIN ends USING (loan_id) WHERE ended IS NULL OR ended > application_ts),
sets AS (
    SELECT loan_id, application_ts AS moment, ended, NULL::TIMESTAMPTZ AS event_ts, NULL::BIGINT AS update_id,
           {{'v': loan_status}} AS st, {{'v': loan_int_rate}} AS rt FROM base
    UNION ALL
    SELECT loan_id, greatest(c.event_ts, application_ts), ended, c.event_ts, c.update_id,
           CASE WHEN kind IN ('STATUS', 'CORRECTION') AND new_status IS NOT NULL THEN {{'v': new_status}} END,
           CASE WHEN kind IN ('RATE', 'CORRECTION') AND new_int_rate IS NOT NULL THEN {{'v': new_int_rate}} END
    FROM changes c JOIN base USING (loan_id)
), filled AS (
    SELECT *, last_value(st IGNORE NULLS) OVER w AS s, last_value(rt IGNORE NULLS) OVER w AS r,
           row_number() OVER (PARTITION BY loan_id, moment ORDER BY event_ts DESC NULLS LAST, update_id DESC NULLS LAST) AS back
    FROM sets WHERE ended IS NULL OR moment < ended
    WINDOW w AS (PARTITION BY loan_id ORDER BY moment, event_ts NULLS FIRST, update_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
), outcome AS (
    SELECT *, lag(s) OVER w AS old_s, lag(r) OVER w AS old_r FROM filled WHERE back = 1 WINDOW w AS (PARTITION BY loan_id ORDER BY moment)
), periods AS (SELECT * FROM outcome WHERE old_s IS NULL OR s.v IS DISTINCT FROM old_s.v OR r.v IS DISTINCT FROM old_r.v)
SELECT loan_id, row_number() OVER w::INTEGER AS period, moment AS valid_from, coalesce(lead(moment) OVER w, ended) AS valid_to,
       s.v::INTEGER AS loan_status, r.v AS loan_int_rate
FROM periods WINDOW w AS (PARTITION BY loan_id ORDER BY moment)
"""

DEFAULT_EVENT_CONTEXT_SQL = f"""
WITH {_CHANGES}, seen AS (
    SELECT c.*, loan_status, loan_int_rate, kind IN ('STATUS', 'CORRECTION') AND new_status IS NOT NULL AS sets,
           last_value(CASE WHEN kind IN ('STATUS', 'CORRECTION') THEN new_status END IGNORE NULLS) OVER w AS st,
           last_value(CASE WHEN kind IN ('RATE', 'CORRECTION') AND new_int_rate IS NOT NULL
                      THEN {{'v': new_int_rate, 'at': event_ts}} END IGNORE NULLS) OVER w AS rt
    FROM changes c JOIN loans USING (loan_id)
    WINDOW w AS (PARTITION BY loan_id ORDER BY event_ts, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT update_id, loan_id, event_ts, coalesce(st, loan_status)::INTEGER AS status_before,
       coalesce(rt.v, loan_int_rate) AS rate_before, rt.at AS rate_set_at
FROM seen WHERE sets AND new_status = 1 AND coalesce(st, loan_status) IS DISTINCT FROM 1
"""

_MONTH = "(year({0} AT TIME ZONE 'UTC') * 12 + month({0} AT TIME ZONE 'UTC'))"

LIFETIME_DEFAULT_CURVE_SQL = f"""
WITH {_CHANGES}, contract AS (
    SELECT loan_id, arg_max(term_months, signed_on) AS term_months FROM loan_terms WHERE term_months BETWEEN 1 AND 600 GROUP BY loan_id
), ev AS (
    SELECT loan_id, min(event_ts) FILTER (WHERE kind IN ('STATUS', 'CORRECTION') AND new_status = 1) AS d,
           min(event_ts) FILTER (WHERE kind = 'WITHDRAW') AS x
    FROM changes GROUP BY loan_id
), l AS (
    SELECT loan_grade, term_months, greatest({_MONTH.format('d')} - {_MONTH.format('application_ts')}, CASE WHEN d IS NOT NULL THEN 0 END) AS d,
           greatest({_MONTH.format('x')} - {_MONTH.format('application_ts')}, CASE WHEN x IS NOT NULL THEN 0 END) AS x,
           (SELECT {_MONTH.format('max(event_ts)')} FROM loan_status_updates) - {_MONTH.format('application_ts')} AS seen
    FROM loans JOIN contract USING (loan_id) LEFT JOIN ev USING (loan_id)
), m AS (
    SELECT loan_grade, term_months, range::INTEGER AS month_on_book, count(*)::BIGINT AS at_risk, count(*) FILTER (WHERE d = range)::BIGINT AS defaults
    FROM l JOIN range(0, 601) ON range <= term_months AND range <= seen AND (d IS NULL OR d >= range) AND (x IS NULL OR x >= range)
    GROUP BY ALL
)
SELECT *, defaults / at_risk AS default_rate,
       1 - product(1 - defaults / at_risk) OVER (PARTITION BY loan_grade, term_months ORDER BY month_on_book) AS cumulative_default_rate
FROM m
"""

EXPOSURE_RUNOFF_SQL = f"""
WITH silver AS ({_cleaned(CURRENT_LOANS_SQL)}), contract AS (
    SELECT loan_id, arg_max({{'n': term_months, 'first': first_due_on}}, signed_on) AS c FROM loan_terms
    WHERE term_months BETWEEN 1 AND 600 AND first_due_on IS NOT NULL GROUP BY loan_id
), owed AS (
    SELECT last_day(date_trunc('month', c.first)::DATE + to_months(k::INTEGER - 1)) AS month_end, loan_grade, loan_status,
           CASE WHEN loan_int_rate = 0 THEN loan_amnt * (1 - k / c.n)
                ELSE loan_amnt * (pow(1 + loan_int_rate / 1200, c.n) - pow(1 + loan_int_rate / 1200, k)) / (pow(1 + loan_int_rate / 1200, c.n) - 1) END AS owes
    FROM silver JOIN contract USING (loan_id) JOIN range(0, 600) t(k) ON k < c.n
    WHERE loan_amnt > 0 AND loan_int_rate BETWEEN 0 AND 100
)
SELECT month_end, loan_grade, count(*)::BIGINT AS loans, sum(owes) AS balance, coalesce(sum(owes) FILTER (WHERE loan_status = 1), 0) AS defaulted_balance
FROM owed GROUP BY ALL
"""


def _banded(column: str, edges: tuple[int, ...]) -> str:
    steps = " ".join(f"WHEN {column} < {edge} THEN '{i + 1}'" for i, edge in enumerate(edges))
    return f"CASE WHEN {column} IS NULL THEN NULL {steps} ELSE '{len(edges) + 1}' END"


_BINS = {c: c for c in ("loan_grade", "loan_intent", "person_home_ownership", "cb_person_default_on_file", "risk_bucket")} | {
    "income_band": _banded("person_income", (40000, 60000, 100000)),
    "history_band": _banded("cb_person_cred_hist_length", (5, 10)),
    "rate_band": _banded("loan_int_rate", (10, 15, 20)),
    "amount_band": _banded("loan_amnt", (10000, 15000, 20000)),
}

MODEL_INPUT_DRIFT_SQL = f"""
WITH silver AS ({_cleaned(LATEST_LOANS_SQL)}), binned AS (
    {" UNION ALL ".join(f"SELECT '{f}' AS feature, {b} AS bin, application_ts AT TIME ZONE 'UTC' AS t FROM silver" for f, b in _BINS.items())}
), old AS (SELECT feature, bin, count(*) AS n FROM binned WHERE t < '2024-07-01' GROUP BY ALL),
new AS (SELECT feature, date_trunc('month', t)::DATE AS month, bin, count(*) AS n FROM binned WHERE t >= '2024-07-01' GROUP BY ALL),
months AS (SELECT feature, month, sum(n)::BIGINT AS loans FROM new GROUP BY ALL),
grid AS (
    SELECT feature, month, loans, bin FROM months JOIN (SELECT feature, bin FROM old UNION SELECT feature, bin FROM new) USING (feature)
), shares AS (
    SELECT g.feature, g.month, loans, greatest(coalesce(new.n, 0) / loans, 0.0001) AS a,
           greatest(coalesce(old.n, 0) / (SELECT sum(n) FROM old o WHERE o.feature = g.feature), 0.0001) AS e,
           (SELECT sum(n) FROM old o WHERE o.feature = g.feature) AS base
    FROM grid g LEFT JOIN new ON new.feature = g.feature AND new.month = g.month AND new.bin IS NOT DISTINCT FROM g.bin
    LEFT JOIN old ON old.feature = g.feature AND old.bin IS NOT DISTINCT FROM g.bin
)
SELECT feature, month, loans, CASE WHEN any_value(base) IS NOT NULL THEN sum((a - e) * ln(a / e)) END AS psi FROM shares GROUP BY ALL
"""

STATUS_FORECAST_SQL = f"""
WITH RECURSIVE history AS ({LOAN_STATE_HISTORY_SQL}), loans AS ({LATEST_LOANS_SQL}),
ends AS (
    SELECT row_number() OVER (ORDER BY s) AS m, (s + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' - INTERVAL 1 MICROSECOND AS moment
    FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(application_ts) AT TIME ZONE 'UTC') FROM loans),
                                        (SELECT date_trunc('month', max(event_ts) AT TIME ZONE 'UTC') FROM loan_status_updates), INTERVAL 1 MONTH)) AS s)
), starts AS (SELECT loan_id, loan_grade, min(valid_from) AS start FROM history JOIN loans USING (loan_id) GROUP BY ALL),
states AS (
    SELECT loan_id, loan_grade, m, coalesce(h.loan_status::VARCHAR, '') AS state
    FROM (SELECT * FROM starts JOIN ends ON start <= moment) JOIN history h USING (loan_id)
    WHERE h.valid_from <= moment AND (h.valid_to IS NULL OR h.valid_to > moment)
    UNION ALL
    SELECT loan_id, loan_grade, m, 'withdrawn' FROM (SELECT * FROM starts JOIN ends ON start <= moment)
    WHERE loan_id IN (SELECT loan_id FROM history GROUP BY 1 HAVING count(valid_to) = count(*) AND max(valid_to) <= moment)
), steps AS (
    SELECT a.loan_grade, a.state AS old, b.state AS new, count(*) AS n
    FROM states a JOIN states b ON a.loan_id = b.loan_id AND b.m = a.m + 1 GROUP BY ALL
), chances AS (
    SELECT loan_grade, old, new, n / sum(n) OVER (PARTITION BY loan_grade, old) AS p FROM steps
), mix AS (
    SELECT loan_grade, 0 AS months_ahead, state, count(*)::DOUBLE AS n FROM states WHERE m = (SELECT max(m) FROM ends) GROUP BY ALL
    UNION ALL
    SELECT DISTINCT loan_grade, months_ahead + 1, coalesce(new, state), sum(n * coalesce(p, 1)) OVER (PARTITION BY loan_grade, coalesce(new, state))
    FROM mix LEFT JOIN (SELECT loan_grade AS grade, old, new, p FROM chances) ON state = old AND loan_grade IS NOT DISTINCT FROM grade WHERE months_ahead < 12
)
SELECT loan_grade, months_ahead, nullif(state, '') AS state, n / sum(n) OVER (PARTITION BY loan_grade, months_ahead) AS share, n AS expected_loans FROM mix
"""
