"""Loan history, default context, lifetime defaults, run-off and drift: against SQL and on small rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskgrain.operators import forecast, history, sketches, terms
from riskgrain.plans import book, curation
from riskgrain.plans import book_sql as Q
from tests.conftest import duck, normalized

CASES = [
    (book.loan_state_history, Q.LOAN_STATE_HISTORY_SQL),
    (book.default_event_context, Q.DEFAULT_EVENT_CONTEXT_SQL),
    (book.lifetime_default_curve, Q.LIFETIME_DEFAULT_CURVE_SQL),
    (book.exposure_runoff, Q.EXPOSURE_RUNOFF_SQL),
    (book.model_input_drift, Q.MODEL_INPUT_DRIFT_SQL),
    (book.status_forecast, Q.STATUS_FORECAST_SQL),
]


def rounded(rows) -> list:
    """Balances are sums of doubles in any order: compare them to nine digits."""
    return [tuple(float(f"{v:.9g}") if isinstance(v, float) and abs(v) > 1e3 else round(v, 8) if isinstance(v, float) else v for v in r) for r in normalized(rows)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, scale, job, sql):
    base = str(data_root / scale)
    got, con = job(spark, base), duck(base)
    want = con.execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert sorted(rounded(got.collect()), key=repr) == sorted(rounded(want.fetchall()), key=repr)


def test_open_periods_are_the_current_loans(spark, sf001):
    periods = book.loan_state_history(spark, sf001)
    current = curation.current_loans(spark, sf001).select("loan_id", "loan_status", "loan_int_rate")
    assert normalized(periods.where("valid_to is null").select(*current.columns).collect()) == normalized(current.collect())


def day(n: int) -> datetime:
    return datetime(2024, 1, n, tzinfo=timezone.utc)


LOANS = "loan_id long, loan_grade string, application_ts timestamp, loan_status int, loan_int_rate double"
CHANGES = "update_id long, loan_id long, event_ts timestamp, change_type string, new_status int, new_int_rate double"


def test_history_of_small_loans(spark):
    nan = float("nan")
    loans = spark.createDataFrame([(1, "A", day(5), None, nan), (2, "A", day(5), 0, 1.0), (3, "B", day(5), 0, None), (4, "B", day(5), 0, 2.0)], LOANS)
    changes = [
        (1, 1, day(1), "RATE", None, nan), (2, 1, day(7), " status", 1, None), (3, 1, day(7), "STATUS", 0, None), (4, 1, day(9), "STATUS", 0, None),
        (5, 2, day(5), "WITHDRAW", None, None), (6, 3, day(6), "CORRECTION", None, 3.0), (7, 3, day(8), "WITHDRAW", None, None),
        (8, 3, day(9), "STATUS", 1, None), (9, 99, day(6), "STATUS", 1, None), (10, 4, day(6), "RATE", 1, None), (6, 3, day(6), "CORRECTION", None, 3.0),
    ]
    periods = history.state_history(loans, spark.createDataFrame(changes, CHANGES))
    to_day = [F.dayofmonth(c).alias(c) for c in ("valid_from", "valid_to")]
    got = periods.select("loan_id", "period", *to_day, "loan_status", F.nullif("loan_int_rate", F.lit(nan)).alias("rate")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 5, 7, None, None), (1, 2, 7, None, 0, None), (3, 1, 5, 6, 0, None), (3, 2, 6, 8, 0, 3.0), (4, 1, 5, None, 0, 2.0)]
    book_on = {n: {r.loan_id for r in history.state_at(periods, F.lit(day(n))).collect()} for n in (4, 5, 7, 8)}
    assert book_on == {4: set(), 5: {1, 3, 4}, 7: {1, 3, 4}, 8: {1, 4}}


def test_stored_steps_of_the_history_are_not_worked_out_again(spark):
    loans = spark.createDataFrame([(1, "A", day(5), 0, 1.0), (2, "B", day(5), None, None)], LOANS)
    changes = spark.createDataFrame([(1, 1, day(7), "STATUS", 1, None), (2, 1, day(8), "RATE", None, 2.0), (3, 2, day(9), "WITHDRAW", None, None)], CHANGES)
    periods = history.state_history(loans, changes, lambda df, name: spark.createDataFrame(df.collect(), df.schema))
    assert sorted(map(str, periods.collect())) == sorted(map(str, history.state_history(loans, changes).collect()))
    plan = periods._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 2  # the last stored step, for its rows and for their days


def test_forecast_of_small_loans(spark):
    loans = [(1, "A"), (2, "A"), (3, None), (4, "A")]
    month = [datetime(2024, m, 10, tzinfo=timezone.utc) for m in range(1, 7)]
    # Loan 1 defaults in month 3, loan 2 is withdrawn in month 2, loan 3 has no status, loan 4 starts after the last month.
    periods = [(1, 1, month[0], month[2], 0), (1, 2, month[2], None, 1), (2, 1, month[0], month[1], 0), (3, 1, month[3], None, None), (4, 1, month[5], None, 0)]
    book_ = spark.createDataFrame(periods, "loan_id long, period int, valid_from timestamp, valid_to timestamp, loan_status int")
    got = forecast.status_forecast(spark.createDataFrame(loans, "loan_id long, loan_grade string"), book_, F.lit(2024 * 12 + 4), months=1).collect()
    assert {tuple(r) for r in got} == {
        ("A", 0, "1", 0.5, 1.0), ("A", 0, "withdrawn", 0.5, 1.0), ("A", 1, "1", 0.5, 1.0), ("A", 1, "withdrawn", 0.5, 1.0), (None, 0, None, 1.0, 1.0), (None, 1, None, 1.0, 1.0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_loans_of_any_period(spark, data_root, scale):
    exact = """
        WITH m AS (SELECT DISTINCT loan_id, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month FROM loan_records)
        SELECT a.month, b.month, (SELECT count(DISTINCT loan_id) FROM m WHERE month BETWEEN a.month AND b.month)
        FROM (SELECT DISTINCT month FROM m) a JOIN (SELECT DISTINCT month FROM m) b ON a.month <= b.month"""
    want = {(a, b): n for a, b, n in duck(str(data_root / scale)).execute(exact).fetchall()}
    got = {(r[0], r[1]): r[2] for r in book.distinct_loans_any_period(spark, str(data_root / scale)).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_distinct_loans_between_two_days(spark):
    rows = spark.createDataFrame([(1, day(1)), (1, day(2)), (2, day(2)), (3, day(4)), (None, day(4))], "loan_id long, ingested_at timestamp")
    days = sketches.daily_sketches(rows, "ingested_at", "loan_id")
    between = [sketches.distinct_between(days, *(F.lit(date(2024, 1, n)) for n in span)).first()[0] for span in ((1, 2), (2, 4), (3, 3))]
    assert between == [2.0, 3.0, 0.0]


def test_runoff_of_small_loans(spark):
    rows = [(1, "A", 1200, 0.0, 1), (2, "A", 1000, 12.0, 0), (3, None, 500, 101.0, 0), (4, "A", 0, 5.0, 0)]
    silver = spark.createDataFrame(rows, "loan_id long, loan_grade string, loan_amnt int, loan_int_rate double, loan_status int")
    signed = [(i, date(2024, 1, 1), 12, date(2024, 3, 31)) for i in (1, 2, 3, 4)] + [(2, date(2024, 2, 1), 2, date(2024, 3, 31)), (2, date(2024, 5, 1), 3, None)]
    contracts = spark.createDataFrame(signed, "loan_id long, signed_on date, term_months int, first_due_on date")
    got = {r.month_end: (r.loans, round(r.balance, 6), r.defaulted_balance) for r in terms.runoff(silver, contracts).collect()}
    owed = 1000.0
    instalment = owed * 0.01 / (1 - 1.01**-2)
    assert got[date(2024, 2, 29)] == (2, 2200.0, 1200.0)
    assert got[date(2024, 3, 31)] == (2, round(1100 + owed * 1.01 - instalment, 6), 1100.0)
    assert got[date(2024, 4, 30)] == (1, 1000.0, 1000.0) and max(got) == date(2025, 1, 31)


def test_no_rows(spark, sf001):
    loans, updates = curation.latest_loans(spark, sf001), spark.read.parquet(f"{sf001}/loan_status_updates.parquet")
    contracts = spark.read.parquet(f"{sf001}/loan_terms.parquet")
    assert history.state_history(loans.limit(0), updates).count() == history.default_context(loans, updates.limit(0)).count() == 0
    assert terms.lifetime_curve(loans, updates.limit(0), contracts).count() == terms.lifetime_curve(loans, updates, contracts.limit(0)).count() == 0
