"""Cleaning and gold on hand-built loans, including the odd cases the rules single out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskgrain.operators.cleaning import clean_loans, rejected_loans
from riskgrain.operators.summary import ranked_gold
from riskgrain.schema import LOAN_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def loan(loan_id, age, emp, rate, status, pct, grade, intent, amount, income=10000):
    # Made-up loan rows for the tests.
    return (loan_id, 1001, age, income, "RENT", emp, intent, grade, amount, rate, status, pct, "N", 3,
            T0, T0, "landing/test.csv", None)


EDGE_ROWS = [
    loan(1, 18, 0.0, 10.0, 0, 0.19, "A", "EDUCATION", 1900),
    loan(2, 100, 60.0, 14.0, 1, 0.2, "A", "EDUCATION", 2000),
    loan(3, 17, 1.0, 99.0, 0, 0.1, "A", "EDUCATION", 1000),
    loan(4, 101, 1.0, 99.0, 0, 0.1, "A", "EDUCATION", 1000),
    loan(5, None, 1.0, 99.0, 0, 0.1, "A", "EDUCATION", 1000),
    loan(6, 30, 61.0, 99.0, 0, 0.1, "A", "EDUCATION", 1000),
    loan(7, 30, None, None, 0, 0.39, "A", "EDUCATION", 3900),
    loan(8, 30, -1.0, 12.0, None, 0.4, "B", "MEDICAL", 4000),
    loan(9, 30, 5.0, 12.0, 1, None, "B", "MEDICAL", 5000),
    loan(10, 30, 5.0, 12.0, None, 0.1, "C", "VENTURE", 1000),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, LOAN_SCHEMA)


def test_cleaning_rules(edge):
    rows = {r.loan_id: r for r in clean_loans(edge).collect()}
    assert sorted(rows) == [1, 2, 7, 8, 9, 10]
    assert (rows[1].loan_status_label, rows[1].risk_bucket) == ("paid", "low")
    assert (rows[2].loan_status_label, rows[2].risk_bucket) == ("default", "medium")
    assert rows[7].person_emp_length == 0.0 and rows[7].loan_int_rate == 12.0
    assert (rows[7].loan_status_label, rows[7].risk_bucket) == ("paid", "medium")
    assert (rows[8].loan_status_label, rows[8].risk_bucket) == ("paid", "high")
    assert (rows[9].loan_status_label, rows[9].risk_bucket) == ("default", "high")
    assert rows[8].person_emp_length == -1.0


def test_rejections_account_for_every_row(edge):
    kept = clean_loans(edge).count()
    reasons = {r.loan_id: r.reason for r in rejected_loans(edge).collect()}
    assert reasons == {3: "age_out_of_range", 4: "age_out_of_range", 5: "age_missing", 6: "emp_length_over_60"}
    assert kept + len(reasons) == edge.count()


def test_gold_on_edge_rows(edge):
    gold = [r.asDict() for r in ranked_gold(clean_loans(edge)).orderBy("position").collect()]
    keys = [(g["loan_grade"], g["risk_bucket"], g["loan_intent"]) for g in gold]
    assert keys == [("B", "high", "MEDICAL"), ("A", "medium", "EDUCATION"), ("A", "low", "EDUCATION"),
                    ("C", "low", "VENTURE")]
    b, a_med, a_low, c = gold
    assert (b["total_loans"], b["paid_loans"], b["defaulted_loans"], b["default_rate_pct"]) == (2, 1, 1, 100.0)
    assert (b["avg_loan_amount"], b["total_loan_amount"], b["avg_loan_percent_income"]) == (4500.0, 9000, 0.4)
    assert b["high_default_flag"] is True
    assert (a_med["default_rate_pct"], a_med["avg_interest_rate"], a_med["avg_loan_percent_income"]) == (50.0, 13.0, 0.295)
    assert (a_low["default_rate_pct"], a_low["high_default_flag"]) == (0.0, False)
    assert (c["paid_loans"], c["defaulted_loans"], c["default_rate_pct"], c["high_default_flag"]) == (None, None, None, False)


def segment(spark, statuses, amounts=None):
    amounts = amounts or [1000] * len(statuses)
    rows = [loan(i, 30, 1.0, 10.0, s, 0.1, "A", "PERSONAL", a) for i, (s, a) in enumerate(zip(statuses, amounts))]
    return ranked_gold(clean_loans(spark.createDataFrame(rows, LOAN_SCHEMA))).first()


@pytest.mark.parametrize(
    "defaults,loans,rate,flag",
    [(1, 4, 25.0, True), (1250, 5001, 25.0, True), (162, 644, 25.16, True), (164, 669, 24.51, False)],
)
def test_rounded_rate_and_flag(spark, defaults, loans, rate, flag):
    g = segment(spark, [1] * defaults + [0] * (loans - defaults))
    assert (g.default_rate_pct, g.high_default_flag) == (rate, flag)


def test_mean_rounds_half_away_from_zero(spark):
    # 16 loans totalling 314,850: the exact mean 19678.125 rounds up.
    amounts = [19678] * 15 + [314850 - 19678 * 15]
    g = segment(spark, [0] * 16, amounts)
    assert g.avg_loan_amount == 19678.13


def test_all_rates_missing_stay_missing(spark):
    rows = [loan(i, 30, 1.0, None, 0, 0.1, "A", "PERSONAL", 1000) for i in range(3)]
    cleaned = clean_loans(spark.createDataFrame(rows, LOAN_SCHEMA))
    assert [r.loan_int_rate for r in cleaned.collect()] == [None, None, None]


def test_nan_counts_as_missing(spark):
    rows = [loan(1, 30, float("nan"), float("nan"), 0, float("nan"), "A", "PERSONAL", 1000),
            loan(2, 30, 1.0, 8.0, 0, 0.1, "", "PERSONAL", 1000)]
    out = {r.loan_id: r for r in clean_loans(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()}
    assert out[1].person_emp_length == 0.0 and out[1].loan_int_rate == 8.0 and out[1].risk_bucket == "high"
    assert out[1].loan_percent_income is None
    assert out[2].loan_grade is None


def test_cleaning_is_partition_independent(spark, sf001):
    from riskgrain.sources.tables import loan_records

    loans = loan_records(spark, sf001)
    one = ranked_gold(clean_loans(loans.coalesce(1))).collect()
    many = ranked_gold(clean_loans(loans.repartition(7, F.rand(3)))).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))
