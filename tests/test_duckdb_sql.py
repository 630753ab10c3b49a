"""Jobs compared with the DuckDB statements of their results over the same tables."""

from __future__ import annotations

import pytest

from riskgrain.plans import curation, reports
from riskgrain.plans import duckdb_sql as R
from tests.conftest import duck, normalized


def test_dates_are_utc_whatever_the_session_zone(spark, sf01):
    con = duck(sf01)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job, sql in [(reports.monthly_segment_trend, R.MONTHLY_SEGMENT_TREND_SQL),
                         (curation.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
                         (reports.vintage_default_curve, R.VINTAGE_DEFAULT_CURVE_SQL)]:
            assert normalized(job(spark, sf01).collect()) == normalized(con.execute(sql).fetchall())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
