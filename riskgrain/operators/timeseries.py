"""Time series over silver and the servicing feed: monthly trends, rolling rates, vintages.

Rows are first reduced to one per (group, day) or (group, month), so the
windows run over calendar-sized series (a few hundred days per grade), never
over loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.measures import exact_mean
from riskgrain.functions.values import month_start, months_between_utc, utc_date
from riskgrain.operators.portfolio import default_rate_pct, defaulted, exposure, loans
from riskgrain.operators.updates import typed_changes


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Originations, defaults, exposure and mean rate per application month and grade."""
    return silver.groupBy(month_start("application_ts").alias("month"), "loan_grade").agg(
        loans().alias("loans"),
        defaulted().alias("defaulted_loans"),
        default_rate_pct().alias("default_rate_pct"),
        exposure().alias("exposure"),
        exact_mean("loan_int_rate").alias("avg_rate"),
    )


def branch_monthly_trend(silver: DataFrame) -> DataFrame:
    """Originations, defaults and exposure per originating branch and application month."""
    return silver.groupBy("branch_id", month_start("application_ts").alias("month")).agg(
        loans().alias("loans"),
        defaulted().alias("defaulted_loans"),
        default_rate_pct().alias("default_rate_pct"),
        exposure().alias("exposure"),
    )


def rolling_default_rate(silver: DataFrame, days: int = 90, key: str = "loan_grade") -> DataFrame:
    """Per group and application day: loans that day and the trailing ``days``-day default rate."""
    daily = silver.groupBy(key, utc_date("application_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("day_loans"),
        F.count("loan_status").alias("_status_n"),
        F.sum(F.col("loan_status").cast(T.LongType())).alias("_defaults"),
    )
    w = Window.partitionBy(key).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    out = (
        daily.withColumn("window_loans", F.sum("day_loans").over(w))
        .withColumn("window_status_count", F.sum("_status_n").over(w))
        .withColumn("window_defaults", F.coalesce(F.sum("_defaults").over(w), F.lit(0)).cast(T.LongType()))
    )
    rate = F.when(
        F.col("window_status_count") > 0,
        F.col("window_defaults").cast(T.DoubleType()) * 100.0 / F.col("window_status_count"),
    )
    return out.select(key, "day", "day_loans", "window_loans", "window_status_count", "window_defaults",
                      rate.alias("rolling_default_rate_pct"))


def first_default_events(updates: DataFrame) -> DataFrame:
    """Per loan, the earliest change that sets status 1 (STATUS or CORRECTION)."""
    events = typed_changes(updates).where(
        F.col("kind").isin("STATUS", "CORRECTION") & (F.col("new_status") == 1)
    )
    return events.groupBy("loan_id").agg(F.min("event_ts").alias("default_ts"))


def vintage_curve(loans_latest: DataFrame, updates: DataFrame, horizon: int = 24) -> DataFrame:
    """Cumulative default rate per origination-month cohort by months on book 0..horizon.

    Each cohort's curve is one aggregation of ``horizon + 1`` conditional counts;
    the join of loans to their first default is on loan_id, unique on both sides.
    """
    joined = loans_latest.select("loan_id", "application_ts").join(
        first_default_events(updates), "loan_id", "left"
    )
    mtd = months_between_utc("default_ts", "application_ts")
    curve = joined.select(month_start("application_ts").alias("cohort_month"), mtd.alias("_mtd")).groupBy(
        "cohort_month"
    ).agg(
        F.count(F.lit(1)).alias("cohort_loans"),
        F.array(*[F.count(F.when(F.col("_mtd") <= m, 1)) for m in range(horizon + 1)]).alias("_cum"),
    )
    return curve.select(
        "cohort_month", "cohort_loans", F.posexplode("_cum").alias("months_on_book", "cumulative_defaults")
    ).select(
        "cohort_month",
        F.col("months_on_book").cast(T.IntegerType()),
        "cohort_loans",
        "cumulative_defaults",
        (F.col("cumulative_defaults") / F.col("cohort_loans")).alias("cumulative_default_rate"),
    )
