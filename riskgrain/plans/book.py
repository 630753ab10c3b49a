"""Jobs that follow the loan book through time: state history, default context, lifetime defaults, run-off, drift and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrain.functions.values import utc_timestamp
from riskgrain.operators import cleaning, drift, forecast, history, sketches, terms
from riskgrain.operators.scoring import TRAIN_CUTOFF
from riskgrain.plans.curation import current_loans, latest_loans
from riskgrain.schema import LOAN_COLUMNS
from riskgrain.sources import tables
from riskgrain.sources.lake import new_lake, write_layer


def _stored_history(spark: SparkSession, name: str, loans: DataFrame, updates: DataFrame) -> DataFrame:
    """The state history, written with the steps before it to a new lake and read back."""
    lake = new_lake(spark, name)

    def stored(df: DataFrame, step: str) -> DataFrame:
        write_layer(df, lake.path(step), by=None)
        return spark.read.schema(df.schema).parquet(lake.path(step))

    return stored(history.state_history(loans, updates, stored), "loan_history")


def loan_state_history(spark: SparkSession, base: str) -> DataFrame:
    """Every loan's status and rate with the period in which they held, stored as a table."""
    return _stored_history(spark, "loan_state_history", latest_loans(spark, base), tables.status_updates(spark, base))


def default_event_context(spark: SparkSession, base: str) -> DataFrame:
    """Each default with the status and rate in force just before it."""
    return history.default_context(latest_loans(spark, base), tables.status_updates(spark, base))


def lifetime_default_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans defaulted by month on book over the full contract term, per grade and term."""
    return terms.lifetime_curve(latest_loans(spark, base), tables.status_updates(spark, base), tables.loan_terms(spark, base))


def exposure_runoff(spark: SparkSession, base: str) -> DataFrame:
    """Principal still outstanding per grade at each month end until the last loan is due."""
    silver = cleaning.clean_loans(current_loans(spark, base).select(*LOAN_COLUMNS))
    return terms.runoff(silver, tables.loan_terms(spark, base))


def model_input_drift(spark: SparkSession, base: str) -> DataFrame:
    """Population stability of the default model's inputs, month by month since its training data ended."""
    return drift.input_drift(cleaning.clean_loans(latest_loans(spark, base)), utc_timestamp(TRAIN_CUTOFF))


def status_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each grade's mix of loan statuses now and at the next 12 month ends."""
    loans, updates = latest_loans(spark, base), tables.status_updates(spark, base)
    return forecast.status_forecast(loans, _stored_history(spark, "status_forecast", loans, updates), forecast.last_month(updates))


def distinct_loans_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of different loans that landed in each range of months, from stored daily summaries."""
    path = new_lake(spark, "distinct_loans_any_period").path("daily_sketches")
    write_layer(sketches.daily_sketches(tables.loan_records(spark, base), "ingested_at", "loan_id"), path, by=None)
    ranges = sketches.distinct_by_months(spark.read.parquet(path))
    return ranges.select("from_month", "to_month", F.col("est_distinct").alias("est_distinct_loans"))
