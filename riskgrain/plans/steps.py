"""Each step of the refresh on its own, over loan_records, for inspection and checks.

A cleaning step returns the rows as they are after that step (the steps before
it applied in their fixed order); a measure returns the segment keys and that
measure; the layer steps write and read back a fresh lake.  Every function
takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrain.operators import cleaning, summary
from riskgrain.plans import layers
from riskgrain.plans.jobs import refresh_layers
from riskgrain.schema import MAX_AGE, MAX_EMP_LENGTH, MIN_AGE, SEGMENT_KEYS
from riskgrain.sources import feed, lake, tables


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.treat_nan_as_null(tables.loan_records(spark, base))


def filter_age(spark: SparkSession, base: str) -> DataFrame:
    """Rows with an age from 18 to 100 (a missing age is dropped)."""
    return cleaning.keep_range(_raw(spark, base), "person_age", MIN_AGE, MAX_AGE)


def fill_emp_length(spark: SparkSession, base: str) -> DataFrame:
    """After the age filter: a missing employment length becomes 0.0."""
    return cleaning.fill_constant(filter_age(spark, base), "person_emp_length", 0.0)


def filter_emp_length(spark: SparkSession, base: str) -> DataFrame:
    """After the fill: employment lengths above 60 are dropped (negatives stay)."""
    return cleaning.keep_range(fill_emp_length(spark, base), "person_emp_length", hi=MAX_EMP_LENGTH)


def impute_rate(spark: SparkSession, base: str) -> DataFrame:
    """After both filters: a missing rate becomes the mean rate of the kept rows."""
    return cleaning.fill_mean(filter_emp_length(spark, base))


def label_status(spark: SparkSession, base: str) -> DataFrame:
    """After the fill: loan_status_label is 'default' for status 1, 'paid' otherwise."""
    return cleaning.label_status(impute_rate(spark, base))


def bucket_risk(spark: SparkSession, base: str) -> DataFrame:
    """After labelling: risk_bucket from loan-to-income (the full cleaning)."""
    return cleaning.bucket_risk(label_status(spark, base))


def clean_loans(spark: SparkSession, base: str) -> DataFrame:
    """All cleaning steps: silver rows, not stored."""
    return cleaning.clean_loans(tables.loan_records(spark, base))


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_loans(tables.loan_records(spark, base))


def group_segments(spark: SparkSession, base: str) -> DataFrame:
    """Silver grouped by grade, risk bucket and intent with the eight segment measures."""
    return summary.segment(_silver(spark, base))


def _measure(name: str):
    def measure(spark: SparkSession, base: str) -> DataFrame:
        return group_segments(spark, base).select(*SEGMENT_KEYS, name)

    measure.__name__ = name
    measure.__doc__ = f"The segment keys and {name}."
    return measure


total_loans = _measure("total_loans")
defaulted_loans = _measure("defaulted_loans")
default_rate_pct = _measure("default_rate_pct")
avg_loan_amount = _measure("avg_loan_amount")
total_loan_amount = _measure("total_loan_amount")
avg_interest_rate = _measure("avg_interest_rate")
avg_person_income = _measure("avg_person_income")
avg_loan_percent_income = _measure("avg_loan_percent_income")


def derive_paid(spark: SparkSession, base: str) -> DataFrame:
    """Segments with paid_loans = total_loans - defaulted_loans."""
    return summary.with_paid(group_segments(spark, base))


def flag_high_default(spark: SparkSession, base: str) -> DataFrame:
    """Segments with the high-default flag (rounded rate at least 25; NULL rate gives false)."""
    return summary.flag_high_default(derive_paid(spark, base))


def project_gold(spark: SparkSession, base: str) -> DataFrame:
    """The 13 gold columns in order."""
    return summary.risk_summary(_silver(spark, base))


def sort_segments(spark: SparkSession, base: str) -> DataFrame:
    """Gold with its position: default rate, then loans, both descending; ties by the keys."""
    return summary.ranked_gold(_silver(spark, base))


def scan_layer(spark: SparkSession, base: str) -> DataFrame:
    """Stored silver read back with its grade recovered from the folder names."""
    root = lake.new_lake(spark, "scan_layer")
    layers.build_silver(tables.loan_records(spark, base), root.silver, counted=False)
    return lake.scan_layer(spark, root.silver, schema=layers.SILVER_SCHEMA)


def scan_csv(spark: SparkSession, base: str) -> DataFrame:
    """The exported gold CSV read back with Spark's type inference."""
    root = lake.new_lake(spark, "scan_csv")
    refresh_layers(spark, base, root, export=True)
    return lake.scan_csv(spark, root.export, infer=True)


def standardize_types(spark: SparkSession, base: str) -> DataFrame:
    """The landed extract rows as text, typed by column name (the accepted records)."""
    lines = tables.feed_lines(spark, base)
    classified = feed.classified_records(lines).where(F.col("reason").isNull())
    as_text = classified.withColumn("_values", feed.field_values(F.col("_record"))).select(
        "file_name", "line_no",
        *[F.when(F.array_position("_header", F.lit(n)) > 0,
                 F.try_element_at("_values", F.array_position("_header", F.lit(n)).cast("int"))).alias(n)
          for n in feed.FEED_TYPES],
    )
    return feed.standardize_types(as_text)
