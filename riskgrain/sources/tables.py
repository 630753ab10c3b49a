"""Readers for the lake's input tables, stored as one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskgrain.schema import LOAN_COLUMNS, UPDATE_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def loan_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed loan records, columns in table order."""
    return read_table(spark, base, "loan_records").select(*LOAN_COLUMNS)


def status_updates(spark: SparkSession, base: str) -> DataFrame:
    """The servicing change feed."""
    return read_table(spark, base, "loan_status_updates").select(*UPDATE_COLUMNS)


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV extracts, one row per record: file_name, line_no, line."""
    return read_table(spark, base, "loan_feed_lines").select("file_name", "line_no", "line")


def loan_terms(spark: SparkSession, base: str) -> DataFrame:
    """Loan contracts: loan_id, signed_on, term_months, first_due_on; an extension is a later contract."""
    return read_table(spark, base, "loan_terms")


def branches(spark: SparkSession, base: str) -> DataFrame:
    """The branch list (a small dimension of fixed size)."""
    return read_table(spark, base, "branches")
