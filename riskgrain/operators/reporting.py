"""Presentation transforms over gold for the dashboard: sort keys, bands and labels.

All are projections (no shuffle).  Bands include their lower edge and keep
NULL as NULL; labels map documented codes and let any other value through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.values import band, ordinal
from riskgrain.schema import GOLD_COLUMNS, GRADES, RISK_BUCKETS, SEGMENT_KEYS

# Band edges on gold measures, lower edge inclusive: bands 1 to 4.
RATE_EDGES = (10, 15, 20)
COUNT_EDGES = (30, 100, 500)
AMOUNT_EDGES = (10000, 15000, 20000)

# Readable names of the bands above, one per band.
RATE_BAND_LABELS = ("Under 10%", "10% to 15%", "15% to 20%", "20% and over")
COUNT_BAND_LABELS = ("Under 30 loans", "30 to 99 loans", "100 to 499 loans", "500 loans and over")
AMOUNT_BAND_LABELS = ("Under 10k", "10k to 15k", "15k to 20k", "20k and over")

# Dashboard labels of the loan purposes and risk buckets.
INTENT_LABELS = {
    "DEBTCONSOLIDATION": "Debt Consolidation",
    "EDUCATION": "Education",
    "HOMEIMPROVEMENT": "Home Improvement",
    "MEDICAL": "Medical",
    "PERSONAL": "Personal",
    "VENTURE": "Venture",
}
RISK_LABELS = {"low": "Low", "medium": "Medium", "high": "High"}


def _mapped(col: str, mapping: dict[str, str]) -> Column:
    """Look a code up in ``mapping``; unmapped codes pass through, NULL stays NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.col(col)), F.col(col))


def band_with_label(col: str, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    number = band(col, edges).cast(T.IntegerType())
    label = band(col, edges, list(labels))
    return number, label


def grade_sort() -> Column:
    """1 for grade A up to 7 for G; NULL for anything else."""
    return ordinal("loan_grade", GRADES)


def risk_sort() -> Column:
    """1 for low, 2 for medium, 3 for high; NULL for anything else."""
    return ordinal("risk_bucket", RISK_BUCKETS)


def with_band(gold: DataFrame, col: str, name: str, edges: Sequence[float], labels: Sequence[str]) -> DataFrame:
    number, label = band_with_label(col, edges, labels)
    return gold.select(*SEGMENT_KEYS, col, number.alias(name), label.alias("band_label"))


def rate_band(gold: DataFrame) -> DataFrame:
    return with_band(gold, "avg_interest_rate", "rate_band", RATE_EDGES, RATE_BAND_LABELS)


def count_band(gold: DataFrame) -> DataFrame:
    return with_band(gold, "total_loans", "count_band", COUNT_EDGES, COUNT_BAND_LABELS)


def amount_band(gold: DataFrame) -> DataFrame:
    return with_band(gold, "avg_loan_amount", "amount_band", AMOUNT_EDGES, AMOUNT_BAND_LABELS)


def label_columns() -> list[Column]:
    grade_label = F.when(F.col("loan_grade").isin(GRADES), F.concat(F.lit("Grade "), F.col("loan_grade"))).otherwise(
        F.col("loan_grade")
    )
    return [
        _mapped("loan_intent", INTENT_LABELS).alias("intent_label"),
        _mapped("risk_bucket", RISK_LABELS).alias("risk_label"),
        grade_label.alias("grade_label"),
    ]


def report_labels(gold: DataFrame) -> DataFrame:
    return gold.select(*SEGMENT_KEYS, *label_columns())


def reporting_table(gold: DataFrame) -> DataFrame:
    """Gold plus sort keys, the three bands, readable labels and the rate as a share."""
    return gold.select(
        *GOLD_COLUMNS,
        grade_sort().alias("grade_sort"),
        risk_sort().alias("risk_sort"),
        band("avg_interest_rate", RATE_EDGES).cast(T.IntegerType()).alias("rate_band"),
        band("total_loans", COUNT_EDGES).cast(T.IntegerType()).alias("count_band"),
        band("avg_loan_amount", AMOUNT_EDGES).cast(T.IntegerType()).alias("amount_band"),
        *label_columns(),
        (F.col("default_rate_pct") / 100.0).alias("default_rate_share"),
    )
