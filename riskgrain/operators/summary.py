"""Silver to gold: the per-segment risk summary and its orderings.

Gold has one row per (loan_grade, risk_bucket, loan_intent) that occurs in
silver, values as stored (NULL is a group of its own).  All measures are
computed in one grouped aggregation, which Spark splits into a map-side
partial aggregate and a final one, so a hot segment never gathers its rows in
one task; only one partial row per segment and task is shuffled.

Gold is bounded by the number of distinct segment keys, not by the number of
loans, which is what makes its global orderings (a single sorted window) safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.measures import exact_sum, rounded_mean, rounded_quotient, rounded_rate_pct
from riskgrain.schema import GOLD_COLUMNS, HIGH_DEFAULT_PCT, SEGMENT_KEYS


def segment_measures() -> list[Column]:
    """The eight aggregate measures of a segment, in gold order."""
    return [
        F.count(F.lit(1)).alias("total_loans"),
        F.sum(F.col("loan_status").cast(T.LongType())).alias("defaulted_loans"),
        rounded_rate_pct("loan_status").alias("default_rate_pct"),
        rounded_mean("loan_amnt", 2, integral=True).alias("avg_loan_amount"),
        F.sum(F.col("loan_amnt").cast(T.LongType())).alias("total_loan_amount"),
        rounded_mean("loan_int_rate", 2, integral=False).alias("avg_interest_rate"),
        rounded_mean("person_income", 2, integral=True).alias("avg_person_income"),
        rounded_mean("loan_percent_income", 4, integral=False).alias("avg_loan_percent_income"),
    ]


def with_paid(df: DataFrame) -> DataFrame:
    """paid_loans = total_loans - defaulted_loans (NULL when defaulted is NULL)."""
    return df.withColumn("paid_loans", F.col("total_loans") - F.col("defaulted_loans"))


def flag_high_default(df: DataFrame, threshold: float = HIGH_DEFAULT_PCT) -> DataFrame:
    """True when the rounded default rate is at least ``threshold``; NULL gives false."""
    return df.withColumn(
        "high_default_flag", F.coalesce(F.col("default_rate_pct") >= F.lit(threshold), F.lit(False))
    )


def segment(silver: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Group silver by ``keys`` and compute the segment measures."""
    return silver.groupBy(*keys).agg(*segment_measures())


def risk_summary(silver: DataFrame) -> DataFrame:
    """The 13 gold columns, unordered."""
    return flag_high_default(with_paid(segment(silver))).select(*GOLD_COLUMNS)


def gold_order() -> list[Column]:
    """Default rate then loan count, both descending with NULLs last; ties by the keys."""
    return [
        F.col("default_rate_pct").desc_nulls_last(),
        F.col("total_loans").desc_nulls_last(),
        *[F.col(k).asc_nulls_first() for k in SEGMENT_KEYS],
    ]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based consecutive position in ``order``.

    Only for results bounded by key cardinality (gold and its roll-ups): the
    window has no partition, so Spark sorts it in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def ranked_gold(silver: DataFrame) -> DataFrame:
    """Gold with its ``position`` (1 = highest default rate)."""
    return with_position(risk_summary(silver), gold_order())


def top_segments(gold: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` first rows of gold in position order."""
    return gold.where(F.col("position") <= k)


def preview(gold: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable preview: the first ``n`` rows by segment key, NULLs first."""
    order = [F.col(k).asc_nulls_first() for k in SEGMENT_KEYS]
    return with_position(gold.select(*GOLD_COLUMNS), order).where(F.col("position") <= n)


# Mergeable form of the segment measures: exact sums and counts that add up
# across batches, from which the rounded gold columns are derived at any time.
_SUMMED = {
    "loan_status": True,
    "loan_amnt": True,
    "loan_int_rate": False,
    "person_income": True,
    "loan_percent_income": False,
}


def segment_sums(silver: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Per segment: row count plus exact sum and count of every averaged column."""
    aggs = [F.count(F.lit(1)).alias("total_loans")]
    for c, integral in _SUMMED.items():
        aggs += [exact_sum(c, integral=integral).alias(f"{c}__sum"), F.count(c).alias(f"{c}__n")]
    return silver.groupBy(*keys).agg(*aggs)


def merge_sums(sums: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Add up segment sums from several batches (NULL keys group together)."""
    value_cols = [c for c in sums.columns if c not in keys]
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in value_cols])


def gold_from_sums(sums: DataFrame) -> DataFrame:
    """The 13 gold columns and position computed from merged segment sums."""
    def q(c: str, places: int, factor: int = 1) -> Column:
        return rounded_quotient(F.col(f"{c}__sum"), F.col(f"{c}__n"), places, factor)

    defaulted = F.when(F.col("loan_status__n") > 0, F.col("loan_status__sum").cast(T.LongType()))
    amount = F.when(F.col("loan_amnt__n") > 0, F.col("loan_amnt__sum").cast(T.LongType()))
    gold = sums.select(
        *SEGMENT_KEYS,
        F.col("total_loans").cast(T.LongType()).alias("total_loans"),
        defaulted.alias("defaulted_loans"),
        q("loan_status", 2, 100).alias("default_rate_pct"),
        q("loan_amnt", 2).alias("avg_loan_amount"),
        amount.alias("total_loan_amount"),
        q("loan_int_rate", 2).alias("avg_interest_rate"),
        q("person_income", 2).alias("avg_person_income"),
        q("loan_percent_income", 4).alias("avg_loan_percent_income"),
    )
    return with_position(flag_high_default(with_paid(gold)).select(*GOLD_COLUMNS), gold_order())
