"""Data-quality operators over landed loan records: profiles, duplicates, lateness, codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.values import normalize_code, utc_date
from riskgrain.schema import (
    DEFAULT_ON_FILE,
    GRADES,
    HOME_OWNERSHIP,
    INTENTS,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    MAX_AGE,
    MAX_EMP_LENGTH,
    MIN_AGE,
)

SECONDS_PER_DAY = 86400


def invalid_value(name: str) -> Column | None:
    """Condition for a non-null, non-NaN value outside the column's documented domain."""
    c = F.col(name)
    rules = {
        "person_age": (c < MIN_AGE) | (c > MAX_AGE),
        "person_emp_length": (c < 0) | (c > MAX_EMP_LENGTH),
        "loan_status": ~c.isin(0, 1),
        "loan_grade": ~c.isin(GRADES),
        "loan_intent": ~c.isin(INTENTS),
        "person_home_ownership": ~c.isin(HOME_OWNERSHIP),
        "cb_person_default_on_file": ~c.isin(DEFAULT_ON_FILE),
        "loan_int_rate": c < 0,
        "loan_percent_income": c < 0,
        "person_income": c < 0,
        "loan_amnt": c < 0,
        "cb_person_cred_hist_length": c < 0,
    }
    return rules.get(name)


def distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct non-null values per column: (column index, distinct_count).

    Every (column, value) pair is emitted once as text and de-duplicated in one
    grouped aggregation (pre-aggregated per task), then counted per column.
    This avoids Spark's rewrite of many DISTINCT aggregates, which copies each
    row once per column before aggregating.  Doubles map -0.0 to 0.0 and keep
    NaN as one value, as equality in Spark does.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    instants = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}

    def as_text(name: str) -> Column:
        c = F.col(name)
        if name in doubles:
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        if name in instants:  # local text is the same for two instants when clocks are set back
            c = F.unix_micros(c)
        return c.cast(T.StringType())

    pairs = F.array(*[F.struct(F.lit(i).alias("i"), as_text(c).alias("v")) for i, c in enumerate(columns)])
    values = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).groupBy("i", "v").agg(F.lit(1).alias("_one"))
    return values.groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))


def quality_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, NaNs, out-of-domain values and distinct values.

    Null, NaN and domain counts come from one plain aggregation; distinct counts
    from ``distinct_counts``; the two small results meet on the column index.
    """
    doubles = {f.name for f in LOAN_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in LOAN_COLUMNS:
        c = F.col(name)
        is_nan = F.isnan(c) if name in doubles else F.lit(False)
        rule = invalid_value(name)
        invalid = (c.isNotNull() & ~is_nan & rule) if rule is not None else F.lit(False)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{name}__null"),
            F.count(F.when(is_nan, 1)).alias(f"{name}__nan"),
            F.count(F.when(invalid, 1)).alias(f"{name}__invalid"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("i"),
            F.lit(name).alias("column_name"),
            F.col("total_rows").alias("total_rows"),
            F.col(f"{name}__null").alias("null_count"),
            F.col(f"{name}__nan").alias("nan_count"),
            F.col(f"{name}__invalid").alias("invalid_count"),
        )
        for i, name in enumerate(LOAN_COLUMNS)
    ])
    counts = wide.select(F.inline(rows))
    distinct = distinct_counts(df, LOAN_COLUMNS)
    # Both sides hold at most one row per column, so the broadcast is bounded.
    return counts.join(F.broadcast(distinct), "i", "left").select(
        "column_name", "total_rows", "null_count", "nan_count", "invalid_count",
        F.coalesce("distinct_count", F.lit(0)).cast(T.LongType()).alias("distinct_count"),
    )


def normalize_categories(df: DataFrame) -> DataFrame:
    """Map grade, intent and home-ownership spellings to their documented codes (else NULL)."""
    domains = {"loan_grade": GRADES, "loan_intent": INTENTS, "person_home_ownership": HOME_OWNERSHIP}
    return df.select(*[
        normalize_code(c, domains[c]).alias(c) if c in domains else F.col(c) for c in df.columns
    ])


def lag_days(later: str, earlier: str) -> Column:
    """Whole days between two timestamps, rounded down."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return F.floor(micros / F.lit(SECONDS_PER_DAY * 1_000_000)).cast(T.IntegerType())


def late_arrivals(df: DataFrame, late_days: int = 7, very_late_days: int = 60) -> DataFrame:
    """Per landing date: rows, late and very late rows, the longest lag and the late share."""
    lag = lag_days("ingested_at", "application_ts")
    return (
        df.select(utc_date("ingested_at").alias("ingest_date"), lag.alias("lag"))
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rows_landed"),
            F.count(F.when(F.col("lag") > late_days, 1)).alias("late_rows"),
            F.count(F.when(F.col("lag") > very_late_days, 1)).alias("very_late_rows"),
            F.max("lag").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows_landed"))
    )
