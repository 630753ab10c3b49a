"""Raw loan records to the silver layer.

The steps run in a fixed order and that order is part of the meaning:

1. NaN doubles are treated as missing.
2. Ages from 18 to 100 inclusive are kept; a missing age is dropped.
3. A missing employment length becomes 0.0, and only then are lengths above
   60 dropped (negative lengths stay).
4. A missing interest rate becomes the mean rate of the rows kept by 2 and 3,
   over every grade at once.
5. ``loan_status_label`` is 'default' for status 1 and 'paid' otherwise.
6. ``risk_bucket`` bands loan-to-income: 'low' below 0.2, 'medium' below 0.4,
   'high' otherwise or when missing.

Columns not named here pass through untouched.  The global mean makes the
cleaning depend on the whole input, so it always runs on the full table, never
grade by grade.  The mean is an uncorrelated scalar subquery: Spark runs it
once and the main pass reads it as a constant, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrain.functions.measures import exact_mean
from riskgrain.functions.values import band, nan_to_null
from riskgrain.schema import MAX_AGE, MAX_EMP_LENGTH, MIN_AGE, RISK_EDGES


def treat_nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def keep_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Keep rows whose value lies in [lo, hi]; a missing value is dropped."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.where(cond)


def fill_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Replace NULL in ``col`` by a constant (NaN is left alone; see treat_nan_as_null)."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def passes_filters(age: Column, emp_length: Column) -> Column:
    """The row filter of the cleaning: age in range, employment (NULL as 0) at most 60."""
    return (
        age.between(MIN_AGE, MAX_AGE)
        & (F.coalesce(emp_length, F.lit(0.0)) <= MAX_EMP_LENGTH)
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Age and employment filters with the employment fill between them."""
    df = keep_range(df, "person_age", MIN_AGE, MAX_AGE)
    df = fill_constant(df, "person_emp_length", 0.0)
    return keep_range(df, "person_emp_length", hi=MAX_EMP_LENGTH)


def global_mean(df: DataFrame, col: str = "loan_int_rate") -> DataFrame:
    """One row: the mean of the non-null values of ``col``, their count and the row count."""
    return df.agg(
        exact_mean(col).alias("mean_rate"),
        F.count(col).alias("rate_count"),
        F.count(F.lit(1)).alias("kept_rows"),
    )


def fill_mean(df: DataFrame, col: str = "loan_int_rate") -> DataFrame:
    """Replace NULL in ``col`` by the mean over ``df`` (left NULL when there is none)."""
    mean = df.select(exact_mean(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean))


def label_status(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "loan_status_label",
        F.when(F.col("loan_status") == 1, F.lit("default")).otherwise(F.lit("paid")),
    )


def bucket_risk(df: DataFrame, edges=RISK_EDGES) -> DataFrame:
    return df.withColumn(
        "risk_bucket",
        band("loan_percent_income", edges, ["low", "medium", "high"], null_value="high"),
    )


def grade_as_stored(df: DataFrame) -> DataFrame:
    """Make an empty grade NULL.

    Silver is partitioned by grade, and a partition folder cannot tell an empty
    grade from a missing one: both read back as NULL.  Doing the same here keeps
    silver planned in memory equal to silver read back from storage.
    """
    return df.withColumn("loan_grade", F.nullif(F.col("loan_grade"), F.lit("")))


def clean_loans(raw: DataFrame) -> DataFrame:
    """Raw loan records to silver rows (see the module docstring for the steps)."""
    kept = filter_valid(treat_nan_as_null(raw))
    return grade_as_stored(bucket_risk(label_status(fill_mean(kept))))


def rejection_reason(age: Column, emp_length: Column) -> Column:
    """Why the cleaning drops a row, or NULL when it keeps it."""
    return (
        F.when(age.isNull(), F.lit("age_missing"))
        .when((age < MIN_AGE) | (age > MAX_AGE), F.lit("age_out_of_range"))
        .when(F.coalesce(emp_length, F.lit(0.0)) > MAX_EMP_LENGTH, F.lit("emp_length_over_60"))
    )


def rejected_loans(raw: DataFrame) -> DataFrame:
    """Rows the cleaning drops, unchanged, with the first reason that applies.

    NaN employment counts as missing (0.0) and is never a reason.
    """
    reason = rejection_reason(F.col("person_age"), nan_to_null("person_emp_length"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
