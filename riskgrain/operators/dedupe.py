"""De-duplication of landed loan records.

A loan can land many times: a line repeated within a file (identical rows), a
file landed twice (equal but for ingested_at) and corrections in later files.
Rows equal in (loan_id, source_file, ingested_at) are identical copies.

Both operators first collapse identical rows with a grouped count over all
columns, which Spark pre-aggregates map-side, so a loan that repeats millions
of times is reduced before anything is shuffled by loan_id.  The per-loan step
then uses only partial-aggregatable functions (max of a struct, min/max, sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.schema import LOAN_COLUMNS

ORDER_FIELDS = ["ingested_at", "source_file"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct full rows with their multiplicity ``_copies`` (NaN equals NaN)."""
    return df.groupBy(*LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def latest_rows(df: DataFrame) -> DataFrame:
    """One row per loan_id: the latest landed row (greatest ingested_at, then source_file).

    A single maximum per loan: repeated rows cannot change it, so they need not be removed first.
    Columns that ``df`` lacks are left out.
    """
    columns = [c for c in LOAN_COLUMNS if c in df.columns]
    others = [c for c in columns if c not in ORDER_FIELDS and c != "loan_id"]
    latest = F.max(F.struct(*[F.col(c) for c in ORDER_FIELDS + others])).alias("_latest")
    per_loan = df.groupBy("loan_id").agg(latest)
    return per_loan.select(*[F.col("loan_id") if c == "loan_id" else F.col(f"_latest.{c}").alias(c) for c in columns])


def latest_versions(df: DataFrame) -> DataFrame:
    """``latest_rows`` with ``versions`` (distinct landings of the loan) and ``copies`` (input rows).

    Rows of one landing are identical, so versions are counted on the identifying columns alone.
    """
    landings = df.groupBy("loan_id", *ORDER_FIELDS).agg(F.count(F.lit(1)).alias("_copies"))
    counts = landings.groupBy("loan_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("copies"))
    return latest_rows(df).join(counts, "loan_id")


def duplicate_report(df: DataFrame) -> DataFrame:
    """Loans that arrived more than once and which of their columns differ between copies.

    A column differs when its least and greatest values differ, or when it is
    NULL in some copies and set in others (NaN equals NaN in Spark's ordering).
    """
    compared = sorted(c for c in LOAN_COLUMNS if c not in ("loan_id", "ingested_at", "source_file"))
    aggs = [
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("source_file").alias("files"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]
    for c in compared:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_loan = distinct_rows(df).groupBy("loan_id").agg(*aggs).where(F.col("copies") > 1)

    def changed(c: str):
        mixed_null = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("distinct_rows"))
        return F.when(~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")) | mixed_null, F.lit(c))

    names = F.array_compact(F.array(*[changed(c) for c in compared]))
    return per_loan.select(
        "loan_id", "copies", "distinct_rows", "files", "first_ingested_at", "last_ingested_at",
        names.alias("changed_columns"),
    )
