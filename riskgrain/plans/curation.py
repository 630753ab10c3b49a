"""Curation jobs: de-duplication, servicing changes, quarantines, checks and snapshots.

Each takes (spark, tables_dir) and returns a DataFrame; jobs that keep a table
write it into a fresh lake under the session's work folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.values import utc_timestamp
from riskgrain.operators import cleaning, dedupe, quality, updates
from riskgrain.operators.joins import lookup_join
from riskgrain.operators.summary import ranked_gold
from riskgrain.plans import layers
from riskgrain.plans.jobs import refresh_layers
from riskgrain.schema import LOAN_COLUMNS, SEGMENT_KEYS
from riskgrain.sources import tables
from riskgrain.sources.lake import new_lake, write_layer

SNAPSHOT_CUTOFF = "2024-07-01 00:00:00"


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_layer(df, path, by=None)
    return spark.read.parquet(path).select(*df.columns)


def dedupe_loan_records(spark: SparkSession, base: str) -> DataFrame:
    """The latest landed version of each loan, with versions and copies; written as a table."""
    lake = new_lake(spark, "dedupe_loan_records")
    latest = dedupe.latest_versions(tables.loan_records(spark, base))
    return _stored(spark, latest, lake.path("loans_latest"))


def duplicate_loan_report(spark: SparkSession, base: str) -> DataFrame:
    """Loans that arrived more than once and which columns differ between their copies."""
    return dedupe.duplicate_report(tables.loan_records(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landing date: rows landed, late and very late rows, longest lag and late share."""
    return quality.late_arrivals(tables.loan_records(spark, base))


def normalize_loan_categories(spark: SparkSession, base: str) -> DataFrame:
    """Landed loans with grade, intent and home ownership mapped to documented codes."""
    return quality.normalize_categories(tables.loan_records(spark, base))


def raw_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-column nulls, NaNs, out-of-domain values and distinct values of landed loans."""
    return quality.quality_profile(tables.loan_records(spark, base))


def quarantine_rejected_loans(spark: SparkSession, base: str) -> DataFrame:
    """Rows the cleaning drops, with the reason; written to a quarantine table."""
    lake = new_lake(spark, "quarantine_rejected_loans")
    rejected = cleaning.rejected_loans(tables.loan_records(spark, base))
    return _stored(spark, rejected, lake.quarantine)


def reconcile_gold_with_silver(spark: SparkSession, base: str) -> DataFrame:
    """Per grade: silver rows, amount and defaults against gold's totals, and whether they match."""
    lake = new_lake(spark, "reconcile_gold_with_silver")
    refresh_layers(spark, base, lake)
    silver = layers.read_silver(spark, lake.silver).groupBy("loan_grade").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum(F.col("loan_amnt").cast(T.LongType())).alias("silver_amount"),
        F.sum(F.col("loan_status").cast(T.LongType())).alias("silver_defaults"),
    )
    gold = layers.read_gold(spark, lake.gold).groupBy("loan_grade").agg(
        F.sum("total_loans").alias("gold_total_loans"),
        F.sum("total_loan_amount").alias("gold_amount"),
        F.sum("defaulted_loans").alias("gold_defaults"),
    )
    both = lookup_join(silver, gold, ["loan_grade"], "left", null_safe=True)
    matches = (
        F.col("silver_rows").eqNullSafe(F.col("gold_total_loans"))
        & F.col("silver_amount").eqNullSafe(F.col("gold_amount"))
        & F.col("silver_defaults").eqNullSafe(F.col("gold_defaults"))
    )
    return both.select(
        "loan_grade", "silver_rows", "gold_total_loans", "silver_amount", "gold_amount",
        "silver_defaults", "gold_defaults", matches.alias("matches"),
    )


def silver_partition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows, exposure and row share per grade folder of stored silver."""
    lake = new_lake(spark, "silver_partition_counts")
    layers.build_silver(tables.loan_records(spark, base), lake.silver, counted=False)
    silver = layers.read_silver(spark, lake.silver)
    total = silver.select(F.count(F.lit(1))).scalar()
    return silver.groupBy("loan_grade").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("loan_amnt").cast(T.LongType())).alias("exposure"),
    ).withColumn("row_share", F.col("row_count") / total)


def latest_loans(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each loan, loan_records columns only (planned inline)."""
    return dedupe.latest_rows(tables.loan_records(spark, base))


def latest_version_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Gold over the latest version of each loan instead of every landed row."""
    return ranked_gold(cleaning.clean_loans(latest_loans(spark, base)))


def gold_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Gold as of a landing cutoff against gold now, per segment."""
    loans = tables.loan_records(spark, base)
    cutoff = utc_timestamp(SNAPSHOT_CUTOFF)
    before = ranked_gold(cleaning.clean_loans(loans.where(F.col("ingested_at") < cutoff)))
    after = ranked_gold(cleaning.clean_loans(loans))

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"{k}_{tag}") for k in SEGMENT_KEYS],
            F.col("total_loans").alias(f"loans_{tag}"),
            F.col("default_rate_pct").alias(f"rate_{tag}"),
            F.col("total_loan_amount").alias(f"exposure_{tag}"),
            F.col("high_default_flag").alias(f"flag_{tag}"),
            F.lit(True).alias(f"in_{tag}"),
        )

    # Gold is keyed by the three segment keys, NULL included: a null-safe full join.
    cond = None
    for k in SEGMENT_KEYS:
        c = F.col(f"{k}_before").eqNullSafe(F.col(f"{k}_after"))
        cond = c if cond is None else cond & c
    joined = side(before, "before").join(side(after, "after"), cond, "full_outer")
    keys = [
        F.when(F.col("in_after"), F.col(f"{k}_after")).otherwise(F.col(f"{k}_before")).alias(k)
        for k in SEGMENT_KEYS
    ]
    flag_changed = F.coalesce(F.col("flag_before"), F.lit(False)) != F.coalesce(F.col("flag_after"), F.lit(False))
    return joined.select(
        *keys, "loans_before", "loans_after", "rate_before", "rate_after", "exposure_before",
        "exposure_after", (F.col("rate_after") - F.col("rate_before")).alias("rate_change"),
        flag_changed.alias("flag_changed"),
    )


def current_loans(spark: SparkSession, base: str) -> DataFrame:
    """The current loan table: latest versions with servicing changes applied (planned inline)."""
    return updates.apply_changes(latest_loans(spark, base), tables.status_updates(spark, base))


def apply_status_updates(spark: SparkSession, base: str) -> DataFrame:
    """Merge servicing changes into the current loan table; quarantine changes for unknown loans."""
    lake = new_lake(spark, "apply_status_updates")
    orphans = updates.orphan_changes(tables.status_updates(spark, base), tables.loan_records(spark, base))
    write_layer(orphans, lake.quarantine, by=None)
    return _stored(spark, current_loans(spark, base), lake.path("loans_current"))


def current_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Gold recomputed over current loan state after servicing changes."""
    current = current_loans(spark, base).select(*LOAN_COLUMNS)
    return ranked_gold(cleaning.clean_loans(current))


def orphan_status_updates(spark: SparkSession, base: str) -> DataFrame:
    """Changes that name a loan with no landed record; written to a quarantine table."""
    lake = new_lake(spark, "orphan_status_updates")
    orphans = updates.orphan_changes(tables.status_updates(spark, base), tables.loan_records(spark, base))
    return _stored(spark, orphans, lake.quarantine)


def rate_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """How servicing changes moved each segment: gold over the landed latest versions
    against gold over the current loan table, side by side per segment.

    Both golds are small (one row per segment), so the null-safe full join is cheap.
    """
    landed = latest_version_risk_summary(spark, base)
    current = current_risk_summary(spark, base)

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"{k}_{tag}") for k in SEGMENT_KEYS],
            F.col("total_loans").alias(f"loans_{tag}"),
            F.col("avg_interest_rate").alias(f"avg_rate_{tag}"),
            F.col("default_rate_pct").alias(f"default_rate_{tag}"),
            F.lit(True).alias(f"in_{tag}"),
        )

    cond = None
    for k in SEGMENT_KEYS:
        c = F.col(f"{k}_landed").eqNullSafe(F.col(f"{k}_current"))
        cond = c if cond is None else cond & c
    joined = side(landed, "landed").join(side(current, "current"), cond, "full_outer")
    keys = [F.when(F.col("in_current"), F.col(f"{k}_current")).otherwise(F.col(f"{k}_landed")).alias(k)
            for k in SEGMENT_KEYS]
    return joined.select(
        *keys, "loans_landed", "loans_current", "avg_rate_landed", "avg_rate_current",
        (F.col("avg_rate_current") - F.col("avg_rate_landed")).alias("rate_delta"),
        "default_rate_landed", "default_rate_current",
        (F.col("default_rate_current") - F.col("default_rate_landed")).alias("default_rate_delta"),
    )


def status_transition_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Moves of loans between status values through servicing changes, per grade."""
    return updates.status_moves(latest_loans(spark, base), tables.status_updates(spark, base))
