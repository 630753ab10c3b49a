"""Jobs over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that must leave layers behind write them into a fresh lake under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back.  Purely analytical jobs stay lazy: silver and gold are
planned inline and Catalyst prunes and pushes down through them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskgrain.operators.cleaning import clean_loans, filter_valid, global_mean, treat_nan_as_null
from riskgrain.operators.summary import preview, ranked_gold, top_segments as first_segments
from riskgrain.plans import layers
from riskgrain.schema import GOLD_COLUMNS
from riskgrain.sources import tables
from riskgrain.sources.lake import Lake, new_lake

log = logging.getLogger("riskgrain")


# ---------------------------------------------------------------- lazy layers

def silver_of(spark: SparkSession, base: str) -> DataFrame:
    """Silver planned inline over loan_records (not stored)."""
    return clean_loans(tables.loan_records(spark, base))


def gold_of(spark: SparkSession, base: str) -> DataFrame:
    """Gold with position planned inline over loan_records (not stored)."""
    return ranked_gold(silver_of(spark, base))


# ------------------------------------------------------------- stored layers

def refresh_layers(spark: SparkSession, base: str, lake: Lake, *, export: bool = False,
                   counted: bool = False) -> dict[str, int]:
    """Run raw -> silver -> gold (-> CSV) over loan_records into ``lake``.

    With ``counted`` the layer row counts are returned (each from Parquet
    metadata, one small job per layer); otherwise an empty dict.
    """
    counts = layers.build_silver(tables.loan_records(spark, base), lake.silver, counted)
    counts.update(layers.build_gold(spark, lake.silver, lake.gold, counted))
    if export:
        counts.update(layers.export_gold(spark, lake.gold, lake.export, counted))
    return counts


def raw_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Clean loan_records into grade-partitioned silver; return silver as read back."""
    lake = new_lake(spark, "raw_to_silver")
    counts = layers.build_silver(tables.loan_records(spark, base), lake.silver)
    log.info("raw_to_silver: %d raw rows, %d cleaned rows", counts["raw"], counts["cleaned"])
    return layers.read_silver(spark, lake.silver)


def silver_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Aggregate stored silver into the risk summary; return gold as read back, with position."""
    lake = new_lake(spark, "silver_to_gold")
    refresh_layers(spark, base, lake)
    return layers.read_gold(spark, lake.gold)


def export_gold_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export stored gold as one CSV file; return the file read back with line positions."""
    lake = new_lake(spark, "export_gold_csv")
    refresh_layers(spark, base, lake, export=True)
    return layers.read_exported(spark, lake.export)


def layer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts at each layer of one refresh, as a (stage, row_count) table."""
    lake = new_lake(spark, "layer_counts")
    counts = refresh_layers(spark, base, lake, export=True, counted=True)
    counts["silver"] = layers.read_silver(spark, lake.silver).count()
    counts["gold"] = layers.read_gold(spark, lake.gold).count()
    counts["export"] = layers.read_exported(spark, lake.export).count()
    stages = ["raw", "cleaned", "silver", "gold", "export"]
    return spark.createDataFrame(
        [(s, int(counts[s])) for s in stages],
        T.StructType([T.StructField("stage", T.StringType()), T.StructField("row_count", T.LongType())]),
    )


def global_mean_rate(spark: SparkSession, base: str) -> DataFrame:
    """The fill rate of the cleaning: mean rate over rows passing the age and employment filters."""
    kept = filter_valid(treat_nan_as_null(tables.loan_records(spark, base)))
    return global_mean(kept)


def top_segments(spark: SparkSession, base: str) -> DataFrame:
    """The 30 highest-ranked gold segments with their position."""
    return first_segments(gold_of(spark, base), 30).select(*GOLD_COLUMNS, "position")


def preview_gold(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable 20-row preview of stored gold, ordered by segment key."""
    lake = new_lake(spark, "preview_gold")
    refresh_layers(spark, base, lake)
    return preview(layers.read_gold(spark, lake.gold), 20)
