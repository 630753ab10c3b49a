"""Distributed global row numbers for row-level data.

A window without a partition sorts everything in one task, which is only
acceptable for results bounded by a key cardinality.  For row-level data the
rows are range-sorted across tasks instead, tagged with an id that grows with
the sort order, stored (so the ids are fixed), and turned into consecutive
numbers by adding each sorted partition's offset, computed from one count per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrain.operators.joins import lookup_join

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_row_number(spark: SparkSession, df: DataFrame, order: Sequence[Column], name: str,
                    scratch: str) -> DataFrame:
    """Add a 1-based consecutive row number in ``order`` without gathering rows in one task.

    ``scratch`` is a folder for the sorted, id-tagged copy; it cuts the lineage so
    the ids do not change when the frame is used again.
    """
    df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).write.mode("overwrite").parquet(scratch)
    stored = spark.read.parquet(scratch).withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    numbered = lookup_join(stored, offsets, ["_part"], "inner")
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop("_mid", "_part", "_offset")
