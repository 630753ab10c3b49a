"""Approximate and sampling operators with bounded memory per task.

* distinct counts: HyperLogLog++ (``approx_count_distinct``), mergeable
  registers, so a branch holding a third of all rows costs the same memory as
  a small one;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), mergeable,
  rank error 1/accuracy;
* heavy hitters: frequent-items sketches (``approx_top_k``), mergeable, at most
  ``capacity`` counters each;
* distinct counts of any period: one stored HyperLogLog sketch per day, merged when asked;
* sampling: independent draws per row, per stratum fraction, made by hashing
  where the row is stored, so they do not depend on how the input is split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.values import utc_date

#: 2**14 registers: a standard error of 0.8%, in at most 16 KB per day.
SKETCH_BITS = 14


def approx_distinct(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct ``value`` per ``key`` (relative std. error ``rsd``)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(value, rsd).cast(T.DoubleType()).alias("est_distinct"),
    )


def daily_sketches(df: DataFrame, moment: str, value: str) -> DataFrame:
    """(day, sketch): a mergeable summary of the distinct ``value`` of each UTC date of ``moment``, to be stored."""
    return df.groupBy(utc_date(moment).alias("day")).agg(F.hll_sketch_agg(value, SKETCH_BITS).alias("sketch"))


def distinct_between(sketches: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row: the estimated number of distinct values on the days ``first`` to ``last``, from ``daily_sketches`` alone."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.where(F.col("day").between(first, last)).agg(F.coalesce(merged, F.lit(0)).cast(T.DoubleType()).alias("est_distinct"))


def distinct_by_months(sketches: DataFrame) -> DataFrame:
    """``distinct_between`` for every range of whole months: (from_month, to_month, est_distinct).

    Days merge into months first. Each month then starts a series that takes in one more month at a
    time, so a range costs one merge, however long it is.
    """
    months = sketches.groupBy(F.trunc("day", "month").alias("to_month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    so_far = F.collect_list("to_month").over(Window.orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0))
    starts = months.select("to_month", so_far.alias("from_months")).select("to_month", F.explode("from_months").alias("from_month"))
    series = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(series)).cast(T.DoubleType())
    return starts.join(months, "to_month").select("from_month", "to_month", merged.alias("est_distinct"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str], count_name: str, accuracy: int = 10000) -> DataFrame:
    """Exact count of non-null ``value`` and approximate quantiles per group of ``keys``.

    Each quantile is a value of the group with rank error at most 1/accuracy.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    agg = df.groupBy(*keys).agg(F.count(value).alias(count_name), q.alias("_q"))
    return agg.select(
        *keys, count_name,
        *[F.col("_q")[i].cast(T.DoubleType()).alias(n) for i, n in enumerate(names)],
    )


def heavy_hitters(df: DataFrame, column: str, top: int = 10, capacity: int = 4096) -> DataFrame:
    """Frequent values of an integral ``column`` in one pass, with ``capacity`` values tracked per task.

    Returns at most ``top`` rows (key, est_count, rank, total) where ``total`` is the number of
    non-null values.
    """
    one = df.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, {top}, {capacity})").alias("_top"), F.count(column).alias("total"))
    items = one.select(F.posexplode("_top").alias("_at", "_item"), "total")
    order = Window.orderBy(F.col("_item.count").desc(), F.col("_item.item"))
    return items.select(
        F.col("_item.item").cast(T.LongType()).alias("key"), F.col("_item.count").cast(T.DoubleType()).alias("est_count"),
        F.row_number().over(order).cast(T.IntegerType()).alias("rank"), "total",
    )


def stratified_sample(df: DataFrame, key: str, fraction: float, seed: int, row_id: Sequence[str],
                      fractions: Mapping[str, float] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability (``fraction`` by default).

    ``row_id`` names columns that tell rows apart, such as a file's name and the row's number in
    it, so that repeated rows get separate draws and the same input always gives the same sample.
    """
    p: Column = F.lit(fraction)
    if fractions:
        lookup = F.create_map(*[F.lit(x) for kv in fractions.items() for x in kv])
        p = F.coalesce(F.try_element_at(lookup, F.col(key)), F.lit(fraction))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row_id), 11) / F.lit(float(1 << 53))
    return df.where(draw < p)
