"""Running values over the history of each key, without gathering a busy key's whole history in one task.

A history is cut by UTC day. Windows run inside the days of a key, which different tasks may
hold, and then over one summary row per day, so what a single task sorts is bounded by
a key's busiest day and by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrain.functions.values import utc_date


def last_before(rows: DataFrame, key: str, order: list[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` with a column for each of ``values``: its last non-null value among the key's earlier rows.

    ``order`` starts with a timestamp and tells a key's rows apart.  A value that may itself be
    NULL is passed as a struct, whose fields can be.
    """
    rows = rows.withColumns({"_day": utc_date(order[0])} | {f"_{name}": value for name, value in values.items()})
    inside = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(key, "_day").agg(
        *[F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), F.struct(*order))).alias(f"_end_{name}") for name in values]
    )
    days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(key, "_day", *[F.last(f"_end_{name}", True).over(days).alias(f"_before_{name}") for name in values])
    joined = rows.withColumns({name: F.last(f"_{name}", True).over(inside) for name in values}).join(before, [key, "_day"])
    filled = joined.withColumns({name: F.coalesce(name, f"_before_{name}") for name in values})
    return filled.drop("_day", *[f"_{name}" for name in values], *[f"_before_{name}" for name in values])


def numbered(rows: DataFrame, key: str, at: str) -> DataFrame:
    """``rows`` with ``number``, from 1 in the order of ``at``, and ``next_at``, NULL on a key's last row."""
    rows = rows.withColumn("_day", utc_date(at))
    inside = Window.partitionBy(key, "_day").orderBy(at)
    days = Window.partitionBy(key).orderBy("_day")
    summary = rows.groupBy(key, "_day").agg(F.min(at).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    summary = summary.select(
        key, "_day", F.lead("_first").over(days).alias("_next"),
        F.coalesce(F.sum("_rows").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
    )
    rows = rows.withColumns({"_place": F.row_number().over(inside), "_lead": F.lead(at).over(inside)}).join(summary, [key, "_day"])
    return rows.withColumns({"number": F.col("_earlier") + F.col("_place"), "next_at": F.coalesce("_lead", "_next")}).drop(
        "_day", "_place", "_lead", "_next", "_earlier")
