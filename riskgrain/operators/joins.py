"""Joins against small dimension-like frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition that treats NULL keys as equal to each other."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def lookup_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                *, null_safe: bool = False) -> DataFrame:
    """Join a large frame to a lookup frame keyed by ``keys``.

    Spark picks the plan by size: a broadcast below ``spark.sql.autoBroadcastJoinThreshold``, also
    once adaptive execution has measured the lookup side, else a shuffle join on the keys whose
    skewed partitions are split.  ``null_safe`` matches NULL keys to each other.  The result keeps
    one copy of the key columns, taken from ``big``.
    """
    if not null_safe:
        return big.join(small, list(keys), how)
    renamed = small.select(*[F.col(c).alias(f"__lk_{c}") if c in keys else F.col(c) for c in small.columns])
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"__lk_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, how).drop(*[f"__lk_{k}" for k in keys])
