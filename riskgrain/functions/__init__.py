"""Column-level building blocks, all built-in Spark expressions."""

from riskgrain.functions.measures import exact_mean, rounded_mean, rounded_rate_pct
from riskgrain.functions.values import (
    band,
    month_start,
    nan_to_null,
    normalize_code,
    ordinal,
    strip_ws,
    utc_date,
)

__all__ = [
    "band",
    "exact_mean",
    "month_start",
    "nan_to_null",
    "normalize_code",
    "ordinal",
    "rounded_mean",
    "rounded_rate_pct",
    "strip_ws",
    "utc_date",
]
