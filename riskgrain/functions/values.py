"""Row-level column expressions: missing values, bands, ordinals, codes, dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.strip() sees it, written as a Java regex class.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """A double with NaN replaced by NULL."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces included)."""
    return F.regexp_replace(_c(col), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def band(col: str | Column, edges: Sequence[float], labels: Sequence | None = None,
         null_value=None) -> Column:
    """Place a value into bands that include their lower edge.

    With edges (e1, ..., ek) a value below e1 gets the first label, a value from
    e1 to below e2 the second, and a value from ek up the last.  Labels default
    to the integers 1..k+1.  A NULL value gets ``null_value`` (NULL by default).
    """
    c = _c(col)
    labels = list(labels) if labels is not None else list(range(1, len(edges) + 2))
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = F.when(c.isNull(), F.lit(null_value))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def ordinal(col: str | Column, order: Sequence[str]) -> Column:
    """1-based position of the value in ``order`` (exact match); NULL otherwise."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in order]), _c(col)), F.lit(0)).cast(
        T.IntegerType()
    )


def normalize_code(col: str | Column, allowed: Sequence[str]) -> Column:
    """Canonical code: white space and underscores removed, upper-cased, kept if documented.

    'Debt Consolidation' becomes DEBTCONSOLIDATION and ' b' becomes B; anything
    that is not a documented value after that becomes NULL.
    """
    squeezed = F.upper(F.regexp_replace(_c(col), rf"{WHITESPACE_CLASS}|_", ""))
    # Codes that are canonical already, by far the most, need no regular expression.
    return F.when(_c(col).isin(list(allowed)), _c(col)).when(squeezed.isin(list(allowed)), squeezed)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return F.date_from_unix_date(days.cast(T.IntegerType()))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. '2024-07-01 00:00:00'."""
    return F.to_timestamp(F.lit(text.replace(" ", "T") + "Z"))


def months_between_utc(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months from one UTC month to another (year x 12 + month)."""
    a, b = utc_date(later), utc_date(earlier)
    return (F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))
