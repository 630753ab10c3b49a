"""Servicing changes applied to the current loan table.

A change names a loan, a time it took effect (event_ts) and a type: STATUS
and CORRECTION may set a new status, RATE and CORRECTION a new rate, and
WITHDRAW removes the loan.  Deliveries repeat and arrive out of order, so the
outcome depends only on the set of distinct changes and their
(event_ts, update_id) order, never on arrival.  That makes the merge
commutative and idempotent: applying the same changes again changes nothing.

Changes are aggregated per loan with partial-aggregatable functions (max of
(order, value) structs) before they meet the loan table, so one loan with a
flood of changes never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.values import strip_ws
from riskgrain.schema import LOAN_COLUMNS, UPDATE_COLUMNS

APPLICABLE = ["STATUS", "RATE", "WITHDRAW", "CORRECTION"]


def distinct_changes(updates: DataFrame) -> DataFrame:
    """Each update_id once (repeated deliveries are identical rows)."""
    return updates.dropDuplicates(["update_id"])


def typed_changes(updates: DataFrame) -> DataFrame:
    """Distinct changes with ``kind``: change_type trimmed and upper-cased; unknown kinds dropped."""
    kind = F.upper(strip_ws("change_type"))
    return distinct_changes(updates).withColumn("kind", kind).where(F.col("kind").isin(APPLICABLE))


def _last_value(kinds: list[str], value: str) -> Column:
    """Struct (event_ts, update_id, value) of the latest change of ``kinds`` with a non-null value."""
    ok = F.col("kind").isin(kinds) & F.col(value).isNotNull()
    return F.max(F.when(ok, F.struct("event_ts", "update_id", F.col(value).alias("v"))))


def changes_per_loan(changes: DataFrame) -> DataFrame:
    """Per loan: withdrawn flag, latest status and rate, last event and number of changes."""
    return changes.groupBy("loan_id").agg(
        F.max(F.col("kind") == "WITHDRAW").alias("withdrawn"),
        _last_value(["STATUS", "CORRECTION"], "new_status").alias("_status"),
        _last_value(["RATE", "CORRECTION"], "new_int_rate").alias("_rate"),
        F.max("event_ts").alias("last_event_ts"),
        F.count(F.lit(1)).alias("applied_updates"),
    )


def apply_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The current loan table: ``base`` (one row per loan_id) with changes applied.

    Withdrawn loans are removed; status and rate take the latest applicable
    change; loans without changes keep their values, a NULL last_event_ts and
    applied_updates 0.  Changes naming loans not in ``base`` are ignored.
    The join is on loan_id, unique on both sides after aggregation.
    """
    per_loan = changes_per_loan(typed_changes(updates))
    joined = base.join(per_loan, "loan_id", "left").where(~F.coalesce(F.col("withdrawn"), F.lit(False)))
    out = []
    for c in LOAN_COLUMNS:
        if c == "loan_status":
            out.append(F.coalesce(F.col("_status.v"), F.col(c)).cast(T.IntegerType()).alias(c))
        elif c == "loan_int_rate":
            out.append(F.coalesce(F.col("_rate.v"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, "last_event_ts", F.coalesce("applied_updates", F.lit(0)).alias("applied_updates"))


def orphan_changes(updates: DataFrame, loans: DataFrame) -> DataFrame:
    """Distinct changes whose loan_id appears in no loan record (anti join on loan_id)."""
    known = loans.select("loan_id").distinct()
    return distinct_changes(updates).join(known, "loan_id", "left_anti").select(*UPDATE_COLUMNS)


def status_moves(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """How often loans moved from one status to another through servicing changes, per grade.

    ``loans`` has one row per loan with the status it starts from.  Changes count in the order in
    which they took effect, whatever their arrival; one that repeats the current status is no move.
    ``share_of_inflow`` is the share of all moves into the same status.
    """
    sets_status = F.col("kind").isin("STATUS", "CORRECTION") & F.col("new_status").isNotNull()
    changes = typed_changes(updates).where(sets_status).select("loan_id", "event_ts", "update_id", "new_status")
    steps = changes.join(loans.select("loan_id", "loan_grade", "loan_status"), "loan_id")
    before = F.lag("new_status").over(Window.partitionBy("loan_id").orderBy("event_ts", "update_id"))
    steps = steps.select("loan_id", "loan_grade", F.coalesce(before, "loan_status").alias("from_status"), F.col("new_status").alias("to_status"))
    moves = steps.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_loan = moves.groupBy("loan_grade", "from_status", "to_status", "loan_id").agg(F.count(F.lit(1)).alias("moves"))
    matrix = per_loan.groupBy("loan_grade", "from_status", "to_status").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("loans"))
    return matrix.withColumn("share_of_inflow", F.col("moves") / F.sum("moves").over(Window.partitionBy("to_status")))
