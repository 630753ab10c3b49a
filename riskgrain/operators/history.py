"""The states that loans have been in, from servicing changes ordered by when they took effect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.operators.ordered import last_before, numbered
from riskgrain.operators.updates import typed_changes


def _sets(value: str, kinds: list[str]) -> Column:
    return F.col("kind").isin(kinds) & F.col(value).isNotNull()


def sets_status() -> Column:
    return _sets("new_status", ["STATUS", "CORRECTION"])


def sets_rate() -> Column:
    return _sets("new_int_rate", ["RATE", "CORRECTION"])


def state_history(loans: DataFrame, updates: DataFrame, stored: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """One row per loan and longest period in which its status and rate stayed the same.

    ``loans`` has one row per loan; its status and rate hold from the application on.  Changes dated
    before it count from there.  ``valid_to`` is exclusive and NULL while the period is open.  A
    withdrawal ends the history; loans withdrawn by their application have none.  Of several
    changes at one instant only the outcome counts, so no period is empty.

    Steps that later ones read more than once go through ``stored``, which gets a name for each and
    may write them and read them back, so that they are not worked out again every time.
    """
    changes = stored(typed_changes(updates), "changes")
    ended = changes.where("kind = 'WITHDRAW'").groupBy("loan_id").agg(F.min("event_ts").alias("ended"))
    base = loans.select("loan_id", "application_ts", "loan_status", "loan_int_rate").join(ended, "loan_id", "left")
    base = stored(base.where("ended is null or ended > application_ts"), "loans")

    def state(value: str, counts: Column) -> Column:
        return F.when(counts, F.struct("event_ts", "update_id", F.col(value).alias("v")))

    # The application's values have no event, which orders them before any change of the same instant.
    no_event = [F.lit(None).cast(T.TimestampType()).alias("event_ts"), F.lit(None).cast(T.LongType()).alias("update_id")]
    starts = base.select("loan_id", F.col("application_ts").alias("at"), "ended", *no_event, F.col("loan_status").alias("new_status"), F.col("loan_int_rate").alias("new_int_rate"))
    starts = starts.select("loan_id", "at", "ended", state("new_status", F.lit(True)).alias("status"), state("new_int_rate", F.lit(True)).alias("rate"))
    sets = changes.join(base.select("loan_id", "application_ts", "ended"), "loan_id").withColumn("at", F.greatest("event_ts", "application_ts"))
    sets = sets.where((sets_status() | sets_rate()) & (F.col("ended").isNull() | (F.col("at") < F.col("ended"))))
    sets = sets.select("loan_id", "at", "ended", state("new_status", sets_status()).alias("status"), state("new_int_rate", sets_rate()).alias("rate"))
    moments = starts.union(sets).groupBy("loan_id", "at").agg(F.max("ended").alias("ended"), F.max("status").alias("status"), F.max("rate").alias("rate"))
    moments = stored(moments, "moments")

    steps = last_before(moments, "loan_id", ["at"], {"old_status": F.col("status"), "old_rate": F.col("rate")})
    steps = steps.withColumns({"status": F.coalesce("status", "old_status"), "rate": F.coalesce("rate", "old_rate")})
    same = F.col("status.v").eqNullSafe(F.col("old_status.v")) & F.col("rate.v").eqNullSafe(F.col("old_rate.v"))
    begun = steps.where(F.col("old_status").isNull() | ~same).select("loan_id", "at", "ended", "status", "rate")
    periods = numbered(stored(begun, "periods"), "loan_id", "at")
    return periods.select(
        "loan_id", F.col("number").cast(T.IntegerType()).alias("period"), F.col("at").alias("valid_from"),
        F.coalesce("next_at", "ended").alias("valid_to"), F.col("status.v").cast(T.IntegerType()).alias("loan_status"),
        F.col("rate.v").alias("loan_int_rate"),
    )


def state_at(history: DataFrame, moment: Column) -> DataFrame:
    """The loans on the book at ``moment`` with the status and rate that they had then."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(
        "loan_id", "loan_status", "loan_int_rate")


def default_context(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Each change that made a loan default, with the status and rate in force just before it.

    ``loans`` has one row per loan.  ``rate_set_at`` is when the change took effect that had set the rate, NULL
    if the loan still had its first one.  A change that repeats status 1 is no new default.
    """
    changes = typed_changes(updates).where(sets_status() | sets_rate())
    changes = changes.join(loans.select("loan_id", "loan_status", "loan_int_rate"), "loan_id")
    seen = last_before(changes, "loan_id", ["event_ts", "update_id"], {
        "status": F.when(sets_status(), F.col("new_status")),
        "rate": F.when(sets_rate(), F.struct(F.col("new_int_rate").alias("v"), F.col("event_ts").alias("at"))),
    })
    before = F.coalesce("status", "loan_status").cast(T.IntegerType())
    defaults = seen.where(sets_status() & (F.col("new_status") == 1) & ~before.eqNullSafe(F.lit(1)))
    return defaults.select(
        "update_id", "loan_id", "event_ts", before.alias("status_before"),
        F.coalesce("rate.v", "loan_int_rate").alias("rate_before"), F.col("rate.at").alias("rate_set_at"),
    )
