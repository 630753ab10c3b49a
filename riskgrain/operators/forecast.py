"""The mix of loan statuses to expect, from how loans moved between month ends so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrain.functions.values import utc_date

WITHDRAWN = "withdrawn"
#: Stands for a null status where states are told apart by their text.
NO_STATUS = ""


def _month(ts: str) -> Column:
    return F.year(utc_date(ts)) * 12 + F.month(utc_date(ts))


def month_end_states(history: DataFrame, last: Column) -> DataFrame:
    """(loan_id, state, first, until): the state that each loan had at its month ends, up to month ``last``.

    ``history`` is that of ``history.state_history``.  A row covers all month ends from ``first`` to
    ``until``, counted as year x 12 + month, so a loan has at most one row per month.  Periods without a month end
    are left out; from the end of its history on, a loan is withdrawn.
    """
    ends = history.groupBy("loan_id").agg(F.max(F.struct("period", "valid_to")).alias("end")).where("end.valid_to is not null")
    held = history.select("loan_id", F.coalesce(F.col("loan_status").cast("string"), F.lit(NO_STATUS)).alias("state"),
                          _month("valid_from").alias("first"), F.coalesce(_month("valid_to") - 1, last).alias("until"))
    gone = ends.select("loan_id", F.lit(WITHDRAWN).alias("state"), _month("end.valid_to").alias("first"), last.alias("until"))
    return held.union(gone).withColumn("until", F.least("until", last)).where(F.col("first") <= F.col("until"))


def _apply_chances(months: int):
    def mixes(moves: pd.DataFrame) -> pd.DataFrame:
        """Months 0 to ``months`` of one grade; ``moves`` has a row per pair of states."""
        states = sorted({*moves["from_state"], *moves["to_state"]})
        at = {s: i for i, s in enumerate(states)}
        steps, mix = np.zeros((len(states), len(states))), np.zeros(len(states))
        for a, b, n, loans in moves[["from_state", "to_state", "steps", "loans"]].itertuples(index=False):
            steps[at[a], at[b]] += n
            mix[at[a]] += loans
        still = steps.sum(axis=1) == 0
        steps[still, still] = 1
        chances, total, out = steps / steps.sum(axis=1, keepdims=True), mix.sum(), []
        for month in range(months + 1 if total else 0):
            out += [(moves["loan_grade"].iloc[0], month, s, n / total, n) for s, n in zip(states, mix, strict=True) if n > 0]
            mix = mix @ chances
        return pd.DataFrame(out, columns=["loan_grade", "months_ahead", "state", "share", "expected_loans"])

    return mixes


def status_forecast(loans: DataFrame, history: DataFrame, last: Column, months: int = 12) -> DataFrame:
    """Share of each grade's loans in each state at the end of month ``last`` and of the ``months`` after it.

    A Markov chain per grade: the chance of a move is its share of all steps between consecutive month ends that
    started from the same state.  A state that no step has started from keeps its loans.  ``loans`` gives the grade
    of each loan_id.
    """
    states = month_end_states(history, last).join(loans.select("loan_id", "loan_grade"), "loan_id")
    later = F.lead("state").over(Window.partitionBy("loan_id").orderBy("first"))
    stays = F.struct(F.col("state").alias("to_state"), (F.col("until") - F.col("first")).cast("long").alias("steps"), (F.col("until") == last).cast("long").alias("loans"))
    moves = F.struct(F.coalesce("later", "state").alias("to_state"), F.col("later").isNotNull().cast("long").alias("steps"), F.lit(0).cast("long").alias("loans"))
    steps = states.withColumn("later", later).select("loan_grade", F.col("state").alias("from_state"), F.inline(F.array(stays, moves)))
    steps = steps.groupBy("loan_grade", "from_state", "to_state").agg(F.sum("steps").alias("steps"), F.sum("loans").alias("loans"))
    mixes = steps.groupBy("loan_grade").applyInPandas(_apply_chances(months), "loan_grade string, months_ahead int, state string, share double, expected_loans double")
    return mixes.withColumn("state", F.nullif("state", F.lit(NO_STATUS)))


def last_month(updates: DataFrame) -> Column:
    """The month of the latest servicing change, as one value for ``status_forecast``."""
    return updates.select(F.max(_month("event_ts"))).scalar()
