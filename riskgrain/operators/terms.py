"""What loan contracts imply: default over the full term and the run-off of the book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.values import months_between_utc
from riskgrain.operators.timeseries import first_default_events
from riskgrain.operators.updates import typed_changes

MAX_TERM = 600


def contracts(terms: DataFrame, usable: Column | None = None) -> DataFrame:
    """Per loan, the term and first due date of its last signed contract with a term of 1 to ``MAX_TERM`` months.

    ``usable`` leaves out further contracts before the last one is chosen.
    """
    valid = F.col("term_months").between(1, MAX_TERM)
    valid = valid if usable is None else valid & usable
    last = F.max(F.struct("signed_on", "term_months", "first_due_on")).alias("last")
    return terms.where(valid).groupBy("loan_id").agg(last).select("loan_id", "last.term_months", "last.first_due_on")


def lifetime_curve(loans: DataFrame, updates: DataFrame, terms: DataFrame) -> DataFrame:
    """Per grade, term and month on book: loans at risk, defaults, default rate and the share defaulted so far.

    A loan is at risk from its application's month until it defaults, is withdrawn, reaches its term
    or observation ends, with the month of the last change of any loan; the month of leaving is included.  Without
    changes nothing is observed.  The share
    defaulted is the product-limit estimate, which allows for loans that left early.  Loans are counted by the
    month they leave in, so nothing grows with loans x months.
    """
    withdrawn = typed_changes(updates).where("kind = 'WITHDRAW'").groupBy("loan_id").agg(F.min("event_ts").alias("exit_ts"))
    observed_to = updates.select(F.max("event_ts")).scalar()
    rows = loans.select("loan_id", "loan_grade", "application_ts").join(contracts(terms), "loan_id")
    rows = rows.join(first_default_events(updates), "loan_id", "left").join(withdrawn, "loan_id", "left")

    def month(event: str) -> Column:
        return F.greatest(months_between_utc(event, "application_ts"), F.when(F.col(event).isNotNull(), F.lit(0)))

    rows = rows.select("loan_grade", "term_months", month("default_ts").alias("default_month"), month("exit_ts").alias("exit_month"),
                       months_between_utc(observed_to, "application_ts").alias("observed"))
    rows = rows.withColumn("last_month", F.least("term_months", "observed", "exit_month", "default_month")).where("observed >= 0")
    leaving = rows.groupBy("loan_grade", "term_months", "last_month").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("default_month") == F.col("last_month")).alias("defaults"))

    # Between two months in which loans leave, the number at risk stays the same.
    curve = Window.partitionBy("loan_grade", "term_months").orderBy("last_month")
    steps = leaving.withColumns({
        "at_risk": F.sum("loans").over(curve.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        "from_month": F.coalesce(F.lag("last_month").over(curve) + 1, F.lit(0)),
    })
    months = steps.select("*", F.explode(F.sequence("from_month", "last_month")).alias("month_on_book"))
    months = months.withColumn("defaults", F.when(F.col("month_on_book") == F.col("last_month"), F.col("defaults")).otherwise(0))
    months = months.withColumn("default_rate", F.col("defaults") / F.col("at_risk"))
    so_far = Window.partitionBy("loan_grade", "term_months").orderBy("month_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "loan_grade", "term_months", F.col("month_on_book").cast(T.IntegerType()), "at_risk", F.col("defaults").cast(T.LongType()), "default_rate",
        (1 - F.product(1 - F.col("default_rate")).over(so_far)).alias("cumulative_default_rate"),
    )


def runoff(silver: DataFrame, terms: DataFrame) -> DataFrame:
    """Loans on the book and principal outstanding per grade at each month end until the last loan is due.

    Loans are repaid in equal monthly instalments.  They are on the book from the end of the month before the
    first one is due.  Amounts above 0, rates from 0 to 100 and contracts with a due date count.  Loans with the same
    grade, start, term and rate run off alike, so they are added up before their months are spelled out.
    """
    rows = silver.where("loan_amnt > 0 and loan_int_rate between 0 and 100").join(contracts(terms, F.col("first_due_on").isNotNull()), "loan_id")
    first = F.add_months(F.trunc("first_due_on", "month"), -1).alias("first_month")
    amount = F.col("loan_amnt").cast(T.LongType())
    alike = rows.groupBy("loan_grade", first, F.col("term_months").alias("n"), (F.col("loan_int_rate") / 1200).alias("r")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(amount).alias("amount"),
        F.coalesce(F.sum(F.when(F.col("loan_status") == 1, amount)), F.lit(0)).alias("defaulted"))
    months = alike.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    paid = F.when(F.col("r") == 0, F.col("k") / F.col("n")).otherwise(F.expm1(F.col("k") * F.log1p("r")) / F.expm1(F.col("n") * F.log1p("r")))
    return months.groupBy(F.last_day(F.expr("add_months(first_month, k)")).alias("month_end"), "loan_grade").agg(
        F.sum("loans").alias("loans"), F.sum(F.col("amount") * (1 - paid)).alias("balance"),
        F.sum(F.col("defaulted") * (1 - paid)).alias("defaulted_balance"))
