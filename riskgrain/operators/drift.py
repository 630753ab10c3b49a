"""How far the loans of each month have moved from those that the default model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrain.functions.values import band, month_start
from riskgrain.operators.portfolio import HISTORY_EDGES, INCOME_EDGES

STORED = ["loan_grade", "loan_intent", "person_home_ownership", "cb_person_default_on_file", "risk_bucket"]
BANDED = {
    "income_band": ("person_income", INCOME_EDGES),
    "history_band": ("cb_person_cred_hist_length", HISTORY_EDGES),
    "rate_band": ("loan_int_rate", (10, 15, 20)),
    "amount_band": ("loan_amnt", (10000, 15000, 20000)),
}
#: Smaller shares count as this much, so that a bin missing on one side has a finite weight.
LEAST_SHARE = 0.0001


def input_drift(silver: DataFrame, baseline_end: Column) -> DataFrame:
    """Per feature and UTC month from ``baseline_end`` on: the month's loans and its population stability index.

    The index compares the shares of a feature's bins with those before ``baseline_end``: the sum of
    (a - e) ln(a / e), 0 when nothing moved.  NULL is a bin.  Without baseline loans the index is NULL.
    """
    bins = {c: F.col(c) for c in STORED} | {c: band(source, edges).cast("string") for c, (source, edges) in BANDED.items()}
    month = F.when(F.col("application_ts") >= baseline_end, month_start("application_ts"))
    features = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("bin")) for name, value in bins.items()]))
    counts = silver.select(month.alias("month"), features.alias("f")).groupBy("f.feature", "f.bin", "month").agg(F.count(F.lit(1)).alias("n"))

    def total(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("n").alias("loans"))

    def share(n: str, loans: str) -> Column:
        return F.greatest(F.coalesce(F.col(n), F.lit(0)) / F.col(loans), F.lit(LEAST_SHARE))

    def term(a: Column, e: Column) -> Column:
        return (a - e) * F.log(a / e)

    before, after = counts.where("month is null"), counts.where("month is not null")
    base = before.join(total(before, "feature").withColumnRenamed("loans", "all"), "feature").select(
        F.col("feature").alias("of"), F.col("bin").alias("base_bin"), share("n", "all").alias("e"))
    base = base.withColumn("if_gone", term(F.lit(LEAST_SHARE), F.col("e")))
    gone = base.groupBy(F.col("of").alias("feature")).agg(F.sum("if_gone").alias("all_gone"))

    # Bins of the baseline that a month lacks: all of them less those it has.
    months = after.join(total(after, "feature", "month"), ["feature", "month"])
    both = months.join(base, F.expr("feature = of and bin <=> base_bin"), "left").select(
        "feature", "month", "loans", term(share("n", "loans"), F.coalesce("e", F.lit(LEAST_SHARE))).alias("moved"),
        F.coalesce("if_gone", F.lit(0.0)).alias("here"))
    psi = both.groupBy("feature", "month", "loans").agg(F.sum("moved").alias("moved"), F.sum("here").alias("here")).join(gone, "feature", "left")
    index = F.col("moved") + F.col("all_gone") - F.col("here")
    return psi.select("feature", "month", "loans", F.when(index < 0, 0.0).otherwise(index).alias("psi"))
