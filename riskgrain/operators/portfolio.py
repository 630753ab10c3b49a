"""Portfolio questions answered from silver and gold.

Rates are rebuilt from counts (sum of defaults over loans), never by
averaging segment rates.  Every breakdown is one grouped aggregation with
map-side partial aggregation; global orderings run only on aggregated results
whose size is bounded by the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.measures import exact_mean, rounded_rate_pct
from riskgrain.functions.values import band, utc_date
from riskgrain.operators.joins import lookup_join
from riskgrain.operators.summary import with_position
from riskgrain.schema import GOLD_COLUMNS, INTENTS, SEGMENT_KEYS

INCOME_EDGES = (40000, 60000, 100000)
HISTORY_EDGES = (5, 10)


def loans() -> Column:
    return F.count(F.lit(1))


def defaulted() -> Column:
    """Sum of loan_status (a 2 counts twice); NULL when every status is NULL."""
    return F.sum(F.col("loan_status").cast(T.LongType()))


def default_rate_pct(status: Column | None = None) -> Column:
    """100 x mean of the non-null statuses, unrounded; NULL without statuses."""
    s = F.col("loan_status") if status is None else status
    n = F.count(s)
    return F.when(n > 0, F.sum(s.cast(T.LongType())).cast(T.DoubleType()) * 100.0 / n)


def exposure() -> Column:
    return F.sum(F.col("loan_amnt").cast(T.LongType()))


def default_rate_by(gold: DataFrame, key: str) -> DataFrame:
    """Loans, defaults, rebuilt rate, exposure and rank per value of one gold key."""
    agg = gold.groupBy(key).agg(
        F.sum("total_loans").alias("total_loans"),
        F.coalesce(F.sum("defaulted_loans"), F.lit(0)).cast(T.LongType()).alias("defaulted_loans"),
        F.sum("total_loan_amount").alias("exposure"),
    )
    agg = agg.withColumn(
        "default_rate_pct", F.col("defaulted_loans").cast(T.DoubleType()) * 100.0 / F.col("total_loans")
    )
    ranked = with_position(
        agg, [F.col("default_rate_pct").desc_nulls_last(), F.col(key).asc_nulls_last()], "rate_rank"
    )
    return ranked.select(key, "total_loans", "defaulted_loans", "default_rate_pct", "exposure", "rate_rank")


def rate_profile(silver: DataFrame, keys: Sequence[str] = ("loan_grade", "risk_bucket")) -> DataFrame:
    """Loans and the mean, least and greatest interest rate per segment (filled rates count)."""
    return silver.groupBy(*keys).agg(
        loans().alias("loans"),
        F.count("loan_int_rate").alias("rate_count"),
        exact_mean("loan_int_rate").alias("avg_rate"),
        F.min("loan_int_rate").alias("min_rate"),
        F.max("loan_int_rate").alias("max_rate"),
    )


def exposure_concentration(gold: DataFrame) -> DataFrame:
    """Each gold segment's exposure, share of the total, rank and cumulative share."""
    ranked = with_position(
        gold.select(*SEGMENT_KEYS, F.col("total_loan_amount").alias("exposure")),
        [F.col("exposure").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in SEGMENT_KEYS]],
        "exposure_rank",
    )
    total = Window.partitionBy()
    running = Window.orderBy("exposure_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_share = ranked.withColumn(
        "exposure_share", F.col("exposure").cast(T.DoubleType()) / F.sum("exposure").over(total)
    )
    return with_share.withColumn("cumulative_share", F.sum("exposure_share").over(running)).select(
        *SEGMENT_KEYS, "exposure", "exposure_share", "exposure_rank", "cumulative_share"
    )


def income_vs_risk(silver: DataFrame, edges: Sequence[float] = INCOME_EDGES) -> DataFrame:
    """Loans, default rate, mean loan-to-income and mean income per income band."""
    return (
        silver.withColumn("income_band", band("person_income", edges).cast(T.IntegerType()))
        .groupBy("income_band")
        .agg(
            loans().alias("loans"),
            defaulted().alias("defaulted_loans"),
            default_rate_pct().alias("default_rate_pct"),
            exact_mean("loan_percent_income").alias("avg_loan_percent_income"),
            exact_mean("person_income", integral=True).alias("avg_income"),
        )
    )


def watchlist(gold: DataFrame, min_loans: int = 30) -> DataFrame:
    """Flagged segments with at least ``min_loans`` loans, largest exposure first."""
    kept = gold.where(F.col("high_default_flag") & (F.col("total_loans") >= min_loans))
    order = [F.col("total_loan_amount").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in SEGMENT_KEYS]]
    return with_position(kept.select(*GOLD_COLUMNS), order)


def breakdown(silver: DataFrame, keys: Sequence[str | Column], *, with_exposure: bool = True,
              with_rate: bool = False) -> DataFrame:
    """Loans, defaults, default rate (and exposure, mean rate) per group of ``keys``."""
    measures = [loans().alias("loans"), defaulted().alias("defaulted_loans"),
                default_rate_pct().alias("default_rate_pct")]
    if with_exposure:
        measures.append(exposure().alias("exposure"))
    if with_rate:
        measures.append(exact_mean("loan_int_rate").alias("avg_rate"))
    return silver.groupBy(*keys).agg(*measures)


def credit_history_risk(silver: DataFrame, edges: Sequence[float] = HISTORY_EDGES) -> DataFrame:
    """Default rate by prior default on file and credit-history band."""
    banded = silver.withColumn("history_band", band("cb_person_cred_hist_length", edges).cast(T.IntegerType()))
    return breakdown(banded, ["cb_person_default_on_file", "history_band"], with_exposure=False)


def default_by_branch_region(silver: DataFrame, branches: DataFrame) -> DataFrame:
    """Loans, defaults, exposure and branches seen per sales region and channel.

    The branch list is a small dimension: the join broadcasts it after a size
    check.  Loans whose branch is unknown keep NULL region and channel.
    """
    joined = lookup_join(silver, branches.select("branch_id", "region", "channel"), ["branch_id"], "left")
    return joined.groupBy("region", "channel").agg(
        loans().alias("loans"),
        defaulted().alias("defaulted_loans"),
        default_rate_pct().alias("default_rate_pct"),
        exposure().alias("exposure"),
        F.countDistinct("branch_id").alias("branches_seen"),
    )


def branch_exposure(silver: DataFrame, branches: DataFrame) -> DataFrame:
    """Exposure, share, default rate and rank per originating branch."""
    per_branch = silver.groupBy("branch_id").agg(
        loans().alias("loans"), exposure().alias("exposure"), default_rate_pct().alias("default_rate_pct")
    )
    named = lookup_join(per_branch, branches.select("branch_id", "branch_name", "region", "channel"),
                        ["branch_id"], "left")
    ranked = with_position(
        named, [F.col("exposure").desc_nulls_last(), F.col("branch_id").asc_nulls_last()], "exposure_rank"
    )
    share = F.col("exposure").cast(T.DoubleType()) / F.sum("exposure").over(Window.partitionBy())
    return ranked.withColumn("exposure_share", share).select(
        "branch_id", "branch_name", "region", "channel", "loans", "exposure", "exposure_share",
        "default_rate_pct", "exposure_rank",
    )


def portfolio_kpis(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One-row headline over silver, with the flagged segments of gold."""
    flagged = gold.where(F.col("high_default_flag"))
    head = silver.agg(
        loans().alias("loans"),
        defaulted().alias("defaulted_loans"),
        default_rate_pct().alias("default_rate_pct"),
        exposure().alias("exposure"),
        exact_mean("loan_int_rate").alias("avg_rate"),
    )
    return head.withColumn("flagged_segments", flagged.select(F.count(F.lit(1))).scalar()).withColumn(
        "flagged_exposure",
        flagged.select(F.coalesce(F.sum("total_loan_amount"), F.lit(0)).cast(T.LongType())).scalar(),
    )


def default_rate_pivot(silver: DataFrame, intents: Sequence[str] = INTENTS) -> DataFrame:
    """Grade x purpose matrix of rounded default rates, one column per documented purpose.

    Conditional aggregation: every cell is computed in the same single pass.
    """
    cells = [
        rounded_rate_pct(F.when(F.col("loan_intent") == F.lit(i), F.col("loan_status"))).alias(i.lower())
        for i in intents
    ]
    return silver.groupBy("loan_grade").agg(*cells, rounded_rate_pct().alias("all_intents"))


def risk_summary_rollup(silver: DataFrame) -> DataFrame:
    """Subtotals by segment, grade and bucket, grade, and portfolio in one table.

    ``level`` counts the grouped keys (3 = segment, 0 = portfolio); a stored NULL
    key stays its own group and is told apart from a rolled-up key by the level.
    """
    agg = silver.rollup(*SEGMENT_KEYS).agg(
        F.grouping_id().alias("_gid"),
        loans().alias("total_loans"),
        defaulted().alias("defaulted_loans"),
        default_rate_pct().alias("default_rate_pct"),
        exposure().alias("exposure"),
    )
    # grouping_id bits are set for rolled-up keys: 0 -> level 3, 1 -> 2, 3 -> 1, 7 -> 0.
    level = (F.lit(3) - (F.col("_gid").bitwiseAND(1) + F.shiftright("_gid", 1).bitwiseAND(1)
                         + F.shiftright("_gid", 2).bitwiseAND(1))).cast(T.IntegerType())
    return agg.select(level.alias("level"), *SEGMENT_KEYS, "total_loans", "defaulted_loans",
                      "default_rate_pct", "exposure")


def amount_percentiles(silver: DataFrame, key: str = "loan_grade", value: str = "loan_amnt",
                       points: Sequence[int] = (25, 50, 75, 90)) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``key``.

    pN is the least value v with at least N% of the values <= v.  Values are
    first counted per (key, value), so a key with most of the rows is reduced to
    its distinct values before the per-key cumulative window; the test
    100 x cumulative >= N x n is exact integer arithmetic.
    """
    counts = silver.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(key))
    )
    pcts = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(f"p{p}") for p in points]
    per_key = cum.groupBy(key).agg(
        F.max("_n").alias("amount_count"), F.min(value).alias("min_amount"), *pcts,
        F.max(value).alias("max_amount"),
    )
    keys = silver.select(key).distinct()
    return lookup_join(keys, per_key, [key], "left", null_safe=True).select(
        key, "amount_count", "min_amount", *[f"p{p}" for p in points], "max_amount"
    )


def rate_outliers(silver: DataFrame, key: str = "loan_grade", value: str = "loan_int_rate",
                  z_limit: float = 3.0) -> DataFrame:
    """Rows whose value is more than ``z_limit`` population deviations from their group mean.

    Group statistics are aggregated first and joined back (broadcast after a size
    check), so a group holding most rows is never gathered in one task.
    """
    stats = silver.where(F.col(value).isNotNull()).groupBy(key).agg(
        exact_mean(value).alias("grade_mean"), F.stddev_pop(value).alias("grade_std")
    )
    joined = lookup_join(silver.select("loan_id", key, value), stats, [key], "inner", null_safe=True)
    dev = F.col(value) - F.col("grade_mean")
    return joined.where(
        F.col(value).isNotNull() & (F.col("grade_std") > 0) & (F.abs(dev) > F.lit(z_limit) * F.col("grade_std"))
    ).select("loan_id", key, value, "grade_mean", "grade_std", (dev / F.col("grade_std")).alias("z"))


def branch_watchlist(silver: DataFrame, branches: DataFrame, days: int = 90, margin: float = 1.0, min_loans: int = 30) -> DataFrame:
    """Branches with a default rate more than ``margin`` points above the portfolio's over the last ``days`` days.

    The days end at the latest application.  Rates are unrounded percentages of the loans with a
    known status; the portfolio's covers loans without a branch as well.  Only branches with at
    least ``min_loans`` loans in that time are listed, the highest rate first.  The windows run over
    one row per branch.
    """
    dated = silver.select("branch_id", "loan_status", utc_date("application_ts").alias("day"))
    as_of = dated.select(F.max("day")).scalar()
    per_branch = dated.where((F.col("day") > F.date_sub(as_of, days)) & (F.col("day") <= as_of)).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("window_loans"), F.sum(F.col("loan_status").cast("long")).alias("window_defaults"),
        F.count("loan_status").alias("_known"),
    )
    everything = Window.partitionBy()
    rate = F.try_divide(100.0 * F.col("window_defaults"), F.col("_known"))
    portfolio_rate = F.try_divide(100.0 * F.sum("window_defaults").over(everything), F.sum("_known").over(everything))
    rated = per_branch.withColumns({"branch_rate_pct": rate, "portfolio_rate_pct": portfolio_rate})
    rated = rated.withColumn("excess_pct", F.col("branch_rate_pct") - F.col("portfolio_rate_pct"))
    listed = rated.where(F.col("branch_id").isNotNull() & (F.col("window_loans") >= min_loans) & (F.col("excess_pct") > margin))
    ranked = listed.withColumn("watch_rank", F.row_number().over(Window.orderBy(F.desc("branch_rate_pct"), "branch_id")))
    names = branches.select("branch_id", "branch_name", "region", "channel").dropDuplicates(["branch_id"])
    return ranked.join(names, "branch_id", "left").select(
        "branch_id", "branch_name", "region", "channel", as_of.alias("as_of"), "window_loans", "window_defaults",
        "branch_rate_pct", "portfolio_rate_pct", "excess_pct", "watch_rank",
    )
