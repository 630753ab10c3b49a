"""Portfolio and reporting jobs over silver and gold planned from loan_records.

Each takes (spark, tables_dir) and returns a DataFrame.  Silver and gold are
planned inline (see ``jobs.silver_of``); nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrain.operators import portfolio, reporting, sketches, timeseries
from riskgrain.operators.cleaning import clean_loans
from riskgrain.operators.summary import ranked_gold
from riskgrain.plans import layers
from riskgrain.plans.curation import latest_loans
from riskgrain.plans.jobs import gold_of, refresh_layers, silver_of
from riskgrain.schema import GOLD_COLUMNS, SEGMENT_KEYS, SILVER_COLUMNS
from riskgrain.sources import tables
from riskgrain.sources.lake import new_lake, write_layer


def default_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Grades ranked by default rate rebuilt from gold's counts."""
    return portfolio.default_rate_by(gold_of(spark, base), "loan_grade")


def default_by_intent(spark: SparkSession, base: str) -> DataFrame:
    """Loan purposes ranked by default rate rebuilt from gold's counts."""
    return portfolio.default_rate_by(gold_of(spark, base), "loan_intent")


def rate_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Mean, least and greatest interest rate per grade and risk bucket."""
    return portfolio.rate_profile(silver_of(spark, base))


def exposure_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Each gold segment's exposure, share, rank and cumulative share."""
    return portfolio.exposure_concentration(gold_of(spark, base))


def income_vs_risk(spark: SparkSession, base: str) -> DataFrame:
    """Loans, default rate and loan-to-income per income band."""
    return portfolio.income_vs_risk(silver_of(spark, base))


def monitoring_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Flagged segments with at least 30 loans, largest exposure first."""
    return portfolio.watchlist(gold_of(spark, base), min_loans=30)


def default_by_home_ownership(spark: SparkSession, base: str) -> DataFrame:
    """Default rate, exposure and mean rate by home ownership as stored."""
    return portfolio.breakdown(silver_of(spark, base), ["person_home_ownership"], with_rate=True)


def credit_history_risk(spark: SparkSession, base: str) -> DataFrame:
    """Default rate by prior default on file and credit-history band."""
    return portfolio.credit_history_risk(silver_of(spark, base))


def default_by_branch_region(spark: SparkSession, base: str) -> DataFrame:
    """Default rate and exposure per sales region and channel."""
    return portfolio.default_by_branch_region(silver_of(spark, base), tables.branches(spark, base))


def branch_exposure_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Exposure, share, default rate and rank per originating branch."""
    return portfolio.branch_exposure(silver_of(spark, base), tables.branches(spark, base))


def portfolio_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One-row portfolio headline."""
    silver = silver_of(spark, base)
    return portfolio.portfolio_kpis(silver, ranked_gold(silver))


def default_rate_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Grade x purpose matrix of rounded default rates."""
    return portfolio.default_rate_pivot(silver_of(spark, base))


def risk_summary_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Risk summary with grade-and-bucket, grade and portfolio subtotals."""
    return portfolio.risk_summary_rollup(silver_of(spark, base))


def amount_percentiles_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank quartiles and 90th percentile of loan amount per grade."""
    pct = portfolio.amount_percentiles(silver_of(spark, base))
    return pct.select(
        "loan_grade", "amount_count", "min_amount", F.col("p25"), "p50", "p75", "p90", "max_amount"
    )


def rate_outliers_within_grade(spark: SparkSession, base: str) -> DataFrame:
    """Loans whose rate is more than 3 deviations from their grade's mean."""
    return portfolio.rate_outliers(silver_of(spark, base))


def grade_sort_key(spark: SparkSession, base: str) -> DataFrame:
    gold = gold_of(spark, base)
    return gold.select(*SEGMENT_KEYS, reporting.grade_sort().alias("grade_sort"))


def risk_sort_key(spark: SparkSession, base: str) -> DataFrame:
    gold = gold_of(spark, base)
    return gold.select(*SEGMENT_KEYS, reporting.risk_sort().alias("risk_sort"))


def rate_band(spark: SparkSession, base: str) -> DataFrame:
    return reporting.rate_band(gold_of(spark, base))


def count_band(spark: SparkSession, base: str) -> DataFrame:
    return reporting.count_band(gold_of(spark, base))


def amount_band(spark: SparkSession, base: str) -> DataFrame:
    return reporting.amount_band(gold_of(spark, base))


def report_labels(spark: SparkSession, base: str) -> DataFrame:
    return reporting.report_labels(gold_of(spark, base))


def gold_reporting_table(spark: SparkSession, base: str) -> DataFrame:
    """Build the dashboard's reporting table from stored gold and write it, replacing the old one."""
    lake = new_lake(spark, "gold_reporting_table")
    refresh_layers(spark, base, lake)
    table = reporting.reporting_table(layers.read_gold(spark, lake.gold).select(*GOLD_COLUMNS))
    write_layer(table, lake.path("reporting"), by=None)
    return spark.read.parquet(lake.path("reporting"))


def monthly_segment_trend(spark: SparkSession, base: str) -> DataFrame:
    """Originations, defaults and exposure per application month and grade."""
    return timeseries.monthly_trend(silver_of(spark, base))


def branch_monthly_default_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly originations, defaults and exposure per branch, to watch the busiest channels."""
    return timeseries.branch_monthly_trend(silver_of(spark, base))


def rolling_90d_default_rate(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 90-day default rate per grade by application day."""
    return timeseries.rolling_default_rate(silver_of(spark, base), 90)


def vintage_default_curve(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative default rate per origination-month cohort by months on book."""
    return timeseries.vintage_curve(latest_loans(spark, base), tables.status_updates(spark, base))


def approx_distinct_loans_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Rows and estimated distinct loans per branch from the landed records."""
    est = sketches.approx_distinct(tables.loan_records(spark, base), "branch_id", "loan_id")
    return est.select("branch_id", "exact_rows", F.col("est_distinct").alias("est_distinct_loans"))


def approx_rate_quantiles_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of interest rate per grade over silver."""
    return sketches.approx_quantiles(silver_of(spark, base), ["loan_grade"], "loan_int_rate",
                                     [0.5, 0.9], ["p50_rate", "p90_rate"], "rate_count")


def approx_income_quantiles_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Approximate income quartiles per gold segment."""
    return sketches.approx_quantiles(silver_of(spark, base), SEGMENT_KEYS, "person_income",
                                     [0.25, 0.5, 0.75], ["p25_income", "p50_income", "p75_income"],
                                     "income_count")


def approx_top_branches(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter branches by landed rows, from mergeable bounded summaries."""
    top = sketches.heavy_hitters(tables.loan_records(spark, base), "branch_id", top=10)
    return top.select(F.col("key").alias("branch_id"), F.col("est_count").alias("est_rows"), "rank")


SAMPLE_SEED = 20240701


def stratified_sample_by_grade(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible 10% sample of silver drawn within each grade."""
    row_id = {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    silver = clean_loans(tables.read_table(spark, base, "loan_records").withColumns(row_id))
    return sketches.stratified_sample(silver, "loan_grade", 0.1, SAMPLE_SEED, list(row_id)).select(*SILVER_COLUMNS)


def branch_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Branches whose default rate of the last 90 days is more than a point above the portfolio's, on 30 loans or more."""
    return portfolio.branch_watchlist(silver_of(spark, base), tables.branches(spark, base))
