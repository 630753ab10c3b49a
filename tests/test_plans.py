"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from riskgrain.plans import jobs, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_age_filter_pushed_and_columns_pruned(spark, sf01):
    plan = plan_text(jobs.global_mean_rate(spark, sf01))
    assert "PushedFilters: [IsNotNull(person_age), GreaterThanOrEqual(person_age,18), LessThanOrEqual(person_age,100)" in plan
    scan_schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan_schemas and all("officer_notes" not in s and "source_file" not in s for s in scan_schemas)


def test_gold_plan_is_one_partial_and_final_aggregation_without_python(spark, sf01):
    plan = plan_text(jobs.gold_of(spark, sf01))
    assert "HashAggregate" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_branch_join_broadcasts_checked_dimension(spark, sf01):
    plan = plan_text(reports.default_by_branch_region(spark, sf01))
    assert "BroadcastHashJoin" in plan


LAZY_JOBS = [
    (jobs, ["global_mean_rate", "top_segments"]),
    (reports, ["default_by_grade", "default_by_intent", "rate_by_segment", "exposure_concentration",
               "income_vs_risk", "monitoring_watchlist", "default_by_home_ownership", "credit_history_risk",
               "default_by_branch_region", "branch_exposure_concentration", "portfolio_kpis", "default_rate_pivot",
               "risk_summary_rollup", "amount_percentiles_by_grade", "rate_outliers_within_grade",
               "monthly_segment_trend", "branch_monthly_default_trend", "rolling_90d_default_rate",
               "vintage_default_curve", "approx_distinct_loans_by_branch", "approx_rate_quantiles_by_grade",
               "approx_income_quantiles_by_segment", "stratified_sample_by_grade", "report_labels"]),
]


def test_no_cross_products_or_python_rows_in_lazy_jobs(spark, sf01):
    for module, names in LAZY_JOBS:
        for name in names:
            plan = plan_text(getattr(module, name)(spark, sf01))
            for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
                assert node not in plan, (name, node)


def test_latest_rows_shuffle_each_loan_once(spark, sf01):
    """Whole rows move in one exchange, partly aggregated; nothing removes repeated rows before."""
    from riskgrain.operators.dedupe import latest_rows

    plan = latest_rows(spark.read.parquet(f"{sf01}/loan_records.parquet"))._jdf.queryExecution().sparkPlan().toString()
    full = spark.read.parquet(f"{sf01}/loan_records.parquet")
    executed = latest_rows(full)._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == 1 and "Window" not in plan


def test_lookup_joins_start_no_job(spark):
    from riskgrain.operators.joins import lookup_join

    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lookup", "lookup join")
    joined = lookup_join(spark.range(100), spark.range(10), ["id"])
    assert not tracker.getJobIdsForGroup("lookup")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert joined.count() == 100
