"""De-duplication, servicing changes and approximate operators against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from riskgrain.functions import measures
from riskgrain.operators import dedupe, sketches, updates
from riskgrain.plans import curation, reports
from riskgrain.sources.tables import loan_records, status_updates


@pytest.fixture(scope="module")
def raw_rows(sf01):
    return duckdb.sql(f"SELECT * FROM '{sf01}/loan_records.parquet'").fetchall()


def test_latest_version_per_loan(spark, sf01, raw_rows):
    best, copies = {}, Counter()
    for r in raw_rows:
        copies[r[0]] += 1
        key = (r[15], r[16])
        if r[0] not in best or key > (best[r[0]][15], best[r[0]][16]):
            best[r[0]] = r
    got = {r.loan_id: r for r in dedupe.latest_versions(loan_records(spark, sf01)).collect()}
    assert set(got) == set(best)
    for loan_id, r in list(best.items())[:2000]:
        g = got[loan_id]
        assert (g.source_file, g.copies) == (r[16], copies[loan_id])
        assert g.ingested_at.replace(tzinfo=None) == r[15].replace(tzinfo=None)


def test_apply_changes_is_idempotent_and_order_free(spark, sf01):
    base = curation.latest_loans(spark, sf01)
    changes = status_updates(spark, sf01)
    once = updates.apply_changes(base, changes)
    twice = updates.apply_changes(base, changes.unionByName(changes))
    shuffled = updates.apply_changes(base, changes.orderBy(F.rand(11)).repartition(5))
    rows = sorted(map(repr, once.collect()))
    assert rows == sorted(map(repr, twice.collect()))
    assert rows == sorted(map(repr, shuffled.collect()))


def test_apply_changes_brute_force(spark, sf01):
    ups = duckdb.sql(f"SELECT DISTINCT * FROM '{sf01}/loan_status_updates.parquet'").fetchall()
    by_loan = defaultdict(list)
    for u in ups:
        by_loan[u[1]].append(u)
    got = {r.loan_id: r for r in curation.current_loans(spark, sf01).collect()}
    base = {r.loan_id: r for r in curation.latest_loans(spark, sf01).collect()}
    for loan_id, b in base.items():
        changes = sorted((u for u in by_loan.get(loan_id, []) if u[4].strip().upper() in updates.APPLICABLE),
                         key=lambda u: (u[2], u[0]))
        if any(u[4].strip().upper() == "WITHDRAW" for u in changes):
            assert loan_id not in got
            continue
        status, rate = b.loan_status, b.loan_int_rate
        for u in changes:
            kind = u[4].strip().upper()
            if kind in ("STATUS", "CORRECTION") and u[5] is not None:
                status = u[5]
            if kind in ("RATE", "CORRECTION") and u[6] is not None and not math.isnan(u[6]):
                rate = u[6]
        g = got[loan_id]
        assert g.loan_status == status
        assert (g.loan_int_rate == rate) or (g.loan_int_rate != g.loan_int_rate and rate != rate)
        assert g.applied_updates == len(changes)


def test_approx_distinct_within_bounds(spark, sf01, raw_rows):
    exact = defaultdict(set)
    for r in raw_rows:
        exact[r[1]].add(r[0])
    for r in reports.approx_distinct_loans_by_branch(spark, sf01).collect():
        n = len(exact[r.branch_id])
        assert abs(r.est_distinct_loans - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_bounds(spark, sf01):
    silver = reports.silver_of(spark, sf01)
    rates = defaultdict(list)
    for r in silver.select("loan_grade", "loan_int_rate").collect():
        if r.loan_int_rate is not None:
            rates[r.loan_grade].append(r.loan_int_rate)
    for r in reports.approx_rate_quantiles_by_grade(spark, sf01).collect():
        values = sorted(rates[r.loan_grade])
        n = len(values)
        assert r.rate_count == n
        for q, v in ((0.5, r.p50_rate), (0.9, r.p90_rate)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert hi >= (q - 0.01) * n and lo + 1 <= (q + 0.01) * n + 1


def test_heavy_hitters_bounds(spark, sf01, raw_rows):
    counts = Counter(r[1] for r in raw_rows if r[1] is not None)
    n = sum(counts.values())
    got = {r.branch_id: r.est_rows for r in reports.approx_top_branches(spark, sf01).collect()}
    assert len(got) <= 10
    for branch, c in counts.items():
        if c > 0.05 * n:
            assert branch in got
    for branch, est in got.items():
        assert abs(est - counts[branch]) <= 0.005 * n


def test_heavy_hitters_with_tiny_capacity(spark):
    # A third of the values are one key; capacity 3 forces counters to be cut.
    values = [7] * 300 + list(range(1000, 1600))
    df = spark.createDataFrame([(v,) for v in values], "k long").repartition(4)
    top = {r.key: r.est_count for r in sketches.heavy_hitters(df, "k", top=3, capacity=3).collect()}
    assert 7 in top and abs(top[7] - 300) <= len(values) / 4


def test_means_of_values_too_large_for_decimals(spark):
    df = spark.createDataFrame([(1e25,), (3e25,), (None,)], "v double")
    got = df.select(measures.rounded_mean("v", 2, integral=False), measures.exact_mean("v")).first()
    assert tuple(got) == (2e25, 2e25)


def test_sample_does_not_depend_on_the_split_size(spark, sf01):
    sizes = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        sizes.append(sorted(map(repr, reports.stratified_sample_by_grade(spark, sf01).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sizes[0] == sizes[1]


def test_stratified_sample_is_reproducible_and_in_bounds(spark, sf01):
    a = sorted(map(repr, reports.stratified_sample_by_grade(spark, sf01).collect()))
    b = sorted(map(repr, reports.stratified_sample_by_grade(spark, sf01).collect()))
    assert a == b
    silver = reports.silver_of(spark, sf01)
    sizes = Counter(r.loan_grade for r in silver.select("loan_grade").collect())
    kept = Counter(r.loan_grade for r in reports.stratified_sample_by_grade(spark, sf01).select("loan_grade").collect())
    for grade, n in sizes.items():
        assert abs(kept[grade] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2
