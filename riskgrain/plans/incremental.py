"""Incremental raw-to-silver refresh: process newly landed files only.

Silver keeps rows whose rate was known in an append-only part and rows whose
rate must be filled in a part rewritten on every run, because the fill rate
is the mean over all kept rows so far and moves when new files land:

    silver/known/run=N/loan_grade=.../        rows with a landed rate (appended once)
    silver/filled_next/run=N/loan_grade=.../  all missing-rate rows refilled by run N
    state/kept/run=N/rate_known=.../          the run's new rows after the filters
    state/landings/run=N/                     the landings the run processed
    state/runs/run=N/                         its rate sums, written last, as one file

A landing is one (source_file, ingested_at): a file landed twice is two
landings.  Only those two columns are read of everything landed so far; full
rows are read from the time span of the new landings, once.  A run counts
from when its last file is there.  One that stops earlier is simply run again
under the same number, replacing what it wrote, so nothing is lost or doubled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.functions.measures import exact_sum
from riskgrain.operators.cleaning import bucket_risk, filter_valid, grade_as_stored, label_status, treat_nan_as_null
from riskgrain.plans.layers import SILVER_SCHEMA
from riskgrain.schema import LOAN_COLUMNS, LOAN_SCHEMA, SILVER_COLUMNS
from riskgrain.sources.lake import Lake, read_or_empty

LANDING = ["source_file", "ingested_at"]
LANDING_SCHEMA = T.StructType([LOAN_SCHEMA[c] for c in LANDING])
RUN_SCHEMA = T.StructType([T.StructField("rate_sum", T.DecimalType(38, 18)), T.StructField("rate_n", T.LongType())])
RUN_FIELD = T.StructField("run", T.IntegerType())
KEPT_SCHEMA = T.StructType([*LOAN_SCHEMA.fields, RUN_FIELD, T.StructField("rate_known", T.BooleanType())])


def _committed(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per finished run."""
    return read_or_empty(spark, lake.path("state/runs"), T.StructType([*RUN_SCHEMA.fields, RUN_FIELD]))


def _commit(spark: SparkSession, lake: Lake, run: int, rate_sum: Decimal | None, rate_n: int) -> None:
    one = spark.createDataFrame([(rate_sum, rate_n)], RUN_SCHEMA).coalesce(1)
    one.write.mode("overwrite").parquet(lake.path(f"state/runs/run={run}"))


def _same_landing(a: DataFrame, b: DataFrame) -> Column:
    return a["source_file"].eqNullSafe(b["source_file"]) & a["ingested_at"].eqNullSafe(b["ingested_at"])


def new_rows(spark: SparkSession, landed: DataFrame, lake: Lake, run: int) -> DataFrame:
    """The rows of landings that no run before ``run`` has processed; the landings are recorded as this run's."""
    landings = landed.select(*LANDING).distinct()
    if run:
        done = spark.read.schema(LANDING_SCHEMA).parquet(*[lake.path(f"state/landings/run={r}") for r in range(run)])
        landings = landings.join(done, _same_landing(landings, done), "left_anti")
    path = lake.path(f"state/landings/run={run}")
    landings.write.mode("overwrite").parquet(path)
    new = spark.read.schema(LANDING_SCHEMA).parquet(path)
    micros = F.unix_micros("ingested_at")
    span = new.agg(F.min(micros).alias("first"), F.max(micros).alias("last"), F.count_if(F.col("ingested_at").isNull()).alias("untimed")).first()
    # A plain range over one column, so that the scan skips files and row groups of earlier landings.
    within = F.lit(False) if span["first"] is None else F.col("ingested_at").between(*(F.timestamp_micros(F.lit(span[k])) for k in ("first", "last")))
    rows = landed.where(within | F.col("ingested_at").isNull() if span["untimed"] else within)
    return rows.join(new, _same_landing(rows, new), "left_semi").select(*LOAN_COLUMNS)


def refresh_silver(spark: SparkSession, landed: DataFrame, lake: Lake) -> dict[str, int]:
    """Bring ``lake``'s silver up to date with ``landed`` (every loan record landed so far)."""
    before = _committed(spark, lake).agg(F.max("run").alias("run"), F.sum("rate_sum").alias("s"), F.sum("rate_n").alias("n")).first()
    run = 0 if before["run"] is None else before["run"] + 1

    kept = filter_valid(treat_nan_as_null(new_rows(spark, landed, lake, run)))
    kept = kept.withColumn("rate_known", F.col("loan_int_rate").isNotNull())
    kept.write.mode("overwrite").partitionBy("rate_known").parquet(lake.path(f"state/kept/run={run}"))
    stored = spark.read.schema(KEPT_SCHEMA).parquet(lake.path("state/kept"))
    known = stored.where((F.col("run") == run) & F.col("rate_known"))
    _write_silver(known, lake.path(f"silver/known/run={run}"))

    sums = known.agg(exact_sum("loan_int_rate", integral=False).alias("s"), F.count("loan_int_rate").alias("n")).first()
    total_s, total_n = (before["s"] or 0) + (sums["s"] or 0), (before["n"] or 0) + sums["n"]
    mean = F.lit(None).cast(T.DoubleType())
    if total_n:
        mean = (F.lit(total_s).cast(T.DecimalType(38, 18)) / F.lit(total_n).cast(T.DecimalType(20, 0))).cast(T.DoubleType())
    missing = stored.where((F.col("run") <= run) & ~F.col("rate_known"))
    _write_silver(missing.withColumn("loan_int_rate", mean), lake.path(f"silver/filled_next/run={run}"))

    _commit(spark, lake, run, sums["s"], sums["n"])
    return {"run": run, "rate_n": total_n}


def _write_silver(rows: DataFrame, path: str) -> None:
    silver = grade_as_stored(bucket_risk(label_status(rows))).select(*SILVER_COLUMNS)
    silver.write.mode("overwrite").partitionBy("loan_grade").parquet(path)


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver as a full rebuild would give it: known-rate rows plus the latest refill."""
    last = _committed(spark, lake).agg(F.max("run")).first()[0]
    if last is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    known = spark.read.schema(SILVER_SCHEMA).option("basePath", lake.path("silver/known")).parquet(
        *[lake.path(f"silver/known/run={r}") for r in range(last + 1)]
    ).select(*SILVER_COLUMNS)
    filled = spark.read.schema(SILVER_SCHEMA).parquet(lake.path(f"silver/filled_next/run={last}"))
    return known.unionByName(filled.select(*SILVER_COLUMNS))
