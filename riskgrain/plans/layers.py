"""The layer jobs of a refresh: raw to silver, silver to gold, gold to CSV.

Each job reads its input layer, writes its output layer (replacing it) and
returns its row counts.  Counts of written Parquet come from the file footers,
so no extra pass over the data is spent on counting.  (Spark's ``observe``
would count during the write, but in a long-lived session it leaves state
that breaks later RDD-based steps such as ML evaluators, so it is not used.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.operators.cleaning import clean_loans
from riskgrain.operators.summary import gold_order, ranked_gold, with_position
from riskgrain.schema import GOLD_COLUMNS, LOAN_SCHEMA, SILVER_COLUMNS
from riskgrain.sources.lake import export_csv, read_export, scan_layer, write_layer

SILVER_SCHEMA = T.StructType(
    LOAN_SCHEMA.fields
    + [T.StructField("loan_status_label", T.StringType()), T.StructField("risk_bucket", T.StringType())]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("loan_grade", T.StringType()),
        T.StructField("risk_bucket", T.StringType()),
        T.StructField("loan_intent", T.StringType()),
        T.StructField("total_loans", T.LongType()),
        T.StructField("paid_loans", T.LongType()),
        T.StructField("defaulted_loans", T.LongType()),
        T.StructField("default_rate_pct", T.DoubleType()),
        T.StructField("avg_loan_amount", T.DoubleType()),
        T.StructField("total_loan_amount", T.LongType()),
        T.StructField("avg_interest_rate", T.DoubleType()),
        T.StructField("avg_person_income", T.DoubleType()),
        T.StructField("avg_loan_percent_income", T.DoubleType()),
        T.StructField("high_default_flag", T.BooleanType()),
        T.StructField("position", T.IntegerType()),
    ]
)

# The exported CSV: gold's columns with the grade last, as partitioned gold reads back.
EXPORT_COLUMNS = [c for c in GOLD_COLUMNS if c != "loan_grade"] + ["loan_grade"]
EXPORT_SCHEMA = T.StructType([GOLD_SCHEMA[c] for c in EXPORT_COLUMNS])


def build_silver(raw: DataFrame, silver_path: str, counted: bool = True) -> dict[str, int]:
    """Clean ``raw`` into silver at ``silver_path``; return raw and cleaned row counts.

    Both counts come from Parquet metadata: the raw table's and the written layer's.
    """
    raw_rows = raw.count() if counted else None
    write_layer(clean_loans(raw), silver_path, by="loan_grade", balance=True)
    if not counted:
        return {}
    return {"raw": raw_rows, "cleaned": read_silver(raw.sparkSession, silver_path).count()}


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver as stored, columns in table order (NULL and empty grades both read as NULL)."""
    return scan_layer(spark, silver_path, schema=SILVER_SCHEMA, columns=SILVER_COLUMNS)


def build_gold(spark: SparkSession, silver_path: str, gold_path: str, counted: bool = True) -> dict[str, int]:
    """Aggregate stored silver into gold, written by grade and sorted by position within it."""
    write_layer(ranked_gold(read_silver(spark, silver_path)), gold_path, by="loan_grade", sort_within=["position"])
    return {"gold": read_gold(spark, gold_path).count()} if counted else {}


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Gold as stored, the 13 columns in order plus ``position``."""
    return scan_layer(spark, gold_path, schema=GOLD_SCHEMA, columns=GOLD_COLUMNS + ["position"])


def export_gold(spark: SparkSession, gold_path: str, export_path: str, counted: bool = True) -> dict[str, int]:
    """Write stored gold as one headered CSV, grade last, lines in position order."""
    gold = read_gold(spark, gold_path)
    single = gold.coalesce(1).sortWithinPartitions("position").select(*EXPORT_COLUMNS)
    export_csv(single, export_path)
    return {"export": read_export(spark, export_path, EXPORT_SCHEMA).count()} if counted else {}


def read_exported(spark: SparkSession, export_path: str) -> DataFrame:
    """The exported CSV read back with gold's types; ``position`` is the data line number.

    Splits of one file are numbered in file order, so the increasing id follows
    the line order; the export is report-sized, so one sorted window is fine.
    """
    lines = read_export(spark, export_path, EXPORT_SCHEMA).withColumn(
        "_line", F.monotonically_increasing_id()
    )
    return with_position(lines, [F.col("_line")]).drop("_line")


def gold_view(gold: DataFrame) -> DataFrame:
    """Order a gold frame by position for display."""
    return gold.orderBy(*gold_order())
