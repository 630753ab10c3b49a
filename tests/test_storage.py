"""Lake storage: grade folders, overwrite, empty layers, CSV round trips and type standardising."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.__main__ import main
from riskgrain.functions.values import utc_timestamp
from riskgrain.operators.cleaning import clean_loans
from riskgrain.plans import incremental, layers
from riskgrain.schema import SILVER_COLUMNS
from riskgrain.sources import lake
from riskgrain.sources.tables import loan_records
from tests.conftest import normalized


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="riskgrain-storage-")


def test_silver_layout_and_static_overwrite(spark, sf001, folder):
    silver = os.path.join(folder, "silver")
    counts = layers.build_silver(loan_records(spark, sf001), silver)
    grades = sorted(d for d in os.listdir(silver) if d.startswith("loan_grade="))
    assert {"loan_grade=A", "loan_grade=G"} <= set(grades)
    assert layers.read_silver(spark, silver).count() == counts["cleaned"]
    only_a = loan_records(spark, sf001).where(F.col("loan_grade") == "A")
    layers.build_silver(only_a, silver)
    assert sorted(d for d in os.listdir(silver) if d.startswith("loan_grade=")) == ["loan_grade=A"]


def test_null_and_empty_grades_read_back_as_null(spark, folder):
    # Made-up rows with a missing and an empty grade.
    df = spark.createDataFrame([(1, None), (2, ""), (3, "B")], "id long, loan_grade string")
    path = os.path.join(folder, "grades")
    lake.write_layer(df, path)
    back = {r.id: r.loan_grade for r in spark.read.parquet(path).collect()}
    assert back == {1: None, 2: None, 3: "B"}


def test_empty_layer_reads_back_with_schema(spark, folder):
    path = os.path.join(folder, "empty")
    empty = spark.createDataFrame([], layers.SILVER_SCHEMA)
    lake.write_layer(empty, path)
    assert lake.scan_layer(spark, path, schema=layers.SILVER_SCHEMA).count() == 0


def test_export_is_one_file_in_position_order(spark, sf001, folder):
    root = lake.Lake(folder)
    layers.build_silver(loan_records(spark, sf001), root.silver)
    layers.build_gold(spark, root.silver, root.gold)
    layers.export_gold(spark, root.gold, root.export)
    parts = [f for f in os.listdir(root.export) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(root.export, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",")[0] == "risk_bucket" and lines[0].split(",")[-1] == "loan_grade"
    gold = layers.read_gold(spark, root.gold).orderBy("position").collect()
    back = layers.read_exported(spark, root.export).orderBy("position").collect()
    assert [(r.loan_grade, r.risk_bucket, r.loan_intent, r.total_loans) for r in gold] == [
        (r.loan_grade, r.risk_bucket, r.loan_intent, r.total_loans) for r in back
    ]


def test_land_missing_source_leaves_raw_zone(spark, sf001, folder):
    raw = os.path.join(folder, "raw")
    lake.land_table(spark, f"{sf001}/loan_feed_lines.parquet", raw)
    before = spark.read.parquet(raw).count()
    with pytest.raises(Exception):
        lake.land_table(spark, os.path.join(folder, "missing.parquet"), raw)
    assert spark.read.parquet(raw).count() == before


def test_export_keeps_empty_strings_quotes_and_line_breaks(spark, folder):
    # Made-up values that a CSV file must quote.
    rows = [(1, ""), (2, None), (3, "two\nlines"), (4, 'a "quoted" word, and a comma'), (5, " spaces "), (6, "back\\slash")]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])
    path = os.path.join(folder, "export")
    lake.export_csv(spark.createDataFrame(rows, schema), path, order=["id"])
    assert sorted(map(tuple, lake.read_export(spark, path, schema).collect())) == rows


def test_refresh_from_csv_files_by_command(spark, folder):
    # Made-up loans in two files without branch, time and notes.
    header = "person_age,person_income,loan_grade,loan_intent,loan_amnt,loan_int_rate,loan_status,loan_percent_income,person_emp_length"
    source = os.path.join(folder, "csv")
    os.makedirs(source)
    for name, lines in (("a", ["30,1000,A,MEDICAL,100,10.5,0,0.1,2", "40,2000,A,MEDICAL,300,,1,0.1,"]), ("b", ["17,1,B,MEDICAL,5,1,0,0.1,1"])):
        with open(os.path.join(source, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([header, *lines]) + "\n")
    root = lake.Lake(os.path.join(folder, "lake"))
    main(["refresh", source, root.root])
    gold = layers.read_exported(spark, root.export).collect()
    assert [(r.loan_grade, r.total_loans, r.total_loan_amount, r.avg_interest_rate) for r in gold] == [("A", 2, 400, 10.5)]


def test_stopped_refresh_is_run_again(spark, sf001, folder, monkeypatch):
    loans, root = loan_records(spark, sf001), lake.Lake(folder)
    early = loans.where(F.col("ingested_at") < utc_timestamp("2024-07-01 00:00:00"))
    incremental.refresh_silver(spark, early, root)
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_silver(spark, loans, root)
    assert incremental.read_silver(spark, root).count() == clean_loans(early).count()
    assert incremental.refresh_silver(spark, loans, root)["run"] == 1
    assert normalized(incremental.read_silver(spark, root).collect()) == normalized(clean_loans(loans).select(*SILVER_COLUMNS).collect())
    scan = incremental.new_rows(spark, loans, root, 2)
    assert scan.count() == 0


def test_only_missing_folders_read_as_empty(spark, folder):
    assert lake.read_or_empty(spark, os.path.join(folder, "none"), layers.GOLD_SCHEMA).count() == 0
    path = os.path.join(folder, "broken.parquet")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("not a Parquet file")
    with pytest.raises(Exception, match="broken.parquet"):
        lake.read_or_empty(spark, path, layers.GOLD_SCHEMA).collect()
