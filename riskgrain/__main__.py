"""Run a refresh or one of its stages: ``python -m riskgrain STAGE INPUT OUTPUT``, or ``spark-submit`` this file."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from riskgrain.plans import ingest, layers
from riskgrain.sources.lake import Lake

#: What each command does with (spark, input path, output path); each replaces its output and returns row counts.
STAGES = {
    "land": ("CSV files to the typed raw layer", ingest.land_csv),
    "clean": ("the raw layer to silver", lambda spark, raw, silver: layers.build_silver(spark.read.parquet(raw), silver)),
    "summarize": ("silver to gold", layers.build_gold),
    "export": ("gold to one CSV file", layers.export_gold),
    "refresh": ("CSV files to all layers of a lake", lambda spark, source, lake: ingest.refresh_from_csv(spark, source, Lake(lake))),
    "refresh-lines": ("a Parquet table of extract lines to all layers of a lake",
                      lambda spark, source, lake: ingest.refresh_from_extracts(spark, source, Lake(lake))),
}


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskgrain", description="Refresh a loan lake, whole or stage by stage.")
    stages = parser.add_subparsers(dest="stage", required=True)
    for name, (purpose, _) in STAGES.items():
        stage = stages.add_parser(name, help=purpose, description=f"From {purpose}.")
        stage.add_argument("input", help="path or URI to read")
        stage.add_argument("output", help="path or URI to write; what is there is replaced")
    options = parser.parse_args(args)
    spark = SparkSession.builder.appName(f"riskgrain {options.stage}").getOrCreate()
    for layer, rows in STAGES[options.stage][1](spark, options.input, options.output).items():
        print(f"{layer}\t{rows}")


if __name__ == "__main__":
    main()
