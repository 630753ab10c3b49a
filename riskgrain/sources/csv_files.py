"""Headered CSV files whose columns may stand in any order, read as one typed table."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrain.sources.feed import standardize_types
from riskgrain.sources.lake import EMPTY_FIELD, EXPORT_OPTIONS

#: Records may hold line breaks, so a file is read by one task; a quoted empty field is text, an empty one is missing.
OPTIONS = EXPORT_OPTIONS | {"multiLine": True, "emptyValue": EMPTY_FIELD}
_NO_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$"


def timestamp(text: Column) -> Column:
    """A timestamp to the microsecond; one without a zone is UTC, and other text is NULL."""
    return F.when(text.rlike(_NO_ZONE), F.concat(text, F.lit("Z"))).otherwise(text).try_cast(T.TimestampType())


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """The paths of all ``*.csv`` files in and below ``folder``; a missing folder or one without any is an error."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    files = sorted(r.path for r in reader.load(folder).select("path").collect())
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    return files


def read_csv_files(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all CSV files of ``folder``, with the columns and types of ``schema``.

    Columns go by each file's header; of a repeated name the first counts, names that ``schema``
    lacks are left out and columns that a file lacks are NULL.  Text is kept as it is; numbers that
    cannot be read are NULL.  Every file's first record is read ahead, then files with the same header together.
    """
    files = csv_files(spark, folder)

    def header(path: str) -> tuple[str, ...]:
        names = spark.read.options(**OPTIONS | {"header": False}).csv(path).first()
        return tuple((name or "").strip().lstrip("﻿") for name in names or ())

    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(header, files))
    alike: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for names, path in zip(headers, files, strict=True):
        alike[names].append(path)

    def rows(names: tuple[str, ...], paths: list[str]) -> DataFrame:
        text = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        found = spark.read.schema(text).options(**OPTIONS).csv(paths)
        columns = []
        for field in schema.fields:
            value = F.col(f"c{names.index(field.name)}") if field.name in names else F.lit(None).cast("string")
            value = F.when(value == EMPTY_FIELD, "").otherwise(value)
            columns.append((timestamp(value) if isinstance(field.dataType, T.TimestampType) else value).alias(field.name))
        return standardize_types(found.select(*columns), schema)

    return reduce(DataFrame.union, [rows(names, paths) for names, paths in alike.items() if names])
