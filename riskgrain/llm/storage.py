"""Intermediate results of corpus jobs, kept in the folder that the cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrain.sources.lake import work_root

#: Stands for a missing id: after all others.
NO_ID = (1 << 63) - 1


def new_folder(spark, name: str) -> str:
    """A folder no other run uses, under the session's shared checkpoint folder."""
    return f"{work_root(spark)}/riskgrain-corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage in a way that outlives executors, and it tells Spark the real size of
    the rows, so that a later join broadcasts them only where they are below the session's
    broadcast threshold. ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(_id, _h, row) for every row: its id, a hash of its text, and all its columns, whatever their names."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), F.xxhash64(text_or_empty(text_col)).alias("_h"), F.struct("*").alias("row"))


def frame(rows: Iterable[tuple], schema: str) -> pd.DataFrame:
    """Rows as pandas holds them for a schema like "a long, b string"; whole numbers stay exact beside nulls."""
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    kinds = {"long": "Int64", "int": "Int32", "double": "float64"}
    return pd.DataFrame({name: pd.array(values, dtype=kinds.get(kind, object)) for (name, kind), values in zip(fields, columns, strict=True)})
