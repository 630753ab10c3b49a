"""Lake storage: layer paths, Parquet layers, CSV export and the raw zone.

Every path is an argument and may be any Hadoop file-system URI.  Writes that
replace a layer set the save mode on the writer itself, so a session setting
cannot turn them into appends, and partition overwrite is static: grades that
are missing from the new data disappear from the layer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Lake:
    """The folders of one lake, all under one root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def export(self) -> str:
        return self.path("export")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that have no lake path of their own write there.  On a cluster the
    setting must be present; only a local session falls back to a fresh
    temporary folder, which it then also uses as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    root = tempfile.mkdtemp(prefix="riskgrain-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh lake folder for one run of a job, never shared with another run."""
    return Lake(f"{work_root(spark)}/riskgrain/{name}-{uuid.uuid4().hex[:12]}")


def write_layer(df: DataFrame, path: str, by: str | None = "loan_grade", sort_within=None,
                balance: bool = False) -> None:
    """Replace a Parquet layer, one folder per value of ``by``.

    ``sort_within`` orders rows inside each written file.  There is no plain
    repartition by ``by``: one grade may hold most rows, and hashing on it would
    send them all to a single task.  ``balance`` adds a rebalance on ``by``,
    which adaptive execution splits where a grade is large and merges where
    partitions are small, trading one shuffle for fewer, evenly sized files.
    """
    if balance and by:
        df = df.hint("rebalance", by)
    if sort_within:
        df = df.sortWithinPartitions(*([by] if by else []), *sort_within)
    writer = df.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(path)


def scan_layer(spark: SparkSession, path: str, schema: T.StructType | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet layer; partition folders come back as a column.

    Pass ``schema`` to read a layer that may be empty (an empty partitioned
    write leaves nothing to infer from).  ``columns`` restores a column order.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


#: How exports are written and read: values keep their spaces, and quotes inside a value are doubled.
EXPORT_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
#: Stands for a quoted empty field while an export is read, to tell it from a missing value.
EMPTY_FIELD = "\u0000"


def export_csv(df: DataFrame, path: str, order=None) -> None:
    """Replace ``path`` with a single headered CSV part file.

    Only for report-sized frames (gold): all rows go through one task.  NULLs
    are written as empty fields and empty strings as ``""``.  ``order`` fixes the
    order of the data lines.
    """
    single = df.coalesce(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single.write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read headered CSV; with ``infer`` Spark samples the file to pick column types.

    Inference costs an extra pass and one bad cell turns a column into strings;
    for landed loan data prefer ``infer=False`` and ``standardize_types``.
    Files whose headers differ raise an error instead of mixing up columns.
    """
    return spark.read.option("header", True).option("inferSchema", infer).option("enforceSchema", False).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An export read back with ``schema``; line breaks inside values and empty strings are as they were."""
    options = EXPORT_OPTIONS | {"enforceSchema": False, "multiLine": True, "emptyValue": EMPTY_FIELD}
    df = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_FIELD, "").otherwise(F.col(c)) for c in texts})


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet layer, or no rows if nothing has been written there; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def land_table(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy a Parquet source into the raw zone unchanged, replacing the old copy.

    A missing source raises before anything is written, so the raw zone is
    left as it was.  Returns the raw zone read back.
    """
    # Resolving the source lists it; a missing path fails here, before any write.
    source = spark.read.parquet(src)
    source.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
