from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

LOAN_TABLES = ["loan_records", "loan_feed_lines", "loan_status_updates", "loan_terms", "branches"]


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="riskgrain-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("riskgrain-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(work)
    yield session


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the tables of one folder, registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LOAN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def normalized(rows) -> list:
    """Rows as sortable tuples: doubles to 9 places, time zones dropped."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = "nan" if v != v else round(v, 9)
            elif hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
