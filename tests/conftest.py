"""Shared fixtures: one local Spark session and the folder of sample extracts.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from meterbook.sources.tables import SCHEMAS

TABLES = tuple(SCHEMAS)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every extract of ``folder`` as a view under its own name."""
    c = duckdb.connect()
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return c


def multiset_diff(spark_df, sql: str, folder: str) -> tuple[int, int, int, int]:
    """(rows in Spark, rows in DuckDB, Spark-only rows, DuckDB-only rows)."""
    c = duck_over(folder)
    a = spark_df.toPandas()
    b = c.sql(sql).df()
    assert list(a.columns) == list(b.columns)
    c.register("a", a)
    c.register("b", b)
    x = c.sql("SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)").fetchall()[0][0]
    y = c.sql("SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)").fetchall()[0][0]
    return len(a), len(b), x, y


def write_tables(spark, folder: str, **tables) -> str:
    """Write small test tables (lists of tuples in declared column order) as extracts."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
