"""Writing report tables.

A stored report table is a folder of numbered snapshots, ``version=N``, each a complete
Parquet copy of the table. Tables keyed by day are partitioned by year: a daily report has
a handful of rows per day, and a partition per day (or month) would mean thousands (or
dozens) of tiny files for every write and read, while year partitions still prune the
date-range reads reports make. A write makes the next
snapshot in one Spark job, and readers use the newest one Spark finished (marked by its
``_SUCCESS`` file). So replacing days is atomic, a run stopped midway leaves the previous
snapshot in force, and a rerun cannot duplicate rows. Nothing is ever deleted; an operator
may remove old snapshots at leisure. Report tables are small (bounded by days x categories
or by the number of projects), so writing a whole snapshot per run is cheap.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables: the session's
    ``spark.checkpoint.dir`` (or its checkpoint directory). A local session without one
    gets a fresh temporary folder; a cluster session without one is an error."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


class SnapshotTable:
    """A report table stored as numbered complete snapshots (see module docstring)."""

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = (),
        derived: dict[str, F.Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.derived = dict(derived or {})

    @classmethod
    def daily(cls, spark: SparkSession, path: str, schema: T.StructType) -> "SnapshotTable":
        """A table keyed by ``day``, stored partitioned by year."""
        return cls(spark, path, schema, ["year"], {"year": F.year(F.col("day"))})

    def _versions(self) -> list[int]:
        out = []
        for name in _children(self.spark, self.path):
            if name.startswith("version="):
                try:
                    out.append(int(name.split("=", 1)[1]))
                except ValueError:
                    continue
        return sorted(out)

    def _dir(self, v: int) -> str:
        return os.path.join(self.path, f"version={v}")

    def current_version(self) -> int | None:
        done = [v for v in self._versions() if _exists(self.spark, os.path.join(self._dir(v), "_SUCCESS"))]
        return done[-1] if done else None

    def read(self) -> DataFrame:
        """The newest finished snapshot, or an empty table."""
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        d = self._dir(v)
        df = self.spark.read.option("basePath", d).parquet(d)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` (with exactly the table's columns) as the next snapshot."""
        check_columns(df, self.schema.names)
        versions = self._versions()
        v = (versions[-1] + 1) if versions else 1
        out = df.select(*self.schema.names)
        for name, expr in self.derived.items():
            out = out.withColumn(name, expr)
        if self.partition_by:
            out = out.repartition(*self.partition_by)
        w = out.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self._dir(v))
        return v

    def replace_where(self, new_rows: DataFrame, replaced: F.Column) -> int:
        """Commit a snapshot where the stored rows matching ``replaced`` give way to ``new_rows``."""
        kept = self.read().where(~F.coalesce(replaced, F.lit(False)))
        return self.commit(kept.unionByName(new_rows.select(*self.schema.names)))

    def upsert(self, new_rows: DataFrame, keys: Sequence[str]) -> int:
        """Commit a snapshot where ``new_rows`` replace stored rows with the same ``keys``."""
        kept = self.read().join(new_rows.select(*keys).distinct(), list(keys), "left_anti")
        return self.commit(kept.unionByName(new_rows.select(*self.schema.names)))

    def insert_absent(self, new_rows: DataFrame, keys: Sequence[str]) -> tuple[int, DataFrame]:
        """Commit a snapshot adding only rows whose ``keys`` are not stored; stored rows never
        change. Returns the version and the rows that were added."""
        old = self.read()
        added = new_rows.select(*self.schema.names).join(old.select(*keys), list(keys), "left_anti")
        v = self.commit(old.unionByName(added))
        return v, added


class ColumnContractError(ValueError):
    """A write whose columns differ from the table's allowed set."""


def check_columns(df: DataFrame, allowed: Sequence[str]) -> None:
    """Reject ``df`` unless its columns are exactly ``allowed`` (any order)."""
    have, want = set(df.columns), set(allowed)
    if have != want or len(df.columns) != len(allowed):
        raise ColumnContractError(
            f"columns do not match the table: unknown {sorted(have - want)}, missing {sorted(want - have)}"
        )


def write_csv(df: DataFrame, path: str, allowed: Sequence[str] | None = None, sep: str = ",") -> str:
    """Write ``df`` as CSV with a header after an optional column check. Parts are written
    in partition order, so a sorted ``df`` reads back sorted part by part."""
    if allowed is not None:
        check_columns(df, allowed)
    df.write.mode("errorifexists").option("header", True).option("sep", sep).csv(path)
    return path


def write_sections(df: DataFrame, path: str, section: str = "section", sep: str = "\t") -> str:
    """One delimited text file with a header per value of ``section``. Meant for sectioned
    summaries, whose sections hold a handful of rows each: a section's rows are brought to
    one task so that it is written as one file."""
    df.repartition(section).write.mode("errorifexists").partitionBy(section).option("header", True).option(
        "sep", sep
    ).csv(path)
    return path
