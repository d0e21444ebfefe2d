"""Tables that outlive a run: updated in parts, never copied whole.

A table is a folder of data folders and of numbered lists, ``list=N``. A list names the data
folder of each part, for example of each year of a daily report. An update writes the parts it
changes into a new data folder, then the next list; all other parts keep their files. Readers
take the newest list that Spark finished, so an update shows whole or not at all, and a run
that stopped midway leaves nothing to repair. Two runs that write the same list collide, and
the second fails. Nothing is deleted; data folders that no recent list names may be removed
by an operator.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.sources.sinks import _children, _exists, check_columns

_LIST = "part string, folder string"


class KeptTable:
    """A table whose rows are only ever added."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _lists(self) -> list[int]:
        return sorted(int(n.split("=")[1]) for n in _children(self.spark, self.path) if n.startswith("list="))

    def parts(self) -> dict[str, str]:
        """The data folder of each part, by the newest finished list."""
        for n in reversed(self._lists()):
            at = os.path.join(self.path, f"list={n}")
            if _exists(self.spark, os.path.join(at, "_SUCCESS")):
                return {r["part"]: r["folder"] for r in self.spark.read.schema(_LIST).parquet(at).collect()}
        return {}

    def _read(self, parts: dict[str, str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(os.path.join(self.path, f) for f in sorted(parts.values())))

    def read(self) -> DataFrame:
        return self._read(self.parts())

    def _list(self, parts: dict[str, str]) -> None:
        number = max(self._lists(), default=0) + 1
        rows = self.spark.createDataFrame(sorted(parts.items()), _LIST)
        rows.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self.path, f"list={number}"))

    def add_absent(self, rows: DataFrame, keys: list[str]) -> int:
        """Add the rows whose ``keys`` are not stored yet; returns how many. Stored rows never change."""
        check_columns(rows, self.schema.names)
        kept, name = self.parts(), f"data-{uuid.uuid4().hex[:12]}"
        absent = rows.join(self._read(kept).select(*keys), keys, "left_anti").select(*self.schema.names)
        absent.write.mode("errorifexists").parquet(os.path.join(self.path, name))
        added = self._read({name: name}).count()
        if added:
            self._list(kept | {name: name})
        return added


class DailyTable(KeptTable):
    """A report keyed by ``day``, with a part for each year."""

    def last_day(self) -> dt.date | None:
        """The greatest stored day, read from the last year alone."""
        parts = self.parts()
        latest = {y: f for y, f in parts.items() if y == max(parts)}
        return self._read(latest).agg(F.max("day")).first()[0]

    def replace_days(self, rows: DataFrame, start: dt.date | str, end: dt.date | str) -> None:
        """``rows`` replace every stored row of the days ``start <= day < end``. Only the years
        of these days are read and written."""
        check_columns(rows, self.schema.names)
        first, after = (dt.date.fromisoformat(str(d)) for d in (start, end))
        changed = {str(y) for y in range(first.year, (after - dt.timedelta(days=1)).year + 1)}
        parts, name = self.parts(), f"data-{uuid.uuid4().hex[:12]}"
        within = (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(after))
        other_days = self._read({y: f for y, f in parts.items() if y in changed}).where(~within)
        new = other_days.unionByName(rows.where(within)).withColumn("year", F.year("day"))
        new.repartition("year").write.mode("errorifexists").partitionBy("year").parquet(os.path.join(self.path, name))
        written = {n.split("=")[1]: f"{name}/{n}" for n in _children(self.spark, os.path.join(self.path, name)) if n.startswith("year=")}
        self._list({y: f for y, f in parts.items() if y not in changed} | written)
