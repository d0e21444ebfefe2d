"""Reading the extracts straight from the source databases over JDBC.

Large tables are read in parallel ranges of a numeric or time column (Spark's
``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``), with the bounds
taken from one small MIN/MAX query; small tables are read in one piece. Every table is
cast to its declared schema, so the jobs see the same types as with Parquet extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.sources.tables import SCHEMAS

# Column to split each large table's read on.
RANGE_COLUMNS = {
    "vm_instance": "created",
    "storage_reading": "extraction_date",
    "storage_ledger": "entry_id",
    "hpc_job": "job_id",
    "allocation_revision": "id",
}


def _cast(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    source_table: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Extract ``name`` from the database at ``url`` (table ``source_table``, default the
    extract's own name), cast to its declared schema."""
    table = source_table or name
    column = RANGE_COLUMNS.get(name)
    if column is None or num_partitions <= 1:
        return _cast(spark.read.jdbc(url, table, properties=properties), name)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return _cast(spark.read.jdbc(url, table, properties=properties), name)
    df = spark.read.jdbc(
        url, table, column=column, lowerBound=str(bounds["lo"]), upperBound=str(bounds["hi"]),
        numPartitions=num_partitions, properties=properties,
    )
    return _cast(df, name)


class JdbcExtracts:
    """The extracts of one database, with the same attribute access as
    :class:`meterbook.sources.tables.Extracts`: ``JdbcExtracts(spark, url, props).vm_instance``."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 tables: dict[str, str] | None = None, num_partitions: int = 64):
        self.spark = spark
        self.url = url
        self.properties = properties
        self.tables = dict(tables or {})
        self.num_partitions = num_partitions

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_jdbc(self.spark, self.url, name, self.properties, self.tables.get(name), self.num_partitions)
        raise AttributeError(name)
