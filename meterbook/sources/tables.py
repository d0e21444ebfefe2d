"""Raw extracts with declared schemas.

Each extract is a Parquet table named after the source table. Reading with a
declared schema keeps a job from silently changing type when an extract drifts,
and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_DEC = T.DecimalType(15, 2)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTODIAN = _s(
    ("contact_id", T.LongType()), ("role_id", T.IntegerType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("email", T.StringType()), ("business_email", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "vm_instance": _s(
        ("id", T.StringType()), ("project_id", T.StringType()), ("created_by", T.StringType()),
        ("cell_name", T.StringType()), ("availability_zone", T.StringType()), ("vcpus", T.IntegerType()),
        ("memory_mb", T.IntegerType()), ("created", _TS), ("deleted", _TS), ("active", T.BooleanType()),
        ("updated_at", _TS),
    ),
    "cloud_project": _s(
        ("id", T.StringType()), ("display_name", T.StringType()), ("description", T.StringType()),
        ("organisation", T.StringType()), ("personal", T.BooleanType()), ("enabled", T.BooleanType()),
        ("quota_instances", T.IntegerType()), ("quota_vcpus", T.IntegerType()), ("quota_memory", T.IntegerType()),
        ("quota_volume_total", T.IntegerType()), ("quota_snapshot", T.IntegerType()),
        ("quota_volume_count", T.IntegerType()), ("extra", T.StringType()),
    ),
    "allocation_revision": _s(
        ("id", T.LongType()), ("project_id", T.StringType()), ("parent_request_id", T.LongType()),
        ("project_name", T.StringType()), ("contact_email", T.StringType()), ("chief_investigator", T.StringType()),
        ("submit_date", T.DateType()), ("modified_time", _TS), ("end_date", T.DateType()),
        ("field_of_research_1", T.StringType()), ("field_of_research_2", T.StringType()),
        ("field_of_research_3", T.StringType()), ("for_percentage_1", T.IntegerType()),
        ("for_percentage_2", T.IntegerType()), ("for_percentage_3", T.IntegerType()),
    ),
    "cloud_account": _s(
        ("id", T.StringType()), ("name", T.StringType()), ("email", T.StringType()),
        ("default_project", T.StringType()), ("enabled", T.BooleanType()),
    ),
    "staff_directory": _s(
        ("entry_no", T.LongType()), ("mail", T.StringType()),
        ("department_numbers", T.ArrayType(T.StringType())), ("display_names", T.ArrayType(T.StringType())),
    ),
    "storage_collection": _s(
        ("collection_id", T.LongType()), ("collection_name", T.StringType()), ("request_id", T.LongType()),
        ("institution_id", T.IntegerType()), ("suborg_id", T.IntegerType()), ("custodians", T.ArrayType(CUSTODIAN)),
    ),
    "storage_product": _s(("product_id", T.IntegerType()), ("product_label", T.StringType()), ("capacity", _DEC)),
    "storage_ledger": _s(
        ("entry_id", T.LongType()), ("application_id", T.LongType()), ("collection_id", T.LongType()),
        ("storage_product_id", T.IntegerType()), ("size", _DEC), ("creation_date", T.DateType()),
        ("last_modified", _TS),
    ),
    "storage_reading": _s(
        ("collection_id", T.LongType()), ("storage_product_id", T.IntegerType()), ("extraction_date", T.DateType()),
        ("allocated_capacity", _DEC), ("used_capacity", _DEC), ("recorded_at", _TS),
    ),
    "hpc_person": _s(
        ("user_id", T.LongType()), ("username", T.StringType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("email", T.StringType()), ("department", T.StringType()),
    ),
    "hpc_job": _s(
        ("job_id", T.LongType()), ("user_id", T.LongType()), ("account", T.StringType()), ("end_date", T.DateType()),
        ("cpu_seconds", T.LongType()), ("mem", T.LongType()), ("vmem", T.LongType()), ("queue", T.StringType()),
    ),
    "monitor_payload": _s(
        ("payload_id", T.LongType()), ("kind", T.StringType()), ("subject", T.StringType()),
        ("fetched_at", _TS), ("body", T.StringType()),
    ),
    "capacity_change": _s(
        ("change_id", T.LongType()), ("contributor", T.StringType()), ("node_id", T.LongType()),
        ("effective_date", T.DateType()), ("cores", T.IntegerType()),
    ),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read extract ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Extracts:
    """Lazy accessor for the extracts of one folder: ``Extracts(spark, base).vm_instance``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


class ExtractsKnownAt(Extracts):
    """The extracts as they were at ``when``. Instances created later are missing. Rows that
    changed since read as still running: a deletion is what changes them. Allocation
    revisions made later are missing too. Other extracts keep no history and are read as they are."""

    def __init__(self, spark: SparkSession, base: str, when: dt.datetime | dt.date):
        super().__init__(spark, base)
        self.when = F.lit(str(when)).cast("timestamp_ntz")

    @property
    def vm_instance(self) -> DataFrame:
        changed = F.coalesce(F.col("updated_at") >= self.when, F.lit(False))
        return read_table(self.spark, self.base, "vm_instance").where(F.col("created") < self.when).withColumns({
            "deleted": F.when(~changed, F.col("deleted")), "active": changed | F.col("active"),
        })

    @property
    def allocation_revision(self) -> DataFrame:
        revisions = read_table(self.spark, self.base, "allocation_revision")
        return revisions.where(F.col("modified_time").isNull() | (F.col("modified_time") < self.when))
