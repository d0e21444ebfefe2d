"""Checks on the source extracts; each returns a DataFrame of findings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.plans.cloud.daily import cell_label
from meterbook.plans.storage.usage import _symmetric_difference
from meterbook.sources.tables import Extracts


def source_freshness_check(ex: Extracts, since: dt.datetime | str) -> DataFrame:
    """One row: how many instances were created since ``since``; stale when none."""
    s = F.lit(str(since)).cast("timestamp_ntz")
    return ex.vm_instance.agg(F.count_if(F.col("created") >= s).cast("long").alias("new_instances")).select(
        s.alias("since"), "new_instances", (F.col("new_instances") == 0).alias("stale")
    )


class StaleSource(RuntimeError):
    """The instance source has nothing new since the last harvest."""


def require_fresh(ex: Extracts, since: dt.datetime | str) -> int:
    """Raise :class:`StaleSource` when no instance was created since ``since``; else return the count."""
    row = source_freshness_check(ex, since).first()
    if row["stale"]:
        raise StaleSource(f"no instance created since {since}")
    return int(row["new_instances"])


def cell_name_drift(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Cell names seen but not expected ('unexpected') and expected but never seen ('missing')."""
    seen = ex.vm_instance.select(cell_label(F.col("cell_name")).alias("cell_name")).distinct()
    expected = ex.spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in site.expected_cells])).alias("cell_name"))
    return _symmetric_difference(seen, expected, "cell_name")


def instance_zone_audit(ex: Extracts) -> DataFrame:
    """Instances per cell and availability zone, both exactly as stored: it tells why totals by
    zone and by cell disagree."""
    return ex.vm_instance.groupBy("cell_name", "availability_zone").agg(
        F.count("*").alias("instances"), F.count_if(F.col("deleted").isNull() & F.col("active")).alias("running")
    )


def ghost_instances(ex: Extracts) -> DataFrame:
    """Instances with no deletion time that are not active: billed until now."""
    return ex.vm_instance.where(F.col("deleted").isNull() & ~F.col("active")).select(
        "id", "project_id", "created_by", "cell_name", "vcpus", "created"
    )


def completeness_and_orphans(ex: Extracts) -> DataFrame:
    """Counts of missing values and unlinked rows across the cloud extracts, one row per check."""
    proj = ex.cloud_project
    acct = ex.cloud_account
    rev = ex.allocation_revision
    inst = ex.vm_instance
    defaults = acct.select(F.col("default_project").alias("id")).where(F.col("id").isNotNull())
    allocated = rev.select(F.col("project_id").alias("id")).where(F.col("id").isNotNull())
    pflags = (
        proj.select("id", "organisation")
        .join(defaults.distinct().withColumn("_d", F.lit(True)), "id", "left")
        .join(allocated.distinct().withColumn("_a", F.lit(True)), "id", "left")
    )
    p = pflags.agg(
        F.count("*").alias("projects_total"),
        F.count_if(F.col("organisation").isNull() | (F.trim("organisation") == "")).alias("projects_null_organisation"),
        F.count_if(F.col("_d").isNull()).alias("projects_without_default_user"),
        F.count_if(F.col("_a").isNull()).alias("projects_without_allocation"),
    )
    a = acct.agg(F.count_if(F.col("email").isNull()).alias("accounts_null_email"))
    known_p = proj.select(F.col("id").alias("project_id"), F.lit(True).alias("_p"))
    known_a = acct.select(F.col("id").alias("created_by"), F.lit(True).alias("_u"))
    i = inst.select("project_id", "created_by", "created", "deleted").join(known_p, "project_id", "left").join(
        known_a, "created_by", "left"
    ).agg(
        F.count_if(F.col("project_id").isNull()).alias("instances_null_project"),
        F.count_if(F.col("project_id").isNotNull() & F.col("_p").isNull()).alias("instances_orphan_project"),
        F.count_if(F.col("created_by").isNull()).alias("instances_null_creator"),
        F.count_if(F.col("created_by").isNotNull() & F.col("_u").isNull()).alias("instances_orphan_creator"),
        F.count_if(F.col("deleted") < F.col("created")).alias("instances_reversed"),
    )
    return _stack(p).unionByName(_stack(a)).unionByName(_stack(i))


def _stack(one_row: DataFrame) -> DataFrame:
    """A one-row aggregate as (check_name, value) rows."""
    return one_row.select(
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("value")) for n in one_row.columns
        ])).alias("x")
    ).select("x.check_name", "x.value")


def source_reconciliation(left: DataFrame, right: DataFrame, day: dt.date | str) -> DataFrame:
    """Compare two copies of the instance source for one day: instances created that day and
    instances running across it, by availability zone and by cell, side by side."""
    d = F.lit(str(day)).cast("date")
    a = d.cast("timestamp_ntz")
    b = F.date_add(d, 1).cast("timestamp_ntz")

    def counts(df: DataFrame, side: str) -> DataFrame:
        base = df.select(
            "availability_zone", cell_label(F.col("cell_name")).alias("cell_name"),
            ((F.col("created") >= a) & (F.col("created") < b)).alias("_new"),
            ((F.col("created") < b) & (F.col("deleted").isNull() | (F.col("deleted") > a))).alias("_run"),
        )
        levels = base.select(
            F.explode(F.array(
                F.struct(F.lit("zone").alias("level"), F.coalesce("availability_zone", F.lit("NULL")).alias("name")),
                F.struct(F.lit("cell").alias("level"), F.col("cell_name").alias("name")),
            )).alias("k"), "_new", "_run",
        ).select("k.level", "k.name", "_new", "_run")
        return levels.groupBy("level", "name").agg(
            F.count_if("_new").cast("long").alias(f"created_{side}"),
            F.count_if("_run").cast("long").alias(f"running_{side}"),
        )

    j = counts(left, "left").join(counts(right, "right"), ["level", "name"], "full_outer")
    cols = ["created_left", "created_right", "running_left", "running_right"]
    out = j.select(d.alias("day"), "level", "name", *[F.coalesce(c, F.lit(0)).alias(c) for c in cols])
    return out.withColumn("created_diff", F.col("created_right") - F.col("created_left")).withColumn(
        "running_diff", F.col("running_right") - F.col("running_left")
    )
