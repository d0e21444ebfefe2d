"""Allocation and quota look-ups over the project and allocation-request extracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions.attribution import email_key
from meterbook.plans.attribution.faculties import _with_dominant, home_projects, latest_revisions
from meterbook.sources.tables import Extracts

Day = dt.date | str


def allocation_lookup(ex: Extracts, emails: Sequence[str], name_pattern: str) -> DataFrame:
    """Quotas of projects whose current allocation names a listed chief investigator or
    contact (trimmed, any case), or whose allocation name is ``LIKE name_pattern`` in any case."""
    wanted = [e.strip().lower() for e in emails]
    alloc = latest_revisions(ex.allocation_revision)
    listed = F.lit(False)
    if wanted:
        listed = email_key(F.col("chief_investigator")).isin(*wanted) | email_key(F.col("contact_email")).isin(*wanted)
    hit = alloc.where(F.coalesce(listed, F.lit(False)) | F.coalesce(F.col("project_name").ilike(name_pattern), F.lit(False)))
    proj = ex.cloud_project.select(F.col("id").alias("project_id"), "quota_instances", "quota_vcpus", "quota_memory")
    return hit.join(proj, "project_id", "left").select(
        "project_id", "project_name", "chief_investigator", "contact_email", "quota_instances", "quota_vcpus",
        "quota_memory",
    )


def quota_summary(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count, vCPU quota and missing-quota count of enabled non-personal home projects."""
    p = home_projects(ex.cloud_project, site).where(F.col("enabled"))
    return p.agg(
        F.count("*").cast("long").alias("projects"),
        F.sum(F.col("quota_vcpus").cast("long")).alias("quota_vcpus"),
        F.count_if(F.col("quota_vcpus").isNull()).cast("long").alias("missing_quota"),
    )


def allocation_change_feed(ex: Extracts, start: Day, end: Day) -> DataFrame:
    """Per day and project, the last revision modified that day (ties to the greater id)."""
    r = ex.allocation_revision.where(
        F.col("project_id").isNotNull() & (F.col("project_id") != "") & F.col("modified_time").isNotNull()
    ).withColumn("day", F.to_date("modified_time"))
    r = r.where((F.col("day") >= F.lit(str(start)).cast("date")) & (F.col("day") < F.lit(str(end)).cast("date")))
    return r.groupBy("day", "project_id").agg(F.max(F.struct("modified_time", "id")).alias("_m")).select(
        "day", "project_id", F.col("_m.id").alias("id"), F.col("_m.modified_time").alias("modified_time")
    )


def home_project_contacts(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Contacts, dominant research code and quotas of non-personal home projects holding an
    instance quota and a current allocation with a contact."""
    alloc = _with_dominant(latest_revisions(ex.allocation_revision)).where(F.col("contact_email").isNotNull())
    proj = home_projects(ex.cloud_project, site).where(F.col("quota_instances") > 0).select(
        F.col("id").alias("project_id"), "display_name", "quota_instances", "quota_vcpus", "quota_memory"
    )
    return proj.join(alloc.select("project_id", "chief_investigator", "contact_email", "for_code"), "project_id").select(
        "project_id", "display_name", "chief_investigator", "contact_email", "for_code", "quota_instances",
        "quota_vcpus", "quota_memory",
    )


def allocation_key_link(ex: Extracts) -> DataFrame:
    """Projects (not personal trials) linked to their root allocation request through the
    ``allocation_id`` embedded in the project's JSON text."""
    p = ex.cloud_project.where(~F.col("display_name").startswith("pt-"))
    raw = F.get_json_object(F.col("extra"), "$.allocation_id")
    linked = p.select(F.col("id").alias("project_id"), raw.try_cast("bigint").alias("allocation_id")).where(
        F.col("allocation_id").isNotNull()
    )
    roots = ex.allocation_revision.where(F.col("parent_request_id").isNull()).select(
        F.col("id").alias("allocation_id"), F.col("id").alias("request_id"), "project_name"
    )
    return linked.join(roots, "allocation_id", "left").select("project_id", "allocation_id", "request_id", "project_name")
