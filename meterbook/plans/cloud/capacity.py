"""Figures for billing, sizing and correcting: exact running times, peaks, use against
quota, and reports as first published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions import periods as P
from meterbook.functions.attribution import contains_home_any_case
from meterbook.operators.instants import daily_peaks, daily_running_time
from meterbook.operators.intervals import daily_sums
from meterbook.plans.attribution.faculties import home_projects, latest_revisions
from meterbook.plans.cloud.daily import _home_project_faculty, cell_label
from meterbook.plans.cloud.periodic import period_usage
from meterbook.sources.tables import Extracts

Day = dt.date | str


def daily_peak_vcpus_by_cell(ex: Extracts, start: Day, end: Day) -> DataFrame:
    """Per day and cell, the most vCPUs running at one instant and the first such instant.
    Daily sums count instances that follow each other as if they ran together."""
    rows = ex.vm_instance.select(cell_label(F.col("cell_name")).alias("cell_name"), "vcpus", "created", "deleted")
    return daily_peaks(rows, "cell_name", F.col("vcpus"), start, end).select(
        "day", "cell_name", F.col("peak").alias("peak_vcpus"), "peak_at"
    )


def project_daily_vcpu_hours(ex: Extracts, start: Day, end: Day, as_of: Day) -> DataFrame:
    """Per day and project, instances that ran and the vCPU-hours they used, unrounded: the
    figures of any period are sums of its days."""
    rows = ex.vm_instance.where(F.col("project_id").isNotNull()).select("project_id", "vcpus", "created", "deleted")
    return daily_running_time(rows, "project_id", F.col("vcpus"), start, end, as_of).select(
        "day", "project_id", F.col("running").alias("instances"), (F.col("micros") / F.lit(3.6e9)).alias("vcpu_hours")
    )


def project_quota_utilisation(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per non-personal home project with a vCPU quota: peak and mean of its daily use, days
    without use and days above the quota. Taken from stretches of equal days."""
    days = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days
    projects = home_projects(ex.cloud_project, site).where("quota_vcpus > 0").select(F.col("id").alias("project_id"), "display_name", "quota_vcpus")
    use = daily_sums(
        ex.vm_instance.select("project_id", "vcpus", "created", "deleted", "active"), start, end, P.used, ["project_id"],
        {"vcpus": F.col("vcpus").cast("long")}, first_by=["project_id"],
        then=lambda sums: sums.join(projects, "project_id", "left_semi"), by_day=False,
    )
    length = F.datediff("next_day", "day").cast("long")
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("long")
    return projects.join(use, "project_id", "left").groupBy("project_id", "display_name", "quota_vcpus").agg(
        F.coalesce(F.max("vcpus"), F.lit(0)).cast("long").alias("peak_vcpus"),
        (total(F.col("vcpus") * length) / F.lit(float(days))).alias("mean_vcpus"),
        (days - total(F.when(F.col("vcpus") > 0, length))).alias("idle_days"),
        total(F.when(F.col("vcpus") > F.col("quota_vcpus"), length)).alias("days_over_quota"),
    )


def _known_next_midnight(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """The rule ``used`` over what the source said at the end of the period. A row that has
    changed since was still running then."""
    return (created < b) & ((F.col("updated_at") >= b) | P.used(created, deleted, active, a, b))


def published_vs_final_vcpus(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and faculty, vCPUs in use as first published at the next midnight, as known now,
    and the correction from one to the other. Both come from one pass over the instances."""
    rules = {"published": _known_next_midnight, "final": P.used}
    holds = lambda rule, *args: F.coalesce(rule(*args), F.lit(False))
    on_day = [F.col("created"), F.col("deleted"), F.col("active"), P.midnight(F.col("lo")), P.midnight(F.date_add("lo", 1))]
    out = daily_sums(
        ex.vm_instance.select("project_id", "vcpus", "created", "deleted", "active", "updated_at"), start, end,
        lambda *args: holds(rules["published"], *args) | holds(rules["final"], *args), ["faculty"],
        {name: F.when(holds(rule, *on_day), F.col("vcpus").cast("long")).otherwise(F.lit(0).cast("long")) for name, rule in rules.items()},
        count_col=None, categories=("faculty", site.faculties), first_by=["project_id"],
        then=lambda sums: sums.join(_home_project_faculty(ex, site), "project_id"), also="updated_at",
    )
    return out.select("day", "faculty", "published", "final", (F.col("final") - F.col("published")).alias("correction"))


def cohort_usage_report(
    ex: Extracts, regex: str, like: str, listed: DataFrame, start: Day, end: Day, as_of: Day, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Usage, quota and contacts of projects in up to three cohorts: those whose display name
    matches ``regex``, home projects whose display name is ``LIKE like`` in any case, and
    those ``listed`` (``project_id``, repeats allowed). Projects without an instance in the period are left out."""
    name = F.col("display_name")
    picked = F.array_compact(F.array(F.when(name.rlike(regex), "regex"), F.when(name.ilike(like) & contains_home_any_case(F.col("organisation"), site), "like")))
    by_name = ex.cloud_project.select(F.explode(picked).alias("cohort"), F.col("id").alias("project_id"))
    by_list = listed.select(F.lit("listed").alias("cohort"), "project_id").where(F.col("project_id").isNotNull()).distinct()
    projects = ex.cloud_project.select(F.col("id").alias("project_id"), "display_name", "quota_vcpus")
    people = latest_revisions(ex.allocation_revision).select("project_id", "chief_investigator", "contact_email")
    return (
        by_name.unionByName(by_list).join(period_usage(ex, start, end, as_of), "project_id")
        .join(projects, "project_id", "left").join(people, "project_id", "left")
        .select("cohort", "project_id", "display_name", "instances", "vcpus", "vcpu_hours", "quota_vcpus", "chief_investigator", "contact_email")
    )
