"""Daily cloud usage: who used how many vCPUs, where, on each day of a range.

Every report computes its whole date range in one plan. Instances are cut into the
stretches of days their rule counts them on (:mod:`meterbook.operators.intervals`), so
the work grows with the number of instances and days, not with their product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions import periods as P
from meterbook.functions.attribution import contains_home_any_case
from meterbook.operators.intervals import _date, daily_sums, day_stretches, dense_grid, expand_days, running_state
from meterbook.operators.sweep import distinct_daily
from meterbook.plans.attribution.faculties import home_projects, latest_revisions, project_faculty_map
from meterbook.sources.tables import Extracts

Day = dt.date | str


def _instances(ex: Extracts) -> DataFrame:
    return ex.vm_instance.select("id", "project_id", "created_by", "cell_name", "vcpus", "created", "deleted", "active")


def daily_project_vcpus_used(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and non-personal home project, vCPUs of the instances in use (rule ``used``)."""
    projects = home_projects(ex.cloud_project, site).select(F.col("id").alias("project_id"))
    out = daily_sums(
        _instances(ex), start, end, P.used, ["project_id"], {"vcpus": F.col("vcpus").cast("long")},
        first_by=["project_id"], then=lambda sums: sums.join(projects, "project_id", "left_semi"),
    )
    return out.select("day", "project_id", "vcpus")


def _home_project_faculty(ex: Extracts, site: Site, attributed: DataFrame | None = None) -> DataFrame:
    """``project_id`` and ``faculty`` of every non-personal home project, from ``attributed``
    or else from today's attribution; Unknown where that has none."""
    projects = home_projects(ex.cloud_project, site).select(F.col("id").alias("project_id")).distinct()
    known = project_faculty_map(ex, site) if attributed is None else attributed.select("project_id", "faculty")
    return projects.join(known, "project_id", "left").withColumn("faculty", F.coalesce("faculty", F.lit("Unknown")))


def daily_vcpus_used_by_faculty(
    ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE, attributed: DataFrame | None = None
) -> DataFrame:
    """Per day and faculty (all thirteen, 0 when idle), vCPUs in use by non-personal home
    projects; a project without an attribution counts as Unknown. ``attributed`` may bring
    stored attributions to use in place of today's."""
    of_project = _home_project_faculty(ex, site, attributed)
    out = daily_sums(
        _instances(ex), start, end, P.used, ["faculty"], {"vcpus": F.col("vcpus").cast("long")}, count_col=None,
        categories=("faculty", site.faculties),
        first_by=["project_id"], then=lambda sums: sums.join(of_project, "project_id"),
    )
    return out.select("day", "faculty", "vcpus")


def cell_label(c: Column) -> Column:
    """NULL and empty cells both read as the text NULL."""
    return F.when(c.isNull() | (c == ""), F.lit("NULL")).otherwise(c)


def daily_vcpus_by_cell(ex: Extracts, start: Day, end: Day) -> DataFrame:
    """Per day and cell, instances and vCPUs in use across all projects."""
    rows = _instances(ex).withColumn("cell_name", cell_label(F.col("cell_name")))
    out = daily_sums(rows, start, end, P.used, ["cell_name"], {"vcpus": F.col("vcpus").cast("long")}, count_col="instances")
    return out.select("day", "cell_name", "instances", "vcpus")


def _home_cell(c, site: Site):
    return c.isin(*site.home_cells)


def daily_active_users(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day: distinct creators of home-project instances only in home cells, only elsewhere,
    in both; and creators of non-home projects in home cells (rule ``touched``)."""
    proj = ex.cloud_project.select(
        F.col("id").alias("project_id"), contains_home_any_case(F.col("organisation"), site).alias("_home_proj")
    )
    rows = _instances(ex).where(F.col("created_by").isNotNull()).join(proj, "project_id", "left")
    cell = F.col("cell_name")
    home_proj = F.coalesce(F.col("_home_proj"), F.lit(False))
    in_home = cell.isNotNull() & _home_cell(cell, site)
    away = cell.isNotNull() & ~_home_cell(cell, site)
    rows = rows.select(
        "created_by", "created", "deleted", "active",
        F.when(home_proj & in_home, 1).otherwise(0).cast("long").alias("h"),
        F.when(home_proj & away, 1).otherwise(0).cast("long").alias("w"),
        F.when(~home_proj & in_home, 1).otherwise(0).cast("long").alias("o"),
    ).where((F.col("h") + F.col("w") + F.col("o")) > 0)
    st = day_stretches(rows, start, end, P.touched)
    out = distinct_daily(
        st, ["created_by"], [], {"h": F.col("h"), "w": F.col("w"), "o": F.col("o")},
        {
            "at_home_only": lambda: (F.col("h") > 0) & (F.col("w") == 0),
            "elsewhere_only": lambda: (F.col("w") > 0) & (F.col("h") == 0),
            "in_both": lambda: (F.col("h") > 0) & (F.col("w") > 0),
            "others_at_home": lambda: F.col("o") > 0,
        },
        start, end, dense=True,
    )
    return out.select("day", "at_home_only", "elsewhere_only", "in_both", "others_at_home")


def approx_daily_active_creators(ex: Extracts, start: Day, end: Day) -> DataFrame:
    """Per day and cell, distinct creators with an instance touched that day.

    Computed exactly by the stretch sweep, which is as cheap as a sketch here: the state
    per creator and cell changes only on the days their instances start or end."""
    rows = (
        _instances(ex).where(F.col("created_by").isNotNull())
        .withColumn("cell_name", cell_label(F.col("cell_name")))
        .withColumn("n", F.lit(1).cast("long"))
    )
    st = day_stretches(rows, start, end, P.touched)
    out = distinct_daily(st, ["created_by"], ["cell_name"], {"n": F.col("n")}, {"users": lambda: F.col("n") > 0},
                         start, end)
    return out.select("day", "cell_name", "users")


def daily_top_twenty_projects(ex: Extracts, start: Day, end: Day, k: int = 20, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day, the ``k`` home projects (personal included) with most vCPUs under rule
    ``ranked``; ties by project id."""
    projects = home_projects(ex.cloud_project, site, personal=None).select(
        F.col("id").alias("project_id"), "display_name"
    )
    sums = daily_sums(
        _instances(ex), start, end, P.ranked, ["project_id"], {"vcpus": F.col("vcpus").cast("long")},
        first_by=["project_id"], then=lambda sums: sums.join(projects, "project_id", "left_semi"),
    )
    w = Window.partitionBy("day").orderBy(F.col("vcpus").desc(), F.col("project_id").asc())
    top = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(projects, "project_id", "left").select(
        "day", F.col("rank").cast("int").alias("rank"), "project_id", "display_name", "vcpus"
    )


def daily_private_cell_usage(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and project, instances and vCPUs running the whole day in the private cell."""
    rows = _instances(ex).where((F.col("cell_name") == site.private_cell) & F.col("project_id").isNotNull())
    sums = daily_sums(rows, start, end, P.whole, ["project_id"], {"vcpus": F.col("vcpus").cast("long")},
                      count_col="instances")
    proj = ex.cloud_project.select(F.col("id").alias("project_id"), "display_name", "organisation")
    fac = project_faculty_map(ex, site)
    return (
        sums.join(proj, "project_id", "left").join(fac, "project_id", "left")
        .select(
            "day", "project_id", "display_name",
            F.coalesce("organisation", F.lit("Unknown")).alias("organisation"),
            F.coalesce("faculty", F.lit("Unknown")).alias("faculty"),
            "instances", "vcpus",
        )
    )


def daily_vcpus_allocated_by_faculty(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and faculty, vCPU quota of non-personal home projects whose allocation is in
    force by the end of the day (or that have none). A quota counts from its first
    effective day on, so one delta per project and a running sum give every day."""
    proj = home_projects(ex.cloud_project, site).select(
        F.col("id").alias("project_id"), F.coalesce("quota_vcpus", F.lit(0)).cast("long").alias("vcpus")
    )
    alloc = latest_revisions(ex.allocation_revision).select("project_id", "modified_time")
    rows = proj.join(alloc, "project_id", "left").join(project_faculty_map(ex, site), "project_id", "left")
    mt = F.col("modified_time")
    # modified_time <= D+1 00:00  <=>  D >= date(modified_time - 1 microsecond)
    first = F.when(mt.isNull(), _date(start)).otherwise(
        F.to_date(mt - F.expr("INTERVAL 1 MICROSECOND"))
    )
    deltas = (
        rows.select(F.coalesce("faculty", F.lit("Unknown")).alias("faculty"),
                    F.greatest(first, _date(start)).alias("day"), "vcpus")
        .where(F.col("day") < _date(end))
    )
    zero = dense_grid(rows, start, end, "faculty", site.faculties).withColumn("vcpus", F.lit(0).cast("long"))
    daily = deltas.unionByName(zero).groupBy("faculty", "day").agg(F.sum("vcpus").alias("vcpus"))
    return expand_days(running_state(daily, ["faculty"], ["vcpus"], end)).select("day", "faculty", "vcpus")


def daily_capacity_by_contributor(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and contributor, the cores it funds. A statement holds for its node until the
    contributor's next one; the last of a date counts, and NULL cores fund nothing."""
    node = ["contributor", "node_id"]
    stated = (
        ex.capacity_change.where(F.col("effective_date").isNotNull())
        .groupBy(F.lower(F.trim("contributor")).alias("contributor"), "node_id", F.col("effective_date").alias("day"))
        .agg(F.coalesce(F.max_by("cores", "change_id"), F.lit(0)).cast("long").alias("cores"))
    )
    before = F.lag("cores", 1, 0).over(Window.partitionBy(*node).orderBy("day"))
    deltas = stated.select("contributor", F.greatest("day", _date(start)).alias("day"), (F.col("cores") - before).alias("cores"))
    zero = dense_grid(deltas, start, end, "contributor", site.capacity_contributors).withColumn("cores", F.lit(0).cast("long"))
    daily = deltas.where(F.col("day") < _date(end)).unionByName(zero).groupBy("contributor", "day").agg(F.sum("cores").alias("cores"))
    return expand_days(running_state(daily, ["contributor"], ["cores"], end)).select("day", "contributor", "cores")
