"""The nightly harvest: one run brings every stored cloud report up to date.

All reports and the attributions of projects live in one folder that outlasts the runs.
A run first looks at the source, then attributes projects that are new, then computes each
report from its last stored day on. That day was perhaps harvested before it was over, so it is
replaced. Earlier days and attributions stay as they were published. A run that was stopped
is simply run again: reports that it finished resume at their new last day.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.plans.attribution.faculties import attribute_projects
from meterbook.plans.cloud.daily import daily_active_users, daily_top_twenty_projects, daily_vcpus_used_by_faculty
from meterbook.plans.quality.checks import cell_name_drift, source_freshness_check
from meterbook.plans.reports.tables import DAILY_FACULTY_SCHEMA, TOP_TWENTY_SCHEMA, high_water_day
from meterbook.sources.store import DailyTable, KeptTable
from meterbook.sources.tables import Extracts

log = logging.getLogger(__name__)
Day = dt.date | str

USER_COUNTS = ("at_home_only", "elsewhere_only", "in_both", "others_at_home")
REPORTS = {
    "active": "day date, " + ", ".join(f"{c} bigint" for c in USER_COUNTS),
    "used": DAILY_FACULTY_SCHEMA,
    "top_twenty": TOP_TWENTY_SCHEMA,
}
ATTRIBUTION = "project_id string, chief_investigator string, contact_email string, description string, for_code string, faculty string"


def _schema(spark: SparkSession, schema):
    return spark.createDataFrame([], schema).schema


def report_table(spark: SparkSession, store: str, report: str) -> DailyTable:
    return DailyTable(spark, os.path.join(store, report), _schema(spark, REPORTS[report]))


def attribution_table(spark: SparkSession, store: str) -> KeptTable:
    return KeptTable(spark, os.path.join(store, "attribution"), _schema(spark, ATTRIBUTION))


def source_findings(ex: Extracts, since: Day | None, site: Site = DEFAULT_SITE) -> list[str]:
    """What is odd about the instance source: nothing created since ``since``, and cells that
    nobody expects."""
    found = []
    if since is not None and source_freshness_check(ex, dt.datetime.combine(dt.date.fromisoformat(str(since)), dt.time())).first()["stale"]:
        found.append(f"no instance was created since {since}")
    unexpected = cell_name_drift(ex, site).where("status = 'unexpected'").orderBy("cell_name").limit(20).collect()
    return found + [f"unexpected cell {r['cell_name']}" for r in unexpected]


def harvest(ex: Extracts, store: str, as_of: Day, first_day: Day, site: Site = DEFAULT_SITE) -> list[str]:
    """Bring the reports at ``store`` up to the day before ``as_of``, from ``first_day`` on if
    it is empty. Returns what is odd about the source, which is also logged as warnings."""
    tables = {name: report_table(ex.spark, store, name) for name in REPORTS}
    findings = source_findings(ex, tables["used"].last_day(), site)
    for finding in findings:
        log.warning("harvest up to %s: %s", as_of, finding)

    attribution = attribution_table(ex.spark, store)
    log.info("attributed %d new projects", attribution.add_absent(attribute_projects(ex, site), ["project_id"]))
    compute = {
        "active": lambda since: daily_active_users(ex, since, as_of, site),
        "used": lambda since: daily_vcpus_used_by_faculty(ex, since, as_of, site, attribution.read()),
        "top_twenty": lambda since: daily_top_twenty_projects(ex, since, as_of, site=site),
    }
    for name, table in tables.items():
        since = high_water_day(table, first_day)
        if str(since) < str(as_of):
            table.replace_days(compute[name](since), since, as_of)
    return findings


def harvested(spark: SparkSession, store: str) -> DataFrame:
    """All stored reports as one table: ``report``, ``day``, ``item`` and ``value``."""
    active, used, top = (report_table(spark, store, name).read() for name in REPORTS)
    counts = active.select("day", F.explode(F.array(*(F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in USER_COUNTS))).alias("c"))
    return (
        counts.select(F.lit("active").alias("report"), "day", "c.item", "c.value")
        .unionByName(used.select(F.lit("used").alias("report"), "day", F.col("faculty").alias("item"), F.col("vcpus").alias("value")))
        .unionByName(top.select(F.lit("top_twenty").alias("report"), "day", F.col("project_id").alias("item"), F.col("vcpus").alias("value")))
    )
