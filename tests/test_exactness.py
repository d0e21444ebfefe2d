"""Results that a careless step would change: rounding, time zones, malformed rows, plans."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from meterbook.functions.rounding import percentage
from meterbook.plans.cloud import daily, periodic
from meterbook.sources.tables import SCHEMAS, Extracts
from tests.conftest import write_tables


def row(table: str, **values) -> tuple:
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


def test_percentages_are_rounded_once_with_ties_to_even(spark):
    cases = [(1_000_001, 800_000_000, 0.13), (1, 800, 0.12), (3, 800, 0.38), (2, 3, 66.67), (7, 7, 100.0), (0, 5, 0.0), (0, 0, 0.0)]
    rows = spark.createDataFrame(cases, "part long, whole long, want double")
    assert all(r.got == r.want for r in rows.withColumn("got", percentage(F.col("part"), F.col("whole"))).collect())


def test_lifetimes_read_the_same_in_every_time_zone(spark, tmp_dir):
    gap = dt.datetime(2016, 10, 2, 2, 30)  # this hour is skipped in Melbourne
    rows = [row("vm_instance", id="i", project_id="p", vcpus=1, created=gap, deleted=dt.datetime(2016, 10, 3))]
    ex = Extracts(spark, write_tables(spark, tmp_dir, vm_instance=rows))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Australia/Melbourne"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            listed = periodic.project_lifetime_listing(ex, "2016-10-01", "2016-11-01").collect()
            assert [r.spans for r in listed] == ["2016-10-02 02:30:00 - 2016-10-03 00:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_instances_are_summed_before_they_meet_projects(spark, data_dir):
    """No exchange by project carries raw instances: each has a partial sum right below."""
    ex = Extracts(spark, f"{data_dir}/sf0.001")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (
            daily.daily_project_vcpus_used(ex, "2016-01-01", "2016-03-01"),
            daily.daily_vcpus_used_by_faculty(ex, "2016-01-01", "2016-03-01"),
            daily.daily_top_twenty_projects(ex, "2016-01-01", "2016-03-01"),
            periodic.project_core_hours(ex, "2016-01-01", "2017-01-01", "2017-01-01"),
            periodic.yearly_vcpu_totals(ex, [2016]),
        ):
            plan = report._jdf.queryExecution().executedPlan().toString().split("\n")
            scans = [k for k, line in enumerate(plan) if "FileScan" in line and "vcpus" in line and "created" in line]
            assert scans
            for scan in scans:
                exchange = max(k for k in range(scan) if re.search(r"Exchange hashpartitioning", plan[k]))
                assert "HashAggregate" in plan[exchange + 1] and "partial_sum" in plan[exchange + 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
