"""Keeping stored report tables current, and reading them back for charts and exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterbook.config import DEFAULT_SITE, Site
from meterbook.plans.cloud.daily import daily_top_twenty_projects, daily_vcpus_used_by_faculty
from meterbook.plans.quality.checks import require_fresh
from meterbook.sources.sinks import check_columns, write_csv
from meterbook.sources.store import DailyTable
from meterbook.sources.tables import Extracts

Day = dt.date | str

DAILY_FACULTY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("faculty", T.StringType()), T.StructField("vcpus", T.LongType()),
])
TOP_TWENTY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("rank", T.IntegerType()),
    T.StructField("project_id", T.StringType()), T.StructField("display_name", T.StringType()),
    T.StructField("vcpus", T.LongType()),
])


def high_water_day(table: DailyTable, first_day: Day) -> dt.date:
    """The last stored day, or ``first_day`` when the table is empty."""
    return table.last_day() or dt.date.fromisoformat(str(first_day))


def harvest_daily(
    ex: Extracts,
    table: DailyTable,
    compute: Callable[[Extracts, Day, Day], DataFrame],
    first_day: Day,
    as_of: Day,
    check_fresh: bool = True,
) -> DataFrame:
    """Bring a daily table up to date: recompute from its last stored day (inclusive) to
    ``as_of`` and replace those days at once. The source is checked for
    freshness first; a stale source stops the run with :class:`StaleSource`."""
    m = high_water_day(table, first_day)
    end = dt.date.fromisoformat(str(as_of))
    if m >= end:
        return table.read()
    if check_fresh:
        require_fresh(ex, dt.datetime.combine(m, dt.time()))
    new = compute(ex, m, end)
    table.replace_days(new, m, end)
    return table.read()


def incremental_daily_harvest(
    ex: Extracts, store: str, first_day: Day, as_of: Day, site: Site = DEFAULT_SITE
) -> DataFrame:
    """The daily faculty-usage table kept at ``store``, brought up to date."""
    table = DailyTable(ex.spark, store, DAILY_FACULTY_SCHEMA)
    return harvest_daily(ex, table, lambda e, s, t: daily_vcpus_used_by_faculty(e, s, t, site), first_day, as_of)


def report_slice(daily: DataFrame, on: Day, months: int | str = 12, site: Site = DEFAULT_SITE) -> DataFrame:
    """Rows with ``on - months <= day <= on`` (calendar months, end of month clamped), or
    all rows since the first report day for ``months='all'``."""
    on_d = F.lit(str(on)).cast("date")
    lo = F.lit(site.first_report_day) if months == "all" else F.add_months(on_d, -int(months))
    return daily.where((F.col("day") >= lo) & (F.col("day") <= on_d))


def report_series(rows: DataFrame, key: str = "faculty", value: str = "vcpus") -> DataFrame:
    """One date-sorted series of (epoch ms at 00:00, integer value) per ``key``; a series has
    one point per day of the slice, so its size is bounded by the calendar."""
    ms = (F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000)
    return rows.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(ms.alias("ms"), F.col(value).cast("long").alias("value")))).alias("points")
    )


def wide_daily(daily: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Long (day, faculty, vcpus) -> one row per day with a column per faculty, sorted by day."""
    w = daily.groupBy("day").pivot("faculty", list(site.faculties)).agg(F.first("vcpus"))
    return w.select("day", *[F.coalesce(F.col(f), F.lit(0)).cast("long").alias(f) for f in site.faculties]).orderBy("day")


def report_csv_export(daily: DataFrame, path: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Export the wide daily table as CSV with a header; columns must be exactly day and the
    faculties, or nothing is written."""
    wide = wide_daily(daily, site)
    allowed = ["day", *site.faculties]
    check_columns(wide, allowed)
    write_csv(wide, path, allowed)
    return wide


def keyed_report_upsert(table: DailyTable, new_rows: DataFrame, start: Day, end: Day) -> DataFrame:
    """Store ``new_rows`` for days [start, end): they replace every stored row of those days,
    so a rerun leaves one row per key and no stale rows."""
    table.replace_days(new_rows, start, end)
    return table.read()


def top_twenty_store(ex: Extracts, store: str, runs: list[tuple[Day, Day]], site: Site = DEFAULT_SITE) -> DataFrame:
    """Run the daily top twenty for each (start, end) in order into the table at ``store``."""
    table = DailyTable(ex.spark, store, TOP_TWENTY_SCHEMA)
    out = table.read()
    for s, e in runs:
        out = keyed_report_upsert(table, daily_top_twenty_projects(ex, s, e, site=site), s, e)
    return out
