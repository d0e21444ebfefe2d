"""Quarterly, yearly and ad hoc cloud figures for the committee and annual reports.

All quarters (or years) of a request are computed together: each instance is matched to
the periods its rule counts it in (:func:`meterbook.operators.calendar.in_periods`), and
the distinct counts and hour sums are grouped by period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions import periods as P
from meterbook.functions.attribution import contains_home_any_case, email_key, for_code_faculty
from meterbook.functions.rounding import percentage
from meterbook.operators.calendar import Period, in_periods, period_array, period_frame, quarters, years
from meterbook.plans.attribution.faculties import (
    _with_dominant, directory_index, home_projects, latest_revisions, owner_fallback_faculty,
    project_faculty_map, with_directory_faculty,
)
from meterbook.sources.tables import Extracts

Day = dt.date | str


def _instances(ex: Extracts) -> DataFrame:
    return ex.vm_instance.select("id", "project_id", "created_by", "cell_name", "vcpus", "created", "deleted", "active")




def _dense(spark, periods: Sequence[Period], categories: Sequence[str], key: str) -> DataFrame:
    return period_frame(spark, periods).select(
        F.col("last").alias("quarter_end"), F.explode(F.array(*[F.lit(c) for c in categories])).alias(key)
    )


def quarterly_activity_figures(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per quarter: projects active (rule ``loose``) and, under rule ``period``, approved
    home projects, home projects, projects with home users, distinct admin e-mails and
    distinct home users."""
    qs = quarters(from_date, to_date)
    spark = ex.spark
    proj = ex.cloud_project.select(
        F.col("id").alias("project_id"),
        contains_home_any_case(F.col("organisation"), site).alias("_home"),
        F.col("personal").alias("_personal"),
    )
    acct = ex.cloud_account.select(F.col("id").alias("created_by"), F.col("email").alias("_email"))
    pid = F.col("project_id")
    home = F.coalesce(F.col("_home"), F.lit(False))
    home_user = F.coalesce(contains_home_any_case(F.col("_email"), site), F.lit(False))
    # One pairing of instances with quarters serves both rules. It shrinks to one row per
    # quarter, project and creator before the joins and the distinct counts.
    c, d, a, in_quarter = F.col("created"), F.col("deleted"), F.col("active"), (F.col("period.a"), F.col("period.b"))
    marked = _instances(ex).withColumn("period", F.explode(period_array(qs))).select(
        "project_id", "created_by", "period", P.loose(c, d, a, *in_quarter).alias("_l"), P.period(c, d, a, *in_quarter).alias("_p")
    ).where("_l OR _p")
    paired = marked.groupBy("period", "project_id", "created_by").agg(
        F.coalesce(F.bool_or("_l"), F.lit(False)).alias("_l"), F.coalesce(F.bool_or("_p"), F.lit(False)).alias("_p")
    ).join(proj, "project_id", "left").join(acct, "created_by", "left")
    per = F.col("_p")
    counts = paired.groupBy(F.col("period.last").alias("quarter_end")).agg(
        F.count_distinct(F.when(F.col("_l"), pid)).alias("projects_active"),
        F.count_distinct(F.when(per & home & ~F.col("_personal"), pid)).alias("approved_home_projects"),
        F.count_distinct(F.when(per & home, pid)).alias("home_projects"),
        F.count_distinct(F.when(per & home_user, pid)).alias("projects_with_home_users"),
        F.count_distinct(F.when(per, email_key(F.col("_email")))).alias("admins_active"),
        F.count_distinct(F.when(per & home_user, F.col("created_by"))).alias("home_users_active"),
    )
    spine = period_frame(spark, qs).select(F.col("last").alias("quarter_end"), "label")
    out = spine.join(counts, "quarter_end", "left")
    cols = ["projects_active", "approved_home_projects", "home_projects", "projects_with_home_users",
            "admins_active", "home_users_active"]
    return out.select("quarter_end", "label", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def quarterly_home_users(ex: Extracts, qs: Sequence[Period], site: Site = DEFAULT_SITE) -> DataFrame:
    """``quarter_end`` and ``mail`` of every home user with an instance active in the quarter."""
    acct = ex.cloud_account.select(F.col("id").alias("created_by"), F.col("email"))
    rows = _instances(ex).join(acct, "created_by", "inner").where(contains_home_any_case(F.col("email"), site))
    return in_periods(rows, qs, P.period).select(
        F.col("period.last").alias("quarter_end"), email_key(F.col("email")).alias("mail")
    ).distinct()


def quarterly_active_users_by_faculty(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per quarter and faculty, distinct home e-mails of creators active under rule ``period``."""
    qs = quarters(from_date, to_date)
    users = quarterly_home_users(ex, qs, site)
    idx = directory_index(ex.staff_directory, site)
    users = with_directory_faculty(users, "mail", idx, "", site)
    counts = users.groupBy("quarter_end", "faculty").agg(F.count("*").alias("users"))
    dense = _dense(ex.spark, qs, site.faculties, "faculty")
    return dense.join(counts, ["quarter_end", "faculty"], "left").select(
        "quarter_end", "faculty", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def core_seconds_micros(a: Column, b: Column, as_of: Day) -> Column:
    """Microseconds of a lifetime inside [a, b); an open lifetime runs until ``as_of``.
    May be negative for rows deleted before they were created."""
    end = F.least(F.coalesce(F.col("deleted"), F.lit(str(as_of)).cast("timestamp_ntz")), b)
    begin = F.greatest(F.col("created"), a)
    return F.timestamp_diff("MICROSECOND", begin, end)


def hours_from_micros(total: Column) -> Column:
    """vCPU-microseconds -> whole vCPU-hours, rounded half away from zero."""
    return F.round(total / F.lit(3_600_000_000).cast("decimal(38,0)"), 0).cast("long")


def _vcpu_micros() -> Column:
    return (F.col("vcpus").cast("decimal(20,0)") * F.col("_us").cast("decimal(20,0)")).cast("decimal(38,0)")


def core_hours_by_period(rows: DataFrame, periods: Sequence[Period], as_of: Day, keys: Sequence[str]) -> DataFrame:
    """Per period and ``keys``, rounded vCPU-hours of ``rows`` (rule ``billable``)."""
    r = in_periods(rows, periods, P.billable)
    r = r.withColumn("_us", core_seconds_micros(F.col("period.a"), F.col("period.b"), as_of))
    return r.groupBy(F.col("period.last").alias("period_last"), F.col("period.label").alias("period_label"), *keys).agg(
        hours_from_micros(F.sum(_vcpu_micros())).alias("vcpu_hours")
    )


def _allocated_home_projects(ex: Extracts, site: Site, personal: bool | None = None) -> DataFrame:
    alloc = ex.allocation_revision.select("project_id").where(F.col("project_id").isNotNull())
    return home_projects(ex.cloud_project, site, personal=personal).join(
        alloc.withColumnRenamed("project_id", "id"), "id", "left_semi"
    )


def project_core_hours(ex: Extracts, from_date: Day, to_date: Day, as_of: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """vCPU-hours per home project with an allocation over [from, to), rounded per project;
    kept when positive."""
    proj = _allocated_home_projects(ex, site).select(F.col("id").alias("project_id"), "display_name")
    p = [Period("range", dt.date.fromisoformat(str(from_date)),
                dt.date.fromisoformat(str(to_date)) - dt.timedelta(days=1))]
    h = core_hours_by_period(_instances(ex), p, as_of, ["project_id"]).where(F.col("vcpu_hours") > 0)
    return h.join(proj, "project_id").select("project_id", "display_name", "vcpu_hours")


def quarterly_core_hours_by_faculty(
    ex: Extracts, from_date: Day, to_date: Day, as_of: Day, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Per quarter and faculty, the sum of per-project rounded vCPU-hours; projects without an
    attribution are dropped."""
    qs = quarters(from_date, to_date)
    proj = _allocated_home_projects(ex, site).select(F.col("id").alias("project_id"))
    h = core_hours_by_period(_instances(ex), qs, as_of, ["project_id"]).where(F.col("vcpu_hours") > 0)
    h = h.join(proj, "project_id", "left_semi")
    by_fac = h.join(project_faculty_map(ex, site), "project_id", "inner").groupBy(
        F.col("period_last").alias("quarter_end"), "faculty"
    ).agg(F.sum("vcpu_hours").alias("core_hours"))
    dense = _dense(ex.spark, qs, site.faculties, "faculty")
    return dense.join(by_fac, ["quarter_end", "faculty"], "left").select(
        "quarter_end", "faculty", F.coalesce("core_hours", F.lit(0)).cast("long").alias("core_hours")
    )


def shares_of_latest(df: DataFrame, value: str, leave_out: Sequence[str] = ("Unknown",)) -> DataFrame:
    """Rows of the latest quarter, without ``leave_out``, with each row's percentage of the
    total rounded to 2 places half to even (0 when the total is 0). The table is one row
    per quarter and faculty, so the window is over a handful of rows."""
    latest = df.agg(F.max("quarter_end").alias("quarter_end"))
    rows = df.join(latest, "quarter_end", "inner").where(~F.col("faculty").isin(*leave_out))
    total = F.sum(value).over(Window.partitionBy("quarter_end"))
    return rows.withColumn("_t", total).select(
        "quarter_end", "faculty", value, percentage(F.col(value), F.col("_t")).alias("percentage")
    )


def _latest_quarter_start(from_date: Day, to_date: Day) -> dt.date:
    """First day of the latest quarter in range: later reports need only that quarter."""
    qs = quarters(from_date, to_date)
    if not qs:
        raise ValueError("no quarter lies inside the requested range")
    return qs[-1].start


def quarterly_user_shares(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Each faculty's percentage of active home users in the latest quarter, Unknown left out."""
    last = _latest_quarter_start(from_date, to_date)
    return shares_of_latest(quarterly_active_users_by_faculty(ex, last, to_date, site), "users")


def quarterly_core_hour_shares(
    ex: Extracts, from_date: Day, to_date: Day, as_of: Day, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Each faculty's percentage of home vCPU-hours in the latest quarter, Unknown left out."""
    last = _latest_quarter_start(from_date, to_date)
    return shares_of_latest(quarterly_core_hours_by_faculty(ex, last, to_date, as_of, site), "core_hours")


def quarterly_committee_report(
    ex: Extracts, from_date: Day, to_date: Day, as_of: Day, site: Site = DEFAULT_SITE
) -> DataFrame:
    """The latest quarter's activity counts, user shares and core-hour shares as one
    sectioned table ``(label, section, item, value, percentage)``."""
    last = _latest_quarter_start(from_date, to_date)
    latest = quarterly_activity_figures(ex, last, to_date, site)
    label = latest.select("quarter_end", "label")
    activity = latest.select(
        "label", F.lit("activity").alias("section"),
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("item"), F.col(n).alias("value"))
            for n in ("projects_active", "approved_home_projects", "home_users_active")
        ])).alias("x"),
    ).select("label", "section", "x.item", "x.value", F.lit(None).cast("double").alias("percentage"))
    users = quarterly_user_shares(ex, from_date, to_date, site).join(label, "quarter_end").select(
        "label", F.lit("users").alias("section"), F.col("faculty").alias("item"), F.col("users").alias("value"),
        "percentage",
    )
    hours = quarterly_core_hour_shares(ex, from_date, to_date, as_of, site).join(label, "quarter_end").select(
        "label", F.lit("core_hours").alias("section"), F.col("faculty").alias("item"),
        F.col("core_hours").alias("value"), "percentage",
    )
    return activity.unionByName(users).unionByName(hours)


def yearly_vcpu_totals(ex: Extracts, ys: Sequence[int], site: Site = DEFAULT_SITE) -> DataFrame:
    """Per year and allocated home project, summed vCPUs of instances active in the year
    (rule ``yearly``), with the responsible faculty; positive sums only."""
    proj = _allocated_home_projects(ex, site).select(F.col("id").alias("project_id"), "display_name")
    sums = in_periods(_instances(ex), years(ys), P.yearly).groupBy(
        F.col("period.label").cast("int").alias("year"), "project_id"
    ).agg(F.sum(F.col("vcpus").cast("long")).alias("vcpus")).where(F.col("vcpus") > 0)
    fac = owner_fallback_faculty(ex, site).select("project_id", "faculty")
    return sums.join(proj, "project_id").join(fac, "project_id", "left").select(
        "year", "project_id", "display_name", "vcpus", "faculty"
    )


def yearly_vcpu_hours(ex: Extracts, ys: Sequence[int], as_of: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per year and allocated home project, rounded vCPU-hours with faculty, plus a total row
    per year (project and faculty NULL) that sums the rounded values."""
    proj = _allocated_home_projects(ex, site).select(F.col("id").alias("project_id"))
    h = core_hours_by_period(_instances(ex), years(ys), as_of, ["project_id"]).where(F.col("vcpu_hours") > 0)
    h = h.join(proj, "project_id", "left_semi")
    h = h.select(F.col("period_label").cast("int").alias("year"), "project_id", "vcpu_hours")
    fac = owner_fallback_faculty(ex, site).select("project_id", "faculty")
    per_project = h.join(fac, "project_id", "left").select("year", "project_id", "faculty", "vcpu_hours")
    totals = h.groupBy("year").agg(F.sum("vcpu_hours").alias("vcpu_hours")).select(
        "year", F.lit(None).cast("string").alias("project_id"), F.lit(None).cast("string").alias("faculty"),
        F.col("vcpu_hours").cast("long").alias("vcpu_hours"),
    )
    return per_project.unionByName(totals)


def projects_of_faculty(ex: Extracts, faculty: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Home projects whose chief investigator's directory faculties contain ``faculty``; when
    the investigator gives nothing but Unknown, the contact decides; then the research code."""
    alloc = _with_dominant(latest_revisions(ex.allocation_revision))
    alloc = alloc.withColumn("for_faculty", for_code_faculty(F.col("for_code"), site))
    proj = home_projects(ex.cloud_project, site, personal=None).select(F.col("id").alias("project_id"))
    j = proj.join(alloc, "project_id", "inner")
    idx = directory_index(ex.staff_directory, site)
    j = with_directory_faculty(j, "chief_investigator", idx, "ci_", site)
    j = with_directory_faculty(j, "contact_email", idx, "ct_", site)
    ci = F.array_remove(F.col("ci_faculties"), "Unknown")
    ct = F.array_remove(F.col("ct_faculties"), "Unknown")
    belongs = (
        F.when(F.size(ci) > 0, F.array_contains(ci, faculty))
        .when(F.size(ct) > 0, F.array_contains(ct, faculty))
        .otherwise(F.col("for_faculty") == faculty)
    )
    return j.where(belongs).select("project_id")


def yearly_hours_by_cell_for_faculty(
    ex: Extracts, faculty: str, ys: Sequence[int], as_of: Day, site: Site = DEFAULT_SITE
) -> DataFrame:
    """For one faculty's home projects: rounded vCPU-hours per year, project and cell, kept
    when positive, plus a yearly total row (project and cell NULL)."""
    h = core_hours_by_period(_instances(ex), years(ys), as_of, ["project_id", "cell_name"]).where(F.col("vcpu_hours") > 0)
    h = h.join(projects_of_faculty(ex, faculty, site), "project_id", "left_semi")
    h = h.select(F.col("period_label").cast("int").alias("year"), "project_id", "cell_name", "vcpu_hours")
    totals = h.groupBy("year").agg(F.sum("vcpu_hours").cast("long").alias("vcpu_hours")).select(
        "year", F.lit(None).cast("string").alias("project_id"), F.lit(None).cast("string").alias("cell_name"),
        "vcpu_hours",
    )
    return h.unionByName(totals)


def period_usage(ex: Extracts, from_date: Day, to_date: Day, as_of: Day) -> DataFrame:
    """Per project, instances, vCPUs and rounded vCPU-hours over [from, to) (rule ``billable``)."""
    a, b = (F.lit(str(d)).cast("timestamp_ntz") for d in (from_date, to_date))
    rows = _instances(ex).where(
        P.billable(F.col("created"), F.col("deleted"), F.col("active"), a, b)
    ).withColumn("_us", core_seconds_micros(a, b, as_of))
    return rows.groupBy("project_id").agg(
        F.count("*").alias("instances"),
        F.sum(F.col("vcpus").cast("long")).alias("vcpus"),
        hours_from_micros(F.sum(_vcpu_micros())).alias("vcpu_hours"),
    )


def project_cohort_usage(
    ex: Extracts, pattern: str, from_date: Day, to_date: Day, as_of: Day
) -> DataFrame:
    """For projects whose display name matches ``pattern`` (a Java regular expression):
    instances, vCPUs and rounded vCPU-hours over [from, to), and quotas."""
    proj = ex.cloud_project.where(F.col("display_name").rlike(pattern)).select(
        F.col("id").alias("project_id"), "display_name", "quota_instances", "quota_vcpus"
    )
    sums = period_usage(ex, from_date, to_date, as_of)
    return proj.join(sums, "project_id", "left").select(
        "project_id", "display_name",
        F.coalesce("instances", F.lit(0)).cast("long").alias("instances"),
        F.coalesce("vcpus", F.lit(0)).cast("long").alias("vcpus"),
        F.coalesce("vcpu_hours", F.lit(0)).cast("long").alias("vcpu_hours"),
        "quota_instances", "quota_vcpus",
    )


def project_lifetime_listing(ex: Extracts, from_date: Day, to_date: Day) -> DataFrame:
    """Per project, its instances' lifetimes clipped to [from, to) as text, in creation order.

    The text is built in two levels: spans are joined per project and creation day (in
    parallel, each group holding one day's instances), then the day texts are joined in
    order (at most one item per day). Only the finished text of a project is whole in one
    place, as the output row itself requires."""
    a = F.lit(str(from_date)).cast("timestamp_ntz")
    b = F.lit(str(to_date)).cast("timestamp_ntz")
    text = lambda time: F.substring(time.cast("string"), 1, 19)  # as stored, in any session time zone
    rows = _instances(ex).where(
        F.col("project_id").isNotNull() & (F.col("created") < b) & (F.col("deleted").isNull() | (F.col("deleted") >= a))
    )
    span = F.concat_ws(
        " - ",
        text(F.greatest(F.col("created"), a)),
        text(F.least(F.coalesce(F.col("deleted"), b), b)),
    )
    per_day = rows.groupBy("project_id", F.to_date("created").alias("_day")).agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.struct("created", "id", span.alias("s")))).alias("_l"),
    ).select("project_id", "_day", "n", F.array_join(F.col("_l.s"), ", ").alias("text"))
    gathered = per_day.groupBy("project_id").agg(
        F.sum("n").alias("instances"),
        F.sort_array(F.collect_list(F.struct("_day", "text"))).alias("_d"),
    )
    return gathered.select(
        "project_id", F.col("instances").cast("long").alias("instances"),
        F.array_join(F.col("_d.text"), ", ").alias("spans"),
    )
