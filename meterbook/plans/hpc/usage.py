"""HPC usage: CPU time and jobs per user, account, quarter and faculty.

Job records are aggregated to (period, user) or (account, user) before they meet the
person and directory tables, so a hot user or account costs one partial aggregate, and
the joins run on reduced rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions.attribution import department_faculty as department_rule
from meterbook.functions.attribution import email_key
from meterbook.operators.calendar import period_frame, quarters
from meterbook.plans.attribution.faculties import directory_index, person_faculty_expr, with_directory_faculty
from meterbook.sources.tables import Extracts

Day = dt.date | str


def _full_name() -> Column:
    return F.concat_ws(" ", F.col("first_name"), F.col("last_name"))


def hpc_yearly_user_totals(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per year and user with an e-mail: CPU minutes, memory and virtual memory, with full
    name and directory faculty. Every job record counts, repeats included."""
    jobs = ex.hpc_job.groupBy(F.year("end_date").alias("year"), "user_id").agg(
        F.sum("cpu_seconds").alias("_s"), F.sum("mem").alias("mem"), F.sum("vmem").alias("vmem")
    )
    people = ex.hpc_person.where(F.col("email").isNotNull()).select(
        "user_id", "email", _full_name().alias("full_name")
    )
    j = jobs.join(people, "user_id", "inner")
    j = with_directory_faculty(j, "email", directory_index(ex.staff_directory, site), "", site)
    return j.select(
        F.col("year").cast("int").alias("year"), "user_id", "email", "full_name", "faculty",
        (F.col("_s") / 60.0).cast("double").alias("cpu_minutes"),
        F.col("mem").cast("long").alias("mem"), F.col("vmem").cast("long").alias("vmem"),
    )


def _quarter_of(day: Column) -> Column:
    """Last day of the calendar quarter of ``day``."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def _quarter_jobs(ex: Extracts, from_date: Day, to_date: Day) -> tuple[DataFrame, list]:
    qs = quarters(from_date, to_date)
    if not qs:
        raise ValueError("no quarter lies inside the requested range")
    lo, hi = qs[0].start, qs[-1].end
    jobs = ex.hpc_job.where((F.col("end_date") >= F.lit(lo)) & (F.col("end_date") <= F.lit(hi))).withColumn(
        "quarter_end", _quarter_of(F.col("end_date"))
    )
    return jobs, qs


def hpc_quarterly_project_usage(
    ex: Extracts, from_date: Day, to_date: Day, patterns: Sequence[str] = ("proj%", "comp%")
) -> DataFrame:
    """Per quarter and rostered user, CPU minutes on accounts matching any pattern (any case)."""
    jobs, _ = _quarter_jobs(ex, from_date, to_date)
    match = None
    for p in patterns:
        m = F.col("account").ilike(p)
        match = m if match is None else (match | m)
    per = jobs.where(match).groupBy("quarter_end", "user_id").agg(F.sum("cpu_seconds").alias("_s"))
    people = ex.hpc_person.select("user_id", "email", "department")
    return per.join(people, "user_id", "inner").select(
        "quarter_end", "user_id", "email", "department", (F.col("_s") / 60.0).cast("double").alias("cpu_minutes")
    )


def hpc_quarterly_job_count(ex: Extracts, from_date: Day, to_date: Day) -> DataFrame:
    """Number of job records per quarter (repeats count), 0 for quarters without jobs."""
    jobs, qs = _quarter_jobs(ex, from_date, to_date)
    counts = jobs.groupBy("quarter_end").agg(F.count("*").alias("jobs"))
    spine = period_frame(ex.spark, qs).select(F.col("last").alias("quarter_end"))
    return spine.join(counts, "quarter_end", "left").select(
        "quarter_end", F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs")
    )


def _quarter_user_faculties(ex: Extracts, from_date: Day, to_date: Day, site: Site) -> DataFrame:
    usage = hpc_quarterly_project_usage(ex, from_date, to_date)
    j = with_directory_faculty(usage, "email", directory_index(ex.staff_directory, site), "d_", site)
    fac = F.when(F.col("d_faculty") != "Unknown", F.col("d_faculty")).otherwise(
        F.coalesce(department_rule(F.col("department"), site), F.lit("Unknown"))
    )
    return j.withColumn("faculty", fac)


def hpc_quarterly_faculty_minutes(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per quarter and faculty, whole CPU minutes (truncated per user) and active users."""
    qs = quarters(from_date, to_date)
    u = _quarter_user_faculties(ex, from_date, to_date, site)
    per = u.groupBy("quarter_end", "faculty").agg(
        F.sum(F.col("cpu_minutes").cast("long")).alias("minutes"), F.count("*").alias("users")
    )
    dense = period_frame(ex.spark, qs).select(
        F.col("last").alias("quarter_end"), F.explode(F.array(*[F.lit(f) for f in site.faculties])).alias("faculty")
    )
    return dense.join(per, ["quarter_end", "faculty"], "left").select(
        "quarter_end", "faculty", F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
    )


def hpc_unattributed_users(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per quarter, distinct Unknown e-mails split into students and staff, and distinct
    External e-mails."""
    qs = quarters(from_date, to_date)
    u = _quarter_user_faculties(ex, from_date, to_date, site).withColumn("_m", email_key(F.col("email")))
    unknown = F.col("faculty") == "Unknown"
    student = F.col("_m").contains("student")
    per = u.groupBy("quarter_end").agg(
        F.count_distinct(F.when(unknown & student, F.col("_m"))).alias("unknown_students"),
        F.count_distinct(F.when(unknown & ~student, F.col("_m"))).alias("unknown_staff"),
        F.count_distinct(F.when(F.col("faculty") == "External", F.col("_m"))).alias("external"),
    )
    spine = period_frame(ex.spark, qs).select(F.col("last").alias("quarter_end"))
    cols = ["unknown_students", "unknown_staff", "external"]
    return spine.join(per, "quarter_end", "left").select(
        "quarter_end", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def _usage_rows(ex: Extracts, from_date: Day, to_date: Day) -> DataFrame:
    """Per (account, user) with a user id: summed CPU seconds of jobs ending in [from, to)."""
    return (
        ex.hpc_job.where(
            F.col("user_id").isNotNull()
            & (F.col("end_date") >= F.lit(str(from_date)).cast("date"))
            & (F.col("end_date") < F.lit(str(to_date)).cast("date"))
        )
        .groupBy("account", "user_id").agg(F.sum("cpu_seconds").alias("seconds"))
    )


def usage_listing(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per account and user: CPU minutes with roster details and faculty (see ``attributed_usage``)."""
    return attributed_usage(ex, _usage_rows(ex, from_date, to_date), site)


def attributed_usage(ex: Extracts, usage: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Rows of ``account``, ``user_id`` and ``seconds`` with roster details and faculty. Course
    accounts (``comp``) are MSE; rostered users get their person faculty, falling back on the
    directory; others are MDHS when their id is on the site's list, else External."""
    people = ex.hpc_person.select(
        "user_id", "username", "email", _full_name().alias("full_name"), "department", F.lit(True).alias("_rostered")
    )
    j = usage.join(people, "user_id", "left")
    j = with_directory_faculty(j, "email", directory_index(ex.staff_directory, site), "d_", site)
    pf = person_faculty_expr(F.col("email"), F.col("department"), site)
    rostered = F.coalesce(F.col("_rostered"), F.lit(False))
    listed = F.col("user_id").isin(*site.mdhs_user_ids) if site.mdhs_user_ids else F.lit(False)
    fac = (
        F.when(F.col("account").startswith("comp"), F.lit("MSE"))
        .when(rostered & (pf != "Unknown"), pf)
        .when(rostered, F.col("d_faculty"))
        .when(listed, F.lit("MDHS"))
        .otherwise(F.lit("External"))
    )
    more = [c for c in usage.columns if c not in ("account", "user_id", "seconds")]
    return j.select(
        *more, "account", "user_id", "username", "email", "full_name", fac.alias("faculty"),
        (F.col("seconds") / 60.0).cast("double").alias("minutes"),
        F.col("seconds").alias("_seconds"), rostered.alias("_rostered"),
    )


def hpc_usage_rejects(listing: DataFrame) -> DataFrame:
    """User ids with usage but no roster entry."""
    return listing.where(~F.col("_rostered")).select("user_id").distinct()


def hpc_faculty_hours(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Whole CPU hours per faculty and a separately floored total, with usage-row counts.
    Computed from whole seconds, so the floors are exact."""
    listing = usage_listing(ex, from_date, to_date, site)
    g = listing.rollup("faculty").agg(F.sum("_seconds").alias("_s"), F.count("*").alias("usage_rows"))
    return g.select(
        F.coalesce(F.col("faculty"), F.lit("Total")).alias("faculty"),
        _whole_hours(F.col("_s")).alias("hours"),
        F.col("usage_rows").cast("long").alias("usage_rows"),
    ).where(F.col("usage_rows") > 0)


def hpc_project_job_counts(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Job records in the period of each account with at least one non-External user."""
    listing = usage_listing(ex, from_date, to_date, site)
    qualifying = listing.where(F.col("faculty") != "External").select("account").distinct()
    jobs = ex.hpc_job.where(
        (F.col("end_date") >= F.lit(str(from_date)).cast("date")) & (F.col("end_date") < F.lit(str(to_date)).cast("date"))
    ).groupBy("account").agg(F.count("*").cast("long").alias("jobs"))
    return jobs.join(qualifying, "account", "left_semi").select("account", "jobs")


def quarterly_usage(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """The attributed usage of each quarter: as ``usage_listing`` over it, with ``quarter_end``."""
    jobs, _ = _quarter_jobs(ex, from_date, to_date)
    usage = jobs.where(F.col("user_id").isNotNull()).groupBy("quarter_end", "account", "user_id").agg(F.sum("cpu_seconds").alias("seconds"))
    return attributed_usage(ex, usage, site)


def _whole_hours(seconds: Column) -> Column:
    return F.floor(seconds.cast("decimal(38,0)") / 3600).cast("long")


def hpc_committee_report(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per quarter, as ``label``, ``section``, ``item`` and ``value``: total hours, and jobs on
    accounts with a user who is not External; then usage rows and whole hours of each faculty,
    0 where there is nothing."""
    jobs, qs = _quarter_jobs(ex, from_date, to_date)
    usage = quarterly_usage(ex, from_date, to_date, site)
    each = lambda *rows: F.explode(F.array(*(F.struct(F.lit(s).alias("section"), i.alias("item"), v.cast("long").alias("value")) for s, i, v in rows))).alias("r")
    faculty, seconds = F.col("faculty"), F.col("seconds")
    sums = usage.rollup("quarter_end", "faculty").agg(F.sum("_seconds").alias("seconds"), F.count("*").alias("rows")).where("quarter_end IS NOT NULL")
    by_faculty = sums.where("faculty IS NOT NULL").select("quarter_end", each(("projects", faculty, F.col("rows")), ("hours", faculty, _whole_hours(seconds))))
    total = sums.where("faculty IS NULL").select("quarter_end", each(("totals", F.lit("Core compute hours"), _whole_hours(seconds))))
    inside = usage.where("faculty != 'External'").select("quarter_end", "account").distinct()
    counted = jobs.groupBy("quarter_end", "account").agg(F.count("*").alias("jobs")).join(inside, ["quarter_end", "account"], "left_semi")
    run = counted.groupBy("quarter_end").agg(F.sum("jobs").alias("jobs")).select("quarter_end", each(("totals", F.lit("Jobs and job arrays"), F.col("jobs"))))
    found = by_faculty.unionByName(total).unionByName(run).select("quarter_end", "r.*")

    nothing = F.lit(0)
    lines = [("totals", F.lit(i), nothing) for i in ("Core compute hours", "Jobs and job arrays")]
    lines += [(s, F.lit(f), nothing) for s in ("projects", "hours") for f in site.faculties]
    form = period_frame(ex.spark, qs).select("label", F.col("last").alias("quarter_end"), each(*lines)).select("label", "quarter_end", "r.section", "r.item")
    return form.join(found, ["quarter_end", "section", "item"], "left").select("label", "section", "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))


def _clean(c: str) -> Column:
    return F.coalesce(F.trim(F.col(c)), F.lit(""))


def hpc_roster(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Attributed HPC users (neither Unknown nor External) as roster rows, sorted by name."""
    p = ex.hpc_person
    p = with_directory_faculty(p, "email", directory_index(ex.staff_directory, site), "d_", site)
    pf = person_faculty_expr(F.col("email"), F.col("department"), site)
    fac = F.when(pf == "Unknown", F.col("d_faculty")).otherwise(pf)
    rows = p.select(
        _clean("username").alias("username"), _clean("email").alias("email"),
        F.concat(_clean("first_name"), F.lit(" "), _clean("last_name")).alias("full_name"),
        _clean("department").alias("department"), fac.alias("faculty"), "user_id",
    ).where(~F.col("faculty").isin("Unknown", "External"))
    return rows.orderBy("full_name", "username", "user_id").select("username", "email", "full_name", "department", "faculty")
