"""Reports across all services: who used them, and what each faculty used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions.attribution import contains_home_any_case, email_key
from meterbook.operators.calendar import quarters
from meterbook.plans.attribution.faculties import directory_index, with_directory_faculty
from meterbook.plans.cloud.periodic import (
    _dense, quarterly_active_users_by_faculty, quarterly_core_hours_by_faculty, quarterly_home_users,
)
from meterbook.plans.hpc.usage import _quarter_jobs, _whole_hours, quarterly_usage
from meterbook.plans.storage.statements import collection_faculty
from meterbook.plans.storage.usage import used_before_cutoffs
from meterbook.sources.tables import Extracts

Day = dt.date | str
SERVICES = {"cloud": 1, "hpc": 2, "storage": 4}
QUARTER = ["quarter_end", "faculty"]


def _collections_in_use(ex: Extracts, from_date: Day, to_date: Day, site: Site) -> DataFrame:
    """``quarter_end``, ``collection_id`` and ``used`` of collections in use at each quarter's end."""
    cutoffs = [q.after for q in quarters(from_date, to_date)]
    return used_before_cutoffs(ex, cutoffs, site).where("used > 0").withColumn("quarter_end", F.date_sub("cutoff", 1)).drop("cutoff")


def quarterly_people_served(ex: Extracts, from_date: Day, to_date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per quarter and faculty: distinct home e-mails that used the cloud, HPC or storage, each
    service by itself, and more than one. Every person is one row with a bit per service."""
    jobs, qs = _quarter_jobs(ex, from_date, to_date)
    hpc = jobs.select("quarter_end", "user_id").distinct().join(ex.hpc_person.select("user_id", "email"), "user_id")
    keepers = ex.storage_collection.select("collection_id", F.col("custodians.email").alias("emails"))
    storage = _collections_in_use(ex, from_date, to_date, site).join(keepers, "collection_id").select("quarter_end", F.explode("emails").alias("email"))
    users = {"cloud": quarterly_home_users(ex, qs, site), "hpc": hpc, "storage": storage}

    def marked(service: str) -> DataFrame:
        rows = users[service]
        mail = F.col("mail") if "mail" in rows.columns else email_key(F.col("email"))
        return rows.select("quarter_end", mail.alias("mail"), F.lit(SERVICES[service]).alias("service")).where(contains_home_any_case(F.col("mail"), site))

    people = marked("cloud").unionByName(marked("hpc")).unionByName(marked("storage")).groupBy("quarter_end", "mail").agg(F.bit_or("service").alias("services"))
    counts = with_directory_faculty(people, "mail", directory_index(ex.staff_directory, site), "", site).groupBy(*QUARTER).agg(
        F.count("*").alias("people"),
        *(F.count_if(F.col("services").bitwiseAND(F.lit(bit)) > 0).alias(name) for name, bit in SERVICES.items()),
        F.count_if(F.bit_count("services") > 1).alias("several"),
    )
    return _dense(ex.spark, qs, site.faculties, "faculty").join(counts, QUARTER, "left").na.fill(0).select(*QUARTER, "people", *SERVICES, "several")


def quarterly_faculty_statement(ex: Extracts, from_date: Day, to_date: Day, as_of: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per quarter and faculty: cloud core-hours and users, storage in use at the quarter's end,
    and whole HPC hours; 0 where there is nothing."""
    storage = (
        _collections_in_use(ex, from_date, to_date, site).join(collection_faculty(ex, site), "collection_id", "left")
        .groupBy("quarter_end", F.coalesce("faculty", F.lit("Unknown")).alias("faculty")).agg(F.sum("used").alias("storage_used"))
    )
    hpc = quarterly_usage(ex, from_date, to_date, site).groupBy(*QUARTER).agg(_whole_hours(F.sum("_seconds")).alias("hpc_hours"))
    cloud = quarterly_core_hours_by_faculty(ex, from_date, to_date, as_of, site).join(quarterly_active_users_by_faculty(ex, from_date, to_date, site), QUARTER)
    return cloud.join(storage, QUARTER, "left").join(hpc, QUARTER, "left").select(
        *QUARTER, "core_hours", "users", F.coalesce("storage_used", F.lit(0)).cast("decimal(25,2)").alias("storage_used"),
        F.coalesce("hpc_hours", F.lit(0).cast("long")).alias("hpc_hours"),
    )
