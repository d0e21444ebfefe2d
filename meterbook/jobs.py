"""Runnable reports: one function per report, taking a session and the folder of extracts.

Each job runs its report over the whole extract with the standard parameters below and
returns the result as a DataFrame. Jobs whose report is stored (daily tables, snapshots,
exports) also write it, under a fresh folder of the session's shared work folder
(``spark.checkpoint.dir``), and return what was stored.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.plans.attribution import faculties as A
from meterbook.plans.cloud import allocations as AL
from meterbook.plans.cloud import capacity as CC
from meterbook.plans.cloud import daily as D
from meterbook.plans.cloud import periodic as Q
from meterbook.plans.hpc import usage as H
from meterbook.plans.monitoring import payloads as M
from meterbook.plans.quality import checks as QC
from meterbook.plans.reports import harvest as HV
from meterbook.plans.reports import services as SV
from meterbook.plans.reports import tables as RT
from meterbook.plans.storage import ledger as SL
from meterbook.plans.storage import statements as ST
from meterbook.plans.storage import usage as SU
from meterbook.sources import sinks
from meterbook.sources.store import DailyTable, KeptTable
from meterbook.sources.tables import Extracts, ExtractsKnownAt
from meterbook.streaming import feeds

log = logging.getLogger(__name__)

# Standard parameters: the extracts were taken at 2017-01-01 00:00.
AS_OF = dt.date(2017, 1, 1)
CLOUD_START = dt.date(2013, 1, 1)
STORAGE_START = dt.date(2014, 6, 1)
HPC_START = dt.date(2015, 1, 1)
YEARS = (2013, 2014, 2015, 2016)
STORAGE_CUTOFF = dt.date(2016, 12, 31)
COHORT_PATTERN = "(?i)genome|virus"
COHORT_START = dt.date(2016, 10, 1)
COHORT_PREFIX = "(?i)^(genome|virus)(-|_| )"
COHORT_LIKE = "%climate%"
COHORT_EMAIL = "riverbend"
UTILISATION_START = dt.date(2016, 1, 1)
LOOKUP_NAME_PATTERN = "%genome%"
LOOKUP_EMAILS = ("noor.nguyen@northgate.example", "liam.delacroix@northgate.example")
CAPACITY_SIZE = "ram_8gb"
CAPACITY_LOOKBACK_DAYS = 31
FRESHNESS_SINCE = dt.datetime(2016, 12, 31)
FACULTY_OF_INTEREST = "MDHS"
HARVEST_RUNS = (dt.date(2016, 10, 1), dt.date(2016, 11, 15), AS_OF)


def _ex(spark: SparkSession, sf_dir: str) -> Extracts:
    return Extracts(spark, sf_dir)


def _stored(spark: SparkSession, name: str) -> str:
    return sinks.new_work_dir(spark, name)


# attribution

def department_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.department_faculty(_ex(spark, sf_dir))


def person_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.person_faculty(_ex(spark, sf_dir))


def department_number_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.department_number_faculty(_ex(spark, sf_dir))


def for_code_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.for_code_faculty(_ex(spark, sf_dir))


def dominant_research_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.dominant_research_code(_ex(spark, sf_dir))


def directory_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.directory_faculty(_ex(spark, sf_dir))


def owner_fallback_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.owner_fallback_faculty(_ex(spark, sf_dir))


def latest_allocation_revision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the current revisions into the stored allocation table by project. A stored
    revision gives way only to a newer one."""
    ex = _ex(spark, sf_dir)
    latest = A.latest_allocation_revision(ex)
    table = sinks.SnapshotTable(spark, _stored(spark, "allocation"), latest.schema)
    table.commit(A.latest_revisions(table.read().unionByName(latest)))
    return table.read()


def project_faculty_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute projects into the stored attribution table, keeping earlier attributions."""
    ex = _ex(spark, sf_dir)
    rows = A.attribute_projects(ex)
    table = KeptTable(spark, _stored(spark, "project_faculty"), rows.schema)
    log.info("attributed %d new projects", table.add_absent(rows, ["project_id"]))
    return table.read()


def project_faculty_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.project_faculty_changes(_ex(spark, sf_dir))


# cloud, daily

def daily_project_vcpus_used(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.daily_project_vcpus_used(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def daily_vcpus_used_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store the daily table, keyed by day."""
    table = DailyTable(spark, _stored(spark, "vcpus_used_by_faculty"), RT.DAILY_FACULTY_SCHEMA)
    new = D.daily_vcpus_used_by_faculty(_ex(spark, sf_dir), CLOUD_START, AS_OF)
    table.replace_days(new, CLOUD_START, AS_OF)
    return table.read()


def daily_vcpus_allocated_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.daily_vcpus_allocated_by_faculty(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def daily_vcpus_by_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.daily_vcpus_by_cell(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def daily_peak_vcpus_by_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CC.daily_peak_vcpus_by_cell(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def project_daily_vcpu_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CC.project_daily_vcpu_hours(_ex(spark, sf_dir), CLOUD_START, AS_OF, AS_OF)


def published_vs_final_vcpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CC.published_vs_final_vcpus(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def project_quota_utilisation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return CC.project_quota_utilisation(_ex(spark, sf_dir), UTILISATION_START, AS_OF)


def daily_capacity_by_contributor(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.daily_capacity_by_contributor(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store the report keyed by day."""
    new = D.daily_active_users(_ex(spark, sf_dir), CLOUD_START, AS_OF)
    table = DailyTable(spark, _stored(spark, "active_users"), new.schema)
    table.replace_days(new, CLOUD_START, AS_OF)
    return table.read()


def approx_daily_active_creators(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.approx_daily_active_creators(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def daily_top_twenty_projects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.daily_top_twenty_projects(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def daily_private_cell_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return D.daily_private_cell_usage(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def incremental_daily_harvest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RT.incremental_daily_harvest(_ex(spark, sf_dir), _stored(spark, "harvest"), CLOUD_START, AS_OF)


def nightly_harvest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay three runs of the harvest into one store, each with the source as it was then."""
    store = _stored(spark, "nightly")
    for run in HARVEST_RUNS:
        HV.harvest(ExtractsKnownAt(spark, sf_dir, run), store, run, CLOUD_START)
    return HV.harvested(spark, store)


def streaming_daily_vcpus_used(spark: SparkSession, sf_dir: str) -> DataFrame:
    ex = _ex(spark, sf_dir)
    home = A.home_projects(ex.cloud_project).select(F.col("id").alias("project_id"))
    return feeds.daily_vcpus_used_feed(
        spark, sf_dir, home, _stored(spark, "vcpus_feed"), CLOUD_START, AS_OF, glob="vm_instance.parquet"
    )


# cloud, periodic and ad hoc

def quarterly_activity_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the quarters and add those later than the last stored quarter."""
    new = Q.quarterly_activity_figures(_ex(spark, sf_dir), CLOUD_START, AS_OF)
    table = sinks.SnapshotTable(spark, _stored(spark, "activity"), new.schema)
    last = table.read().agg(F.max("quarter_end")).first()[0]
    if last is not None:
        new = new.where(F.col("quarter_end") > F.lit(last))
    table.commit(table.read().unionByName(new))
    return table.read()


def quarterly_active_users_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.quarterly_active_users_by_faculty(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def project_core_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.project_core_hours(_ex(spark, sf_dir), CLOUD_START, AS_OF, AS_OF)


def quarterly_core_hours_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.quarterly_core_hours_by_faculty(_ex(spark, sf_dir), CLOUD_START, AS_OF, AS_OF)


def quarterly_user_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.quarterly_user_shares(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def quarterly_core_hour_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.quarterly_core_hour_shares(_ex(spark, sf_dir), CLOUD_START, AS_OF, AS_OF)


def quarterly_committee_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the report and write one tab-separated file per section."""
    rep = Q.quarterly_committee_report(_ex(spark, sf_dir), CLOUD_START, AS_OF, AS_OF)
    out = _stored(spark, "committee")
    sinks.write_sections(rep, out, "section", "\t")
    return spark.read.option("header", True).option("sep", "\t").schema(
        "label string, item string, value bigint, percentage double, section string"
    ).csv(out).select("label", "section", "item", "value", "percentage")


def yearly_vcpu_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.yearly_vcpu_totals(_ex(spark, sf_dir), YEARS)


def yearly_vcpu_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and write a comma-separated listing per year."""
    rows = Q.yearly_vcpu_hours(_ex(spark, sf_dir), YEARS, AS_OF)
    out = _stored(spark, "yearly_hours")
    rows.write.partitionBy("year").option("header", True).csv(out)
    return spark.read.option("header", True).schema(
        "project_id string, faculty string, vcpu_hours bigint, year int"
    ).csv(out).select("year", "project_id", "faculty", "vcpu_hours")


def yearly_hours_by_cell_for_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.yearly_hours_by_cell_for_faculty(_ex(spark, sf_dir), FACULTY_OF_INTEREST, YEARS, AS_OF)


def project_cohort_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.project_cohort_usage(_ex(spark, sf_dir), COHORT_PATTERN, CLOUD_START, AS_OF, AS_OF)


def cohort_usage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listed cohort holds the default projects of one institution's accounts."""
    ex = _ex(spark, sf_dir)
    listed = ex.cloud_account.where(F.col("email").ilike(f"%{COHORT_EMAIL}%")).select(F.col("default_project").alias("project_id"))
    return CC.cohort_usage_report(ex, COHORT_PREFIX, COHORT_LIKE, listed, COHORT_START, AS_OF, AS_OF)


def project_lifetime_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Q.project_lifetime_listing(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def allocation_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return AL.allocation_lookup(_ex(spark, sf_dir), LOOKUP_EMAILS, LOOKUP_NAME_PATTERN)


def quota_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return AL.quota_summary(_ex(spark, sf_dir))


def allocation_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return AL.allocation_change_feed(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def home_project_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return AL.home_project_contacts(_ex(spark, sf_dir))


def allocation_key_link(spark: SparkSession, sf_dir: str) -> DataFrame:
    return AL.allocation_key_link(_ex(spark, sf_dir))


# HPC

def hpc_yearly_user_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.hpc_yearly_user_totals(_ex(spark, sf_dir))


def hpc_quarterly_project_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.hpc_quarterly_project_usage(_ex(spark, sf_dir), HPC_START, AS_OF)


def hpc_quarterly_job_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.hpc_quarterly_job_count(_ex(spark, sf_dir), HPC_START, AS_OF)


def hpc_quarterly_faculty_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.hpc_quarterly_faculty_minutes(_ex(spark, sf_dir), HPC_START, AS_OF)


def hpc_unattributed_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.hpc_unattributed_users(_ex(spark, sf_dir), HPC_START, AS_OF)


def hpc_faculty_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.hpc_faculty_hours(_ex(spark, sf_dir), HPC_START, AS_OF)


def hpc_project_job_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return H.hpc_project_job_counts(_ex(spark, sf_dir), HPC_START, AS_OF)


def hpc_usage_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The listing, with user ids that have usage but no roster entry written as rejects."""
    ex = _ex(spark, sf_dir)
    listing = H.usage_listing(ex, HPC_START, AS_OF)
    H.hpc_usage_rejects(listing).write.parquet(_stored(spark, "hpc_rejects"))
    return listing.select("account", "user_id", "username", "email", "full_name", "faculty", "minutes")


def hpc_committee_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble the report and write one tab-separated file per quarter."""
    out = _stored(spark, "hpc_committee")
    sinks.write_sections(H.hpc_committee_report(_ex(spark, sf_dir), HPC_START, AS_OF), out, "label", "\t")
    written = spark.read.option("header", True).option("sep", "\t").schema("section string, item string, value bigint, label string").csv(out)
    return written.select("label", "section", "item", "value")


def hpc_roster_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the roster as CSV with a header, sorted by name."""
    rows = H.hpc_roster(_ex(spark, sf_dir))
    out = _stored(spark, "hpc_roster")
    sinks.write_csv(rows, out, ["username", "email", "full_name", "department", "faculty"])
    return rows


# monitoring

def capacity_series_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.capacity_series_flatten(_ex(spark, sf_dir))


def capacity_csv_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.capacity_csv_clean(_ex(spark, sf_dir))


def free_capacity_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.free_capacity_selection(
        _ex(spark, sf_dir), CAPACITY_SIZE, CAPACITY_LOOKBACK_DAYS, dt.datetime.combine(AS_OF, dt.time())
    )


def service_availability_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.service_availability_parse(_ex(spark, sf_dir))


def outage_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.outage_hours(_ex(spark, sf_dir))


def lowest_uptime(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.lowest_uptime(_ex(spark, sf_dir))


def streaming_capacity_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feeds.capacity_points_feed(spark, sf_dir, _stored(spark, "capacity_feed"), glob="monitor_payload.parquet")


# data quality

def source_freshness_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return QC.source_freshness_check(_ex(spark, sf_dir), FRESHNESS_SINCE)


def cell_name_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return QC.cell_name_drift(_ex(spark, sf_dir))


def instance_zone_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return QC.instance_zone_audit(_ex(spark, sf_dir))


def ghost_instances(spark: SparkSession, sf_dir: str) -> DataFrame:
    return QC.ghost_instances(_ex(spark, sf_dir))


def completeness_and_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    return QC.completeness_and_orphans(_ex(spark, sf_dir))


# across services

def quarterly_people_served(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SV.quarterly_people_served(_ex(spark, sf_dir), CLOUD_START, AS_OF)


def quarterly_faculty_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the statement and write one comma-separated file per quarter."""
    out = _stored(spark, "faculty_statement")
    sinks.write_sections(SV.quarterly_faculty_statement(_ex(spark, sf_dir), CLOUD_START, AS_OF, AS_OF), out, "quarter_end", ",")
    written = spark.read.option("header", True).schema(
        "faculty string, core_hours bigint, users bigint, storage_used decimal(25,2), hpc_hours bigint, quarter_end date"
    ).csv(out)
    return written.select("quarter_end", "faculty", "core_hours", "users", "storage_used", "hpc_hours")


# report tables

def _stored_faculty_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_vcpus_used_by_faculty(spark, sf_dir)


def report_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RT.report_slice(_stored_faculty_daily(spark, sf_dir), dt.date(2016, 12, 31), 12)


def report_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RT.report_series(report_slice(spark, sf_dir))


def report_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RT.report_csv_export(_stored_faculty_daily(spark, sf_dir), _stored(spark, "faculty_csv"))


def keyed_report_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    return RT.top_twenty_store(
        _ex(spark, sf_dir), _stored(spark, "top_twenty"),
        [(dt.date(2016, 12, 1), dt.date(2016, 12, 20)), (dt.date(2016, 12, 10), AS_OF)],
    )


# storage

def daily_storage_allocated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and store the daily table by day."""
    new = SU.daily_storage_allocated(_ex(spark, sf_dir), STORAGE_START, AS_OF)
    table = DailyTable(spark, _stored(spark, "storage_allocated"), new.schema)
    table.replace_days(new, STORAGE_START, AS_OF)
    return table.read()


def daily_storage_allocated_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.daily_storage_allocated_by_faculty(_ex(spark, sf_dir), STORAGE_START, AS_OF)


def daily_storage_used(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.daily_storage_used(_ex(spark, sf_dir), STORAGE_START, AS_OF)


def daily_storage_used_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.daily_storage_used_by_faculty(_ex(spark, sf_dir), STORAGE_START, AS_OF)


def daily_storage_headroom_unused(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.daily_storage_headroom_unused(_ex(spark, sf_dir), STORAGE_START, AS_OF)


def daily_storage_headroom_unused_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.daily_storage_headroom_unused_by_faculty(_ex(spark, sf_dir), STORAGE_START, AS_OF)


def storage_capacity_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the snapshot to the stored capacity history, replacing one of the same date."""
    new = SU.storage_capacity_snapshot(_ex(spark, sf_dir), AS_OF)
    table = DailyTable(spark, _stored(spark, "capacity_history"), new.schema)
    table.replace_days(new, AS_OF, AS_OF + dt.timedelta(days=1))
    return table.read()


def daily_storage_headroom_unallocated(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.daily_storage_headroom_unallocated(_ex(spark, sf_dir), STORAGE_START, AS_OF, AS_OF)


def storage_used_by_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.storage_used_by_product(_ex(spark, sf_dir), STORAGE_CUTOFF)


def collection_used_before(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.collection_used_before(_ex(spark, sf_dir), AS_OF)


def collection_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ST.collection_faculty(_ex(spark, sf_dir))


def collection_chief_custodian(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ST.collection_chief_custodian(_ex(spark, sf_dir))


def quarterly_storage_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ST.quarterly_storage_shares(_ex(spark, sf_dir), AS_OF)


def yearly_storage_statement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and write the statement ordered by faculty as comma-separated text."""
    rows = ST.yearly_storage_statement(_ex(spark, sf_dir), YEARS)
    sinks.write_csv(rows.orderBy("faculty", "year", "collection_id"), _stored(spark, "storage_statement"))
    return rows


def storage_ledger_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.storage_ledger_audit(_ex(spark, sf_dir))


def storage_ledger_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SL.storage_ledger_history(_ex(spark, sf_dir))


def storage_ledger_by_faculty(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SL.storage_ledger_by_faculty(_ex(spark, sf_dir))


def storage_exhaustion_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SL.storage_exhaustion_forecast(_ex(spark, sf_dir), AS_OF)


def product_label_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.product_label_drift(_ex(spark, sf_dir))


def collection_balance_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.collection_balance_daily(_ex(spark, sf_dir), STORAGE_START, AS_OF)


def collection_used_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SU.collection_used_daily(_ex(spark, sf_dir), STORAGE_START, AS_OF)


def streaming_storage_used(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feeds.storage_used_feed(spark, sf_dir, _stored(spark, "storage_feed"), STORAGE_START, AS_OF,
                                   glob="storage_reading.parquet")
