"""The storage ledger entry by entry, its totals by faculty, and when storage will be full."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions.attribution import suborg_label
from meterbook.operators.history import running_totals
from meterbook.plans.storage.usage import daily_storage_used, storage_capacity_snapshot
from meterbook.sources.tables import Extracts


def storage_ledger_history(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every ledger entry of a home product with its place in the history of its collection and
    product, and the balance after it. Entries go by id, whatever their dates."""
    entries = ex.storage_ledger.where(F.col("storage_product_id").isin(*site.home_products)).select(
        "entry_id", "collection_id", "storage_product_id", "size", "creation_date", F.lit(1).cast("long").alias("entry")
    )
    names = ex.storage_collection.select("collection_id", "collection_name")
    history = running_totals(entries, ["collection_id", "storage_product_id"], "entry_id", ["entry", "size"])
    return history.join(names, "collection_id", "left").select(
        "entry_id", "collection_id", "storage_product_id", "collection_name", F.col("running_entry").cast("long").alias("position"),
        "size", "creation_date", F.col("running_size").cast("decimal(25,2)").alias("balance"),
    )


def storage_ledger_by_faculty(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Number and net size of the ledger entries per product and the faculty that their request
    names; External where it names none. Of collections that share a request the first decides."""
    requests = ex.storage_collection.where(F.col("request_id").isNotNull()).groupBy(F.col("request_id").alias("application_id")).agg(
        F.min(F.struct("collection_id", "suborg_id")).alias("first")
    )
    named = requests.select("application_id", suborg_label(F.col("first.suborg_id"), site.suborg_labels).alias("faculty"))
    sums = ex.storage_ledger.groupBy("storage_product_id", "application_id").agg(F.count("*").alias("entries"), F.sum("size").alias("net_size"))
    return sums.join(named, "application_id", "left").groupBy("storage_product_id", F.coalesce("faculty", F.lit("External")).alias("faculty")).agg(
        F.sum("entries").cast("long").alias("entries"), F.sum("net_size").cast("decimal(25,2)").alias("net_size")
    )


def storage_exhaustion_forecast(ex: Extracts, as_of: dt.date, days: int = 365, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per product class: capacity, use on the last day before ``as_of``, growth per day by the
    least-squares line through the daily use of the last ``days``, and days until storage is
    full: 0 if it is, NULL if use does not grow."""
    start = as_of - dt.timedelta(days=days)
    # Days are equally spaced, so the slope is a weighted sum of the values, exact until the last division.
    weight = 2 * F.datediff("day", F.lit(start)) - (days - 1)
    trend = daily_storage_used(ex, start, as_of, site).groupBy("product_class").agg(
        F.max_by("used", "day").alias("used"), F.sum(F.col("used") * weight).cast("double").alias("weighted")
    )
    growth = F.col("weighted") * 6.0 / float(days * (days**2 - 1))
    free = (F.col("capacity") - F.col("used")).cast("double")
    return storage_capacity_snapshot(ex, as_of, site).join(trend.withColumn("growth_per_day", growth), "product_class").select(
        "product_class", "capacity", "used", "growth_per_day",
        F.when(free <= 0, 0.0).when(F.col("growth_per_day") > 0, free / F.nullif("growth_per_day", F.lit(0.0))).alias("days_left"),
    )
