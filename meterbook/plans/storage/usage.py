"""Storage allocation, use and headroom per day, class, group and faculty.

Allocation comes from the signed ledger (a running balance); use and unused headroom come
from the latest meter reading of each collection and product (carried forward). Every
daily table covers its whole date range in one plan; the four product groups of the
by-faculty tables are produced together by giving each row both its class and ``all``.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE, Site
from meterbook.functions.attribution import suborg_label
from meterbook.operators.asof import category_daily, in_force_stretches, reading_deltas, reading_values
from meterbook.operators.calendar import quarters
from meterbook.operators.intervals import _date, check_range, expand_days, running_state
from meterbook.sources.tables import Extracts

Day = dt.date | str
KEY = ["collection_id", "storage_product_id"]


def product_class(product: Column, site: Site = DEFAULT_SITE) -> Column:
    """Class of a product id; NULL for products outside the configured classes."""
    chain = None
    for name, ids in site.product_classes:
        cond = product.isin(*ids)
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    return chain


def _class_names(site: Site) -> list[str]:
    return [n for n, _ in site.product_classes]


def _groups(site: Site) -> list[str]:
    return ["all"] + _class_names(site)


def _ledger(ex: Extracts, site: Site) -> DataFrame:
    return ex.storage_ledger.select(
        "collection_id", "storage_product_id", "application_id", "size",
        F.coalesce(F.col("creation_date"), F.lit(site.undated_ledger_day)).alias("entry_date"),
    )


def _ledger_deltas(ledger: DataFrame, start: Day, end: Day) -> DataFrame:
    check_range(start, end)
    return ledger.where(F.col("entry_date") < _date(end)).withColumn(
        "day", F.greatest(F.col("entry_date"), _date(start))
    )


def daily_storage_allocated(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and class, the ledger balance of entries dated on or before the day."""
    led = _ledger(ex, site).withColumn("product_class", product_class(F.col("storage_product_id"), site))
    d = _ledger_deltas(led.where(F.col("product_class").isNotNull()), start, end).select(
        "product_class", "day", F.col("size").alias("allocated")
    )
    return category_daily(d, ["product_class"], [(c,) for c in _class_names(site)], "allocated", start, end,
                          "decimal(25,2)")


def _request_faculty(ex: Extracts, site: Site) -> DataFrame:
    """Faculty label per storage request: another institution is external; else the home
    sub-organisation; else unknown. One row per request id (the lowest collection wins)."""
    c = ex.storage_collection.where(F.col("request_id").isNotNull())
    one = c.groupBy("request_id").agg(
        F.min_by(F.struct("institution_id", "suborg_id"), F.col("collection_id")).alias("_r")
    )
    inst, sub = F.col("_r.institution_id"), F.col("_r.suborg_id")
    label = (
        F.when(inst.isNotNull() & (inst != site.home_institution_id), F.lit("external"))
        .otherwise(F.coalesce(suborg_label(sub, site.suborg_labels), F.lit("unknown")))
    )
    return one.select(F.col("request_id").alias("application_id"), label.alias("faculty"))


def _group_faculty_dense(site: Site) -> list[tuple]:
    return list(itertools.product(_groups(site), site.storage_faculty_labels))


def _with_groups(df: DataFrame, site: Site) -> DataFrame:
    cls = product_class(F.col("storage_product_id"), site)
    return df.where(cls.isNotNull()).withColumn("product_group", F.explode(F.array(F.lit("all"), cls)))


def daily_storage_allocated_by_faculty(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day, product group and faculty, ledger balance attributed through the entry's request."""
    led = _ledger(ex, site).join(_request_faculty(ex, site), "application_id", "left").withColumn(
        "faculty", F.coalesce("faculty", F.lit("unknown"))
    )
    d = _ledger_deltas(_with_groups(led, site), start, end).select(
        "product_group", "faculty", "day", F.col("size").alias("allocated")
    )
    return category_daily(d, ["product_group", "faculty"], _group_faculty_dense(site), "allocated", start, end,
                          "decimal(25,2)")


def _readings(ex: Extracts, site: Site, home_only: bool = True) -> DataFrame:
    r = ex.storage_reading
    if home_only:
        r = r.where(F.col("storage_product_id").isin(*site.home_products))
    return r


def _used_value() -> Column:
    return F.col("used_capacity")


def _headroom_value() -> Column:
    return F.col("allocated_capacity") - F.col("used_capacity")


def _daily_by_class(ex: Extracts, start: Day, end: Day, value: Column, name: str, out_type: str, site: Site) -> DataFrame:
    vals = reading_values(_readings(ex, site), KEY, "extraction_date", value, name)
    d = reading_deltas(vals, KEY, "extraction_date", name, start, end).withColumn(
        "product_class", product_class(F.col("storage_product_id"), site)
    )
    return category_daily(d, ["product_class"], [(c,) for c in _class_names(site)], name, start, end, out_type)


def daily_storage_used(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and class, used capacity of the latest readings of each collection and product."""
    return _daily_by_class(ex, start, end, _used_value(), "used", "decimal(25,2)", site)


def daily_storage_headroom_unused(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day and class, allocated minus used capacity of the latest readings (may be negative)."""
    return _daily_by_class(ex, start, end, _headroom_value(), "headroom", "decimal(26,2)", site)


def _collection_faculty_for_use(ex: Extracts, site: Site) -> DataFrame:
    """Faculty of a collection for use figures: a home request gives its sub-organisation
    (unknown outside 1..n); anything else is external."""
    c = ex.storage_collection
    home = (F.col("institution_id") == site.home_institution_id) & F.col("request_id").isNotNull()
    label = F.when(home, F.coalesce(suborg_label(F.col("suborg_id"), site.suborg_labels), F.lit("unknown")))
    return c.select("collection_id", label.alias("faculty"))


def _daily_by_faculty(ex: Extracts, start: Day, end: Day, value: Column, name: str, out_type: str, site: Site) -> DataFrame:
    vals = reading_values(_readings(ex, site), KEY, "extraction_date", value, name)
    d = reading_deltas(vals, KEY, "extraction_date", name, start, end)
    d = d.join(_collection_faculty_for_use(ex, site), "collection_id", "left").withColumn(
        "faculty", F.coalesce("faculty", F.lit("external"))
    )
    d = _with_groups(d, site)
    return category_daily(d, ["product_group", "faculty"], _group_faculty_dense(site), name, start, end, out_type)


def daily_storage_used_by_faculty(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day, product group and faculty, used capacity of the latest readings."""
    return _daily_by_faculty(ex, start, end, _used_value(), "used", "decimal(25,2)", site)


def daily_storage_headroom_unused_by_faculty(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per day, product group and faculty, unused headroom of the latest readings."""
    return _daily_by_faculty(ex, start, end, _headroom_value(), "headroom", "decimal(26,2)", site)


def storage_capacity_snapshot(ex: Extracts, as_of: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Raw capacity of each class in GB (1000 x the TB figure), dated ``as_of``."""
    p = ex.storage_product.withColumn("product_class", product_class(F.col("product_id"), site))
    sums = p.where(F.col("product_class").isNotNull()).groupBy("product_class").agg(F.sum("capacity").alias("c"))
    classes = p.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in _class_names(site)])).alias("product_class")
    )
    return classes.join(sums, "product_class", "left").select(
        F.lit(str(as_of)).cast("date").alias("day"), "product_class",
        (F.coalesce(F.col("c"), F.lit(0)) * 1000).cast("decimal(28,2)").alias("capacity"),
    )


def daily_storage_headroom_unallocated(
    ex: Extracts, start: Day, end: Day, as_of: Day, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Per day and class, snapshot capacity minus ledger balance, truncated to whole GB."""
    cap = storage_capacity_snapshot(ex, as_of, site).select("product_class", "capacity")
    alloc = daily_storage_allocated(ex, start, end, site)
    j = alloc.join(cap, "product_class", "left")
    diff = F.when(F.col("capacity").isNull() | F.col("allocated").isNull(), F.lit(0)).otherwise(
        (F.col("capacity") - F.col("allocated")).cast("long")
    )
    return j.select("day", "product_class", diff.cast("long").alias("unallocated"))


def _latest_before(ex: Extracts, cutoff_exclusive: Column, site: Site, home_only: bool = True) -> DataFrame:
    """Per key, the summed used capacity of all readings at its latest date before the cut-off."""
    r = _readings(ex, site, home_only).where(F.col("extraction_date") < cutoff_exclusive)
    vals = reading_values(r, KEY, "extraction_date", F.col("used_capacity"), "used")
    latest = vals.groupBy(*KEY).agg(F.max("extraction_date").alias("extraction_date"))
    return vals.join(latest, [*KEY, "extraction_date"], "left_semi")


def storage_used_by_product(ex: Extracts, cutoff: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Used capacity at one cut-off (inclusive) for each home product, with its label."""
    latest = _latest_before(ex, F.date_add(F.lit(str(cutoff)).cast("date"), 1), site)
    per = latest.groupBy("storage_product_id").agg(F.sum("used").alias("used"))
    products = ex.spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in site.home_products])).alias("product_id"))
    labels = ex.storage_product.select("product_id", "product_label")
    return products.join(labels, "product_id", "left").join(
        per.withColumnRenamed("storage_product_id", "product_id"), "product_id", "left"
    ).select(
        F.col("product_id").cast("int").alias("product_id"), "product_label",
        F.coalesce(F.col("used"), F.lit(0)).cast("decimal(25,2)").alias("used"),
    )


def collection_used_before(ex: Extracts, date: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per collection, used capacity of its latest readings strictly before ``date``; positive only."""
    latest = _latest_before(ex, F.lit(str(date)).cast("date"), site)
    return latest.groupBy("collection_id").agg(F.sum("used").cast("decimal(25,2)").alias("used")).where(
        F.col("used") > 0
    )


def collection_balance_daily(ex: Extracts, start: Day, end: Day, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per collection, product and day, the running ledger balance, every day of the range."""
    led = _ledger(ex, site)
    keys = led.select(*KEY).distinct().select(*KEY, _date(start).alias("day"), F.lit(0).cast("decimal(15,2)").alias("size"))
    d = _ledger_deltas(led, start, end).select(*KEY, "day", "size").unionByName(keys)
    daily = d.groupBy(*KEY, "day").agg(F.sum("size").alias("balance"))
    state = running_state(daily, KEY, ["balance"], end)
    return expand_days(state).select(*KEY, "day", F.col("balance").cast("decimal(25,2)").alias("balance"))


def collection_used_daily(ex: Extracts, start: Day, end: Day) -> DataFrame:
    """Per collection, product and day from its first reading, the used capacity in force
    (NULL when every row of the in-force date is NULL)."""
    check_range(start, end)
    vals = reading_values(ex.storage_reading, KEY, "extraction_date", F.col("used_capacity"), "used")
    vals = vals.where(F.col("extraction_date") < _date(end))
    st = in_force_stretches(vals, KEY, "extraction_date")
    st = st.select(
        *KEY,
        F.greatest(F.col("extraction_date"), _date(start)).alias("day"),
        F.coalesce(F.col("next_date"), _date(end)).alias("next_day"),
        "used",
    ).where(F.col("next_day") > F.col("day"))
    return expand_days(st).select(*KEY, "day", F.col("used").cast("decimal(25,2)").alias("used"))


def storage_ledger_audit(ex: Extracts) -> DataFrame:
    """Per collection and product in the ledger: entries, net size, withdrawals, undated
    entries and the first and last dates."""
    led = ex.storage_ledger
    return led.groupBy(*KEY).agg(
        F.count("*").cast("long").alias("entries"),
        F.sum("size").cast("decimal(25,2)").alias("net_size"),
        F.coalesce(F.sum(F.when(F.col("size") < 0, F.col("size"))), F.lit(0)).cast("decimal(25,2)").alias("returned"),
        F.count_if(F.col("creation_date").isNull()).cast("long").alias("undated"),
        F.min("creation_date").alias("first_date"),
        F.max("creation_date").alias("last_date"),
    )


def product_label_drift(ex: Extracts, site: Site = DEFAULT_SITE) -> DataFrame:
    """Product labels seen but not expected ('unexpected') and expected but not seen ('missing')."""
    seen = ex.storage_product.select(F.col("product_label").alias("label")).where(F.col("label").isNotNull()).distinct()
    expected = ex.spark.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in site.expected_product_labels])).alias("label")
    )
    return _symmetric_difference(seen, expected, "label")


def _symmetric_difference(seen: DataFrame, expected: DataFrame, col: str) -> DataFrame:
    s = seen.withColumn("_s", F.lit(True))
    e = expected.withColumn("_e", F.lit(True))
    j = s.join(e, col, "full_outer")
    return j.where(F.col("_s").isNull() | F.col("_e").isNull()).select(
        col, F.when(F.col("_e").isNull(), F.lit("unexpected")).otherwise(F.lit("missing")).alias("status")
    )


def quarter_cutoffs(as_of: Day, lookback_days: int = 456) -> list[tuple[dt.date, dt.date]]:
    """(quarter end, day after) of quarters whose end lies in [as_of - lookback, as_of)."""
    a = dt.date.fromisoformat(str(as_of))
    lo = a - dt.timedelta(days=lookback_days)
    qs = quarters(dt.date(lo.year - 1, 1, 1), dt.date(a.year + 1, 1, 1))
    return [(q.end, q.after) for q in qs if lo <= q.end < a]


def used_before_cutoffs(ex: Extracts, cutoffs: Sequence[dt.date], site: Site, home_only: bool = True) -> DataFrame:
    """Per cut-off (exclusive) and collection, used capacity of the latest readings before it.

    Each reading date is in force until the key's next date, so it answers exactly the
    cut-offs in (date, next date]; one pass serves every cut-off."""
    vals = reading_values(_readings(ex, site, home_only), KEY, "extraction_date", F.col("used_capacity"), "used")
    st = in_force_stretches(vals, KEY, "extraction_date")
    arr = F.array(*[F.lit(c) for c in cutoffs])
    c = F.col("cutoff")
    paired = st.select("collection_id", "extraction_date", "next_date", "used", F.explode(arr).alias("cutoff"))
    kept = paired.where((F.col("extraction_date") < c) & (F.col("next_date").isNull() | (F.col("next_date") >= c)))
    return kept.groupBy("cutoff", "collection_id").agg(F.sum("used").alias("used"))
