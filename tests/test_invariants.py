"""Laws that tie the reports together, checked on the small extract and the odd one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterbook.functions import periods as P
from meterbook.operators.intervals import day_stretches
from meterbook.operators.sweep import distinct_daily
from meterbook.plans.cloud import daily as D
from meterbook.plans.cloud import periodic as Q
from meterbook.plans.storage import usage as U
from meterbook.sources.tables import Extracts

S, E = "2015-01-01", "2017-01-01"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ex(request, spark, data_dir):
    return Extracts(spark, os.path.join(data_dir, request.param))


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_faculties_add_up_to_projects(ex):
    by_fac = D.daily_vcpus_used_by_faculty(ex, S, E).groupBy("day").agg(F.sum("vcpus").alias("v"))
    by_proj = D.daily_project_vcpus_used(ex, S, E).groupBy("day").agg(F.sum("vcpus").alias("v"))
    joined = by_fac.join(by_proj, "day", "left").select("day", by_fac["v"], F.coalesce(by_proj["v"], F.lit(0)).alias("p"))
    assert joined.where("v <> p").count() == 0


def test_cells_add_up_to_all_instances(ex):
    per_cell = D.daily_vcpus_by_cell(ex, S, E).groupBy("day").agg(F.sum("vcpus").alias("v"))
    rows = ex.vm_instance.select("vcpus", "created", "deleted", "active").withColumn("k", F.lit(1))
    st = day_stretches(rows, S, E, P.used)
    # brute force over the stretches: every day of every stretch
    every = st.select(F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("day"), "vcpus").groupBy("day").agg(
        F.sum("vcpus").alias("v"))
    assert _rows(per_cell) == _rows(every)


def test_in_both_plus_elsewhere_only_is_any_away(ex, spark):
    users = D.daily_active_users(ex, S, E)
    proj = ex.cloud_project.select(F.col("id").alias("project_id"), F.lower("organisation").contains("northgate").alias("home"))
    away = (
        ex.vm_instance.where(F.col("created_by").isNotNull() & F.col("cell_name").isNotNull()
                             & ~F.col("cell_name").isin("cloud!hub", "cloud!hub-np", "cloud!hub-b", "cloud!hub-priv"))
        .join(proj.where("home"), "project_id", "left_semi")
        .withColumn("n", F.lit(1).cast("long"))
    )
    any_away = distinct_daily(day_stretches(away, S, E, P.touched), ["created_by"], [], {"n": F.col("n")},
                              {"away": lambda: F.col("n") > 0}, S, E, dense=True)
    got = users.select("day", (F.col("in_both") + F.col("elsewhere_only")).alias("n"))
    assert _rows(got) == _rows(any_away.select("day", F.col("away").alias("n")))


def test_storage_groups_add_up(ex):
    by_fac = U.daily_storage_used_by_faculty(ex, "2016-01-01", E)
    groups = by_fac.groupBy("day", "product_group").agg(F.sum("used").alias("u"))
    classes = U.daily_storage_used(ex, "2016-01-01", E).withColumnRenamed("product_class", "product_group")
    assert _rows(groups.where("product_group <> 'all'")) == _rows(classes.select("day", "product_group", F.col("used").alias("u")))
    total = classes.groupBy("day").agg(F.sum("used").alias("u"))
    assert _rows(groups.where("product_group = 'all'").select("day", "u")) == _rows(total)


def test_allocated_quota_never_falls(ex):
    totals = D.daily_vcpus_allocated_by_faculty(ex, S, E).groupBy("day").agg(F.sum("vcpus").alias("v"))
    w = Window.orderBy("day")
    assert totals.withColumn("prev", F.lag("v").over(w)).where("v < prev").count() == 0


def test_core_hour_totals_sum_their_projects(ex):
    rows = Q.yearly_vcpu_hours(ex, [2015, 2016], "2017-01-01")
    totals = rows.where("project_id IS NULL").select("year", "vcpu_hours")
    sums = rows.where("project_id IS NOT NULL").groupBy("year").agg(F.sum("vcpu_hours").alias("vcpu_hours"))
    assert _rows(totals) == _rows(sums)
