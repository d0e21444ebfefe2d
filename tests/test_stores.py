"""Stored report tables: snapshots, keyed replacement, column contracts, harvest resume."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterbook.plans.cloud.daily import daily_top_twenty_projects, daily_vcpus_used_by_faculty
from meterbook.plans.reports import tables as RT
from meterbook.sources import sinks
from meterbook.sources.store import DailyTable, KeptTable
from meterbook.sources.tables import Extracts

D = dt.date


def test_snapshot_replace_upsert_and_insert_absent(spark, tmp_dir):
    t = sinks.SnapshotTable.daily(spark, os.path.join(tmp_dir, "t"), RT.DAILY_FACULTY_SCHEMA)
    assert t.read().count() == 0
    first = spark.createDataFrame([(D(2020, 1, 1), "FoA", 1), (D(2020, 1, 2), "FoA", 2)], RT.DAILY_FACULTY_SCHEMA)
    t.commit(first)
    # recomputing the 2nd with no rows leaves no stale row for it
    t.replace_where(spark.createDataFrame([], RT.DAILY_FACULTY_SCHEMA), F.col("day") >= F.lit(D(2020, 1, 2)))
    assert [tuple(r) for r in t.read().collect()] == [(D(2020, 1, 1), "FoA", 1)]
    t.upsert(spark.createDataFrame([(D(2020, 1, 1), "FoA", 5), (D(2020, 1, 1), "MSE", 6)], RT.DAILY_FACULTY_SCHEMA),
             ["day", "faculty"])
    assert sorted(tuple(r) for r in t.read().collect()) == [(D(2020, 1, 1), "FoA", 5), (D(2020, 1, 1), "MSE", 6)]
    _, added = t.insert_absent(
        spark.createDataFrame([(D(2020, 1, 1), "FoA", 9), (D(2020, 1, 3), "VAS", 1)], RT.DAILY_FACULTY_SCHEMA),
        ["day", "faculty"],
    )
    assert [tuple(r) for r in added.collect()] == [(D(2020, 1, 3), "VAS", 1)]
    assert t.read().where("faculty = 'FoA'").first()["vcpus"] == 5


def test_unfinished_snapshot_is_ignored(spark, tmp_dir):
    t = sinks.SnapshotTable(spark, os.path.join(tmp_dir, "t"), RT.DAILY_FACULTY_SCHEMA)
    t.commit(spark.createDataFrame([(D(2020, 1, 1), "FoA", 1)], RT.DAILY_FACULTY_SCHEMA))
    os.makedirs(os.path.join(tmp_dir, "t", "version=2"))  # a write that stopped before finishing
    assert t.read().count() == 1
    assert t.commit(spark.createDataFrame([(D(2020, 1, 1), "FoA", 2)], RT.DAILY_FACULTY_SCHEMA)) == 3
    assert t.read().first()["vcpus"] == 2


def test_column_contract_rejects_and_writes_nothing(spark, tmp_dir):
    df = spark.createDataFrame([(D(2020, 1, 1), 1)], "day date, ABP bigint")
    target = os.path.join(tmp_dir, "out")
    with pytest.raises(sinks.ColumnContractError):
        sinks.write_csv(df, target, ["day", "ABP", "FBE"])
    assert not os.path.exists(target)


def test_wide_export_round_trip(spark, data_dir, tmp_dir):
    ex = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    daily = daily_vcpus_used_by_faculty(ex, "2016-12-01", "2017-01-01")
    wide = RT.report_csv_export(daily, os.path.join(tmp_dir, "csv"))
    back = spark.read.option("header", True).schema(wide.schema).csv(os.path.join(tmp_dir, "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))
    assert back.count() == 31


def test_harvest_resumes_and_equals_full_rebuild(spark, data_dir, tmp_dir):
    ex = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    full = daily_vcpus_used_by_faculty(ex, "2016-10-01", "2017-01-01")
    table = DailyTable(spark, os.path.join(tmp_dir, "h"), RT.DAILY_FACULTY_SCHEMA)
    table.replace_days(full, "2016-10-01", "2016-11-15")
    out = RT.harvest_daily(ex, table, daily_vcpus_used_by_faculty, "2016-10-01", "2017-01-01")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, full.collect()))
    again = RT.harvest_daily(ex, table, daily_vcpus_used_by_faculty, "2016-10-01", "2017-01-01")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))
    assert again.groupBy("day", "faculty").count().where("count > 1").count() == 0


def test_keyed_upsert_leaves_exactly_the_new_days(spark, data_dir, tmp_dir):
    ex = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    out = RT.top_twenty_store(ex, os.path.join(tmp_dir, "k"), [("2016-12-01", "2016-12-20"), ("2016-12-10", "2017-01-01")])
    want = daily_top_twenty_projects(ex, "2016-12-01", "2017-01-01")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


def test_series_has_one_sorted_point_per_day(spark, data_dir):
    ex = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    daily = daily_vcpus_used_by_faculty(ex, "2016-01-01", "2017-01-01")
    sliced = RT.report_slice(daily, "2016-12-31", 3)
    assert sliced.agg(F.min("day")).first()[0] == D(2016, 9, 30)
    series = {r["faculty"]: r["points"] for r in RT.report_series(sliced).collect()}
    assert len(series) == 13
    for faculty, points in series.items():
        ms = [p["ms"] for p in points]
        assert ms == sorted(ms) and len(ms) == 93
        assert ms[0] == int(dt.datetime(2016, 9, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    want = {(r["faculty"], r["day"]): r["vcpus"] for r in sliced.collect()}
    first = {f: p[0]["value"] for f, p in series.items()}
    assert all(first[f] == want[(f, D(2016, 9, 30))] for f in first)


def test_sections_written_one_file_each(spark, tmp_dir):
    df = spark.createDataFrame([("q", "a", "x", 1, None), ("q", "b", "y", 2, 0.5), ("q", "b", "z", 3, 0.5)],
                               "label string, section string, item string, value bigint, percentage double")
    out = sinks.write_sections(df.repartition(3), os.path.join(tmp_dir, "s"))
    for sec in ("a", "b"):
        parts = [f for f in os.listdir(os.path.join(out, f"section={sec}")) if f.endswith(".csv")]
        assert len(parts) == 1


def test_one_day_update_leaves_other_years_alone(spark, tmp_dir):
    t = DailyTable(spark, os.path.join(tmp_dir, "t"), RT.DAILY_FACULTY_SCHEMA)
    rows = lambda *r: spark.createDataFrame(list(r), RT.DAILY_FACULTY_SCHEMA)
    assert t.last_day() is None and t.read().count() == 0
    t.replace_days(rows((D(2019, 5, 1), "FoA", 1), (D(2020, 1, 1), "FoA", 2), (D(2020, 1, 2), "FoA", 3)), "2019-01-01", "2021-01-01")
    before = t.parts()
    assert sorted(before) == ["2019", "2020"]
    # Rows outside the replaced days are not taken in.
    t.replace_days(rows((D(2020, 1, 2), "MSE", 9), (D(2020, 1, 1), "MSE", 7)), "2020-01-02", "2020-01-03")
    assert t.parts()["2019"] == before["2019"] and t.parts()["2020"] != before["2020"]
    want = [(D(2019, 5, 1), "FoA", 1), (D(2020, 1, 1), "FoA", 2), (D(2020, 1, 2), "MSE", 9)]
    assert sorted(map(tuple, t.read().collect())) == want and t.last_day() == D(2020, 1, 2)
    # A year may lose all its rows; an update that stopped before its list is not seen.
    os.makedirs(os.path.join(tmp_dir, "t", "list=9"))
    t.replace_days(rows(), "2020-01-01", "2021-01-01")
    assert sorted(map(tuple, t.read().collect())) == want[:1]


def test_stored_rows_never_change(spark, tmp_dir):
    t = KeptTable(spark, os.path.join(tmp_dir, "k"), spark.createDataFrame([], "project_id string, faculty string").schema)
    rows = lambda *r: spark.createDataFrame(list(r), t.schema)
    assert t.add_absent(rows(("a", "FoA")), ["project_id"]) == 1
    assert t.add_absent(rows(("a", "MSE"), ("b", "MSE")), ["project_id"]) == 1
    assert t.add_absent(rows(("a", "FoS")), ["project_id"]) == 0
    assert sorted(map(tuple, t.read().collect())) == [("a", "FoA"), ("b", "MSE")]
