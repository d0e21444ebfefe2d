"""Peaks, running time, quotas, corrections, ledgers and people on hand-made rows, with results
worked out by hand or by plain loops."""

from __future__ import annotations

import collections
import datetime as dt
import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterbook.config import DEFAULT_SITE
from meterbook.operators.history import running_totals
from meterbook.operators.instants import daily_peaks, daily_running_time
from meterbook.plans.cloud import capacity as CC
from meterbook.plans.hpc import usage as H
from meterbook.plans.reports import services as SV
from meterbook.plans.storage import ledger as SL
from meterbook.sources import dumps
from meterbook.sources.tables import Extracts
from tests.conftest import write_tables

T, D = dt.datetime, dt.date
DAY = dt.timedelta(days=1)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def lifetimes():
    """A third of all rows lie in one cell."""
    rnd = random.Random(5)
    out = []
    for i in range(300):
        created = T(2019, 12, 28) + dt.timedelta(minutes=rnd.randrange(0, 14 * 24 * 60, 30), microseconds=rnd.choice([0, 1]))
        length = rnd.choice([None, dt.timedelta(hours=rnd.randrange(-3, 90)), dt.timedelta(days=1), dt.timedelta(0)])
        out.append(("hot" if i % 3 == 0 else f"c{i % 5}", rnd.randrange(0, 5), created, None if length is None else created + length))
    return out


FROM, TO = D(2020, 1, 1), D(2020, 1, 8)


def test_peaks_equal_a_plain_sweep(spark, lifetimes):
    want = []
    days = [T(2020, 1, 1) + k * DAY for k in range(7)]
    for cell in {r[0] for r in lifetimes}:
        mine = [r for r in lifetimes if r[0] == cell and (r[3] is None or r[3] > r[2])]
        for day in days:
            moments = {day} | {t for r in mine for t in r[2:] if t and day <= t < day + DAY}
            level = {t: [r[1] for r in mine if r[2] <= t and (r[3] is None or t < r[3])] for t in moments}
            if any(level.values()):
                peak = max(map(sum, level.values()))
                want.append((day.date(), cell, peak, min(t for t in moments if sum(level[t]) == peak)))
    table = spark.createDataFrame(lifetimes, "cell string, vcpus int, created timestamp_ntz, deleted timestamp_ntz")
    assert rows_of(daily_peaks(table, "cell", F.col("vcpus"), FROM, TO)) == sorted(want)


def test_instances_in_turn_are_no_higher_peak(spark):
    turn = [("a", 4, T(2020, 1, 1), T(2020, 1, 1, 10)), ("a", 4, T(2020, 1, 1, 10), T(2020, 1, 2))]
    table = spark.createDataFrame(turn, "cell string, vcpus int, created timestamp_ntz, deleted timestamp_ntz")
    assert rows_of(daily_peaks(table, "cell", F.col("vcpus"), FROM, TO)) == [(FROM, "a", 4, T(2020, 1, 1))]


def test_running_time_equals_plain_overlaps(spark, lifetimes):
    as_of = T(2020, 1, 6, 12)
    want = collections.defaultdict(lambda: [0, 0])
    for cell, vcpus, created, deleted in lifetimes:
        for k in range(7):
            day = T(2020, 1, 1) + k * DAY
            ran = min(deleted or as_of, day + DAY) - max(created, day)
            if ran > dt.timedelta(0):
                want[day.date(), cell][0] += 1
                want[day.date(), cell][1] += vcpus * (ran // dt.timedelta(microseconds=1))
    table = spark.createDataFrame(lifetimes, "cell string, vcpus int, created timestamp_ntz, deleted timestamp_ntz")
    got = daily_running_time(table, "cell", F.col("vcpus"), FROM, TO, as_of).select("day", "cell", "running", "micros")
    assert rows_of(got) == sorted((*k, *v) for k, v in want.items())


def test_long_history_is_exact_in_ranges(spark):
    rnd = random.Random(6)
    rows = [(i * 3, "long" if i % 10 else "short", rnd.randrange(-50, 50)) for i in range(500)]
    got = running_totals(spark.createDataFrame(rows, "id long, key string, size int"), ["key"], "id", ["size"], bits=5)
    sums, want = collections.Counter(), []
    for i, key, size in rows:
        sums[key] += size
        want.append((i, key, size, sums[key]))
    assert rows_of(got) == sorted(want)


def instance(name, project, vcpus, created, deleted, updated=None):
    return (name, project, "u", "cloud!hub", "az", vcpus, 1, created, deleted, deleted is None, updated or created)


@pytest.fixture(scope="module")
def ex(spark, tmp_path_factory):
    project = lambda p, quota: (p, p, None, "Northgate", False, True, 1, quota, 1, 1, 1, 1, None)
    person = lambda i, mail: (i, f"u{i}", "A", "B", mail, None)
    custodian = lambda n, role, mail, business=None: (n, role, "F", "L", mail, business)
    collection = lambda i, request, suborg, *who: (i, f"c{i}", request, 2 if suborg else 1, suborg, list(who))
    return Extracts(spark, write_tables(
        spark, str(tmp_path_factory.mktemp("tables")),
        cloud_project=[project("p", 4), project("idle", 2), project("free", 0)],
        allocation_revision=[], staff_directory=[(1, "a@northgate", ["300"], ["A"]), (2, "b@northgate", ["110"], ["B"])],
        cloud_account=[("u", "U", " A@northgate", None, True)],
        vm_instance=[instance("x", "p", 6, T(2016, 5, 1), T(2016, 5, 3, 12), T(2016, 5, 10, 10)), instance("y", "p", 1, T(2016, 5, 1, 8), T(2016, 5, 1, 9))],
        hpc_person=[person(1, "a@northgate"), person(2, "b@northgate"), person(3, "c@else")],
        hpc_job=[(1, 1, "proj1", D(2016, 5, 1), 7200, 1, 1, "q"), (2, 3, "ext", D(2016, 5, 2), 3599, 1, 1, "q"), (3, 99, "proj1", D(2016, 5, 2), 60, 1, 1, "q")],
        storage_collection=[collection(1, 10, 3, custodian(1, 293, "b@northgate"), custodian(2, 1, "a@northgate")),
                            collection(2, 10, 5), collection(3, None, None, custodian(1, 293, " ", "b@northgate"))],
        storage_ledger=[(1, 10, 1, 1, Decimal(400000), None, None), (2, None, 1, 1, Decimal(-150000), None, None), (3, 10, 2, 2, Decimal(5), None, None)],
        storage_reading=[(1, 1, D(2016, 4, 1), Decimal(9), Decimal(5), T(2016, 4, 1))],
    ))


def test_published_figures_are_corrected_by_late_changes(ex):
    got = {r["day"].day: (r["published"], r["final"], r["correction"]) for r in CC.published_vs_final_vcpus(ex, "2016-05-01", "2016-05-13").where("faculty = 'Unknown'").collect()}
    # x was deleted on the 3rd, but its row says so only since 10:00 on the 10th
    assert got == {day: (6, 6, 0) if day <= 3 else (6, 0, -6) if day <= 9 else (0, 0, 0) for day in range(1, 13)}


def test_quota_utilisation(ex):
    got = rows_of(CC.project_quota_utilisation(ex, "2016-05-01", "2016-05-11"))
    assert got == [("idle", "idle", 2, 0, 0.0, 10, 0), ("p", "p", 4, 6, 1.8, 7, 3)]


def test_people_of_several_services_count_once(ex):
    got = {r["faculty"]: tuple(r)[2:] for r in SV.quarterly_people_served(ex, "2016-04-01", "2016-07-01").collect()}
    assert len(got) == 13 and got["FBE"] == (1, 1, 1, 1, 1) and got["FoA"] == (1, 0, 0, 1, 0)
    assert all(v == (0, 0, 0, 0, 0) for f, v in got.items() if f not in ("FBE", "FoA"))


def test_ledger(ex):
    history = [(r["entry_id"], r["position"], r["balance"]) for r in SL.storage_ledger_history(ex).orderBy("entry_id").collect()]
    assert history == [(1, 1, 400000), (2, 2, 250000)]
    # the first of two collections names the faculty of request 10
    assert rows_of(SL.storage_ledger_by_faculty(ex)) == [(1, "External", 1, -150000), (1, "FoA", 1, 400000), (2, "FoA", 1, 5)]


def test_listed_users_without_roster_entry_belong_to_mdhs(ex):
    site = replace(DEFAULT_SITE, mdhs_user_ids=(99,))
    faculty = lambda s: {r["user_id"]: r["faculty"] for r in H.usage_listing(ex, "2016-01-01", "2017-01-01", s).collect()}
    assert faculty(DEFAULT_SITE)[99] == "External" and faculty(site)[99] == "MDHS"


def test_hpc_committee_report(ex):
    got = {(r["section"], r["item"]): r["value"] for r in H.hpc_committee_report(ex, "2016-04-01", "2016-07-01").collect()}
    assert len(got) == 28
    assert {k: v for k, v in got.items() if v} == {
        ("totals", "Core compute hours"): 3, ("totals", "Jobs and job arrays"): 2,
        ("projects", "FBE"): 1, ("projects", "External"): 2, ("hours", "FBE"): 2, ("hours", "External"): 1,
    }


def test_job_counts_set_malformed_lines_apart(spark, tmp_dir):
    lines = ["# cluster account 5 7", "hpc a 2016-01  3", " hpc\ta 2016-02 4 ", "hpc A 2016-01 1", "hpc b 2016-01 1.5", "hpc b", "", "hpc b 2016-01 x"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(tmp_dir + "/d")
    assert rows_of(dumps.account_job_counts(spark, tmp_dir + "/d")) == [("A", 1), ("a", 7)]
    assert [r[0] for r in rows_of(dumps.malformed_job_counts(spark, tmp_dir + "/d"))] == ["hpc b", "hpc b 2016-01 1.5", "hpc b 2016-01 x"]


def test_roster_keeps_the_last_record_whole(spark, tmp_dir):
    text = ('﻿username,email,full_name,department\nann,old@x,Ann,"Arts, old"\n#bob,b@x,Bob,"in\ntwo lines"\n'
            ' ann ,,"Ann ""A"" É","Arts\n& Law" \nAnn,c@x,Other,\n')
    with open(tmp_dir + "/roster.csv", "w", encoding="utf-8") as f:
        f.write(text)
    assert rows_of(dumps.read_roster(spark, tmp_dir + "/roster.csv")) == [("Ann", "c@x", "Other", ""), ("ann", "", 'Ann "A" É', "Arts\n& Law")]
