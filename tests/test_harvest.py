"""The nightly harvest on hand-made extracts: what each run sees, keeps and replaces."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import meterbook.plans
from meterbook.plans.reports import harvest as HV
from meterbook.sources.tables import ExtractsKnownAt
from tests.conftest import write_tables

T = dt.datetime
D = dt.date


def instance(name, project, user, cell, vcpus, created, deleted=None, updated=None, active=None):
    return (name, project, user, cell, "az", vcpus, 1, created, deleted, deleted is None if active is None else active, updated or created)


def revision(number, project, code, modified):
    return (number, project, None, "name", "x@other", None, D(2016, 1, 1), modified, D(2017, 1, 1), code, None, None, None, None, None)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    project = lambda p: (p, p, None, "Northgate", False, True, 1, 1, 1, 1, 1, 1, None)
    return write_tables(
        spark, str(tmp_path_factory.mktemp("harvest")),
        cloud_project=[project("p"), project("q")],
        staff_directory=[(1, "chief@northgate", ["300"], ["Chief"])],
        allocation_revision=[revision(1, "p", "0801", T(2016, 9, 1)), revision(2, "p", "1301", T(2016, 10, 3)), revision(3, "q", "1301", T(2016, 10, 3))],
        vm_instance=[
            # deleted on the 2nd, but the source learns so on the 4th
            instance("late", "p", "u", "cloud!hub", 4, T(2016, 10, 1, 9), T(2016, 10, 2, 12), T(2016, 10, 4, 8)),
            instance("new", "q", "v", "cloud!new", 2, T(2016, 10, 4, 10)),
        ],
    )


def run(spark, folder, store, day):
    return HV.harvest(ExtractsKnownAt(spark, folder, day), store, day, D(2016, 10, 1))


def used(spark, store):
    rows = HV.harvested(spark, store).where("report = 'used' AND value > 0").collect()
    return sorted((r["day"].day, r["item"], r["value"]) for r in rows)


def test_runs_share_one_store(spark, folder, tmp_dir):
    assert run(spark, folder, tmp_dir, D(2016, 10, 4)) == []
    # p is External by its contact; the source still holds "late" for running
    assert used(spark, tmp_dir) == [(1, "External", 4), (2, "External", 4), (3, "External", 4)]
    parts = HV.report_table(spark, tmp_dir, "used").parts()
    findings = run(spark, folder, tmp_dir, D(2016, 10, 6))
    assert findings == ["unexpected cell cloud!new"]
    # Day 3 was the last stored one and is corrected; days 1 and 2 stay as published.
    after = [(1, "External", 4), (2, "External", 4), (4, "External", 2), (5, "External", 2)]
    assert used(spark, tmp_dir) == after
    assert parts != HV.report_table(spark, tmp_dir, "used").parts()
    everything = sorted(map(tuple, HV.harvested(spark, tmp_dir).collect()))
    run(spark, folder, tmp_dir, D(2016, 10, 6))
    assert sorted(map(tuple, HV.harvested(spark, tmp_dir).collect())) == everything
    assert {r[0] for r in everything} == {"active", "used", "top_twenty"}


def test_attributions_stay_and_a_quiet_source_is_reported(spark, folder, tmp_dir):
    run(spark, folder, tmp_dir, D(2016, 10, 2))
    stored = lambda: {r["project_id"]: r["for_code"] for r in HV.attribution_table(spark, tmp_dir).read().collect()}
    assert stored() == {"p": "0801"}
    run(spark, folder, tmp_dir, D(2016, 10, 10))
    assert stored() == {"p": "0801", "q": "1301"}  # the amendment of p changes nothing
    assert "no instance was created since 2016-10-09" in run(spark, folder, tmp_dir, D(2016, 10, 12))


def test_a_stopped_run_is_finished_by_the_next(spark, folder, tmp_dir, monkeypatch):
    stop = lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped"))
    with monkeypatch.context() as m:
        m.setattr(HV, "daily_top_twenty_projects", stop)
        with pytest.raises(RuntimeError):
            run(spark, folder, tmp_dir, D(2016, 10, 6))
    run(spark, folder, tmp_dir, D(2016, 10, 6))
    other = os.path.join(tmp_dir, "whole")
    run(spark, folder, other, D(2016, 10, 6))
    assert sorted(map(tuple, HV.harvested(spark, tmp_dir).collect())) == sorted(map(tuple, HV.harvested(spark, other).collect()))
