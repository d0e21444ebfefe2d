"""A project that owns a third of all instances: results stay whole and exact, and the
per-key state the running sums work on is bounded by the calendar, not by that project's rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from meterbook.functions import periods as P
from meterbook.operators.intervals import day_stretches, stretch_deltas
from meterbook.plans.cloud.daily import daily_project_vcpus_used
from meterbook.sources.tables import Extracts
from tests.conftest import write_tables
from tests.test_intervals import _holds

START, END = dt.date(2016, 1, 1), dt.date(2016, 3, 1)


def _instances(n: int, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        project = "hot" if i % 3 == 0 else f"p{i % 40}"
        created = dt.datetime(2015, 12, 1) + dt.timedelta(minutes=rnd.randrange(0, 100 * 24 * 60))
        if rnd.random() < 0.1:
            created = created.replace(hour=0, minute=0)  # exactly at midnight
        deleted = None if rnd.random() < 0.2 else created + dt.timedelta(hours=rnd.randrange(-5, 24 * 40))
        active = deleted is None and rnd.random() < 0.7
        rows.append((f"i{i}", project, f"u{i % 50}", "cloud!hub", "az", rnd.randrange(0, 9), 1024,
                     created, deleted, active, created))
    return rows


def test_hot_project_is_exact_and_bounded(spark, tmp_dir):
    inst = _instances(3000)
    projects = [(p, p, None, "Northgate", False, True, 1, 1, 1, 1, 1, 1, None) for p in {r[1] for r in inst}]
    ex = Extracts(spark, write_tables(spark, tmp_dir, vm_instance=inst, cloud_project=projects))
    got = {(r["day"], r["project_id"]): r["vcpus"] for r in daily_project_vcpus_used(ex, START, END).collect()}
    want = {}
    day = START
    while day < END:
        for (_, project, _, _, _, vcpus, _, created, deleted, active, _) in inst:
            if _holds("used", created, deleted, active, day):
                want[(day, project)] = want.get((day, project), 0) + vcpus
        day += dt.timedelta(days=1)
    assert got == want
    st = day_stretches(ex.vm_instance, START, END, P.used)
    deltas = stretch_deltas(st, ["project_id"], {"v": F.col("vcpus").cast("long")}, END)
    hot_rows = deltas.where("project_id = 'hot'").count()
    assert hot_rows <= (END - START).days  # at most one row per day, however many instances
    assert ex.vm_instance.where("project_id = 'hot'").count() == 1000
