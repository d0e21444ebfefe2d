"""Payload parsing and HPC hour floors on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from meterbook.plans.hpc import usage as H
from meterbook.sources.tables import Extracts
from tests.conftest import write_tables

F0 = dt.datetime(2016, 12, 1)


def test_faculty_hours_floor_each_and_total_separately(spark, tmp_dir):
    d = dt.date(2016, 3, 1)
    jobs = [(1, 1, "comp12345", d, 5400, 0, 0, "q"), (2, 2, "proj0001", d, 5400, 0, 0, "q")]
    people = [(1, "u1", "A", "B", "a@northgate.example", "Engineering"),
              (2, "u2", "C", "D", "c@northgate.example", "Dept of Physics")]
    ex = Extracts(spark, write_tables(spark, tmp_dir, hpc_job=jobs, hpc_person=people,
                                      staff_directory=[(1, "z@northgate.example", ["100"], ["Z"])]))
    got = {r["faculty"]: (r["hours"], r["usage_rows"]) for r in H.hpc_faculty_hours(ex, "2016-01-01", "2017-01-01").collect()}
    assert got == {"MSE": (1, 1), "FoS": (1, 1), "Total": (3, 2)}
