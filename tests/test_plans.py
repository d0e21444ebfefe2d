"""Plan shape: no report joins by nested loops or cartesian products, and none evaluates
Python per row; every extract scan reads only the columns it needs."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from meterbook import jobs

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
JOBS = sorted(
    n for n, f in vars(jobs).items()
    if not n.startswith("_") and inspect.isfunction(f) and f.__module__ == jobs.__name__
    and list(inspect.signature(f).parameters) == ["spark", "sf_dir"]
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in BANNED:
        assert node not in plan, f"{name} plans a {node}"


def test_scan_prunes_columns(spark, data_dir):
    df = jobs.daily_vcpus_by_cell(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("memory_mb" not in s and "availability_zone" not in s for s in schemas)
