"""Every report with reference SQL equals it, on the small extract and on the one with
odd rows (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import glob
import os

import pytest

from meterbook import jobs
from tests.conftest import multiset_diff

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "meterbook", "plans")
SQL_FILES = sorted(glob.glob(os.path.join(PLANS, "*", "*.sql")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
def test_matches_reference_sql(spark, data_dir, sql_file, folder):
    name = os.path.basename(sql_file)[:-4]
    base = os.path.join(data_dir, folder)
    with open(sql_file) as f:
        sql = f.read()
    n_spark, n_sql, only_spark, only_sql = multiset_diff(getattr(jobs, name)(spark, base), sql, base)
    assert (only_spark, only_sql) == (0, 0), f"{name}: {n_spark} vs {n_sql} rows"
