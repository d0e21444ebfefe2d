"""The eight activity rules on eleven lifetimes around one day, and the stretch kernel
checked against a day-by-day evaluation of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterbook.functions import periods as P
from meterbook.operators.intervals import daily_sums, day_stretches
from meterbook.plans.cloud.periodic import core_seconds_micros, hours_from_micros

T = dt.datetime
# id, created, deleted, active, vcpus: every case of where a lifetime starts and ends
# relative to 2024-01-03 (A = 03 00:00, B = 04 00:00).
ROWS = [
    ("a", T(2024, 1, 1, 10), T(2024, 1, 5, 10), False, 1),
    ("b", T(2024, 1, 1, 10), None, True, 2),
    ("c", T(2024, 1, 3, 8), T(2024, 1, 5, 10), False, 4),
    ("d", T(2024, 1, 3, 8), None, True, 8),
    ("e", T(2024, 1, 1, 10), T(2024, 1, 3, 12), False, 16),
    ("f", T(2024, 1, 3, 8), T(2024, 1, 3, 9), False, 32),
    ("g", T(2024, 1, 1, 10), None, False, 64),
    ("h", T(2024, 1, 1, 10), T(2024, 1, 4, 0), False, 128),
    ("i", T(2024, 1, 4, 0), None, True, 256),
    ("j", T(2024, 1, 1, 10), T(2024, 1, 3, 0), False, 512),
    ("k", T(2024, 1, 1, 10), T(2024, 1, 2, 10), True, 1024),
]
EXPECTED = {
    "touched": ("abcdefhijk", 1983),
    "used": ("abcdek", 1055),
    "ranked": ("abcehjk", 1687),
    "whole": ("abk", 1027),
    "period": ("abcdefhjk", 1727),
    "loose": ("bcdefijk", 1854),
    "billable": ("abcdefgh", 255),
    "yearly": ("abcdefghj", 767),
}
SCHEMA = "id string, created timestamp_ntz, deleted timestamp_ntz, active boolean, vcpus int"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("mode", sorted(EXPECTED))
def test_rule_on_one_day(rows, mode):
    st = day_stretches(rows, "2024-01-03", "2024-01-04", P.MODES[mode])
    got = st.agg(F.sort_array(F.collect_list("id")).alias("ids"), F.sum("vcpus").alias("v")).first()
    ids, total = EXPECTED[mode]
    assert "".join(got["ids"]) == ids
    assert got["v"] == total


def _holds(mode, created, deleted, active, day):
    """The rule in plain Python with SQL's three-valued logic (None is unknown)."""
    a = T(day.year, day.month, day.day)
    b = a + dt.timedelta(days=1)

    def cmp(x, op, y):
        if x is None or y is None:
            return None
        return {"<": x < y, "<=": x <= y, ">": x > y, ">=": x >= y}[op]

    def and_(*xs):
        if any(x is False for x in xs):
            return False
        return None if any(x is None for x in xs) else True

    def or_(*xs):
        if any(x is True for x in xs):
            return True
        return None if any(x is None for x in xs) else False

    def not_(x):
        return None if x is None else not x

    def between(x, lo, hi):
        return and_(cmp(x, ">=", lo), cmp(x, "<=", hi))

    c, d = created, deleted
    touched = or_(between(d, a, b), between(c, a, b), and_(cmp(c, "<", a), or_(active, cmp(d, ">", b))))
    rules = {
        "touched": touched,
        "used": or_(and_(cmp(c, "<", b), or_(cmp(d, ">", b), active)), and_(cmp(c, "<", a), cmp(a, "<", d), cmp(d, "<", b))),
        "ranked": and_(touched, not_(and_(between(d, a, b), between(c, a, b)))),
        "whole": and_(cmp(c, "<", a), or_(active, cmp(d, ">", b))),
        "period": or_(and_(cmp(a, "<=", d), cmp(d, "<", b)), and_(cmp(a, "<=", c), cmp(c, "<", b)),
                      and_(cmp(c, "<", a), or_(active, cmp(b, "<=", d)))),
        "loose": or_(and_(cmp(a, "<=", d), cmp(d, "<", b)), and_(cmp(a, "<=", c), cmp(c, "<=", b)), and_(active, cmp(c, "<=", b))),
        "billable": and_(cmp(c, "<", b), or_(d is None, cmp(d, ">", a))),
        "yearly": or_(and_(cmp(a, "<=", d), cmp(d, "<", b)), and_(cmp(a, "<=", c), cmp(c, "<", b)),
                      and_(cmp(c, "<", a), or_(d is None, cmp(b, "<=", d)))),
    }
    return rules[mode] is True


@pytest.mark.parametrize("mode", sorted(EXPECTED))
def test_daily_sums_equal_day_by_day_evaluation(rows, mode):
    # Also reversed lifetimes and rows outside the range, to test clipping.
    extra = [
        ("r", T(2024, 1, 6, 0), T(2024, 1, 2, 5), False, 3),
        ("s", T(2023, 12, 20, 0), T(2024, 1, 30), False, 5),
        ("t", T(2024, 1, 9, 23, 59, 59), T(2024, 1, 10, 0), True, 7),
    ]
    df = rows.unionByName(rows.sparkSession.createDataFrame(extra, SCHEMA)).withColumn("k", F.lit("x"))
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 10)
    got = {
        r["day"]: (r["vcpus"], r["n"])
        for r in daily_sums(df, start, end, P.MODES[mode], ["k"], {"vcpus": F.col("vcpus").cast("long")}).collect()
    }
    want = {}
    day = start
    while day < end:
        hit = [v for (_, c, d, act, v) in ROWS + extra if _holds(mode, c, d, act, day)]
        if hit:
            want[day] = (sum(hit), len(hit))
        day += dt.timedelta(days=1)
    assert got == want


def test_core_hours_of_the_day(rows):
    a = F.lit("2024-01-03").cast("timestamp_ntz")
    b = F.lit("2024-01-04").cast("timestamp_ntz")
    counted = rows.where(P.billable(F.col("created"), F.col("deleted"), F.col("active"), a, b))
    total = counted.withColumn("_us", core_seconds_micros(a, b, "2024-02-01")).agg(
        hours_from_micros(F.sum(F.col("vcpus").cast("decimal(20,0)") * F.col("_us").cast("decimal(20,0)"))).alias("h")
    ).first()["h"]
    assert total == 5096
