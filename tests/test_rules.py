"""Attribution rules and kernels on small worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterbook.functions import attribution as R
from meterbook.operators.calendar import quarters
from meterbook.plans.attribution.faculties import pick_faculty


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_department_rules(spark):
    got = _one(spark, R.department_faculty(F.col("d")), "d string",
               [("Biochemistry",), ("Applied Biochemistry",), ("Dance",), (None,), ("School of Chemistry",)])
    assert got == ["MDHS", "FoS", "Unknown", None, "FoS"]


def test_department_number_bins_keep_first_seen_order(spark):
    got = _one(spark, R.department_numbers_faculties(F.col("n")), "n array<string>",
               [(["4100", "5200", "5300"],), (["0990"],), ([],), (None,), (["12", "abc", "899"],)])
    assert got == [["MSE", "MDHS"], ["Other"], [], [], ["Other", "MDHS"]]


def test_research_code_prefixes(spark):
    got = _one(spark, R.for_code_faculty(F.col("c")), "c string",
               [("030401",), ("030501",), ("1503",), ("",), (None,), ("1101",)])
    assert got == ["MDHS", "FoS", "Unknown", "Unknown", "Unknown", "MDHS"]


def test_dominant_code_ties_and_nulls(spark):
    got = _one(spark, R.dominant_pick(F.col("a"), F.col("b"), F.col("c")), "a int, b int, c int",
               [(50, 50, 0), (40, 20, 40), (10, 90, None), (60, 20, 20)])
    assert got == [2, 3, 1, 1]


def test_pick_one_faculty(spark):
    got = _one(spark, pick_faculty(F.col("c"), F.col("f")), "c array<string>, f string", [
        (["FoA"], "MSE"),
        (["FoA", "MSE"], "MSE"),
        (["FoA", "MDHS", "Other"], "VAS"),
        (["FoA", "FBE", "Other"], "VAS"),
        (["Other", "Other"], "VAS"),
    ])
    assert got == ["FoA", "MSE", "MDHS", "FBE", "Other"]


def test_quarter_spine():
    assert [q.label for q in quarters("2012-05-05", "2013-06-01")] == ["2012Q3", "2012Q4", "2013Q1"]
    assert quarters("2016-10-01", "2017-01-01")[0].end == dt.date(2016, 12, 31)


def test_home_word_any_case_and_exact(spark):
    got = _one(spark, R.contains_home_any_case(F.col("o")), "o string", [(" Northgate Uni ",), ("NORTHGATE",), ("x",), (None,)])
    assert got == [True, True, False, None]
    got = _one(spark, R.contains_home_exact(F.col("o")), "o string", [("a@NORTHGATE.example",), ("a@northgate.example",)])
    assert got == [False, True]


def test_decimal_sizes_stay_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10"),), (Decimal("0.20"),)], "s decimal(15,2)")
    assert df.agg(F.sum("s")).first()[0] == Decimal("0.30")
