"""Latest-reading carry-forward and ledger balances on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from meterbook.plans.storage import usage as U
from meterbook.sources.tables import Extracts
from tests.conftest import write_tables

D = dt.date
TS = dt.datetime(2020, 1, 1)


def test_readings_carry_forward_with_ties_and_nulls(spark, tmp_dir):
    # day 1 reads 5; day 2 reads 6 and 7; day 4 reads NULL; an unconfigured product is ignored
    rows = [
        (1, 1, D(2020, 1, 1), Decimal("40"), Decimal("5"), TS),
        (1, 1, D(2020, 1, 2), Decimal("40"), Decimal("6"), TS),
        (1, 1, D(2020, 1, 2), Decimal("40"), Decimal("7"), TS),
        (1, 1, D(2020, 1, 4), Decimal("40"), None, TS),
        (1, 7, D(2020, 1, 1), Decimal("40"), Decimal("99"), TS),
    ]
    ex = Extracts(spark, write_tables(spark, tmp_dir, storage_reading=rows))
    per_key = {
        r["day"]: r["used"]
        for r in U.collection_used_daily(ex, "2020-01-01", "2020-01-05").where("storage_product_id = 1").collect()
    }
    assert per_key == {D(2020, 1, 1): 5, D(2020, 1, 2): 13, D(2020, 1, 3): 13, D(2020, 1, 4): None}
    by_class = {
        r["day"]: r["used"]
        for r in U.daily_storage_used(ex, "2020-01-01", "2020-01-05").where("product_class = 'computational'").collect()
    }
    assert by_class == {D(2020, 1, 1): 5, D(2020, 1, 2): 13, D(2020, 1, 3): 13, D(2020, 1, 4): 0}
    headroom = {
        r["day"]: r["headroom"]
        for r in U.daily_storage_headroom_unused(ex, "2020-01-01", "2020-01-05").where("product_class = 'computational'").collect()
    }
    assert headroom == {D(2020, 1, 1): 35, D(2020, 1, 2): 67, D(2020, 1, 3): 67, D(2020, 1, 4): 0}


def test_readings_before_the_range_open_it(spark, tmp_dir):
    rows = [(1, 10, D(2019, 12, 1), None, Decimal("3.5"), TS), (2, 10, D(2019, 12, 2), None, Decimal("1.25"), TS)]
    ex = Extracts(spark, write_tables(spark, tmp_dir, storage_reading=rows))
    vault = [r["used"] for r in U.daily_storage_used(ex, "2020-01-01", "2020-01-03").where("product_class = 'vault'").collect()]
    assert vault == [Decimal("4.75"), Decimal("4.75")]


def test_ledger_balance_with_withdrawal_and_undated_entry(spark, tmp_dir):
    rows = [
        (1, 10, 5, 1, Decimal("400000"), D(2014, 11, 1), None),
        (2, 10, 5, 1, Decimal("-150000"), D(2014, 11, 20), None),
        (3, 10, 5, 1, Decimal("7"), None, None),  # undated: counts from 2014-11-14
        (4, 10, 5, 2, Decimal("1000"), D(2014, 11, 1), None),  # unconfigured product
    ]
    ex = Extracts(spark, write_tables(spark, tmp_dir, storage_ledger=rows))
    got = {
        r["day"]: r["allocated"]
        for r in U.daily_storage_allocated(ex, "2014-11-13", "2014-11-21").where("product_class = 'computational'").collect()
    }
    assert got[D(2014, 11, 13)] == 400000
    assert got[D(2014, 11, 14)] == 400007
    assert got[D(2014, 11, 20)] == 250007
    per_key = {
        (r["storage_product_id"], r["day"]): r["balance"]
        for r in U.collection_balance_daily(ex, "2014-10-31", "2014-11-02").collect()
    }
    assert per_key[(1, D(2014, 10, 31))] == 0 and per_key[(1, D(2014, 11, 1))] == 400000
    assert per_key[(2, D(2014, 11, 1))] == 1000
