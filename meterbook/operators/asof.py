"""Balances and gauges over time: signed ledgers and irregular meter readings.

*Ledger* rows add up: the balance on a day is the sum of all entries dated on or before it.
*Readings* replace each other: the value on a day is that of the latest reading date on or
before it, where every reading of that date counts (ties and repeats included) and a
reading date whose values are all NULL still hides older dates.

Both become per-day deltas that a running sum turns back into values. Readings are first
reduced to one value per key and date, then differenced against the key's previous date,
so the per-key window holds at most one row per reading date; keys are then rolled up to
the report's categories before the running sum, which is partitioned by category.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.operators.intervals import _date, check_range, expand_days, running_state


def reading_values(readings: DataFrame, keys: Sequence[str], date: str, value: Column, name: str) -> DataFrame:
    """One row per key and reading date with ``name`` = sum of ``value`` over that date's
    rows (NULL when every row is NULL)."""
    return readings.groupBy(*keys, date).agg(F.sum(value).alias(name))


def reading_deltas(
    values: DataFrame, keys: Sequence[str], date: str, name: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Per key, the change of its in-force value on each reading date before ``end``, with
    dates before ``start`` folded into ``start`` (so they make the opening value). NULL
    values count as 0."""
    check_range(start, end)
    v = values.where(F.col(date) < _date(end))
    w = Window.partitionBy(*keys).orderBy(date)
    cur = F.coalesce(F.col(name), F.lit(0))
    return v.select(
        *keys,
        F.greatest(F.col(date), _date(start)).alias("day"),
        (cur - F.coalesce(F.lag(cur, 1).over(w), F.lit(0))).alias(name),
    )


def category_daily(
    deltas: DataFrame,
    categories: Sequence[str],
    dense: Sequence[tuple],
    name: str,
    start: dt.date | str,
    end: dt.date | str,
    out_type: str,
) -> DataFrame:
    """Sum deltas per category and day, add a zero for every ``dense`` category tuple on
    ``start``, and run forward: every day times every category."""
    zero = deltas.sparkSession.range(1).select(
        F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(categories, tup)]) for tup in dense])).alias("_c")
    ).select(*[F.col(f"_c.{c}").alias(c) for c in categories], _date(start).alias("day"), F.lit(0).cast(out_type).alias(name))
    d = deltas.select(*categories, "day", F.col(name).cast(out_type).alias(name))
    daily = d.unionByName(zero).groupBy(*categories, "day").agg(F.sum(name).alias(name))
    state = running_state(daily, categories, [name], end)
    return expand_days(state).select("day", *categories, F.col(name).cast(out_type).alias(name))


def in_force_stretches(values: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Each key's reading dates with ``next_date``: the value of ``date`` is in force on days
    ``date <= D < next_date`` (``next_date`` NULL for the key's last reading)."""
    w = Window.partitionBy(*keys).orderBy(date)
    return values.withColumn("next_date", F.lead(date, 1).over(w))
