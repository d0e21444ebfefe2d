"""Distinct counts per day from stretches, without one row per entity and day.

For each entity (for example a user) the stretches of its rows are folded into per-day
count deltas, and a running sum per entity gives its state at each change day. An
indicator of that state (say "has a home-cell instance and no other") changes only on
those days, so its own deltas, summed over entities per day and run forward, are the
number of entities in that state on each day.

The per-entity window holds at most two rows per day for the entity, however many rows
the entity owns, so a hot entity costs calendar-bounded work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.operators.intervals import _date, expand_days, running_state, stretch_deltas


def distinct_daily(
    stretches: DataFrame,
    entity: Sequence[str],
    groups: Sequence[str],
    kinds: dict[str, Column],
    indicators: dict[str, Callable[[], Column]],
    start: dt.date | str,
    end: dt.date | str,
    dense: bool = False,
) -> DataFrame:
    """Per (groups, day): for each indicator, the number of entities for which it holds.

    ``kinds`` are per-row weights (usually 0/1) whose running sums per entity form the
    state; ``indicators`` are boolean expressions over those sums. With ``dense`` every
    day from ``start`` is returned (needs no ``groups``); otherwise days and groups where
    every indicator is zero are dropped."""
    groups = list(groups)
    keys = groups + list(entity)
    deltas = stretch_deltas(stretches, keys, kinds, end)
    state = running_state(deltas, keys, list(kinds), end)
    w = Window.partitionBy(*keys).orderBy("day")
    names = list(indicators)
    ind = state.select(*keys, "day", *[F.when(expr(), 1).otherwise(0).alias(n) for n, expr in indicators.items()])
    for n in names:
        ind = ind.withColumn(n, F.col(n) - F.lag(n, 1, 0).over(w))
    daily = ind.groupBy(*groups, "day").agg(*[F.sum(n).cast("long").alias(n) for n in names])
    if not groups:
        daily = daily.withColumn("_all", F.lit(0))
        gkeys = ["_all"]
    else:
        gkeys = groups
    if dense:
        zero = stretches.sparkSession.range(1).select(
            *[F.lit(0).alias(g) for g in gkeys], _date(start).alias("day"), *[F.lit(0).cast("long").alias(n) for n in names]
        )
        daily = daily.unionByName(zero).groupBy(*gkeys, "day").agg(*[F.sum(n).alias(n) for n in names])
    totals = expand_days(running_state(daily, gkeys, names, end))
    if not dense:
        totals = totals.where(F.greatest(*[F.col(n) for n in names]) > 0) if len(names) > 1 else totals.where(
            F.col(names[0]) > 0
        )
    if not groups:
        totals = totals.drop("_all")
    return totals
