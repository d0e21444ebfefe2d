"""What runs at one instant, and for how long within each day.

Both work on exact times, where the daily reports only ask whether a rule counts a row on a
day. Instances become signed changes, summed per key before anything is put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.periods import midnight
from meterbook.operators.intervals import _date, check_range, expand_days, running_state

DAY_MICROS = 86_400_000_000


def _changes(rows: DataFrame, key: str, at: str, *changes: tuple) -> DataFrame:
    """A row per change ``(time, weight, count)`` of each row."""
    each = F.array(*(F.struct(t.alias(at), w.cast("long").alias("weight"), F.lit(n).cast("long").alias("running")) for t, w, n in changes))
    return rows.select(key, F.explode(each).alias("c")).select(key, "c.*")


def daily_peaks(rows: DataFrame, key: str, weight: Column, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per ``key`` and day on which some row runs: ``peak``, the greatest sum of ``weight``
    running at one instant, and ``peak_at``, the first such instant.

    A row runs from ``created`` until just before ``deleted``, or on if that is NULL. Sums over
    whole days give what runs at each midnight, so each day is then put in order by itself and a
    key with very many rows is spread over as many tasks as it has days."""
    check_range(start, end)
    a, b = midnight(_date(start)), midnight(_date(end))
    created, deleted = F.col("created"), F.col("deleted")
    alive = rows.where((created < b) & (deleted.isNull() | ((deleted > created) & (deleted > a))))
    changes = _changes(alive, key, "at", (F.greatest(created, a), weight, 1), (deleted, -weight, -1)).where(F.col("at") < b)
    instants = changes.groupBy(key, "at").agg(F.sum("weight").alias("weight"), F.sum("running").alias("running"))
    days = instants.groupBy(key, F.to_date("at").alias("day")).agg(F.sum("weight").alias("weight"), F.sum("running").alias("running"))

    # What a day leaves running opens each day up to the next change, that day included.
    left = running_state(days, [key], ["weight", "running"], end)
    opened = left.select(key, "weight", "running", F.explode(F.sequence(F.date_add("day", 1), F.greatest("next_day", F.date_add("day", 1)))).alias("day"))
    nothing = F.lit(0).cast("long")
    midnights = opened.where(F.col("day") < _date(end)).unionByName(days.select(key, "day", nothing.alias("weight"), nothing.alias("running")))
    every = instants.unionByName(midnights.select(key, midnight(F.col("day")).alias("at"), "weight", "running"))

    so_far = Window.partitionBy(key, "day").orderBy("at")  # rows of the same instant count together
    level = every.withColumn("day", F.to_date("at")).select(
        key, "day", "at", F.sum("weight").over(so_far).alias("weight"), F.sum("running").over(so_far).alias("running")
    )
    top = level.groupBy("day", key).agg(F.min(F.struct(-F.col("weight"), "at")).alias("top"), F.max("running").alias("running"))
    return top.where("running > 0").select("day", key, (-F.col("top.col1")).alias("peak"), F.col("top.at").alias("peak_at"))


def daily_running_time(rows: DataFrame, key: str, weight: Column, start: dt.date | str, end: dt.date | str, as_of: dt.date | dt.datetime | str) -> DataFrame:
    """Per ``key`` and day with a row that runs longer than no time: ``running``, the number of
    such rows, and ``micros``, the sum of ``weight`` times microseconds run within the day.

    A row without ``deleted`` runs until ``as_of``. Its first and last days may be partial; all
    days between are whole and cost nothing each."""
    check_range(start, end)
    a, b = midnight(_date(start)), midnight(_date(end))
    until = F.coalesce(F.col("deleted"), F.lit(str(as_of)).cast("timestamp_ntz"))
    ran = rows.where((F.col("created") < until) & (F.col("created") < b) & (until > a)).select(
        key, weight.cast("long").alias("w"), F.greatest("created", a).alias("from"), F.least(until, b).alias("to")
    )
    span = lambda x, y: F.timestamp_diff("MICROSECOND", x, y)
    first, last = F.to_date("from"), F.to_date(F.col("to") - F.expr("INTERVAL 1 MICROSECOND"))
    dated = ran.withColumns({"first": first, "last": last})
    one_day = F.col("first") == F.col("last")
    whole = F.when(one_day, 0).otherwise(F.col("w") * DAY_MICROS)
    head = F.col("w") * F.when(one_day, span(F.col("from"), F.col("to"))).otherwise(span(F.col("from"), midnight(F.date_add("first", 1))))
    tail = F.when(one_day, head).otherwise(F.col("w") * span(midnight(F.col("last")), F.col("to")))
    # The sum rises by the first day's share, changes to whole days, to the last day's share, and falls.
    changes = _changes(
        dated, key, "day", (F.col("first"), head, 1), (F.date_add("first", 1), F.when(one_day, 0).otherwise(whole - head), 0),
        (F.col("last"), F.when(one_day, 0).otherwise(tail - whole), 0), (F.date_add("last", 1), -tail, -1),
    )
    daily = changes.where(F.col("day") < _date(end)).groupBy(key, "day").agg(F.sum("weight").alias("micros"), F.sum("running").alias("running"))
    return expand_days(running_state(daily, [key], ["micros", "running"], end).where("running > 0"))
