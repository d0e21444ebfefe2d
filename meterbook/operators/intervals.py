"""Lifetimes against a calendar, without exploding every lifetime into days.

A predicate of the form in :mod:`meterbook.functions.periods` compares ``created`` and
``deleted`` with the midnights ``A`` and ``B`` of a day. As the day moves, such a comparison
can only change on the day before, of, or after the date of ``created`` or ``deleted``.
So each row needs at most eight boundary days; between two boundaries the predicate is
constant, and evaluating it once per stretch gives the exact set of days the row counts on.

Sums then become signed deltas (``+w`` where a stretch starts, ``-w`` where it ends),
aggregated per key and day and turned back into values by a running sum. The running sum
is partitioned by key and holds at most two rows per key and day, so its size is bound by
the calendar, not by the number of rows behind a hot key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.periods import Predicate, midnight


def _date(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def check_range(start: dt.date | str, end: dt.date | str) -> None:
    if dt.date.fromisoformat(str(start)) >= dt.date.fromisoformat(str(end)):
        raise ValueError(f"empty day range: start {start} must be before end {end}")


def _may_count(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """FALSE only for rows that no activity rule counts on any day from ``a`` to ``b``: those
    that begin and end later, and those over before. It reaches the scan, so that an update of
    a few days skips most rows. Rows deleted before their creation may count by either time."""
    in_time = created.isNull() | (created <= b) | (deleted <= b)
    return in_time & ((created >= a) | (deleted >= a) | deleted.isNull() | active)


def day_stretches(
    df: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    predicate: Predicate,
    created: str = "created",
    deleted: str = "deleted",
    active: str = "active",
    also: str | None = None,
) -> DataFrame:
    """Rows of ``df`` with ``lo``, ``hi``: the stretches of days ``lo <= D < hi`` within
    ``[start, end)`` on which ``predicate`` is TRUE for A = D 00:00, B = D+1 00:00.
    A row may yield several stretches, or none. ``also`` names a third time that the
    predicate compares with A or B."""
    check_range(start, end)
    s, e = _date(start), _date(end)
    if also is None:
        df = df.where(_may_count(F.col(created), F.col(deleted), F.col(active), midnight(s), midnight(e)))
    c, d = F.to_date(F.col(created)), F.to_date(F.col(deleted))
    # Candidates clipped into [start, end] (clipped ones, and missing ones, coincide with a
    # range end), sorted and de-duplicated once per row with native array functions.
    times = (c, d) if also is None else (c, d, F.to_date(F.col(also)))
    candidates = [s, e] + [
        F.least(F.greatest(F.coalesce(x, s), s), e) for t in times for x in (F.date_add(t, -1), t, F.date_add(t, 1))
    ]
    bounded = df.withColumn("_b", F.array_distinct(F.sort_array(F.array(*candidates))))
    b = F.col("_b")
    n = F.size(b) - 1
    pairs = F.arrays_zip(F.slice(b, 1, n).alias("lo"), F.slice(b, 2, n).alias("hi"))
    exploded = bounded.withColumn("_seg", F.explode(pairs)).drop("_b")
    lo = F.col("_seg.lo")
    holds = predicate(F.col(created), F.col(deleted), F.col(active), midnight(lo), midnight(F.date_add(lo, 1)))
    return (
        exploded.where(holds)
        .withColumn("lo", lo)
        .withColumn("hi", F.col("_seg.hi"))
        .drop("_seg")
    )


def stretch_events(
    stretches: DataFrame, keys: Sequence[str], weights: dict[str, Column], end: dt.date | str
) -> DataFrame:
    """Signed events per stretch: ``+w`` on ``lo`` and ``-w`` on ``hi`` (dropped at ``end``)."""
    plus = F.struct(F.col("lo").alias("day"), *[w.alias(n) for n, w in weights.items()])
    minus = F.struct(F.col("hi").alias("day"), *[(-w).alias(n) for n, w in weights.items()])
    ev = stretches.select(*keys, F.explode(F.array(plus, minus)).alias("_ev")).select(*keys, "_ev.*")
    return ev.where(F.col("day") < _date(end))


def stretch_deltas(
    stretches: DataFrame, keys: Sequence[str], weights: dict[str, Column], end: dt.date | str
) -> DataFrame:
    """Signed deltas per key and day: ``+w`` on ``lo`` and ``-w`` on ``hi`` (dropped at ``end``)."""
    ev = stretch_events(stretches, keys, weights, end)
    return ev.groupBy(*keys, "day").agg(*[F.sum(n).alias(n) for n in weights])


def running_state(deltas: DataFrame, keys: Sequence[str], values: Sequence[str], end: dt.date | str) -> DataFrame:
    """Turn per-day deltas into constant stretches: for each key and change day, the running
    totals and ``next_day`` (the following change day of the key, or ``end``)."""
    w = Window.partitionBy(*keys).orderBy("day")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = deltas
    for v in values:
        out = out.withColumn(v, F.sum(v).over(cum))
    return out.withColumn("next_day", F.lead("day", 1, None).over(w)).withColumn(
        "next_day", F.coalesce(F.col("next_day"), _date(end))
    )


def expand_days(state: DataFrame) -> DataFrame:
    """One row per day ``day <= D < next_day`` of each stretch, with ``day`` set to D."""
    return state.withColumn(
        "day", F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1)))
    ).drop("next_day")


def dense_grid(
    spark_df: DataFrame, start: dt.date | str, end: dt.date | str, key: str, categories: Sequence[str]
) -> DataFrame:
    """Every category with a zero-delta row on ``start``: combined with deltas it makes the
    running state cover every (day, category). Built from one generated row; no join."""
    return spark_df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in categories])).alias(key), _date(start).alias("day")
    )


def day_spine(spark, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Days ``start <= D < end`` as column ``day``."""
    check_range(start, end)
    return spark.range(1).select(F.explode(F.sequence(_date(start), F.date_sub(_date(end), 1))).alias("day"))


def daily_sums(
    rows: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    predicate: Predicate,
    keys: Sequence[str],
    weights: dict[str, Column],
    count_col: str | None = "n",
    categories: tuple[str, Sequence[str]] | None = None,
    first_by: Sequence[str] = (),
    then: Callable[[DataFrame], DataFrame] | None = None,
    also: str | None = None,
    by_day: bool = True,
) -> DataFrame:
    """Per day and key, the sums of ``weights`` over the rows the predicate counts on that day.
    A weight may depend on ``lo``, if only at the days that :func:`day_stretches` tries.

    Where rows are picked or get their key by a join, ``first_by`` names its columns and
    ``then`` makes it: rows are summed by them before, so that a value which very many rows
    share reaches the join as a row per day of change.

    Without ``categories`` only (day, key) with at least one counted row are returned
    (``count_col`` is the number of rows). With ``categories = (key, values)`` every day
    times every value is returned, 0 where nothing counts. Without ``by_day`` the result has a
    row per stretch of equal days, ``day <= D < next_day``."""
    w = dict(weights)
    if count_col:
        w[count_col] = F.lit(1).cast("long")
    st = day_stretches(rows, start, end, predicate, also=also)
    events = stretch_events(st, first_by or keys, w, end)
    if then:
        events = then(events.groupBy(*first_by, "day").agg(*[F.sum(n).alias(n) for n in w])).select(*keys, "day", *w)
    if categories is not None:
        # zero events for every category on the first day, aggregated with the real ones
        ckey, cvals = categories
        zero = dense_grid(rows, start, end, ckey, cvals)
        for n in w:
            zero = zero.withColumn(n, F.lit(0).cast("long"))
        events = events.unionByName(zero.select(*keys, "day", *w))
    deltas = events.groupBy(*keys, "day").agg(*[F.sum(n).alias(n) for n in w])
    state = running_state(deltas, keys, list(w), end)
    if categories is None and count_col:
        state = state.where(F.col(count_col) > 0)
    return expand_days(state) if by_day else state
