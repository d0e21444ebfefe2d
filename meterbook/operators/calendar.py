"""Report periods: quarters and years as literal calendars.

A period list depends only on the requested range, never on the data, so it is built on
the driver and shipped inside the plan as a literal array. Each fact row is paired with the
periods by ``explode`` and keeps those its rule counts it in: no join against a spine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.periods import Predicate


@dataclass(frozen=True)
class Period:
    label: str
    start: dt.date  # first day
    end: dt.date  # last day

    @property
    def after(self) -> dt.date:
        return self.end + dt.timedelta(days=1)


def _d(x: dt.date | str) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def quarters(from_date: dt.date | str, to_date: dt.date | str) -> list[Period]:
    """Calendar quarters with ``from_date <= first day`` and ``last day < to_date``."""
    lo, hi = _d(from_date), _d(to_date)
    out = []
    y, q = lo.year, (lo.month - 1) // 3
    while True:
        start = dt.date(y, 3 * q + 1, 1)
        nxt = dt.date(y + (q == 3), (3 * q + 3) % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end >= hi:
            break
        if start >= lo:
            out.append(Period(f"{y}Q{q + 1}", start, end))
        y, q = (y + 1, 0) if q == 3 else (y, q + 1)
    return out


def years(ys: Sequence[int]) -> list[Period]:
    return [Period(str(y), dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in ys]


def period_array(periods: Sequence[Period]) -> Column:
    """The periods as an array of structs (label, first, last, a, b) where ``a`` and ``b``
    are the midnights at the start and after the end."""
    return F.array(*[
        F.struct(
            F.lit(p.label).alias("label"),
            F.lit(p.start).alias("first"),
            F.lit(p.end).alias("last"),
            F.lit(p.start).cast("timestamp_ntz").alias("a"),
            F.lit(p.after).cast("timestamp_ntz").alias("b"),
        )
        for p in periods
    ])


def in_periods(
    df: DataFrame, periods: Sequence[Period], predicate: Predicate,
    created: str = "created", deleted: str = "deleted", active: str = "active",
) -> DataFrame:
    """One row per input row and period its rule counts it in, with column ``period``."""
    if not periods:
        raise ValueError("no period lies inside the requested range")
    arr = period_array(periods)
    c, d, a = F.col(created), F.col(deleted), F.col(active)
    # The period list is short and fixed by the request, so each row is paired with every
    # period and the rule filters them, inside generated code.
    out = df.withColumn("period", F.explode(arr))
    return out.where(predicate(c, d, a, F.col("period.a"), F.col("period.b")))


def period_frame(spark, periods: Sequence[Period]) -> DataFrame:
    """The periods as a small DataFrame (label, first, last), for densifying results."""
    return spark.range(1).select(F.explode(period_array(periods)).alias("p")).select(
        F.col("p.label").alias("label"), F.col("p.first").alias("first"), F.col("p.last").alias("last")
    )
