"""Rounding without an intermediate rounding step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` to 2 places, ties to even; 0 where ``whole`` is 0. Both are
    non-negative with at most 2 decimals. A quotient cut to some places can look like a tie,
    so the remainder of a whole-number division decides."""
    cents = lambda x: (x.cast("decimal(28,2)") * 100).cast("decimal(32,0)")
    total = F.nullif(cents(whole), F.lit(0).cast("decimal(32,0)"))
    scaled = (cents(part) * 10_000).cast("decimal(38,0)")
    rest = scaled % total
    down = ((scaled - rest) / total).cast("long")
    up = (2 * rest > total) | ((2 * rest == total) & (down % 2 == 1))
    return F.coalesce((down + up.cast("long")) / 100, F.lit(0.0))
