"""Running totals along histories of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], bits: int = RANGE_BITS) -> DataFrame:
    """``rows`` with, for each of ``values``, ``running_<value>``: its sum over the key's rows up
    to this one by ``order``, a whole number that no two rows of a key share.

    A key's history is cut into ranges of ``2 ** bits`` numbers. The totals of whole ranges are
    few and run ahead; each range then only sums its own rows, so that one very long history is
    spread over many tasks."""
    span = F.shiftright(order, bits).alias("_range")
    totals = rows.groupBy(*keys, span).agg(*(F.sum(v).alias(f"_{v}") for v in values))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_range", *(F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    so_far = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.select("*", span).join(before, [*keys, "_range"])
    return joined.select(*rows.columns, *((F.col(f"_{v}") + F.sum(v).over(so_far)).alias(f"running_{v}") for v in values))
