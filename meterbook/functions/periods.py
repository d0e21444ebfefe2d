"""When is an instance active in a period?

A period runs from ``A`` (midnight at its start) to ``B`` (midnight after its last day).
Reports use eight different rules; each is written here exactly as a SQL predicate over
``created``, ``deleted``, ``active`` and the period bounds, with SQL's three-valued logic.
A row counts only where the predicate is TRUE.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column

Predicate = Callable[[Column, Column, Column, Column, Column], Column]


def _between(x: Column, lo: Column, hi: Column) -> Column:
    return (x >= lo) & (x <= hi)


def touched(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """Any event inside the closed period, or running across it."""
    return _between(deleted, a, b) | _between(created, a, b) | ((created < a) & (active | (deleted > b)))


def used(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """Running at the end of the period, or created before and deleted inside it."""
    return ((created < b) & ((deleted > b) | active)) | ((created < a) & (a < deleted) & (deleted < b))


def ranked(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """``touched`` but not both created and deleted inside the period (NULL deleted does not pass)."""
    return touched(created, deleted, active, a, b) & ~(_between(deleted, a, b) & _between(created, a, b))


def whole(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """Running for the entire period."""
    return (created < a) & (active | (deleted > b))


def period(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """Half-open overlap with the period, as the quarterly counts use."""
    return (
        ((a <= deleted) & (deleted < b))
        | ((a <= created) & (created < b))
        | ((created < a) & (active | (b <= deleted)))
    )


def loose(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """The older 'all projects' rule; misses rows that span the period and end later."""
    return ((a <= deleted) & (deleted < b)) | ((a <= created) & (created <= b)) | (active & (created <= b))


def billable(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """Overlap by time, ignoring the active flag: an open row runs until now."""
    return (created < b) & (deleted.isNull() | (deleted > a))


def yearly(created: Column, deleted: Column, active: Column, a: Column, b: Column) -> Column:
    """``period`` with a missing deletion time in place of the active flag."""
    return (
        ((a <= deleted) & (deleted < b))
        | ((a <= created) & (created < b))
        | ((created < a) & (deleted.isNull() | (b <= deleted)))
    )


MODES: dict[str, Predicate] = {
    "touched": touched,
    "used": used,
    "ranked": ranked,
    "whole": whole,
    "period": period,
    "loose": loose,
    "billable": billable,
    "yearly": yearly,
}


def midnight(day: Column) -> Column:
    """Midnight at the start of a date, as a zone-less timestamp."""
    return day.cast("timestamp_ntz")

