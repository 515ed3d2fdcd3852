"""Column expressions over period bounds.

A period is two ``timestamp_ntz`` columns ``[begin, end)``. All arithmetic is done on
UTC values; local wall-clock values are produced last with :func:`to_local`.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DAY = dt.date(1970, 1, 1)
ALWAYS_KNOWN = dt.datetime(1900, 1, 1)  # creation time of derived pieces: known from the start


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_second(c: str | Column) -> Column:
    """Drop fractional seconds, keeping a zone-less timestamp."""
    return F.date_trunc("second", col(c)).cast("timestamp_ntz")


def add_minutes(c: str | Column, n: int | Column) -> Column:
    return F.timestamp_add("MINUTE", n if isinstance(n, Column) else F.lit(n), col(c))


def add_hours(c: str | Column, n: int | Column) -> Column:
    return F.timestamp_add("HOUR", n if isinstance(n, Column) else F.lit(n), col(c))


def add_days(c: str | Column, n: int | Column) -> Column:
    return F.timestamp_add("DAY", n if isinstance(n, Column) else F.lit(n), col(c))


def end_exclusive(c: str | Column) -> Column:
    """Ends stored a minute early (hh:59) become exclusive ends on the hour."""
    return F.when(F.minute(col(c)) == 59, add_minutes(c, 1)).otherwise(col(c))


def end_inclusive(c: str | Column) -> Column:
    """Exclusive ends on the hour are shown as the last included minute."""
    return F.when(F.minute(col(c)) == 0, add_minutes(c, -1)).otherwise(col(c))


def repair_overnight(begin: str | Column, end: str | Column) -> Column:
    """An end recorded before its begin belongs to the next day."""
    return F.when(col(begin) > col(end), add_days(end, 1)).otherwise(col(end))


def seconds_between(begin: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", col(begin), col(end))


def overlaps(b1: str | Column, e1: str | Column, b2: str | Column, e2: str | Column) -> Column:
    """Strict overlap of half-open periods: touching does not count."""
    return (col(b1) < col(e2)) & (col(b2) < col(e1))


def contains(ob: str | Column, oe: str | Column, ib: str | Column, ie: str | Column) -> Column:
    return (col(ob) <= col(ib)) & (col(ie) <= col(oe))


def intersect_begin(b1: str | Column, b2: str | Column) -> Column:
    return F.greatest(col(b1), col(b2))


def intersect_end(e1: str | Column, e2: str | Column) -> Column:
    return F.least(col(e1), col(e2))


def to_local(c: str | Column, zone: str | Column) -> Column:
    """Show a UTC value as wall-clock time in a per-row IANA zone."""
    z = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), z, col(c))


def from_local(c: str | Column, zone: str | Column) -> Column:
    z = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(z, F.lit("UTC"), col(c))


def day_number(c: str | Column) -> Column:
    """Whole days since 1970-01-01 of a zone-less timestamp or date (bucket id)."""
    return F.datediff(F.to_date(col(c)), F.lit(EPOCH_DAY))


def local_instant_utc(day: dt.date, hour: int, zone: str) -> dt.datetime:
    """UTC wall-clock of ``hour``:00 on ``day`` in ``zone`` (as-of instants of a run date)."""
    local = dt.datetime(day.year, day.month, day.day, hour, tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def valid_at(t: dt.datetime | Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Row version valid at ``t``: ``valid_from <= t`` and (open or ``t < valid_to``)."""
    tt = t if isinstance(t, Column) else F.lit(t).cast("timestamp_ntz")
    return (F.col(valid_from) <= tt) & (F.col(valid_to).isNull() | (tt < F.col(valid_to)))
