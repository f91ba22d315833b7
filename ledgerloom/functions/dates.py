"""Calendar expressions over ``timestamp_ntz`` columns (no time zone involved)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(time: dt.datetime) -> Column:
    """A time of day without a zone as ``timestamp_ntz``. A plain literal would be read in the session time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole months from one month start to another."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from one ``timestamp_ntz`` to another.

    Their difference is taken as an interval: ``timestampdiff`` would read both in the session time zone first.
    """
    gap = _col(end) - _col(start)
    hours = F.extract(F.lit("DAY"), gap).cast("bigint") * 24 + F.extract(F.lit("HOUR"), gap)
    minutes = hours * 60 + F.extract(F.lit("MINUTE"), gap)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")


_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_to_instant(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` read as UTC, as a ``timestamp`` (event-time watermarks need one).

    Pure microsecond arithmetic, so the session time zone plays no part.
    """
    return F.timestamp_micros(micros_between(F.expr(_NTZ_EPOCH), ts))


def instant_to_ntz(ts: str | Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_NTZ_EPOCH))
