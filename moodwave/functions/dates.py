"""Calendar expressions: Monday weeks, Sunday-based week numbers, ISO times."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date literal from a date, an ISO string or an existing Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def as_timestamp(value) -> Column:
    """A timestamp from a datetime, a date (midnight UTC), a string or a Column."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = value.isoformat()
    return F.lit(value).cast("timestamp")


def parse_date(c) -> Column:
    """A ``yyyy-MM-dd`` string as a date; null when unreadable."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def within(c, first=None, last=None) -> Column:
    """Whether a text's instant lies between two bounds, both included; a missing bound is open."""
    at = parse_instant(c)
    bounds = [at.isNotNull()] + [at >= as_timestamp(first)] * (first is not None) + [at <= as_timestamp(last)] * (last is not None)
    return F.coalesce(reduce(and_, bounds), F.lit(False))


def monday(c) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c).cast("date"), "week")


def sunday_week(c) -> Column:
    """Week of year with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def parse_instant(c) -> Column:
    """An ISO-8601 time with offset (``Z`` or ``+00:00``) or a bare date; null if unreadable."""
    return F.try_to_timestamp(_col(c))


def utc_day(c) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))
