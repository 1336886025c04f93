"""Time arithmetic that does not depend on the session time zone.

Days and hours of event time are UTC days and hours.  They are computed from
epoch seconds, so the result is the same whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as a timestamp without time zone."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, fractional (microsecond precision)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in hours, fractional: one division of the exact microsecond difference."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 3_600_000_000.0
