"""Timestamps as ISO-8601 text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted text form of an observation time: date, 'T', time, an optional
# fraction of 1 to 6 digits, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_iso_timestamp(text: Column) -> Column:
    """The UTC instant of an ISO-8601 text, or NULL when it is not one.

    Impossible dates and times (February 30th, hour 24) give NULL too.
    """
    return F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp"))


def iso_timestamp(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC, whatever the session zone."""
    utc_wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _floor_micros(ts: Column, unit: int) -> Column:
    """Microseconds since the epoch, rounded down to a multiple of ``unit`` (exact)."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit).cast("bigint"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour of ``ts``, whatever the session time zone."""
    return F.timestamp_micros(_floor_micros(ts, _HOUR_US))


def utc_day_start(ts: Column) -> Column:
    """UTC midnight of the day of ``ts``, whatever the session time zone."""
    return F.timestamp_micros(_floor_micros(ts, _DAY_US))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date((_floor_micros(ts, _DAY_US) / F.lit(_DAY_US)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """0-23, the UTC hour of ``ts``."""
    return (F.pmod(F.unix_micros(ts), F.lit(_DAY_US).cast("bigint")) / F.lit(_HOUR_US)).cast("int")
