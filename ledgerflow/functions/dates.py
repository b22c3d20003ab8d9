"""Strict date and time parsing and formatting, independent of the session
time zone: zoneless times are read and written as UTC wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col

DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_day_first_date(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date: two-digit day and month, four-digit year,
    a real calendar day; anything else (``5/1/2025``, ``31/02/2025``, ISO) is null."""
    s = _col(c)
    return F.when(s.rlike(DAY_FIRST_PATTERN), F.try_to_date(s, "dd/MM/yyyy"))


def parse_event_time(c: Column | str) -> Column:
    """Zoneless ``yyyy-MM-ddTHH:mm:ss[.fraction]`` text to a timestamp read as
    UTC; the fraction is cut (not rounded) to microseconds. Other forms are null.

    One pattern match validates the layout; the fields then sit at fixed
    positions, so they are sliced rather than extracted by pattern."""
    s = _col(c)

    def number(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    fraction = F.rpad(F.substring(s, 21, 6), 6, "0")
    seconds = F.concat(F.substring(s, 18, 2), F.lit("."), fraction).try_cast("decimal(8,6)")
    ts = F.try_make_timestamp(number(1, 4), number(6, 2), number(9, 2), number(12, 2),
                              number(15, 2), seconds, F.lit("UTC"))
    # make_timestamp turns a 60th second into the next minute; a strict reader refuses it.
    return F.when(s.rlike(EVENT_TIME_PATTERN) & (number(18, 2) < 60), ts)


def format_event_time(c: Column | str) -> Column:
    """Timestamp to ``yyyy-MM-ddTHH:mm:ss.SSSS`` in UTC, fraction cut to four digits."""
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                  _col(c).cast("timestamp_ntz"))
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSS")


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC clock hour that holds a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))
