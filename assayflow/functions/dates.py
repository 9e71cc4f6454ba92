"""Calendar helpers that do not depend on the session time zone.

Stored ``TIMESTAMP`` values are UTC instants; days and months are UTC calendar days and
months, computed from epoch microseconds so that a session in another zone gets the same
answer.  Signup dates are raw text parsed into zone-less timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

DATE_ONLY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp instant."""
    return F.trunc(utc_date(ts), "month")


def day_start_micros(day: Column) -> Column:
    """Epoch microseconds of 00:00 UTC on ``day``."""
    return F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)


def parse_signup_date(text: Column) -> Column:
    """Raw signup text to TIMESTAMP_NTZ.

    After trimming blanks, ``YYYY-MM-DD`` is that day at midnight and
    ``YYYY-MM-DDTHH:MM:SS`` (or with a space) that moment.  Anything else, and impossible
    dates or times, give null.
    """
    t = F.trim(text)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).cast("int")

    date_only = F.try_make_timestamp_ntz(
        part(DATE_ONLY, 1), part(DATE_ONLY, 2), part(DATE_ONLY, 3), F.lit(0), F.lit(0), F.lit(0))
    seconds = part(DATE_TIME, 6)
    date_time = F.try_make_timestamp_ntz(
        part(DATE_TIME, 1), part(DATE_TIME, 2), part(DATE_TIME, 3),
        part(DATE_TIME, 4), part(DATE_TIME, 5), seconds)
    return (F.when(t.rlike(DATE_ONLY), date_only)
            .when(t.rlike(DATE_TIME) & (seconds < 60), date_time))


def epoch_millis_ntz(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00 to a zone-less timestamp."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
