"""UTC calendar columns that do not depend on the session time zone.

Timestamps are instants; these helpers derive UTC days and hours from the
epoch microseconds so the answer is the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down (negative when end is earlier)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
