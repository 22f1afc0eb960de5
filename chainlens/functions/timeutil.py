"""UTC calendar arithmetic that does not depend on the session time zone.

`date_trunc` and `to_date` follow `spark.sql.session.timeZone`; these helpers
work on epoch microseconds instead, so hours and days are always UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def _floor_to(ts: Column, unit_us: int) -> Column:
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_hour_start(ts: Column) -> Column:
    """Timestamp of the UTC hour that holds `ts`."""
    return _floor_to(ts, _US_PER_HOUR)


def utc_day_start(ts: Column) -> Column:
    """Timestamp of the UTC midnight that starts the day of `ts`."""
    return _floor_to(ts, _US_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of Unix milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of `ts` in UTC, as bigint."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_US_PER_DAY)) / F.lit(_US_PER_HOUR)).cast(
        "bigint"
    )


def timestamp_of_ms(ms: Column) -> Column:
    """Timestamp of Unix milliseconds."""
    return F.timestamp_millis(ms)
