"""UTC date, window and duration helpers.

All values are computed from the Unix epoch, so they are independent of the session time zone.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_YEAR_10000_MILLIS = 253_402_300_800_000


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the epoch to the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    time_parts = [
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    ]
    padded = [F.lpad(part.cast("string"), 2, "0") for part in time_parts]
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit(" "), F.concat_ws(":", *padded)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def lag_seconds(
    processed_at: Column | str = "processed_at", timestamp: Column | str = "timestamp"
) -> Column:
    """Return the lag from event time to processing time in seconds, truncated toward zero."""
    elapsed_micros = F.unix_micros(processed_at) - F.unix_micros(timestamp)
    return F.call_function("div", elapsed_micros, F.lit(MICROS_PER_SECOND))


def from_epoch_millis(millis: Column, first_year: int = 1970) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating fractional milliseconds.

    Values outside the years ``first_year`` through 9999 return null.
    """
    min_millis = int(midnight(date(first_year, 1, 1)).timestamp()) * 1000
    in_range = (millis >= min_millis) & (millis < _YEAR_10000_MILLIS)
    return F.timestamp_millis(F.when(in_range, millis).cast("bigint"))


def date_literal(day: date) -> Column:
    """Create a date literal column. Unlike ``lit``, this supports years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time(), UTC)


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()
