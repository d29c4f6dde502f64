"""UTC time helpers. These use integer arithmetic because a double can't represent epoch nanoseconds exactly."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def nanos(duration: timedelta) -> int:
    return micros(duration) * 1000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_ns(dt: datetime) -> int:
    return nanos(as_utc(dt) - EPOCH)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    value = F.col(value) if isinstance(value, str) else value
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def timestamp_from_ns(epoch_nanos: Column | str) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return F.timestamp_micros(floor_div(epoch_nanos, 1000))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(duration))


def bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket [start, end) containing the timestamp."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(width)))


def bucket_end(ts: Column | str, width: timedelta) -> Column:
    """Return the end of the epoch-aligned bucket [start, end) containing the timestamp."""
    return shift_timestamp(bucket_start(ts, width), width)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), micros(DAY)).cast("int"))


def is_in_days(date_col: Column, days: Iterable[date]) -> Column:
    """Check whether a date is in ``days``. Compares epoch days because date literals fail before the year 1000."""
    return F.unix_date(date_col).isin([(day - EPOCH.date()).days for day in days])


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
