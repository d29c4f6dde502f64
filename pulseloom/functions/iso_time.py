"""Strict ISO 8601 timestamp parsing with nanosecond precision.

Spark's parser is limited to microseconds, accepts many looser formats and uses the session time zone
when there is no offset. It is therefore only used to parse the date and time down to whole seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_AND_ZONE = r"(?:\.\d{1,9}+)?+(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?+"
ISO_TIME_PATTERN = rf"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d{_FRACTION_AND_ZONE}"

# Timestamps that a regex alone can confirm as valid and storable: years 1700 to 2199, excluding leap days.
_COMMON_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
COMMON_TIME_PATTERN = rf"(?:2[01]|1[7-9])\d\d-(?:{_COMMON_MONTH_DAY_PATTERN})T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d{_FRACTION_AND_ZONE}"

# The minimum and maximum timestamps that fit in int64 epoch nanoseconds, as (seconds, nanoseconds).
STORABLE_RANGE = (divmod(-(2**63), 10**9), divmod(2**63 - 1, 10**9))

# These years are in range at any UTC offset, so most timestamps skip the exact bounds check.
_SAFE_YEARS = (1678, 2261)


def starts_with_storable_time(text: Column) -> Column:
    """Check that the first token is a valid timestamp within the epoch-nanosecond range.

    Assumes the token matches ``ISO_TIME_PATTERN``.
    """
    instant = F.array(*_epoch_seconds_and_nanos(F.substring_index(text, " ", 1)))
    min_instant, max_instant = (
        F.array(*(F.lit(part).cast("long") for part in bound))
        for bound in STORABLE_RANGE
    )
    year = F.year(_parse_timestamp_ntz(text))
    return year.between(*_SAFE_YEARS) | year.isNotNull() & instant.between(
        min_instant, max_instant
    )


def iso_to_ns(text: Column) -> Column:
    """Convert an ISO timestamp to epoch nanoseconds. The input must be valid and within the storable range."""
    seconds, fraction_ns = _epoch_seconds_and_nanos(text)
    # Add in two halves: the range starts mid-second, so seconds * 10**9 would overflow at the lower bound.
    half_ns = seconds * 500_000_000
    return half_ns + fraction_ns + half_ns


def try_iso_to_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, truncating to microseconds. Return null if it is invalid."""
    seconds, fraction_ns = _epoch_seconds_and_nanos(text)
    return F.when(
        text.rlike(rf"\A{ISO_TIME_PATTERN}\z"),
        F.timestamp_micros(seconds * 1_000_000 + F.floor(fraction_ns / 1000)),
    )


def _parse_timestamp_ntz(text: Column) -> Column:
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")


def _epoch_seconds_and_nanos(text: Column) -> tuple[Column, Column]:
    """Return whole UTC epoch seconds and the fractional part in nanoseconds."""
    suffix = F.substring(text, 20, len(".123456789+01:00"))
    sign = F.substring(suffix, -6, 1)
    has_offset = sign.isin("+", "-")
    hours, minutes = (
        F.concat(sign, F.substring(suffix, start, 2)).try_cast("long")
        for start in (-5, -2)
    )
    offset_seconds = F.when(has_offset, hours * 3600 + minutes * 60).otherwise(0)
    local_seconds = (
        _parse_timestamp_ntz(text) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("long")

    zone_length = F.when(has_offset, 6).when(suffix.endswith("Z"), 1).otherwise(0)
    fraction_digits = F.substring(suffix, 2, F.octet_length(suffix) - 1 - zone_length)
    return local_seconds - offset_seconds, F.rpad(fraction_digits, 9, "0").try_cast(
        "long"
    )
