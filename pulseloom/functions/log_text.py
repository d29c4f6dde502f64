"""Column expressions for parsing log lines and building log index names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseloom.functions.times import utc_day

_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d++)?|\.\d++)"

# Matches entries logged by the ingestion job: "Jan 09 2024, 07:02:41.518 : monitoring-RrInterval-input : 340".
MONITORING_ENTRY_PATTERN = rf"(?<!\w)\w++ {_NUMBER_PATTERN} {_NUMBER_PATTERN}, {_NUMBER_PATTERN}:{_NUMBER_PATTERN}:{_NUMBER_PATTERN} : monitoring-\w++-\w++ : {_NUMBER_PATTERN}"
_UTC_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(?:\.\d+)?Z\z"

MONTHS = "january february march april may june july august september october november december".split()


def extract_entry_tokens(message: Column) -> Column:
    """Return the eight tokens of the message's first monitoring entry, or one empty token if there is no match."""
    return F.split(F.regexp_extract(message, MONITORING_ENTRY_PATTERN, 0), " ")


def parse_entry_fields(tokens: Column) -> dict[str, Column]:
    """Parse an entry's tokens into parse_ok, ts, data_type, direction and n_points columns."""
    month, day, year, time_of_day, metric_name, count = (
        F.get(tokens, index) for index in (0, 1, 2, 3, 5, 7)
    )
    return {
        "parse_ok": count.isNotNull(),
        "ts": _parse_entry_timestamp(
            F.substring_index(year, ",", 1), month, day, time_of_day
        ),
        "data_type": F.substring_index(F.substring_index(metric_name, "-", 2), "-", -1),
        "direction": F.substring_index(metric_name, "-", -1),
        "n_points": F.when(~count.contains("."), count.try_cast("long")),
    }


def _parse_entry_timestamp(
    year: Column, month_name: Column, day: Column, time_of_day: Column
) -> Column:
    """Parse a UTC timestamp, truncating to milliseconds. Return null if it is invalid or the month isn't in English."""
    month_names = F.split(F.lit(" ".join(MONTHS + [name[:3] for name in MONTHS])), " ")
    month = (F.array_position(month_names, F.lower(month_name)) - 1) % 12 + 1
    text = F.concat(
        F.concat_ws("-", year, month, day), F.lit("T"), time_of_day, F.lit("Z")
    )
    return F.when(
        text.rlike(_UTC_TIME_PATTERN),
        F.timestamp_millis(F.unix_millis(text.try_cast("timestamp_ltz"))),
    )


def strip_trailing_newline(text: Column) -> Column:
    """The text without one trailing newline."""
    return F.when(
        text.endswith("\n"), F.substring(text, 1, F.length(text) - 1)
    ).otherwise(text)


def parent_folder(path: Column) -> Column:
    """Return the name of a file's parent folder, or null if the path has none."""
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(path.contains("/") & (folder != ""), folder)


def daily_index_name(ts: Column | str, *parts: Column) -> Column:
    """Join the name parts and the UTC date with hyphens, e.g. ``filebeat-6.6.2-2024.01.30``."""
    day = F.translate(utc_day(ts).cast("string"), "-", ".")
    return F.concat_ws(
        "-", *(F.coalesce(part, F.lit("unknown")) for part in parts), day
    )
