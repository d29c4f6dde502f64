"""Parse and reconcile ingestion logs: ``input`` lines report incoming points, ``output`` lines confirm storage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.log_text import parse_entry_fields, extract_entry_tokens
from pulseloom.functions.times import HOUR, MINUTE, bucket_start, shift_timestamp
from pulseloom.operators.frames import with_column_evaluated_once
from pulseloom.operators.hot_keys import look_up
from pulseloom.operators.series import IS_OWN_ROW, SLICE, overlapping_slices
from pulseloom.schemas import LINE_KEY

LOG_SUFFIX = "-json.log"
INPUT = "input"
OUTPUT = "output"
CONFIRMATION_TIMEOUT = MINUTE
BATCH_KEY = ("host", "data_type", "n_points")


def filter_log_file_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from files ending in ``LOG_SUFFIX``, excluding backups and other files."""
    return lines.filter(F.col("log_path").endswith(LOG_SUFFIX))


def parse_messages(events: DataFrame) -> DataFrame:
    """Add parse_ok, ts, data_type, direction and n_points. Unparseable lines are retained."""
    tokenized = with_column_evaluated_once(
        events, "_words", extract_entry_tokens(F.col("message"))
    )
    return tokenized.withColumns(parse_entry_fields(F.col("_words"))).drop("_words")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse log file lines, which the collector may have read more than once."""
    return parse_messages(
        filter_log_file_lines(lines).select(*LINE_KEY, "message").distinct()
    )


def batch_entries(parsed: DataFrame) -> DataFrame:
    """Return the input and output lines that have both a timestamp and a point count."""
    is_valid = (
        F.col("ts").isNotNull()
        & F.col("n_points").isNotNull()
        & F.col("direction").isin(INPUT, OUTPUT)
    )
    return parsed.filter(is_valid).drop("message", "parse_ok")


def summarize_volume(parsed: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Return input, output and missing point counts per period and signal type.

    Counts are summed as decimals so that an extreme value can't fail the report with an overflow.
    Totals that exceed 64 bits are null.
    """
    count = F.col("n_points").cast("decimal(20,0)")
    n_input, n_output = (
        F.sum(F.when(F.col("direction") == name, count).otherwise(0))
        for name in (INPUT, OUTPUT)
    )
    return (
        batch_entries(parsed)
        .groupBy(bucket_start("ts", width).alias("period_start"), "data_type")
        .agg(
            n_input.try_cast("long").alias("n_input"),
            n_output.try_cast("long").alias("n_output"),
            (n_input - n_output).try_cast("long").alias("n_missing"),
        )
    )


def find_unconfirmed_inputs(
    inputs: DataFrame, outputs: DataFrame, timeout: timedelta = CONFIRMATION_TIMEOUT
) -> DataFrame:
    """Return inputs not followed by an output with the same ``BATCH_KEY`` within ``timeout`` (inclusive bounds).

    With time slices of width ``timeout``, only the last output in an input's slice and the first in
    the next need checking. Each input therefore joins to at most one row, however many outputs share its key.
    """
    boundary_outputs = (
        overlapping_slices(outputs, look_ahead=timeout, width=timeout)
        .groupBy(SLICE, *BATCH_KEY)
        .agg(
            F.max(F.when(F.col(IS_OWN_ROW), F.col("ts"))).alias("last_here"),
            F.min(F.when(~F.col(IS_OWN_ROW), F.col("ts"))).alias("first_after"),
        )
    )
    is_confirmed = (F.col("last_here") >= F.col("ts")) | (
        F.col("first_after") <= shift_timestamp("ts", timeout)
    )
    sliced_inputs = inputs.withColumn(SLICE, bucket_start("ts", timeout))
    return (
        look_up(
            sliced_inputs,
            boundary_outputs,
            [SLICE, *BATCH_KEY],
            spread_by=LINE_KEY,
            how="left",
        )
        .filter(~F.coalesce(is_confirmed, F.lit(False)))
        .select(*inputs.columns)
    )
