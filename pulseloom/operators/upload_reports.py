"""Reports on pending uploads: contents, validation failures and duplicates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.sample_lines import line_is_valid
from pulseloom.functions.times import floor_div, micros_between
from pulseloom.operators.chunks import MAX_CHUNK_POINTS, chunks_needed
from pulseloom.operators.frames import with_column_evaluated_once
from pulseloom.operators.hot_keys import with_group_aggregates
from pulseloom.operators.series import slice_by_name, with_position
from pulseloom.operators.uploads import has_signal_type, parse_envelopes, run_hour
from pulseloom.runtime import materialize
from pulseloom.signals import RRI, SIGNALS, Signal


def describe_envelopes(uploads: DataFrame) -> DataFrame:
    """Return one row per file with its size, tags and line count. Samples are not validated."""
    return parse_envelopes(uploads).select(
        "file_name",
        F.octet_length("body").cast("long").alias("n_bytes"),
        "readable",
        "signal_type",
        "user_id",
        "device_address",
        F.array_size("lines").cast("long").alias("n_lines"),
    )


def count_by_destination(validated: DataFrame) -> DataFrame:
    """Count files and samples by declared signal type, destination table and failure reason."""
    destination = F.when(F.col("reason").isNotNull(), "quarantine")
    for signal in SIGNALS:
        destination = destination.when(has_signal_type(signal), signal.table)
    return validated.groupBy(
        "signal_type", destination.alias("destination"), "reason"
    ).agg(F.count("*").alias("n_files"), F.sum("n_samples").alias("n_samples"))


def find_bad_lines(validated: DataFrame) -> DataFrame:
    """Report conversion errors with each file's line count. Every file that failed conversion has at least one row.

    ``problem`` is ``bad_line`` for an individually invalid line, ``all_lines_short`` for the other lines
    of a file in which every line is missing tokens, and ``no_data_array``, with a null line, for the rest.
    """

    def dispatch_by_signal(get_value: Callable[[Signal], Column | int]) -> Column:
        return F.coalesce(
            *(F.when(has_signal_type(signal), get_value(signal)) for signal in SIGNALS)
        )

    max_tokens = F.array_max(
        F.transform("lines", lambda line: F.array_size(F.split(line, " ")))
    )
    problem = (
        F.when(F.col("n_lines").isNull(), "no_data_array")
        .when(
            ~dispatch_by_signal(lambda signal: line_is_valid(F.col("line"), signal)),
            "bad_line",
        )
        .when(
            F.col("widest") <= dispatch_by_signal(lambda signal: len(signal.columns)),
            "all_lines_short",
        )
    )
    failed = validated.filter(F.col("reason") == "convert_error")
    file_cols = ["file_name", "signal_type", "device_address", "n_lines"]
    return (
        with_column_evaluated_once(
            failed.withColumn("n_lines", F.array_size("lines").cast("long")),
            "widest",
            max_tokens,
        )
        .select(*file_cols, "widest", F.posexplode_outer("lines").alias("pos", "line"))
        .select(*file_cols, "pos", "line", problem.alias("problem"))
        .dropna(subset="problem")
    )


def find_misnamed(uploads: DataFrame) -> DataFrame:
    """Find files whose name, ``<user>_<type>_...``, does not match their envelope.

    Ingestion uses the envelope, but the file name determines the order in which beats are concatenated.
    """
    file_name = F.col("file_name")
    user_prefix = F.concat("user_id", F.lit("_"))
    # A user ID may itself contain an underscore.
    prefix_length = F.when(
        file_name.startswith(user_prefix), F.length(user_prefix)
    ).otherwise(F.instr(file_name, "_"))
    suffix = F.concat(
        F.regexp_replace(F.substr(file_name, prefix_length + 1), r"\.json\z", ""),
        F.lit("_"),
    )
    return (
        parse_envelopes(uploads)
        .select(
            "file_name",
            "user_id",
            "signal_type",
            (~file_name.startswith(user_prefix)).alias("wrong_user"),
            (~suffix.startswith(F.concat("signal_type", F.lit("_")))).alias(
                "wrong_type"
            ),
        )
        .filter("wrong_user OR wrong_type")
    )


def run_statistics(
    validated: DataFrame, chunk_points: int = MAX_CHUNK_POINTS
) -> DataFrame:
    """Count files, failures, samples and heartbeat write chunks per hourly run."""
    rri_user = F.when(has_signal_type(RRI), F.col("user_id")).alias("beat_owner")
    count_cols = ("n_files", "n_failed", "n_samples")
    rri_chunks = F.when(
        F.col("beat_owner").isNotNull(), chunks_needed(F.col("n_samples"), chunk_points)
    )
    return (
        validated.groupBy(run_hour().alias("run_hour"), rri_user)
        .agg(
            F.count("*").alias("n_files"),
            F.count("reason").alias("n_failed"),
            F.sum("n_samples").alias("n_samples"),
        )
        .groupBy("run_hour")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.sum(rri_chunks.otherwise(0)).alias("n_rri_chunks")
        )
    )


def heartbeat_file_lists(uploads: DataFrame) -> DataFrame:
    """List pending heartbeat files, grouped by the user prefix of the file name.

    Intended for manual inspection: all of a user's file names must fit in one row. ``heartbeat_file_order``
    returns the same information and scales to any number of files.
    """
    file_names = F.sort_array(F.collect_list("file_name")).alias("file_names")
    return (
        _heartbeat_names(uploads)
        .groupBy("user_prefix")
        .agg(F.count("*").alias("n_files"), file_names)
    )


def heartbeat_file_order(uploads: DataFrame) -> DataFrame:
    """Return one row per pending heartbeat file, with its 1-based rank by file name within its user prefix."""
    ranked = with_position(
        slice_by_name(_heartbeat_names(uploads), "file_name"),
        ["user_prefix"],
        ["file_name"],
    )
    file_no = (F.col("n_before") + 1).alias("file_no")
    return ranked.select(
        "user_prefix", file_no, F.col("n_total").alias("n_files"), "file_name"
    )


def _heartbeat_names(uploads: DataFrame) -> DataFrame:
    rri_files = uploads.filter(F.col("file_name").contains(RRI.upload_type))
    return rri_files.select(
        F.substring_index("file_name", "_", 1).alias("user_prefix"), "file_name"
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Match each non-empty duplicate upload to the earliest file with the same body.

    Bodies are compared by SHA-256, so they are read once and never shuffled.
    """
    digests = materialize(
        uploads.filter(F.col("body") != "").select(
            "file_name", "received_at", F.unhex(F.sha2("body", 256)).alias("digest")
        )
    )
    earliest_upload = {"original": (F.min, F.struct("received_at", "file_name"))}
    return (
        with_group_aggregates(
            digests, ["digest"], earliest_upload, spread_by=["file_name"]
        )
        .filter(F.col("file_name") != F.col("original.file_name"))
        .select(
            "file_name",
            F.col("original.file_name").alias("original_file"),
            floor_div(
                micros_between("original.received_at", "received_at"), 1000
            ).alias("delay_ms"),
        )
    )
