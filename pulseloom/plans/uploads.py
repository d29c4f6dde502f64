"""Read-only queries for inspecting pending uploads at each ingestion step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.functions.times import timestamp_from_ns
from pulseloom.operators import beat_times, motion_times, upload_reports, uploads
from pulseloom.signals import ACM, GYRO, MOTION_SIGNALS, RRI, SENSOR, Signal
from pulseloom.sources.inbox import read_inbox
from pulseloom.sources.inputs import read_table

_LINE = ("file_name", "pos")


def scan_envelopes(
    spark: SparkSession, data_dir: str, inbox: str | None = None, pattern: str = "*"
) -> DataFrame:
    """Return each upload's size, tags and line count, including malformed and empty files.

    Reads the files in ``inbox`` that match ``pattern``, or the uploads table if no inbox is given.
    """
    files = (
        read_table(spark, data_dir, "uploads")
        if inbox is None
        else read_inbox(spark, inbox, pattern)
    )
    return upload_reports.describe_envelopes(files)


def files_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending heartbeat files in concatenation order, grouped by the user in the file name."""
    return upload_reports.heartbeat_file_lists(read_table(spark, data_dir, "uploads"))


def heartbeat_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's pending heartbeat files. Scales to any number of files per user."""
    return upload_reports.heartbeat_file_order(read_table(spark, data_dir, "uploads"))


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads resent by a phone. Duplicate heartbeat files distort the timestamp repair."""
    return upload_reports.find_duplicate_uploads(read_table(spark, data_dir, "uploads"))


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending files and samples by signal type and destination table."""
    return upload_reports.count_by_destination(
        uploads.validate(read_table(spark, data_dir, "uploads"))
    )


def bad_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line-level conversion errors so that the failed files can be fixed."""
    return upload_reports.find_bad_lines(
        uploads.validate(read_table(spark, data_dir, "uploads"))
    )


def misnamed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose file name doesn't match the user or signal type in the envelope."""
    return upload_reports.find_misnamed(read_table(spark, data_dir, "uploads"))


def ingest_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, failures, samples and heartbeat write chunks per hourly ingestion run."""
    return upload_reports.run_statistics(
        uploads.validate(read_table(spark, data_dir, "uploads"))
    )


def decode_acm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid accelerometer uploads into typed samples with raw timestamps."""
    return _read_motion_samples(spark, data_dir, ACM)


def decode_gyro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid gyroscope uploads into typed samples with raw timestamps."""
    return _read_motion_samples(spark, data_dir, GYRO)


def decode_rri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid heartbeat uploads into beats, numbered sequentially across each user's files."""
    beats = beat_times.number_beats(_read_valid_files(spark, data_dir, RRI))
    return beats.select(*_LINE, *SENSOR, "beat_no", "raw_ts_ns", "rr_ms")


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps within each motion file. Their samples would overwrite each other in the store."""
    return motion_times.find_duplicate_times(_read_motion_timestamps(spark, data_dir))


def unique_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each motion sample's raw timestamp and the adjusted timestamp that prevents an overwrite."""
    return motion_times.resolve_time_collisions(
        _read_motion_timestamps(spark, data_dir)
    ).select(*_LINE, "raw_ts_ns", "ts_ns")


def rri_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beat's raw timestamp and the timestamp reconstructed from the RR intervals."""
    beats = beat_times.repair_beat_times(_read_valid_files(spark, data_dir, RRI))
    return beats.select(*_LINE, "user_id", "rr_ms", "raw_ts_ns", "ts_ns")


def rri_corrected_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct beat timestamps per sensor, starting a new segment at every long or negative gap."""
    beats = beat_times.repair_beat_times(
        _read_valid_files(spark, data_dir, RRI), beat_times.STRICT_PER_SENSOR
    )
    return beats.select(*_LINE, *SENSOR, "rr_ms", "raw_ts_ns", "ts_ns")


def rri_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contiguous beat segments, including the drift between repaired and raw timestamps."""
    return beat_times.summarize_segments(
        beat_times.repair_beat_times(_read_valid_files(spark, data_dir, RRI))
    )


def _read_valid_files(spark: SparkSession, data_dir: str, signal: Signal) -> DataFrame:
    return uploads.filter_valid_files(
        uploads.validate(read_table(spark, data_dir, "uploads")), signal
    )


def _read_motion_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = uploads.validate(
        uploads.repartition_by_file(read_table(spark, data_dir, "uploads"))
    )
    return uploads.unpack_times(uploads.filter_valid_files(validated, *MOTION_SIGNALS))


def _read_motion_samples(
    spark: SparkSession, data_dir: str, signal: Signal
) -> DataFrame:
    return uploads.unpack(_read_valid_files(spark, data_dir, signal), signal).select(
        *_LINE,
        *SENSOR,
        timestamp_from_ns("raw_ts_ns").alias("ts"),
        F.col("raw_ts_ns").alias("ts_ns"),
        *signal.columns
    )
