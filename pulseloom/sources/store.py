"""Define and access the tables that the jobs and streams maintain under one root folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.runtime import run_concurrently, materialize, scratch_path
from pulseloom.schemas import LINE_KEY, LOG_LINE, SCHEMAS, SENSOR_TAGS, point_schema
from pulseloom.signals import POINT_KEY, RRI, SENSOR, SIGNALS, Points, Signal
from pulseloom.sources.files import Folder
from pulseloom.sources.gates import WriteValidator, validate_write
from pulseloom.sources.log_growth import FILE_PROGRESS
from pulseloom.sources.table import Layout, Table

_FILE_COLUMNS = "file_name string, received_at timestamp"
_BATCH_COLUMNS = "ts timestamp, data_type string, n_points bigint"
_PARSED_LOG_COLUMNS = f"read_at timestamp, message string, parse_ok boolean, direction string, {_BATCH_COLUMNS}, index_name string"
_INDEXED_DOCUMENT_COLUMNS = "document variant, index_name string"

# A point's lineage: its uploaded file and ingestion run, or its sequence number in the write log.
_LINEAGE_COLUMNS = "file_name string, run_at timestamp, write_seq bigint"

_ENERGY_LAYOUT = Layout(
    "user_id string, minute_start timestamp, bucket_end timestamp, n_diffs bigint, energy double",
    dated_by="minute_start",
    key=("user_id", "bucket_end"),
)
_BAD_POINTS_LAYOUT = Layout(
    f"signal string, {SENSOR_TAGS}, minute_start timestamp, n_bad bigint, first_ts_ns bigint, last_ts_ns bigint",
    dated_by="minute_start",
    key=(*SENSOR, "signal", "minute_start"),
)
_LOG_PROGRESS_LAYOUT = Layout(
    f"{FILE_PROGRESS}, run_no int, read_at timestamp",
    "read_at",
    ("host", "log_path", "run_no", "rotation"),
    "month",
)
_SERIES_COLUMNS = f"{SENSOR_TAGS}, field string, n_values bigint, first_ts_ns bigint, last_ts_ns bigint"

# Tables are partitioned by day, so a batch scans little beyond its own days. A few sparse ones use monthly partitions.
LAYOUTS = {
    **{
        signal.table: Layout(
            f"{point_schema(signal)}, {_LINEAGE_COLUMNS}", "ts", POINT_KEY, dense=True
        )
        for signal in SIGNALS
    },
    "uploads": Layout(SCHEMAS["uploads"], "received_at", ("file_name",)),
    "acm_writes": Layout(
        SCHEMAS["acm_writes"], "written_at", (*POINT_KEY, "write_seq")
    ),
    "ledger": Layout(
        f"{_FILE_COLUMNS}, status string, reason string, n_samples bigint, run_at timestamp, processed_at timestamp, "
        "run_no int",
        dated_by="received_at",
        key=("file_name",),
    ),
    "ingest_runs": Layout(
        "run_no int, run_at timestamp, n_files bigint, n_invalid bigint, n_refused bigint, n_samples bigint, "
        "n_rri_chunks bigint, n_offered bigint, n_accepted bigint, attempt int",
        dated_by=None,
        key=("run_no",),
    ),
    "filing_places": Layout("path string, table_name string", None, ("path",)),
    "quarantine": Layout(
        f"{_FILE_COLUMNS}, body string, reason string", "received_at", ("file_name",)
    ),
    "archive": Layout(f"{_FILE_COLUMNS}, body string", "received_at", ("file_name",)),
    "files_in_flight": Layout(
        "file_name string, run_at timestamp", "run_at", ("file_name",)
    ),
    "consumed_folders": Layout(
        "inbox string, path string, run_at timestamp",
        "run_at",
        ("inbox", "path"),
        "month",
    ),
    "rri_files": Layout(
        f"{SENSOR_TAGS}, file_name string, run_at timestamp, lines array<string>",
        "run_at",
        ("user_id", "file_name"),
    ),
    "rri_overwritten": Layout(
        f"{point_schema(RRI)}, {_LINEAGE_COLUMNS}",
        "ts",
        (*POINT_KEY, "run_at"),
        "month",
    ),
    "energy_5s": _ENERGY_LAYOUT,
    "energy_1min": _ENERGY_LAYOUT,
    "energy_progress": Layout(
        "user_id string, written_until timestamp",
        "written_until",
        ("user_id",),
        "month",
    ),
    "daily_counts": Layout(
        "user_id string, day date, field string, n bigint",
        "day",
        ("user_id", "day", "field"),
    ),
    "series_hours": Layout(
        f"{_SERIES_COLUMNS}, hour_start timestamp",
        "hour_start",
        (*SENSOR, "field", "hour_start"),
    ),
    "series_catalogue": Layout(_SERIES_COLUMNS, None, (*SENSOR, "field")),
    "bad_point_counts": _BAD_POINTS_LAYOUT,
    "outlier_alerts": _BAD_POINTS_LAYOUT,
    "rri_sessions": Layout(
        f"{SENSOR_TAGS}, start_ts timestamp, end_ts timestamp, n_beats bigint, total_rr_ms double, filed_under date",
        dated_by="filed_under",
        key=(*SENSOR, "start_ts"),
    ),
    "ingest_logs": Layout(
        f"{LOG_LINE}, {_PARSED_LOG_COLUMNS}, run_no int", "read_at", LINE_KEY
    ),
    "log_progress": _LOG_PROGRESS_LAYOUT,
    "container_log_progress": _LOG_PROGRESS_LAYOUT,
    "confirmations": Layout(
        f"host string, {_BATCH_COLUMNS}", "ts", ("host", "data_type", "n_points", "ts")
    ),
    "unconfirmed_inputs": Layout(f"{LOG_LINE}, {_BATCH_COLUMNS}", "ts", LINE_KEY),
    "beat_events": Layout(
        f"{SCHEMAS['beat_events']}, {_INDEXED_DOCUMENT_COLUMNS}",
        "ts",
        folder_by=("index_name",),
    ),
    "shipped_documents": Layout(
        f"ts timestamp, unreadable string, {_INDEXED_DOCUMENT_COLUMNS}",
        "ts",
        folder_by=("index_name",),
    ),
    "backlogs": Layout(
        "load_no int, fingerprint string, loaded_at timestamp",
        "loaded_at",
        ("load_no",),
        "month",
    ),
    "container_logs": Layout(
        f"{LOG_LINE}, container_id string, parse_ok boolean, ts timestamp, stream_name string, message string, "
        "container_name string, image string, container_labels map<string,string>, run_no int, file_line bigint",
        dated_by="ts",
        key=LINE_KEY,
    ),
    "cpu_readings": Layout(
        "container_id string, ts timestamp, cpu_pct double",
        "ts",
        ("container_id", "ts", "cpu_pct"),
    ),
    "cpu_usage": Layout(
        "container_id string, window_end timestamp, n_readings bigint, avg_cpu_pct double, max_cpu_pct double",
        dated_by="window_end",
        key=("container_id", "window_end"),
    ),
}


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root folder.

    ``shards`` splits each daily or monthly partition by user, host or container, so that a late upload
    opens one shard's files rather than a whole day's. Aim for about 1 GB per shard per day.
    ``gate`` is a validator that all point writes from jobs and streams must pass.
    """

    spark: SparkSession
    root: str
    shards: int = 1
    gate: WriteValidator | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, scratch_path(spark, "store"))

    def table(self, name: str, path: str | None = None) -> Table:
        """Return the named table, located in its own folder under the root unless a path is given."""
        return Table(
            self.spark, path or f"{self.root}/{name}", LAYOUTS[name], self.shards
        )

    def note_place(self, name: str, path: str) -> None:
        """Register a custom path as an additional location of a table."""
        path, default_path = (
            Folder(self.spark, location.rstrip("/")).qualified()
            for location in (path, f"{self.root}/{name}")
        )
        if path != default_path and path not in self._noted_places(name):
            location_df = self.spark.range(1, numPartitions=1).withColumns(
                {"path": F.lit(path), "table_name": F.lit(name)}
            )
            self.table("filing_places").append(location_df)

    def everywhere(self, name: str) -> list[Table]:
        """Return the named table at each default or registered location where it has been written."""
        tables = (self.table(name, path) for path in [None, *self._noted_places(name)])
        return [table for table in tables if table.current().number]

    def _noted_places(self, name: str) -> list[str]:
        return [
            row.path
            for row in self.table("filing_places")
            .read()
            .filter(F.col("table_name") == name)
            .collect()
        ]

    def points(self, signal: Signal) -> Table:
        return self.table(signal.table)

    def write_points(self, signal: Signal, points: DataFrame) -> None:
        """Upsert points, which must have unique keys. Nothing is written if any point fails validation."""
        self.points(signal).upsert(self.admit(signal, points))

    def admit(self, signal: Signal, points: DataFrame) -> DataFrame:
        """Run the validator, if set, and return the points. Raise ``WriteRejectedError`` if it rejects any."""
        if self.gate is not None:
            points = materialize(points)
            validate_write(points, signal, self.gate)
        return points

    def read_points(self, signals: Sequence[Signal] = SIGNALS) -> Points:
        """Read a snapshot of each signal table. Later writes don't affect the returned DataFrames."""
        return run_concurrently(
            self.spark, signals, lambda signal: self.points(signal).read()
        )

    def energy(self, width_label: str) -> Table:
        return Table(
            self.spark, f"{self.root}/energy_{width_label}", _ENERGY_LAYOUT, self.shards
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is kept with the tables whose progress it tracks."""
        return f"{self.root}/checkpoints/{stream_name}"
