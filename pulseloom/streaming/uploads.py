"""Streaming ingestion of uploads. Files received in the same UTC hour belong to the same run."""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseloom.jobs.catalogue import refresh_catalogue_for_points
from pulseloom.jobs.ingest import (
    IngestionRun,
    finalize_run,
    materialize_files,
    read_new_files,
    refused_uploads,
    filter_unprocessed_uploads,
)
from pulseloom.jobs.refusals import write_unit_id, write_files_isolating_failures
from pulseloom.operators.frames import keep_latest, recency_rank, union_all
from pulseloom.operators.hot_keys import attach, look_up
from pulseloom.operators.points import (
    BEAT_SERIES,
    UPLOAD_ORDER,
    points_from_files,
    build_candidate_points,
    deduplicate_candidates,
)
from pulseloom.operators.uploads import filter_valid_files, run_hour, validate
from pulseloom.runtime import run_concurrently, materialize, materialize_with_metrics
from pulseloom.signals import POINT_KEY, RRI, SIGNALS, Signal
from pulseloom.sources.inbox import deduplicate_by_file_name
from pulseloom.sources.inbox_source import stream_inbox
from pulseloom.sources.store import Store
from pulseloom.sources.versions import BatchPosition
from pulseloom.streaming.runner import build_stream_name, start_stream

_KEY_IN_RUN = [*POINT_KEY, "run_at"]


def start_ingestion(
    uploads: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that ingests each upload once, deduplicating points by latest run, then latest file.

    The stored points are independent of micro-batch boundaries and file order.

    A failed write quarantines only the affected motion file, or the batch's heartbeat files for that user and hour,
    and the stream continues. Data that earlier batches wrote for that hour is retained. See ``replay_by_hour``.
    Each batch with new files collects its metrics during processing and appears in ``read_completed_runs``.
    """

    def process_batch(batch_df: DataFrame, _: BatchPosition) -> None:
        # A redelivered upload keeps its arrival time, so only the ledger entries for those days are read.
        _ingest_by_hour(
            filter_unprocessed_uploads(
                batch_df, store.table("ledger").read_around(batch_df)
            ),
            store,
        )

    return start_stream("ingestion", uploads, store, process_batch, every)


def start_inbox_ingestion(
    inbox: str, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Like ``start_ingestion``, but ingest each file in an inbox directory once, regardless of name, size or age."""

    def process_batch(listing_df: DataFrame, _: BatchPosition) -> None:
        _ingest_by_hour(
            read_new_files(deduplicate_by_file_name(listing_df), inbox, store), store
        )

    return start_stream(
        build_stream_name("inbox", inbox),
        stream_inbox(store.spark, inbox),
        store,
        process_batch,
        every,
    )


def replay_by_hour(store: Store) -> None:
    """Reprocess files whose streaming write failed. The stream must not be running during the replay.

    Each file is assigned to the run for the hour it was received, so the result is as if it had never failed.
    """
    with refused_uploads(store) as failed_uploads:
        _ingest_by_hour(failed_uploads, store)


def _ingest_by_hour(pending: DataFrame, store: Store) -> None:
    files, metrics = materialize_files(
        validate(pending).withColumn("run_at", run_hour())
    )
    if not metrics["n_files"]:
        return
    now = datetime.now(UTC)
    writers = {
        signal: (_BeatWriter if signal == RRI else _MotionWriter)(
            signal, store, now, metrics["n_samples"]
        )
        for signal in SIGNALS
    }
    failures = run_concurrently(
        store.spark,
        SIGNALS,
        lambda signal: writers[signal].write_sound(filter_valid_files(files, signal)),
    )
    refresh_catalogue_for_points(
        {signal: union_all(writer.changed) for signal, writer in writers.items()}, store
    )
    written_keys = {
        signal: union_all(writer.stored).distinct()
        for signal, writer in writers.items()
    }
    metrics["n_offered"] = sum(writer.n_offered for writer in writers.values())
    run = IngestionRun(
        now, pending, files, written_keys, metrics, success=None, failure=None
    )
    finalize_run(
        run,
        written_keys,
        [names for names in failures.values() if names is not None],
        store,
    )


@dataclass
class _SignalWriter(ABC):
    """Writes one signal's files from a micro-batch containing ``n_samples`` samples in total.

    changed: the points upserted or deleted by each write. stored: the keys of the upserted points.
    n_offered: the point count of the largest attempted write, i.e. the one covering all files.
    rivals: candidate points per write unit, cached if the store has a gate to avoid decoding again after a rejection.
    """

    signal: Signal
    store: Store
    now: datetime
    n_samples: int
    changed: list[DataFrame] = field(default_factory=list)
    stored: list[DataFrame] = field(default_factory=list)
    n_offered: int = 0
    rivals: DataFrame | None = None

    def write_sound(self, files: DataFrame) -> DataFrame | None:
        """Write the files in bulk. On any error, retry per write unit and return the names of the failed files."""
        if self.store.gate is not None:
            self.rivals = materialize(self.offered(files))
        try:
            self.write(files)
        except Exception:
            candidates = self.offered(files) if self.rivals is None else self.rivals
            return write_files_isolating_failures(
                files, candidates, self.signal, self.store.gate, self.write
            )
        return None

    @abstractmethod
    def write(self, files: DataFrame) -> None:
        """Write the files' points to the store, raising on failure."""

    @abstractmethod
    def offered(self, files: DataFrame) -> DataFrame:
        """Return the candidate points that each write unit would produce in isolation."""

    def _points(self, files: DataFrame, key: Sequence[str]) -> DataFrame:
        return points_from_files(files, self.signal, key, self.n_samples).withColumn(
            "written_at", F.lit(self.now)
        )

    def _rival_points(self, files: DataFrame) -> DataFrame:
        return build_candidate_points(files, self.signal, self.n_samples).withColumn(
            "written_at", F.lit(self.now)
        )

    def _held_for(self, files: DataFrame) -> DataFrame:
        """Return the cached candidate points for the files' write units."""
        unit_col = write_unit_id(self.signal).alias("unit")
        units = materialize(files.select(unit_col).distinct())
        return attach(
            self.rivals.select("*", unit_col), units, ["unit"], spread_by=["ts_ns"]
        ).drop("unit")

    def _admitted(self, points: DataFrame) -> DataFrame:
        points, metrics = materialize_with_metrics(points, n_offered=F.count("*"))
        self.n_offered = max(self.n_offered, metrics["n_offered"])
        return self.store.admit(self.signal, points)


class _MotionWriter(_SignalWriter):
    """Upserts motion points, keeping those from the latest run and file regardless of arrival order."""

    def write(self, files: DataFrame) -> None:
        points = (
            self._points(files, POINT_KEY)
            if self.rivals is None
            else deduplicate_candidates(self._held_for(files))
        )
        points = self._admitted(points)
        self.store.points(self.signal).merge_distinct(
            points, partial(keep_latest, key=POINT_KEY, order=UPLOAD_ORDER)
        )
        self.changed.append(points)
        self.stored.append(points.select(*POINT_KEY))

    def offered(self, files: DataFrame) -> DataFrame:
        return self._rival_points(files)


class _BeatWriter(_SignalWriter):
    """Reruns the repair of each user's run over all its files so far, and retracts the run's previous beats.

    Adding a file to a run can change the timestamps and sensor of beats that are already stored.
    """

    def write(self, files: DataFrame) -> None:
        earlier_files = self._earlier_files(files)
        if self.rivals is None:
            new_beats = self._admitted(
                self._points(union_all([files, earlier_files]), _KEY_IN_RUN)
            )
        else:
            new_beats = self._admitted(self._held_for(files).drop("contested"))
        retracted = (
            new_beats.limit(0)
            if earlier_files.isEmpty()
            else materialize(self._points(earlier_files, _KEY_IN_RUN))
        )
        _replace_beats(retracted, new_beats, self.store)
        self.store.table("rri_files").insert_new(files)
        self.changed += [retracted, new_beats]
        self.stored.append(new_beats.select(*_KEY_IN_RUN))

    def offered(self, files: DataFrame) -> DataFrame:
        return self._rival_points(union_all([files, self._earlier_files(files)]))

    def _earlier_files(self, new_files: DataFrame) -> DataFrame:
        stored_files = self.store.table("rri_files").read_around(new_files)
        affected_runs = new_files.select(*BEAT_SERIES).distinct()
        return look_up(
            stored_files, affected_runs, BEAT_SERIES, spread_by=["file_name"]
        ).join(new_files, "file_name", "left_anti")


def _replace_beats(retracted: DataFrame, new_beats: DataFrame, store: Store) -> None:
    """Delete the retracted beats from the heartbeat table and upsert the new ones.

    A beat overwritten by a later run is backed up, and restored if that run's beat is retracted.
    The backup table is written first and retains restored beats, so an interruption loses no data.
    """
    beats_table = store.points(RRI)
    backup_table = store.table("rri_overwritten")
    key = list(POINT_KEY)
    affected_keys = union_all([retracted, new_beats]).select(*key, "ts")
    backups = backup_table.read_matching(affected_keys, key).withColumn(
        "spare", F.lit(True)
    )
    existing = union_all([beats_table.read_matching(affected_keys, key), backups])
    candidates = existing.join(affected_keys, key, "left_semi").join(
        retracted, _KEY_IN_RUN, "left_anti"
    )
    ranked = materialize(
        union_all([candidates, new_beats]).withColumn(
            "wins", recency_rank(key, UPLOAD_ORDER) == 1
        )
    )
    backup_table.replace(
        affected_keys,
        key,
        ranked.filter("spare OR NOT wins").dropDuplicates(_KEY_IN_RUN),
    )
    beats_table.replace(affected_keys, key, ranked.filter("wins"))
