"""Ingestion job: validate uploads, upsert their points and record each file's outcome.

Uploads are never moved or deleted. The ledger tracks processed files and is written last, so an
interrupted run can safely be retried. Pending files are identified by name before any file body
is read. Files whose points fail to write are quarantined and can be replayed later.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import as_utc
from pulseloom.jobs.catalogue import refresh_catalogue_for_points
from pulseloom.jobs.refusals import write_unit_id, write_units_isolating_failures
from pulseloom.operators.chunks import MAX_CHUNK_POINTS, chunks_needed
from pulseloom.operators.frames import keep_latest, union_all
from pulseloom.operators.hot_keys import attach
from pulseloom.operators.points import (
    BEAT_SERIES,
    points_from_files,
    build_candidate_points,
    deduplicate_candidates,
)
from pulseloom.operators.rollups import points_by_day
from pulseloom.operators.uploads import (
    FAILED,
    WRITE_ERROR,
    WRITTEN,
    filter_valid_files,
    has_signal_type,
    validate,
)
from pulseloom.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    materialize_with_metrics,
    side_by_side,
)
from pulseloom.signals import RRI, SIGNALS, Points, Signal
from pulseloom.sources.inbox import list_inbox, read_bodies
from pulseloom.sources.skipping import compute_pruning_summary
from pulseloom.sources.store import Store
from pulseloom.sources.versions import BatchPosition

_INGESTION_RUNS_KEY = "ingestion runs"


@dataclass(frozen=True)
class IngestionRun:
    """A run's uploads, with the validated files and repaired points materialized in the shared folder.

    figures: metrics collected during materialization.
    rivals: candidate points per write unit, before deduplication across units. Materialized only if the store
        has a write validator, so that a rejected write does not require decoding the files again.
    """

    run_at: datetime
    uploads: DataFrame
    files: DataFrame
    points: Points
    figures: Counter[str]
    success: str | None
    failure: str | None
    rivals: Points = field(default_factory=dict)


@dataclass(frozen=True)
class _WriteResult:
    """The points written for one signal, and the names of the rejected files if the write had to be split."""

    points: DataFrame
    refused: DataFrame | None = None


def ingest_folder(
    inbox: str,
    store: Store,
    success: str | None = None,
    failure: str | None = None,
    run_at: datetime | None = None,
) -> Points:
    """Ingest a folder's new files in a single run. See ``ingest``."""
    with pending_uploads(inbox, store) as pending:
        return store_run(
            prepare_run(pending, store, SIGNALS, success, failure, run_at), store
        )


@contextmanager
def pending_uploads(inbox: str, store: Store) -> Iterator[DataFrame]:
    """Yield the inbox files that are not in the ledger, without opening any other file.

    If the ``with`` block succeeds, sealed arrival folders are marked as consumed and are never listed again.
    """
    consumed_folders = store.table("consumed_folders")
    listing = list_inbox(
        store.spark, inbox, consumed_folders.read().filter(F.col("inbox") == inbox)
    )
    yield read_new_files(listing.files, inbox, store)
    if not listing.sealed.isEmpty():
        consumed_folders.append(
            listing.sealed.withColumns(
                {"inbox": F.lit(inbox), "run_at": F.current_timestamp()}
            )
        )


def read_new_files(listed: DataFrame, inbox: str, store: Store) -> DataFrame:
    """Read the listed inbox files that are not in the ledger, including their bodies."""
    processed_names = _find_names_in_ledger(listed, store.table("ledger").read())
    return read_bodies(listed.join(processed_names, "file_name", "left_anti"), inbox)


def filter_unprocessed_uploads(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the uploads that are not in the ledger. Only file names are joined against the ledger."""
    if ledger.isEmpty():
        return uploads
    processed_names = _find_names_in_ledger(uploads, ledger)
    if processed_names.isEmpty():
        return uploads
    new_names = materialize(
        uploads.select("file_name").join(processed_names, "file_name", "left_anti")
    )
    return uploads.join(broadcast_if_small(new_names), "file_name", "left_semi")


def ingest(
    uploads: DataFrame,
    store: Store,
    signals: Sequence[Signal] = SIGNALS,
    success: str | None = None,
    failure: str | None = None,
    run_at: datetime | None = None,
) -> Points:
    """Upsert and return the points from uploads that no previous run has processed.

    Files for signals outside ``signals`` are deferred to another run. If ``success`` is set,
    written files are archived there. Failed files go to ``failure``, or to the store's quarantine by default.
    """
    pending = filter_unprocessed_uploads(uploads, store.table("ledger").read())
    return store_run(
        prepare_run(pending, store, signals, success, failure, run_at), store
    )


def replay_failed_writes(
    store: Store,
    success: str | None = None,
    failure: str | None = None,
    run_at: datetime | None = None,
) -> Points:
    """Re-ingest the files quarantined with a write error in a single run, and return their points."""
    with refused_uploads(store, failure) as failed_uploads:
        return store_run(
            prepare_run(failed_uploads, store, SIGNALS, success, failure, run_at), store
        )


@contextmanager
def refused_uploads(store: Store, failure: str | None = None) -> Iterator[DataFrame]:
    """Yield the files quarantined with a write error, for re-ingestion in the ``with`` block.

    Invalid files and files that fail again remain in quarantine. A file is removed from quarantine
    only after the ledger marks it as written, so a replay can safely be retried at any point.
    """
    quarantine = store.table("quarantine", failure)

    def read_failed_writes(is_written: bool) -> DataFrame:
        failed = (
            quarantine.read()
            .filter(F.col("reason") == WRITE_ERROR)
            .select("file_name", "received_at", "body")
        )
        written = _find_names_in_ledger(
            failed, store.table("ledger").read().filter(F.col("status") == WRITTEN)
        )
        return failed.join(
            broadcast_if_small(written),
            "file_name",
            "left_semi" if is_written else "left_anti",
        )

    yield read_failed_writes(is_written=False)
    recovered = read_failed_writes(is_written=True)
    if not recovered.isEmpty():
        quarantine.replace(recovered, ["file_name"], recovered.limit(0))


def prepare_run(
    pending: DataFrame,
    store: Store,
    signals: Sequence[Signal] = SIGNALS,
    success: str | None = None,
    failure: str | None = None,
    run_at: datetime | None = None,
) -> IngestionRun:
    """Validate pending uploads and materialize their points (the first phase of ``ingest``).

    This phase reads no stored points and modifies no tables, so it does not have to wait for the points writer.
    """
    run_at = as_utc(run_at or datetime.now(UTC))
    is_deferred = has_signal_type(
        *(signal for signal in SIGNALS if signal not in signals)
    )
    files = validate(pending).filter(~is_deferred.eqNullSafe(True))
    files, metrics = materialize_files(
        _assign_runs(files, store, run_at), all_bodies=success is not None
    )

    def materialize_points(signal: Signal) -> tuple[DataFrame, Counter[str]]:
        if store.gate is None:
            df = _points(files, signal, run_at, metrics["n_samples"])
        else:
            candidates[signal] = _materialize_candidate_points(
                files, signal, run_at, metrics["n_samples"]
            )
            df = deduplicate_candidates(candidates[signal])
        return materialize_with_metrics(df, n_offered=F.count("*"))

    points, candidates = {}, {}
    for signal, (df, signal_metrics) in run_concurrently(
        store.spark, signals, materialize_points
    ).items():
        points[signal], metrics = df, metrics + signal_metrics
    return IngestionRun(
        run_at, pending, files, points, metrics, success, failure, candidates
    )


def store_run(run: IngestionRun, store: Store) -> Points:
    """Upsert the run's points, then record its metrics and file outcomes (the second phase of ``ingest``).

    Returns the stored points. A run with no files is a no-op.
    """
    if not run.figures["n_files"]:
        return run.points
    if RRI in run.points:
        store.table("files_in_flight").overwrite(filter_valid_files(run.files, RRI))
    results = run_concurrently(
        store.spark, run.points, lambda signal: _write(run, signal, store)
    )
    points = {signal: result.points for signal, result in results.items()}
    refresh_catalogue_for_points(points, store)
    finalize_run(
        run,
        points,
        [result.refused for result in results.values() if result.refused is not None],
        store,
    )
    if RRI in run.points:
        store.table("files_in_flight").clear()
    return points


def finalize_run(
    run: IngestionRun,
    stored_points: Points,
    rejected_files: Sequence[DataFrame],
    store: Store,
) -> None:
    """Archive or quarantine a stored run's uploads, record its metrics, and finally commit it to the ledger.

    ``rejected_files`` holds the names of files that failed to write. Stored points are recounted only if there are any.
    """
    files, metrics = run.files, run.figures + Counter(
        n_accepted=run.figures["n_offered"]
    )
    if rejected_files:
        rejected_names, rejection_metrics = materialize_with_metrics(
            union_all(rejected_files), n_refused=F.count("*")
        )
        files = mark_write_errors(run.files, rejected_names, run.uploads)
        metrics = (
            run.figures
            + rejection_metrics
            + Counter(n_accepted=sum(df.count() for df in stored_points.values()))
        )

    ledger = store.table("ledger")
    run_no = ledger.current().loads.get(_INGESTION_RUNS_KEY, 0) + 1
    side_by_side(
        store.spark,
        lambda: _archive_and_quarantine(files, store, run.success, run.failure),
        lambda: _record_run_metrics(run, run_no, metrics, store),
    )
    entries = files.withColumns(
        {"processed_at": F.current_timestamp(), "run_no": F.lit(run_no)}
    )
    ledger.append(entries, BatchPosition(_INGESTION_RUNS_KEY, run_no))


def read_completed_runs(store: Store) -> DataFrame:
    """Return the metrics for each run, replay and streaming micro-batch committed to the ledger.

    Out of ``n_files``, ``n_invalid`` failed validation and ``n_refused`` failed to write. The valid files contained
    ``n_samples`` lines, with heartbeats in ``n_rri_chunks`` chunks. They produced ``n_offered`` distinct points, of
    which ``n_accepted`` were stored. Streaming resubmits a user's beats for an hour when a new file adds to them.
    """
    last_run_no = store.table("ledger").current().loads.get(_INGESTION_RUNS_KEY, 0)
    attempts = store.table("ingest_runs").read().filter(F.col("run_no") <= last_run_no)
    return keep_latest(attempts, ["run_no"], ["attempt"]).drop("attempt", "day")


def materialize_files(
    validated: DataFrame, all_bodies: bool = False
) -> tuple[DataFrame, Counter[str]]:
    """Materialize a run's files to avoid reparsing, and collect metrics. Failed files always keep their body."""
    files = validated.withColumn(
        "body", F.when(F.lit(all_bodies) | (F.col("status") == FAILED), F.col("body"))
    )
    return materialize_with_metrics(
        files,
        n_files=F.count("*"),
        n_invalid=F.count("reason"),
        n_samples=F.sum("n_samples"),
    )


def mark_write_errors(
    files: DataFrame, failed_names: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Mark the named files as failed writes. Their bodies were not retained, so they are reread from ``uploads``."""
    failed_names = broadcast_if_small(failed_names)
    files = files.drop("lines")
    error_cols = {
        "status": F.lit(FAILED),
        "reason": F.lit(WRITE_ERROR),
        "n_samples": F.lit(0),
    }
    bodies = uploads.join(failed_names, "file_name", "left_semi").select(
        "file_name", "body"
    )
    failed = (
        files.drop("body")
        .join(failed_names, "file_name", "left_semi")
        .join(bodies, "file_name", "left")
    )
    return materialize(
        files.join(failed_names, "file_name", "left_anti").unionByName(
            failed.withColumns(error_cols)
        )
    )


def record_outcomes(files: DataFrame, store: Store) -> None:
    """Quarantine the failed files, then append all files to the ledger."""
    _archive_and_quarantine(files, store, success=None, failure=None)
    store.table("ledger").append(
        files.withColumn("processed_at", F.current_timestamp())
    )


def describe_run(before: Points, written: Points, after: Points) -> DataFrame:
    """Return the total, inserted and replaced point counts after a run, per signal, user and day.

    A run never deletes points, so these can be derived from three counts without a row-level join.
    """
    inputs = {"n_before": before, "n_written": written, "n_points": after}
    counts = union_all(
        points_by_day(points).withColumnRenamed("n", name)
        for name, points in inputs.items()
    )
    n_inserted = F.col("n_points") - F.col("n_before")
    return (
        counts.groupBy("signal", "user_id", "day")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in inputs))
        .withColumns(
            {"n_inserted": n_inserted, "n_replaced": F.col("n_written") - n_inserted}
        )
        .drop("n_before", "n_written")
    )


def count_stored_points_by_file(points: Points) -> DataFrame:
    """Count the given stored points by source file, returning ``file_name`` and ``n_stored``."""
    source_files = union_all(df.select("file_name") for df in points.values())
    return source_files.groupBy("file_name").agg(F.count("*").alias("n_stored"))


def reconcile_files(
    store: Store, success: str, failure: str | None = None
) -> DataFrame:
    """Return each file's latest ledger entry, its archived or quarantined size, and its stored point count."""
    copies = union_all(
        [
            store.table("archive", success).read(),
            store.table("quarantine", failure).read(),
        ]
    )
    sizes = copies.groupBy("file_name").agg(
        F.max(F.octet_length("body")).cast("long").alias("n_bytes")
    )
    entries = keep_latest(
        store.table("ledger").read(), ["file_name"], ["run_no", "processed_at"]
    )
    outcomes = entries.join(sizes, "file_name", "left")
    return outcomes.join(
        count_stored_points_by_file(store.read_points()), "file_name", "left"
    ).fillna({"n_stored": 0})


def _points(
    files: DataFrame, signal: Signal, run_at: datetime, n_samples: int
) -> DataFrame:
    points = points_from_files(
        filter_valid_files(files, signal), signal, n_samples=n_samples
    )
    return points.withColumn("written_at", F.lit(run_at))


def _materialize_candidate_points(
    files: DataFrame, signal: Signal, run_at: datetime, n_samples: int
) -> DataFrame:
    candidates = build_candidate_points(
        filter_valid_files(files, signal), signal, n_samples
    )
    return materialize(candidates.withColumn("written_at", F.lit(run_at)))


def _write(run: IngestionRun, signal: Signal, store: Store) -> _WriteResult:
    """Write a signal's points in one batch. On any error, fall back to isolating the failing write units."""
    try:
        store.write_points(signal, run.points[signal])
    except Exception:
        if (candidates := run.rivals.get(signal)) is None:
            candidates = _materialize_candidate_points(
                run.files, signal, run.run_at, run.figures["n_samples"]
            )
        stored, failed_units = write_units_isolating_failures(candidates, signal, store)
        files = filter_valid_files(run.files, signal).select(
            "file_name", write_unit_id(signal).alias("unit")
        )
        return _WriteResult(
            stored,
            attach(files, failed_units, ["unit"], spread_by=["file_name"]).select(
                "file_name"
            ),
        )
    return _WriteResult(run.points[signal])


def _archive_and_quarantine(
    files: DataFrame, store: Store, success: str | None, failure: str | None
) -> None:
    """Quarantine the failed files, and archive the written files if ``success`` is set.

    Custom locations are registered with the store first, so that the withdrawal job can find the copies there.
    """
    locations = {FAILED: ("quarantine", failure)} | (
        {WRITTEN: ("archive", success)} if success is not None else {}
    )
    for name, path in locations.values():
        if path is not None:
            store.note_place(name, path)
    tables = {
        status: store.table(name, path) for status, (name, path) in locations.items()
    }
    run_concurrently(
        store.spark,
        tables,
        lambda status: tables[status].insert_new(
            files.filter(F.col("status") == status)
        ),
    )


def _record_run_metrics(
    run: IngestionRun, run_no: int, metrics: Counter[str], store: Store
) -> None:
    """Append the run's metrics. The row takes effect only after the ledger commit, and a retry supersedes it."""
    runs = store.table("ingest_runs")
    beats = (
        filter_valid_files(run.files, RRI)
        .groupBy(*BEAT_SERIES)
        .agg(F.sum("n_samples").alias("n_beats"))
    )
    chunks = beats.agg(
        F.zeroifnull(F.sum(chunks_needed(F.col("n_beats"), MAX_CHUNK_POINTS))).alias(
            "n_rri_chunks"
        )
    )
    audit_cols = {
        "run_no": F.lit(run_no),
        "run_at": F.lit(run.run_at),
        "attempt": F.lit(runs.current().number),
    }
    counts = {
        name: F.lit(metrics[name]).cast("long")
        for name in set(runs.columns) - {*audit_cols, *chunks.columns}
    }
    runs.append(chunks.withColumns(audit_cols | counts))


def _find_names_in_ledger(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the names of the given files that are already in the ledger.

    The ledger is scanned without a shuffle unless there are very many files. Small lookups use its Bloom filters.
    """
    names = files.select("file_name")
    pruning = compute_pruning_summary(names, "file_name", sized=["file_name"])
    candidates = ledger.filter(pruning.condition).select("file_name")
    return materialize(
        candidates.join(
            broadcast_if_small(names, pruning.n_bytes), "file_name", "left_semi"
        )
    )


def _assign_runs(files: DataFrame, store: Store, run_at: datetime) -> DataFrame:
    """Add ``run_at``, preserving the original value for heartbeat files from an interrupted run.

    If those files were repaired together with newer ones, their beats could be assigned different
    timestamps or a different sensor, leaving the previously stored beats as duplicates.
    """
    in_flight = store.table("files_in_flight")
    if in_flight.is_empty():
        return files.withColumn("run_at", F.lit(run_at))
    interrupted = broadcast_if_small(in_flight.read().select("file_name", "run_at"))
    return files.join(interrupted, "file_name", "left").withColumn(
        "run_at", F.coalesce("run_at", F.lit(run_at))
    )
