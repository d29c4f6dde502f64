"""Isolate the uploads that caused a write failure by bisecting the batch.

A write unit succeeds or fails as a whole. It is either one motion file or all of a user's heartbeat files in a run,
since those are repaired as one series. Failures do not identify their cause, so a failed batch is bisected
down to individual units. This takes about k * log2(n / k) writes for k failing units out of n.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.hot_keys import attach
from pulseloom.operators.points import BEAT_SERIES, deduplicate_candidates
from pulseloom.runtime import materialize
from pulseloom.signals import RRI, Signal
from pulseloom.sources.gates import WriteValidator, WriteRejectedError
from pulseloom.sources.store import Store

# Each table write is a Spark job. Beyond this many failures, assume the problem is systemic and abort the run.
MAX_FAILED_WRITES = 200


def write_unit_columns(signal: Signal) -> tuple[str, ...]:
    """Return the key columns that identify a signal's write units, in both files and points."""
    return BEAT_SERIES if signal == RRI else ("file_name",)


def write_unit_id(signal: Signal) -> Column:
    """Hash the write unit's key columns into a uniformly distributed ID."""
    return F.xxhash64(*write_unit_columns(signal))


def write_units_isolating_failures(
    candidates: DataFrame, signal: Signal, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Write every unit that the store accepts, and return the stored points and the rejected ``unit`` IDs.

    ``candidates`` comes from ``build_candidate_points`` and includes points that another unit would overwrite,
    since that unit may fail. If even an empty write fails, the error is unrelated to the uploads and is raised.
    """

    def write(batch: DataFrame) -> None:
        nonlocal stored
        stored = materialize(deduplicate_candidates(batch.drop("unit")))
        store.write_points(signal, stored)

    candidates = materialize(candidates).withColumn("unit", write_unit_id(signal))
    stored = candidates.limit(0)
    store.write_points(signal, stored)
    rejected = materialize(_find_rejected_units(candidates, signal, store.gate))
    accepted = (
        _flag_rejected_units(candidates, rejected, spread_by="ts_ns")
        .filter("refused IS NULL")
        .drop("refused")
    )

    failed_units = _write_with_bisection(accepted, write)
    if failed_units is not None:
        # Bisection writes batches in arbitrary order, so an older file may have overwritten a newer one.
        write(accepted.filter(~F.col("unit").isin(failed_units)))
        rejected = rejected.union(
            accepted.filter(F.col("unit").isin(failed_units)).select("unit").distinct()
        )
    return stored, materialize(rejected)


def write_files_isolating_failures(
    files: DataFrame,
    candidates: DataFrame,
    signal: Signal,
    gate: WriteValidator | None,
    write: Callable[[DataFrame], None],
) -> DataFrame:
    """Write files, isolating failing units, and return each failed ``file_name``.

    Like ``write_units_isolating_failures``, but for a writer that accepts files in any batching and order.
    ``candidates`` holds the points that each unit would write on its own.
    """
    write(files.limit(0))
    rejected = materialize(
        _find_rejected_units(
            candidates.withColumn("unit", write_unit_id(signal)), signal, gate
        )
    )
    flagged = _flag_rejected_units(
        files.withColumn("unit", write_unit_id(signal)), rejected, spread_by="file_name"
    )
    failed_units = _write_with_bisection(
        flagged.filter("refused IS NULL"),
        lambda batch: write(batch.select(files.columns)),
    )
    return flagged.filter(
        F.col("refused") | F.col("unit").isin(failed_units or [])
    ).select("file_name")


def _flag_rejected_units(
    df: DataFrame, rejected_units: DataFrame, spread_by: str
) -> DataFrame:
    """Add a ``refused`` column that is true for rows in the rejected units and null otherwise."""
    return attach(
        df,
        rejected_units.withColumn("refused", F.lit(True)),
        ["unit"],
        [spread_by],
        how="left",
    )


def _find_rejected_units(
    candidates: DataFrame, signal: Signal, gate: WriteValidator | None
) -> DataFrame:
    """Return the distinct units rejected by the write validator.

    The validator runs inside tasks, which bisect their own batches in parallel. A large unit may span many batches.
    """

    def bisect_batch(points: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        try:
            gate(signal, points.drop_columns("unit"))
        except WriteRejectedError:
            if len(
                boundaries := np.flatnonzero(np.diff(points["unit"].to_numpy())) + 1
            ):
                midpoint = boundaries[len(boundaries) // 2]
                yield from bisect_batch(points.slice(0, midpoint))
                yield from bisect_batch(points.slice(midpoint))
            else:
                yield points.select(["unit"]).slice(0, 1)

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (unit for batch in batches for unit in bisect_batch(batch))

    if gate is None:
        return candidates.select("unit").limit(0)
    return (
        candidates.drop("contested")
        .sortWithinPartitions("unit")
        .mapInArrow(validate_batches, "unit long")
        .distinct()
    )


def _write_with_bisection(
    df: DataFrame, write: Callable[[DataFrame], None]
) -> list[int] | None:
    """Write rows, bisecting on failure to isolate units whose table write fails (e.g. on a corrupt file).

    Returns the failed unit IDs, or None if the first write succeeded.
    """
    pending_filters = [F.lit(True)]
    failed_units = []
    n_failures = 0
    while pending_filters:
        batch = df.filter(pending_filters.pop())
        try:
            write(batch)
        except Exception:
            n_failures += 1
            low, high = batch.agg(F.min("unit"), F.max("unit")).first()
            if low is None or n_failures > MAX_FAILED_WRITES:
                raise
            if low == high:
                failed_units.append(low)
            else:
                midpoint = (low + high) // 2
                pending_filters += [
                    F.col("unit").between(low, midpoint),
                    F.col("unit").between(midpoint + 1, high),
                ]
    return failed_units if n_failures else None
