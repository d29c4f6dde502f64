"""Test streaming daily counts against a recount of the stored points, with duplicates, late data and overwrites."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pulseloom.functions.times import HOUR
from pulseloom.jobs.daily_counts import COUNT_KEY, update_counts_for_writes
from pulseloom.operators.rollups import count_by_day
from pulseloom.signals import ACM
from pulseloom.sources.inputs import stream_table
from pulseloom.sources.versions import BatchPosition
from pulseloom.streaming.points import start_counted_writes
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    T0,
    make_arrow_table,
    append_stream_file,
    make_df,
    make_point,
    collect_sorted_rows,
    without_broadcasts,
)
from tests.comparing import shuffled_stored_columns
from tests.stopping import stopped_after

INITIAL_POINTS = [
    make_point(ACM, T0, 1, 1, 1, write_seq=5),
    make_point(ACM, T0 + 1, 1, 1, None, write_seq=6),
]


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends writes and restarts the stream at a given hour.

    The function checks the daily counts against the stored points and returns them as (day offset, field, count).
    """

    def run_batch(writes, hour=0):
        append_stream_file(
            tmp_path, "acm_writes", make_arrow_table("acm_writes", writes)
        )
        with patch.object(
            F, "current_timestamp", lambda: F.lit(MIDNIGHT + hour * HOUR)
        ):
            start_counted_writes(
                stream_table(spark, str(tmp_path), "acm_writes"), store
            ).awaitTermination()
        counts = collect_sorted_rows(
            store.table("daily_counts").read(), *COUNT_KEY, "n"
        )
        assert counts == collect_sorted_rows(count_by_day(store.read_points([ACM])))
        return [((day - MIDNIGHT.date()).days, field, n) for _, day, field, n in counts]

    return run_batch


def test_counts_null_stale_and_late_writes_correctly_after_crashes(store, feed):
    assert feed(INITIAL_POINTS * 2) == [
        (0, "x_acm", 2),
        (0, "y_acm", 2),
        (0, "z_acm", 1),
    ]
    null_overwrite = make_point(ACM, T0, 2, None, None, write_seq=7)
    stale_write = make_point(ACM, T0 + 1, 3, 3, 3, write_seq=1)
    with stopped_after(f"{store.root}/daily_counts"):
        feed(
            [
                null_overwrite,
                stale_write,
                make_point(ACM, T0 - 400 * DAY_NS, 1, None, None, write_seq=2),
            ]
        )
    with stopped_after(f"{store.root}/acm_points"):
        feed([])
    assert feed([]) == [(-400, "x_acm", 1), (0, "x_acm", 2), (0, "y_acm", 1)]


def test_duplicate_writes_are_idempotent_before_and_after_state_eviction(
    spark, store, feed
):
    counts = feed(INITIAL_POINTS)
    version = store.points(ACM).current()
    assert feed(INITIAL_POINTS) == counts and store.points(ACM).current() == version

    assert (
        feed([make_point(ACM, T0 + 2, None, None, None, write_seq=8)], hour=5) == counts
    )
    state_df = spark.read.format("statestore").load(
        store.checkpoint("acm_counted_writes")
    )
    assert collect_sorted_rows(state_df.select("key.write_seq")) == [(8,)]
    assert feed(INITIAL_POINTS, hour=5) == counts


def test_counting_large_batch_shuffles_only_key_columns_of_stored_points(spark, store):
    store.write_points(
        ACM,
        make_df(
            spark, ACM.table, [make_point(ACM, T0 + n, 1, 1, None) for n in range(9)]
        ),
    )
    writes_df = make_df(
        spark,
        "acm_writes",
        [make_point(ACM, T0 + n, None, 1, 1, write_seq=n) for n in (2, 6, 20)],
    )
    with without_broadcasts(spark), shuffled_stored_columns(spark) as shuffled:
        update_counts_for_writes(writes_df, ACM, store, BatchPosition("writes"))
    assert "ts_ns" in shuffled and "x_acm" not in shuffled
    assert collect_sorted_rows(store.table("daily_counts").read(), "field", "n") == [
        ("x_acm", -2),
        ("y_acm", 1),
        ("z_acm", 3),
    ]
