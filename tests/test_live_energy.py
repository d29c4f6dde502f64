"""Tests that energy from stateful streaming and from a bucketed table matches the batch computation."""

from dataclasses import replace
from itertools import cycle
from random import Random
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulseloom.cli import main
from pulseloom.functions.times import DAY, HOUR, SECOND
from pulseloom.jobs.energy import read_stored_energy
from pulseloom.jobs.points import import_points
from pulseloom.operators.energy import FIVE_SECONDS, ONE_MINUTE, motion_energy
from pulseloom.operators.live_energy import _accumulate_points, _MinuteState
from pulseloom.plans.energy import energy_by_gap
from pulseloom.signals import ACM
from pulseloom.sources.bucketed import BucketedMinutes
from pulseloom.sources.inputs import stream_table
from pulseloom.streaming import points as streams
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    MS,
    T0,
    make_arrow_table,
    append_stream_file,
    make_df,
    make_point,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.stopping import stopped_after

RESOLUTIONS = (replace(FIVE_SECONDS, threshold=2), replace(ONE_MINUTE, threshold=5))
CENTURY = 36_500 * DAY


def make_recording(start_ms, stop_ms, step_ms=400, **tags):
    """Generate random accelerometer points, with a null z value in every seventh point."""
    rng = Random(start_ms + step_ms)
    samples = zip(range(start_ms, stop_ms, step_ms), cycle([0] * 6 + [None]))
    return [
        make_point(ACM, T0 + ms * MS, rng.random(), rng.random(), z, **tags)
        for ms, z in samples
    ]


@pytest.fixture
def feed(spark, store, tmp_path):
    """Provide a helper that appends points, reruns the stream, checks its energy and returns the recomputed minutes."""

    def feed_points(points, live_for=CENTURY):
        append_stream_file(tmp_path, ACM.table, make_arrow_table(ACM.table, points))
        stream_df = stream_table(spark, str(tmp_path), ACM.table)
        with patch.object(
            streams, "recompute_minutes", side_effect=streams.recompute_minutes
        ) as recompute_spy:
            streams.start_live_energy(
                stream_df, store, resolutions=RESOLUTIONS, live_for=live_for
            ).awaitTermination()
        expected_df = motion_energy(store.points(ACM).read(), RESOLUTIONS).drop(
            "minute_start"
        )
        assert_same_rows(read_stored_energy(store, RESOLUTIONS), expected_df)
        recomputed = [
            row
            for call in recompute_spy.mock_calls
            for row in collect_sorted_rows(call.args[0], "user_id", "minute_start")
        ]
        return [(user, minute_start.minute) for user, minute_start in recomputed]

    return feed_points


def test_only_minutes_with_late_points_are_recomputed(store, feed):
    assert (
        feed(
            make_recording(0, 32_000)
            + make_recording(100, 32_000, 200, device="b")
            + make_recording(0, 9000, user="u2")
        )
        == []
    )
    with stopped_after(f"{store.root}/energy_5s"):
        feed(make_recording(32_000, 60_000))
    assert (
        feed(make_recording(60_000, 130_000) + make_recording(9000, 20_000, user="u2"))
        == []
    )

    assert feed(make_recording(70_050, 71_000) + make_recording(130_000, 140_000)) == [
        ("u1", 1)
    ]
    null_point = make_point(ACM, T0, None, None, None, user="u2")
    assert feed([null_point, *make_recording(119_000, 119_400, 50)]) == [
        ("u1", 1),
        ("u2", 0),
    ]


def test_minutes_with_incomplete_state_are_recomputed(spark, store, feed):
    import_points({ACM: make_df(spark, ACM.table, make_recording(0, 2000))}, store)
    next_day_ms = DAY_NS // MS + 300_000
    assert feed(
        make_recording(2000, 5000) + make_recording(next_day_ms, next_day_ms + 5000)
    ) == [("u1", 0)]


def test_minutes_older_than_state_ttl_are_recomputed_and_ttl_cannot_change(feed):
    assert feed(make_recording(0, 5000), live_for=DAY) == [("u1", 0)]
    with pytest.raises(ValueError, match="holds only for live_for 1 day"):
        feed(make_recording(5000, 9000))


def test_expired_state_is_evicted_and_late_points_trigger_recompute(spark, store, feed):
    def feed_at(hour, points):
        with patch.object(
            F, "current_timestamp", lambda: F.lit(MIDNIGHT + hour * HOUR)
        ):
            return feed(points, live_for=HOUR)

    assert feed_at(0, make_recording(0, 5000)) == []
    assert feed_at(3, make_recording(10_800_000, 10_805_000)) == []
    state_df = spark.read.format("statestore").load(store.checkpoint("live_energy"))
    assert collect_sorted_rows(
        state_df.select(F.timestamp_micros("key.start_us").alias("minute"))
    ) == [(MIDNIGHT + 3 * HOUR,)]
    assert feed_at(4, make_recording(5000, 9000)) == [("u1", 0)]


def test_bucketed_energy_avoids_shuffle_and_spreads_skewed_user_across_files(
    spark, tmp_path
):
    acm_df = make_df(
        spark,
        ACM.table,
        make_recording(0, 7_200_000, 300) + make_recording(0, 60_000, user="u2"),
    )
    bucketed = BucketedMinutes.write(
        acm_df, str(tmp_path / "minutes"), look_back=SECOND
    )
    for max_gap in (SECOND / 3, SECOND):
        energy_df = bucketed.energy(*RESOLUTIONS, max_gap=max_gap)
        assert "Exchange" not in get_physical_plan(
            energy_df
        ) and "Window" in get_physical_plan(energy_df)
        assert_same_rows(energy_df, motion_energy(acm_df, RESOLUTIONS, max_gap))
    rows_per_file = [
        n for _, n in bucketed.slices.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 4
    with pytest.raises(ValueError, match="only reach back"):
        bucketed.energy(FIVE_SECONDS, max_gap=2 * SECOND)


def test_bucketed_table_opens_from_path_alone(spark, store, tmp_path):
    acm_df = make_df(spark, ACM.table, make_recording(0, 130_000, 10))
    bucketed_dir = str(tmp_path / "it's minutes")
    import_points({ACM: acm_df}, store)
    main(
        [
            "bucket-minutes",
            "--store",
            store.root,
            "--bucketed",
            bucketed_dir,
            "--max-gap",
            "1",
        ]
    )
    bucketed = BucketedMinutes.open(spark, bucketed_dir)
    assert bucketed.look_back == SECOND and "Exchange" not in get_physical_plan(
        bucketed.energy(*RESOLUTIONS)
    )
    assert_same_rows(bucketed.energy(*RESOLUTIONS), motion_energy(acm_df, RESOLUTIONS))
    by_gap_df = energy_by_gap(
        spark, str(tmp_path / "no tables"), "5,1000", bucketed=bucketed_dir
    )
    assert collect_sorted_rows(by_gap_df, "gap_ms", "n_buckets") == [(1000, 26)]


def test_accumulate_points_sorts_by_timestamp_then_device():
    rows = [
        (T0 + MS, "b", 1.0),
        (T0 + 3 * MS, "a", None),
        (T0 + MS, "a", 5.0),
        (T0, "b", 0.0),
    ]
    points_pdf = pd.DataFrame(
        rows, columns=["ts_ns", "device_address", "x_acm"]
    ).assign(y_acm=0.0, z_acm=0.0)
    state = _accumulate_points(_MinuteState(), points_pdf, T0 // 1000, 500 * MS)
    assert (state.seen_until, state.last_ns, state.n_diffs[0], state.energy[0]) == (
        T0 + 3 * MS,
        [T0 + MS],
        2,
        9,
    )
    assert not _accumulate_points(
        _MinuteState(), pd.concat([points_pdf, points_pdf[:1]]), T0 // 1000, 500 * MS
    ).in_order
