"""Tests for motion energy, covering a worked example and its invariants."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pulseloom.operators.energy import (
    RESOLUTIONS,
    Resolution,
    affected_minutes,
    backlog_slices,
    motion_energy,
)
from pulseloom.signals import ACM
from pulseloom.sources.inputs import read_table
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    MS,
    SECOND_NS,
    T0,
    make_df,
    moment,
    make_point,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows

# Distance from the previous complete reading: none, 5, 12, skipped (gap equals the limit),
# 3 (measured from the point after the gap), skipped (gap exceeds the limit), 7.
READINGS = {
    0: (0, 0, 0),
    100: (3, 4, 0),
    150: (9, None, 9),
    200: (3, 4, 12),
    700: (0, 0, 0),
    800: (1, 2, 2),
}
READINGS |= {4900: (1, 2, 2), 5000: (3, 5, 8)}


@pytest.mark.parametrize(
    ("seconds", "threshold", "expected"),
    [
        (5, 0, [(5, 3, 20), (10, 1, 7)]),
        (5, 2, [(5, 3, 20)]),
        (5, 3, []),
        (60, 3, [(60, 4, 27)]),
    ],
)
def test_motion_energy_matches_worked_example(spark, seconds, threshold, expected):
    acm_df = make_df(
        spark,
        ACM.table,
        [make_point(ACM, T0 + ms * MS, *axes) for ms, axes in READINGS.items()],
    )
    energy_df = motion_energy(
        acm_df, [Resolution("test", timedelta(seconds=seconds), threshold)]
    )
    assert collect_sorted_rows(energy_df, "bucket_end", "n_diffs", "energy") == [
        (moment(T0 + end * SECOND_NS), n_diffs, total)
        for end, n_diffs, total in expected
    ]


def test_previous_point_can_be_from_previous_day_or_another_device(spark):
    points = [
        make_point(ACM, T0 - 500 * MS + 1, 0, 0, 0),
        make_point(ACM, T0, 5, 0, 0, device="b"),
        make_point(ACM, T0, 1, 0, 0),
    ]
    energy_df = motion_energy(
        make_df(spark, ACM.table, points), [Resolution("test", timedelta(seconds=5), 0)]
    )
    assert collect_sorted_rows(energy_df, "minute_start", "n_diffs", "energy") == [
        (MIDNIGHT, 2, 5)
    ]


def test_motion_energy_is_invariant_to_constant_axis_offset(spark, awkward_dir):
    acm_df = read_table(spark, str(awkward_dir), ACM.table)
    shifted_df = acm_df.withColumn("z_acm", F.col("z_acm") + 1).repartition(5)
    assert_same_rows(
        motion_energy(shifted_df, RESOLUTIONS), motion_energy(acm_df, RESOLUTIONS)
    )


def test_point_at_end_of_minute_affects_next_minute(spark):
    points = [
        make_point(ACM, T0 - 1, 0, 0, None, user="near"),
        make_point(ACM, T0 - SECOND_NS, 0, 0, 0, user="far"),
    ]
    previous_minute = MIDNIGHT - timedelta(minutes=1)
    minutes = collect_sorted_rows(
        affected_minutes(make_df(spark, ACM.table, points)), "user_id", "minute_start"
    )
    assert minutes == [
        ("far", previous_minute),
        ("near", previous_minute),
        ("near", MIDNIGHT),
    ]


def test_backlog_slices_exclude_boundary_points(spark):
    timestamps = [
        T0 + 1,
        T0,
        T0 - 1,
        T0 - DAY_NS + 1,
        T0 - DAY_NS,
        T0 - 2 * DAY_NS - 1,
        T0 - 3 * DAY_NS - 1,
    ]
    acm_df = make_df(
        spark, ACM.table, [make_point(ACM, ts_ns, 0, 0, 0) for ts_ns in timestamps]
    )
    slices_df = backlog_slices(
        acm_df,
        make_df(spark, "user_id string, backlog_days bigint", [("u1", 2)]),
        MIDNIGHT,
    )
    assert collect_sorted_rows(slices_df, "slice_no", "days_back", "n_points") == [
        (1, 2, 1),
        (2, 0, 2),
    ]


def test_backlog_slices_handle_centuries_of_clock_skew(spark):
    acm_df = make_df(
        spark, ACM.table, [make_point(ACM, T0 - 120_000 * DAY_NS - 1, 0, 0, 0)]
    )
    slices_df = backlog_slices(
        acm_df,
        make_df(spark, "user_id string, backlog_days bigint", [("u1", 120_000)]),
        MIDNIGHT,
    )
    assert collect_sorted_rows(slices_df, "slice_end") == [
        (MIDNIGHT - timedelta(days=120_000),)
    ]


def test_resolution_rejects_width_that_does_not_divide_a_minute():
    with pytest.raises(ValueError, match="divide a minute"):
        Resolution("7s", timedelta(seconds=7), 0)
