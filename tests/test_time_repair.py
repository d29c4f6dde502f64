"""Tests for heartbeat and motion timestamp repair, using examples and sequential reference implementations."""

from collections import defaultdict
from random import Random

import pytest

from pulseloom.operators import overflows
from pulseloom.operators.beat_times import (
    PER_USER,
    STRICT_PER_SENSOR,
    repair_beat_times,
)
from pulseloom.operators.motion_times import SHIFT_NS, resolve_time_collisions
from pulseloom.operators.uploads import filter_valid_files, validate
from pulseloom.signals import RRI
from tests.building import (
    DAY_NS,
    MS,
    SECOND_NS,
    T0,
    body,
    make_df,
    format_iso_timestamp,
    collect_sorted_rows,
    make_upload,
)
from tests.comparing import get_physical_plan

SAMPLES_SCHEMA = "file_name string, pos bigint, raw_ts_ns bigint"


def make_beat_files(spark, files):
    """Build validated heartbeat uploads from (name, user, device, [(raw timestamp, interval)]) tuples."""
    rows = [
        make_upload(
            name,
            body(
                RRI,
                [f"{format_iso_timestamp(raw_ts_ns)} {rr}" for raw_ts_ns, rr in beats],
                user,
                device,
            ),
        )
        for name, user, device, beats in files
    ]
    return filter_valid_files(validate(make_df(spark, "uploads", rows)), RRI)


def test_timestamp_shift_cascades_to_the_next_sample(spark):
    samples = [("a", 0, 0), ("a", 1, 0), ("a", 2, 123_456), ("a", 3, 7), ("b", 0, 0)]
    resolved = resolve_time_collisions(make_df(spark, SAMPLES_SCHEMA, samples))
    assert [row[-1] for row in collect_sorted_rows(resolved)] == [
        0,
        123_456,
        246_912,
        7,
        0,
    ]


def test_collision_resolution_matches_sequential_reference(spark):
    rng = Random(2)
    samples = [
        (
            rng.choice("abc"),
            pos,
            rng.randint(-60, 60) * SHIFT_NS + rng.choice([0, 0, 1]),
        )
        for pos in range(600)
    ]
    used_keys, expected = set(), []
    for name, pos, raw_ts_ns in sorted(
        samples, key=lambda sample: (sample[2], sample[1])
    ):
        ts_ns = raw_ts_ns
        while (name, ts_ns) in used_keys:
            ts_ns += SHIFT_NS
        used_keys.add((name, ts_ns))
        expected.append((name, pos, raw_ts_ns, ts_ns))
    assert collect_sorted_rows(
        resolve_time_collisions(make_df(spark, SAMPLES_SCHEMA, samples))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("rule", "expected_ms"),
    [
        (PER_USER, [0, 810, 1630, 5000, 5840, 5500, 6360, 7230]),
        (STRICT_PER_SENSOR, [0, 810, 1630, 5000, 5840, 5500, 86_406_500, 86_500_000]),
    ],
)
def test_beat_repair_is_independent_of_file_boundaries(spark, rule, expected_ms):
    raw_ms = [0, 1000, 2000, 5000, 6000, 5500, 86_406_500, 86_500_000]
    beats = [(T0 + offset_ms * MS, 800 + 10 * i) for i, offset_ms in enumerate(raw_ms)]
    files = [
        ("all", "u1", "a", beats),
        *((f"part{n}", "u10", "a", [beat]) for n, beat in enumerate(beats)),
    ]
    files.append(("single", "u2", "a", beats[:1]))
    repaired = collect_sorted_rows(
        repair_beat_times(make_beat_files(spark, files), rule),
        "file_name",
        "pos",
        "ts_ns",
    )
    assert [(ts_ns - T0) / MS for *_, ts_ns in repaired] == [
        *expected_ms,
        *expected_ms,
        0,
    ]


@pytest.mark.parametrize("rule", [PER_USER, STRICT_PER_SENSOR])
def test_beat_repair_on_skewed_data_matches_sequential_reference(spark, rule):
    rng = Random(3)
    clock_by_user = defaultdict(lambda: T0)
    files = []
    for i in range(400):
        user, beats = rng.choice(["u1"] * 8 + ["u10", "ü"]), []
        jump_probability = 0.2 if i < 200 else 0.005
        for _ in range(rng.randint(0, 4)):
            jump_ns = rng.choice([-1, 3 * SECOND_NS, DAY_NS + 1, -DAY_NS])
            clock_by_user[user] += (
                jump_ns
                if rng.random() < jump_probability
                else rng.choice([0, 3 * SECOND_NS - 1])
            )
            beats.append((clock_by_user[user], rng.randint(-8, 8000) / 8))
        files.append((f"{i:03d}", user, rng.choice("aaab"), beats))

    series, expected = defaultdict(list), []
    for name, user, device, beats in files:
        series[user, device if rule.strict else None] += [
            (name, pos, *beat) for pos, beat in enumerate(beats)
        ]
    for beats in series.values():
        segment = 0
        for i, (name, pos, raw_ts_ns, rr) in enumerate(beats):
            gap = raw_ts_ns - beats[i - 1][2]
            if not rule.strict:
                gap = 0 if i == len(beats) - 1 else gap % DAY_NS
            continues_segment = i > 0 and 0 <= gap < 3 * SECOND_NS
            segment += not continues_segment
            expected.append(
                (
                    name,
                    pos,
                    (
                        expected[-1][2] + round(rr * MS)
                        if continues_segment
                        else raw_ts_ns
                    ),
                    segment,
                )
            )

    repaired = repair_beat_times(make_beat_files(spark, files), rule)
    assert collect_sorted_rows(
        repaired, "file_name", "pos", "ts_ns", "segment_no"
    ) == sorted(expected)


@pytest.mark.parametrize("rule", [PER_USER, STRICT_PER_SENSOR])
def test_large_interval_continues_its_segment_until_the_timestamp_overflows(
    spark, rule
):
    step = 2 * 10**18
    intervals = [1, *["2e12"] * 9, "-1.2e13", "-4e12", 800, "9e12"]
    beats = [(T0 + n * SECOND_NS, rr) for n, rr in enumerate(intervals)]
    files = [
        ("a", "u1", "a", beats[:6]),
        ("b", "u1", "a", beats[6:]),
        ("c", "u2", "a", beats[:2]),
    ]
    repaired = collect_sorted_rows(
        repair_beat_times(make_beat_files(spark, files), rule),
        "file_name",
        "pos",
        "ts_ns",
        "segment_no",
    )
    assert [(ts_ns - T0, segment) for *_, ts_ns, segment in repaired] == [
        *((n * step, 1) for n in range(4)),
        *((4 * SECOND_NS + n * step, 2) for n in range(4)),
        *((8 * SECOND_NS + n * step, 3) for n in (0, 1, -5)),
        *((11 * SECOND_NS + offset_ns, 4) for offset_ns in (0, 800 * MS)),
        (13 * SECOND_NS, 5),
        (0, 1),
        (step, 1),
    ]


def test_beat_repair_handles_extreme_intervals_and_timestamps(spark):
    two_centuries_ns = 200 * 365 * DAY_NS + 60 * SECOND_NS
    beats = [
        (T0, 800),
        (T0 + SECOND_NS, "1e300"),
        (T0 + 2 * SECOND_NS, 900),
        (-two_centuries_ns, 1),
        (two_centuries_ns, 1),
        (0, 2),
    ]
    repaired = repair_beat_times(make_beat_files(spark, [("f", "u1", "a", beats)]))
    expected = [
        T0,
        T0 + SECOND_NS,
        T0 + 1900 * MS,
        -two_centuries_ns,
        two_centuries_ns,
        two_centuries_ns + 2 * MS,
    ]
    assert collect_sorted_rows(repaired, "pos", "ts_ns") == list(enumerate(expected))


def test_chained_overflows_across_chunks_match_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(overflows, "STRETCH_BEATS", 4)
    plans, materialize = [], overflows.materialize
    monkeypatch.setattr(
        overflows,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    rng = Random(3)
    files = []
    expected = []
    ts_ns = None
    segment = 0
    for i in range(6):
        intervals = rng.choices(
            [800, 3 * 10**12, -5 * 10**12, 10**30], [20, 5, 2, 1], k=15
        )
        beats = [
            (T0 + (15 * i + pos) * SECOND_NS, rr) for pos, rr in enumerate(intervals)
        ]
        files.append((f"f{i}", "u1", "a", beats))
        for pos, (raw_ts_ns, rr) in enumerate(beats):
            starts_segment = ts_ns is None or not -(2**63) <= ts_ns + rr * MS < 2**63
            ts_ns = raw_ts_ns if starts_segment else ts_ns + rr * MS
            segment = segment + starts_segment
            expected.append((f"f{i}", pos, ts_ns, segment))
    repaired = repair_beat_times(
        make_beat_files(spark, [*files, ("g", "u2", "a", [(T0, 800)])])
    )
    assert collect_sorted_rows(repaired, "file_name", "pos", "ts_ns", "segment_no") == [
        *expected,
        ("g", 0, T0, 1),
    ]
    assert segment > 4 and not any(
        "Python" in plan or "Arrow" in plan for plan in plans
    )
