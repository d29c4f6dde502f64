"""Test named queries on small boundary-case inputs against hand-calculated results."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from pulseloom.functions.times import DAY, MINUTE, SECOND
from pulseloom.plans.catalog import all_queries
from pulseloom.schemas import SCHEMAS
from pulseloom.signals import ACM, GYRO, RRI
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    MS,
    SECOND_NS,
    T0,
    body,
    format_iso_timestamp,
    moment,
    make_point,
    collect_sorted_rows,
    make_upload,
    write_tables,
)

TODAY = MIDNIGHT.date()
YESTERDAY = (MIDNIGHT - DAY).date()
MINUTE_NS = 60 * SECOND_NS
CONTAINERS = [
    ("db", "h", "influxdb", "db:1", None),
    ("like", "h", "influxdb-backup", "db:1", None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a named query and returns its sorted rows. Omitted tables are empty."""

    def run_query(query_name, *columns, options=None, **tables):
        write_tables(dict.fromkeys(SCHEMAS, ()) | tables, tmp_path)
        return collect_sorted_rows(
            all_queries()[query_name](spark, str(tmp_path), **(options or {})), *columns
        )

    return run_query


def beats(*pairs, **tags):
    return [
        make_point(RRI, T0 + round(offset_s * SECOND_NS), rr_ms, **tags)
        for offset_s, rr_ms in pairs
    ]


def make_points_with_energy(offset_s, energy, **tags):
    """Build accelerometer points with 250 deltas totaling ``energy`` in the five-second bucket from ``offset_s``."""
    return [
        make_point(
            ACM,
            T0 + offset_s * SECOND_NS + i * 10 * MS,
            i % 2 * energy / 250,
            0,
            0,
            **tags,
        )
        for i in range(251)
    ]


def sample(offset_s, metricset, container_id="db", **metrics):
    return {
        "ts": MIDNIGHT + offset_s * SECOND,
        "host": "h",
        "container_id": container_id,
        "metricset": metricset,
        "metrics": metrics,
    }


def make_container_log_rows(*lines):
    records = (
        (
            container_id,
            {
                "time": format_iso_timestamp(T0 + round(offset_s * 1000) * MS),
                "stream": stream,
                "log": message,
            },
        )
        for container_id, offset_s, stream, message in lines
    )
    return [
        ("h", f"/{container_id}/x-json.log", i, json.dumps(record))
        for i, (container_id, record) in enumerate(records)
    ]


def test_hrv_excludes_pairs_with_invalid_beat_or_three_second_gap(run):
    actual = run(
        "heart_rate_variability",
        rri_points=beats(
            (0, 900), (1, 1200), (2, 299), (3, 900), (6, 1000), (300, 300)
        ),
    )
    assert actual == [
        ("u1", MIDNIGHT + 5 * MINUTE, 4, 60, approx(math.sqrt(20_000)), 1, 300),
        ("u1", MIDNIGHT + 10 * MINUTE, 1, 200, None, 0, None),
    ]


def test_interpolates_across_midnight_but_not_across_three_second_gap(run):
    series = beats((-2, 800), (-1, None), (0, 2001), (1, 1100), (4, 5), (5, 2000))
    assert [
        row[1:]
        for row in run(
            "rri_interpolated", "ts_ns", "clean_rr_ms", "outcome", rri_points=series
        )
    ] == [
        (800, "kept"),
        (900, "interpolated"),
        (1000, "interpolated"),
        (1100, "kept"),
        (None, "missing"),
        (2000, "kept"),
    ]


def test_band_power_of_sinusoids_is_half_squared_amplitude(run):
    samples = [
        (
            t,
            1000
            + 40 * math.sin(2 * math.pi * 44 * t / 300)
            + 20 * math.cos(2 * math.pi * 45 * t / 300),
        )
        for t in range(300)
    ]
    short_series = beats(*samples[:60], user="short")
    flat_series = beats(*((t, 800) for t in range(100)), user="flat")
    actual = run(
        "heart_rate_spectrum", rri_points=beats(*samples) + short_series + flat_series
    )
    assert actual == [
        (
            "u1",
            "a",
            MIDNIGHT + 5 * MINUTE,
            300,
            299,
            approx(800 * 299 / 300),
            approx(200 * 299 / 300),
            approx(4),
        )
    ]


@pytest.mark.parametrize("step", [2.0, 2.125])
def test_spectrum_matches_least_squares_even_with_collinear_basis(run, step):
    seconds = 0.25 + step * np.arange(40)
    intervals = np.random.default_rng(1).integers(600, 1200, 40)
    powers = []
    for cycles in range(12, 120):
        basis = np.column_stack(
            [
                trig_fn(2 * np.pi * cycles * seconds / 300)
                for trig_fn in (np.cos, np.sin)
            ]
        )
        fitted = (
            basis @ np.linalg.lstsq(basis, intervals - intervals.mean(), rcond=1e-9)[0]
        )
        powers.append(np.mean(fitted**2) * np.ptp(seconds) / 300)
    actual = run(
        "heart_rate_spectrum",
        "lf_power",
        "hf_power",
        rri_points=beats(*zip(seconds, intervals, strict=True)),
    )
    assert actual == [approx((sum(powers[:33]), sum(powers[33:])))]


def test_beat_at_bucket_end_is_assigned_to_next_bucket(run):
    tables = {
        "acm_points": make_points_with_energy(0, 5) + make_points_with_energy(10, 7),
        "rri_points": beats((0, 400), (4, 600), (4.5, 9), (5, 1000)),
    }
    assert run("energy_with_heart_rate", **tables) == [
        ("u1", MIDNIGHT + 5 * SECOND, approx(5), 2, 120),
        ("u1", MIDNIGHT + 15 * SECOND, approx(7), 0, None),
    ]


def test_heart_rate_model_regresses_on_log_energy(run):
    acm_points = [
        row for x in range(3) for row in make_points_with_energy(10 * x, math.expm1(x))
    ]
    actual = run(
        "heart_rate_model",
        acm_points=acm_points,
        rri_points=beats((0, 1000), (10, 500), (20, 500)),
    )
    assert actual == [("u1", 3, approx(70), approx(30), approx(math.sqrt(200)), 1)]


def test_peak_energy_breaks_ties_by_earliest_bucket_and_assigns_midnight_to_previous_day(
    run,
):
    acm_points = [
        row
        for offset_s, energy in [(-5, 1), (0, 5), (5, 9), (10, 5), (15, 5)]
        for row in make_points_with_energy(offset_s, energy)
    ]
    assert run(
        "peak_energy_windows", "day", "place", "bucket_end", acm_points=acm_points
    ) == [
        (YESTERDAY, 1, MIDNIGHT),
        *(
            (TODAY, rank, MIDNIGHT + end_s * SECOND)
            for rank, end_s in [(1, 10), (2, 5), (3, 15)]
        ),
    ]


def test_energy_resumes_after_last_bucket_or_at_first_sample(run):
    processed_points = make_points_with_energy(
        -3 * 86_400, 1, written_at=MIDNIGHT - SECOND
    )
    other_user_points = [
        *make_points_with_energy(0, 1, user="new"),
        make_point(ACM, T0 + 2 * DAY_NS, 0, None, None, user="ahead"),
        make_point(ACM, T0, None, 0, 0, user="no x"),
    ]
    assert run(
        "energy_resume_point", acm_points=processed_points + other_user_points
    ) == [
        ("ahead", MIDNIGHT + 2 * DAY, "first_sample", -1),
        ("new", MIDNIGHT, "first_sample", 1),
        ("u1", MIDNIGHT - 3 * DAY + 5 * SECOND, "energy", 4),
    ]


def test_sample_interval_of_exactly_half_a_second_counts_as_gap(run):
    samples = [
        (-100, 0, 0, 0),
        (-50, 9, None, 9),
        (0, 1, 2, 2),
        (500, 5, 5, 5),
        (900, 5, 2, 1),
    ]
    points = [make_point(ACM, T0 + offset * MS, *axes) for offset, *axes in samples]
    assert [row[3:] for row in run("motion_deltas", acm_points=points)] == [
        (None, None, None, None, None),
        (100 * MS, 1, 2, 2, 3),
        (500 * MS, None, None, None, None),
        (400 * MS, 0, -3, -4, 5),
    ]
    assert run("sample_gaps", acm_points=points) == [
        ("u1", YESTERDAY, 1, None, 0, None),
        ("u1", TODAY, 3, 4, 1, 500 * MS),
    ]


def test_gap_of_exactly_five_minutes_ends_wear_session(run):
    session_end_ns = T0 + 5 * MINUTE_NS - 2
    tables = {
        "acm_points": [
            make_point(ACM, T0 - 1, None, None, None),
            make_point(ACM, session_end_ns + 5 * MINUTE_NS, 0, 0, 0),
        ],
        "gyro_points": [make_point(GYRO, session_end_ns, 0, 0, 0, device="b")],
        "rri_points": [make_point(RRI, session_end_ns, 800)],
    }
    assert run("wear_sessions", **tables) == [
        ("u1", 1, T0 - 1, session_end_ns, 1, 1, 1),
        ("u1", 2, *[session_end_ns + 5 * MINUTE_NS] * 2, 1, 0, 0),
    ]


def test_asof_join_matches_latest_gyro_sample_under_half_a_second_old(run):
    gyro_points = [
        make_point(GYRO, T0 - 100 * MS, 1, 1, 1),
        make_point(GYRO, T0 + 100 * MS, None, 2, 2),
        make_point(GYRO, T0, 9, 9, 9, device="b"),
    ]
    acm_points = [
        make_point(ACM, T0 + offset * MS, 0, 0, 0)
        for offset in (-101, 0, 100, 599, 600)
    ]
    actual = run(
        "align_motion_sensors",
        "ts_ns",
        "x_gyro",
        "y_gyro",
        acm_points=acm_points,
        gyro_points=gyro_points,
    )
    assert [row[1:] for row in actual] == [
        (None, None),
        (1, 1),
        (None, 2),
        (None, 2),
        (None, None),
    ]


def test_stuck_sensor_run_requires_fifty_points_without_gap(run):
    stuck_points = [
        make_point(ACM, T0 + i * 100 * MS, 1, 2, None if i == 3 else 3)
        for i in range(-25, 26)
    ]
    points_after_gap = [
        make_point(ACM, T0 + i * 100 * MS, 1, 2, 3) for i in range(30, 79)
    ]
    assert run("stuck_sensor_runs", acm_points=stuck_points + points_after_gap) == [
        ("u1", "a", T0 - 2500 * MS, T0 + 2500 * MS, 50, 1, 2, 3)
    ]


def test_device_reassigned_to_previous_user_starts_new_period(run):
    assignments = [(0, "u1"), (DAY_NS, "u1"), (DAY_NS, "u10"), (9 * DAY_NS, "u1")]
    assert run(
        "device_assignments",
        rri_points=[
            make_point(RRI, T0 + offset, None, user=user)
            for offset, user in assignments
        ],
    ) == [
        ("a", 1, "u1", T0, T0 + DAY_NS, 2, T0 + DAY_NS),
        ("a", 2, "u10", T0 + DAY_NS, T0 + DAY_NS, 1, T0 + 9 * DAY_NS),
        ("a", 3, "u1", T0 + 9 * DAY_NS, T0 + 9 * DAY_NS, 1, None),
    ]


def test_first_and_last_values_skip_nulls_and_break_ties_by_device(run):
    series = beats((0, None), (1, 700), (60, 800)) + beats(
        (1, 900), (60, 5000), (61, None), device="b"
    )
    assert run("first_last_points", rri_points=series) == [
        ("u1", "rr_ms", T0 + SECOND_NS, 700, T0 + MINUTE_NS, 5000)
    ]
    assert run("resample_right", rri_points=series) == [
        ("u1", "rr_ms", MIDNIGHT + MINUTE, 2, 1600, 700, 900),
        ("u1", "rr_ms", MIDNIGHT + 2 * MINUTE, 2, 5800, 800, 5000),
    ]


def test_coverage_counts_distinct_seconds_with_complete_points(run):
    tables = {
        "acm_points": [
            make_point(ACM, T0 + offset, 0, 0, 0)
            for offset in (-1, 0, SECOND_NS - 1, SECOND_NS)
        ],
        "gyro_points": [
            make_point(GYRO, T0, 0, 0, 0),
            make_point(GYRO, T0 + SECOND_NS, 0, None, 0),
        ],
        "rri_points": beats((0.5, 9999), (1, 800), (2, 800)),
    }
    assert run("daily_coverage", **tables) == [
        ("u1", YESTERDAY, 1, 0, 0, 0),
        ("u1", TODAY, 2, 1, 3, 1),
    ]


def test_point_is_late_when_written_at_or_after_next_midnight(run):
    assert run(
        "late_data_audit", rri_points=beats((-1.5, None), (0.5, 800), (7, 800))
    ) == [
        ("rri", "u1", YESTERDAY, 1, 1, 0, 1),
        ("rri", "u1", TODAY, 2, 0, 2, -1),
    ]


def test_home_dashboard_status_ignores_future_and_backdated_points(run):
    year_2000_ns = 946_684_800 * SECOND_NS
    series = [
        make_point(RRI, ts_ns, rr_ms)
        for ts_ns, rr_ms in [
            (year_2000_ns, 800),
            (T0, 100),
            (T0 + 1, 800),
            (T0 + 9 * DAY_NS, 800),
        ]
    ]
    series += [
        make_point(RRI, T0 + DAY_NS, 800, user="u2"),
        make_point(RRI, year_2000_ns, 800, user="u3"),
    ]
    columns = (
        "user_id",
        "status",
        "first_seen",
        "n_rri",
        "n_future",
        "n_backdated",
        "implausible_share",
    )
    assert run("home_dashboard", *columns, rri_points=series) == [
        ("u1", "idle", MIDNIGHT, 4, 1, 1, 0.25),
        ("u2", "active", MIDNIGHT + DAY, 1, 0, 0, 0),
        ("u3", "silent", None, 1, 0, 1, 0),
    ]


def test_zoom_dashboard_filters_by_user_id(run):
    tables = {
        "acm_points": make_points_with_energy(0, 100),
        "rri_points": beats((0, 500), (1, 10), (60, 1000))
        + beats((0, 800), user="u10"),
    }
    columns = (
        "minute_start",
        "user_id",
        "n_acm",
        "n_rri",
        "n_implausible",
        "heart_rate",
        "peak_energy_5s",
        "active_seconds",
    )
    assert run(
        "user_zoom_dashboard", *columns, options={"user_id": "u1"}, **tables
    ) == [
        (MIDNIGHT, "u1", 251, 2, 1, 120, approx(100), 5),
        (MIDNIGHT + MINUTE, "u1", 0, 1, 0, 60, None, None),
    ]


def test_container_dashboards_count_duplicates_and_skip_nan(run):
    cpu_events = [
        sample(offset_s, "cpu", total_pct=value)
        for offset_s, value in [(0, 1), (0, 1), (59, 4), (30, math.nan)]
    ]
    events = [
        *cpu_events,
        sample(1, "memory", "like", usage_bytes=8),
        sample(2, "cpu", "unlisted", total_pct=9),
        sample(60, "info", None, cores=2),
    ]
    tables = {
        "beat_events": [*events, sample(3, "other", "like", total_pct=5)],
        "containers": CONTAINERS,
    }
    assert run("container_usage", **tables) == [
        ("db", MIDNIGHT, "influxdb", 2, 4, None, None),
        ("like", MIDNIGHT, "influxdb-backup", None, None, 8, 8),
        ("unlisted", MIDNIGHT, None, 9, 9, None, None),
    ]
    assert run("container_count", **tables) == [
        ("h", MIDNIGHT, 3),
        ("h", MIDNIGHT + MINUTE, 0),
    ]
    assert run("database_container_usage", **tables) == [
        ("h", MIDNIGHT, "cpu", "total_pct", 3, 2, 4)
    ]
    assert [
        value for (value,) in run("scan_container_metrics", "reading", **tables)
    ] == [None, 1, 1, 2, 4, 8, 9]


def test_rates_skip_counter_resets(run):
    events = [
        sample(offset_s, "network", in_bytes=value)
        for offset_s, value in [
            (0, 10),
            (0, 20),
            (5, None),
            (10, 120),
            (20, 7),
            (20.5, 8),
        ]
    ]
    assert [
        rate
        for _, rate in run(
            "container_io_rates", "ts", "bytes_per_second", beat_events=events
        )
    ] == [10, None, 2]

    counters = [
        {
            "host": "h",
            "ts": MIDNIGHT + 10 * i * SECOND,
            "point_req": value,
            "heap_alloc": value,
        }
        for i, value in enumerate([0, 50, 5, 15])
    ]
    tables = {
        "write_stats": counters,
        "runtime_stats": counters,
        "beat_events": [sample(60, "cpu", total_pct=6)],
        "containers": CONTAINERS,
    }
    assert run("database_load_profile", **tables) == [
        ("h", MIDNIGHT, 3, 50, None),
        ("h", MIDNIGHT + MINUTE, None, None, 6),
    ]


def test_error_rates_deduplicate_lines_and_match_stream_case_sensitively(run):
    lines = make_container_log_rows(
        ("db", 0, "stderr", "a"),
        ("like", 3599, "STDERR", "b"),
        ("unlisted", 3600, None, "c"),
    )
    assert run(
        "container_error_rates", container_log_lines=lines * 2, containers=CONTAINERS
    ) == [
        ("db:1", MIDNIGHT, 2, 2, 1, 0.5),
        ("unknown", MIDNIGHT + timedelta(hours=1), 1, 1, 0, 0),
    ]


def test_incident_spans_gaps_and_joins_errors_with_one_minute_lookback(run):
    streaks = [
        (-10, 0),
        (0, 0),
        (0, 1),
        (5, math.nan),
        (86_400, 2),
        (86_410, 0),
        (86_420, 1),
    ]
    lines = [
        (-60.001, "too early"),
        (-60, None),
        (7, "b"),
        (7, "a"),
        (86_400, "shared"),
        (86_420.001, "too late"),
    ]
    tables = {
        "beat_events": [
            sample(offset_s, "healthcheck", failing_streak=streak)
            for offset_s, streak in streaks * 2
        ],
        "container_log_lines": make_container_log_rows(
            *(("db", offset_s, "stderr", message) for offset_s, message in lines),
            ("db", 1, "stdout", "fine"),
        ),
        "containers": CONTAINERS,
    }
    assert run("container_incidents", **tables) == [
        (
            "db",
            MIDNIGHT,
            MIDNIGHT + DAY,
            MIDNIGHT + DAY + 10 * SECOND,
            "influxdb",
            2,
            4,
            "a",
        ),
        (
            "db",
            *[moment(T0 + 86_420 * SECOND_NS)] * 2,
            None,
            "influxdb",
            1,
            1,
            "shared",
        ),
    ]


def test_reports_reason_for_each_conversion_failure(run):
    timestamp = format_iso_timestamp(T0)
    lines_by_file = {
        "bad": [f"{timestamp} 1 2 3", f"{timestamp} 1 x", timestamp],
        "good": [f"{timestamp} 1 2 3", timestamp],
        "none": None,
        "short": [f"{timestamp} 1 2", None],
    }
    files = [
        make_upload(name, body(GYRO, lines)) for name, lines in lines_by_file.items()
    ]
    assert run(
        "bad_upload_lines",
        "file_name",
        "pos",
        "problem",
        uploads=[*files, make_upload("unreadable", "")],
    ) == [
        ("bad", 1, "bad_line"),
        ("none", None, "no_data_array"),
        ("short", 0, "all_lines_short"),
        ("short", 1, "bad_line"),
    ]


def test_file_names_are_matched_to_envelope_by_whole_tokens(run):
    envelope_by_file = {
        "u1_MotionAccelerometer_1.json": ("u1", "Motion"),
        "u10_RrInterval_1.json": ("u1", "RrInterval"),
        "RrInterval_Other_1.json": ("RrInterval", "RrInterval"),
        "u_1_RrInterval_1.json": ("u_1", "RrInterval"),
        "u10_RrInterval.json": ("u10", "RrInterval"),
    }
    files = [
        make_upload(name, json.dumps({"user": user, "type": signal_type}))
        for name, (user, signal_type) in envelope_by_file.items()
    ]
    assert run(
        "misnamed_uploads", "file_name", "wrong_user", "wrong_type", uploads=files
    ) == [
        ("RrInterval_Other_1.json", False, True),
        ("u10_RrInterval_1.json", True, False),
        ("u1_MotionAccelerometer_1.json", False, True),
    ]
    assert run("heartbeat_file_order", uploads=files)[-2:] == [
        ("u10", 1, 2, "u10_RrInterval.json"),
        ("u10", 2, 2, "u10_RrInterval_1.json"),
    ]


def test_files_are_routed_by_declared_type(run):
    bodies = [
        body(RRI, [f"{format_iso_timestamp(T0)} 800"] * 2),
        body(RRI, []),
        body(RRI, ["x"]),
        body(RRI, []).replace("Rr", "rr"),
        "",
    ]
    assert run(
        "route_by_type",
        uploads=[make_upload(str(i), text) for i, text in enumerate(bodies)],
    ) == [
        (None, "quarantine", "open_error", 1, 0),
        ("RrInterval", "quarantine", "convert_error", 1, 0),
        ("RrInterval", "rri_points", None, 2, 2),
        ("rrInterval", "quarantine", "unknown_type", 1, 0),
    ]


def test_gc_pause_rate_skips_nulls_and_runtime_memory_preserves_them(run):
    counters = [
        {"pause_total_ns": 100, "heap_alloc": 9, "heap_in_use": 7},
        {"sys": 5},
        {"pause_total_ns": 500},
    ]
    counters += [{"pause_total_ns": 0, "heap_in_use": 1}]
    stats = [
        {"host": "h", "ts": MIDNIGHT + 10 * i * SECOND} | values
        for i, values in enumerate(counters)
    ]
    assert run("gc_pause_rate", runtime_stats=stats) == [
        ("h", stats[2]["ts"], 20),
        ("h", stats[3]["ts"], -50),
    ]
    assert run("runtime_memory", runtime_stats=stats) == [
        ("h", MIDNIGHT, 9, None, -2, None, None),
        ("h", stats[1]["ts"], None, None, None, None, 5),
    ]


def test_user_and_file_name_matching_is_exact_and_case_sensitive(run):
    tables = {
        "rri_points": beats((0, None), user="U1"),
        "gyro_points": [make_point(GYRO, T0, 0, 0, 0)],
    }
    assert run(
        "distinct_users", acm_points=make_points_with_energy(0, 1), **tables
    ) == [("U1",), ("u1",)]
    file_names = [
        "u1_RrInterval_2",
        "u10_RrInterval_1",
        "u1_RrInterval_10",
        "u1_rrinterval_1",
        "RrInterval",
    ]
    assert run(
        "files_by_user", uploads=[make_upload(name, "") for name in file_names]
    ) == [
        ("RrInterval", 1, ["RrInterval"]),
        ("u1", 2, ["u1_RrInterval_10", "u1_RrInterval_2"]),
        ("u10", 1, ["u10_RrInterval_1"]),
    ]


def test_boundary_values_and_nulls_are_not_outliers(run):
    points = [
        make_point(ACM, T0, 2, -2.5, None),
        make_point(ACM, T0, 3, -2, None, user="u2"),
    ]
    assert run("outlier_rows", acm_points=points) == [
        ("u1", "a", T0, "y_acm", -2.5, "low"),
        ("u2", "a", T0, "x_acm", 3, "high"),
    ]
    assert run("signal_quality_by_device", acm_points=points) == [
        ("a", "x_acm", 2, 2, 0, 1, 0.5),
        ("a", "y_acm", 2, 2, 0, 1, 0.5),
        ("a", "z_acm", 2, 2, 2, 0, None),
    ]


def test_beats_are_numbered_and_segmented_in_file_order(run):
    samples_by_file = {
        "b": [(0, 800), (900, 850.5)],
        "a": [(60_000, 700), (61_000, 900)],
    }
    files = [
        make_upload(
            name,
            body(
                RRI,
                [f"{format_iso_timestamp(T0 + ms * MS)} {rr}" for ms, rr in samples],
            ),
        )
        for name, samples in samples_by_file.items()
    ]
    assert run(
        "decode_rri", "beat_no", "file_name", "pos", "raw_ts_ns", "rr_ms", uploads=files
    ) == [
        (1, "a", 0, T0 + 60_000 * MS, 700),
        (2, "a", 1, T0 + 61_000 * MS, 900),
        (3, "b", 0, T0, 800),
        (4, "b", 1, T0 + 900 * MS, 850.5),
    ]
    assert run("rri_segments", uploads=files) == [
        ("u1", 1, "a", 2, T0 + 60_000 * MS, T0 + 60_900 * MS, 100 * MS),
        ("u1", 2, "b", 2, T0, T0 + 850_500_000, 49_500_000),
    ]
