"""Example-based tests for the outlier, service and log reports. The malformed log lines are synthetic."""

from datetime import UTC, datetime, timedelta

import pytest

from pulseloom.operators import ingest_logs, outliers, service
from pulseloom.operators.container_logs import parse_records
from pulseloom.operators.points import filter_by_user_and_range
from pulseloom.operators.rollups import count_by_day
from pulseloom.signals import ACM, GYRO, RRI
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    SECOND_NS,
    T0,
    make_df,
    moment,
    make_point,
    collect_sorted_rows,
)

TODAY = MIDNIGHT.date()
DAY = timedelta(days=1)
LOGGED_AT = datetime(2019, 3, 5, 7, 15, 30, tzinfo=UTC)

LOG_LINES = {
    "x Mar 05 2019, 07:15:30.1239 : monitoring-Rr-input : 12 y": (
        LOGGED_AT + timedelta(milliseconds=123),
        12,
    ),
    "MARCH 5 2019, 7:15:30.5 : monitoring-Rr-input : +12.": (
        LOGGED_AT + timedelta(milliseconds=500),
        12,
    ),
    "émar 5 2019, 07:15:30 : monitoring-Rr-input : -1 Apr 1 2020, 1:1:1 : monitoring-a-b : 2": (
        LOGGED_AT,
        -1,
    ),
    "Mar 5 2019, 07:15:30 : monitoring-Rr-input : 12.0": (LOGGED_AT, None),
    "Mar 5 2019, 07:15:30 : monitoring-Rr-input : 9223372036854775808": (
        LOGGED_AT,
        None,
    ),
    "mars 5 2019, 07:15:30 : monitoring-Rr-input : 9223372036854775807": (
        None,
        2**63 - 1,
    ),
    "_Mar 5 2019, 07:15:30 : monitoring-Rr-input : 1": (None, 1),
    "Feb 29 2019, 07:15:30 : monitoring-Rr-input : 1": (None, 1),
    "Mar 5 2019, 24:00:00 : monitoring-Rr-input : 1": (None, 1),
    "Mar 5 2019, 07:15:-3 : monitoring-Rr-input : 1": (None, 1),
    "Mar 5.5 2019, 07:15:30 : monitoring-Rr-input : 1": (None, 1),
}


def test_outlier_counts_exclude_boundary_values_and_use_null_for_zero(spark):
    rri = make_df(
        spark,
        RRI.table,
        [make_point(RRI, n, rr) for n, rr in enumerate([299, 300, 2000, 2001, None])],
    )
    acm = [
        make_point(ACM, 0, -2.01, 2, None),
        make_point(ACM, 0, None, -2, 3, user="U1"),
        make_point(ACM, 0, 2, 2, 2, user="clean"),
    ]
    counts = outliers.count_by_user({RRI: rri, ACM: make_df(spark, ACM.table, acm)})
    assert collect_sorted_rows(counts) == [
        ("U1", None, None, None, 1),
        ("u1", 2, 1, None, None),
    ]


def test_daily_outliers_for_user_are_zero_filled_with_inclusive_bounds(spark):
    readings = {
        -1000: 501,
        0: 501,
        DAY_NS: 500,
        2 * DAY_NS: -501,
        2 * DAY_NS + 1000: 501,
    }
    points = [
        make_point(GYRO, T0 + ns, x, 0, None, user=user)
        for ns, x in readings.items()
        for user in ("u1", "u10")
    ]
    series = outliers.daily_series(
        {GYRO: make_df(spark, GYRO.table, points)}, MIDNIGHT, MIDNIGHT + 2 * DAY, "u1"
    )
    assert collect_sorted_rows(series) == [
        ("u1", "x_gyro", TODAY + day * DAY, n) for day, n in enumerate([1, 0, 1])
    ]


def test_report_range_defaults_to_six_months_and_rejects_start_after_end():
    assert outliers.report_start(datetime(2024, 8, 31, 12)) == datetime(2024, 2, 29, 12)
    with pytest.raises(ValueError, match="after its end"):
        outliers.daily_series({}, MIDNIGHT, MIDNIGHT - DAY)


def test_count_by_day_assigns_midnight_to_the_new_day(spark):
    beats = [
        make_point(RRI, T0 - 1, 1),
        make_point(RRI, T0, 1),
        make_point(RRI, T0 + 1, None),
        make_point(RRI, -1, 1),
    ]
    counts = collect_sorted_rows(
        count_by_day({RRI: make_df(spark, RRI.table, beats)}), "day", "n"
    )
    assert counts == [(datetime(1969, 12, 31).date(), 1), (TODAY - DAY, 1), (TODAY, 1)]


def test_user_range_bounds_are_exclusive_at_nanosecond_precision(spark):
    times = [T0 - 2 * DAY_NS, T0 - 2 * DAY_NS + 1, T0 - DAY_NS - 1, T0 - DAY_NS]
    acm = make_df(
        spark,
        ACM.table,
        [
            make_point(ACM, ns, 0, 0, None, user=user)
            for ns in times
            for user in ("u1", "U1")
        ],
    )
    assert collect_sorted_rows(
        filter_by_user_and_range(acm, "u1", MIDNIGHT, 2, 1), "ts_ns"
    ) == [(times[1],), (times[2],)]


def test_rates_skip_nulls_and_go_negative_on_counter_reset(spark):
    counter = {0: 100, 10: 600, 20: 600, 30: None, 40: 200}
    stats = make_df(
        spark,
        "write_stats",
        [("h", moment(T0 + s * SECOND_NS), n, None) for s, n in counter.items()],
    )
    assert [
        row[-1] for row in collect_sorted_rows(service.points_per_second(stats))
    ] == [50, 0, -20]
    uptime_periods = collect_sorted_rows(
        service.find_lives(stats), "life_no", "n_readings", "n_points", "n_errors"
    )
    assert uptime_periods == [(1, 3, 500, None), (2, 1, 0, None)]
    assert collect_sorted_rows(service.error_total(stats)) == [(None, "N/A")]


def test_log_parsing_returns_null_for_invalid_fields(spark):
    malformed = [
        "",
        "junk",
        None,
        "Mar 5 2019, 07:15:30  : monitoring-Rr-input : 1",
        "x" * 200_000,
    ]
    parsed = ingest_logs.parse_messages(
        make_df(spark, "message string", [(text,) for text in [*LOG_LINES, *malformed]])
    )
    expected = {
        text: [True, ts, "Rr", "input", count]
        for text, (ts, count) in LOG_LINES.items()
    }
    expected |= dict.fromkeys(malformed, [False, None, None, None, None])
    assert {text: fields for text, *fields in collect_sorted_rows(parsed)} == expected


def test_volume_overflow_returns_null_instead_of_raising(spark):
    line = f"Mar 5 2019, 07:15:30 : monitoring-Rr-input : {2**63 - 1}"
    lines = make_df(
        spark, "message string", [(line,), (line,), (line.replace("input", "output"),)]
    )
    volume = ingest_logs.summarize_volume(ingest_logs.parse_messages(lines))
    assert collect_sorted_rows(volume, "n_input", "n_output", "n_missing") == [
        (None, 2**63 - 1, 2**63 - 1)
    ]


def test_unparseable_container_lines_keep_their_raw_text(spark):
    lines = [
        (
            "h",
            "/logs/c1/x.log",
            1,
            '{"log": "two\\n\\n", "time": "2024-01-30T01:00:00.0000019+01:00"}',
        ),
        ("h", "c2/x.log", 2, '{"log": "cut'),
        ("h", "x.log", 3, '{"stream": "stderr", "time": "today"}'),
    ]
    events = parse_records(make_df(spark, "container_log_lines", lines * 2))
    assert collect_sorted_rows(
        events, "line_no", "container_id", "parse_ok", "ts", "stream_name", "message"
    ) == [
        (1, "c1", True, moment(T0 + 1000), None, "two\n"),
        (2, "c2", False, None, None, '{"log": "cut'),
        (3, None, True, None, "stderr", None),
    ]
