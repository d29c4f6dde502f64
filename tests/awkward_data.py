"""Generate small synthetic tables with a high density of edge cases.

Recordings cross minute, day and month boundaries, gaps fall exactly on their thresholds, sensors
tie and move between users, and the data is skewed towards one user and one host. Malformed files
and lines are intentional.
"""

import json
from datetime import timedelta
from itertools import accumulate
from random import Random

from pulseloom.signals import ACM, GYRO, RRI, Signal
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
    make_upload,
)

USERS = ["u1", "u1", "u1", "u1", "u10", "U1", "ü1", " u1", ""]
DEVICES = ["a", "a", "b", "B", "c", "d", "e"]
HOSTS = ["h1", "h1", "h2"]
CONTAINERS = ["c1", "c1", "c2", "c3", "unlisted", None]
BOUNDARY_TIMES_NS = [
    T0 + days * DAY_NS // 2 for days in (0, 0, 2, 3, 1, 6, -58, -57, -58, -365, -17_590)
]
WRITE_TIMES = [MIDNIGHT + timedelta(hours=hours) for hours in (-700, -1, 0, 23, 24, 36)]
NAN = float("nan")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _points(rng)
    tables["acm_writes"] = _writes(rng, tables[ACM.table])
    tables["uploads"] = _generate_uploads(rng, tables)
    tables |= (
        _generate_stats_tables(rng)
        | _generate_log_tables(rng)
        | _generate_event_tables(rng)
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_timestamps(
    rng: Random,
    start: int,
    n: int,
    step: int,
    irregular_steps: list[int],
    irregular_rate: float,
) -> list[int]:
    steps = (
        rng.choice(irregular_steps) if rng.random() < irregular_rate else step
        for _ in range(n)
    )
    return list(accumulate(steps, initial=start))


def _generate_reading(rng: Random, signal: Signal, stddev: float) -> float | None:
    if rng.random() < (0.1 if signal == RRI else 0.01):
        return rng.choice(
            [None, None, signal.low, signal.high, signal.low - 0.5, signal.high + 0.5]
        )
    return rng.gauss(800 if signal == RRI else 0, stddev)


def _points(rng: Random) -> dict[str, list[dict]]:
    sampling_params = {
        ACM: (2400, 10 * MS, [500 * MS, 500 * MS - 1, 1, 123_456], 0.003),
        GYRO: (
            200,
            110 * MS,
            [500 * MS, 900 * MS, 300 * SECOND_NS, 300 * SECOND_NS - 1],
            0.02,
        ),
        RRI: (90, 800 * MS, [3 * SECOND_NS, 3 * SECOND_NS - 1, 2200 * MS, 1], 0.1),
    }
    points_by_signal = {signal: {} for signal in sampling_params}
    for boundary_ns in BOUNDARY_TIMES_NS * 2:
        tags = {"user": rng.choice(USERS), "device": rng.choice(DEVICES)}
        start = boundary_ns - rng.choice([0, 5, 12, 25]) * SECOND_NS
        write_times = rng.sample(WRITE_TIMES, 2)
        for signal, params in sampling_params.items():
            stddev = rng.choice([0.002, 0.02, 0.3]) if signal == ACM else 60
            values, repeats = [], 0
            for ts_ns in _generate_timestamps(rng, start, *params):
                if repeats == 0:
                    values = [
                        _generate_reading(rng, signal, stddev) for _ in signal.fields
                    ]
                    repeats = (
                        rng.choice([49, 50, 600])
                        if signal == ACM and rng.random() < 0.002
                        else 1
                    )
                repeats -= 1
                row = make_point(
                    signal,
                    ts_ns,
                    *values,
                    **tags,
                    written_at=write_times[rng.random() < 0.1],
                    sensibility="2G",
                )
                points_by_signal[signal][*tags.values(), ts_ns] = row
    return {
        signal.table: list(rows.values()) for signal, rows in points_by_signal.items()
    }


def _writes(rng: Random, existing_rows: list[dict]) -> list[dict]:
    null_updates = [row | {"x_acm": None} for row in existing_rows[-2401:]]
    updates = [
        row | {"y_acm": rng.random()}
        for row in rng.choices(existing_rows[:3000], k=400)
    ]
    inserts = [
        make_point(ACM, T0 + 9 * DAY_NS + n * 10 * MS, n % 2, 0, None if n < 0 else 0)
        for n in range(-20, 300)
    ]
    writes = [
        row | {"write_seq": seq}
        for seq, row in enumerate(null_updates + updates + inserts)
    ]
    return writes + rng.sample(writes, 100)


def _generate_uploads(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    bodies = []
    beat_steps = [
        -SECOND_NS,
        3 * SECOND_NS,
        3 * SECOND_NS - 1,
        DAY_NS + SECOND_NS,
        -DAY_NS,
        0,
    ]
    for _ in range(90):
        timestamps = _generate_timestamps(
            rng, T0 + rng.randint(-4, 4) * SECOND_NS, 5, SECOND_NS, beat_steps, 0.15
        )
        lines = [
            f"{format_iso_timestamp(ts)} {rng.choice([1000, 1000, 1000, 0, '8.125E2', 999.0004])}"
            for ts in timestamps
        ]
        bodies.append(
            body(RRI, lines[: rng.randint(0, 6)], rng.choice(USERS), rng.choice("aab"))
        )
    for signal in [ACM, GYRO] * 8:
        start_point = rng.choice(tables[signal.table][:50])
        lines = [
            " ".join(
                [
                    format_iso_timestamp(ts),
                    *(
                        str(rng.choice([-3, "+.5", 1, 0.25] * 30 + ["NaN"]))
                        for _ in "xyz"
                    ),
                    "4G",
                ]
            )
            for ts in _generate_timestamps(
                rng, start_point["ts_ns"], 400, 10 * MS, [0, 0, 123_456, -10 * MS], 0.6
            )
        ]
        field_counts = [
            rng.choice([1 + len(signal.columns)] * 50 + [1, 3]) for _ in lines
        ]
        lines = [
            " ".join(line.split()[:n_fields])
            for line, n_fields in zip(lines, field_counts, strict=True)
        ]
        bodies.append(
            body(signal, lines, start_point["user_id"], start_point["device_address"])
        )
    bodies += rng.sample(bodies, 8)
    bodies += [text[:-9] for text in bodies[:3]] + [
        text.replace(" 1000", " 1,0") for text in bodies[:3]
    ]
    bodies += [
        "",
        "",
        "null",
        "[]",
        body(RRI, None),
        body(RRI, "text"),
        body(ACM, [None]),
        bodies[0] + "}",
    ]
    bodies += [
        bodies[1].replace("RrInterval", "Other"),
        bodies[1].replace('"user"', '"name"'),
    ]
    rng.shuffle(bodies)
    return [
        make_upload(
            f"{rng.choice(['u1', 'u10'])}_{rng.choice(['RrInterval', 'Motion'])}_{index:04d}.json",
            text,
            MIDNIGHT + timedelta(seconds=rng.choice([-1, 0, 3599.9995, 3600])),
        )
        for index, text in enumerate(bodies)
    ]


def _generate_stats_tables(rng: Random) -> dict[str, list[dict]]:
    names = [
        "point_req",
        "write_error",
        "heap_alloc",
        "heap_sys",
        "heap_in_use",
        "pause_total_ns",
        "frees",
        "sys",
    ]
    rows = []
    for host, n_readings in [("h1", 700), ("h2", 60), ("h3", 0)]:
        counters = dict.fromkeys(names, 0)
        for ts in _generate_timestamps(
            rng,
            T0 - 3000 * SECOND_NS,
            n_readings,
            10 * SECOND_NS,
            [3 * DAY_NS, 1500 * MS],
            0.005,
        ):
            no_reset, null_rate = rng.random() > 0.02, rng.choice([0.02] * 9 + [0.9])
            counters = {
                name: value * no_reset + rng.randint(0, 5)
                for name, value in counters.items()
            }
            non_null_counters = {
                name: value
                for name, value in counters.items()
                if rng.random() > null_rate
            }
            rows.append({"host": host, "ts": moment(ts)} | non_null_counters)
    return {"write_stats": rows, "runtime_stats": list(rows)}


def _generate_log_tables(rng: Random) -> dict[str, list[dict]]:
    ingest_rows, container_rows = [], []
    for line_no in range(1, 500):
        ts = T0 + rng.randint(-40, 40) * 30 * SECOND_NS + rng.choice([0, 0, MS])
        subject = f"{rng.choice(['RrInterval', 'a_b'])}-{rng.choice(['input', 'output'] * 5 + ['INPUT'])}"
        count = rng.choice([1, 1, 2, 2, "+2", -3, 2.5, 2**63])
        message = f"{moment(ts):%b %d %Y, %H:%M:%S.%f} : monitoring-{subject} : {count}"
        malformed = [
            "",
            message[:30],
            f"é{message}x {message}",
            message.replace("Jan", "janv"),
            f"Feb{message[3:]}",
        ]
        ingest_rows.append(
            {
                "host": rng.choice(HOSTS),
                "log_path": rng.choice(["/a-json.log"] * 9 + ["/a-json.log.bak"]),
                "line_no": line_no,
                "read_at": moment(ts + rng.choice([0, DAY_NS])),
                "message": rng.choice([message] * 25 + malformed),
            }
        )
        record = {
            "log": rng.choice([f"took {line_no} ms\n", "two\n\n", "✓", "", None]),
            "stream": rng.choice(["stdout", "stderr", "STDERR", None]),
            "time": rng.choice(
                [
                    f"{format_iso_timestamp(ts)}Z",
                    f"{format_iso_timestamp(ts)[:19]}-03:30",
                    format_iso_timestamp(ts),
                    "2024-02-30T00:00:00Z",
                    None,
                ]
            ),
        }
        text = json.dumps(record)
        container_id = rng.choice(CONTAINERS)
        container_rows.append(
            {
                "host": rng.choice(HOSTS),
                "log_path": (
                    f"/containers/{container_id}/x-json.log"
                    if container_id
                    else rng.choice(["x.log", "/x.log"])
                ),
                "line_no": line_no,
                "raw_line": rng.choice(
                    [text] * 20 + ["", text[:-1], text + text, f"[{text}]", "{}"]
                ),
            }
        )
    return {
        "ingest_log_lines": ingest_rows + ingest_rows[:60],
        "container_log_lines": container_rows + container_rows[:60],
    }


def _generate_event_tables(rng: Random) -> dict[str, list[dict]]:
    metrics = ["total_pct", "usage_bytes", "read_bytes", "write_bytes", "in_bytes"]
    events = [
        {
            "ts": moment(
                T0
                + rng.randint(-50, 50) * 7500 * MS
                + rng.choice([0] * 20 + [2 * DAY_NS])
            ),
            "host": rng.choice(HOSTS),
            "event_type": rng.choice(
                ["docker_containers_logs"] * 4 + ["personal_logs", "audit", None]
            ),
            "beat": rng.choice(["filebeat", "metricbeat", "odd/beat=%", None]),
            "beat_version": rng.choice(["6.6.2", None]),
            "container_id": rng.choice(CONTAINERS),
            "message": rng.choice(
                [None, "text", "Jan 30 2024, 1:02:03 : monitoring-RrInterval-input : 7"]
            ),
            "metricset": rng.choice(
                ["cpu", "cpu", "memory", "diskio", "network", "other", None]
            ),
            "metrics": rng.choice(
                [
                    {
                        name: rng.choice([1, 2, 3.5, 900, NAN, None])
                        for name in rng.sample(metrics, 4)
                    }
                ]
                * 9
                + [None, {}]
            ),
        }
        for _ in range(1200)
    ]
    events += [
        event
        | {
            "metricset": "healthcheck",
            "metrics": {"failing_streak": rng.choice([0, 0, 1, 2, 3, NAN, None])},
        }
        for event in events[:400]
    ]
    containers = [
        ("c1", "h1", "influxdb", "db:1", {"stage": "Prod"}),
        ("c2", "h1", "influxdb-backup", "db:1", {}),
        ("c3", "h2", "influxdb", "unknown", None),
    ]
    return {"beat_events": events + events[:100], "containers": containers}
