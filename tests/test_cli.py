"""End-to-end CLI tests using synthetic input files."""

import json

import pytest

from pulseloom.cli import main
from pulseloom.plans.catalog import all_queries
from pulseloom.plans.energy import activity_bouts
from pulseloom.plans.logs import ingest_volume
from pulseloom.signals import ACM, RRI
from tests.building import (
    MIDNIGHT,
    MS,
    T0,
    body,
    format_iso_timestamp,
    collect_sorted_rows,
)


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_unknown_option_error_lists_valid_options():
    with pytest.raises(SystemExit, match="start, end, user_id"):
        main(["query", "outliers_by_day", "--data", "anywhere", "--set", "user=u1"])


def test_ingests_aggregates_and_queries_end_to_end(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    output_path = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "u1_1.json").write_text(
        body(
            ACM,
            [
                f"{format_iso_timestamp(T0 + n * 100 * MS)} {3 * (n % 2)} 0 0 2G"
                for n in range(11)
            ],
        )
    )
    main(["ingest", "--inbox", str(inbox), "--store", store.root])
    (inbox / "u1_2.json").write_text(body(RRI, [f"{format_iso_timestamp(T0)} 800"]))
    main(["watch-inbox", "--inbox", str(inbox), "--store", store.root])
    main(["energy", "--store", store.root, "--threshold-5s", "9"])
    main(["daily-counts", "--store", store.root, "--day", "2024-01-30"])
    options = [
        "--set",
        "start=2024-01-30",
        "--set",
        "end=2024-01-30T12:00",
        "--set",
        "user_id=u1",
    ]
    main(
        [
            "query",
            "outliers_by_day",
            "--data",
            store.root,
            "--out",
            output_path,
            *options,
        ]
    )

    assert store.table("ledger").read().count() == 2
    assert collect_sorted_rows(store.energy("5s").read(), "n_diffs", "energy") == [
        (10, 30)
    ]
    assert collect_sorted_rows(
        activity_bouts(spark, store.root), "n_buckets", "total_energy"
    ) == [(1, 30)]
    assert collect_sorted_rows(store.table("daily_counts").read(), "n") == [
        (1,),
        (11,),
        (11,),
        (11,),
    ]
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("u1", "x_acm", MIDNIGHT.date(), 5)
    ]


def test_ingests_logs_and_events_into_target_tables(store, tmp_path, awkward_dir):
    files = {
        "logs/points-json.log": "Jan 30 2024, 00:00:00.000 : monitoring-RrInterval-input : 3\njunk\n",
        "events/1.json": json.dumps(
            {
                "ts": format_iso_timestamp(T0),
                "host": "h",
                "beat": "filebeat",
                "beat_version": "1",
            }
        ),
        "containers/c1/c1-json.log": json.dumps(
            {"log": "up\n", "time": format_iso_timestamp(T0)}
        )
        + '\n{"log": "half',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    common_args = ["--host", "h", "--store", store.root]
    main(
        [
            "watch-logs",
            "--logs",
            f"{tmp_path}/logs",
            "--events",
            f"{tmp_path}/events",
            *common_args,
        ]
    )
    main(
        [
            "ship-logs",
            "--logs",
            f"{tmp_path}/containers",
            "--data",
            str(awkward_dir),
            *common_args,
        ]
    )

    parsed = collect_sorted_rows(
        store.table("ingest_logs").read(), "line_no", "parse_ok", "n_points"
    )
    assert parsed == [(1, True, 3), (2, False, None)]
    assert collect_sorted_rows(ingest_volume(store.spark, store.root)) == [
        (MIDNIGHT, "RrInterval", 3, 0, 3)
    ]
    assert collect_sorted_rows(store.table("beat_events").read(), "index_name") == [
        ("filebeat-1-2024.01.30",)
    ]
    assert collect_sorted_rows(
        store.table("container_logs").read(), "message", "image"
    ) == [("up", "db:1")]


def test_stream_processes_available_data_and_terminates(store, awkward_dir):
    main(
        [
            "stream",
            "daily-counts",
            "--data",
            str(awkward_dir),
            "--store",
            store.root,
            "--files-per-batch",
            "1",
        ]
    )
    assert not store.table("daily_counts").is_empty()


def test_lists_fields_of_archived_documents(store, tmp_path, capsys):
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "1.json").write_text(json.dumps({"cloud": {"zone": "a"}}))
    main(
        [
            "archive-documents",
            "--events",
            str(tmp_path / "events"),
            "--store",
            store.root,
        ]
    )
    main(["document-fields", "--store", store.root])
    assert "|cloud.zone|string|" in capsys.readouterr().out
