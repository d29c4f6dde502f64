"""Tests for tailing logs across appends and rotations. All log lines are synthetic."""

import gzip
import json
import os
from itertools import product
from pathlib import Path

import pytest

from pulseloom.jobs.logs import tail_container_logs, tail_logs
from pulseloom.sources import log_growth
from tests.building import (
    MIDNIGHT,
    T0,
    make_df,
    format_iso_timestamp,
    collect_sorted_rows,
)
from tests.stopping import stopped_after, stopped_before


class Log:
    def __init__(self, folder: Path, container_id: str, text: str = ""):
        self.live = folder / container_id / f"{container_id}-json.log"
        self.live.parent.mkdir(parents=True)
        self.live.write_text(text)

    def rotated(self, index: int, suffix: str = "") -> Path:
        return Path(f"{self.live}.{index}{suffix}" if index else f"{self.live}{suffix}")

    def append(self, text: str) -> "Log":
        with self.live.open("a") as file:
            file.write(text)
        return self

    def rotate(self, n_kept: int = 5) -> "Log":
        for index, suffix in product(reversed(range(n_kept)), ("", ".gz")):
            if self.rotated(index, suffix).exists():
                self.rotated(index, suffix).replace(self.rotated(index + 1, suffix))
        self.live.touch()
        return self

    def compress(self, index: int = 1) -> "Log":
        self.rotated(index, ".gz").write_bytes(
            gzip.compress(self.rotated(index).read_bytes())
        )
        self.rotated(index).unlink()
        return self


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "containers"


@pytest.fixture
def run(spark, store, folder):
    containers_df = make_df(
        spark,
        "containers",
        [("web", "h", "front", "nginx:1", {"stage": "prod", "role": "proxy"})],
    )
    return lambda **options: tail_container_logs(
        str(folder), containers_df, store, "h", **options
    )


def collect_messages(store):
    """Return each container's messages joined in line order, asserting that line numbers are contiguous."""
    messages_by_container = {}
    logs_df = store.table("container_logs").read()
    for container_id, line_no, message in collect_sorted_rows(
        logs_df, "container_id", "line_no", "message"
    ):
        messages_by_container.setdefault(container_id, []).append(message)
        assert line_no == len(messages_by_container[container_id])
    return {
        container_id: " ".join(lines)
        for container_id, lines in messages_by_container.items()
    }


def test_unread_rotated_lines_precede_new_file_and_idle_log_is_not_opened(
    store, folder, run
):
    log = Log(
        folder,
        "web",
        json.dumps(
            {"log": "up\n", "stream": "stdout", "time": format_iso_timestamp(T0)}
        )
        + "\nhal",
    )
    run()
    log.append("f\n\n").rotate().append("a much longer line\nnëw\nunfinished")
    run(block_bytes=5)
    table = store.table("container_logs")
    assert collect_sorted_rows(
        table.read(), "line_no", "run_no", "file_line", "parse_ok", "ts", "message"
    ) == [
        (1, 1, 1, True, MIDNIGHT, "up"),
        (2, 2, 2, False, None, "half"),
        (3, 2, 3, False, None, ""),
        (4, 2, 1, False, None, "a much longer line"),
        (5, 2, 2, False, None, "nëw"),
    ]
    assert set(
        collect_sorted_rows(
            table.read(), "log_path", "container_name", "image", "container_labels.role"
        )
    ) == {("web/web-json.log", "front", "nginx:1", "proxy")}

    version = table.current().number
    for file in (log.live, log.rotated(1)):
        os.utime(file, ns=(0, file.stat().st_mtime_ns))
    run()
    assert (
        table.current().number,
        log.live.stat().st_atime,
        log.rotated(1).stat().st_atime,
    ) == (version, 0, 0)


def test_lines_are_stored_exactly_once_across_rotation_scenarios(store, folder, run):
    scenarios = (
        "twice alike expiring copied replaced midway restored same_start".split()
    )
    logs = {name: Log(folder, name, "a\n") for name in scenarios}
    logs["empty"] = Log(folder, "empty")
    for name in ("replaced", "midway"):
        logs[name].rotate().append("b\n")
    os.utime(logs["expiring"].rotate().append("a\n").rotated(1), (1, 1))
    logs["same_start"].append(f"{'x' * 300}\n1\n")
    run()

    logs["twice"].append("b\n").rotate().append("c\n").rotate().append("d\n")
    logs["alike"].rotate().append("a\n")
    logs["expiring"].rotate(n_kept=1).append("a\n")
    logs["copied"].rotated(1).write_text("a\nb\n")
    logs["copied"].live.write_text("c\n")
    logs["replaced"].live.write_text("c\n")
    logs["midway"].append("c\n").rotated(1).rename(logs["midway"].rotated(2))
    logs["restored"].append("b\n").rotated(3).write_text("old\n")
    logs["same_start"].live.write_text(f"a\n{'x' * 300}\n2\n")
    logs["empty"].append("a\n").rotate().append("b\n")
    run()
    assert collect_messages(store) == {
        "twice": "a b c d",
        "alike": "a a",
        "expiring": "a a a",
        "copied": "a b c",
        "replaced": "a b c",
        "midway": "a b c",
        "restored": "a old b",
        "same_start": f"a {'x' * 300} 1 a {'x' * 300} 2",
        "empty": "a b",
    }


@pytest.mark.parametrize("stop", [stopped_before, stopped_after])
def test_rotation_between_failure_and_restart_causes_no_loss_or_duplicates(
    store, folder, run, stop
):
    log = Log(folder, "web", "a\n")
    with stop(f"{store.root}/container_logs"):
        run()
    log.append("b\n").rotate().append("c\n")
    run()
    assert collect_messages(store) == {"web": "a b c"}


@pytest.mark.parametrize("packs", [False, True])
@pytest.mark.parametrize("n_steps", [1, 2])
def test_rotation_during_run_causes_no_loss_or_duplicates(
    store, folder, run, monkeypatch, n_steps, packs
):
    log = Log(folder, "web", "a\n").rotate().append("b\n")
    original_materialize = log_growth.materialize
    materialized_dfs = []

    def materialize_and_rotate(df):
        materialized_dfs.append(original_materialize(df))
        if len(materialized_dfs) == n_steps:
            log.rotate().append("c\n")
            if packs:
                log.compress(1).compress(2)
        return materialized_dfs[-1]

    monkeypatch.setattr(log_growth, "materialize", materialize_and_rotate)
    run()
    run()
    assert collect_messages(store) == {"web": "a b c"}


def test_tail_logs_follows_rotations_but_skips_files_rotated_before_first_run(
    store, folder
):
    log = Log(folder, "job", "old\n").rotate().append("a\n")
    tail_logs(str(folder), store, "h")
    log.rotated(1).write_text("old\nand longer\n")
    log.append("b\n").rotate().append("c\n")
    tail_logs(str(folder), store, "h")
    assert collect_sorted_rows(
        store.table("ingest_logs").read(), "line_no", "message"
    ) == [(1, "a"), (2, "b"), (3, "c")]


def test_lines_are_stored_exactly_once_across_compression_scenarios(store, folder, run):
    logs = {
        name: Log(folder, name, "a\n")
        for name in "at_once delayed twice backlog under_way alike".split()
    }
    logs["backlog"].rotate().compress().append("b\n")
    run()

    logs["at_once"].append("b\nlonger\nc\n").rotate().compress().append("d\n")
    logs["delayed"].append("b\n").rotate().append("c\n").rotate().compress(2).append(
        "d\n"
    )
    logs["twice"].rotate().compress().append("b\n").rotate().compress().append("c\n")
    logs["backlog"].rotate().compress().append("c\n")
    logs["under_way"].append("b\n").rotate().append("c\n").rotated(
        1, ".gz"
    ).write_bytes(gzip.compress(b"a\nb\n")[:12])
    logs["alike"].rotate().compress().append("a\n")
    run(block_bytes=3)
    logs["under_way"].compress().append("d\n")
    run()
    assert collect_messages(store) == {
        "at_once": "a b longer c d",
        "delayed": "a b c d",
        "twice": "a b c",
        "backlog": "a b c",
        "under_way": "a b c d",
        "alike": "a a",
    }
    assert store.table("container_log_progress").read().filter("damaged").isEmpty()


def test_truncated_archive_is_partially_read_and_processed_archive_is_not_decompressed_again(
    store, folder, run
):
    truncated_log = Log(folder, "cut", "d\n")
    intact_log = Log(folder, "sound", "a\n" * 500).rotate().compress()
    truncated_log.rotated(1, ".gz").write_bytes(
        gzip.compress(b"a\nb\nlost\n", compresslevel=0)[:-10]
    )
    run()

    # Deliberately corrupt the gzip checksum, which is only detected if the archive is fully decompressed.
    archive = intact_log.rotated(1, ".gz")
    mtime_ns = archive.stat().st_mtime_ns
    archive.write_bytes(archive.read_bytes()[:-8] + bytes(8))
    os.utime(archive, ns=(0, mtime_ns))
    for log in (truncated_log, intact_log):
        log.rotate().append("e\n")
    run()
    assert collect_messages(store) == {"cut": "a b d e", "sound": "a " * 500 + "e"}
    damaged_df = store.table("container_log_progress").read().filter("damaged")
    assert collect_sorted_rows(damaged_df, "log_path", "run_no", "rotation") == [
        ("cut/cut-json.log", n, n) for n in (1, 2)
    ]
