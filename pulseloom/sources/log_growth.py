"""Incrementally read the lines appended to logs since the last run, across any rotations.

A log consists of a live file and its rotated files: ``name.1`` is the newest of those, ``name.2`` the one
before. A name therefore doesn't identify a file, and object stores have no inodes. Instead, a file is identified
by its position in age order and by a fingerprint: its first bytes and the last bytes read from it. Fingerprints
use the uncompressed text, so they still match once a file has been compressed to ``name.2.gz``.

Tasks read blocks of complete lines as single values, and Spark splits and numbers the lines. A gzipped file is
not splittable, so one task decompresses its unread part, block by block.
"""

import io
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from functools import partial
from itertools import product

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.operators.frames import keep_latest
from pulseloom.operators.ingest_logs import LOG_SUFFIX
from pulseloom.operators.series import sum_before
from pulseloom.runtime import broadcast_if_small, materialize, get_parallelism
from pulseloom.sources.gunzipped import SeekableGzipReader
from pulseloom.sources.raw_files import RawFolder, expand_rows

LOG_FILE = ("host", "log_path")
BLOCK_BYTES = 8 << 20

# Schema of the progress saved per file. ``file_lines`` counts the file's lines, ``lines_read`` the whole log's.
# ``damaged`` flags a gzipped file that could only be partly decompressed. ``n_gaps`` counts how often the log's
# live file couldn't be found again under any name, so lines appended since the previous run may have been lost.
FILE_PROGRESS = (
    "host string, log_path string, rotation int, n_bytes bigint, modified_at timestamp, head binary, tail binary, "
    "bytes_read bigint, file_lines bigint, lines_read bigint, passed_over boolean, damaged boolean, n_gaps bigint"
)

_MARK_BYTES = 256
_SEARCH_BYTES = 1 << 16

# How many rotation numbers to search for a file that is rotated while a run is reading it.
_LATE_ROTATIONS = 16

_LogReader = pa.NativeFile | SeekableGzipReader


@dataclass(frozen=True)
class LogIncrement:
    """New lines, and the ``FILE_PROGRESS`` of the changed logs that applies once those lines are stored.

    Each line has ``host``, ``log_path``, ``message``, ``line_no`` (within the log) and ``file_line`` (within its file).
    """

    lines: DataFrame
    progress: DataFrame


def read_growth(
    folder: str,
    known: DataFrame,
    host: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    with_backlog: bool = True,
    listed: DataFrame | None = None,
) -> LogIncrement:
    """Read the complete lines under a folder that come after the ``known`` progress, oldest files first.

    If no host is given, the folder must have one subfolder per host, named after it. A log is not opened if the
    sizes and modification times of all its files are unchanged. A truncated or replaced file is read from the start.
    The backlog consists of files that were rotated before their log was first seen. To reuse an existing file
    listing, pass its ``path``, ``modified_at`` and ``n_bytes`` as ``listed``.
    """
    spark = known.sparkSession
    log_folder = RawFolder(spark, folder)
    files = _identify_log_files(
        _list_all_files(log_folder) if listed is None else listed, log_folder.root, host
    )
    changed_logs = _find_changed_logs(files, known).repartition(
        get_parallelism(spark), *LOG_FILE
    )
    find_ranges = partial(_find_unread_ranges, log_folder.file_system, with_backlog)
    ranges = materialize(
        expand_rows(
            changed_logs,
            find_ranges,
            f"{FILE_PROGRESS}, live string, plain boolean, start long",
        )
    )

    span_bytes = F.when(F.col("plain"), block_bytes).otherwise(F.col("bytes_read"))
    unread_spans = (
        ranges.filter("bytes_read > start")
        .withColumn(
            "block", F.explode(F.sequence("start", F.col("bytes_read") - 1, span_bytes))
        )
        .withColumn("until", F.least(F.col("block") + span_bytes, "bytes_read"))
    )
    file_key = [*LOG_FILE, "rotation"]
    block_key = [*LOG_FILE, "rotation", "block"]
    blocks = materialize(
        expand_rows(
            unread_spans.repartition(get_parallelism(spark), *block_key),
            partial(_read_blocks, log_folder.file_system, block_bytes),
            "host string, log_path string, rotation int, block long, file_lines long, lines_read long, "
            "n_lines long, text binary",
        )
    )

    log_window = Window.partitionBy(*LOG_FILE)
    line_offsets = {
        "in_log": sum_before(
            "n_lines", log_window.orderBy(F.desc("rotation"), "block")
        ),
        "in_file": sum_before(
            "n_lines", Window.partitionBy(*file_key).orderBy("block")
        ),
    }
    block_line_counts = materialize(
        blocks.select(*block_key, "n_lines").withColumns(line_offsets)
    )
    messages = F.posexplode(
        F.split(F.make_valid_utf8(F.col("text").cast("string")), "\n")
    ).alias("place", "message")
    lines = blocks.join(broadcast_if_small(block_line_counts), block_key).select(
        "*", messages
    )
    line_no_exprs = (
        "lines_read + in_log + place + 1 AS line_no",
        "file_lines + in_file + place + 1 AS file_line",
    )

    new_line_counts = block_line_counts.groupBy(*file_key).agg(
        F.sum("n_lines").alias("n_lines")
    )
    n_lines = F.zeroifnull("n_lines")
    progress = ranges.join(new_line_counts, file_key, "left").withColumns(
        {
            "file_lines": F.col("file_lines") + n_lines,
            "lines_read": F.col("lines_read") + F.sum(n_lines).over(log_window),
        }
    )
    return LogIncrement(
        lines.selectExpr(*LOG_FILE, *line_no_exprs, "message"),
        progress.drop("live", "plain", "start", "n_lines"),
    )


def _list_all_files(folder: RawFolder) -> DataFrame:
    entries = materialize(folder.top_level())
    return entries.filter("NOT is_folder").union(
        folder.files_below(entries.filter("is_folder"))
    )


def _identify_log_files(files: DataFrame, root: str, host: str | None) -> DataFrame:
    """Add each file's log key, the full path of the log's ``live`` file, and its ``rotation`` (0 for the live file).

    A file exists twice while it is being compressed, and only the ``plain`` copy is complete.
    """
    rotation_pattern = r"\.([1-9][0-9]{0,5})(\.gz)?\z"
    live_path = F.regexp_replace("path", rotation_pattern, "")
    path_parts = F.split(live_path, "/", 2)
    key_cols = (
        (F.lit(host), live_path)
        if host is not None
        else (path_parts[0], F.element_at(path_parts, -1))
    )
    log_files = files.filter(live_path.endswith(LOG_SUFFIX)).withColumns(
        {
            **dict(zip(LOG_FILE, key_cols, strict=True)),
            "live": F.concat(F.lit(f"{root}/"), live_path),
            "rotation": F.zeroifnull(
                F.regexp_extract("path", rotation_pattern, 1).try_cast("int")
            ),
            "plain": ~F.col("path").endswith(".gz"),
        }
    )
    return keep_latest(log_files, [*LOG_FILE, "rotation"], ["plain"])


def _find_changed_logs(files: DataFrame, known: DataFrame) -> DataFrame:
    """Return one row per new or changed log, with its ``files`` and its ``known`` progress, both oldest first."""
    status_cols = ("rotation", "n_bytes", "modified_at")
    progress_cols = (
        "head",
        "tail",
        "bytes_read",
        "file_lines",
        "passed_over",
        "damaged",
    )

    def collect_oldest_first(*extra_cols: str) -> Column:
        return F.sort_array(
            F.collect_list(F.struct(*status_cols, *extra_cols)), asc=False
        )

    current = files.groupBy(*LOG_FILE, "live").agg(
        collect_oldest_first().alias("now"),
        collect_oldest_first("plain").alias("files"),
    )
    previous = known.groupBy(*LOG_FILE).agg(
        collect_oldest_first().alias("before"),
        collect_oldest_first(*progress_cols).alias("known"),
        *(F.max(name).alias(name) for name in ("lines_read", "n_gaps")),
    )
    return (
        current.join(previous, list(LOG_FILE), "left")
        .filter("NOT now <=> before")
        .drop("now", "before")
    )


def _find_unread_ranges(
    file_system: FileSystem, with_backlog: bool, log: dict
) -> Iterator[dict]:
    """Yield each file's unread byte range, from ``start`` to ``bytes_read``, the end of its last complete line.

    A log that has been rotated since it was listed is deferred to the next run.
    """
    with ExitStack() as stack:
        files, known = log["files"], log["known"] or []
        if not (
            readers := _open_consistent_files(file_system, log["live"], files, stack)
        ):
            return
        skip_rotated = not with_backlog and all(entry["passed_over"] for entry in known)
        matches = _match_files_to_progress(files, readers, known)
        n_gaps = (log["n_gaps"] or 0) + any(
            entry["rotation"] == 0 and entry not in matches for entry in known
        )
        for file, content, previous in zip(files, readers, matches, strict=True):
            start = previous.get("bytes_read", 0)
            fingerprint = (
                previous
                if _is_same_archive(file, content, previous)
                else _compute_end_fingerprint(content, start)
            )
            line_counts = {
                "file_lines": previous.get("file_lines") or 0,
                "lines_read": log["lines_read"] or 0,
            }
            is_skipped = (
                previous["passed_over"]
                if previous
                else skip_rotated and file["rotation"] > 0
            )
            read_state = {
                "start": fingerprint["bytes_read"] if is_skipped else start,
                "passed_over": is_skipped,
            }
            yield log | fingerprint | file | line_counts | read_state | {
                "n_gaps": n_gaps
            }


def _compute_end_fingerprint(content: _LogReader, start: int) -> dict:
    """Compute the fingerprint that identifies a file once all its complete lines have been read."""
    end = _find_last_line_end(content, start)
    fingerprint_size = min(end, _MARK_BYTES)
    return {
        "bytes_read": end,
        "tail": content.read_at(fingerprint_size, end - fingerprint_size),
        "head": content.read_at(fingerprint_size, 0),
        "damaged": isinstance(content, SeekableGzipReader) and content.damaged,
    }


def _open_consistent_files(
    file_system: FileSystem, live: str, files: Sequence[dict], stack: ExitStack
) -> list[_LogReader]:
    """Open a log's listed files. Return [] if one was rotated to an unlisted name, or the log rotates while opening."""

    def stat_rotation(rotation: int) -> list[tuple[int, int]]:
        file_infos = file_system.get_file_info(
            [_build_rotated_path(live, rotation, plain) for plain in (True, False)]
        )
        return [(info.size, info.mtime_ns) for info in file_infos if info.is_file]

    newest_rotated_stats = stat_rotation(1)
    listed = {file["rotation"]: file["plain"] for file in files}
    try:
        readers = [
            stack.enter_context(_open(file_system, live, *file))
            for file in listed.items()
        ]
    except FileNotFoundError:
        return []
    unlisted_stats = (
        stat_rotation(rotation + 1) for rotation in listed if rotation + 1 not in listed
    )
    return (
        readers
        if not any(unlisted_stats) and stat_rotation(1) == newest_rotated_stats
        else []
    )


def _match_files_to_progress(
    files: Sequence[dict], readers: Sequence[_LogReader], known: Sequence[dict]
) -> list[dict]:
    """Return the saved progress of each file, or an empty dict for a new file.

    Rotation removes the oldest files and adds new ones, so the two lists differ by an offset. The best offset
    matches the most unchanged files, then the most bytes already read. Ties go to the fewest removed files.
    """

    def match_at_offset(offset: int) -> list[dict]:
        candidates = (
            known[index] if 0 <= index < len(known) else {}
            for index in range(offset, offset + len(files))
        )
        return [
            (
                entry
                if entry
                and (
                    _is_same_archive(file, content, entry)
                    or _matches_fingerprint(content, entry)
                )
                else {}
            )
            for file, content, entry in zip(files, readers, candidates, strict=True)
        ]

    def score_matches(matches: list[dict]) -> tuple[int, int]:
        return sum(map(_is_unchanged, files, matches)), sum(
            entry["bytes_read"] for entry in matches if entry
        )

    return max(
        map(match_at_offset, [*range(len(known) + 1), *range(-1, -len(files), -1)]),
        key=score_matches,
    )


def _is_unchanged(file: dict, was: dict) -> bool:
    return all(file[name] == was.get(name) for name in ("n_bytes", "modified_at"))


def _is_same_archive(file: dict, content: _LogReader, was: dict) -> bool:
    """Check for an already read gzipped file. It can't grow, so it needn't be decompressed whenever its log does."""
    return (
        not file["plain"]
        and _is_unchanged(file, was)
        and content.read_at(len(was["head"]), 0) == was["head"]
    )


def _matches_fingerprint(content: _LogReader, marks: dict) -> bool:
    """Check that a file starts with the fingerprint's ``head`` and has its ``tail`` just before ``bytes_read``."""
    head = marks["head"]
    tail = marks["tail"] or b""
    end = marks["bytes_read"]
    if isinstance(content, pa.NativeFile) and content.size() < max(end, len(head)):
        return False
    return (
        content.read_at(len(head), 0) == head
        and content.read_at(len(tail), end - len(tail)) == tail
    )


def _find_last_line_end(content: _LogReader, start: int) -> int:
    """Return the byte offset after the last newline, or ``start`` if there is none from there on."""
    for chunk_end in range(content.size(), start, -_SEARCH_BYTES):
        chunk_start = max(chunk_end - _SEARCH_BYTES, start)
        if (
            line_end := content.read_at(chunk_end - chunk_start, chunk_start).rfind(
                b"\n"
            )
            + 1
        ):
            return chunk_start + line_end
    return start


def _read_blocks(
    file_system: FileSystem, block_bytes: int, span: dict
) -> Iterator[dict]:
    """Yield the lines that start in ``[block, until)``, as one ``text`` per block without its trailing newline."""
    with io.BufferedReader(_open_by_fingerprint(file_system, span)) as content:
        if content.seek(max(span["block"] - 1, span["start"])) < span["block"]:
            content.readline(block_bytes + 1)
        while text := content.read(
            max(min(block_bytes, span["until"] - content.tell()), 0)
        ):
            text += b"" if text.endswith(b"\n") else content.readline()
            yield span | {
                "block": content.tell() - len(text),
                "n_lines": text.count(b"\n"),
                "text": text[:-1],
            }


def _open_by_fingerprint(file_system: FileSystem, file: dict) -> _LogReader:
    for rotation, plain in product(
        range(file["rotation"], file["rotation"] + _LATE_ROTATIONS), (True, False)
    ):
        with suppress(FileNotFoundError):
            content = _open(file_system, file["live"], rotation, plain)
            if _matches_fingerprint(content, file):
                return content
            content.close()
    raise FileNotFoundError(
        f"a file of {file['live']} went away while it was read; the next run goes on without it"
    )


def _open(file_system: FileSystem, live: str, rotation: int, plain: bool) -> _LogReader:
    content = file_system.open_input_file(_build_rotated_path(live, rotation, plain))
    return content if plain else SeekableGzipReader(content)


def _build_rotated_path(live: str, rotation: int, plain: bool) -> str:
    return (f"{live}.{rotation}" if rotation else live) + ("" if plain else ".gz")
