"""Read, build and write web archive records (WARC, ISO 28500).

Each record is a row with ``headers`` (the raw version line and header fields) and a binary ``block``.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.llm.corpus import map_batches
from pulseloom.sources.files import Folder, escape_glob

_LINE_END = "\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,19})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "headers": pa.string(),
        "block": pa.binary(),
        "damage": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_COMPRESSED_CHUNK_BYTES = 1 << 16
_GZIP_MAGIC = b"\x1f\x8b\x08"

# Marker, metadata and checksum files that Hadoop and Spark write alongside their output.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\..*\.crc"
)

# Spark rows and the columns of an Arrow batch must both stay under 2 GB.
_MAX_BLOCK_BYTES = (2 << 30) - 2 * _BATCH_BYTES

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped WARC files into rows of ``path``, ``headers``, ``block`` and ``damage``.

    Files are streamed, so task memory scales with the largest record rather than with file size. If PyArrow
    can't access the file system, Spark loads each file in full instead, which requires files under 2 GB.

    Only marker files such as ``_SUCCESS`` are skipped. Any other unreadable data produces a row with the reason
    in ``damage``: ``cut_off``, ``no_length``, ``too_long`` (over the 2 GB row limit), ``not_a_record``,
    ``broken_gzip`` (reading resumes at the next valid member) or, on file systems that only Spark can access,
    ``hidden_name`` for file names that start with a dot or an underscore.
    """
    location = Folder(spark, folder)
    visible_files = (
        spark.read.format("binaryFile")
        .load(escape_glob(folder))
        .select("path", "content")
    )
    hidden_names = [
        name
        for name in location.find("[_.]*")
        if not _MARKER_FILE_PATTERN.fullmatch(name) and location.is_file(name)
    ]
    hidden_paths = F.lit(
        [f"{location.qualified()}/{name}" for name in hidden_names]
    ).cast("array<string>")
    files = visible_files.union(
        spark.range(len(hidden_names)).select(
            hidden_paths[F.col("id").cast("int")], F.lit(None)
        )
    )
    open_path = _make_file_opener(location)

    def iter_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, bytes, str | None]]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            if not open_path and file["content"] is None:
                yield file["path"], "", b"", "hidden_name"
                continue
            source = (
                open_path(file["path"]) if open_path else io.BytesIO(file["content"])
            )
            with io.BufferedReader(source, _BUFFER_BYTES) as stream:
                yield from (
                    (file["path"], *record)
                    for record in _parse_file(stream, file["path"])
                )

    return map_batches(
        files.select("path") if open_path else files.select("path", "content"),
        lambda batches: _to_record_batches(iter_records(batches)),
        "path string, headers string, block binary, damage string",
    )


def write_records(
    records: DataFrame,
    folder: str,
    compress: bool = False,
    records_per_file: int = 5000,
) -> None:
    """Write records to a new folder, a few files per task.

    Spark's commit protocol prevents task retries from writing duplicates.
    """
    serialized = F.concat(
        F.encode(F.concat("headers", F.lit(_LINE_END)), "UTF-8"), "block"
    ).cast("string")
    writer = records.select(serialized).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(
        folder, compression="gzip" if compress else "none", lineSep=2 * _LINE_END
    )


def field(name: str) -> Column:
    """Return the first value of the named field in ``headers`` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract("headers", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def with_headers(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Add a WARC ``headers`` column built from the non-null fields and the digest and length of ``block``.

    Line breaks in values are percent-encoded to prevent header injection.
    """
    hashed_df = df.withColumn("_sha1", F.sha1("block"))
    block_fields = {
        "WARC-Block-Digest": format_sha1_digest(F.col("_sha1")),
        "Content-Length": F.length("block").cast("string"),
    }
    lines = (
        F.concat(
            F.lit(f"{name}: "),
            F.regexp_replace(F.regexp_replace(value, "\r", "%0D"), "\n", "%0A"),
        )
        for name, value in {**fields, **block_fields}.items()
    )
    return hashed_df.withColumn(
        "headers", F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""))
    ).drop("_sha1")


def format_sha1_digest(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the base32 WARC format. Every ten hex digits map to eight base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.concat(
        F.lit("sha1:"), F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
    )


def _make_file_opener(folder: Folder) -> Callable[[str], pa.NativeFile] | None:
    """Return a function that opens the folder's files by their Spark paths, or None if PyArrow can't access it."""
    try:
        file_system, root = folder.in_arrow()
        if file_system.get_file_info(root).type == FileType.NotFound:
            return None
    except (OSError, pa.ArrowException):
        return None
    location = folder.qualified()
    return lambda path: file_system.open_input_file(root + path.removeprefix(location))


class _GzipMemberReader(io.RawIOBase):
    """Decompresses gzip members until EOF or the first corrupt member, whose offset is stored in ``broken_at``."""

    def __init__(self, stream: io.BufferedReader):
        self.broken_at: int | None = None
        self._packed, self._unread = stream, b""
        self._begin_member()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self.broken_at is None:
            self._unread = compressed = self._unread or self._packed.read(
                _COMPRESSED_CHUNK_BYTES
            )
            if not compressed and self._packed.tell() == self._member_start:
                break
            try:
                decompressed = self._member.decompress(compressed, len(buffer))
            except zlib.error:
                decompressed = compressed = b""
            self._unread = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            if self._member.eof:
                self._begin_member()
            elif not (compressed or decompressed):
                self.broken_at = self._member_start
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0

    def _begin_member(self) -> None:
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._member_start = self._packed.tell() - len(self._unread)


def _parse_file(
    stream: io.BufferedReader, path: str
) -> Iterator[tuple[str, bytes, str | None]]:
    """Yield the records of a plain or gzipped WARC file.

    Storage errors are not reported as file corruption. They fail the task so that Spark retries it.
    """
    head = stream.peek(len(b"WARC/"))
    if head.startswith(b"WARC/") or not (
        head.startswith(_GZIP_MAGIC[:2]) or path.endswith(".gz")
    ):
        yield from _parse_records(stream)
        return
    while True:
        reader = _GzipMemberReader(stream)
        for headers, block, damage in _parse_records(
            io.BufferedReader(reader, _BUFFER_BYTES)
        ):
            if damage != "not_a_record" or reader.broken_at is None:
                yield headers, block, damage
        if reader.broken_at is None:
            return
        resume_offset = stream.seek(
            _find_next_gzip_member(stream, reader.broken_at + 1)
        )
        yield "", f"bytes {reader.broken_at} to {resume_offset}".encode(), "broken_gzip"


def _find_next_gzip_member(stream: io.BufferedReader, offset: int) -> int:
    """Scan from ``offset`` and return the position of the next gzip member that starts a record, or of EOF."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_COMPRESSED_CHUNK_BYTES)
        with suppress(zlib.error):
            if (
                zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(chunk, len(b"WARC/"))
                == b"WARC/"
            ):
                return offset
        if (magic_index := chunk.find(_GZIP_MAGIC, 1)) < 0 and len(
            chunk
        ) < _COMPRESSED_CHUNK_BYTES:
            return offset + len(chunk)
        offset += magic_index if magic_index > 0 else len(chunk) - len(_GZIP_MAGIC)


def _parse_records(
    stream: io.BufferedReader,
) -> Iterator[tuple[str, bytes, str | None]]:
    unparsed = bytearray()
    while line := stream.readline(_BATCH_BYTES):
        is_record_start = line.startswith(b"WARC/")
        if not is_record_start:
            unparsed += line
        if is_record_start or len(unparsed) >= _BATCH_BYTES:
            if unparsed.strip():
                yield "", bytes(unparsed), "not_a_record"
            unparsed.clear()
        if is_record_start:
            yield _read_record(line, stream)
    if unparsed.strip():
        yield "", bytes(unparsed), "not_a_record"


def _read_record(
    version_line: bytes, stream: io.BufferedIOBase
) -> tuple[str, bytes, str | None]:
    lines = [version_line]
    while (line := stream.readline()).strip():
        lines.append(line)
    headers = b"".join(lines)
    length = _CONTENT_LENGTH.search(headers)
    if not length or int(length[1]) > _MAX_BLOCK_BYTES:
        return (
            headers.decode(errors="replace"),
            b"",
            "too_long" if length else "no_length",
        )
    block = stream.read(int(length[1]))
    return (
        headers.decode(errors="replace"),
        block,
        "cut_off" if len(block) < int(length[1]) else None,
    )


def _to_record_batches(
    records: Iterable[tuple[str, str, bytes, str | None]],
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += sum(map(len, record[:3]))
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(
                list(zip(*buffer, strict=True)), schema=_RECORD_SCHEMA
            )
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=_RECORD_SCHEMA)
