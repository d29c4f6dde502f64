"""Helpers for paths, file streams and file system operations that Spark doesn't expose. None of them deletes data."""

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pulseloom.runtime import get_parallelism

BATCH_BYTES_PER_TASK = 128 << 20


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes a backlog in bounded micro-batches, regardless of file age.

    By default Spark silently ignores files more than a week older than the newest file it has seen.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_parallelism(spark)
    )


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_uri(uri: Column | str) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path. A path without a scheme resolves to Spark's default file system."""
        return self._fs.makeQualified(self._new_path(self.path)).toString()

    def arrow_uri(self) -> str:
        """Return the path as a PyArrow-compatible URI."""
        uri = self._new_path(self.qualified()).toUri()
        scheme = re.sub(r"\As3[an]\Z", "s3", uri.getScheme())
        return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def in_arrow(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path, for use by Python code on executors."""
        return FileSystem.from_uri(self.arrow_uri())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = (
            self._fs.globStatus(self._new_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
