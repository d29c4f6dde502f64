"""Read a folder of uploaded files as rows of file_name, received_at and body.

Files are ingested regardless of name or size, so uploaders must write to a staging location and then move them in.
Files can be in the inbox root or in arrival folders, for example one per hour. When an arrival folder is
complete, the uploader seals it by creating an empty ``_sealed`` subfolder as a completion marker. Once a run has
consumed a sealed folder, later runs skip listing it.
"""

import fnmatch
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.runtime import materialize, get_parallelism
from pulseloom.schemas import SCHEMAS
from pulseloom.sources.raw_files import RawFolder, expand_rows

COMPLETION_MARKER = "_sealed"


@dataclass(frozen=True)
class InboxListing:
    """A snapshot of the inbox. ``files`` has the columns ``file_name``, ``received_at`` and ``path``.

    ``sealed`` has the ``path`` of each folder with a completion marker.
    """

    files: DataFrame
    sealed: DataFrame


def read_inbox(spark: SparkSession, inbox_dir: str, pattern: str = "*") -> DataFrame:
    """Return one row per file whose name matches the glob pattern."""
    return read_bodies(list_inbox(spark, inbox_dir).files, inbox_dir, pattern)


def list_inbox(
    spark: SparkSession, inbox_dir: str, skipped_folders: DataFrame | None = None
) -> InboxListing:
    """List the inbox, excluding arrival folders whose ``path`` is in ``skipped_folders``."""
    inbox = RawFolder(spark, inbox_dir)
    entries = materialize(inbox.top_level())
    arrival_folders = entries.filter("is_folder")
    if skipped_folders is not None:
        arrival_folders = arrival_folders.join(skipped_folders, "path", "left_anti")
    # Check for completion markers first, so the listing of a sealed folder can't miss a late-arriving file.
    sealed = materialize(inbox.having_subfolder(arrival_folders, COMPLETION_MARKER))
    return InboxListing(
        deduplicate_by_file_name(
            entries.filter("NOT is_folder").union(inbox.files_below(arrival_folders))
        ),
        sealed,
    )


def deduplicate_by_file_name(entries: DataFrame) -> DataFrame:
    """Materialize a listing as ``file_name``, ``path`` and ``received_at``, keeping the lowest path per file name."""
    first_entry = F.min(
        F.struct("path", F.col("modified_at").alias("received_at"))
    ).alias("first")
    deduplicated = entries.groupBy(
        F.substring_index("path", "/", -1).alias("file_name")
    ).agg(first_entry)
    return materialize(deduplicated.select("file_name", "first.*"))


def read_bodies(files: DataFrame, inbox_dir: str, pattern: str = "*") -> DataFrame:
    """Read the contents of the listed files, preserving invalid UTF-8 bytes.

    Missing files and permission errors produce a null body. Other errors may be transient, so they fail the task.
    """
    inbox = RawFolder(files.sparkSession, inbox_dir)
    file_system, root = inbox.file_system, inbox.root

    def read_file(row: dict) -> Iterator[dict]:
        if fnmatch.fnmatchcase(row["file_name"], pattern):
            try:
                with file_system.open_input_file(f"{root}/{row['path']}") as stream:
                    row["body"] = stream.read()
            except (FileNotFoundError, PermissionError):
                row["body"] = None
            yield row

    repartitioned = files.repartition(get_parallelism(files.sparkSession), "file_name")
    uploads = expand_rows(
        repartitioned,
        read_file,
        SCHEMAS["uploads"].replace("body string", "body binary"),
    )
    return uploads.withColumn("body", F.col("body").cast("string"))
