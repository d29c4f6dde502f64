"""Versioned JSON manifests that list the directories making up a table."""

import json
import time
import uuid
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import Self

from pulseloom.sources.files import Folder


@dataclass(frozen=True)
class BatchPosition:
    """A batch's position in its source, used to detect replayed batches."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A snapshot of a table whose data is stored in ``<write>/<partition>`` directories.

    writes: the write directories that hold each partition's rows. If some files of a write have been
        replaced, the remaining ones are listed as ``<write>/<file>``.
    loads: the last committed batch number for each source.
    """

    shards: int
    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    made_at: float = 0.0

    @classmethod
    def latest(cls, table_dir: Folder) -> Self | None:
        """Return the latest version, if any. Numbers are contiguous, so exponential search avoids a full listing."""
        number, stride = 0, 1
        while stride:
            if table_dir.has(_version_file_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return (
            cls(**json.loads(table_dir.read_text(_version_file_path(number))))
            if number
            else None
        )

    def publish(self, table_dir: Folder) -> None:
        """Commit this as the table's current version."""
        table_dir.publish_text(
            _version_file_path(self.number), json.dumps(asdict(self))
        )

    def includes(self, position: BatchPosition | None) -> bool:
        """Return whether the batch is already committed."""
        return (
            position is not None
            and self.loads.get(position.source, -1) >= position.number
        )

    def new_write(self, copy_of: Collection[str] = ()) -> str:
        """Return a unique write directory name for the next version. Copies are suffixed with their data's version."""
        suffix = f"_{max(map(newest_in, copy_of))}" if copy_of else ""
        return f"write={self.number + 1}_{uuid.uuid4().hex[:12]}{suffix}"

    def paths(self, partitions: Iterable[str]) -> list[str]:
        """Return the directories and files of the given partitions, relative to the table root."""
        entries = (
            (part, *entry.partition("/"))
            for part in sorted(partitions)
            for entry in self.writes[part]
        )
        return [
            f"{write_dir}/{part}{slash}{file}"
            for part, write_dir, slash, file in entries
        ]

    def following(
        self,
        removed: Collection[str],
        added: Iterable[str],
        position: BatchPosition | None,
    ) -> "Version":
        """Return the next version, with the given paths removed and added."""
        writes: dict[str, list[str]] = {}
        for path in [
            *(path for path in self.paths(self.writes) if path not in removed),
            *added,
        ]:
            write_dir, *levels = path.split("/")
            file = f"/{levels.pop()}" if path.endswith(".parquet") else ""
            writes.setdefault("/".join(levels), []).append(write_dir + file)
        loads = self.loads | ({position.source: position.number} if position else {})
        return Version(self.shards, self.number + 1, writes, loads, time.time())

    def supersedes(self, folder: str) -> bool:
        """Return whether a directory is obsolete. Those of later versions are not, as a job may be writing them."""
        write_dir, partition = folder.split("/", 1)
        active_writes = {
            entry.partition("/")[0] for entry in self.writes.get(partition, ())
        }
        return (
            parse_version_number(folder) <= self.number
            and write_dir not in active_writes
        )


def parse_version_number(path: str) -> int:
    """Return the number of the version that a directory or file was written for."""
    return int(path.removeprefix("write=").split("_")[0])


def newest_in(path: str) -> int:
    """Return the number of the latest version that could have inserted any row in a directory or file."""
    number, _, *source_version = (
        path.removeprefix("write=").partition("/")[0].split("_")
    )
    return int(source_version[0] if source_version else number)


def _version_file_path(number: int) -> str:
    return f"_versions/{number:010d}.json"
