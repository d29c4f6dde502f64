"""Inject failures to simulate a job crashing immediately before or after a table commit."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from pulseloom.sources.files import Folder

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"
_original_publish_text = Folder.publish_text
_failure_points: dict[str, str] = {}


def stopped_before(table_path: str) -> AbstractContextManager[None]:
    """Inject a failure just before the block's first commit to the table and assert that it is raised."""
    return _inject_failure(table_path, "before")


def stopped_after(table_path: str) -> AbstractContextManager[None]:
    """Inject a failure just after the block's first commit to the table and assert that it is raised."""
    return _inject_failure(table_path, "after")


def publish_or_stop(folder: Folder, name: str, text: str) -> None:
    """Wrap ``Folder.publish_text`` during tests, raising at any registered failure point."""
    if _failure_points.get(folder.path) != "before":
        _original_publish_text(folder, name, text)
    if folder.path in _failure_points:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


@contextmanager
def _inject_failure(table_path: str, when: str) -> Iterator[None]:
    _failure_points[table_path] = when
    try:
        with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
            yield
    finally:
        del _failure_points[table_path]
