"""Fault injection that fails a job at a chosen write to simulate a node failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from changewake.sources.files import Folder
from changewake.sources.table import TableSpec

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopping_at(spec: TableSpec, commit: int = 1) -> Iterator[None]:
    """Fail the table's commits from attempt ``commit`` onward, leaving written files uncommitted."""
    original_publish_text = Folder.publish_text
    attempts = count(1)

    def fail_or_publish(folder: Folder, name: str, text: str) -> bool:
        if folder.location.endswith(f"/{spec.name}") and next(attempts) >= commit:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_publish_text(folder, name, text)

    with mock.patch.object(Folder, "publish_text", fail_or_publish):
        yield
