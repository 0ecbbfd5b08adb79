"""Fault injection to simulate a cluster failure at a specific point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from cohortlens.sources.files import Folder


@contextmanager
def stopped_before_committing(table: str) -> Iterator[None]:
    """Inject and expect a failure after the table's data files are written but before they are committed."""
    original_publish_text = Folder.publish_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"{table}/_commits"):
            raise OSError("stopped by the test")
        original_publish_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", fail_on_commit)
        yield
