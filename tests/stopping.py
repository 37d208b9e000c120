"""Inject a failure at a chosen write to simulate a node crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pagetrail.sources.folders import Folder


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


@contextmanager
def stop_before_publishing(path_ending: str) -> Iterator[None]:
    """Fail after the matching folder's files are staged, but before the folder is published."""
    original_publish = Folder.publish

    def publish_or_fail(folder, fill=None, note=None):
        def write_and_fail(staging):
            if fill is not None:
                fill(staging)
            raise InjectedFailure(folder.path)

        original_publish(
            folder, write_and_fail if folder.path.endswith(path_ending) else fill, note
        )

    with patch.object(Folder, "publish", publish_or_fail):
        yield
