"""Atomic publishing of multiple tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from skyledger.sinks.tables import VersionedFolder
from skyledger.sources.filesystem import SUCCESS_MARKER, is_finished, mark_finished


class VersionedDataset(VersionedFolder):
    """A dataset with numbered versions, each a folder of tables committed by a single marker."""

    def is_made_from(self, fingerprint: str) -> bool:
        """Return whether the latest version was built from the input with this fingerprint."""
        latest = self.latest_version()
        return latest >= 0 and is_finished(
            self.spark, self._folder(latest), f"_FROM_{fingerprint}"
        )

    @contextmanager
    def new_edition(self, fingerprint: str) -> Iterator[str]:
        """Yield a new folder and commit it as the latest version if the block succeeds."""
        folder = self._folder(max(self._started(), default=-1) + 1)
        mark_finished(self.spark, folder, f"_FROM_{fingerprint}")
        yield folder
        mark_finished(self.spark, folder, SUCCESS_MARKER)

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables as a consistent snapshot of the latest version."""
        latest = self.latest_version()
        if latest < 0:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return [self._read([f"{self._folder(latest)}/{name}"]) for name in names]
