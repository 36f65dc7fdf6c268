"""Parquet table sinks.

:func:`write_table` overwrites a table in place. Use the classes for tables that are updated
during concurrent reads or must tolerate a failure mid-write. They write each change to a new
versioned subfolder and read only subfolders with a success marker, so writes are atomic and
retrying a version is idempotent. They assume a single writer and never delete old versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from skyledger.operators.joins import join_lookup
from skyledger.operators.sieve import bloom_filter_capacity
from skyledger.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    is_finished,
    list_folder,
)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    With ``keep_other_partitions``, only the partitions present in ``rows`` are overwritten.
    """
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


class VersionedFolder:
    """Versioned writes under one path. Given a ``schema``, an unwritten table reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema

    def versions(self, after: int = -1) -> list[int]:
        """Return the committed versions greater than ``after``, in ascending order."""
        return [v for v in self._started() if v > after and self._finished(v)]

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(filter(self._finished, reversed(self._started())), -1)

    def read_versions(self, *versions: int) -> DataFrame:
        """Read the rows written in the given versions."""
        return self._read([self._folder(version) for version in versions])

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders and self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*folders)

    def _write(self, rows: DataFrame, version: int | None) -> int:
        if version is None:
            version = self.latest_version() + 1
        if not self._finished(version):
            rows.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
                self._folder(version)
            )
            self._schema = rows.schema
        return version

    def _started(self) -> list[int]:
        return sorted(
            int(name) for name in list_folder(self.spark, self.path) if name.isdigit()
        )

    def _finished(self, version: int) -> bool:
        return is_finished(self.spark, self._folder(version))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:010d}"


class SnapshotTable(VersionedFolder):
    """A table in which each version is a full snapshot."""

    def publish(self, rows: DataFrame, version: int | None = None) -> int:
        """Write ``rows`` as a snapshot at ``version`` (default: next) and return the version."""
        return self._write(rows, version)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        latest = self.latest_version()
        return self.read_versions(latest) if latest >= 0 else self.read_versions()


class AppendTable(VersionedFolder):
    """An append-only table in which each version adds rows."""

    def append(self, rows: DataFrame, version: int | None = None) -> int:
        """Append ``rows`` at ``version`` (default: next) and return the version."""
        return self._write(rows, version)

    def bundle(self) -> None:
        """Compact the versions since the last bundle by copying them into one folder.

        :meth:`read` then uses that folder instead, which avoids listing each version.
        """
        bundles = self._bundles()
        if unbundled := self.versions(after=bundles.latest_version()):
            bundles._write(self.read_versions(*unbundled), unbundled[-1])

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        bundles = self._bundles()
        bundled = bundles.versions()
        unbundled = self.versions(after=max(bundled, default=-1))
        return self._read(
            [*map(bundles._folder, bundled), *map(self._folder, unbundled)]
        )

    def _bundles(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/bundles")


class UpsertTable:
    """A merge-on-read table: a snapshot plus a change log, so an upsert writes only its own rows.

    An upsert replaces all rows for the keys it contains. Keys must not be null. Reads join the
    snapshot to the changed keys. Once ``compact_after`` change versions accumulate, they are
    compacted into a new snapshot to keep that join small.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 50,
    ):
        self._snapshots = SnapshotTable(spark, f"{path}/snapshots")
        self._changes = AppendTable(spark, f"{path}/changes")
        self._key = list(key)
        self._compact_after = compact_after

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._snapshots.latest_version(), self._changes.latest_version())

    def create(self, rows: DataFrame, version: int = 0) -> None:
        """Initialize the table with ``rows``. No-op if it already has a committed version."""
        if self.latest_version() < 0:
            self._snapshots.publish(rows, version)

    def upsert(
        self, rows: DataFrame, version: int | None = None, delete_when: str = "false"
    ) -> None:
        """Upsert ``rows`` by key, treating rows that match ``delete_when`` as deletes."""
        if version is None:
            version = self.latest_version() + 1
        metadata_cols = {
            "_version": lit(version).cast("long"),
            "_deleted": expr(delete_when),
        }
        self._changes.append(rows.withColumns(metadata_cols), version)
        if len(self._pending()) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge all pending changes into a new snapshot that is readable as plain Parquet."""
        self._snapshots.publish(self.read(), self.latest_version())

    def compact_if_large(self) -> None:
        """Compact if pending rows exceed Bloom filter capacity, to avoid a full shuffle on read."""
        versions = self._pending()
        change_count = self._changes.read_versions(*versions).count() if versions else 0
        if change_count > bloom_filter_capacity(self._changes.spark):
            self.compact()

    def read(self) -> DataFrame:
        """Read the current rows for every key."""
        if not self._pending():
            return self._snapshots.read()
        has_snapshot = self._snapshots.latest_version() >= 0
        return self._changed(self._snapshots.read() if has_snapshot else None)

    def _changed(self, base_df: DataFrame | None) -> DataFrame:
        """Apply pending changes to the given snapshot rows. Requires a pending version."""
        pending_versions = self._pending()
        changes_df = self._changes.read_versions(*pending_versions)
        data_columns = changes_df.drop("_version", "_deleted").columns
        latest_df = changes_df.groupBy(*self._key).agg(
            F.max("_version").alias("_version")
        )
        keys_df = changes_df.select(self._key)
        if len(pending_versions) > 1:
            changes_df = join_lookup(
                changes_df, latest_df, latest_df.columns, "left_semi"
            )
        upserts_df = changes_df.filter("NOT _deleted").select(*data_columns)
        if base_df is None:
            return upserts_df
        return upserts_df.unionByName(
            join_lookup(base_df, keys_df, self._key, "left_anti", sparse=True)
        )

    def _pending(self) -> list[int]:
        return self._changes.versions(after=self._snapshots.latest_version())
