"""A Parquet table that supports frequent small appends and online compaction.

Every write goes to a new folder under ``data``. An append is committed by a marker in ``appends``,
and a compaction by a manifest in ``manifests``. The manifest lists each partition's folder and
the superseded folders, so compaction is atomic for readers and any append that is not listed
remains visible. Appends may run at any time, but compactions must not run concurrently with each
other.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64
from pyspark.sql.types import StructType

from skyledger.operators.joins import join_lookup
from skyledger.sources.filesystem import (
    create_text,
    resolve_hadoop_path,
    mark_finished,
    list_folder,
    read_text,
)
from skyledger.workspace import checkpoint

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class _Manifest:
    """The current folder of each partition, and the time each old folder was superseded."""

    number: int = -1
    parts: dict[str, str] = field(default_factory=dict)
    superseded: dict[str, float] = field(default_factory=dict)


class CompactingTable:
    """A table with the given ``schema``, partitioned by ``part_of`` during compaction.

    ``part_of`` must have low cardinality. Partition and append names may contain only letters,
    digits and hyphens.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, part_of: Column
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._part_of = part_of
        self._made: set[str] = set()

    def append_each(self, df: DataFrame, name: Column) -> None:
        """Append one batch per distinct ``name``, skipping batches that are already committed.

        All batches are written in a single job and then committed one at a time.
        """
        batches = df.select(*self._schema.names, name.alias(_PARTITION_COLUMN))
        write_id = self._write(
            batches.filter(~col(_PARTITION_COLUMN).isin(list(self._appends())))
        )
        for batch_id in self._folders_of(write_id):
            mark_finished(self.spark, f"{self.path}/appends", f"{batch_id}@{write_id}")

    def read(self) -> DataFrame:
        """Read the current snapshot, which is valid until its files are superseded and removed."""
        manifest = self._manifest()
        return self._read([*manifest.parts.values(), *self._loose(manifest)])

    def compact(self, rows_per_file: int) -> None:
        """Rewrite each partition with new rows into at most twice the minimum number of files."""
        if rows_per_file < 1:
            raise ValueError("a file must be allowed at least one row")
        current = self._manifest()
        uncompacted = self._loose(current)
        if not uncompacted:
            return
        affected_parts = (
            self._read(uncompacted).select(self._part_of).distinct().collect()
        )
        replaced = uncompacted + [
            current.parts[part] for part, in affected_parts if part in current.parts
        ]
        write_id = self._write(
            self._in_lanes(self._read(replaced), rows_per_file), rows_per_file
        )
        updated = _Manifest(
            current.number + 1,
            current.parts | self._folders_of(write_id),
            current.superseded | dict.fromkeys(replaced, time.time()),
        )
        create_text(
            self.spark,
            f"{self.path}/manifests/{updated.number:010d}",
            json.dumps(asdict(updated)),
        )

    def remove_superseded(self, retention_s: float) -> list[str]:
        """Delete superseded folders written by this instance once their retention has expired.

        Expired folders from other runs are left in place and returned for their owner to delete.
        """
        cutoff = time.time() - retention_s
        unowned_paths = []
        for folder, superseded_at in self._manifest().superseded.items():
            if superseded_at > cutoff:
                continue
            filesystem, hadoop_path = resolve_hadoop_path(
                self.spark, f"{self.path}/{folder}"
            )
            if folder in self._made:
                filesystem.delete(hadoop_path, True)
            elif filesystem.exists(hadoop_path):
                unowned_paths.append(f"{self.path}/{folder}")
        return unowned_paths

    def _in_lanes(self, df: DataFrame, rows_per_file: int) -> DataFrame:
        """Salt and repartition the rows so that each partition has one bucket per output file.

        The salt hashes the file path and row index, which are unique even for duplicate rows.
        """
        salt = xxhash64("_metadata.file_path", "_metadata.row_index")
        df = df.withColumns({_PARTITION_COLUMN: self._part_of, "_lot": salt})
        bucket_counts = df.groupBy(_PARTITION_COLUMN).agg(
            ceil(count("*") / rows_per_file).alias("_lanes")
        )
        salted = join_lookup(df, checkpoint(bucket_counts), [_PARTITION_COLUMN])
        return salted.repartition(_PARTITION_COLUMN, pmod("_lot", "_lanes")).drop(
            "_lot", "_lanes"
        )

    def _write(self, df: DataFrame, rows_per_file: int = 0) -> str:
        write_id = uuid.uuid4().hex
        writer = df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
            _PARTITION_COLUMN
        )
        writer.parquet(f"{self.path}/data/{write_id}")
        self._made.update(self._folders_of(write_id).values())
        return write_id

    def _folders_of(self, write_id: str) -> dict[str, str]:
        names = list_folder(self.spark, f"{self.path}/data/{write_id}")
        return {
            name.partition("=")[2]: f"data/{write_id}/{name}"
            for name in names
            if "=" in name
        }

    def _appends(self) -> dict[str, str]:
        markers = (
            name.split("@")
            for name in sorted(list_folder(self.spark, f"{self.path}/appends"))
        )
        return {
            batch_id: f"data/{write_id}/{_PARTITION_COLUMN}={batch_id}"
            for batch_id, write_id in markers
        }

    def _loose(self, manifest: _Manifest) -> list[str]:
        return [
            folder
            for folder in self._appends().values()
            if folder not in manifest.superseded
        ]

    def _manifest(self) -> _Manifest:
        folder = f"{self.path}/manifests"
        latest = max(filter(str.isdigit, list_folder(self.spark, folder)), default=None)
        if latest is None:
            return _Manifest()
        return _Manifest(**json.loads(read_text(self.spark, f"{folder}/{latest}")))

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self._schema).parquet(*paths)
