"""Tables range-partitioned on an integer key, so an update rewrites only the affected partitions.

Range boundaries are sampled on the first write and never change. Each write creates a versioned
folder with one subfolder per range it contains. A range is read from the latest committed version
that contains it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    when,
)

from skyledger.operators.joins import join_lookup
from skyledger.operators.partitioning import repartition_for_write
from skyledger.sinks.tables import SnapshotTable, UpsertTable, VersionedFolder
from skyledger.sources.filesystem import SUCCESS_MARKER, mark_finished, list_folder

MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 20
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class RangePartitionedTable(VersionedFolder):
    """A table sorted and range-partitioned by ``key``. Range count and size scale as sqrt(rows)."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self._key = key
        self._layout = SnapshotTable(spark, f"{path}/layout")

    def publish(self, rows: DataFrame, version: int = 0) -> None:
        """Initialize the table with ``rows``. No-op if it already has a committed version."""
        if self.latest_version() >= 0:
            return
        row_count = rows.count()
        num_ranges = min(math.isqrt(row_count) // 20 + 1, MAX_RANGES)
        sample_fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(row_count, 1))
        sorted_keys = sort_array(collect_list(self._key))
        bounds = F.filter(
            sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
        )
        layout_df = rows.sample(sample_fraction, seed=0).select(
            array_distinct(bounds).alias("bounds"),
            lit(None).cast(rows.schema).alias("row"),
        )
        self._layout.publish(layout_df, version=0)
        self.replace(rows, (), version)

    def replace(
        self, rows: DataFrame, range_ids: Collection[int], version: int
    ) -> None:
        """Overwrite the ranges present in ``rows`` and clear any others listed in ``range_ids``."""
        if self._finished(version):
            return
        folder = self._folder(version)
        partitioned_df = repartition_for_write(rows, self._range).withColumn(
            "range", self._range
        )
        writer = partitioned_df.sortWithinPartitions("range", self._key).write.mode(
            "overwrite"
        )
        writer.options(partitionOverwriteMode="static", **_NO_SUCCESS_MARKER_OPTIONS)
        writer.partitionBy("range").parquet(folder)
        for name in {f"range={i}" for i in range_ids} - set(
            list_folder(self.spark, folder)
        ):
            mark_finished(self.spark, f"{folder}/{name}", "_EMPTY")
        mark_finished(self.spark, folder, SUCCESS_MARKER)

    def ranges_of(self, keys_df: DataFrame) -> list[int]:
        """Return the IDs of the ranges covering the given keys (at most about ``MAX_RANGES``)."""
        return [
            range_id for range_id, in keys_df.select(self._range).distinct().collect()
        ]

    def read(self, range_ids: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given ranges (default: all), pruning all other ranges."""
        latest_paths = {
            int(name.removeprefix("range=")): f"{self._folder(version)}/{name}"
            for version in self.versions()
            for name in list_folder(self.spark, self._folder(version))
            if name.startswith("range=")
        }
        selected_ids = (
            latest_paths.keys()
            if range_ids is None
            else latest_paths.keys() & range_ids
        )
        self._schema = self._schema or self._layout.read().schema["row"].dataType
        return self._read([latest_paths[range_id] for range_id in sorted(selected_ids)])

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the given keys."""
        candidates_df = self.read(self.ranges_of(keys_df))
        return join_lookup(
            candidates_df, keys_df, [self._key], "left_semi", sparse=True
        )

    @cached_property
    def _range(self) -> Column:
        """A row's range ID: the number of boundaries <= its key, found by binary search."""
        stored_bounds = self._layout.read().first().bounds
        bounds = from_json(lit(json.dumps(stored_bounds)), "array<long>")
        steps = lit(
            [2**power for power in range(len(stored_bounds).bit_length(), -1, -1)]
        )

        def binary_search_step(position: Column, step: Column) -> Column:
            can_advance = col(self._key) >= get(bounds, position + step - 1)
            return when(can_advance, position + step).otherwise(position)

        return aggregate(steps, lit(0), binary_search_step)


class RangePartitionedUpsertTable(UpsertTable):
    """An :class:`UpsertTable` that limits key lookups and compaction to the affected ranges."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, compact_after: int = 50
    ):
        super().__init__(spark, path, [key], compact_after)
        self._snapshots = RangePartitionedTable(spark, f"{path}/snapshots", key)

    def rows_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, possibly along with other current rows."""
        candidates_df = self._snapshots.read(self._snapshots.ranges_of(keys_df))
        return self._changed(candidates_df) if self._pending() else candidates_df

    def compact(self) -> None:
        """Merge all pending changes into the ranges they affect."""
        if pending_versions := self._pending():
            range_ids = self._snapshots.ranges_of(
                self._changes.read_versions(*pending_versions)
            )
            merged_df = self._changed(self._snapshots.read(range_ids))
            self._snapshots.replace(merged_df, range_ids, pending_versions[-1])
