"""Stage intermediate tables and this package's code on shared storage for executors."""

from __future__ import annotations

import io
import itertools
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from importlib import resources
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import resolve_hadoop_path
from skyledger.workspace import new_scratch_path, scratch_folder

Store = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_PREPARED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as temporary Parquet and reads it back.

    A materialized table survives executor loss, keeps generated row ids stable, and allows column
    pruning. The tables are deleted when the ``with`` block exits, so checkpoint the result first.
    """
    with scratch_folder(spark, purpose) as folder:
        table_ids = itertools.count()

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store


def _iter_source_files(
    folder: Path | zipfile.Path, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session for tasks that run this package's Python code.

    Ships the package to the executors, whether or not it is installed there. Also caps Arrow
    batches at a few megabytes unless the session already sets a limit: several copies of a batch
    are held off-heap, and idle workers retain that memory between jobs.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("skyledger"), "skyledger"
        ):
            archive.writestr(name, source)
    filesystem, path = resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'code')}/{uuid.uuid4().hex}.zip"
    )
    with closing(filesystem.create(path)) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(path.toString())
    _PREPARED_CONTEXTS.add(spark.sparkContext)
