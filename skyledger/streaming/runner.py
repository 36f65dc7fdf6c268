"""Helpers for starting streaming queries and replaying stored tables through them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from skyledger.session import rebind_to_session, temporary_settings, clone_session
from skyledger.sinks.tables import SnapshotTable, write_table
from skyledger.sources.filesystem import is_finished, mark_finished

logger = logging.getLogger(__name__)

QueryStarter = Callable[..., Sequence[StreamingQuery]]
# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

DEFAULT_NUM_DELIVERIES = 3
ROWS_PER_STATE_PARTITION = 50_000
STATE_SETTINGS = {
    # Keep state on disk so that it is not limited by executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    # Merge a hot key's sessions before the shuffle instead of after it.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
}
_LANDED = "_LANDED"
_PROCESSED = "_PROCESSED"


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time.

    By default Spark ignores files a week older than the newest, such as a copied backfill.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def start_foreach_batch(
    rows: DataFrame,
    mode: str,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Pass each batch to ``handler``, which must be idempotent as the last batch may be retried.

    Each batch is fully materialized first, because state is committed only for the partitions
    that are read, and a handler may skip a batch that it has already written.
    """

    def materialize_and_handle(batch: DataFrame, batch_id: int) -> None:
        # This coalesce merges no partitions. It hides the batch's sort order, which may reference
        # a dropped column and cause Spark 4.1 to fail when reading the batch from the cache.
        cached = batch.coalesce(2**31 - 1).persist()
        try:
            cached.write.format("noop").mode("append").save()
            handler(cached, batch_id)
        finally:
            cached.unpersist()

    writer = rows.writeStream.outputMode(mode).foreachBatch(materialize_and_handle)
    with temporary_settings(rows.sparkSession, STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_parquet_append(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append all currently available rows to a Parquet table, exactly once."""
    writer = rows.writeStream.format("parquet")
    with temporary_settings(rows.sparkSession, STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**AVAILABLE_NOW)
            .start(path)
        )


def read_state(spark: SparkSession, checkpoint: str, **options: str) -> DataFrame:
    """Read the state store rows of a query's last stateful operator, as of its latest batch."""
    reader = (
        clone_session(spark, STATE_SETTINGS)
        .read.format("statestore")
        .options(**options)
    )
    return rebind_to_session(reader.load(checkpoint).select("value.*"), spark)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _split_into_deliveries(
    rows: DataFrame, order_by: str, count: int, plan: SnapshotTable
) -> tuple[list[DataFrame], int]:
    """Split rows into ranges of a numeric or timestamp column; also return the total row count.

    The bounds are approximate, so they are persisted in ``plan`` for a resumed run to reuse.
    """
    fractions = [index / count for index in range(count)]
    approx_bounds = percentile_approx(col(order_by).cast("long"), fractions, 100)
    plan.publish(
        rows.select(F.count("*").alias("rows"), approx_bounds.alias("bounds")),
        version=0,
    )
    row_count, quantiles = plan.read().first()

    data_type = rows.schema[order_by].dataType
    bounds = [lit(bound).cast(data_type) for bound in sorted(set(quantiles or ()))[1:]]
    deliveries = []
    for lower, upper in pairwise([None, *bounds, None]):
        delivery = rows if lower is None else rows.filter(col(order_by) >= lower)
        deliveries.append(
            delivery if upper is None else delivery.filter(col(order_by) < upper)
        )
    return deliveries, row_count


def _choose_state_partitions(spark: SparkSession, rows: int) -> int:
    """Choose a partition count from the row count. Even empty partitions commit on every batch."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(rows // ROWS_PER_STATE_PARTITION + 1, shuffle_partitions)


def replay_files(
    rows: DataFrame,
    order_by: str,
    folder: str,
    land: Callable[[DataFrame, str], object],
    start: Callable[[str], Sequence[StreamingQuery]],
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay all rows through a streaming job as file deliveries, ascending by ``order_by``.

    ``land`` writes a delivery to a subfolder of the landing folder, which is passed to ``start``.
    The job is started for each delivery and stops once it has caught up, like a scheduled
    stream. Marker files in ``folder`` track progress, so an interrupted replay can resume.
    """
    spark = rows.sparkSession
    plan = SnapshotTable(spark, f"{folder}/deliveries")
    delivery_dfs, row_count = _split_into_deliveries(rows, order_by, deliveries, plan)
    for delivery_number, delivery_df in enumerate(delivery_dfs, 1):
        settings = {
            "spark.sql.shuffle.partitions": _choose_state_partitions(spark, row_count),
            # Results finalized by the watermark can wait for the next delivery, if there is one.
            "spark.sql.streaming.noDataMicroBatches.enabled": delivery_number
            == len(delivery_dfs),
        }
        delivery_path = f"{folder}/landing/delivery={delivery_number}"
        if is_finished(spark, delivery_path, _PROCESSED):
            continue
        if not is_finished(spark, delivery_path, _LANDED):
            land(delivery_df, delivery_path)
            mark_finished(spark, delivery_path, _LANDED)
        with temporary_settings(spark, settings):
            queries = start(f"{folder}/landing")
        await_all(queries)
        mark_finished(spark, delivery_path, _PROCESSED)
        logger.info(
            "processed delivery %d of %d in %s",
            delivery_number,
            len(delivery_dfs),
            folder,
        )


def replay(
    rows: DataFrame,
    order_by: str,
    folder: str,
    start: QueryStarter,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Run :func:`replay_files` with Parquet files, for a job that takes a stream and ``folder``."""

    def start_queries(landing: str) -> Sequence[StreamingQuery]:
        reader = build_file_stream_reader(rows.sparkSession, rows.schema)
        return start(reader.parquet(landing, recursiveFileLookup=True), folder=folder)

    replay_files(rows, order_by, folder, write_table, start_queries, deliveries)
