"""Maintain an SCD Type 2 history of flight records, with a validity period for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.functions.text import or_empty
from skyledger.operators.joins import join_lookup
from skyledger.operators.messages import IS_WITHDRAWAL, MESSAGE_ORDER
from skyledger.operators.sequences import build_scd2_history
from skyledger.sinks.tables import AppendTable, UpsertTable
from skyledger.sources.tables import read_table
from skyledger.workspace import new_scratch_path

TRACKED_TEXT_COLUMNS = ("tail_number", "actual_departure", "actual_arrival")


def build_version_history(messages: DataFrame) -> DataFrame:
    """Return one version for each flight's first message and for every later state change."""
    states = messages.select(
        "flight_id",
        *MESSAGE_ORDER,
        expr(IS_WITHDRAWAL).alias("withdrawn"),
        *map(or_empty, TRACKED_TEXT_COLUMNS),
    )
    tracked_columns = ["withdrawn", *TRACKED_TEXT_COLUMNS]
    return build_scd2_history(
        states.distinct(), "flight_id", *MESSAGE_ORDER, tracked_columns
    )


def update_history(messages: DataFrame, folder: str) -> DataFrame:
    """Merge new messages into the history stored in ``folder`` and return the full history.

    A late-arriving message can split a validity period or turn an earlier no-op into a change, so
    all messages are logged. Only flights with new messages are rebuilt from the log and upserted.
    Each history write records the last log version it includes, so versions left unprocessed by
    an interrupted run are picked up by the next run.
    """
    spark = messages.sparkSession
    message_log = AppendTable(spark, f"{folder}/messages")
    history = UpsertTable(spark, f"{folder}/history", ["flight_id"])
    log_version = message_log.append(
        messages.select("flight_id", *MESSAGE_ORDER, "kind", *TRACKED_TEXT_COLUMNS)
    )

    applied_version = history.latest_version()
    if applied_version < 0:
        history.create(build_version_history(message_log.read()), log_version)
    else:
        updated_ids = (
            message_log.read_versions(*range(applied_version + 1, log_version + 1))
            .select("flight_id")
            .distinct()
        )
        messages_to_replay = join_lookup(
            message_log.read(), updated_ids, ["flight_id"], "left_semi"
        )
        history.upsert(build_version_history(messages_to_replay), log_version)
        history.compact_if_large()
    return history.read()


def flight_record_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store every version of each flight record with its validity period."""
    output = output or new_scratch_path(spark, "flight_record_history")
    return update_history(read_table(spark, tables, "flight_updates"), output)
