"""Tests for crash-safe tables, the shared folder and session helpers."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from skyledger import workspace
from skyledger.operators.joins import BROADCAST_BYTES_SETTING
from skyledger.operators.sieve import BLOOM_FILTER_WORDS_SETTING
from skyledger.session import run_concurrently, temporary_settings, clone_session
from skyledger.sinks.ranged_tables import RangePartitionedUpsertTable
from skyledger.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from tests.builders import rows_of


def make_failing_df(spark):
    return spark.range(8, numPartitions=8).selectExpr(
        "if(id < 7, id, raise_error('stop')) AS id"
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="stop"):
        table.publish(make_failing_df(spark))
    assert rows_of(SnapshotTable(spark, str(tmp_path)).read()) == [(0,), (1,)]


def test_uncommitted_append_is_ignored_then_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(1))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(90, 99).write.options(**no_marker_options).parquet(
        f"{tmp_path}/0000000001"
    )
    assert rows_of(table.read()) == [(0,)]
    table.append(spark.range(1, 3))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]


def test_versioned_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2), version=4)
    table.append(spark.range(2), version=4)
    assert table.versions() == [4]
    assert table.read().count() == 2


def test_success_marker_is_written_even_when_disabled_in_config(spark, tmp_path):
    session = clone_session(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    )
    table = SnapshotTable(session, str(tmp_path))
    table.publish(session.range(2))
    assert table.read().count() == 2


def test_missing_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert AppendTable(spark, f"{tmp_path}/none", "id long").read().collect() == []
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, f"{tmp_path}/none").read()


def test_upserts_and_deletes_persist_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    changes = [{"a": 1, "b": 1}, {"a": None}, {"b": None, "c": 3}, {"a": 4}, {}]
    for version, change in enumerate(changes):
        df = spark.createDataFrame(list(change.items()), "key string, value int")
        table.upsert(df, version, delete_when="value IS NULL")
        expected = {
            key: value for key, value in {**expected, **change}.items() if value
        }
        assert dict(table.read().collect()) == expected
    assert SnapshotTable(spark, f"{tmp_path}/snapshots").versions() == [1, 3]


def test_compacts_when_changes_exceed_bloom_filter_capacity(spark, tmp_path):
    session = clone_session(spark, {BLOOM_FILTER_WORDS_SETTING: 5})
    table = UpsertTable(session, str(tmp_path), ["id"])
    table.create(session.range(500).selectExpr("id", "0 AS size"))
    for size in (10, 100):
        table.upsert(session.range(size).selectExpr("id", f"{size} AS size"))
        table.compact_if_large()
    assert SnapshotTable(spark, f"{tmp_path}/snapshots").versions() == [0, 2]
    assert rows_of(table.read().groupBy("size").count()) == [(0, 400), (100, 100)]


def test_compacted_appends_are_read_once_from_one_folder(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for i in range(4):
        table.append(spark.range(i, i + 1))
        if i == 2:
            table.bundle()
    assert rows_of(table.read()) == [(0,), (1,), (2,), (3,)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_rewrites_only_changed_ranges_and_handles_emptied_range(
    cramped, tmp_path
):
    table = RangePartitionedUpsertTable(cramped, str(tmp_path), "id")
    table.create(cramped.range(40_000).selectExpr("id", "'old' AS value"))
    changes = cramped.range(-5, 9000).selectExpr("id", "'new' AS value")
    table.upsert(changes, delete_when="id < 8990")
    table.compact()

    reopened = RangePartitionedUpsertTable(cramped, str(tmp_path), "id")
    assert rows_of(reopened.read().groupBy("value").count()) == [
        ("new", 10),
        ("old", 31_000),
    ]
    assert cramped.read.parquet(f"{tmp_path}/snapshots/0000000001").count() < 8000


def test_scratch_folder_uses_configured_path_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    session = Mock(wraps=spark, conf=Mock(get=Mock(return_value=str(tmp_path))))
    session.configure_mock(sparkContext=spark.sparkContext, _jvm=spark._jvm)
    (tmp_path / "kept").write_text("")
    with workspace.scratch_folder(session, "trial") as folder:
        scratch_path = Path(urlparse(folder).path)
        assert scratch_path.is_dir() and scratch_path.is_relative_to(tmp_path)
    assert not scratch_path.exists() and (tmp_path / "kept").exists()


def test_cluster_without_shared_folder_raises():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_settings_do_not_leak_into_caller_session(spark):
    original_settings = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    clone_session(spark, overrides)
    with pytest.raises(ZeroDivisionError), temporary_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_settings


def test_cloned_session_inherits_runtime_settings(spark, cramped):
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    assert spark.conf.get("spark.executor.memory") == "3g"
    timezone_key = "spark.sql.session.timeZone"
    assert clone_session(spark, {}).conf.get(timezone_key) == spark.conf.get(
        timezone_key
    )
    assert clone_session(cramped, {}).conf.get(BROADCAST_BYTES_SETTING) == "-1"


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
