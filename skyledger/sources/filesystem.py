"""File listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this file into an output folder after all of the data has been committed.
SUCCESS_MARKER = "_SUCCESS"
# Writer options that explicitly enable the marker, since some clusters disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_finished(spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER) -> bool:
    """Return whether the folder contains the given completion marker."""
    filesystem, marker_path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    return filesystem.exists(marker_path)


def mark_finished(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file in ``folder``. Readers ignore names starting with ``_``."""
    filesystem, marker_path = resolve_hadoop_path(spark, f"{folder}/{marker}")
    filesystem.create(marker_path).close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    filesystem, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path)) as stream:
        stream.write(text.encode())
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's file and subfolder names, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Join the paths into one string in the JVM to avoid a Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of all files at or under ``paths``."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )
