"""Helpers for Spark session creation, per-job configuration and concurrent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Result = TypeVar("Result")
Settings = Mapping[str, str | int | bool]

DEFAULT_SETTINGS: Settings = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Spark's default of 100 makes streaming and iterative jobs repeatedly recompile the same code.
    "spark.sql.codegen.cache.maxEntries": 1000,
    # The JVM won't JIT-compile larger methods, so they are slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    "spark.ui.enabled": False,
}
_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("skyledger")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Settings) -> SparkSession:
    """Clone the session and override its SQL settings, leaving the original unchanged."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # A builder may have added application-level settings, which cannot be set at runtime.
        with suppress(AnalysisException):
            clone.conf.set(name, value)
    for name, value in settings.items():
        clone.conf.set(name, value)
    return clone


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session of the same application.

    A union belongs to the session of its first input, and an empty input is optimized away.
    """
    if df.sparkSession is spark:
        return df
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    return spark.range(0).limit(0).select(*columns).union(df)


@contextmanager
def temporary_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit.

    The block holds a lock so that one thread cannot restore another thread's temporary values.
    """
    with _SETTINGS_LOCK:
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
