"""Lookup joins that handle large lookup tables and skewed join keys.

A lookup table is broadcast only after its size has been measured. Above the broadcast limit both
sides are shuffled, and each key with too many rows for one task is split across salt buckets.
Spark's built-in skew join optimization is not enough here: it is skipped when one side has just
been aggregated on the join key, as lookup tables usually are, or when the next operator could
reuse the partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from skyledger.operators.sieve import BloomFilter
from skyledger.workspace import checkpoint, checkpoint_and_measure

logger = logging.getLogger(__name__)

BROADCAST_BYTES_SETTING = "spark.skyledger.maxBroadcastBytes"
ROWS_PER_TASK_SETTING = "spark.skyledger.rowsPerTask"
DEFAULT_BROADCAST_BYTES = 64 << 20
DEFAULT_ROWS_PER_TASK = 2_000_000

# Only the 10,000 hottest keys are salted. Any other key holds less than 1/10,000 of the rows,
# as does each salt bucket of a key that is split 10,000 ways.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000
SALT_COLUMN = "_lane"
# Expected sample count for a key that exactly fills a task; estimates its size to about 10%.
_SAMPLED_PER_TASK = 100
_BYTES_PER_VALUE = 16


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key to send to a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the uncompressed size of ``df`` and return whether it fits the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    values = ", ".join(f"string(`{name}`)" for name in df.columns)
    row_bytes = (
        f"octet_length(concat_ws('', {values})) + {_BYTES_PER_VALUE * len(df.columns)}"
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= max_bytes


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table. ``lanes`` holds each key's hash and its number of salt buckets."""

    keys: Sequence[str]
    lanes: DataFrame
    total_lanes: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        power: int = 1,
        limit: int | None = None,
    ) -> HotKeys:
        """Detect hot keys, weighting each key by its row count raised to ``power``.

        Only the key columns are read. Counts are estimated from a sample just large enough to
        detect every hot key, so the shuffle is minimal. The estimates affect partitioning only,
        never the result. ``limit`` is the maximum weight per salt bucket and defaults to the
        session's rows per task.
        """
        limit = limit or rows_per_task(df.sparkSession)
        fraction = min(1.0, _SAMPLED_PER_TASK / limit ** (1 / power))
        num_buckets_sql = f"int(least(ceil(pow(count(*) / {fraction:e}, {power}) / {limit}), {MAX_SALT_BUCKETS}))"
        bucket_counts, metrics = checkpoint_and_measure(
            df.select(xxhash64(*keys).alias("_key_hash"))
            .sample(fraction, seed=0)
            .groupBy("_key_hash")
            .agg(expr(num_buckets_sql).alias("_lanes"))
            .filter("_lanes > 1")
            .orderBy(desc("_lanes"), "_key_hash")
            .limit(MAX_HOT_KEYS),
            total="coalesce(sum(_lanes), 0)",
        )
        return cls(keys, bucket_counts, metrics["total"])

    def flag(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column that is true for rows with a hot key."""
        return (
            self._with_lanes(df)
            .withColumn(output_col, isnotnull("_lanes"))
            .drop("_lanes")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all remaining rows."""
        flagged_df = self.flag(df, "_heavy")
        return tuple(
            flagged_df.filter(condition).drop("_heavy")
            for condition in ("_heavy", "NOT _heavy")
        )

    def scatter(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the column ``by``.

        By default the salt is derived from the input partition ID, which is stable across task
        retries and, unlike a hash, also separates exact duplicates.
        """
        salt_source = spark_partition_id() if by is None else F.hash(by)
        salt = pmod(salt_source, coalesce("_lanes", lit(1)))
        return self._with_lanes(df).withColumn(SALT_COLUMN, salt).drop("_lanes")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        salt = expr("explode(sequence(0, coalesce(_lanes, 1) - 1))")
        return self._with_lanes(lookup).withColumn(SALT_COLUMN, salt).drop("_lanes")

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if not self.total_lanes:
            return df.withColumn("_lanes", lit(None).cast("int"))
        join_condition = xxhash64(*self.keys) == col("_key_hash")
        return df.join(broadcast(self.lanes), join_condition, "left").drop("_key_hash")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` to spread each across several tasks.

    Pass ``hot`` if the hot keys can be computed from a table that is cheaper to read than ``df``.
    """
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    hot = hot or HotKeys.of(df, keys)
    if not hot.total_lanes:
        return df.join(lookup, list(keys), how)
    return (
        hot.scatter(df)
        .join(hot.replicate(lookup), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    reused: bool = False,
) -> DataFrame:
    """Run a salted join for a ``lookup`` that matches few rows, shuffling only Bloom filter hits.

    Set ``reused`` if several actions will read the result. The candidate rows are then joined
    once and checkpointed, which saves each action the shuffle and one of two scans of ``df``.
    """
    candidates, unmatched_df = BloomFilter.of(lookup, keys).split(df)
    if how in ("left_semi", "left_anti"):
        # Use a left join because Spark would push a semi or anti join below the Bloom filter.
        lookup_keys = lookup.select(*keys, lit(True).alias("_found")).distinct()
        flagged_df = salted_join(candidates, lookup_keys, keys, "left", hot)
        joined_df = flagged_df.filter(isnull("_found") == (how == "left_anti")).drop(
            "_found"
        )
    else:
        joined_df = salted_join(candidates, lookup, keys, how, hot)
    if reused:
        joined_df = checkpoint(joined_df)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def pairing_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Run a many-to-many inner join, aliasing ``left`` as ``a`` and ``right`` as ``b``.

    The cost is dominated by the output size, which Spark cannot predict from the input size.
    Keys that would produce too many pairs for one task are salted on ``by``, a column that
    distinguishes the key's ``right`` rows.
    """
    hot = HotKeys.of(left, keys, power=2)
    if hot.total_lanes:
        keys = [*keys, SALT_COLUMN]
        shuffle_partitions = int(
            left.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(shuffle_partitions, min(hot.total_lanes, MAX_SALT_BUCKETS))
        left = hot.replicate(left).repartition(num_partitions, *keys)
        right = hot.scatter(right, by).repartition(num_partitions, *keys)
    return left.alias("a").join(right.alias("b"), list(keys))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sparse: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Run an equi-join, broadcasting ``lookup`` if it is small enough and salting otherwise.

    As in any join, null keys never match and duplicate keys multiply rows. Only join types that
    evaluate each left row independently can be salted, so only those are supported. The size
    check scans ``lookup`` and salting scans ``df``, so checkpoint inputs that are expensive to
    compute. Set ``sparse`` if few rows will match, to keep the rest out of the shuffle;
    ``reused`` is then forwarded to :func:`sparse_join`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    logger.info(
        "the lookup on %s is too large to broadcast and is shuffled", ", ".join(keys)
    )
    if sparse:
        return sparse_join(df, lookup, keys, how, reused=reused)
    return salted_join(df, lookup, keys, how)
