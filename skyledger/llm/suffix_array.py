"""Generalized suffix array and longest common prefix (LCP) array, built with sorts and joins.

The input has one row ``(doc, pos, rest, rank)`` per symbol: ``rank`` is a non-negative symbol id,
and ``rest`` is the length of the suffix from that symbol to the end of its sequence. A document
may contain several sequences. Other columns are passed through.

Prefix doubling (Manber and Myers) ranks every suffix by its first 1, 2, 4, ... symbols. Fully
ranked sequences skip later iterations, so a long sequence adds no passes over the short ones. Keys
are deduplicated before each sort, and no step groups more than one document's symbols together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from skyledger.llm.staging import Store
from skyledger.operators.joins import HotKeys, salted_join

_END = -1
# monotonically_increasing_id() stores the partition id above this many low-order bits.
SLICE_BITS = 33


def with_ordered_id(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Add ids that increase in sort order and are consecutive within each partition.

    Materialize the result to keep the ids stable.
    """
    return df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())


@dataclass(frozen=True)
class Suffixes:
    """Ranked suffixes. In ``levels[k]``, ``rank`` orders them by their first ``2**k`` symbols."""

    levels: list[DataFrame]
    store: Store

    @classmethod
    def ranked(cls, symbols: DataFrame, store: Store) -> Suffixes:
        """Rank suffixes by prefix doubling until the prefix covers the longest sequence."""
        doc_window = Window.partitionBy("doc").orderBy("pos")
        seq_window = Window.partitionBy("doc", col("pos") + col("rest"))

        def with_next_rank(df: DataFrame, width: int) -> DataFrame:
            next_rank = when(col("rest") > width, lead("rank", width).over(doc_window))
            return store(df.withColumn("ahead", next_rank.otherwise(_END)))

        initial_cols = {
            "length": F.max("rest").over(seq_window),
            "ranks": F.array("rank"),
        }
        levels = [
            with_next_rank(symbols.repartition("doc").withColumns(initial_cols), 1)
        ]
        max_length = levels[0].agg(F.max("length")).first()[0] or 0
        hot_keys, width = None, 1
        while width < max_length:
            rank_cols = ["rank", "ahead"]
            active = levels[-1].filter(col("length") > width)
            # Longer prefixes are no more frequent than shorter ones, so skew cannot reappear.
            if hot_keys is None or hot_keys.total_lanes:
                hot_keys = HotKeys.of(active, rank_cols)
            new_ranks = store(
                with_ordered_id(
                    active.select(*rank_cols).distinct(), rank_cols, "doubled"
                )
            )
            ranks = when(col("rest") > width, concat("ranks", F.array("doubled")))
            reranked = salted_join(
                active, new_ranks, rank_cols, hot=hot_keys
            ).withColumns({"rank": col("doubled"), "ranks": ranks})
            width *= 2
            levels.append(with_next_rank(reranked.drop("doubled"), width))
        return cls(levels, store)

    @property
    def rows(self) -> DataFrame:
        """All suffixes with ``ranks``, an array that serves as their lexicographic sort key."""
        fully_ranked = [
            level.filter(col("rest").between(2**power // 2 + 1, 2**power))
            for power, level in enumerate(self.levels)
        ]
        return reduce(DataFrame.unionByName, fully_ranked).drop(
            "rank", "ahead", "length"
        )

    def array(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return ``(place, doc, pos, rest, lcp, *carry)`` for the first occurrence of each suffix.

        ``place`` increases in suffix order, and ``lcp`` is the length of the prefix shared with
        the previous suffix. The ``carry`` columns must be equal for equal suffixes.
        """
        first_occurrences = (
            self.rows.groupBy("ranks", "rest", *carry)
            .agg(F.min(struct("doc", "pos")).alias("first"))
            .select("ranks", "first.*", "rest", *carry)
        )
        pairs = _with_previous(
            self.store(with_ordered_id(first_occurrences, ["ranks"], "place"))
        )
        matching_levels = (
            "size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), same -> same))"
        )
        power = f"if(other_ranks IS NULL, 0, {matching_levels})"
        pairs = pairs.withColumn("lcp", expr(f"int(shiftleft(1L, {power}) div 2)"))
        lcp_df = self._extended(self.store(pairs.drop("ranks", "other_ranks")))
        return lcp_df.select("place", "doc", "pos", "rest", "lcp", *carry)

    def _extended(self, pairs: DataFrame) -> DataFrame:
        """Extend each ``lcp`` from its highest bit to its exact value, one lower bit at a time."""
        can_extend = expr("lcp > 1 AND lcp < least(rest, other_rest)")
        candidates = pairs.filter(can_extend)
        max_lcp = candidates.agg(F.max("lcp")).first()[0] or 1
        for power in reversed(range(max_lcp.bit_length() - 1)):
            level = self.levels[power].filter(col("rest") >= 2**power)
            for side in ("", "other_"):
                ranks = level.selectExpr(
                    "doc AS at_doc", "pos AS at_pos", f"rank AS {side}rank"
                )
                join_condition = expr(
                    f"at_doc = {side}doc AND at_pos = {side}pos + lcp"
                )
                candidates = candidates.join(ranks, join_condition, "left").drop(
                    "at_doc", "at_pos"
                )
            extended_lcp = expr(f"lcp + if(rank = other_rank, {2**power}, 0)")
            candidates = candidates.withColumn("lcp", extended_lcp).drop(
                "rank", "other_rank"
            )
        return pairs.filter(~can_extend).unionByName(self.store(candidates))


def _with_previous(sorted_suffixes: DataFrame) -> DataFrame:
    """Add the previous suffix as ``other_*`` columns.

    A lookup table with one row per partition links suffixes across partition boundaries.
    """
    boundaries = (
        sorted_suffixes.groupBy(shiftright("place", SLICE_BITS))
        .agg(F.min("place").alias("place"), F.max("place").alias("last"))
        .select("place", lag("last").over(Window.orderBy("place")).alias("bridge"))
    )
    previous = sorted_suffixes.select(
        [
            col(name).alias(f"other_{name}")
            for name in ("place", "doc", "pos", "rest", "ranks")
        ]
    )
    return (
        sorted_suffixes.join(broadcast(boundaries), "place", "left")
        .join(previous, expr("other_place = coalesce(bridge, place - 1)"), "left")
        .drop("bridge", "other_place")
    )
