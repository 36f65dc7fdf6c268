"""Typo correction for a list of names, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger.workspace import checkpoint_and_measure


def correct_typos(names: DataFrame, dominance: int, min_length: int = 5) -> DataFrame:
    """Map each of the distinct ``(name, uses, label)`` rows to its canonical ``label``.

    Uses symmetric delete matching: two names are one edit apart (a character deleted, inserted,
    substituted or moved) if deleting at most one character from each makes them equal. Names are
    grouped by these deletion variants, and each is compared only with the most frequent name
    across its groups. It is corrected to that name if the latter is at least ``dominance`` times
    as frequent. Names shorter than ``min_length`` are left unchanged, since short names are often
    one edit apart by chance.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2")
    positions = (
        f"explode(sequence(0, if(length(name) < {min_length}, 0, length(name))))"
    )
    variant_hash = "xxhash64(if(at = 0, name, overlay(name PLACING '' FROM at FOR 1)))"
    sort_key = expr("struct(-uses AS rank, name, label)")
    is_typo = expr(f"-best.rank >= {dominance} * uses AND length(name) >= {min_length}")
    # Partition size is bounded: each name is at most one character longer than the shared variant.
    pointers = (
        names.withColumn("at", expr(positions))
        .withColumn(
            "best", F.min(sort_key).over(Window.partitionBy(expr(variant_hash)))
        )
        .groupBy("name", "uses", "label")
        .agg(F.min("best").alias("best"))
        .withColumn("moved", is_typo)
        .selectExpr(
            "name",
            "if(moved, best.name, name) AS goal",
            "if(moved, best.label, label) AS label",
            "moved",
        )
    )
    # A correction target may itself be corrected, so resolve the chains by pointer jumping.
    while True:
        pointers, metrics = checkpoint_and_measure(pointers, moved="count_if(moved)")
        if not metrics["moved"]:
            return pointers.select("name", "label")
        next_hops = pointers.selectExpr("name AS goal", "goal AS further", "label")
        pointers = (
            pointers.select("name", "goal")
            .join(next_hops, "goal")
            .selectExpr("name", "further AS goal", "label", "further <> goal AS moved")
        )
