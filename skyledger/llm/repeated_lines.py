"""Deduplicate runs of lines across a corpus, keeping the first occurrence.

Lines are mapped to ids, and a suffix array is built over the id sequences. A unique line cannot be
part of a repeat, so it only acts as a sequence boundary. Suffixes that start with the same run are
adjacent in the array and form a longest common prefix (LCP) interval. The earliest occurrence is
kept and the rest are duplicates. Everything runs in the JVM, and only texts with lines to remove
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    expr,
    flatten,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.staging import Store, scratch_tables
from skyledger.llm.suffix_array import SLICE_BITS, Suffixes, with_ordered_id
from skyledger.operators.joins import HotKeys, sparse_join
from skyledger.workspace import checkpoint

_WHITESPACE = " \t\v\f\r"


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _document_key() -> Column:
    """Build a key that distinguishes documents sharing an id and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _find_repeated_lines(documents: DataFrame, store: Store) -> DataFrame:
    """Return ``(doc, pos, chars, rank)`` for lines that occur more than once."""
    line_keys = ["hash", "checksum", "chars"]
    lines = documents.select("doc", posexplode("lines")).select("doc", "pos", "col.*")
    repeated = lines.groupBy(*line_keys).count().filter("count > 1")
    line_ids = store(
        repeated.select(*line_keys, monotonically_increasing_id().alias("rank"))
    )
    return sparse_join(lines, line_ids, line_keys).select("doc", "pos", "chars", "rank")


def _build_line_sequences(
    lines: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Group adjacent repeated lines into sequences and add candidate run lengths for each line.

    ``shortest`` is the smallest run length that meets the thresholds. A run longer than
    ``longest`` would still meet them without its first line, so the next line covers it. Both are
    null if no run starting at the line qualifies.
    """
    doc_window = Window.partitionBy("doc").orderBy("pos")
    seq_window = Window.partitionBy("doc", "sequence")
    prefix_window = seq_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    sequenced = lines.withColumns(
        {
            "sequence": col("pos") - row_number().over(doc_window),
            "offset": F.sum("chars").over(running_window) - col("chars"),
        }
    )
    remaining_lines = F.max("pos").over(seq_window) + 1 - col("pos")
    remaining_chars = F.max(col("offset") + col("chars")).over(seq_window) - col(
        "offset"
    )
    # A line counted as zero characters has the same offset as the next, so count by position.
    prefix_lines = F.max("pos").over(prefix_window) + 1 - col("pos")
    shortest = greatest(prefix_lines, lit(min_lines)).cast("int")
    meets_minimum = (remaining_chars >= min_chars) & (remaining_lines >= min_lines)
    next_shortest = coalesce(lead("shortest").over(seq_window.orderBy("pos")), "rest")
    return (
        sequenced.withColumns(
            {"rest": remaining_lines, "shortest": when(meets_minimum, shortest)}
        )
        .withColumn(
            "longest", when(isnotnull("shortest"), greatest("shortest", next_shortest))
        )
        .withColumn("has_run", count("shortest").over(seq_window) > 0)
        .filter("has_run")
        .select("doc", "pos", "rest", "rank", "shortest", "longest")
    )


def _find_first_occurrences(suffix_array: DataFrame, store: Store) -> DataFrame:
    """Return ``(doc, pos, depth)`` for the earliest suffix of each LCP interval.

    At a given depth, a new interval starts wherever ``lcp < depth``. Intervals are first aggregated
    within each partition (``slice``) of the array. Only the first and last in a partition can cross
    its boundaries, so only those are merged afterwards. This supports intervals of any size.
    """
    runs = suffix_array.filter("shortest IS NOT NULL").select(
        "place",
        "lcp",
        struct("doc", "pos").alias("first"),
        shiftright("place", SLICE_BITS).alias("slice"),
        explode(sequence("shortest", "longest")).alias("depth"),
    )
    slice_window = Window.partitionBy("depth", "slice")
    start = F.max(expr("if(lcp < depth, place, NULL)")).over(
        slice_window.orderBy("place")
    )
    local_intervals = store(
        runs.withColumn("start", start)
        .groupBy("depth", "slice", "start")
        .agg(F.min("first").alias("first"))
        .withColumn(
            "is_whole",
            (col("start") < F.max("start").over(slice_window)).eqNullSafe(True),
        )
    )
    depth_window = Window.partitionBy("depth").orderBy(
        "slice", asc_nulls_first("start")
    )
    merged_intervals = (
        local_intervals.filter("NOT is_whole")
        .withColumn("start", F.max("start").over(depth_window))
        .groupBy("depth", "start")
        .agg(F.min("first").alias("first"))
    )
    complete_intervals = local_intervals.filter("is_whole").select(
        "depth", "start", "first"
    )
    return complete_intervals.union(merged_intervals).select("first.*", "depth")


def _find_duplicate_runs(
    suffixes: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return ``(doc, removed)`` with the sorted, merged ranges of duplicate lines per document.

    Extending a first occurrence gives another first occurrence, so the duplicates at a position
    are the runs shorter than its minimum first-occurrence depth.
    """
    min_depths = first_occurrences.groupBy("doc", "pos").agg(
        F.min("depth").alias("depth")
    )
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = preceding_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        suffixes.filter("shortest IS NOT NULL")
        .join(min_depths, ["doc", "pos"], "left")
        .filter("depth IS DISTINCT FROM shortest")
        .withColumn("stop", expr("pos + coalesce(depth - 1, longest)"))
        .withColumn("covered", F.max("stop").over(preceding_window))
        .withColumn(
            "start", expr("max(if(pos <= covered, NULL, pos))").over(running_window)
        )
        .groupBy("doc", "start")
        .agg(F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed"))
    )


def _remove_runs(df: DataFrame) -> DataFrame:
    starts = concat(array(lit(0)), col("removed.stop"))
    stops = concat(col("removed.start"), array(size("lines")))
    retained_runs = zip_with(
        starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
    )
    deduped_text = when(size("removed") > 0, array_join(flatten(retained_runs), "\n"))
    num_removed = aggregate(
        "removed", lit(0), lambda acc, run: acc + run["stop"] - run["start"]
    )
    return df.withColumns(
        {"lines": _split_lines(), "removed": ifnull("removed", array())}
    ).select(
        "doc_id",
        coalesce(deduped_text, "text").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        num_removed.cast("long").alias("n_removed_lines"),
        "removed",
    )


def remove_repeated_lines(
    docs: DataFrame, min_chars: int | None = None, min_lines: int = 1
) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence of each.

    Returns ``(doc_id, text, n_lines, n_removed_lines, removed)`` for every row of ``docs``.
    ``removed`` lists the maximal removed runs as zero-based, half-open ``(start, stop)`` ranges.

    A line is removed if it belongs to a run of at least ``min_lines`` consecutive lines, not all
    blank, that also starts earlier in the same document or in one with a smaller id. By default,
    a non-blank line of any length is therefore kept only at its first occurrence. A blank line
    (empty or ASCII whitespace only) is removed only as part of a run with repeated text.

    Set ``min_chars`` to preserve short repeats. A run, blank or not, must then have at least that
    many characters, counting one for each line ending.

    Lines are split on line feeds and compared by length and 96 bits of hash. Null text counts as
    one empty line and stays null. Null ids sort last, and texts sharing an id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if (min_chars is not None and min_chars < 1) or min_lines < 1:
        raise ValueError("a run has at least one line and one character")

    def fingerprint(line: Column) -> Column:
        chars = length(line) + 1
        if min_chars is None:
            chars = when(btrim(line, lit(_WHITESPACE)) == "", 0).otherwise(chars)
        return struct(
            xxhash64(line).alias("hash"),
            crc32(line).alias("checksum"),
            chars.alias("chars"),
        )

    keyed = docs.select("doc_id", "text", _document_key().alias("key"))
    with scratch_tables(docs.sparkSession, "repeated-lines") as store:
        hashed = store(
            keyed.select("key", transform(_split_lines(), fingerprint).alias("lines"))
        )
        documents = store(
            with_ordered_id(hashed.dropDuplicates(["key"]), ["key"], "doc")
        )
        symbols = _build_line_sequences(
            _find_repeated_lines(documents, store), min_chars or 1, min_lines
        )
        suffixes = Suffixes.ranked(symbols, store)
        first_occurrences = _find_first_occurrences(
            suffixes.array(carry=["shortest", "longest"]), store
        )
        duplicate_runs = _find_duplicate_runs(suffixes.rows, first_occurrences).join(
            documents, "doc"
        )
        duplicate_runs = checkpoint(duplicate_runs.select("key", "removed"))
        hot_keys = HotKeys.of(hashed, ["key"])
    return _remove_runs(sparse_join(keyed, duplicate_runs, ["key"], "left", hot_keys))
