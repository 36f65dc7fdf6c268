"""Test distributed operators against plain Python reference implementations on skewed inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, expr, floor, spark_partition_id

from skyledger.operators import intervals, joins, sequences
from skyledger.operators.iteration import passes
from skyledger.operators.partitioning import repartition_for_write
from skyledger.operators.quantiles import with_percentiles
from skyledger.operators.ranking import number_rows
from skyledger.operators.spelling import correct_typos
from skyledger.session import clone_session
from tests.builders import rows_of

KEYS = ["hot"] * 4 + ["a", "b", "c"]


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.mark.parametrize("sparse", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cramped, chance, how, sparse):
    facts = [(chance.choice([*KEYS, None, None]), n % 3) for n in range(3000)]
    facts_df = cramped.createDataFrame(facts, "key string, n int")
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    lookup_df = cramped.createDataFrame(lookup_rows, "key string, value int")
    joined_df = joins.join_lookup(facts_df, lookup_df, ["key"], how, sparse)
    assert rows_of(joined_df) == rows_of(facts_df.join(lookup_df, "key", how))


def test_duplicate_hot_key_rows_are_spread_across_partitions(cramped):
    df = cramped.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = joins.join_lookup(df, df.distinct(), ["key"])
    partition_counts = (
        joined_df.filter("key = 0").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 4000
    assert max(row["count"] for row in partition_counts) <= 1500


def test_pairing_join_spreads_hot_key_across_partitions(spark):
    session = clone_session(spark, {joins.ROWS_PER_TASK_SETTING: 500})
    df = session.range(300, numPartitions=1).selectExpr(
        "if(id < 100, 0, id) AS key", "id"
    )
    pairs_df = joins.pairing_join(df, df, ["key"], by="id")
    partition_counts = pairs_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) <= 3000
    assert rows_of(pairs_df.select("key", "a.id", "b.id")) == rows_of(
        df.join(df, "key")
    )


def test_broadcasting_depends_on_uncompressed_bytes(spark):
    session = clone_session(spark, {joins.BROADCAST_BYTES_SETTING: 100_000})
    assert joins.fits_broadcast(
        session.range(100).selectExpr("repeat('x', 10) AS text")
    )
    assert not joins.fits_broadcast(
        session.range(100).selectExpr("repeat('x', 2000) AS text")
    )
    assert not joins.fits_broadcast(
        session.range(100_000).selectExpr("string(NULL) AS text")
    )


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="unsupported join type"):
        joins.join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_repartition_for_write_shuffles_only_unclustered_rows(cramped):
    df = cramped.range(3200, numPartitions=32)
    assert repartition_for_write(df, expr("id div 150")) is df

    partition_key = expr("if(id % 3 = 0, -1, id % 20)")
    result_df = repartition_for_write(df, partition_key)
    files = (
        result_df.groupBy(partition_key.alias("folder"), spark_partition_id())
        .count()
        .collect()
    )
    files_per_partition = Counter(file.folder for file in files)
    assert files_per_partition.pop(-1) > 1 and set(files_per_partition.values()) == {1}
    assert rows_of(result_df) == rows_of(df)


def test_rows_are_numbered_across_partitions(cramped, chance):
    values = [
        (chance.choice([*KEYS, None]), n) for n in chance.sample(range(10_000), 600)
    ]
    df = cramped.createDataFrame(values, "key string, n int")

    global_ranks = number_rows(df, [desc("n")]).collect()
    assert [row.place for row in global_ranks] == list(range(1, 601))
    assert [row.n for row in global_ranks] == sorted(
        (n for _, n in values), reverse=True
    )

    group_ranks = number_rows(df, ["n"], within=["key"]).collect()
    assert len(group_ranks) == 600
    for row in group_ranks:
        assert row.place == sum(key == row.key and n <= row.n for key, n in values)


def test_percentiles_use_nearest_rank(spark, chance):
    sizes = (1, 2, 10, 100, 101)
    samples = {size: sorted(chance.choices(range(-20, 20), k=size)) for size in sizes}
    value_counts = [
        (size, *item) for size in samples for item in Counter(samples[size]).items()
    ]
    histogram = spark.createDataFrame(value_counts, "size int, value int, n long")
    result_df = with_percentiles(
        histogram, ["size"], "value", "n", {"p50": 50, "p99": 99}
    )
    assert rows_of(result_df.select("size", "p50", "p99").distinct()) == [
        (size, values[(50 * size - 1) // 100], values[(99 * size - 1) // 100])
        for size, values in samples.items()
    ]


def test_previous_row_is_found_within_and_across_buckets(cramped, chance):
    values = [
        (chance.choice(KEYS), ts) for ts in chance.sample(range(-1000, 1000), 300)
    ]
    df = cramped.createDataFrame(values, "key string, at int")
    lagged_df = sequences.with_previous(df, "key", ["at"], floor(col("at") / 25))
    assert rows_of(lagged_df.select("key", "at", "previous.at")) == [
        (key, ts, prev_ts if prev_key == key else None)
        for (prev_key, prev_ts), (key, ts) in pairwise([(None, None), *sorted(values)])
    ]


def test_running_max_is_carried_across_partitions(cramped, chance):
    values = [i + chance.randrange(200) for i in range(400)]
    df = cramped.createDataFrame(list(enumerate(values)), "at int, value int")
    result_df = sequences.with_running_max(df, ["at"], "value", "greatest")
    assert [running_max for *_, running_max in rows_of(result_df)] == list(
        accumulate(values, max)
    )


def test_scd2_history_merges_unchanged_state_across_partitions(cramped):
    states = ["a"] * 300 + ["b"] + ["a"] * 2 + ["c"] * 200
    events = [("hot", i // 2, i, state) for i, state in enumerate(states)] + [
        ("z", 0, 0, "c")
    ]
    df = cramped.createDataFrame(events, "key string, time int, nth int, value string")
    assert rows_of(
        sequences.build_scd2_history(df, "key", "time", "nth", ["value"])
    ) == [
        ("hot", 1, "a", 0, 150),
        ("hot", 2, "b", 150, 150),
        ("hot", 3, "a", 150, 151),
        ("hot", 4, "c", 151, None),
        ("z", 1, "c", 0, None),
    ]


@pytest.mark.parametrize("reach", [0, 3599, 200_000])
def test_forward_sums_cross_midnight(spark, chance, reach):
    event_times = {
        (chance.choice(KEYS), chance.randrange(-200_000, 200_000, 600))
        for _ in range(400)
    }
    values = [(key, ts, chance.randint(1, 3)) for key, ts in sorted(event_times)]
    df = spark.createDataFrame(values, "key string, at long, n long")
    assert rows_of(
        intervals.with_forward_sum(df, ["key"], "at", "n", reach, "total")
    ) == [
        (
            key,
            ts,
            n,
            sum(
                m
                for other_key, t, m in values
                if other_key == key and ts <= t <= ts + reach
            ),
        )
        for key, ts, n in values
    ]


def test_overlaps_match_brute_force(cramped, chance):
    starts = [chance.randrange(-50_000, 50_000, 900) for _ in range(200)]
    periods = [
        (
            chance.choice(KEYS),
            period_id,
            start,
            start + chance.choice([0, 1, 900, 3600, 20_000]),
        )
        for period_id, start in enumerate(starts)
    ]
    df = cramped.createDataFrame(periods, "key string, id int, start long, end long")
    assert rows_of(intervals.overlapping_periods(df, "key")) == sorted(
        (a[0], a[1], b[1], overlap)
        for a, b in combinations(periods, 2)
        if a[0] == b[0] and (overlap := min(a[3], b[3]) - max(a[2], b[2])) > 0
    )


@pytest.mark.parametrize("reach", [0, 8100])
@pytest.mark.parametrize("crowded_from", [1, 200, 10_000])
def test_pair_counts_match_brute_force(cramped, chance, reach, crowded_from):
    session = clone_session(cramped, {joins.ROWS_PER_TASK_SETTING: crowded_from})
    positions = {
        (
            chance.choice(KEYS),
            chance.randrange(-15_000, 15_000, 20),
            chance.randrange(12),
        )
        for _ in range(1500)
    }
    weights = [(1, 0), (0, 1), (3, 0), (0, 2), (2, 5)]
    events = [(*position, *chance.choice(weights)) for position in sorted(positions)]
    pair_counts, below_counts = Counter(), Counter()
    for key, x, y, probes, _ in events:
        for point_key, point_x, point_y, _, points in events:
            if point_key == key and x <= point_x <= x + reach:
                pair_counts[key] += probes * points
                below_counts[key] += probes * points * (point_y < y)

    df = session.createDataFrame(
        events, "key string, x long, y long, probes long, points long"
    )
    assert rows_of(intervals.count_pairs_in_range(df, ["key"], reach)) == sorted(
        (key, pair_counts[key], below_counts[key]) for key in +pair_counts
    )


def test_typos_are_corrected_only_to_much_more_frequent_names(spark):
    frequencies = {
        **{"NORDWIND": 90, "NORDWND": 20, "NRDWND": 2, "NORDWIMD": 1, "NODRWIND": 1},
        **{"SUEDWIND": 10, "SUEDWAND": 8, "ATR": 50, "ATP": 1},
    }
    names = [(name, count, name.title()) for name, count in frequencies.items()]
    df = spark.createDataFrame(names, "name string, uses long, label string")
    corrected_df = correct_typos(df, 3)
    assert dict(corrected_df.collect()) == {
        name: "Nordwind" if name.startswith("N") else name.title()
        for name in frequencies
    }


def test_exceeding_iteration_limit_raises():
    with pytest.raises(RuntimeError, match="trial did not converge in 3 passes"):
        list(passes("trial", limit=3))
