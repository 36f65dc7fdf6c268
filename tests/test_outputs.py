"""Test the side outputs written by the loading and validation jobs."""

import math
from collections import Counter

from pyspark.sql.functions import col

from skyledger.operators.sampling import explode_copies, stratified_sample
from skyledger.plans.delays.backfill import average_delay_all_years
from skyledger.plans.loading.csv_tables import load_flights
from skyledger.plans.loading.sampling import sample_flight_file
from skyledger.plans.loading.short_lines import rejected_lines
from skyledger.plans.loading.timestamps import load_months, timed_flights
from skyledger.plans.quality.validation import validate_flights
from skyledger.sources.csv_files import read_lines
from skyledger.sources.tables import read_table
from tests.builders import airline, to_csv_line, flight, make_df, rows_of, write_tables
from tests.comparison import query


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_tables, tmp_path):
    for _ in range(2):
        validate_flights(spark, odd_tables, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/clean")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("broken_rules")
    assert rows_of(clean_df.union(quarantine_df)) == rows_of(
        read_table(spark, odd_tables, "flights")
    )


def test_load_overwrites_previous_output(spark, odd_tables, tmp_path):
    load_flights(spark, odd_tables, output=str(tmp_path))
    load_flights(spark, odd_tables, ["origin"], str(tmp_path))
    valid_lines_sql = (
        "FROM flight_lines WHERE line_no <> 1 AND len(string_split(line, ',')) >= 5"
    )
    output_df = spark.read.parquet(f"{tmp_path}/flights")
    assert output_df.columns == ["origin"]
    assert output_df.count() == len(query(odd_tables, valid_lines_sql))


def test_rejected_lines_are_partitioned_by_scan(spark, odd_tables, tmp_path):
    rejected_lines(spark, odd_tables, str(tmp_path))
    scans = {
        "top_airports",
        "average_delay",
        "popular_aircraft",
        "airlines",
        "aircraft",
    }
    partition_dirs = {path.name for path in tmp_path.glob("quarantine/scan=*")}
    assert partition_dirs == {f"scan={scan}" for scan in scans}


def test_every_flight_is_either_timestamped_or_quarantined(spark, odd_tables, tmp_path):
    timestamped_df = timed_flights(spark, odd_tables, str(tmp_path)).select("flight_id")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select("flight_id")
    expected_ids = query(odd_tables, "SELECT flight_id FROM flights")
    assert rows_of(timestamped_df.union(quarantine_df)) == sorted(expected_ids)


def test_reloading_a_month_overwrites_only_that_partition(spark, tmp_path):
    def load(*flights):
        output_df = load_months(
            make_df(spark, "flights", flights), f"{tmp_path}/t", f"{tmp_path}/q"
        )
        return sorted(row.flight_id for row in output_df.select("flight_id").collect())

    days = ["2007-01-01", "2007-01-31", "2007-02-01", "2008-01-01"]
    assert load(*[flight(n, flight_date=day) for n, day in enumerate(days)]) == [
        0,
        1,
        2,
        3,
    ]
    assert load(flight(9, flight_date="2007-01-15")) == [2, 3, 9]


def test_load_overwrites_only_its_own_quarantine_partitions(spark, tmp_path):
    def load(*flights):
        output_df = load_months(
            make_df(spark, "flights", flights), f"{tmp_path}/t", f"{tmp_path}/q"
        )
        tables = output_df, spark.read.parquet(f"{tmp_path}/q")
        return [
            [flight_id for flight_id, in rows_of(df.select("flight_id"))]
            for df in tables
        ]

    january = [
        flight(1),
        flight(2, scheduled_arrival="noon"),
        flight(3, flight_date="January"),
    ]
    february = [
        flight(4, flight_date="2007-02-01"),
        flight(5, flight_date="2007-02-30"),
    ]
    assert load(*january) == [[1], [2, 3]]
    assert load(*february) == load(*february[::-1]) == [[1, 4], [2, 3, 5]]
    assert load(flight(1), flight(2)) == [[1, 2, 4], [3, 5]]
    assert load(january[1]) == [[4], [2, 3, 5]]


def test_backfill_quarantines_unparseable_flights_and_overwrites_all_years(
    spark, tmp_path
):
    flights = [
        flight(1, flight_date="2006-01-01"),
        flight(2, scheduled_arrival="noon"),
        flight(3, scheduled_arrival="noon", carrier_code="ZZ"),
        flight(4, scheduled_arrival="noon", actual_arrival=""),
    ]
    previous_flights = [flight(flight_date="1999-01-01")]
    for name, rows in {"earlier": previous_flights, "later": flights}.items():
        tables_dir = write_tables(tmp_path / name, flights=rows, airlines=[airline()])
        means = average_delay_all_years(spark, tables_dir, str(tmp_path))

    assert rows_of(means.drop("country", "airline")) == [
        (2006, 1, 0, 0),
        (2007, 0, 1, None),
    ]
    assert len(list(tmp_path.glob("means/flight_year=*"))) == 2
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/quarantine").select("flight_id")
    ) == [(2,)]


def test_sample_has_ten_percent_of_each_carrier_and_round_trips(
    cramped, odd_tables, tmp_path
):
    sample = sample_flight_file(cramped, odd_tables, output=str(tmp_path)).collect()
    flights = read_table(cramped, odd_tables, "flights").collect()

    assert not Counter(sample) - Counter(flights)
    carrier_counts = Counter(row.carrier_code or "" for row in flights)
    assert Counter(row.carrier_code or "" for row in sample) == {
        code: math.ceil(size / 10) for code, size in carrier_counts.items()
    }
    # The table contains 300 duplicates of one flight, which are sampled as individual rows.
    assert 10 < max(Counter(sample).values()) < 55

    lines = [to_csv_line("flights", row.asDict()) for row in sample]
    output_df = read_lines(cramped, f"{tmp_path}/ontimeperformance_flights_tenth.csv")
    assert sorted(row.line for row in output_df.collect()) == sorted(
        line for line in lines if "\n" not in line
    )


def test_values_with_delimiters_or_line_breaks_are_quarantined(spark, tmp_path):
    tail_numbers = ["N1", "N,2", "N\n3", "N4\r"]
    tables_dir = write_tables(
        tmp_path, flights=[flight(tail_number=tail) for tail in tail_numbers]
    )
    sample_flight_file(spark, tables_dir, size="all", one_in=1, output=str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine_all")
    assert sorted(row.tail_number for row in quarantine_df.collect()) == sorted(
        tail_numbers[1:]
    )
    assert (
        read_lines(spark, f"{tmp_path}/ontimeperformance_flights_all.csv").count() == 1
    )


def test_stratified_sample_is_deterministic_per_seed_and_unbiased(spark, sample_tables):
    columns = ["flight_id", "carrier_code", "origin"]
    flights = read_table(spark, sample_tables, "flights").select(columns)

    def draw_sample(df, seed):
        return rows_of(stratified_sample(df, col("carrier_code"), 10, seed))

    sample = draw_sample(flights, 1)
    assert (
        draw_sample(flights.repartition(5).sortWithinPartitions("origin"), 1) == sample
    )
    assert draw_sample(flights, 2) != sample
    assert any(code is None for _, code, _ in sample)
    sampled_counts = Counter(origin for *_, origin in sample)
    for origin, size in (
        flights.groupBy("origin").count().filter("count >= 1000").collect()
    ):
        assert abs(sampled_counts[origin] - size / 10) <= 2 * math.sqrt(size)


def test_explode_copies_numbers_rows_across_chunks(spark):
    df = spark.createDataFrame([("hot", 25), (None, 2)], "value string, _copies long")
    assert rows_of(explode_copies(df, chunk=10)) == [
        (None, 1),
        (None, 2),
        *[("hot", copy_number) for copy_number in range(1, 26)],
    ]
