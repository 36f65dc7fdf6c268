"""Test models against exact solutions where available, and on held-out data otherwise."""

import datetime
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, avg, col, explode, isnull, lit

from skyledger.operators.clustering import k_means
from skyledger.plans.fleet.type_matching import (
    aircraft_type_matching,
    build_canonical_type_mapping,
)
from skyledger.plans.models import forecast, late_arrivals
from skyledger.plans.models.airport_profiles import airport_profile_clusters
from skyledger.plans.models.delay_effects import carrier_airport_delay_effects
from skyledger.plans.models.manufacturers import (
    infer_aircraft_manufacturer,
    predict_manufacturers,
)
from skyledger.plans.models.regression import fit_arrival_delay
from skyledger.sources.tables import read_table
from tests.builders import (
    airline,
    clock,
    flight,
    make_df,
    make_aircraft,
    rows_of,
    write_tables,
)
from tests.comparison import query


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def filed_in_bulk(spark, sample_tables):
    """Return the sample flights plus 50% more rows, all duplicates of one late flight."""
    flights = read_table(spark, sample_tables, "flights")
    [(flight_id,)] = query(
        sample_tables,
        "SELECT min(flight_id) FROM parsed_flights"
        " WHERE year(flight_day) = 2007 AND month(flight_day) = 12 AND arrival_delay >= 900"
        " AND origin = (SELECT mode(origin) FROM flights)",
    )
    copies = explode(array_repeat(lit(0), flights.count() // 2))
    duplicates_df = (
        flights.where(col("flight_id") == flight_id)
        .distinct()
        .withColumn("copy", copies)
    )
    return flights.union(duplicates_df.drop("copy"))


def test_late_arrival_model_counts_every_row_for_every_feature(filed_in_bulk):
    labeled_df = late_arrivals.with_late_label(filed_in_bulk)
    feature_counts_df = (
        late_arrivals.train(labeled_df).groupBy("feature").sum("flights", "late")
    )
    expected = (labeled_df.count(), labeled_df.where("late").count())
    assert rows_of(feature_counts_df.drop("feature")) == [expected] * 7


@pytest.mark.parametrize("days_since_growth", [450, 100])
def test_forecast_adapts_to_airport_level_shift(spark, days_since_growth):
    rng = np.random.default_rng(1)
    flights = [
        flight(
            origin=origin,
            flight_date=str(forecast.DEFAULT_START + datetime.timedelta(day)),
        )
        for origin, old_rate, new_rate in [
            *[(code, 5, 5) for code in "ABCDEFGHIJKL"],
            ("GROWN", 1, 40),
        ]
        for day in range(-1060, 28)
        for _ in range(rng.poisson(new_rate if day > -days_since_growth else old_rate))
    ]
    forecast_df = forecast.forecast_departures(
        make_df(spark, "flights", flights), forecast.DEFAULT_START
    )
    errors = dict(
        forecast.compute_forecast_errors(forecast_df)
        .select("method", "squared_error")
        .collect()
    )
    assert errors["forecast"] <= 0.9 * errors["baseline"]
    assert forecast_df.where("origin = 'GROWN'").agg(avg("forecast")).first()[
        0
    ] == pytest.approx(40, rel=0.05)


def test_regression_recovers_known_coefficients_and_skips_degenerate_fits(spark):
    def make_carrier_flights(code, distance_fn, size=40):
        return [
            flight(
                carrier_code=code,
                distance=distance_fn(n),
                actual_departure=clock(600 + n),
                actual_arrival=clock(720 + 5 + 2 * n - distance_fn(n) // 100),
            )
            for n in range(size)
        ]

    flights = [
        *make_carrier_flights("FIT", lambda n: 100 * (1 + n * n % 7)),
        *make_carrier_flights("FEW", lambda n: 100 * (1 + n * n % 7), size=29),
        *make_carrier_flights("CONSTANT", lambda n: 300),
        *make_carrier_flights("COLLINEAR", lambda n: 700 * n + 100),
    ]
    (fit,) = fit_arrival_delay(
        make_df(spark, "flights", flights).repartition(3)
    ).collect()
    assert fit[:2] == ("FIT", 40)
    assert fit[2:] == pytest.approx((300, 2, -0.6, 0), abs=1e-4)


def test_regression_detects_constant_feature_despite_rounding_across_partitions(spark):
    flights = [
        flight(
            carrier_code=f"C{distance}",
            distance=distance,
            actual_departure=clock(600 + n),
        )
        for distance in range(1, 40)
        for n in range(147)
    ]
    assert (
        fit_arrival_delay(make_df(spark, "flights", flights).repartition(3)).collect()
        == []
    )


def test_delay_effects_solve_the_normal_equations(spark, tables):
    observations = query(
        tables,
        "SELECT carrier_code, origin, departure_delay FROM parsed_flights"
        " WHERE carrier_code <> '' AND origin <> '' AND departure_delay IS NOT NULL",
    )
    group_sizes = Counter(
        key for row in observations for key in zip(("carrier", "airport"), row)
    )
    index = {key: i for i, key in enumerate(sorted(group_sizes))}
    mean = np.mean([delay for *_, delay in observations])
    matrix = 100 * np.eye(len(index))
    target = np.zeros(len(index))
    for code, origin, delay in observations:
        effect_indices = [index["carrier", code], index["airport", origin]]
        matrix[np.ix_(effect_indices, effect_indices)] += 1
        target[effect_indices] += delay - mean

    actual = rows_of(carrier_airport_delay_effects(spark, tables))
    assert [row[:3] for row in actual] == [(*key, group_sizes[key]) for key in index]
    assert [row[3] for row in actual] == pytest.approx(
        np.linalg.solve(matrix, target), abs=0.5
    )


def test_late_arrivals_are_predicted_better_than_chance(spark, sample_tables, tmp_path):
    scores = late_arrivals.late_arrival_model(
        spark, sample_tables, output=str(tmp_path)
    ).toPandas()
    n_pos = scores.late.sum()
    n_neg = (~scores.late).sum()
    auc = (
        (scores.probability.rank()[scores.late].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )
    assert auc >= 0.6
    assert scores.probability.mean() == pytest.approx(scores.late.mean(), abs=0.02)

    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.flights == len(scores)
    assert metrics.roc_area == pytest.approx(auc, abs=1e-3)
    assert metrics.brier_score == pytest.approx(
        ((scores.probability - scores.late) ** 2).mean()
    )


def test_every_held_out_flight_is_scored(cramped, odd_tables):
    scores = late_arrivals.late_arrival_model(cramped, odd_tables)
    expected = query(
        odd_tables,
        "SELECT flight_id, arrival_delay >= 900 FROM parsed_flights"
        " WHERE flight_day >= DATE '2008-01-01' AND arrival_delay IS NOT NULL",
    )
    assert rows_of(scores.drop("probability")) == sorted(expected)
    assert all(0 < row.probability < 1 for row in scores.collect())


@pytest.mark.parametrize("past", [0, 50], ids=["no training rows", "never late before"])
def test_scores_have_no_label_leakage(spark, tmp_path, past):
    def predict_probabilities(name, actual_arrival):
        holdout = {"flight_date": "2008-05-01", "actual_arrival": actual_arrival}
        flights = [flight(0)] * past + [
            flight(1, **holdout),
            flight(2, **holdout, origin=None),
        ]
        tables_dir = write_tables(tmp_path / name, flights=flights)
        scores = late_arrivals.late_arrival_model(spark, tables_dir)
        return rows_of(scores.drop("late"))

    on_time_scores = predict_probabilities("punctual", "12:00:00")
    assert [flight_id for flight_id, prob in on_time_scores if 0 < prob <= 0.5] == [
        1,
        2,
    ]
    assert predict_probabilities("late", "15:00:00") == on_time_scores


def test_clustering_converges_and_is_deterministic(spark, cramped, tables, tmp_path):
    assignments_df = airport_profile_clusters(spark, tables, str(tmp_path))
    actual = assignments_df.toPandas().sort_values("origin")
    time_buckets = query(
        tables,
        "SELECT origin, (scheduled_departure_s % 86400 + 86400) % 86400 // 10800"
        " FROM parsed_flights WHERE origin <> '' AND scheduled_departure_s IS NOT NULL"
        " QUALIFY count(*) OVER (PARTITION BY origin) >= 20",
    )
    counts = pd.crosstab(*map(np.array, zip(*time_buckets))).reindex(
        columns=range(8), fill_value=0
    )
    profiles = np.stack(actual.profile)
    assert list(zip(actual.origin, actual.flights)) == list(counts.sum(axis=1).items())
    assert profiles == pytest.approx(counts.div(counts.sum(axis=1), axis=0).to_numpy())

    assert set(actual.cluster) == set(range(5))
    centroids = np.stack(
        [profiles[actual.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.cluster]
    assert actual.centre_distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    saved_centroids = (
        spark.read.parquet(f"{tmp_path}/centres").orderBy("cluster").collect()
    )
    assert np.array([row.centre for row in saved_centroids]) == pytest.approx(centroids)
    assert rows_of(airport_profile_clusters(cramped, tables)) == rows_of(assignments_df)


def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points = [([1 / 3, 2 / 3],)] * 7 + [([1 / 3 + 1e-9, 2 / 3],), ([1.0, 0.0],)]
    assignments_df, centroids = k_means(
        spark.createDataFrame(points, "at array<double>"), "at", 2, 5, 0.01
    )
    assert len(centroids) == 3
    assert sorted(
        Counter(row.cluster for row in assignments_df.collect()).values()
    ) == [1, 1, 7]
    assert {row.cluster for row in assignments_df.collect()} == {0, 1, 2}


def test_forecast_covers_every_known_airport_and_day(spark, tables):
    daily_departures = query(
        tables,
        "SELECT origin, flight_day, count(*) FROM parsed_flights"
        " WHERE origin <> '' AND actual_departure <> '' AND flight_day IS NOT NULL GROUP BY ALL",
    )
    counts = Counter({(origin, day): n for origin, day, n in daily_departures})
    origins = sorted({origin for origin, day in counts if day < forecast.DEFAULT_START})

    def to_date(offset):
        return forecast.DEFAULT_START + datetime.timedelta(offset)

    actual = rows_of(forecast.airport_departure_forecast(spark, tables))
    assert [row[:4] for row in actual] == [
        (
            origin,
            to_date(offset),
            counts[origin, to_date(offset)],
            counts[origin, to_date(offset % 7 - 7)],
        )
        for origin in origins
        for offset in range(28)
    ]
    assert all(0 <= row[4] < np.inf for row in actual)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_tables, tmp_path
):
    forecast_df = forecast.airport_departure_forecast(
        spark, sample_tables, output=str(tmp_path)
    )
    errors_df = spark.read.parquet(f"{tmp_path}/errors")
    errors = dict(errors_df.select("method", "squared_error").collect())
    rows = forecast_df.collect()
    for method in ("forecast", "baseline"):
        squared_error = sum((row[method] - row.departures) ** 2 for row in rows)
        assert errors[method] == pytest.approx(squared_error)
    assert errors["forecast"] <= 0.8 * errors["baseline"]

    history_df = read_table(spark, sample_tables, "flights").where(
        "flight_date < '2008-12'"
    )
    history_only_forecast_df = forecast.forecast_departures(
        history_df, forecast.DEFAULT_START
    )
    assert rows_of(history_only_forecast_df.drop("departures")) == rows_of(
        forecast_df.drop("departures")
    )


def test_network_forecast_captures_weekly_and_yearly_seasonality_and_ignores_outlier():
    def seasonal_total(day):
        return (50 if day % 7 == 5 else 100) * (0.5 if day % 364 < 28 else 1)

    totals = {day: seasonal_total(day) for day in range(-900, 0)} | {-20: 1_000_000}
    predicted = forecast.forecast_network_totals(totals, 28)
    assert predicted == pytest.approx(
        [seasonal_total(day) for day in range(28)], rel=0.06
    )


def test_manufacturer_inference_beats_majority_class_baseline(
    spark, sample_tables, tmp_path
):
    predictions = infer_aircraft_manufacturer(
        spark, sample_tables, str(tmp_path)
    ).toPandas()
    labeled = predictions.dropna(subset="registered")
    baseline_accuracy = labeled.registered.value_counts(normalize=True).iloc[0]
    assert (labeled.predicted == labeled.registered).mean() >= baseline_accuracy + 0.3
    inferred = spark.read.parquet(f"{tmp_path}/inferred").toPandas()
    assert set(inferred.tail_number) == set(predictions.tail_number) - set(
        labeled.tail_number
    )


def test_every_flown_aircraft_gets_a_manufacturer_from_another_aircraft(
    cramped, odd_tables
):
    actual = rows_of(infer_aircraft_manufacturer(cramped, odd_tables))
    assert [row[:3] for row in actual] == query(
        odd_tables,
        "SELECT tail_number, count(*), (SELECT min(manufacturer) FROM aircraft a"
        "   WHERE a.tail_number = f.tail_number AND manufacturer <> ''"
        "   HAVING count(DISTINCT manufacturer) = 1)"
        " FROM flights f WHERE tail_number <> '' GROUP BY 1 ORDER BY 1",
    )
    for tail, _, _, predicted in actual:
        other_labels = {
            registered for other_tail, _, registered, _ in actual if other_tail != tail
        }
        assert predicted in other_labels - {None}


def test_manufacturer_prediction_excludes_own_label(spark):
    flights = make_df(spark, "flights", [flight(tail_number=f"N{n}") for n in range(3)])

    def predict(*manufacturers):
        aircraft = [
            make_aircraft(f"N{n}", manufacturer)
            for n, manufacturer in enumerate(manufacturers)
        ]
        aircraft_df = make_df(spark, "aircraft", aircraft)
        return [row[3] for row in rows_of(predict_manufacturers(flights, aircraft_df))]

    assert predict("ZED", "ZED", "ABE")[0] == predict("ABE", "ZED", "ABE")[0] == "ABE"
    assert predict("ZED") == [None, "ZED", "ZED"]


def test_variant_spellings_merge_and_different_types_do_not(spark):
    # These misspellings are synthetic.
    variants = {
        ("NORDWIND", "NW10-20"): [
            *[
                (manufacturer, "NW10-20")
                for manufacturer in ("Nordwind ", "NORDWIND, LTD", "NÖRDWIND")
            ],
            *[
                ("NORDWND INC, LTD", model)
                for model in ("NW1020", "nw10 20", "NW10-20ER")
            ],
            ("NORDWIND", "NW10-20 (converted " + "x" * 2000),
        ],
        ("NORDWIND", "NW10-30"): [],
        ("NORDWIND", "WEST K2"): [],
        ("NORDWIND WEST", "K2"): [("NORDWIND WEST INC", "K2")],
        ("NORDWIND WEST", "K2F"): [],
        ("ZINC", "NW10-20"): [],
        ("", ""): [],
    }
    types = [*variants] * 9 + [
        spelling for aliases in variants.values() for spelling in aliases
    ]
    aircraft_df = make_df(
        spark,
        "aircraft",
        [make_aircraft(f"N{n}", *pair) for n, pair in enumerate(types)],
    )
    mapping = {
        tuple(row[:2]): tuple(row[3:])
        for row in build_canonical_type_mapping(aircraft_df).collect()
    }
    assert mapping == {
        spelling: canonical
        for canonical, aliases in variants.items()
        for spelling in [canonical, *aliases]
    }


def test_merged_spellings_change_the_ranking(cramped, tmp_path):
    aircraft = [
        make_aircraft("N1"),
        make_aircraft("N2"),
        make_aircraft("N3", "Acme Inc", "M-1"),
        make_aircraft("N4", "ZED", "Z"),
    ]
    flights = [
        flight(tail_number=tail) for tail in ["N1", "N2", "N3", "N3", "N4", "N4", "N4"]
    ]
    tables_dir = write_tables(
        tmp_path, flights=flights, airlines=[airline()], aircraft=aircraft
    )
    ranking = aircraft_type_matching(cramped, tables_dir)
    assert rows_of(
        ranking.select("place", "aircraft_type", "flights", "spellings")
    ) == [
        (1, "ACME M1", 4, 2),
        (2, "ZED Z", 3, 1),
    ]


def test_every_spelling_is_matched_exactly_once(spark, tables):
    matches = build_canonical_type_mapping(read_table(spark, tables, "aircraft"))
    assert rows_of(matches.select("manufacturer", "model")) == query(
        tables,
        "SELECT DISTINCT coalesce(manufacturer, ''), coalesce(model, '') FROM aircraft"
        " WHERE tail_number <> '' ORDER BY ALL",
    )
    assert (
        matches.where(isnull("merged_manufacturer") | isnull("merged_model")).count()
        == 0
    )
