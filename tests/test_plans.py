"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from skyledger.jobs import all_jobs
from skyledger.session import clone_session

JOBS = all_jobs()


@pytest.fixture
def plan_of(spark, sample_tables, capsys, monkeypatch):
    """Return a function that captures a job's plan at each checkpoint, then its final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)

    def explain_job(session, job_name):
        JOBS[job_name](session, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_scan_prunes_columns_and_pushes_down_year_filter(spark, plan_of):
    plan = plan_of(spark, "top_k")
    assert "struct<flight_date:string,origin:string,actual_departure:string>" in plan
    assert re.search(r"PushedFilters: .*StringStartsWith\(flight_date,2007\)", plan)
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_window_group_limit_is_applied_before_shuffle(cramped, plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(cramped, "format_list"))


def test_report_suite_scans_flight_files_once(spark, plan_of):
    session = clone_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    assert plan_of(session, "report_suite").count("_flights_full.csv") == 1


def test_each_time_column_is_parsed_once(spark, plan_of):
    plan = plan_of(spark, "midnight_corrected_delay")
    assert plan.count("regexp_extract(actual_arrival") == 3


@pytest.mark.parametrize("name", ["join_broadcast_left", "join_broadcast_right"])
def test_lookup_table_is_broadcast_only_when_small(spark, cramped, plan_of, name):
    broadcast_plan = plan_of(spark, name)
    assert (
        "BroadcastHashJoin Inner BuildRight" in broadcast_plan
        and "hashpartitioning" not in broadcast_plan
    )
    assert re.search(r"hashpartitioning\(\w+#\d+, _lane", plan_of(cramped, name))


@pytest.mark.parametrize(
    "name",
    [
        "truncated_mean",
        "count_by_composite_key",
        "delay_report_funnel",
        "delay_percentiles",
        "airport_peak_hour",
        "missed_connections",
        "aircraft_utilization",
        "aircraft_operator_spells",
        "delay_by_aircraft_age",
        "carrier_route_overlap",
        "unmatched_keys",
        "aircraft_type_ranking",
        "airport_ranking_by_year",
        "airport_departure_forecast",
        "route_changes",
        "carrier_peak_traffic",
        "schedule_padding",
    ],
)
def test_flights_are_read_once_and_aggregated_before_any_shuffle(
    cramped, plan_of, name
):
    plan = plan_of(cramped, name)
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert plan.count("/flights.parquet") == 1
    # The formatted plan lists operators bottom-up, starting from the scan.
    up_to_first_shuffle = plan.split("/flights.parquet")[1].split(") Exchange")[0]
    assert "HashAggregate" in up_to_first_shuffle


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("sort_by_count_desc", lambda row: (-row.departures, row.origin)),
        ("sort_by_name_asc", lambda row: row.airline),
        (
            "sort_multi_key",
            lambda row: (row.airline, -row.flights, row.manufacturer, row.model),
        ),
    ],
)
def test_results_are_globally_sorted_across_multiple_partitions(
    cramped, odd_tables, name, key
):
    result_df = JOBS[name](cramped, odd_tables)
    rows = result_df.collect()
    assert rows == sorted(rows, key=key)
    assert result_df.rdd.getNumPartitions() > 1
