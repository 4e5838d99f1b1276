"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from isotherm.models import gaps
from isotherm.operators import snapshots
from isotherm.operators.messages import decode, encode
from isotherm.operators.readings import filter_valid_readings
from isotherm.plans import auditing, climate, learning
from isotherm.sources.table import with_random_ids
from tests.building import create_stored_df
from tests.comparing import assert_rows, collect_rows
from tests.weather import generate_weather_rows


@pytest.fixture
def explained(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def test_ingestion_has_no_shuffle_or_python_udfs(spark, awkward_dir, explained):
    responses_df = spark.read.parquet(f"{awkward_dir}/api_responses.parquet")
    plan = explained(
        with_random_ids(decode(encode(snapshots.published_records(responses_df))))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "EqualTo(status_code,200)" in plan


def test_filter_on_decoded_fields_does_not_reparse_json(spark, awkward_dir, explained):
    decoded_df = decode(spark.read.parquet(f"{awkward_dir}/topic_messages.parquet"))
    filtered_plan = explained(filter_valid_readings(decoded_df))
    assert filtered_plan.count("from_json") == explained(decoded_df).count("from_json")
    assert "ReadSchema: struct<value:binary>" in filtered_plan


def test_hourly_stats_prune_columns_and_deduplicate_before_shuffle(
    spark, awkward_dir, explained
):
    plan = explained(climate.hourly_station_stats(spark, str(awkward_dir)))
    assert (
        "ReadSchema: struct<station_id:string,temperature:double,timestamp:timestamp>"
        in plan
    )
    assert "GreaterThanOrEqual(temperature,-50.0)" in plan
    assert plan.index("partial_max") < plan.index("hashpartitioning")


@pytest.mark.parametrize(
    "plan",
    [
        auditing.feed_outages,
        auditing.topic_offset_audit,
        climate.time_weighted_daily,
        climate.regular_resample,
        climate.reading_quality_flags,
        climate.exponential_smoothing,
        climate.rolling_day_stats,
    ],
)
def test_series_windows_are_partitioned_by_block(spark, awkward_dir, explained, plan):
    plan_text = explained(plan(spark, awkward_dir))
    window_specs = re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", plan_text)
    assert window_specs and all("block#" in keys for keys in window_specs)


@pytest.mark.parametrize(
    "plan",
    [climate.nearest_stations, climate.neighbour_correlation, climate.temperature_map],
)
def test_proximity_search_uses_equi_joins(spark, awkward_dir, explained, plan):
    assert not re.search("Cartesian|NestedLoop", explained(plan(spark, awkward_dir)))


def test_gap_filling_does_not_broadcast_anomalies_or_links(
    spark, awkward_dir, explained
):
    assert "Broadcast" not in explained(learning.gap_filled_hours(spark, awkward_dir))


def test_gap_filling_partition_count_scales_with_pair_count(
    spark, explained, monkeypatch
):
    def get_max_partitions(df):
        return max(
            map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", explained(df)))
        )

    stored_df = create_stored_df(spark, generate_weather_rows())
    baseline_df = gaps.gap_filled_hours(stored_df)
    monkeypatch.setattr(gaps, "_PAIRS_PER_TASK", 100)
    small_partitions_df = gaps.gap_filled_hours(stored_df)
    assert get_max_partitions(small_partitions_df) > get_max_partitions(baseline_df)
    assert_rows(small_partitions_df, collect_rows(baseline_df))
