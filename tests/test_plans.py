"""Tests that compare each plan's output with its reference SQL query."""

import math

import pytest

from isotherm.plans import all_plans, sql
from tests.building import TICK, at, message, record, with_ids, write_dataset
from tests.comparing import assert_matches_sql, assert_rows

PLANS = all_plans()

# Plans that produce the same rows as another plan and share its reference SQL.
EQUIVALENT_STATEMENTS = {
    "record_project": "publish_readings",
    "snapshot_stream": "publish_readings",
    "publish_readings_stream": "publish_readings",
    "store_topic_exactly_once": "message_decode",
}
STATEMENTS = {
    name: name for name in PLANS if name in sql.names()
} | EQUIVALENT_STATEMENTS

# One or two plans for each read, write, iteration and state management pattern.
REPRESENTATIVE_PLANS = [
    "response_triage",
    "publish_daily_runs",
    "ingest_end_to_end",
    "load_response_files",
    "message_decode",
    "message_schema_drift",
    "batch_ledger",
    "merge_topic_into_table",
    "retention_rollup",
    "reading_quality_flags",
    "neighbour_check",
    "heat_regions",
    "stream_heat_alerts",
    "daily_summary_refresh",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    result_df = PLANS[name](spark, str(awkward_dir))
    assert assert_matches_sql(result_df, STATEMENTS[name], awkward_dir) > 0


@pytest.mark.parametrize("name", REPRESENTATIVE_PLANS)
def test_plan_matches_sql_on_sample_data(spark, sample_dir, name):
    result_df = PLANS[name](spark, str(sample_dir))
    assert assert_matches_sql(result_df, STATEMENTS[name], sample_dir) > 0


@pytest.mark.parametrize("name", REPRESENTATIVE_PLANS)
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(PLANS[name](spark, str(empty_dir)), STATEMENTS[name], empty_dir)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - STATEMENTS.keys()))
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, str(empty_dir)).isEmpty()


@pytest.mark.parametrize(
    "name", ["hourly_station_stats", "latest_conditions", "reporting_gaps"]
)
def test_nan_is_detected_when_parquet_statistics_are_in_range(spark, tmp_path, name):
    rows = [record("A", at(hour), math.nan if hour % 3 else 25.0) for hour in range(5)]
    write_dataset(tmp_path, stored_readings=with_ids(rows))
    assert assert_matches_sql(PLANS[name](spark, str(tmp_path)), name, tmp_path) > 0


def test_clock_errors_are_corrected_only_within_expected_lag(spark, tmp_path):
    cases = [
        (at(8), "zone", at(0)),
        (at(6), "zone", at(-2)),
        (at(6) - TICK, "unexplained", None),
        (at(71), "date", at(-1)),
        (at(-2, days=-365), "date", at(-2)),
        (at(days=-365) + TICK, "unexplained", None),
    ]
    timestamps = [ts for ts, *_ in cases] + [at(0), at(days=-30), None]
    messages = [
        message(offset, record("A", ts), at(0)) for offset, ts in enumerate(timestamps)
    ]
    errors_df = PLANS["message_clock_errors"](
        spark, write_dataset(tmp_path, topic_messages=messages)
    )
    assert_rows(errors_df.select("timestamp", "cause", "corrected"), cases)
    assert_matches_sql(errors_df, "message_clock_errors", tmp_path)
