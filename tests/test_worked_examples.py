"""Small test cases with expected results calculated by hand from each job's specification."""

import math
from datetime import date

from isotherm import schemas
from isotherm.analytics import maps, summaries, timeseries
from isotherm.audits import feeds
from isotherm.audits.table import id_variants
from isotherm.maintenance import curation
from isotherm.maintenance.export import export, read_export
from isotherm.models.trends import station_trends
from tests.building import (
    MIDNIGHT,
    TICK,
    at,
    create_df,
    message,
    create_messages_df,
    poll,
    reading,
    record,
    create_responses_df,
    row_id,
    snapshot,
    station,
    create_stored_df,
    with_ids,
)
from tests.comparing import assert_rows, collect_rows


def march(day: int) -> date:
    return date(2025, 3, day)


def create_series_df(spark, *points: tuple[float, float]):
    """Create stored readings for station A from (hour, temperature) pairs, duplicating each."""
    return create_stored_df(
        spark, [record("A", at(hour), temperature) for hour, temperature in points] * 2
    )


def test_heat_wave_requires_three_consecutive_hot_days(spark):
    daily_highs = {0: 32.0, 1: 34.0, 2: 34.0, 3: 31.9, 4: 33.0, 5: 33.0, 7: 33.0}
    stored_df = create_series_df(
        spark, *((24 * day + 23.9, high) for day, high in daily_highs.items())
    )
    assert_rows(
        summaries.heat_waves(stored_df),
        [("A", march(19), march(21), 3, 34.0, march(20))],
    )


def test_time_weighting_caps_duration_at_one_hour_and_splits_at_midnight(spark):
    daily_df = timeseries.time_weighted_daily(
        create_series_df(spark, (20, 20.0), (23, 26.0), (23.5, 30.0))
    )
    assert_rows(
        daily_df,
        [("A", march(19), 7200.0, 24.0, 4.0), ("A", march(20), 1800.0, 30.0, 3.0)],
    )


def test_rolling_window_excludes_reading_exactly_one_day_older(spark):
    assert_rows(
        timeseries.rolling_day_stats(
            create_series_df(spark, (0, 10.0), (1, 20.0), (24, 40.0))
        ),
        [
            ("A", at(0), 10.0, 1, 10.0, 10.0, 10.0),
            ("A", at(1), 20.0, 2, 10.0, 15.0, 20.0),
            ("A", at(24), 40.0, 2, 20.0, 30.0, 40.0),
        ],
    )


def test_resampling_interpolates_short_gaps_only(spark):
    resampled_df = timeseries.regular_resample(
        create_series_df(spark, (0.1, 20.0), (0.6, 25.0), (4, 30.0))
    )
    expected = [(0.25, 21.5, False), (0.5, 24.0, False), (4, 30.0, True)]
    assert_rows(resampled_df, [("A", at(hour), *rest) for hour, *rest in expected])


def test_quality_flags_skip_error_codes_when_comparing_adjacent_readings(spark):
    values = [20.0, 25.1, 20.0, 25.0, 20.0, 20.0, -999.0, 20.0, 20.0, math.nan]
    expected_flags = "ok spike ok ok stuck stuck range stuck stuck".split()
    flagged_df = timeseries.reading_quality_flags(
        create_series_df(spark, *enumerate(values))
    )
    assert_rows(
        flagged_df,
        [
            ("A", at(hour), values[hour], flag)
            for hour, flag in enumerate(expected_flags)
        ],
    )


def test_exponential_smoothing_has_one_hour_half_life(spark):
    smoothed_df = timeseries.exponential_smoothing(
        create_series_df(spark, (23, 20.0), (24, 30.0), (26, 21.0))
    )
    assert_rows(
        smoothed_df["timestamp", "smoothed"],
        [(at(23), 20.0), (at(24), 25.0), (at(26), 22.0)],
    )


def test_area_rollup_weights_stations_equally(spark):
    rows = [record("A", at(hour), 20.0 + hour, latitude=-0.1) for hour in (0, 2, 4)]
    rows += [record("B", at(0), 30.0, latitude=-0.3)]
    assert_rows(
        maps.area_rollup(create_stored_df(spark, rows)),
        [
            (0, -1, 25, march(19), 2, 4, 20.0, 26.0, 30.0),
            (1, -1, 100, march(19), 2, 4, 20.0, 26.0, 30.0),
            (2, -1, 400, march(19), 1, 3, 20.0, 22.0, 24.0),
            (2, -2, 400, march(19), 1, 1, 30.0, 30.0, 30.0),
        ],
    )


def test_trend_is_median_slope_of_same_hour_of_day_pairs(spark):
    stored_df = create_series_df(
        spark, (0, 20.0), (24, 21.0), (72, 29.0), (12, 35.0), (36, 34.0), (5, 0.0)
    )
    assert_rows(station_trends(stored_df), [("A", 4, 2.0, 0.5)])


def test_catalogue_changes_skip_failed_polls(spark):
    polls = [
        poll(
            1, snapshot([station("A"), station("B"), station("A", "second entry")], [])
        ),
        poll(2, snapshot([], []), status_code=500),
        poll(3, snapshot([station("A", "New")], [])),
    ]
    changes_df = feeds.catalogue_changes(create_responses_df(spark, polls))
    assert_rows(
        changes_df["poll_id", "station_id", "change_type", "name"],
        [
            (1, "A", "added", "Site A"),
            (1, "B", "added", "Site B"),
            (3, "A", "changed", "New"),
            (3, "B", "removed", None),
        ],
    )


def test_snapshot_is_stale_after_more_than_ten_minutes(spark):
    polls = [poll(second, snapshot([], [])) for second in (600, 601, 900)]
    stale_df = feeds.stale_snapshots(create_responses_df(spark, polls))
    assert_rows(stale_df, [(1, MIDNIGHT, 2, at(seconds=601), at(seconds=900), 900)])


def test_revision_time_is_when_last_new_value_first_appeared(spark):
    polls = [
        poll(
            second,
            snapshot([station("A"), station("B")], [reading("A", value), reading("B")]),
        )
        for second, value in enumerate([25.0, 26.0, 26.0, 25.0])
    ]
    revisions_df = feeds.reading_revisions(create_responses_df(spark, polls))
    assert_rows(revisions_df, [(1, "A", MIDNIGHT, 2, 25.0, 25.0, at(seconds=1))])


def test_id_variants_map_to_most_frequent_spelling(spark):
    rows = [record(station_id, MIDNIGHT) for station_id in ("s1", "s1", "S1", "S2")]
    rows += [
        record(" s1", MIDNIGHT, latitude=2.0),
        record("S1 ", MIDNIGHT, latitude=None),
    ]
    expected = [("S1", "s1", 1, True), (" s1", "s1", 1, False), ("S1 ", "s1", 1, None)]
    assert_rows(id_variants(create_stored_df(spark, rows)), expected)


def test_curation_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    rows = [
        record("a ", at(0), 20.0, latitude=2.0),
        record("A", at(1), 30.0),
        record("A", at(1)),
    ]
    rows += [record("  ", at(0)), record("A", None), record("A", at(0), math.nan)]
    messages = [
        message(
            0, record("A", at(microseconds=999), 21.0, latitude=0.0, longitude=0.0)
        ),
        message(1, record("A", at(2), "22.5", latitude=3.0)),
        message(2, record("A", at(3), "22.5", name=None)),
    ]
    for _ in range(2):
        table = curation.curate(
            create_stored_df(spark, rows), create_messages_df(spark, messages), tmp_path
        )
        assert_rows(
            table.read(),
            [
                ("A", at(0), march(19), 21.0, 2.0, 100.0, 2),
                ("A", at(2), march(19), 22.5, 2.0, 100.0, 1),
            ],
        )
    reasons = enumerate(["spike", "spike", "no_station", "no_timestamp", "range"], 1)
    assert_rows(
        curation.quarantine(spark, str(tmp_path)).read()["id", "msg_offset", "reason"],
        [(row_id(n), None, reason) for n, reason in reasons]
        + [(None, 2, "no_temperature")],
    )


def test_export_round_trip_is_lossless_except_for_timestamp_precision(spark, tmp_path):
    names = [
        "",
        None,
        '"',
        '""',
        ' a,"b" ',
        "\\",
        '\\"',
        "a\r\nb\r",
        "\n",
        "#",
        "é😀",
        "\0",
        "NaN",
    ]
    temperatures = [math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2, None]
    rows = [record(name, at(microseconds=1999), name=name) for name in names]
    rows += [
        record("A", at(days=-30_000, microseconds=1999), temperature)
        for temperature in temperatures
    ]
    rows = with_ids([*rows, dict.fromkeys(rows[0])])
    invalid_key_rows = [
        {**rows[0], "id": key} for key in (None, row_id(10).upper(), f"{row_id(1)}\n")
    ]
    export(
        create_df(spark, rows + invalid_key_rows, schemas.STORED_SCHEMA), str(tmp_path)
    )

    truncated_rows = [
        {**row, "timestamp": row["timestamp"] - 999 * TICK} for row in rows[:-1]
    ] + rows[-1:]
    assert_rows(
        read_export(spark, str(tmp_path)),
        collect_rows(create_df(spark, truncated_rows, schemas.STORED_SCHEMA)),
    )
    rejected_df = spark.read.parquet(str(tmp_path / "set_aside"))
    assert_rows(
        rejected_df,
        collect_rows(create_df(spark, invalid_key_rows, schemas.STORED_SCHEMA)),
    )
    assert (tmp_path / "schema.cql").read_text().splitlines() == [
        "CREATE KEYSPACE IF NOT EXISTS weather_data WITH replication = "
        "{'class': 'SimpleStrategy', 'replication_factor': 1};",
        "CREATE TABLE IF NOT EXISTS weather_data.temperature_data (id uuid PRIMARY KEY, "
        "station_id text, name text, latitude double, longitude double, temperature double, "
        "timestamp timestamp);",
    ]
