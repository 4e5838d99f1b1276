"""Tests that compare sketch estimates over stored readings with exact counts and ranks."""

import random
from datetime import timedelta

import pytest

from isotherm.functions.clock import LOCAL_ZONE
from isotherm.plans import climate
from tests.building import at, record, with_ids, write_dataset
from tests.by_hand import group_by_key, within_rank_error
from tests.comparing import collect_records


@pytest.fixture(scope="module")
def rows(awkward_tables):
    """Return the edge-case rows plus enough synthetic rows to exceed every sketch's capacity."""
    rng = random.Random(5)
    synthetic_rows = [
        record(
            rng.choice(["S1", f"N{rng.randrange(20_000)}"]),
            at(24 * rng.choice([0, 1, 6, 7, 20]), seconds=rng.randrange(86_400)),
            rng.gauss(28, 3),
        )
        for _ in range(60_000)
    ]
    return awkward_tables["stored_readings"] + with_ids(
        synthetic_rows + synthetic_rows[:9000]
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, rows):
    return str(write_dataset(tmp_path_factory.mktemp("crowd"), stored_readings=rows))


def test_distinct_counts_are_within_five_percent(spark, data_dir, rows):
    keys = [(row["station_id"], row["timestamp"]) for row in rows]
    keys_by_day = group_by_key(
        (key[1].astimezone(LOCAL_ZONE).date(), key) for key in keys if None not in key
    )
    estimates = collect_records(climate.approx_distinct_readings(spark, data_dir))
    assert sorted(row.local_day for row in estimates) == sorted(keys_by_day)
    for row in estimates:
        day_keys = keys_by_day[row.local_day]
        week_keys = [
            key
            for lag in range(7)
            for key in keys_by_day.get(row.local_day - timedelta(lag), [])
        ]
        assert row.stored_rows == len(day_keys)
        assert (row.readings, row.stations, row.stations_7d) == pytest.approx(
            (len(set(day_keys)), len(dict(day_keys)), len(dict(week_keys))), rel=0.05
        )


def test_temperature_percentiles_are_within_rank_error(spark, data_dir, rows):
    pairs = [(row["station_id"], row["temperature"]) for row in rows]
    values_by_station = group_by_key(
        pair for pair in pairs if None not in pair and -50 <= pair[1] <= 60
    )
    estimates = collect_records(climate.approx_temperature_quantiles(spark, data_dir))
    assert {row.station_id: row.n for row in estimates} == {
        k: len(v) for k, v in values_by_station.items()
    }
    for row in estimates:
        for name, quantile in {
            "p05": 0.05,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            assert within_rank_error(
                getattr(row, name), values_by_station[row.station_id], quantile
            )
