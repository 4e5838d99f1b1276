"""Synthetic weather data with a known structure for testing the models."""

import math
import random
from datetime import datetime

from tests.building import at, record

FIRST_HOUR, LAST_HOUR = -10 * 24, 3 * 24

# Sixteen stations on a grid, spaced about four kilometres apart.
SITES = {f"S{n}": (1.3 + 0.035 * (n // 4), 103.8 + 0.035 * (n % 4)) for n in range(16)}


def generate_weather_rows(seed: int = 3) -> list[dict]:
    """Generate half-hourly readings as station baseline + daily cycle + shared anomaly + noise.

    The data includes missing hours, duplicates, error codes and stations with few readings.
    """
    rng = random.Random(seed)
    station_params = {
        station_id: (rng.uniform(26, 29), rng.uniform(2, 4)) for station_id in SITES
    }
    rows, shared_anomaly = [], 0.0
    for hour in range(FIRST_HOUR, LAST_HOUR):
        shared_anomaly = 0.93 * shared_anomaly + rng.gauss(0, 0.25)
        for station_id, (baseline, amplitude) in station_params.items():
            for reading_hour in (
                (hour + 0.25, hour + 0.75) if rng.random() > 0.03 else ()
            ):
                daily_cycle = amplitude * math.cos(
                    2 * math.pi * (reading_hour - 14) / 24
                )
                temperature = round(
                    baseline + daily_cycle + shared_anomaly + rng.gauss(0, 0.2), 1
                )
                latitude, longitude = SITES[station_id]
                rows.append(
                    record(
                        station_id,
                        at(reading_hour),
                        temperature,
                        latitude=latitude,
                        longitude=longitude,
                    )
                )
    rows += rng.sample(rows, 500)
    rows += [
        record("S1", at(5.1), error_code)
        for error_code in (None, math.nan, -999.0, 6553.5)
    ]
    rows += [record(None, at(1)), record("S2", None), dict.fromkeys(rows[0])]
    rows += [record("newcomer", at(hour)) for hour in (7, 8, 30)]
    rows += [record("nowhere", at(hour), latitude=None) for hour in (-20, 4, 5)]
    return rows


def add_temperature_offset(
    rows: list[dict], offset: float, start: datetime, end=None, only=None
) -> list[dict]:
    """Return rows with `offset` added to temperatures in [start, end), at station `only` if set."""

    def is_affected(row: dict) -> bool:
        timestamp = row["timestamp"]
        if None in (timestamp, row["temperature"]) or only not in (
            None,
            row["station_id"],
        ):
            return False
        return start <= timestamp and (end is None or timestamp < end)

    return [
        {**row, "temperature": row["temperature"] + offset} if is_affected(row) else row
        for row in rows
    ]
