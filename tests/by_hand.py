"""Pure Python reference implementations of the jobs' calculations, for small inputs."""

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime

from isotherm.functions.clock import LOCAL_ZONE


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute great-circle distance from the chord between two (latitude, longitude) pairs."""
    return 2 * 6371 * math.asin(math.dist(_to_unit_vector(*a), _to_unit_vector(*b)) / 2)


def readings(rows: list[dict]) -> dict[tuple[str, datetime], float]:
    """Return the maximum valid temperature per station and timestamp."""
    max_by_key = {}
    for row in rows:
        key = (row["station_id"], row["timestamp"])
        temperature = row["temperature"]
        if None not in (*key, temperature) and -50 <= temperature <= 60:
            max_by_key[key] = max(temperature, max_by_key.get(key, temperature))
    return max_by_key


def hourly_means(rows: list[dict]) -> dict[tuple[str, datetime], float]:
    """Return the mean temperature, keyed by station and start of the hour."""
    return means(
        ((station_id, start_of_hour(timestamp)), temperature)
        for (station_id, timestamp), temperature in readings(rows).items()
    )


def start_of_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def local_hour(timestamp: datetime) -> int:
    return timestamp.astimezone(LOCAL_ZONE).hour


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def means(pairs: Iterable[tuple]) -> dict:
    """Return the mean value per key."""
    return {
        key: statistics.fmean(values) for key, values in group_by_key(pairs).items()
    }


def within_rank_error(estimate: float, values: list[float], quantile: float) -> bool:
    """Return whether the estimate is within 0.5% rank error of the given quantile."""
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.005) * count), 1)
    max_rank = min(math.ceil((quantile + 0.005) * count), count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def _to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
