"""Seasonal Sen slope and Kendall's tau for each station (Hirsch, Slack and Smith, 1982).

Means are compared only at the same hour of the day, which removes the daily cycle. The number of
pairs per station is quadratic in the number of days, so pairs are never shuffled or fully
materialized: each task receives one row per hour and finds the exact median by radix selection.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from isotherm.operators.readings import hourly_means

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TREND_SCHEMA = "station_id STRING, pairs BIGINT, degrees_per_day DOUBLE, tau DOUBLE"
_BATCH_PAIRS = 2**20
_SIGN_BIT = np.uint64(2**63)


def station_trends(stored: DataFrame) -> DataFrame:
    """Return each station's pair count, median pairwise slope and Kendall's tau."""
    trends = (
        hourly_means(stored)
        .groupBy("station_id")
        .applyInArrow(_compute_trend, _TREND_SCHEMA)
    )
    return trends.filter("pairs > 0")


def _compute_trend(series: pa.Table) -> pa.Table:
    day, hour = np.divmod(series["hour"].to_numpy(), 24)
    order = np.lexsort((day, hour))
    day, hour, mean = day[order], hour[order], series["mean"].to_numpy()[order]
    pairs_per_row = np.searchsorted(hour, hour, side="right") - np.arange(len(hour)) - 1

    def iter_slopes() -> Iterator[np.ndarray]:
        batch_size = _BATCH_PAIRS // (pairs_per_row.max() + 1) + 1
        for start in range(0, len(hour), batch_size):
            first, offset = (
                np.arange(pairs_per_row.max())
                < pairs_per_row[start : start + batch_size, None]
            ).nonzero()
            first, second = start + first, start + first + offset + 1
            yield np.round(mean[second] - mean[first], 9) / (
                day[second] - day[first]
            ) + 0.0

    num_pairs = int(pairs_per_row.sum())
    median = 0.0
    tau = 0.0
    if num_pairs:
        median = np.mean(
            [
                _radix_select(iter_slopes, rank)
                for rank in {(num_pairs - 1) // 2, num_pairs // 2}
            ]
        )
        tau = sum(np.sign(batch).sum() for batch in iter_slopes()) / num_pairs
    columns = [series["station_id"][:1], [num_pairs], [median], [tau]]
    return pa.table(columns, names=["station_id", "pairs", "degrees_per_day", "tau"])


def _radix_select(iter_batches: Callable[[], Iterator[np.ndarray]], rank: int) -> float:
    """Select the value at zero-based `rank`, 16 bits per pass, in an order-preserving encoding."""
    prefix = np.uint64(0)
    for shift in (48, 32, 16, 0):
        counts = np.zeros(2**16, np.int64)
        for values in iter_batches():
            bits = values.view(np.uint64)
            high_bits = np.where(values < 0, ~bits, bits | _SIGN_BIT) >> shift
            digits = high_bits[high_bits >> 16 == prefix].astype(np.uint16)
            counts += np.bincount(digits, minlength=2**16)
        digit = np.searchsorted(counts.cumsum(), rank, side="right")
        rank = rank - counts[:digit].sum()
        prefix = prefix << 16 | np.uint64(digit)
    return (prefix ^ _SIGN_BIT if prefix & _SIGN_BIT else ~prefix).view(np.float64)
