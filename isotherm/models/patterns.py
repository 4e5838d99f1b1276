"""Empirical orthogonal functions (EOFs): the leading spatial patterns of the network's anomalies.

The station-by-hour matrix stays distributed in Spark, with one sparse row per station. Subspace
iteration multiplies it by a thin basis of time series. Only that basis is held on the driver, and
its size scales with the number of hours rather than the number of stations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators.readings import hourly_means
from isotherm.sources.parts import empty_dataframe
from isotherm.sources.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOADING_SCHEMA = "pattern INT, station_id STRING, loading DOUBLE, explained DOUBLE"
_MIN_COMPONENT_STRENGTH = 0.001
_OVERSAMPLING_VECTORS = 21


def weather_patterns(
    stored: DataFrame, count: int = 3, tolerance: float = 0.002
) -> DataFrame:
    """Return each station's `loading` on the top `count` patterns, and the variance `explained`.

    An anomaly is an hourly mean minus the station's average for that hour of the day; missing hours
    are treated as 0. Patterns with a singular value below 0.001 are dropped. Iteration stops when
    each pattern's residual is at most `tolerance` times its variance.
    """
    hour_of_day_window = Window.partitionBy("station_id", clock.hour_of_day("hour"))
    anomaly = F.col("mean") - F.avg("mean").over(hour_of_day_window)
    anomalies = hourly_means(stored).withColumn("anomaly", anomaly)
    sparse_rows = materialize(
        anomalies.groupBy("station_id").agg(
            F.collect_list(F.struct("hour", "anomaly")).alias("cells"),
            F.sum(F.col("anomaly") ** 2).alias("squares"),
        )
    )
    (sum_of_squares,) = sparse_rows.agg(F.zeroifnull(F.sum("squares"))).first()
    if sum_of_squares < _MIN_COMPONENT_STRENGTH**2:
        return empty_dataframe(stored.sparkSession, _LOADING_SCHEMA)
    hours = np.sort(
        sparse_rows.select(F.explode("cells.hour")).distinct().toArrow()[0].to_numpy()
    )

    cov_product = np.random.default_rng(0).standard_normal(
        (len(hours), count + _OVERSAMPLING_VECTORS)
    )
    while True:
        basis = np.linalg.qr(cov_product).Q
        cov_product = _multiply_by_covariance(sparse_rows, hours, basis)
        variances, rotation = np.linalg.eigh(basis.T @ cov_product)
        top_idx = np.flatnonzero(variances >= _MIN_COMPONENT_STRENGTH**2)[::-1][:count]
        variances = variances[top_idx]
        rotation = rotation[:, top_idx]
        eigenvectors = basis @ rotation
        cov_times_vectors = cov_product @ rotation
        if (
            np.linalg.norm(cov_times_vectors - eigenvectors * variances, axis=0)
            <= tolerance * variances
        ).all():
            break
    weights = eigenvectors / np.sqrt(variances)
    explained = (cov_times_vectors**2).sum(axis=0) / variances / sum_of_squares

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = np.array(
                [
                    values @ weights[hour_idx]
                    for hour_idx, values in _iter_sparse_rows(batch, hours)
                ]
            )
            for pattern, (loading, ratio) in enumerate(zip(loadings.T, explained), 1):
                pattern_ids = np.full(len(batch), pattern, np.int32)
                ratios = np.full(len(batch), ratio)
                columns = [pattern_ids, batch["station_id"], loading, ratios]
                yield pa.record_batch(
                    columns, ["pattern", "station_id", "loading", "explained"]
                )

    return sparse_rows.mapInArrow(compute_loadings, _LOADING_SCHEMA)


def _multiply_by_covariance(
    sparse_rows: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis` for the anomaly matrix `A` in one pass over the stations."""
    column_names = [f"column_{n}" for n in range(basis.shape[1])]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(basis)
        for batch in batches:
            for hour_idx, values in _iter_sparse_rows(batch, hours):
                sums[hour_idx] += np.outer(values, values @ basis[hour_idx])
        yield pa.record_batch([hours, *sums.T], names=["hour", *column_names])

    schema = ", ".join(["hour BIGINT", *(f"{name} DOUBLE" for name in column_names)])
    totals = (
        sparse_rows.mapInArrow(compute_partial_sums, schema)
        .groupBy("hour")
        .sum(*column_names)
        .toArrow()
    )
    return np.column_stack(totals.sort_by("hour").columns[1:])


def _iter_sparse_rows(
    batch: pa.RecordBatch, hours: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    for cells in batch["cells"]:
        hour, anomaly = (field.to_numpy() for field in cells.values.flatten())
        yield np.searchsorted(hours, hour), anomaly
