"""Hourly temperature maps with uncertainty, using ordinary kriging in a moving neighbourhood.

Stations are first averaged into patches a few kilometres wide. Every station contributes, but the
number of patches near any point is bounded by geometry. This bounds the number of variogram pairs
and the size of each kriging system regardless of station density.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.analytics.maps import MIN_DISTANCE_KM, with_grid_points
from isotherm.analytics.neighbours import (
    NEIGHBOUR_RADIUS_KM,
    PATCH_SIZE_KM,
    join_hourly_means,
)
from isotherm.functions import clock, geo
from isotherm.operators import proximity
from isotherm.operators.readings import day_profiles, hourly_means, station_positions
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAG_BIN_KM = 3.0

# Readings have a resolution of 0.1 degrees, and a positive nugget keeps every system non-singular.
_MIN_NUGGET = 0.001

# Z-score of a two-sided 95% interval for normally distributed errors.
_Z_SCORE_95 = 1.96

# Maximum total matrix cells per batch of target points: 10 MB for 24 hours.
_MAX_BATCH_CELLS = 50_000

_SOLUTION_COLUMN_TYPES = {
    "hour_of_day": "BIGINT",
    "patches": "BIGINT",
    "temperature": "DOUBLE",
    "uncertainty": "DOUBLE",
    "inverse_distance": "DOUBLE",
}


@dataclass(frozen=True)
class Variogram:
    """An exponential variogram in squared degrees. The defaults apply when there are no pairs.

    `nugget` is the semivariance between co-located stations. `sill` is the partial sill: the
    maximum additional semivariance due to distance.
    """

    nugget: float = 1.0
    sill: float = 1.0
    range_km: float = NEIGHBOUR_RADIUS_KM

    def covariance(self, distance_km: np.ndarray) -> np.ndarray:
        return self.sill * np.exp(-distance_km / self.range_km)


def kriged_map(stored: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM) -> DataFrame:
    """Estimate hourly `temperature` at each grid point with a reporting patch within `radius_km`.

    `uncertainty` is the standard deviation of the prediction error for a new station at that point.
    """
    patches, profiles = _aggregate_patches(stored)
    model = fit_variogram(
        _compute_empirical_variogram(patches, profiles, 2 * radius_km)
    )
    # This small input explodes into many rows, so set the partition count instead of relying on AQE.
    repartitioned = patches.repartition(task_count(stored.sparkSession), "station_id")
    nearby_profiles = with_grid_points(repartitioned, radius_km).join(
        profiles, "station_id"
    )
    return _krige_targets(nearby_profiles, ["grid_y", "grid_x"], model).select(
        _hour_start(), "grid_y", "grid_x", "patches", "temperature", "uncertainty"
    )


def cross_validation(
    stored: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute leave-one-patch-out cross-validation metrics for each local day.

    `covered` is the fraction of patch-hours within the 95% prediction interval and should be near
    0.95. `inverse_distance_error` is the mean absolute error of an inverse distance weighting (IDW)
    baseline on the same hours.
    """
    patches, profiles = _aggregate_patches(stored)
    model = fit_variogram(
        _compute_empirical_variogram(patches, profiles, 2 * radius_km)
    )
    neighbours = proximity.as_neighbours(patches.drop("stations"))
    nearby_profiles = (
        proximity.join_nearby(patches, neighbours, radius_km)
        .filter(F.col("station_id") != F.col("neighbour_id"))
        .join(profiles, "station_id")
    )
    actual = F.get("means", F.col("hour_of_day").cast("int"))
    error = F.col("temperature") - actual
    return (
        _krige_targets(nearby_profiles, ["neighbour_id"], model)
        .join(proximity.as_neighbours(profiles), ["neighbour_id", "day"])
        .filter(actual.isNotNull())
        .groupBy(F.date_from_unix_date("day").alias("local_day"))
        .agg(
            F.count("*").alias("patch_hours"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mean_error"),
            F.avg(F.abs(F.col("inverse_distance") - actual)).alias(
                "inverse_distance_error"
            ),
            F.avg(
                (F.abs(error) <= _Z_SCORE_95 * F.col("uncertainty")).cast("int")
            ).alias("covered"),
        )
    )


def variogram_report(
    stored: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return the empirical and fitted semivariance per lag bin, using the same model as the map."""
    bins = materialize(
        _compute_empirical_variogram(*_aggregate_patches(stored), 2 * radius_km)
    )
    model = fit_variogram(bins)
    spatial_term = model.sill * (1 - F.exp(-F.col("lag_km") / model.range_km))
    fitted = model.nugget * F.col("nugget_share") + spatial_term
    return bins.select(
        "lag_bin", "lag_km", "pair_hours", "semivariance", fitted.alias("fitted")
    )


def fit_variogram(bins: DataFrame) -> Variogram:
    """Collect the small set of lag bins and fit a model by least squares weighted by pair count."""
    rows = bins.select("lag_km", "nugget_share", "semivariance", "pair_hours").collect()
    if not rows:
        return Variogram()
    lag, nugget_share, semivariance, pair_hours = np.array(rows, dtype=float).T
    # Grid-search the range and nugget ratio; given both, the optimal total sill has a closed form.
    range_km = np.geomspace(PATCH_SIZE_KM, max(2 * lag.max(), PATCH_SIZE_KM), 24)[
        :, None, None
    ]
    nugget_ratio = np.linspace(0, 1, 101)[None, :, None]
    curve = (
        nugget_ratio * nugget_share
        + (1 - nugget_ratio) * (1 - np.exp(-lag / range_km))
        + 1e-12
    )
    total_sill = (pair_hours * curve * semivariance).sum(axis=2) / (
        pair_hours * curve**2
    ).sum(axis=2)
    loss = (pair_hours * (total_sill[..., None] * curve - semivariance) ** 2).sum(
        axis=2
    )
    row, column = np.unravel_index(loss.argmin(), loss.shape)
    best_total_sill = float(total_sill[row, column])
    nugget = float(total_sill[row, column] * nugget_ratio.flat[column])
    return Variogram(
        max(nugget, _MIN_NUGGET), best_total_sill - nugget, float(range_km.flat[row])
    )


def _hour_start() -> Column:
    return clock.start_of_hour(
        clock.first_hour_of_day("day") + F.col("hour_of_day")
    ).alias("hour_start")


def _krige_targets(
    nearby_profiles: DataFrame, target_cols: list[str], model: Variogram
) -> DataFrame:
    """Estimate hourly values for each target from the day profiles of nearby patches."""
    group_cols = [*target_cols, "day"]
    position = F.array(*geo.site_to_cartesian(F.col("site")).values()).alias("position")
    source = F.struct(position, "distance_km", "stations", "means")
    sources = (
        nearby_profiles.repartition(
            task_count(nearby_profiles.sparkSession), *group_cols
        )
        .groupBy(group_cols)
        .agg(F.collect_list(source).alias("sources"))
    )
    solution_cols = (
        F.lit(None).cast(dtype).alias(name)
        for name, dtype in _SOLUTION_COLUMN_TYPES.items()
    )
    return sources.mapInArrow(
        partial(_krige_batches, model),
        sources.select(*group_cols, *solution_cols).schema,
    )


def _aggregate_patches(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return patches as virtual stations (centroid, mean station count) and their day profiles."""
    means_with_sites = hourly_means(stored).join(
        station_positions(stored), "station_id"
    )
    coordinates = geo.site_to_cartesian(F.col("site"))
    hourly = materialize(
        means_with_sites.groupBy(
            geo.cube(F.col("site"), PATCH_SIZE_KM).alias("station_id"), "hour"
        ).agg(
            F.avg("mean").alias("mean"),
            F.count("*").alias("stations"),
            *(F.sum(km).alias(axis) for axis, km in coordinates.items()),
        )
    )
    centroid = geo.cartesian_to_site(*map(F.sum, geo.AXES))
    patches = hourly.groupBy("station_id").agg(
        centroid.alias("site"), F.avg("stations").alias("stations")
    )
    return materialize(patches), materialize(day_profiles(hourly))


def _compute_empirical_variogram(
    patches: DataFrame, profiles: DataFrame, max_lag_km: float
) -> DataFrame:
    """Compute half the mean squared difference between same-hour patch means for each lag bin."""
    neighbours = proximity.as_neighbours(patches).withColumnRenamed(
        "stations", "other_stations"
    )
    # Averaging n stations scales a patch's nugget by 1/n.
    nugget_share = (1 / F.col("stations") + 1 / F.col("other_stations")) / 2
    pairs = (
        proximity.join_nearby(patches, neighbours, max_lag_km)
        .filter(F.col("station_id") < F.col("neighbour_id"))
        .select(
            "station_id", "neighbour_id", "distance_km", nugget_share.alias("share")
        )
    )
    return (
        join_hourly_means(pairs, profiles)
        .groupBy(
            F.floor(F.col("distance_km") / LAG_BIN_KM).cast("int").alias("lag_bin")
        )
        .agg(
            F.avg("distance_km").alias("lag_km"),
            F.avg("share").alias("nugget_share"),
            F.count("*").alias("pair_hours"),
            (F.avg(F.pow(F.col("own") - F.col("other"), 2)) / 2).alias("semivariance"),
        )
    )


def krige_day(
    model: Variogram,
    positions: np.ndarray,
    distance_km: np.ndarray,
    station_counts: np.ndarray,
    means: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Krige one grid point for each hour of a day in which at least one source has a mean.

    Each array has one row per source. Returns the hours, source counts, estimates and standard
    deviations. Points with the same number of sources can be batched along a leading axis, in
    which case the result starts with an additional array of point indices.
    """
    means_by_hour = np.swapaxes(means, -1, -2)
    observed_idx = np.nonzero(~np.isnan(means_by_hour).all(axis=-1))
    point_idx = observed_idx[:-1]
    present = ~np.isnan(means_by_hour[observed_idx])
    values = np.nan_to_num(means_by_hour[observed_idx])
    pairwise_km = np.linalg.norm(
        positions[..., :, None, :] - positions[..., None, :, :], axis=-1
    )
    # A missing source keeps only its diagonal entry, so its weight is exactly 0.
    source_cov = model.covariance(pairwise_km)[point_idx] * (
        present[:, :, None] & present[:, None]
    )
    diagonal = np.arange(present.shape[1])
    source_cov[:, diagonal, diagonal] += model.nugget / station_counts[point_idx]
    target_cov = model.covariance(distance_km)[point_idx] * present
    solutions = np.linalg.solve(source_cov, np.stack([target_cov, present], axis=2))
    simple_weights = solutions[..., 0]
    constraint_weights = solutions[..., 1]
    lagrange_multiplier = (1 - simple_weights.sum(axis=1)) / constraint_weights.sum(
        axis=1
    )
    weights = simple_weights + lagrange_multiplier[:, None] * constraint_weights
    variance = (
        model.nugget
        + model.sill
        - (weights * target_cov).sum(axis=1)
        + lagrange_multiplier
    )
    return (
        *observed_idx,
        present.sum(axis=1),
        (weights * values).sum(axis=1),
        np.sqrt(variance),
    )


def _interpolate_idw(distance_km: np.ndarray, means: np.ndarray) -> np.ndarray:
    weights = ~np.isnan(means) / np.maximum(distance_km, MIN_DISTANCE_KM) ** 2
    return (weights * np.nan_to_num(means)).sum(axis=1) / weights.sum(axis=1)


def _batch_by_source_count(
    source_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (point indices, source indices) for batches of points with the same source count."""
    offsets = np.cumsum(source_counts) - source_counts
    for num_sources in np.unique(source_counts).tolist():
        points = np.flatnonzero(source_counts == num_sources)
        batch_size = max(_MAX_BATCH_CELLS // num_sources**2, 1)
        for point_batch in np.split(points, range(batch_size, len(points), batch_size)):
            yield point_batch, offsets[point_batch, None] + np.arange(num_sources)


def _krige_batches(
    model: Variogram, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sources = batch["sources"].flatten()
        targets = batch.drop_columns("sources")
        fields = (
            sources.field("position").flatten().to_numpy().reshape(-1, 3),
            sources.field("distance_km").to_numpy(),
            sources.field("stations").to_numpy(),
            sources.field("means")
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, 24),
        )
        for point_batch, source_idx in _batch_by_source_count(
            batch["sources"].value_lengths().to_numpy()
        ):
            positions, distance_km, station_counts, means = (
                field[source_idx] for field in fields
            )
            point_idx, hour, *solution = krige_day(
                model, positions, distance_km, station_counts, means
            )
            idw_estimates = _interpolate_idw(
                distance_km[point_idx], means[point_idx, :, hour]
            )
            result = targets.take(point_batch[point_idx])
            for name, values in zip(
                _SOLUTION_COLUMN_TYPES, (hour, *solution, idw_estimates)
            ):
                result = result.append_column(name, pa.array(values))
            yield result
