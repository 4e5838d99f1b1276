"""Comparisons between neighbouring stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock, geo
from isotherm.functions.numeric import array_count
from isotherm.operators import proximity
from isotherm.operators.crowds import has_dense_cube
from isotherm.operators.medians import dense_neighbour_medians, neighbour_medians
from isotherm.operators.readings import day_profiles, hourly_means, station_positions
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

NEIGHBOUR_RADIUS_KM = 15.0

# Side length of a patch. The models treat all positions in a patch as the same location.
PATCH_SIZE_KM = 3.0

# A series of means is treated as constant if its range is below this threshold.
_MIN_VARIATION_DEGREES = 1e-6


def nearest_stations(
    stored: DataFrame, count: int = 5, radius_km: float = 25.0
) -> DataFrame:
    """Find each station's nearest neighbours within `radius_km`, as fallbacks for an outage."""
    return proximity.find_nearest_neighbours(
        materialize(station_positions(stored)), count, radius_km
    )


def neighbour_check(
    stored: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 3,
    tolerance: float = 5.0,
) -> DataFrame:
    """Flag hourly station means that differ from the neighbour median by more than `tolerance`."""
    stations = materialize(station_positions(stored))
    means_with_sites = hourly_means(stored).join(stations, "station_id")
    if has_dense_cube(stations.select("site").distinct(), radius_km):
        with_medians = dense_neighbour_medians(
            means_with_sites, radius_km, "hour", "mean"
        )
    else:
        links = proximity.build_site_links(stations, radius_km)
        with_medians = neighbour_medians(means_with_sites, links, "hour", "mean")
    difference = F.round(F.abs(F.col("mean") - F.col("neighbour_median")), 6)
    return with_medians.filter(F.col("neighbours") >= min_neighbours).select(
        "station_id",
        clock.start_of_hour("hour").alias("hour_start"),
        F.col("mean").alias("mean_temperature"),
        "neighbours",
        "neighbour_median",
        (difference > tolerance).alias("suspect"),
    )


def neighbour_correlation(
    stored: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM, min_hours: int = 24
) -> DataFrame:
    """Compute Pearson correlation of nearby stations' hourly means; null if either is constant."""
    profiles = materialize(day_profiles(hourly_means(stored)))
    # Filter out short-lived ids before the join to avoid many pairs that would all be dropped.
    coverage = profiles.groupBy("station_id").agg(
        F.sum(array_count(F.col("means"))).alias("hours")
    )
    eligible = coverage.filter(F.col("hours") >= min_hours)
    stations = materialize(
        station_positions(stored).join(eligible, "station_id", "left_semi")
    )
    pairs = proximity.join_nearby(
        stations, proximity.as_neighbours(stations), radius_km
    )
    pairs = pairs.filter(F.col("station_id") < F.col("neighbour_id"))

    def has_variation(column: str) -> Column:
        return F.max(column) - F.min(column) >= _MIN_VARIATION_DEGREES

    stddev_product = F.stddev_pop("own") * F.stddev_pop("other")
    correlation = F.try_divide(F.covar_pop("own", "other"), stddev_product)
    return (
        join_hourly_means(pairs, profiles)
        .groupBy(
            F.col("station_id").alias("station_a"),
            F.col("neighbour_id").alias("station_b"),
            "distance_km",
        )
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(has_variation("own") & has_variation("other"), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def snap_positions_to_patches(stored: DataFrame) -> DataFrame:
    """Return materialized `station_positions` with each station snapped to its patch centre.

    The number of patches within a given radius is bounded, so neighbour comparisons scale linearly
    with the number of stations, regardless of their density.
    """
    patch = geo.cube(F.col("site"), PATCH_SIZE_KM)
    centre = geo.cartesian_to_site(*(patch[axis] + 0.5 for axis in geo.AXES))
    return materialize(station_positions(stored).withColumn("site", centre))


def join_hourly_means(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each station pair to its means (`own`, `other`) for every hour where both have data.

    The joins use daily arrays, which are exploded into hours only after the last shuffle.
    """
    neighbour_profiles = profiles.withColumnsRenamed(
        {"station_id": "neighbour_id", "means": "other"}
    )
    return (
        pairs.join(profiles.withColumnRenamed("means", "own"), "station_id")
        .repartition(task_count(pairs.sparkSession), "neighbour_id", "day")
        .join(neighbour_profiles, ["neighbour_id", "day"])
        .select(*pairs.columns, F.inline(F.arrays_zip("own", "other")))
        .filter(F.col("own").isNotNull() & F.col("other").isNotNull())
    )
