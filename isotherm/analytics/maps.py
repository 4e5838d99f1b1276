"""Spatial interpolation, aggregation and clustering of temperatures."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.analytics.neighbours import NEIGHBOUR_RADIUS_KM
from isotherm.analytics.summaries import HOT_THRESHOLD_DEGREES
from isotherm.functions import clock, geo
from isotherm.functions.evaluation import with_pushdown_barrier
from isotherm.operators.components import with_connected_components
from isotherm.operators.crowds import fine_grid_cube, find_linked_cubes
from isotherm.operators.joins import join_lookup
from isotherm.operators.readings import (
    daily_highs,
    hourly_means,
    station_positions,
    readings,
    temperature_stats,
)
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

POINTS_PER_DEGREE = 20

# Lower bound on distance, so a station located exactly on a grid point has a finite weight.
MIN_DISTANCE_KM = 0.1

# Stations are partitioned by tile, so most grid points are fully aggregated within one task.
_TILE_KM = 200.0


def grid_point_to_site(points_per_degree: int = POINTS_PER_DEGREE) -> Column:
    """Convert the grid indices `grid_y` and `grid_x` to a site."""
    return geo.site(
        F.col("grid_y") / points_per_degree, F.col("grid_x") / points_per_degree
    )


def with_grid_points(
    df: DataFrame, radius_km: float, points_per_degree: int = POINTS_PER_DEGREE
) -> DataFrame:
    """Explode each row into one row per grid point within `radius_km` of its `site`.

    Adds `grid_y`, `grid_x` and `distance_km`. The grid wraps at the date line and omits the poles.
    """
    latitude = F.col("site.latitude")
    longitude = F.col("site.longitude")
    half_width = 180 * points_per_degree
    max_y = 90 * points_per_degree - 1
    dlat = radius_km / geo.KM_PER_DEGREE + 1e-9
    sin_dlon = math.sin(math.radians(dlat)) / F.cos(F.radians(latitude))
    dlon = F.when(F.abs(latitude) + dlat < 90, F.degrees(F.asin(sin_dlon))).otherwise(
        180.0
    )

    def explode_range(low: Column, high: Column) -> Column:
        return F.explode(
            F.when(low <= high, F.sequence(low.cast("int"), high.cast("int")))
        )

    x_start = F.ceil((longitude - dlon) * points_per_degree)
    x_wrap_limit = x_start + 2 * half_width - 1
    x_end = F.least(F.floor((longitude + dlon) * points_per_degree), x_wrap_limit)
    y_start = F.greatest(F.ceil((latitude - dlat) * points_per_degree), F.lit(-max_y))
    y_end = F.least(F.floor((latitude + dlat) * points_per_degree), F.lit(max_y))
    candidates = (
        df.withColumn("grid_x", explode_range(x_start, x_end))
        .withColumn(
            "grid_x",
            F.pmod(F.col("grid_x") + half_width, F.lit(2 * half_width)) - half_width,
        )
        .withColumn("grid_y", explode_range(y_start, y_end))
    )
    distance = geo.distance_km(F.col("site"), grid_point_to_site(points_per_degree))
    return with_pushdown_barrier(candidates, "distance_km", distance).filter(
        F.col("distance_km") <= radius_km
    )


def temperature_map(
    stored: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Interpolate hourly means onto a grid by inverse squared distance within `radius_km`."""
    means_with_sites = hourly_means(stored).join(
        station_positions(stored), "station_id"
    )
    tiled = means_with_sites.repartition(
        task_count(stored.sparkSession), "hour", geo.cube(F.col("site"), _TILE_KM)
    )
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(MIN_DISTANCE_KM)), 2)
    return (
        with_grid_points(tiled, radius_km)
        .groupBy(clock.start_of_hour("hour").alias("hour_start"), "grid_y", "grid_x")
        .agg(
            F.count("*").alias("stations"),
            (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("temperature"),
        )
    )


def area_rollup(
    stored: DataFrame, cell_degrees: Sequence[float] = (4.0, 1.0, 0.25)
) -> DataFrame:
    """Aggregate daily temperatures per map cell and zoom level, weighting stations equally."""
    day = clock.local_day("timestamp").alias("local_day")
    station_days = readings(stored).groupBy("station_id", day).agg(*temperature_stats())

    def to_cell_index(coordinate: str) -> Column:
        return F.floor(F.col(f"site.{coordinate}") / F.col("degrees")).cast("int")

    return (
        station_days.join(station_positions(stored), "station_id")
        .select("*", F.posexplode(F.lit(list(cell_degrees))).alias("zoom", "degrees"))
        .groupBy(
            "zoom",
            to_cell_index("latitude").alias("cell_y"),
            to_cell_index("longitude").alias("cell_x"),
            "local_day",
        )
        .agg(
            F.count("*").alias("stations"),
            F.sum("readings").alias("readings"),
            F.min("min_temperature").alias("min_temperature"),
            F.avg("mean_temperature").alias("mean_temperature"),
            F.max("max_temperature").alias("max_temperature"),
        )
    )


def heat_regions(
    stored: DataFrame,
    degrees: float = HOT_THRESHOLD_DEGREES,
    link_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Cluster each day's hot stations into connected components, linking those within `link_km`.

    Grid cubes are small enough that all stations in a cube are linked. The graph therefore has one
    node per cube and day, and one in-range pair connects two cubes regardless of station density.
    """

    def build_node(cube: Column) -> Column:
        return F.struct("local_day", cube.alias("cube"))

    hot_days = daily_highs(stored.filter(F.col("temperature") >= degrees))
    hot_stations = materialize(hot_days.join(station_positions(stored), "station_id"))
    hot_stations = hot_stations.withColumn(
        "node", build_node(fine_grid_cube(F.col("site"), link_km))
    )
    links = find_linked_cubes(
        hot_stations.select("local_day", "site").distinct(), link_km, "local_day"
    )
    edges = links.select(
        *(build_node(F.col(endpoint)).alias(endpoint) for endpoint in ("a", "b"))
    )

    members = materialize(with_connected_components(hot_stations, "node", edges))
    regions = members.groupBy("component").agg(
        F.min("station_id").alias("region_id"),
        F.count("*").alias("region_size"),
        F.max("high").alias("region_peak"),
    )
    return join_lookup(members, regions, ["component"]).select(
        "local_day", "station_id", "region_id", "region_size", "region_peak"
    )
