"""Grid-based spatial joins and nearest-neighbour search that avoid a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import geo
from isotherm.operators.joins import lane
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

# Dense cubes are salted into buckets of about this many rows to limit join skew.
ROWS_PER_SALT_BUCKET = 256

# `find_nearest_neighbours` halves its radius up to this many times, from kilometres to centimetres.
_MAX_HALVINGS = 20

# Distance from the centre of a unit cube to its corners, rounded up.
_HALF_DIAGONAL = 0.87


def as_neighbours(stations: DataFrame) -> DataFrame:
    """Rename `station_id` and `site` for use as the right side of `join_nearby`."""
    return stations.withColumnsRenamed(
        {"station_id": "neighbour_id", "site": "neighbour_site"}
    )


def explode_cubes_in_radius(
    df: DataFrame, radius_km: Column | float, side_km: Column | float
) -> DataFrame:
    """Return one row per grid `cube` that may contain a point within the radius of `site`."""
    for axis, coord_km in geo.site_to_cartesian(F.col("site")).items():
        low, high = (
            F.floor((coord_km + sign * radius_km) / side_km) for sign in (-1, 1)
        )
        df = df.withColumn(f"cube_{axis}", F.explode(F.sequence(low, high)))
    cube = F.struct(*(F.col(f"cube_{axis}").alias(axis) for axis in geo.AXES))
    # Most cubes do not intersect the Earth's surface, so they cannot contain a site.
    centre_km = side_km * F.sqrt(sum((cube[axis] + 0.5) ** 2 for axis in geo.AXES))
    surface_cubes = df.filter(
        F.abs(centre_km - geo.EARTH_RADIUS_KM) <= _HALF_DIAGONAL * side_km
    )
    return surface_cubes.withColumn("cube", cube).drop(
        *(f"cube_{axis}" for axis in geo.AXES)
    )


def join_nearby(
    left: DataFrame, right: DataFrame, radius_km: Column | float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows whose `site` and `neighbour_site` are within the radius, adding `distance_km`.

    This is a salted equi-join on grid cubes and the `on` columns, so the cost scales with the size
    of the result. `right` is read twice.
    """
    join_keys, side_km = [*on, "cube"], 2 * radius_km
    right = right.withColumn("cube", geo.cube(F.col("neighbour_site"), side_km))
    salt_counts = right.groupBy(join_keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT_BUCKET).alias("lanes")
    )
    salt = lane(right.columns, F.col("lanes"))
    right = right.join(salt_counts, join_keys).withColumn("lane", salt).drop("lanes")
    left = (
        explode_cubes_in_radius(left, radius_km, side_km)
        .join(salt_counts, join_keys)
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    # Spark may broadcast either side, so repartition both to keep the other out of a single task.
    num_partitions = task_count(left.sparkSession)
    left, right = (
        df.repartition(num_partitions, *join_keys, "lane") for df in (left, right)
    )
    return (
        left.join(right, [*join_keys, "lane"])
        .withColumn(
            "distance_km", geo.distance_km(F.col("site"), F.col("neighbour_site"))
        )
        .filter(F.col("distance_km") <= radius_km)
        .drop("cube", "lanes", "lane")
    )


def build_site_links(stations: DataFrame, radius_km: float) -> DataFrame:
    """Pair each distinct `site` with every `neighbour_site` within the radius, including itself.

    Co-located stations share a site, so they add no extra links. `pool` is the number of stations
    within the radius of the site, and `own` marks the self-link. The result is materialized. Where
    distinct sites may be densely clustered, use `crowds.build_cell_coverings`.
    """
    sites = stations.groupBy("site").count()
    pool_size = F.sum("count").over(Window.partitionBy("site")).alias("pool")
    links = join_nearby(sites.select("site"), as_neighbours(sites), radius_km)
    is_self_link = (F.col("site") == F.col("neighbour_site")).alias("own")
    return materialize(links.select("site", "neighbour_site", pool_size, is_self_link))


def find_nearest_neighbours(stations: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find each station's `k` nearest other stations within the radius, ranked in `place`.

    Neighbours are ordered by distance rounded to the millimetre, then by id. The result is exact,
    but each site searches only the smallest radius known to contain enough stations, so a dense
    cluster costs a bounded number of comparisons per station.
    """
    num_candidates = k + 1  # A site's candidates may include the query station itself.
    distance_order = (F.round("distance_km", 6), "neighbour_id")
    # Co-located stations tie on distance, so only those with the smallest ids can be selected.
    candidates = materialize(
        _top_n_per_group(stations, num_candidates, "site", "station_id").drop("place")
    )
    radius = F.lit(radius_km) / F.pow(F.lit(2), F.col("level"))
    levels = candidates.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_MAX_HALVINGS)))
    )
    # Any two sites in a cube whose side is half the radius are within the radius of each other.
    site_cubes = levels.withColumn("home", geo.cube(F.col("site"), radius / 2))
    dense_cubes = (
        site_cubes.groupBy("level", "home")
        .count()
        .filter(F.col("count") >= num_candidates)
    )
    search_levels = (
        site_cubes.join(dense_cubes, ["level", "home"], "left")
        .groupBy("site")
        .agg(
            F.max(F.when(F.col("count").isNull(), 0).otherwise(F.col("level"))).alias(
                "level"
            )
        )
    )
    nearby_pairs = join_nearby(
        search_levels, as_neighbours(levels), radius, on=["level"]
    )
    nearest_by_site = _top_n_per_group(
        nearby_pairs, num_candidates, "site", *distance_order
    )
    neighbours = stations.join(nearest_by_site, "site").filter(
        F.col("station_id") != F.col("neighbour_id")
    )
    return _top_n_per_group(neighbours, k, "station_id", *distance_order).select(
        "station_id", "place", "neighbour_id", "distance_km"
    )


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows of each group. Spark pushes the limit below the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
