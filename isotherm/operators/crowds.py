"""Radius searches that scale to dense clusters of sites.

Thousands of sensors on one campus are all mutual neighbours, so enumerating their pairs would be
quadratic. Dense sites are instead indexed in a hierarchical grid. A cell entirely within a site's
radius is emitted as one row, a cell entirely outside it is pruned, and only cells on the boundary
are subdivided. Results are identical to an all-pairs comparison.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import geo
from isotherm.operators.joins import join_lookup
from isotherm.operators.proximity import as_neighbours, explode_cubes_in_radius
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

# Density threshold: if no `fine_grid_cube` has more sites, comparisons per site are bounded.
CROWD = 32

# Each grid level is this many times finer than its parent. Single sites lie below the last level.
_SPLIT_FACTOR = 4
_NUM_LEVELS = 7

# Cells this close to the boundary are subdivided, so rounding errors cannot affect the result.
_TOLERANCE_KM = 1e-6


def fine_grid_cube(site: Column, radius_km: float) -> Column:
    """Return the site's grid cube, sized so that any two sites in it are within `radius_km`."""
    return geo.cube(site, _fine_cube_side_km(radius_km))


def find_linked_cubes(sites: DataFrame, radius_km: float, by: str) -> DataFrame:
    """Find `fine_grid_cube` pairs `a` < `b` linked by sites within `radius_km`, per `by` value.

    `sites` must be distinct on `by` and `site`. The result may contain duplicate pairs.
    """
    side_km = _fine_cube_side_km(radius_km)
    site_cube = fine_grid_cube(F.col("site"), radius_km)
    # This small input explodes into many rows, so set the partition count instead of relying on AQE.
    repartitioned = sites.repartition(task_count(sites.sparkSession), "site")
    probes = (
        explode_cubes_in_radius(
            repartitioned.withColumn("a", site_cube), radius_km, side_km
        )
        .withColumn("b", F.col("cube"))
        .filter(F.col("a") < F.col("b"))
    )
    if has_dense_cube(sites, radius_km, [by]):
        members = _cell_members(sites, side_km, [by])
        return _find_cells_in_radius(
            probes, members, radius_km, [by], one_per=[by, "a", "b"]
        ).select(by, "a", "b")
    neighbours = as_neighbours(
        sites.select(F.struct(by, site_cube.alias("b")).alias("home"), "site")
    )
    within_radius = geo.distance_km(F.col("site"), F.col("neighbour_site")) <= radius_km
    matches = probes.join(
        neighbours, (F.struct(by, "b") == F.col("home")) & within_radius, "left_semi"
    )
    return matches.select(by, "a", "b")


def build_cell_coverings(
    sites: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the `cell`s covering each distinct `site`'s radius, and the sites in those cells.

    A covering contains every site within the radius exactly once. Its cell count scales with the
    boundary length, which is roughly the square root of the number of sites covered.
    """
    side_km = 2 * radius_km
    members = _cell_members(sites, side_km)
    coverings = _find_cells_in_radius(
        explode_cubes_in_radius(sites, radius_km, side_km), members, radius_km
    )
    used_cells = materialize(coverings.select("cell").distinct())
    return coverings, materialize(
        join_lookup(members.select("site", "cell"), used_cells, ["cell"])
    )


def has_dense_cube(sites: DataFrame, radius_km: float, by: Sequence[str] = ()) -> bool:
    """Return whether any `fine_grid_cube` contains more than `CROWD` of these distinct sites."""
    cube_counts = sites.groupBy(*by, fine_grid_cube(F.col("site"), radius_km)).count()
    return cube_counts.filter(F.col("count") > CROWD).count() > 0


def _fine_cube_side_km(radius_km: float) -> float:
    return 0.99 * radius_km / math.sqrt(3)


def _cell_id(by: Sequence[str], level: int, *coordinates: Column) -> Column:
    return F.concat_ws("/", *by, F.lit(level), *coordinates)


def _cube_id(by: Sequence[str], level: int, cube: Column) -> Column:
    return _cell_id(by, level, *(cube[axis] for axis in geo.AXES))


def _cell_members(
    sites: DataFrame, side_km: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each site's `cell` and `parent` per `level`. A top-level cell is its own parent."""
    site = F.col("site")
    cubes = (
        geo.cube(site, side_km / _SPLIT_FACTOR**level) for level in range(_NUM_LEVELS)
    )
    path = F.array(
        *(_cube_id(by, level, cube) for level, cube in enumerate(cubes)),
        _cell_id(by, _NUM_LEVELS, site["latitude"], site["longitude"]),
    )
    return (
        sites.withColumn("path", path)
        .select("*", F.posexplode("path").alias("level", "cell"))
        .withColumn("parent", F.get("path", F.greatest(F.col("level") - 1, F.lit(0))))
        .drop("path")
    )


def _find_cells_in_radius(
    probes: DataFrame,
    members: DataFrame,
    radius_km: float,
    by: Sequence[str] = (),
    one_per: Sequence[str] = (),
) -> DataFrame:
    """Expand each probe's top-level `cube` into the `cell`s entirely within its `site`'s radius.

    Every member within the radius is in exactly one of these cells. With `one_per`, probes are
    grouped by those columns, and a group's search stops as soon as any of its probes finds a cell.
    """
    boxes = materialize(_bounding_boxes(members))
    frontier = probes.withColumn("parent", _cube_id(by, 0, F.col("cube"))).drop("cube")
    probe_cols = [name for name in probes.columns if name != "cube"]
    is_contained, may_intersect = _box_radius_predicates(radius_km)
    matches_by_level = []
    for level in range(_NUM_LEVELS + 1):
        repartitioned = frontier.repartition(task_count(probes.sparkSession), "site")
        child_cells = join_lookup(
            repartitioned, boxes.filter(F.col("level") == level), ["parent"]
        )
        candidates = materialize(
            child_cells.filter(may_intersect).select(
                *probe_cols, "cell", is_contained.alias("whole")
            )
        )
        matches_by_level.append(candidates.filter("whole").select(*probe_cols, "cell"))
        frontier = candidates.filter(~F.col("whole")).select(
            *probe_cols, F.col("cell").alias("parent")
        )
        if one_per:
            match_counts = matches_by_level[-1].groupBy(*one_per).count()
            frontier = join_lookup(frontier, match_counts, one_per, "left").filter(
                F.isnull("count")
            )
        if frontier.isEmpty():
            break
    return reduce(DataFrame.union, matches_by_level)


def _bounding_boxes(members: DataFrame) -> DataFrame:
    """Compute the bounding box of each cell's sites, setting `only_site` for single-site cells."""
    coordinates = geo.site_to_cartesian(F.col("site"))
    min_corner = geo.site(F.min("site.latitude"), F.min("site.longitude"))
    return members.groupBy("level", "parent", "cell").agg(
        *(F.min(km).alias(f"low_{axis}") for axis, km in coordinates.items()),
        *(F.max(km).alias(f"high_{axis}") for axis, km in coordinates.items()),
        F.when(F.count("*") == 1, min_corner).alias("only_site"),
    )


def _box_radius_predicates(radius_km: float) -> tuple[Column, Column]:
    """Return predicates for whether `site`'s radius fully contains a box, and may intersect it."""
    site = F.col("site")
    chord = geo.chord_km(radius_km)
    margins = [
        (km - F.col(f"low_{axis}"), F.col(f"high_{axis}") - km)
        for axis, km in geo.site_to_cartesian(site).items()
    ]
    max_distance = F.sqrt(sum(F.greatest(*margin) ** 2 for margin in margins))
    min_distance = F.sqrt(sum(F.least(*margin, F.lit(0.0)) ** 2 for margin in margins))
    within_radius = geo.distance_km(site, F.col("only_site")) <= radius_km
    single_site_case = F.when(F.col("only_site").isNotNull(), within_radius)
    return (
        single_site_case.otherwise(max_distance <= chord - _TOLERANCE_KM),
        single_site_case.otherwise(min_distance <= chord + _TOLERANCE_KM),
    )
