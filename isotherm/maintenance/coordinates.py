"""Detect and repair invalid coordinates that would misplace a station on a map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import geo
from isotherm.maintenance.layout import with_local_day
from isotherm.operators.joins import join_lookup
from isotherm.operators.readings import keyed
from isotherm.sources.versioned import VersionedTable, updating
from isotherm.sources.workspace import materialize

STATION_DAY_KEY = ["station_id", "local_day"]


def most_frequent_valid_sites(site_counts: DataFrame) -> DataFrame:
    """Return the valid `shown` site with the highest `count` per station and day, as `usual`."""
    latitude = F.col("shown.latitude")
    longitude = F.col("shown.longitude")
    is_valid = geo.is_valid_coordinate(latitude, longitude) & (
        (latitude != 0) | (longitude != 0)
    )
    most_frequent_site = F.min_by("shown", F.struct(-F.col("count"), "shown")).alias(
        "usual"
    )
    return site_counts.filter(is_valid).groupBy(STATION_DAY_KEY).agg(most_frequent_site)


def find_coordinate_defects(stored: DataFrame) -> DataFrame:
    """Return the rows with a coordinate `defect`, along with their corrected coordinates.

    Corrections use the station's most frequent valid coordinates (the lowest on ties), computed
    per day to preserve relocations. `defect` is the first match among 'missing', 'swapped', 'zero'
    and 'impossible'. Rows are skipped if their station has no valid coordinates that day.
    """
    reported_site = F.col("shown")
    expected_site = F.col("usual")
    latitude = reported_site["latitude"]
    longitude = reported_site["longitude"]
    is_zero = (latitude == 0) & (longitude == 0)
    is_in_range = geo.is_valid_coordinate(latitude, longitude)
    row_sites = with_local_day(stored.filter(keyed())).select(
        "id",
        *STATION_DAY_KEY,
        geo.site(F.col("latitude"), F.col("longitude")).alias("shown")
    )
    site_counts = materialize(row_sites.groupBy(*STATION_DAY_KEY, "shown").count())
    defect = (
        F.when(latitude.isNull() | longitude.isNull(), "missing")
        .when(
            (reported_site != expected_site)
            & (geo.site(longitude, latitude) == expected_site),
            "swapped",
        )
        .when(is_zero, "zero")
        .when(~is_in_range, "impossible")
    )
    # Classify the aggregated sites instead of the rows, so the lookup holds only the few defects.
    classified = site_counts.join(
        most_frequent_valid_sites(site_counts), STATION_DAY_KEY
    ).withColumn("defect", defect)
    defects = materialize(classified.filter(F.col("defect").isNotNull()))
    return join_lookup(row_sites, defects, [*STATION_DAY_KEY, "shown"]).select(
        "id", *STATION_DAY_KEY, "defect", "usual.*"
    )


def repair_coordinates(table: VersionedTable) -> DataFrame:
    """Upsert the repairs from `find_coordinate_defects` into a daily table by id and return them."""
    repairs = materialize(find_coordinate_defects(table.read()))
    table.upsert(repairs, updating("id", ["latitude", "longitude"]), key="id")
    return repairs
