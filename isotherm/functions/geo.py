"""Great-circle distances and a spatial grid with no discontinuity at the poles or antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
AXES = ("x", "y", "z")


def site(latitude: Column, longitude: Column) -> Column:
    """Build a site: a struct of `latitude` and `longitude` in degrees."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. NaN is invalid."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two sites, exactly 0 if they are identical."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def site_to_cartesian(location: Column) -> dict[str, Column]:
    """Convert a site to Earth-centred Cartesian coordinates in km, keyed by axis.

    A chord is never longer than its arc, so sites within a given great-circle distance of each
    other differ by at most that distance on every axis.
    """
    latitude = F.radians(location["latitude"])
    longitude = F.radians(location["longitude"])
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def cartesian_to_site(x: Column, y: Column, z: Column) -> Column:
    """Project an Earth-centred Cartesian vector onto the surface and return it as a site."""
    return site(F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x)))


def cube(location: Column, cell_size_km: Column | float) -> Column:
    """Return the 3D grid cell containing a site, as a struct of `AXES`."""
    return F.struct(
        *(
            F.floor(km / cell_size_km).alias(axis)
            for axis, km in site_to_cartesian(location).items()
        )
    )
