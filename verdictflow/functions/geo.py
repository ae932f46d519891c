"""Geospatial expressions over structs with ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(location: Column) -> Column:
    """Return true if both coordinates are present and in range. The result is never null."""
    in_range = location["latitude"].between(-90, 90) & location["longitude"].between(
        -180, 180
    )
    return F.coalesce(in_range, F.lit(False))


def distance_km(origin: Column, destination: Column) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return F.pow(
            F.sin(F.radians(destination[coordinate] - origin[coordinate]) / 2), 2
        )

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    # Clamp the half chord: floating-point error can push it just past 1 for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
