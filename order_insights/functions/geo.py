"""Geospatial expressions for latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The country's bounding box (inclusive).
LATITUDE_RANGE = (-34.0, 6.0)
LONGITUDE_RANGE = (-74.0, -32.0)


def is_within_country_bounds(lat: Column, lng: Column) -> Column:
    """Check whether a point is in the bounding box. Null or NaN coordinates never match."""
    return lat.between(*LATITUDE_RANGE) & lng.between(*LONGITUDE_RANGE)


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two ``(lat, lng)`` structs, exactly 0 if equal."""
    sin_half_dlat = F.sin(F.radians(destination["lat"] - origin["lat"]) / 2)
    sin_half_dlng = F.sin(F.radians(destination["lng"] - origin["lng"]) / 2)
    cos_product = F.cos(F.radians(origin["lat"])) * F.cos(F.radians(destination["lat"]))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlng * sin_half_dlng
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
