"""Geospatial expressions, with coordinates in degrees and distances in kilometers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates failed geolocation."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lon_term = F.sin(F.radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
