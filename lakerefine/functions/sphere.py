"""Positions and distances on the earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def unit_vector(longitude: Column, latitude: Column) -> tuple[Column, Column, Column]:
    """The point's place in space, the sphere having radius 1.  Points on both
    sides of the 180th meridian, or around a pole, are as near there as on
    the ground."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
