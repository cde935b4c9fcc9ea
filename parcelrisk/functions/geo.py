"""Distances between coordinates given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def degree_distance(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Plain Euclidean distance in degrees; null when any coordinate is null."""
    return F.sqrt((lat2 - lat1) * (lat2 - lat1) + (lng2 - lng1) * (lng2 - lng1))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in kilometres on a sphere of radius 6371 km."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dlat = (F.radians(lat2) - F.radians(lat1)) / 2
    half_dlng = (F.radians(lng2) - F.radians(lng1)) / 2
    a = F.sin(half_dlat) * F.sin(half_dlat) + F.cos(phi1) * F.cos(phi2) * F.sin(half_dlng) * F.sin(half_dlng)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
