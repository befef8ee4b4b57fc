"""Distances between the card holder's home and the merchant."""

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0


def euclidean_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight-line distance in degrees, with no wrap at the date line."""
    return F.sqrt(F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres.

    ``a`` is capped at 1 so that rounding near antipodes gives pi*R rather
    than NaN; ``when`` is used instead of ``least`` so that nulls stay null.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))
