"""Great-circle distance, bearing and grid rounding as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurewright.functions.columns import as_col

EARTH_RADIUS_KM = 6371.0


def haversine(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    a1, o1, a2, o2 = (F.radians(as_col(c)) for c in (lat1, lng1, lat2, lng2))
    h = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin((o2 - o1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def manhattan(lat1, lng1, lat2, lng2) -> Column:
    """Two-leg distance: along the longitude, then along the latitude, both from point 1."""
    return haversine(lat1, lng1, lat1, lng2) + haversine(lat1, lng1, lat2, lng1)


def bearing(lat1, lng1, lat2, lng2) -> Column:
    """Initial bearing in degrees, -180..180."""
    a1, o1, a2, o2 = (F.radians(as_col(c)) for c in (lat1, lng1, lat2, lng2))
    y = F.sin(o2 - o1) * F.cos(a2)
    x = F.cos(a1) * F.sin(a2) - F.sin(a1) * F.cos(a2) * F.cos(o2 - o1)
    return F.degrees(F.atan2(y, x))


def grid_round(c, decimals: int = 3) -> Column:
    """Round half to even at ``decimals`` places."""
    scale = float(10 ** decimals)
    return F.rint(as_col(c) * scale) / scale
