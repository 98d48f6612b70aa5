"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in km between two (lon, lat) points given in degrees.

    ``2 R atan2(sqrt(a), sqrt(1 - a))`` with
    ``a = sin²(Δlat/2) + cos(lat1) cos(lat2) sin²(Δlon/2)``. Rounding can push ``a``
    a hair above 1 for antipodal points, so it is clamped; the clamp uses ``when``
    rather than ``least`` so that a NULL coordinate stays NULL.
    """
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))
