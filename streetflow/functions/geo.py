"""Projection of grid metres to latitude and longitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Projective transform from grid hundreds-of-metres (u, v) to (lat, lon),
# written row by row: lat numerator, lon numerator, common denominator w.
GPS_MATRIX = (
    (-5.01725277e-3, 3.38651231e-3, 40.7162682),
    (9.53725133e-3, -4.53778690e-3, -73.9353095),
    (-1.04285047e-4, 6.75830166e-5, 0.999150526),
)


def project_to_gps(x: Column, y: Column, matrix=GPS_MATRIX, scale: float = 100.0):
    """(lat, lon) of grid point (x, y), negative coordinates clamped to 0.

    Both results are rounded half-up to 6 decimal places.
    """
    u = F.greatest(x, F.lit(0.0)) / scale
    v = F.greatest(y, F.lit(0.0)) / scale
    (a1, b1, c1), (a2, b2, c2), (a3, b3, c3) = matrix
    w = u * a3 + v * b3 + c3
    lat = (u * a1 + v * b1 + c1) / w
    lon = (u * a2 + v * b2 + c2) / w
    return F.round(lat, 6), F.round(lon, 6)
