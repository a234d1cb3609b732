"""The Albers equal-area conic projection (Snyder, Map Projections: A Working Manual, 1987, chapter 14)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, cos, radians, sin, sqrt

from skytally.functions.columns import let

# EPSG:5070: the contiguous United States on the GRS 80 ellipsoid.
SEMI_MAJOR_AXIS_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLELS = (29.5, 45.5)
ORIGIN_LON, ORIGIN_LAT = -96.0, 23.0

_ECCENTRICITY_SQUARED = (2 - 1 / INVERSE_FLATTENING) / INVERSE_FLATTENING
_ECCENTRICITY = math.sqrt(_ECCENTRICITY_SQUARED)


def project_equal_area(lon: Column, lat: Column) -> Column:
    """Project longitude and latitude to EPSG:5070 and return [x, y] in metres."""
    sin_south, sin_north, sin_origin = (
        math.sin(math.radians(parallel))
        for parallel in (*STANDARD_PARALLELS, ORIGIN_LAT)
    )
    # n (the cone constant) and c follow Snyder's notation.
    n = (_parallel_radius_squared(sin_south) - _parallel_radius_squared(sin_north)) / (
        _authalic_q(sin_north) - _authalic_q(sin_south)
    )
    c = _parallel_radius_squared(sin_south) + n * _authalic_q(sin_south)
    scale = SEMI_MAJOR_AXIS_M / n
    origin_radius = scale * math.sqrt(c - n * _authalic_q(sin_origin))

    radius = scale * sqrt(c - n * _authalic_q(sin(radians(lat)), atanh=F.atanh))
    angle = n * radians(lon - ORIGIN_LON)
    return let(radius, lambda r: array(r * sin(angle), origin_radius - r * cos(angle)))


def _authalic_q(sin_lat, atanh=math.atanh):
    """Compute Snyder's q, the relative area between the equator and a latitude. `sin_lat` is a float or a Column."""
    denominator = 1 - _ECCENTRICITY_SQUARED * sin_lat * sin_lat
    return (1 - _ECCENTRICITY_SQUARED) * (
        sin_lat / denominator + atanh(_ECCENTRICITY * sin_lat) / _ECCENTRICITY
    )


def _parallel_radius_squared(sin_lat: float) -> float:
    return (1 - sin_lat**2) / (1 - _ECCENTRICITY_SQUARED * sin_lat**2)
