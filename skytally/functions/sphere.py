"""Distances and bearings on a spherical earth. A point is a pair of longitude and latitude columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, cos, lit, pmod, radians, sin, sqrt, when

from skytally.functions.columns import ColumnOrName, as_column, clamp

EARTH_RADIUS_KM = 6371
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
ARROW_DEGREES = 0.1

LonLat = tuple[ColumnOrName, ColumnOrName]


def great_circle_km(start: LonLat, end: LonLat) -> Column:
    """Return the haversine distance in km: exactly 0 for identical points, null if any coordinate is null."""
    lon_a, lat_a, lon_b, lat_b = map(as_column, (*start, *end))
    dlon, dlat = lon_b - lon_a, lat_b - lat_a
    hav_angle = _haversine(dlat) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * _haversine(dlon)
    return when(
        (dlon + dlat).isNotNull(),
        2 * EARTH_RADIUS_KM * asin(sqrt(clamp(hav_angle, 0.0, 1.0))),
    )


def bearing(start: LonLat, end: LonLat) -> Column:
    """Return the bearing in degrees clockwise from north, using an approximation for short distances."""
    lon_a, lat_a, lon_b, lat_b = map(as_column, (*start, *end))
    east_offset = (lon_b - lon_a) * cos(radians(lat_a))
    return pmod(F.degrees(atan2(east_offset, lat_b - lat_a)), lit(360))


def turn_angle(heading: ColumnOrName, new_heading: ColumnOrName) -> Column:
    """Return the smallest signed heading change, from -180 to 180 degrees. Right turns are positive."""
    return pmod(as_column(new_heading) - as_column(heading) + 180, lit(360)) - 180


def cartesian_km(point: LonLat) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z` in km, which are continuous at the poles and the antimeridian."""
    lon, lat = map(radians, point)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def heading_arrow(
    true_track: str, length: float = ARROW_DEGREES
) -> tuple[Column, Column]:
    """Return the `dx` and `dy` offsets, in degrees, of a map arrow for a heading measured clockwise from north."""
    angle = radians(true_track)
    return F.round(length * sin(angle), 9).alias("dx"), F.round(
        length * cos(angle), 9
    ).alias("dy")


def _haversine(degrees: Column) -> Column:
    return sin(radians(degrees) / 2) ** 2
