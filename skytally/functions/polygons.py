"""Polygon parsing, area and centroid calculations.

A geometry is a `polygons` column nested like the coordinates of a GeoJSON MultiPolygon: polygons, rings,
vertices, and [longitude, latitude]. Ring 0 of a polygon is its shell and the others are holes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    flatten,
    forall,
    from_json,
    get,
    get_json_object,
    lit,
    signum,
    transform,
    when,
    zip_with,
)

from skytally.functions.columns import ColumnOrName, let, make_struct
from skytally.functions.projection import project_equal_area

POLYGON_TYPE = "array<array<array<double>>>"
POLYGONS_TYPE = f"array<{POLYGON_TYPE}>"

# About one square centimetre. Floating-point error from collinear vertices stays below this tolerance.
AREA_EPSILON_SQ_DEGREES = 1e-14


def parse_geojson(text: ColumnOrName) -> Column:
    """Parse GeoJSON into a (`geometry_type`, `polygons`) struct; null unless a Polygon or MultiPolygon in degrees."""
    geom_type = get_json_object(text, "$.type")
    polygon = from_json(text, f"coordinates {POLYGON_TYPE}")["coordinates"]
    multipolygon = from_json(text, f"coordinates {POLYGONS_TYPE}")["coordinates"]

    def is_in_bounds(vertex: Column) -> Column:
        return (F.abs(get(vertex, 0)) <= 360) & (F.abs(get(vertex, 1)) <= 90)

    return let(
        when(geom_type == "Polygon", array(polygon)).when(
            geom_type == "MultiPolygon", multipolygon
        ),
        lambda coords: when(
            forall(flatten_vertices(coords), is_in_bounds),
            make_struct(geometry_type=geom_type, polygons=coords),
        ),
    )


def flatten_vertices(polygons: ColumnOrName) -> Column:
    """Return all vertices of a geometry, including ring-closing vertices."""
    return flatten(flatten(polygons))


def next_vertices(ring: ColumnOrName) -> Column:
    """Return the successor of each vertex in a ring, wrapping around from the last to the first."""
    return concat(F.slice(ring, 2, array_size(ring)), F.slice(ring, 1, 1))


def area_km2(polygons: ColumnOrName) -> Column:
    """Compute the area of the shells minus the holes, assuming straight edges between projected vertices."""

    def compute_projected_moments(ring: Column) -> Column:
        return let(
            transform(ring, lambda vertex: project_equal_area(vertex[0], vertex[1])),
            _ring_moments,
        )

    return _surface_moments(polygons, compute_projected_moments)[0] / 1e6


def centroid(polygons: ColumnOrName) -> Column:
    """Return the planar centroid in degrees as a (`centroid_lon`, `centroid_lat`) struct, or null for zero area."""

    def compute_centroid(moments: Column) -> Column:
        area = moments[0]
        point = make_struct(
            centroid_lon=moments[1] / area, centroid_lat=moments[2] / area
        )
        return when(F.abs(area) > AREA_EPSILON_SQ_DEGREES, point)

    return let(_surface_moments(polygons, _ring_moments), compute_centroid)


def _surface_moments(polygons: ColumnOrName, ring_moments_fn) -> Column:
    """Sum the ring moments, adding shells and subtracting holes regardless of winding order."""

    def compute_signed_moments(ring: Column, ring_index: Column) -> Column:
        sign = when(ring_index == 0, 1).otherwise(-1)
        return let(
            ring_moments_fn(ring),
            lambda moments: transform(moments, lambda x: x * sign * signum(moments[0])),
        )

    return _sum_moments(
        flatten(
            transform(polygons, lambda rings: transform(rings, compute_signed_moments))
        )
    )


def _ring_moments(ring: Column) -> Column:
    """Compute the signed moments [area, area * x, area * y] by fan triangulation from the ring's first vertex."""
    x0, y0 = ring[0][0], ring[0][1]

    def compute_triangle_moments(start: Column, end: Column) -> Column:
        x1 = start[0]
        y1 = start[1]
        x2 = end[0]
        y2 = end[1]
        return let(
            ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2,
            lambda area: array(
                area, area * (x0 + x1 + x2) / 3, area * (y0 + y1 + y2) / 3
            ),
        )

    return _sum_moments(zip_with(ring, next_vertices(ring), compute_triangle_moments))


def _sum_moments(moments: Column) -> Column:
    return aggregate(
        moments, lit([0.0] * 3), lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    )
