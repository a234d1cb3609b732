"""Tests for the grid-based geometry operators against a brute-force scan of every edge.

Coordinates are multiples of 1/8, so all arithmetic is exact and many points lie on edges, vertices and
grid lines. The random rings may self-intersect.
"""

import math
import random
from itertools import pairwise, product

import pytest

from skytally.functions.polygons import POLYGONS_TYPE
from skytally.operators.border_distance import with_nearest_border
from skytally.operators.polygon_index import PolygonIndex
from tests.building import box
from tests.comparing import assert_same_rows

POINTS_SCHEMA = "longitude double, latitude double"


def generate_shapes(seed):
    rng = random.Random(seed)

    def generate_ring():
        vertices = [
            [rng.randint(-10, 10) / 4, rng.randint(-10, 10) / 4]
            for _ in range(rng.randint(3, 9))
        ]
        return [*vertices, vertices[0]]

    shapes = {
        key: [
            [generate_ring() for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 2))
        ]
        for key in range(6)
    }
    return shapes | {
        6: [[box(-3.0, -3.0, 3.0, 3.0), box(-1.75, -1.75, 1.5, 1.5)]],
        7: None,
        8: [],
    }


def create_shapes_df(spark, shapes):
    return spark.createDataFrame(
        list(shapes.items()), f"key int, polygons {POLYGONS_TYPE}"
    )


def edges(polygons):
    return [
        edge for rings in polygons or () for ring in rings for edge in pairwise(ring)
    ]


def ring_contains_point(ring, x, y):
    """Return whether the point is inside the ring by the even-odd rule, or None if it is on the boundary."""
    is_inside = False
    for (x1, y1), (x2, y2) in pairwise(ring):
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if (
            cross_product == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return None
        is_inside ^= (y1 > y) != (y2 > y) and (cross_product > 0) == (y2 > y1)
    return is_inside


def contains(polygons, x, y):
    return any(
        ring_contains_point(shell, x, y)
        and all(ring_contains_point(hole, x, y) is False for hole in holes)
        for shell, *holes in polygons or ()
    )


def touches(polygons, x, y):
    return any(
        ring_contains_point(ring, x, y) is None
        for rings in polygons or ()
        for ring in rings
    )


def distance(edge, x, y):
    start = complex(*edge[0])
    end = complex(*edge[1])
    point = complex(x, y)
    edge_fraction = (
        0 if start == end else min(max(((point - start) / (end - start)).real, 0), 1)
    )
    return abs(point - start - edge_fraction * (end - start))


def assert_spatial_join_matches_brute_force(spark, shapes):
    points = [(x / 8, y / 8) for x, y in product(range(-26, 27), repeat=2)]
    located_df = PolygonIndex(create_shapes_df(spark, shapes)).locate(
        spark.createDataFrame(points, POINTS_SCHEMA), with_borders=True
    )
    assert_same_rows(
        located_df.collect(),
        [
            (
                *point,
                *(
                    [key for key in shapes if predicate(shapes[key], *point)]
                    for predicate in (contains, touches)
                ),
            )
            for point in points
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_spatial_join_matches_brute_force(spark, seed):
    assert_spatial_join_matches_brute_force(spark, generate_shapes(seed))


def test_spatial_join_handles_cells_fully_inside_shell_or_hole(spark):
    assert_spatial_join_matches_brute_force(
        spark, {1: [[box(-3.0, -3.0, 3.0, 3.0), box(-1.25, -1.25, 1.25, 1.25)]]}
    )


def test_spatial_join_matches_brute_force_without_broadcast(spark, as_if_large):
    assert_spatial_join_matches_brute_force(spark, generate_shapes(seed=3))


def test_null_and_out_of_range_coordinates_match_no_polygon(spark):
    points_df = spark.createDataFrame(
        [(None, None), (2.0, None), (None, 2.0), (1e300, 2.0), (2.0, -1e18)],
        POINTS_SCHEMA,
    )
    located_df = PolygonIndex(create_shapes_df(spark, generate_shapes(seed=0))).locate(
        points_df
    )
    assert [row.inside for row in located_df.collect()] == [[]] * 5


def test_nearest_border_matches_brute_force_at_any_distance(spark):
    shapes = generate_shapes(seed=4)
    rng = random.Random(4)
    points = {
        (rng.randint(-40, 40) / 8 * scale, rng.randint(-40, 40) / 8 * scale)
        for scale in [1, 1, 3, 40] * 60
    }
    expected = []
    for x, y in points:
        distances = {
            key: min(
                (distance(edge, x, y) for edge in edges(shapes[key])), default=math.inf
            )
            for key in shapes
        }
        min_distance = min(distances.values())
        expected.append(
            (
                x,
                y,
                min_distance,
                min(key for key in distances if distances[key] <= min_distance + 1e-9),
            )
        )
    result_df = with_nearest_border(
        spark.createDataFrame(list(points), POINTS_SCHEMA),
        create_shapes_df(spark, shapes),
    )
    assert_same_rows(result_df.collect(), expected)


def test_nearest_border_is_null_without_edges(spark):
    result_df = with_nearest_border(
        spark.createDataFrame([(1.0, 2.0)], POINTS_SCHEMA),
        create_shapes_df(spark, {1: None}),
    )
    assert result_df.collect() == [(1.0, 2.0, None, None)]
