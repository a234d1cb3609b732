"""Tests for column expressions against hand-computed or published values. Malformed inputs are intentional."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from skytally.functions import cells, epochs, json_values, polygons, sphere
from skytally.functions.hexagons import HexGrid
from skytally.functions.projection import project_equal_area
from tests.building import MIDNIGHT_EPOCH, SHAPES, box, geometry


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each value of column `v`, preserving input order."""

    def evaluate_expression(expression, values, data_type):
        df = spark.createDataFrame(list(enumerate(values)), f"n int, v {data_type}")
        return [result for _, result in sorted(df.select("n", expression).collect())]

    return evaluate_expression


def parse_geojson_polygons():
    return polygons.parse_geojson("v")["polygons"]


def test_epoch_conversions_use_utc_during_session_timezone_dst_gap(evaluate):
    converted = struct(
        epochs.utc_timestamp("v"), epochs.utc_date("v"), epochs.time_of_day("v")
    )
    assert evaluate(converted, [MIDNIGHT_EPOCH + 9005, -1], "bigint") == [
        (datetime(2025, 3, 9, 2, 30, 5), date(2025, 3, 9), "02:30:05"),
        (datetime(1969, 12, 31, 23, 59, 59), date(1969, 12, 31), "23:59:59"),
    ]


def test_out_of_range_epoch_converts_to_null(evaluate):
    converted = struct(epochs.utc_timestamp("v"), epochs.utc_date("v"))
    assert (
        evaluate(converted, [2**63 - 1, -(2**63), None], "bigint") == [(None, None)] * 3
    )


def test_epoch_second_floors_fractional_seconds(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 5, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate(epochs.epoch_second("v"), timestamps, "timestamp_ntz") == [
        MIDNIGHT_EPOCH + 9005,
        -1,
    ]


def test_parse_json_object_requires_single_complete_object_matching_schema(spark):
    valid = {'{"a": 1}': 1, ' \n{"b": {"a": "x"}, "a": 2}\t': 2, "{}": None}
    invalid = [None, "", "null", "[]", '"a"', '{"a": 1', "{'a': 1}", '{"a": "x"}']
    with_trailing_data = [
        '{"a": 1} y',
        '{"a": 1},{}',
        '{"a": 1}]}',
        '{}],"items":[{},{"a": 1}',
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid, *with_trailing_data]], "text string"
    )
    parsed_df = json_values.parse_json_object(
        input_df, "found", col("text"), "a int"
    ).filter("found IS NOT NULL")
    assert dict(parsed_df.select("text", "found.a").collect()) == valid


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "string",
            {
                '"7301e5"': "7301e5",
                '" 0042 "': " 0042 ",
                '""': "",
                "42": "42",
                "{}": None,
                "true": None,
            },
        ),
        (
            "double",
            {
                "12": 12.0,
                "-1.5e2": -150.0,
                '"fast"': None,
                '"NaN"': None,
                "1e999": None,
                "true": None,
            },
        ),
        ("int", {"3": 3, "2147483648": None, '"n/a"': None}),
        (
            "boolean",
            {
                "true": True,
                "false": False,
                '"maybe"': None,
                '"yes"': None,
                '"true"': None,
                "1": None,
            },
        ),
        (
            "array<int>",
            {
                "[1,null,1]": [1, None, 1],
                "[]": [],
                '["a"]': None,
                "7": None,
                '"[1]"': None,
            },
        ),
    ],
)
def test_cast_variant_converts_only_compatible_values(evaluate, kind, expected):
    assert evaluate(
        json_values.cast_variant("parse_json(v)", kind), list(expected), "string"
    ) == list(expected.values())


def test_parse_geojson_returns_null_unless_input_is_a_polygon_in_degrees(evaluate):
    invalid_inputs = [
        None,
        '{"type": "Polygon", "coordinates": [[[0, 0], [1',
        json.dumps({"type": "Point", "coordinates": [1, 2]}),
        json.dumps({"type": "Polygon"}),
        json.dumps(geometry([[[0, 0], [1], [1, 1], [0, 0]]])),
        json.dumps(geometry([box(0, 0, 2e6, 1e6)])),
    ]
    assert evaluate(polygons.parse_geojson("v"), invalid_inputs, "string") == [
        None
    ] * len(invalid_inputs)


def test_equal_area_projection_of_origin_and_reference_point(evaluate):
    projected = project_equal_area(col("v")[0], col("v")[1])
    origin, reference_point = evaluate(
        projected, [[-96.0, 23.0], [-75.0, 35.0]], "array<double>"
    )
    assert origin == pytest.approx([0, 0], abs=1e-6)
    assert reference_point == pytest.approx([1885428.391, 1535969.286], abs=1e-3)


def test_area_ignores_winding_order_and_subtracts_holes(evaluate):
    shell = box(-100, 40, -99, 41)
    hole = box(-99.75, 40.25, -99.5, 40.5)
    shapes = [
        [shell],
        [shell[::-1]],
        [shell[2:] + shell[1:3]],
        [hole],
        [shell, hole],
        [shell, hole[::-1]],
    ]
    areas = evaluate(
        polygons.area_km2(parse_geojson_polygons()),
        [json.dumps(geometry(shape)) for shape in shapes],
        "string",
    )
    assert areas[:3] == pytest.approx([9412.678] * 3, abs=1e-3)
    assert areas[4:] == pytest.approx([areas[0] - areas[3]] * 2)


def test_centroid_is_area_weighted_and_null_for_zero_area(evaluate):
    degenerate = geometry([[[0.1, 0.1], [0.2, 0.2], [0.7, 0.7], [0.1, 0.1]]])
    *centroids, degenerate_centroid = evaluate(
        polygons.centroid(parse_geojson_polygons()),
        map(json.dumps, [*SHAPES.values(), degenerate]),
        "string",
    )
    assert [tuple(centroid) for centroid in centroids] == [
        pytest.approx(point)
        for point in [(5, 5), (15, 5), (6, 1504 / 104), (130 / 3, 10 / 3)]
    ]
    assert degenerate_centroid is None


def test_points_are_assigned_to_nearest_hexagon_centre(evaluate):
    grid = HexGrid.covering(0, 100, 0, 57)
    points = [
        (0.0, 0.0),
        (100.0, 57.0),
        (9.9, 9.9),
        (10.1, 10.1),
        (10.4, 10.4),
        (10.6, 10.6),
    ]
    assert evaluate(
        grid.hexagon("v.x", "v.y"), points, "struct<x double, y double>"
    ) == [
        (0, 0, 0),
        (0, 100, 57),
        (0, 10, 10),
        (0, 10, 10),
        (1, 10, 10),
        (1, 10, 10),
    ]


def test_hex_grid_expands_single_point_extent():
    grid = HexGrid.covering(-100, -100, 0, 0)
    assert (grid.west, grid.lon_step, grid.south, grid.lat_step) == pytest.approx(
        (-110, 0.2, -0.1, 0.2 / 57)
    )


def test_great_circle_distances(evaluate):
    legs = [
        (1.1, 2.2, 1.1, 2.2),
        (179.5, 0.0, -179.5, 0.0),
        (10.0, 30.0, -170.0, -30.0),
        (1.0, None, 2.0, 2.0),
    ]
    distance = sphere.great_circle_km(("v.a", "v.b"), ("v.c", "v.d"))
    assert evaluate(
        distance, legs, "struct<a double, b double, c double, d double>"
    ) == [
        0.0,
        pytest.approx(sphere.KM_PER_DEGREE),
        pytest.approx(math.pi * sphere.EARTH_RADIUS_KM),
        None,
    ]


def test_turn_angle_uses_shortest_rotation_across_north(evaluate):
    angles = evaluate(
        sphere.turn_angle("v.a", "v.b"),
        [(350.0, 10.0), (10.0, 350.0)],
        "struct<a double, b double>",
    )
    assert angles == [20, -20]


def test_cell_ids_round_trip_and_preserve_index_order(spark):
    points = [(-0.3, -0.3), (-0.3, 0.0), (-0.1, -89.9), (0.0, 0.24), (179.9, 0.25)]
    ids_df = spark.createDataFrame(points, "x double, y double").select(
        cells.encode_cell_id("x", "y", 4).alias("id")
    )
    indexes = ids_df.orderBy("id").select(*cells.decode_cell_id("id")).collect()
    assert indexes == [(-2, -2), (-2, 0), (-1, -360), (0, 0), (719, 1)]
