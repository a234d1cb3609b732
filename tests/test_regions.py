"""Tests for boundary loading, region selection and report labelling."""

import json

from skytally.plans.boundaries import load_boundaries
from skytally.regions.boundaries import (
    validate_downloads,
    extract_features,
    get_latest_edition,
)
from skytally.regions.catalog import OUTSIDE_LABEL, select_regions
from tests.building import (
    SHAPES,
    make_airspace,
    box,
    make_download,
    feature,
    features,
    make_dataframe,
    geometry,
    report,
    make_report_log,
)
from tests.comparing import collect_sorted_rows

SQUARE = geometry([box(0, 0, 2, 2)])


def test_invalid_downloads_are_rejected_with_reason(spark):
    # The truncated and error response bodies are synthetic.
    valid_download = make_download(1, features())
    invalid_bodies = [
        None,
        valid_download["body"][:-40],
        '{"error": {"code": 500}}',
        [],
    ]
    downloads = [
        make_download(0, features()[:1]),
        valid_download,
        *(
            make_download(file_id, body)
            for file_id, body in enumerate(invalid_bodies, 2)
        ),
    ]
    validated_df = validate_downloads(
        make_dataframe(spark, "boundary_files", downloads)
    )

    problems = [
        problem
        for _, problem in collect_sorted_rows(validated_df, "file_id", "problem")
    ]
    assert problems == [
        None,
        None,
        "no_body",
        "malformed",
        "no_feature_list",
        "no_features",
    ]
    assert collect_sorted_rows(
        get_latest_edition(validated_df), "file_id", "ident"
    ) == [(1, ident) for ident in SHAPES]


def test_extract_features_preserves_geometry_and_extra_properties(spark):
    raw_features = [
        {"properties": {"IDENT": " zab", "FLOOR": 180}, "geometry": SQUARE},
        {"properties": None},
        None,
    ]
    downloads_df = make_dataframe(
        spark,
        "boundary_files",
        [make_download(1, json.dumps({"features": raw_features}))],
    )
    first, *empty_features = (
        extract_features(validate_downloads(downloads_df))
        .orderBy("feature_pos")
        .collect()
    )

    assert (first.objectid, first.ident, first.properties["FLOOR"]) == (
        None,
        " zab",
        "180",
    )
    assert json.loads(first.geometry_json) == SQUARE
    assert [
        (row.feature_pos, row.ident, row.geometry_json) for row in empty_features
    ] == [(1, None, None), (2, None, None)]


def test_features_without_valid_polygon_are_retained_and_reported(
    spark, tmp_path, caplog
):
    shapes = {
        "fine": SQUARE,
        "in metres": geometry([box(0, 0, 2, 500_000)]),
        "point": {"type": "Point", "coordinates": [1, 1]},
        "bare": None,
    }
    loaded_df = load_boundaries(
        make_dataframe(spark, "boundary_files", [make_download(1, features(shapes))]),
        str(tmp_path),
    )

    assert loaded_df.count() == 4 and "3 boundary shapes are unusable" in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unusable_shapes"), "ident", "problem"
    ) == [
        ("bare", "no_geometry"),
        ("in metres", "bad_coordinates"),
        ("point", "not_a_polygon"),
    ]


def test_selects_first_record_per_centre_unless_pinned(spark):
    idents = {1: "ZNY", 3: "ZAB", 4: "zau", 5: "ZAU ", 6: None, 114: "ZNY"}
    candidates = [
        feature(2, "ZAB", None),
        *(feature(object_id, ident, SQUARE) for object_id, ident in idents.items()),
    ]

    regions_df = select_regions(make_dataframe(spark, "airspace_features", candidates))
    assert collect_sorted_rows(regions_df, "ident", "objectid", "geometry_type") == [
        ("ZAB", 2, None),
        ("ZNY", 114, "Polygon"),
    ]
    assert collect_sorted_rows(
        select_regions(make_dataframe(spark, "airspace_features", candidates[:-1])),
        "ident",
    ) == [("ZAB",)]


def test_assigns_region_only_to_strictly_interior_points(spark, airspace):
    interior_points = {
        (1.0, 1.0): "ZAB",
        (2.0, 4.0): "ZAB",
        (15.0, 5.0): "ZBW",
        (31.0, 1.0): "ZDC",
        (41.0, 1.0): "ZFW",
    }
    in_hole = (5.0, 5.0)
    hole_edge = (4.0, 5.0)
    shared_edge = (10.0, 5.0)
    corner = (10.0, 10.0)
    slanted_edge = (45.0, 5.0)
    unmatched_points = [
        in_hole,
        hole_edge,
        shared_edge,
        corner,
        slanted_edge,
        (48.0, 8.0),
        (None, None),
        (1.0, None),
    ]
    positions = airspace.enrich(
        make_report_log(
            spark,
            [report("a", 0, *point) for point in [*interior_points, *unmatched_points]],
        )
    ).collect()

    assert len(positions) == len(interior_points) + len(unmatched_points)
    for row in positions:
        ident = interior_points.get((row.longitude, row.latitude))
        assert (row.ident, row.region_name) == (
            (ident, f"{ident} centre") if ident else (OUTSIDE_LABEL, None)
        )


def test_labels_report_in_overlapping_regions(spark):
    airspace = make_airspace(spark, {"ZTL": SQUARE} | SHAPES)
    reports_df = make_report_log(spark, [report("a", 0, 1.0, 1.0)])
    assert collect_sorted_rows(airspace.enrich(reports_df), "ident") == [
        ("ZAB",),
        ("ZTL",),
    ]
    assert collect_sorted_rows(airspace.label(reports_df), "ident") == [("ZAB",)]
    assert collect_sorted_rows(airspace.label_all(reports_df), "idents") == [
        (["ZAB", "ZTL"],)
    ]
