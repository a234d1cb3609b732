"""Exact nearest-border search at any distance, without testing every edge.

The search refines a grid from the quadrants of the plane down to small cells. An edge can be the nearest to a
point in a cell only if it is no farther from the cell's centre than the nearest edge plus the cell's diagonal.
Each level uses that bound to prune the parent cell's candidate edges, and only for cells that contain
points. Each point is then joined to the few candidates remaining for its cell.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sqrt,
    struct,
    try_divide,
)

from skytally.functions.columns import clamp
from skytally.operators.edge_grid import extract_edges, key_bytes
from skytally.operators.reuse import prepare_lookup, materialize

TIE_DEGREES = 1e-9

# Cell widths in degrees, from coarsest (quadrants) to finest. Each evenly divides the previous one.
_CELL_WIDTHS = (2.0**1023, 4.0, 0.25)
_CENTRE_COLUMNS = ["_cx", "_cy"]


def with_nearest_border(points_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Add the key of the `nearest` shape and the planar `distance` to its closest edge.

    Shapes within `TIE_DEGREES` of the minimum distance tie, and the smallest key breaks the tie. Both columns are
    null if there are no edges. `points_df` must have distinct rows with `longitude` and `latitude`, and is read twice.
    """
    point_cells_df = points_df.withColumns(
        _cell_centre("longitude", "latitude", _CELL_WIDTHS[-1])
    )
    candidates_df = _candidate_edges(
        materialize(point_cells_df.select(*_CENTRE_COLUMNS).distinct()), shapes_df
    )
    distances_df = (
        point_cells_df.join(candidates_df, _CENTRE_COLUMNS, "left")
        .groupBy(*points_df.columns, "key")
        .agg(F.min(_distance_to_edge("longitude", "latitude")).alias("gap"))
        .groupBy(*points_df.columns)
        .agg(
            F.min("gap").alias("distance"),
            collect_list(struct("key", "gap")).alias("_shapes"),
        )
    )
    tied_shapes = F.filter(
        "_shapes", lambda shape: shape["gap"] <= col("distance") + TIE_DEGREES
    )
    return distances_df.withColumn("nearest", array_min(tied_shapes["key"])).drop(
        "_shapes"
    )


def _candidate_edges(occupied_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Return, for each occupied cell, the edges that could be the nearest to a point in it."""
    quadrant_centre = explode(lit([-_CELL_WIDTHS[0] / 2, _CELL_WIDTHS[0] / 2]))
    edges_df = extract_edges(shapes_df).drop("polygon_pos", "ring_pos")
    candidates_df = prepare_lookup(
        edges_df.withColumn("_cx", quadrant_centre).withColumn("_cy", quadrant_centre),
        key_bytes(),
    )
    distance = _distance_to_edge("x", "y")
    for parent_width, width in pairwise(_CELL_WIDTHS):
        cells_df = (
            occupied_df.withColumns(_cell_centre(*_CENTRE_COLUMNS, width))
            .distinct()
            .toDF("x", "y")
        )
        search_radii_df = (
            cells_df.withColumns(_cell_centre("x", "y", parent_width))
            .join(candidates_df, _CENTRE_COLUMNS)
            .groupBy("x", "y", *_CENTRE_COLUMNS)
            .agg(
                (F.min(distance) + (width * math.sqrt(2) + 2 * TIE_DEGREES)).alias(
                    "reach"
                )
            )
        )
        in_range_df = search_radii_df.join(candidates_df, _CENTRE_COLUMNS).filter(
            distance <= col("reach")
        )
        candidates_df = prepare_lookup(
            in_range_df.selectExpr("x AS _cx", "y AS _cy", *edges_df.columns),
            key_bytes(),
        )
    return candidates_df


def _cell_centre(x: str, y: str, width: float) -> dict[str, Column]:
    return {
        name: (floor(col(axis) / width) + 0.5) * width
        for name, axis in zip(_CENTRE_COLUMNS, (x, y))
    }


def _distance_to_edge(x: str, y: str) -> Column:
    x1, y1 = col("x1"), col("y1")
    dx, dy = col("x2") - x1, col("y2") - y1
    px, py = col(x) - x1, col(y) - y1
    projection = clamp(try_divide(px * dx + py * dy, dx * dx + dy * dy), 0.0, 1.0)
    return sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)
