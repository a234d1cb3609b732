"""An exact point-in-polygon join, planned as an equi-join on grid cells.

A point is inside a ring if a ray cast eastwards from it crosses the ring an odd number of times. The shapes
are split along a square grid so that most edges are never tested against a given point:

- A cell that no edge touches has one precomputed result for all its points. Most points cost a single hash lookup.
- A boundary cell stores the edges that touch it. The edges further east are summarised in `crossings`, the
  number of them crossed by a ray along the cell's southern side. For a ray further north, that number
  changes parity only at the latitude of a vertex where the ring passes between those edges and the cell's
  own. Each stored edge flags which of its endpoints is such a vertex (a "turn").

The cost per point is therefore nearly independent of the number and complexity of the shapes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, size

from skytally.operators.edge_grid import (
    CELL_KEY,
    CELLS_PER_DEGREE,
    RING_KEY,
    cell_index,
    edges_by_cell,
    key_bytes,
)
from skytally.operators.reuse import NARROW_ROW_BYTES, prepare_lookup

# Whether `ring` contains the point (_x, _y); null if the point lies on one of its edges.
_RING_CONTAINS_SQL = """
    aggregate(ring.edges, ring.crossings, (crossed, e) -> crossed + CASE
        WHEN _y < e.y1 THEN 0
        WHEN _y < e.y2 THEN e.lower_turn + int(nullif(e.dx * (_y - e.y1) - e.dy * (_x - e.x1), 0D) > 0)
        WHEN _y = e.y2 AND _x >= e.top_west AND _x <= e.top_east THEN NULL
        ELSE e.turns
    END) % 2 = 1"""
_INSIDE_SQL = f"""
    array_distinct(array_except(
        filter(_shells, ring -> {_RING_CONTAINS_SQL}).polygon,
        filter(_holes, ring -> ({_RING_CONTAINS_SQL}) IS NOT FALSE).polygon
    ).key)"""
_ON_BORDER_SQL = f"""
    sort_array(array_distinct(filter(concat(_shells, _holes), ring -> ({_RING_CONTAINS_SQL}) IS NULL).polygon.key))"""

_WORKING_COLUMNS = (*CELL_KEY, "_x", "_y", "_answer", "_shells", "_holes", "_bytes")


class PolygonIndex:
    """A spatial index for point-in-polygon lookups. The index is broadcast if its measured size allows."""

    def __init__(self, shapes_df: DataFrame):
        self._cells = prepare_lookup(
            _build_cell_index(_split_rings_by_cell(edges_by_cell(shapes_df))),
            col("_bytes"),
        )

    def locate(self, points_df: DataFrame, with_borders: bool = False) -> DataFrame:
        """Add `inside`: the sorted keys of the shapes that strictly contain (`longitude`, `latitude`).

        Each point yields exactly one row, with an empty array if a coordinate is missing. `with_borders`
        also adds `border`, the sorted keys of the shapes that have the point on an edge or vertex.
        """
        result_columns = {"inside": expr(f"coalesce(_answer, {_INSIDE_SQL}, array())")}
        if with_borders:
            result_columns["border"] = expr(f"coalesce({_ON_BORDER_SQL}, array())")
        x, y = col("longitude"), col("latitude")
        point_cells_df = points_df.withColumns(
            {"_x": x, "_y": y, "_row": cell_index(y), "_col": cell_index(x)}
        )
        return (
            point_cells_df.join(self._cells, CELL_KEY, "left")
            .withColumns(result_columns)
            .drop(*_WORKING_COLUMNS)
        )


def _split_rings_by_cell(cell_edges_df: DataFrame) -> DataFrame:
    """Return one row per ring and cell that it touches or encloses, with `edges` and `crossings`."""
    edge_sql = """struct(x1, y1, y2, x2 - x1 AS dx, y2 - y1 AS dy, lower_turn, lower_turn + upper_turn AS turns,
                     if(y1 = y2, least(x1, x2), x2) AS top_west, if(y1 = y2, greatest(x1, x2), x2) AS top_east)"""
    boundary_cells_df = (
        cell_edges_df.repartition("_row")
        .selectExpr(
            "*",
            f"_row / {CELLS_PER_DEGREE} AS south",
            f"_col / {CELLS_PER_DEGREE} AS west",
        )
        .selectExpr(
            "*",
            f"int(x1 >= west + 1 / {CELLS_PER_DEGREE} AND y1 > south) AS lower_turn",
            f"int(x2 >= west + 1 / {CELLS_PER_DEGREE} AND y2 > south) AS upper_turn",
        )
        .groupBy(*CELL_KEY, *RING_KEY)
        .agg(
            expr(f"collect_list({edge_sql}) AS edges"),
            # An edge that spans several grid columns is counted only in the westernmost.
            expr(
                "count_if(least(x1, x2) >= west AND y1 <= south AND y2 > south) AS crossed_here"
            ),
        )
    )
    east_to_west_window = Window.partitionBy("_row", *RING_KEY).orderBy(desc("_col"))
    crossings_df = boundary_cells_df.withColumns(
        {
            "crossed": F.sum("crossed_here").over(east_to_west_window),
            "next_touched": lead("_col").over(east_to_west_window),
        }
    )
    # After an odd number of crossings, the cells up to the next boundary cell lie entirely inside the ring.
    covered_grid_columns = expr(
        "explode(sequence(_col, if(crossed % 2 = 1, next_touched + 1, _col)))"
    )
    return crossings_df.withColumn("reached", covered_grid_columns).selectExpr(
        "_row",
        "reached AS _col",
        *RING_KEY,
        "int(if(reached = _col, crossed - crossed_here, crossed)) AS crossings",
        "if(reached = _col, edges, array()) AS edges",
    )


def _build_cell_index(cell_rings_df: DataFrame) -> DataFrame:
    """Return one row per cell, with either a precomputed `_answer` or the `_shells` and `_holes` to test."""
    ring_sql = "struct(struct(key, polygon_pos) AS polygon, crossings, edges)"
    cells_df = cell_rings_df.groupBy(*CELL_KEY).agg(
        expr(
            f"sort_array(collect_list({ring_sql}) FILTER (WHERE ring_pos = 0)) AS shells"
        ),
        expr(f"collect_list({ring_sql}) FILTER (WHERE ring_pos > 0) AS holes"),
        expr("any(size(edges) > 0) AS touched"),
        F.sum(key_bytes() + (size("edges") + 1) * (2 * NARROW_ROW_BYTES)).alias(
            "_bytes"
        ),
    )
    return cells_df.selectExpr(
        *CELL_KEY,
        "if(touched, NULL, array_distinct(array_except(shells.polygon, holes.polygon).key)) AS _answer",
        "if(touched, shells, NULL) AS _shells",
        "if(touched, holes, NULL) AS _holes",
        "_bytes",
    )
