"""Decompose shapes into edges and index them on a square grid, so spatial operations can run as equi-joins.

Shapes are rows with a non-null `key` and `polygons`, nested as described in `skytally.functions.polygons`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    inline,
    octet_length,
    sequence,
)

from skytally.functions.columns import ColumnOrName, as_column
from skytally.functions.polygons import next_vertices

# A power of two, so that cell indices are computed without floating-point error.
CELLS_PER_DEGREE = 2
CELL_KEY = ["_row", "_col"]
RING_KEY = ["key", "polygon_pos", "ring_pos"]


def cell_index(coordinate: ColumnOrName) -> Column:
    """Return the grid row of a latitude or the grid column of a longitude, or null on integer overflow."""
    return floor(as_column(coordinate) * CELLS_PER_DEGREE).try_cast("int")


def explode_cell_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per grid index between two coordinates, inclusive."""
    return explode(sequence(cell_index(start), cell_index(end)))


def extract_edges(shapes_df: DataFrame) -> DataFrame:
    """Return one row per ring edge, from (`x1`, `y1`) to (`x2`, `y2`), oriented so that `y1 <= y2`.

    Two shapes that share a border therefore compute identical values for it, regardless of winding order.
    """
    endpoints = arrays_zip(col("ring").alias("a"), next_vertices("ring").alias("b"))
    return (
        shapes_df.selectExpr(
            "key", "posexplode_outer(polygons) AS (polygon_pos, rings)"
        )
        .selectExpr("key", "polygon_pos", "posexplode(rings) AS (ring_pos, ring)")
        .select(*RING_KEY, inline(endpoints))
        .selectExpr(
            *RING_KEY, "if(a[1] <= b[1], a, b) AS low", "if(a[1] <= b[1], b, a) AS high"
        )
        .selectExpr(
            *RING_KEY, "low[0] AS x1", "low[1] AS y1", "high[0] AS x2", "high[1] AS y2"
        )
    )


def edges_by_cell(shapes_df: DataFrame) -> DataFrame:
    """Return one row per edge and grid cell that the edge's bounding box intersects."""
    return (
        extract_edges(shapes_df)
        .withColumn("_row", explode_cell_range("y1", "y2"))
        .withColumn("_col", explode_cell_range("x1", "x2"))
    )


def key_bytes() -> Column:
    """Estimate the size of a shape's key in bytes, for any key type."""
    return octet_length(col("key").cast("string"))
