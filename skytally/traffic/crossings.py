"""Locate border crossings between regions. The inputs are fixes with one `ident` each."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, floor, get

from skytally.operators.border_contact import with_first_contact
from skytally.tracks.points import (
    MAX_STEP_SECONDS,
    TIME_AND_COORDINATE_COLUMNS,
    TRACK_ORDER,
)
from skytally.traffic.transitions import is_region_change

GATE_CELLS_PER_DEGREE = 2


def find_border_crossings(labelled_fixes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Find where and when each leg between two regions first intersects either border, assuming constant speed."""

    def interpolate(start_col: str, end_col: str) -> Column:
        return col(start_col) + col("fraction") * (col(end_col) - col(start_col))

    steps = TRACK_ORDER.near_neighbours(
        labelled_fixes, MAX_STEP_SECONDS, before=["ident", *TIME_AND_COORDINATE_COLUMNS]
    )
    legs = steps.filter(is_region_change()).selectExpr(
        "icao24",
        "time_position",
        "previous_time_position AS from_time",
        "array(previous_ident, ident) AS keys",
        "previous_longitude AS from_x",
        "previous_latitude AS from_y",
        "longitude AS to_x",
        "latitude AS to_y",
    )
    return with_first_contact(legs, shapes).select(
        "icao24",
        "time_position",
        get("keys", 0).alias("ident_prev"),
        get("keys", 1).alias("ident_new"),
        interpolate("from_x", "to_x").alias("crossing_lon"),
        interpolate("from_y", "to_y").alias("crossing_lat"),
        interpolate("from_time", "time_position").alias("crossing_time"),
    )


def crossings_per_gate(
    crossings: DataFrame, cells_per_degree: int = GATE_CELLS_PER_DEGREE
) -> DataFrame:
    """Count crossings per ordered region pair and grid cell, with the cell's share and mean crossing location."""
    pair_cols = ("ident_prev", "ident_new")
    # Borders often follow grid lines. Round to nine decimals so floating-point error does not split a gate.
    x, y = (
        floor(F.round(axis, 9) * cells_per_degree).cast("int")
        for axis in ("crossing_lon", "crossing_lat")
    )
    return (
        crossings.groupBy(*pair_cols, x.alias("cell_x"), y.alias("cell_y"))
        .agg(
            avg("crossing_lon").alias("gate_lon"),
            avg("crossing_lat").alias("gate_lat"),
            count("*").alias("crossings"),
            count_distinct("icao24").alias("aircraft"),
        )
        .withColumn(
            "pair_share",
            col("crossings") / F.sum("crossings").over(Window.partitionBy(*pair_cols)),
        )
    )
