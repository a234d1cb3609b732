"""Locate signal dropouts of airborne aircraft to distinguish poor receiver coverage from low traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    median,
    try_add,
    try_subtract,
    when,
)

from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY
from skytally.tracks.points import TIME_AND_COORDINATE_COLUMNS, TRACK_ORDER

# An aircraft is removed from the live map after a reporting gap longer than this.
DROPOUT_SECONDS = 300


def dropouts_per_cell(fixes: DataFrame, max_gap: int = DROPOUT_SECONDS) -> DataFrame:
    """Count airborne track points followed by a gap of more than `max_gap` seconds, per one-degree cell.

    Points within `max_gap` of the latest fix cannot be classified yet and are excluded. The median only
    includes gaps that have ended.
    """
    deadline = try_add("time_position", lit(max_gap))
    is_dropout = coalesce(col("next_time_position") > deadline, lit(True))
    x, y = (floor(axis).try_cast("int") for axis in COORDINATE_COLUMNS)
    return (
        TRACK_ORDER.neighbours(
            fixes.select(*REPORT_KEY, *TIME_AND_COORDINATE_COLUMNS, "on_ground"),
            after=["time_position"],
        )
        .filter(
            ~col("on_ground") & (deadline < fixes.agg(F.max("time_position")).scalar())
        )
        .groupBy(x.alias("cell_x"), y.alias("cell_y"))
        .agg(
            count("*").alias("points"),
            count_if(is_dropout).alias("dropouts"),
            count_distinct(when(is_dropout, col("icao24"))).alias("aircraft_lost"),
            (count_if(is_dropout) / count("*")).alias("dropout_share"),
            median(
                when(is_dropout, try_subtract("next_time_position", "time_position"))
            ).alias("median_gap_s"),
        )
    )
