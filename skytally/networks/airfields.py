"""Airfields, detected as connected components of grid cells with surface reports, and the trips between them.

A site is identified by its cell with the smallest x, with ties broken by the smallest y.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr

from skytally.functions.cells import X_STEP, decode_cell_id, encode_cell_id
from skytally.functions.epochs import DAY
from skytally.ingest.reports import has_coordinates
from skytally.operators.components import with_connected_component
from skytally.operators.reuse import prepare_lookup, materialize
from skytally.operators.timeline import Timeline
from skytally.schemas import COORDINATE_COLUMNS

SITE_CELLS_PER_DEGREE = 64
MIN_SITE_REPORTS = 5

MOVEMENT_ORDER = Timeline(("icao24",), "time_position", slice_seconds=7 * DAY)

_NEIGHBOUR_OFFSETS = (1, X_STEP - 1, X_STEP, X_STEP + 1)


def find_ground_sites(
    reports_df: DataFrame, min_reports: int = MIN_SITE_REPORTS
) -> DataFrame:
    """Return the size and centre of each site with at least `min_reports` reports."""
    sites_df = _aggregate_sites(_occupied_cells(reports_df), min_reports)
    return sites_df.select(
        *decode_cell_id("patch"),
        "cells",
        "reports",
        "aircraft",
        "centre_lon",
        "centre_lat"
    )


def build_origin_destination_table(
    reports_df: DataFrame, movements_df: DataFrame, min_reports: int = MIN_SITE_REPORTS
) -> DataFrame:
    """Build the origin-destination table for the sites returned by `find_ground_sites`.

    A trip is a take-off from a site where the aircraft's next movement is a landing at a site, with no time limit.
    """
    occupied_df = _occupied_cells(reports_df)
    site_cells_df = (
        occupied_df.select("node", "patch")
        .distinct()
        .join(_aggregate_sites(occupied_df, min_reports), "patch", "left_semi")
    )
    movement_cells_df = movements_df.withColumn(
        "node", encode_cell_id(*COORDINATE_COLUMNS, SITE_CELLS_PER_DEGREE)
    )
    is_trip = expr("previous_movement = 'takeoff' AND movement = 'landing'")
    lag_columns = ["movement", "patch", "ident", "time_position"]
    return (
        MOVEMENT_ORDER.steps_where(
            movement_cells_df.join(prepare_lookup(site_cells_df), "node", "left"),
            is_trip,
            lag_columns,
        )
        .filter("previous_patch IS NOT NULL AND patch IS NOT NULL")
        .groupBy(
            *decode_cell_id("previous_patch", "origin"),
            *decode_cell_id("patch", "destination")
        )
        .agg(
            F.min("previous_ident").alias("origin_ident"),
            F.min("ident").alias("destination_ident"),
            count("*").alias("trips"),
            count_distinct("icao24").alias("aircraft"),
            avg(col("time_position") - col("previous_time_position")).alias(
                "mean_duration_s"
            ),
        )
    )


def _occupied_cells(reports_df: DataFrame) -> DataFrame:
    """Aggregate surface reports by cell (`node`) and aircraft, and add each cell's connected component (`patch`)."""
    occupied_df = (
        reports_df.filter(col("on_ground") & has_coordinates())
        .groupBy(
            encode_cell_id(*COORDINATE_COLUMNS, SITE_CELLS_PER_DEGREE).alias("node"),
            "icao24",
        )
        .agg(
            count("*").alias("seen"),
            F.sum("longitude").alias("lon_sum"),
            F.sum("latitude").alias("lat_sum"),
        )
    )
    return with_connected_component(materialize(occupied_df), _NEIGHBOUR_OFFSETS)


def _aggregate_sites(occupied_df: DataFrame, min_reports: int) -> DataFrame:
    sites_df = occupied_df.groupBy("patch").agg(
        count_distinct("node").alias("cells"),
        F.sum("seen").alias("reports"),
        count_distinct("icao24").alias("aircraft"),
        (F.sum("lon_sum") / F.sum("seen")).alias("centre_lon"),
        (F.sum("lat_sum") / F.sum("seen")).alias("centre_lat"),
    )
    return sites_df.filter(col("reports") >= min_reports)
