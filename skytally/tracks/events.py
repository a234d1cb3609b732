"""Detect track events: take-offs, landings and emergencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    octet_length,
    sort_array,
    when,
)

from skytally.operators.reuse import prepare_lookup
from skytally.operators.timeline import Timeline
from skytally.regions.airspace import Airspace
from skytally.schemas import COORDINATE_COLUMNS
from skytally.tracks.points import MAX_STEP_SECONDS, TRACK_ORDER

# Above this pressure altitude in metres, a change in `on_ground` is a data error, not a take-off or landing.
MOVEMENT_CEILING = 3000
# Transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_CODES = ("7500", "7600", "7700")

CONTACT_ORDER = Timeline(("icao24",), "last_contact")


def find_movements(
    labelled_fixes: DataFrame, max_altitude: float = MOVEMENT_CEILING
) -> DataFrame:
    """Find take-offs and landings, using the later point's time and the on-ground point's location."""
    is_landing = col("on_ground")
    location_cols = (*COORDINATE_COLUMNS, "ident")
    airborne_altitude = when(is_landing, col("previous_baro_altitude")).otherwise(
        col("baro_altitude")
    )
    return (
        TRACK_ORDER.near_neighbours(
            labelled_fixes,
            MAX_STEP_SECONDS,
            before=["on_ground", "baro_altitude", *location_cols],
        )
        .filter(
            (is_landing != col("previous_on_ground"))
            & (airborne_altitude < max_altitude)
        )
        .select(
            "icao24",
            "time_position",
            when(is_landing, "landing").otherwise("takeoff").alias("movement"),
            "callsign",
            *(
                when(is_landing, col(name))
                .otherwise(col(f"previous_{name}"))
                .alias(name)
                for name in location_cols
            ),
        )
    )


def find_emergencies(reports: DataFrame, airspace: Airspace) -> DataFrame:
    """Group consecutive reports with the same emergency squawk into episodes, with their region labels.

    A null squawk does not interrupt an episode; any different squawk ends it.
    """
    labelled = airspace.label_all(reports.filter("squawk IS NOT NULL"))
    labels = sort_array(array_distinct(flatten(collect_set("idents"))))
    return (
        CONTACT_ORDER.run_pieces(labelled, "squawk", MAX_STEP_SECONDS, by=["idents"])
        .filter(_is_emergency())
        .groupBy(*CONTACT_ORDER.run_key, "squawk")
        .agg(
            F.max("last_time").alias("final_contact"),
            F.sum("row_count").alias("reports"),
            array_join(labels, ",").alias("idents"),
        )
        .select(
            "icao24",
            col("run_start").alias("first_contact"),
            "final_contact",
            "squawk",
            "reports",
            "idents",
        )
    )


def prefilter_emergency_reports(report_log: DataFrame) -> DataFrame:
    """Filter the report log to rows that can affect an emergency episode, so the rest are never shuffled.

    A report can only replace, extend or end an episode if it is at most `MAX_STEP_SECONDS` after an
    emergency squawk from the same aircraft.
    """
    last_contact = col("last_contact")
    period = floor(last_contact / MAX_STEP_SECONDS)
    alerts = report_log.filter(_is_emergency()).select(
        "icao24", explode(array(period, period + 1)).alias("_period")
    )
    alerts = prepare_lookup(alerts.distinct(), octet_length("icao24"))
    return (
        report_log.withColumn("_period", period)
        .join(alerts, ["icao24", "_period"], "left_semi")
        .drop("_period")
    )


def _is_emergency() -> Column:
    return col("squawk").isin(*EMERGENCY_CODES)
