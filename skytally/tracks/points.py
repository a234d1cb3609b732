"""Build track points (one position per aircraft and fix time) and the legs between consecutive points.

Functions here and in downstream modules take fixes as returned by `filter_valid_fixes`. Fix times are
deduplicated in the same shuffle that sorts the track, so no separate pass is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_add,
    try_subtract,
    when,
)

from skytally.functions.epochs import MINUTE
from skytally.functions.sphere import great_circle_km
from skytally.ingest.reports import has_coordinates
from skytally.operators.timeline import Timeline
from skytally.schemas import COORDINATE_COLUMNS

# A reporting gap longer than this ends a flight or a visit.
MAX_STEP_SECONDS = 900
# Upper bound on airliner ground speed. A faster leg has a bad fix at one end.
MAX_SPEED_MS = 400
# Positions are not interpolated across gaps longer than this.
MAX_INTERPOLATED_SECONDS = 300

TRACK_ORDER = Timeline(
    ("icao24",), "time_position", ties=("last_contact",), one_per_instant=True
)
TIME_AND_COORDINATE_COLUMNS = ("time_position", *COORDINATE_COLUMNS)
PREVIOUS_COORDINATE_COLUMNS = ("previous_longitude", "previous_latitude")
NEXT_COORDINATE_COLUMNS = ("next_longitude", "next_latitude")


def filter_valid_fixes(reports: DataFrame) -> DataFrame:
    """Filter deduplicated reports to those with a fix time and both coordinates."""
    return reports.filter(isnotnull("time_position") & has_coordinates())


def incoming_leg_columns() -> dict[str, Column]:
    """Return expressions for `gap_s`, `leg_km` and `speed_ms`. Requires the previous point's coordinates and time."""
    gap = try_subtract("time_position", "previous_time_position")
    distance_km = great_circle_km(PREVIOUS_COORDINATE_COLUMNS, COORDINATE_COLUMNS)
    return {"gap_s": gap, "leg_km": distance_km, "speed_ms": 1000 * distance_km / gap}


def build_tracks(fixes: DataFrame) -> DataFrame:
    """Return each track point with its incoming leg, regardless of gap length (null for an aircraft's first point)."""
    points = TRACK_ORDER.neighbours(fixes, before=TIME_AND_COORDINATE_COLUMNS)
    return points.withColumns(incoming_leg_columns()).drop(
        "previous_time_position", *PREVIOUS_COORDINATE_COLUMNS
    )


def flown_legs(fixes: DataFrame) -> DataFrame:
    """Return points with a valid incoming leg: airborne at both ends, with no long gap or position jump."""
    return (
        TRACK_ORDER.near_neighbours(
            fixes, MAX_STEP_SECONDS, before=[*TIME_AND_COORDINATE_COLUMNS, "on_ground"]
        )
        .filter("NOT on_ground AND NOT previous_on_ground")
        .withColumns(incoming_leg_columns())
        .filter(col("speed_ms") <= MAX_SPEED_MS)
    )


def find_jumps(fixes: DataFrame, max_speed: float = MAX_SPEED_MS) -> DataFrame:
    """Find position outliers, where both the incoming and outgoing speeds exceed `max_speed`."""
    speed_in = incoming_leg_columns()["speed_ms"]
    speed_out = (
        1000
        * great_circle_km(COORDINATE_COLUMNS, NEXT_COORDINATE_COLUMNS)
        / try_subtract("next_time_position", "time_position")
    )
    is_jump = (speed_in > max_speed) & (speed_out > max_speed)
    return TRACK_ORDER.steps_where(
        fixes,
        is_jump,
        before=TIME_AND_COORDINATE_COLUMNS,
        after=TIME_AND_COORDINATE_COLUMNS,
    ).select(
        "icao24",
        *TIME_AND_COORDINATE_COLUMNS,
        speed_in.alias("speed_in_ms"),
        speed_out.alias("speed_out_ms"),
    )


def resample(
    fixes: DataFrame, step: int = MINUTE, max_gap: int = MAX_INTERPOLATED_SECONDS
) -> DataFrame:
    """Resample tracks at multiples of `step` seconds, interpolating linearly across gaps of up to `max_gap` seconds.

    Each point emits the ticks in the interval (previous_time_position, time_position].
    """
    value_cols = (*COORDINATE_COLUMNS, "geo_altitude")
    time = col("time_position")
    previous_time = col("previous_time_position")
    tick = col("tick")
    earliest = coalesce(previous_time + 1, time)
    first_tick = try_add(earliest, pmod(-(earliest % step), lit(step)))
    fraction = (tick - previous_time) / (time - previous_time)

    def interpolate(name: str) -> Column:
        current = col(name)
        previous = col(f"previous_{name}")
        return (
            when(tick == time, current)
            .otherwise(previous + (current - previous) * fraction)
            .alias(name)
        )

    return (
        TRACK_ORDER.near_neighbours(
            fixes, max_gap, before=["time_position", *value_cols]
        )
        .withColumn(
            "tick",
            explode(when(first_tick <= time, sequence(first_tick, time, lit(step)))),
        )
        .select(
            "icao24",
            tick,
            *map(interpolate, value_cols),
            (tick != time).alias("interpolated"),
        )
    )
