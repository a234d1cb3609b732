"""Distance flown and detour metrics per region. The inputs are fixes with one `ident` each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    struct,
    try_divide,
    when,
)

from skytally.functions.epochs import HOUR, utc_date
from skytally.functions.sphere import great_circle_km
from skytally.regions.catalog import all_inside_regions
from skytally.tracks.points import (
    MAX_SPEED_MS,
    MAX_STEP_SECONDS,
    TIME_AND_COORDINATE_COLUMNS,
    TRACK_ORDER,
    flown_legs,
    incoming_leg_columns,
)
from skytally.traffic.transitions import is_region_change


def distance_flown(labelled_fixes: DataFrame) -> DataFrame:
    """Sum flight hours and kilometres per label and day, attributing each leg entirely to its end point."""
    return (
        flown_legs(labelled_fixes)
        .groupBy("ident", utc_date("time_position").alias("traffic_day"))
        .agg(
            count("*").alias("legs"),
            count_distinct("icao24").alias("aircraft"),
            (F.sum("gap_s") / HOUR).alias("flight_hours"),
            F.sum("leg_km").alias("distance_km"),
        )
    )


def compute_detours(labelled_fixes: DataFrame) -> DataFrame:
    """Compare the flown and direct distances of transits, per region and day of entry.

    A transit is an airborne visit with at least two points, no position jump, and an observed entry from and
    exit to another label. Its direct distance is the great-circle distance from its first point to its last.
    """
    direct_km = great_circle_km(
        ("entry.longitude", "entry.latitude"), ("exit.longitude", "exit.latitude")
    )
    return (
        _find_transits(labelled_fixes)
        .groupBy("ident", utc_date("run_start").alias("traffic_day"))
        .agg(
            count("*").alias("transits"),
            F.sum("flown_km").alias("flown_km"),
            F.sum(direct_km).alias("direct_km"),
        )
        .withColumn("detour_ratio", try_divide("flown_km", "direct_km"))
    )


def _find_transits(labelled_fixes: DataFrame) -> DataFrame:
    leg = incoming_leg_columns()
    is_internal_leg = ~col("begins")
    # Each aggregate function is applied twice: to compute partial aggregates, then to merge them per visit.
    agg_specs = {
        "entry": (F.min, struct(*TIME_AND_COORDINATE_COLUMNS)),
        "exit": (F.max, struct(*TIME_AND_COORDINATE_COLUMNS)),
        "flown_km": (F.sum, when(is_internal_leg, leg["leg_km"])),
        "came_in": (bool_or, is_region_change()),
        "went_out": (bool_or, col("next_ident") != col("ident")),
        "is_spoiled": (
            bool_or,
            col("on_ground") | (is_internal_leg & (leg["speed_ms"] > MAX_SPEED_MS)),
        ),
    }
    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items()
    ]
    return (
        TRACK_ORDER.run_pieces(
            labelled_fixes,
            "ident",
            MAX_STEP_SECONDS,
            partial_aggs,
            before=TIME_AND_COORDINATE_COLUMNS,
            after=["ident"],
        )
        .filter(all_inside_regions("ident"))
        .groupBy(*TRACK_ORDER.run_key, "ident")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()))
        .filter("came_in AND went_out AND NOT is_spoiled AND flown_km IS NOT NULL")
    )
