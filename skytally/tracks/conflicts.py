"""Detect close encounters and callsign conflicts between pairs of aircraft.

Both use equi-joins on small space or time buckets, so only nearby records are compared. Skewed buckets
are salted across several tasks without dropping any pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    sequence,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from skytally.functions.epochs import period_index
from skytally.functions.sphere import cartesian_km, great_circle_km
from skytally.operators.hot_keys import salted_join
from skytally.operators.latest import latest_per_key
from skytally.operators.reuse import materialize
from skytally.schemas import COORDINATE_COLUMNS

# Standard separation minima: five nautical miles horizontally and about 1,000 feet vertically.
SEPARATION_KM = 9.26
SEPARATION_METRES = 300
SEPARATION_SECONDS = 10

# Wider cells mean fewer copies of each point and more comparisons per cell.
_CELL_SIZE_IN_RADII = 4
_CALLSIGN_PERIOD_SECONDS = 1800


def find_encounters(
    fixes: DataFrame,
    km: float = SEPARATION_KM,
    metres: float = SEPARATION_METRES,
    seconds: int = SEPARATION_SECONDS,
) -> DataFrame:
    """Find pairs of airborne track points from different aircraft that are close in position, altitude and time.

    Points are bucketed by earth-centred position, altitude and time. The `host` side of the join has each point
    in its own cell, and the `guest` side replicates it to every cell in range. Only matches where the replicated
    point is the lower one are kept, which avoids duplicate pairs.
    """
    points = materialize(
        latest_per_key(fixes, ["icao24", "time_position"], ["last_contact"])
        .filter("NOT on_ground AND baro_altitude IS NOT NULL")
        .selectExpr(
            "icao24",
            "time_position AS time",
            "baro_altitude AS height",
            *COORDINATE_COLUMNS,
        )
    )
    margins = {
        "time": (seconds, seconds),
        "height": (0, metres),
        "x": (km, km),
        "y": (km, km),
        "z": (km, km),
    }
    indexed, replicated = _build_spatial_join_sides(points, margins)

    lower, upper = col("guest"), col("host")
    altitude_diff = upper["height"] - lower["height"]
    distance = great_circle_km(
        ("guest.longitude", "guest.latitude"), ("host.longitude", "host.latitude")
    )
    time_diff = try_subtract(upper["time"], lower["time"])
    is_close = (
        time_diff.between(-seconds, seconds)
        & (altitude_diff < metres)
        & (distance < km)
    )
    pairs = salted_join(indexed, replicated, "cell").filter(
        _is_ordered_pair(lower, upper, "height") & is_close
    )
    a = least(lower, upper)
    b = greatest(lower, upper)
    return pairs.select(
        a["icao24"].alias("icao24_a"),
        a["time"].alias("time_a"),
        b["icao24"].alias("icao24_b"),
        b["time"].alias("time_b"),
        distance.alias("distance_km"),
        altitude_diff.alias("vertical_m"),
    )


def find_callsign_conflicts(flights: DataFrame) -> DataFrame:
    """Find pairs of flights by different aircraft that share a callsign and overlap in time, bounds inclusive.

    Two flights overlap if and only if one starts during the other, so each start is joined only to flights
    with the same callsign that are active in the same half-hour bucket.
    """
    with_callsign = materialize(
        flights.filter("callsign IS NOT NULL").select(
            "icao24", "start_time", "end_time", "callsign"
        )
    )
    flight = struct(*with_callsign.columns)
    first, last = (
        period_index(time_col, _CALLSIGN_PERIOD_SECONDS)
        for time_col in ("start_time", "end_time")
    )
    join_key = xxhash64("callsign", "period").alias("cell")
    starts = with_callsign.withColumn("period", first).select(
        join_key, flight.alias("later")
    )
    active = with_callsign.withColumn("period", explode(sequence(first, last))).select(
        join_key, flight.alias("earlier")
    )

    earlier, later = col("earlier"), col("later")
    overlap = least(earlier["end_time"], later["end_time"]) - later["start_time"]
    is_conflict = (
        _is_ordered_pair(earlier, later, "start_time")
        & (earlier["callsign"] == later["callsign"])
        & (overlap >= 0)
    )
    pairs = salted_join(active, starts, "cell").filter(is_conflict)
    a = least(earlier, later)
    b = greatest(earlier, later)
    return pairs.select(
        a["icao24"].alias("icao24_a"),
        a["start_time"].alias("start_a"),
        b["icao24"].alias("icao24_b"),
        b["start_time"].alias("start_b"),
        later["callsign"].alias("callsign"),
        overlap.alias("overlap_s"),
    )


def _build_spatial_join_sides(
    points: DataFrame, margins: dict[str, tuple[float, float]]
) -> tuple[DataFrame, DataFrame]:
    """Return the points keyed by their own `cell`, and the points replicated to every cell in range.

    `margins` maps each axis to the search distance below and above a point.
    """
    point = struct(*points.columns)
    indexed = replicated = points.withColumns(cartesian_km(COORDINATE_COLUMNS))
    for axis, (below, above) in margins.items():
        coordinate = col(axis).cast("double")
        width = _CELL_SIZE_IN_RADII * max(above, 1)
        cells_in_range = sequence(
            floor((coordinate - below) / width), floor((coordinate + above) / width)
        )
        indexed = indexed.withColumn(f"cell_{axis}", floor(coordinate / width))
        replicated = replicated.withColumn(f"cell_{axis}", explode(cells_in_range))
    join_key = xxhash64(*(f"cell_{axis}" for axis in margins)).alias("cell")
    return indexed.select(join_key, point.alias("host")), replicated.select(
        join_key, point.alias("guest")
    )


def _is_ordered_pair(left: Column, right: Column, field: str) -> Column:
    """Check that the records are from different aircraft and `left` sorts first by `field`, then by `icao24`."""
    tie_breaker = when(left[field] == right[field], left["icao24"] < right["icao24"])
    return tie_breaker.otherwise(
        (left[field] < right[field]) & (left["icao24"] != right["icao24"])
    )
