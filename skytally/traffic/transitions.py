"""Detect transitions: region changes between consecutive positions of an aircraft."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit

from skytally.functions.epochs import utc_timestamp
from skytally.operators.timeline import Timeline

# Null fix times sort first. A report in overlapping regions transitions through each of them in `ident` order.
POSITION_ORDER = Timeline(("icao24",), "time_position", ties=("last_contact", "ident"))

_MAX_WHITESPACE_CODE_POINT = 0x3000
_WHITESPACE_CHARS = "".join(
    chr(code) for code in range(_MAX_WHITESPACE_CODE_POINT + 1) if chr(code).isspace()
)


def find_transitions(
    positions: DataFrame, order: Timeline = POSITION_ORDER
) -> DataFrame:
    """Return one row per label change, taken from the first position in the new region.

    The outside label counts as a region, an aircraft's first position is not an entrance, and there is no
    maximum time gap between positions.
    """
    return as_transitions(
        order.steps_where(
            with_trimmed_ident(positions), is_region_change(), before=["ident"]
        ),
        order,
    )


def as_transitions(changes: DataFrame, order: Timeline = POSITION_ORDER) -> DataFrame:
    """Project positions that have a `previous_ident` onto the transition schema."""
    return changes.select(
        *order.entity,
        "last_contact",
        col("ident").alias("ident_new"),
        col("previous_ident").alias("ident_prev"),
        "callsign",
        "time_position",
        utc_timestamp("time_position").alias("datetime"),
    )


def with_trimmed_ident(positions: DataFrame) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from `ident` so that it does not affect label comparisons."""
    return positions.withColumn("ident", btrim("ident", lit(_WHITESPACE_CHARS)))


def is_region_change() -> Column:
    """Return a predicate that is true when the label changes, and null when there is no previous label."""
    return col("ident") != col("previous_ident")
