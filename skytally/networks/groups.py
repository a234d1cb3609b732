"""Connected components: corridors of busy hexagons, and fleets of aircraft that share callsigns."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    nullif,
    octet_length,
    substr,
    translate,
    trim,
    zeroifnull,
)

from skytally.functions.hexagons import HEXAGON_KEY
from skytally.operators.components import connected_components, with_connected_component
from skytally.operators.reuse import (
    prepare_lookup,
    materialize,
    materialize_with_metrics,
)

BUSY_FACTOR = 2

# Strides for encoding hexagon ids that sort in (lattice, i, j) order.
_I_STEP = 2**20
_LATTICE_STEP = 2**40


def find_corridors(
    hexagons_df: DataFrame, busy_factor: float = BUSY_FACTOR
) -> DataFrame:
    """Find connected components of hexagons with at least `busy_factor` times the mean report count."""
    hexagons_df, metrics = materialize_with_metrics(
        hexagons_df, mean=zeroifnull(avg("reports"))
    )
    node_id = (
        col("lattice") * _LATTICE_STEP + col("i").cast("bigint") * _I_STEP + col("j")
    )
    busy_df = hexagons_df.filter(
        col("reports") >= busy_factor * metrics["mean"]
    ).withColumn("node", node_id)
    # A hexagon is adjacent to the next one in its own lattice, and one in lattice 0 is adjacent to four in lattice 1.
    diagonal_offsets = [
        _LATTICE_STEP - di * _I_STEP - dj for di in (0, 1) for dj in (0, 1)
    ]
    return (
        with_connected_component(busy_df, neighbour_steps=(_I_STEP, *diagonal_offsets))
        .groupBy("patch")
        .agg(
            *(min_by(column, "node").alias(column) for column in HEXAGON_KEY),
            count("*").alias("hexagons"),
            F.sum("reports").alias("reports"),
            F.max("reports").alias("peak_reports"),
        )
        .drop("patch")
    )


def find_identity_groups(reports_df: DataFrame) -> DataFrame:
    """Assign each aircraft to a group of aircraft linked directly or transitively by shared callsigns.

    The graph is bipartite (aircraft and callsigns), so a shared callsign needs one edge per aircraft, not per pair.
    """
    normalised_callsign = translate(
        trim("callsign"), string.ascii_lowercase, string.ascii_uppercase
    )
    aircraft_callsigns_df = materialize(
        reports_df.select(
            "icao24", nullif(normalised_callsign, lit("")).alias("callsign")
        ).distinct()
    )
    # The prefixes make aircraft sort first, so the smallest node of a component is an aircraft.
    aircraft_node = concat(lit("a"), "icao24")
    callsign_node = concat(lit("c"), "callsign")
    components_df = connected_components(
        aircraft_callsigns_df.select(callsign_node.alias("a"), aircraft_node.alias("b"))
    )
    members_df = materialize(
        aircraft_callsigns_df.groupBy("icao24")
        .agg(count("callsign").alias("callsigns"))
        .join(components_df, col("node") == aircraft_node, "left")
        .select(
            "icao24",
            coalesce(substr("component", lit(2)), "icao24").alias("group_id"),
            "callsigns",
        )
    )
    group_sizes_df = prepare_lookup(
        members_df.groupBy("group_id").agg(count("*").alias("group_size")),
        octet_length("group_id"),
    )
    return members_df.join(group_sizes_df, "group_id").select(
        "icao24", "group_id", "group_size", "callsigns"
    )
