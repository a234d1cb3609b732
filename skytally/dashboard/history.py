"""Views over the full transition log: which regions had traffic, and which neighbours they exchanged it with."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    equal_null,
    explode,
    lit,
    posexplode,
    sort_array,
)

from skytally.functions.columns import explode_records, make_struct
from skytally.operators.reuse import materialize
from skytally.operators.running import with_rank
from skytally.regions.catalog import all_inside_regions
from skytally.schemas import REPORT_KEY
from skytally.traffic.transitions import (
    POSITION_ORDER,
    as_transitions,
    is_region_change,
    with_trimmed_ident,
)

ENTRANCE, EXIT = "entrance", "exit"

_MIN_EPOCH = -(2**63)


def index_idents(df: DataFrame) -> DataFrame:
    """Return the distinct `ident` values (at most one per catalog region) with their sort position as `list_pos`."""
    sorted_idents = df.agg(sort_array(collect_set("ident")).alias("idents"))
    return sorted_idents.select(
        posexplode("idents").alias("place", "ident")
    ).selectExpr("ident", "place + 1 AS list_pos")


def get_selectable_regions(transitions: DataFrame) -> DataFrame:
    """Return the regions that appear in any transition, in sorted order. The first is the default."""
    endpoints = transitions.select(
        explode(array("ident_prev", "ident_new")).alias("ident")
    )
    return index_idents(endpoints.filter(all_inside_regions("ident"))).withColumn(
        "is_default", col("list_pos") == 1
    )


def get_related_region_pairs(transitions: DataFrame) -> DataFrame:
    """Pair each selectable region with itself and with every region it shares a transition with."""
    endpoint_ident = explode(array("ident_prev", "ident_new"))
    return (
        transitions.withColumn("selected_ident", endpoint_ident)
        .select("selected_ident", endpoint_ident.alias("related_ident"))
        .filter(all_inside_regions("selected_ident", "related_ident"))
        .distinct()
    )


def explode_handovers(transitions: DataFrame) -> DataFrame:
    """Explode each transition between two catalog regions into an entrance row and an exit row."""
    handover_records = explode_records(
        make_struct(
            selected_ident="ident_new",
            direction=lit(ENTRANCE),
            other_ident="ident_prev",
        ),
        make_struct(
            selected_ident="ident_prev", direction=lit(EXIT), other_ident="ident_new"
        ),
    )
    internal_transitions = transitions.filter(
        all_inside_regions("ident_prev", "ident_new")
    )
    return internal_transitions.select("*", handover_records).drop(
        "ident_prev", "ident_new"
    )


def region_scopes(airborne: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return related (`selected_ident`, `ident`) pairs with the selected region's `anchor_time` and `last_handover`.

    This is the only history that the recent-activity views need. The anchor time is the time of the latest
    `airborne` fix in the region and its related regions.
    """
    latest_fix_times = airborne.groupBy("ident").agg(
        F.max("time_position").alias("newest")
    )
    latest_by_pair = transitions.groupBy("ident_prev", "ident_new").agg(
        F.max("time_position").alias("time_position")
    )
    last_handovers = (
        explode_handovers(latest_by_pair)
        .groupBy("selected_ident")
        .agg(F.max("time_position").alias("last_handover"))
    )
    anchor_time = (
        F.max("newest").over(Window.partitionBy("selected_ident")).alias("anchor_time")
    )
    return (
        get_related_region_pairs(latest_by_pair)
        .withColumnRenamed("related_ident", "ident")
        .join(latest_fix_times, "ident", "left")
        .join(last_handovers, "selected_ident", "left")
        .select("selected_ident", "ident", anchor_time, "last_handover")
    )


def build_transitions_and_scopes(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute transitions and region scopes in a single pass over the tracks.

    Only the transitions and the last fix of each airborne segment within a region are materialized.
    """
    segment_continues = equal_null("ident", "next_ident") & ~col("next_on_ground")
    projected = with_trimmed_ident(
        positions.select(*REPORT_KEY, "ident", "time_position", "callsign", "on_ground")
    )
    is_change_or_segment_end = is_region_change() | ~(
        col("on_ground") | segment_continues
    )
    steps = materialize(
        POSITION_ORDER.steps_where(
            projected,
            is_change_or_segment_end,
            before=["ident"],
            after=["ident", "on_ground"],
        )
    )
    transitions = as_transitions(steps.filter(is_region_change()))
    return transitions, region_scopes(steps.filter("NOT on_ground"), transitions)


def build_handover_log(transitions: DataFrame) -> DataFrame:
    """Rank each region's handovers by ascending time, nulls first. Scans the input twice."""
    sort_key = coalesce("time_position", lit(_MIN_EPOCH))
    return with_rank(
        explode_handovers(transitions), "log_rank", sort_key, group=["selected_ident"]
    ).select(
        "selected_ident",
        "direction",
        "icao24",
        "last_contact",
        "other_ident",
        "callsign",
        "datetime",
        "log_rank",
    )
