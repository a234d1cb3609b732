"""Traffic flow graphs between regions and between airspace grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from skytally.functions.cells import decode_cell_id, encode_cell_id
from skytally.functions.columns import explode_records, make_struct
from skytally.operators.reuse import materialize
from skytally.operators.walks import pagerank, all_pairs_shortest_paths
from skytally.regions.catalog import all_inside_regions
from skytally.schemas import COORDINATE_COLUMNS
from skytally.tracks.points import (
    MAX_STEP_SECONDS,
    PREVIOUS_COORDINATE_COLUMNS,
    flown_legs,
)

FLOW_CELLS_PER_DEGREE = 4


def compute_region_reachability(transitions_df: DataFrame) -> DataFrame:
    """Compute the minimum number of handovers between regions, using transitions confirmed within `MAX_STEP_SECONDS`."""
    edges_df = transitions_df.filter(
        (col("unconfirmed_s") <= MAX_STEP_SECONDS)
        & all_inside_regions("ident_prev", "ident_new")
    )
    return all_pairs_shortest_paths(
        edges_df.selectExpr("ident_prev AS source", "ident_new AS target")
    ).selectExpr(
        "source AS from_ident",
        "target AS to_ident",
        "hops",
        "chains AS shortest_paths",
        "via AS next_ident",
    )


def rank_cells(
    fixes_df: DataFrame, cells_per_degree: int = FLOW_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute each cell's inbound and outbound move counts and its PageRank in the cell transition graph."""
    source = encode_cell_id(*PREVIOUS_COORDINATE_COLUMNS, cells_per_degree)
    target = encode_cell_id(*COORDINATE_COLUMNS, cells_per_degree)
    edges_df = materialize(
        flown_legs(fixes_df)
        .filter(source != target)
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )
    inbound = make_struct(node="target", moves_in="weight", moves_out=lit(0))
    outbound = make_struct(node="source", moves_in=lit(0), moves_out="weight")
    return (
        edges_df.select(explode_records(inbound, outbound))
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
        .join(pagerank(edges_df), "node")
        .select(*decode_cell_id("node"), "moves_in", "moves_out", "score")
    )
