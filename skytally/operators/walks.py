"""Graph algorithms over directed edges (`source`, `target`): PageRank and shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from skytally.functions.columns import explode_records, make_struct
from skytally.operators.reuse import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    total_bytes,
)

_TELEPORT_NODE = -(2**63)
_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of every `node`, given edges with a `weight` and bigint node ids.

    Scores start uniform, and any rank that a node does not pass along its edges is redistributed evenly over all
    nodes. That rank is held in a virtual teleport node whose transition probabilities are the average over all
    nodes. Each iteration is thus one join and one sum, with no global aggregate. The edges are scanned several times.
    """
    endpoints = explode_records(
        make_struct(node="source", outflow="weight"),
        make_struct(node="target", outflow=lit(0)),
    )
    nodes, metrics = materialize_with_metrics(
        edges.select(endpoints).groupBy("node").agg(F.sum("outflow").alias("outflow")),
        node_count=count("*"),
    )
    node_count = max(metrics["node_count"], 1)
    transitions, metrics = materialize_with_metrics(
        _transition_probabilities(edges, nodes, node_count, damping), size=total_bytes()
    )

    # All rank starts in the teleport node, so the first iteration yields that node's transition probabilities.
    ranks = transitions.filter(col("node") == _TELEPORT_NODE).selectExpr(
        "target AS node", "share AS amount"
    )
    transitions = broadcast_if_small(transitions, metrics["size"])
    target_node = col("target").alias("node")
    incoming_rank = F.sum(col("amount") * col("share")).alias("amount")
    for iteration in range(2, iterations + 1):
        ranks = ranks.join(transitions, "node").groupBy(target_node).agg(incoming_rank)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = materialize(ranks)

    teleport_share = (
        ranks.filter(col("node") == _TELEPORT_NODE).select("amount").scalar()
        / node_count
    )
    return nodes.join(ranks, "node", "left").select(
        "node", (zeroifnull("amount") + teleport_share).alias("score")
    )


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest paths for each connected (`source`, `target`) pair.

    Returns the path length (`hops`), the number of shortest paths (`chains`) and the smallest next-hop node from
    the source (`via`). The search depth doubles with each iteration, because a shortest path of more than n hops
    splits uniquely into a prefix of n hops and a shorter suffix.
    """
    distinct_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    paths = materialize(
        distinct_edges.selectExpr("*", "1 AS hops", "1L AS chains", "target AS via")
    )
    depth = max_hops = 1
    while max_hops == depth:
        prefixes = paths.filter(col("hops") == depth).toDF(
            "source", "joint", "head_hops", "head_chains", "via"
        )
        suffixes = paths.selectExpr("source AS joint", "target", "hops", "chains")
        extended = prefixes.join(suffixes, "joint").selectExpr(
            "source",
            "target",
            "head_hops + hops AS hops",
            "head_chains * chains AS chains",
            "via",
        )
        shortest = _keep_shortest_paths(
            paths.unionByName(extended.filter("source != target"))
        )
        paths, metrics = materialize_with_metrics(shortest, longest=F.max("hops"))
        depth, max_hops = 2 * depth, metrics["longest"]
    return paths


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (`share`) from each `node`, including the teleport node, to each `target`."""
    along_edges = nodes.join(edges.withColumnRenamed("source", "node"), "node").select(
        "node", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    to_teleport = nodes.select(
        "node",
        lit(_TELEPORT_NODE).alias("target"),
        when(col("outflow") > 0, 1 - damping).otherwise(1.0).alias("share"),
    )
    from_nodes = along_edges.unionByName(to_teleport)
    from_teleport = from_nodes.groupBy("target").agg(
        (F.sum("share") / node_count).alias("share")
    )
    return from_nodes.unionByName(from_teleport.withColumn("node", lit(_TELEPORT_NODE)))


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("source", "target", "hops")
        .agg(F.sum("chains").alias("chains"), F.min("via").alias("via"))
        .groupBy("source", "target")
        .agg(F.min(struct("hops", "chains", "via")).alias("best"))
        .select("source", "target", "best.*")
    )
