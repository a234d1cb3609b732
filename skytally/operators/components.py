"""Connected components by iterative graph contraction.

In each pass, every task merges the nodes connected by its local edges. A node assigned different roots in
different tasks creates edges between those roots, and these form the much smaller graph for the next pass.
Roots are chosen by a hash reseeded on every pass, so even a long path with no adjacent edges in the same task
shrinks by a constant factor. The edges of a high-degree node are distributed across tasks like any others.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    xxhash64,
)

from skytally.operators.reuse import prepare_lookup, materialize, write_and_count
from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A task holds about this many edges in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with the smallest node of its `component`, ignoring self-loops."""
    edges_df = materialize(edges_df.select("a", "b").filter("a != b"))
    mappings, remaining_edges = [], True
    while remaining_edges:
        roots_df = materialize(
            _find_local_roots(
                edges_df, seed=len(mappings), edges_per_chunk=edges_per_chunk
            )
        )
        mapping_df = roots_df.groupBy("node").agg(F.min("root").alias("component"))
        root_edges_df = (
            roots_df.join(mapping_df, "node")
            .filter("root != component")
            .selectExpr("component AS a", "root AS b")
        )
        edges_df, remaining_edges = write_and_count(root_edges_df.distinct())
        mappings.append(mapping_df)

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        final_labels_df = labels_df.toDF("component", "final")
        resolved_df = mapping_df.join(final_labels_df, "component", "left")
        labels_df, _ = write_and_count(
            resolved_df.select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    min_nodes_df = labels_df.groupBy("component").agg(F.min("node").alias("smallest"))
    min_nodes_df = prepare_lookup(
        min_nodes_df, octet_length(concat_ws("", *min_nodes_df.columns))
    )
    return labels_df.join(min_nodes_df, "component").selectExpr(
        "node", "smallest AS component"
    )


def with_connected_component(
    df: DataFrame, neighbour_steps: Sequence[int]
) -> DataFrame:
    """Add `patch`: the smallest cell id (`node`) in each row's connected component of occupied grid cells.

    Two cells are neighbours if their numeric ids differ by one of `neighbour_steps`.
    """
    nodes_df = df.select("node").distinct()
    neighbour = explode(array(*(col("node") + step for step in neighbour_steps)))
    edges_df = nodes_df.select(col("node").alias("a"), neighbour.alias("b")).join(
        nodes_df.toDF("b"), "b"
    )
    joined_df = df.join(connected_components(edges_df), "node", "left")
    return joined_df.withColumn("patch", coalesce("component", "node")).drop(
        "component"
    )


def _find_local_roots(
    edges_df: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Return each `node` with its `root` in every chunk containing it. Range partitioning co-locates edges of nearby ids."""
    node_type = edges_df.schema["a"].dataType.simpleString()
    hash_columns = {
        f"{endpoint}_lot": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    partitioned_df = edges_df.repartitionByRange("a", "b").withColumns(hash_columns)
    return partitioned_df.mapInArrow(
        partial(_contract_chunks, edges_per_chunk),
        f"node {node_type}, root {node_type}",
    )


def _contract_chunks(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        for start in range(0, len(batch), edges_per_chunk):
            chunk.append(batch.slice(start, edges_per_chunk))
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _contract_chunk(chunk)
                chunk = []
    if chunk:
        yield _contract_chunk(chunk)


def _contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Run vectorised union-find: attach each edge's higher root to its lower root, compress paths, and repeat."""
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("a", "b") for batch in chunk]
    )
    hashes = pa.concat_arrays(
        [batch[column] for column in ("a_lot", "b_lot") for batch in chunk]
    )
    nodes = pc.unique(endpoints.take(pc.sort_indices(hashes)))
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
