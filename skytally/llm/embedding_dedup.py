"""Near-duplicate detection for embeddings, using one navigable small-world graph per shard.

Identical vectors are deduplicated, and each label's distinct vectors are hash-partitioned into bounded shards whose
graphs are built once and materialized. Every vector then queries every shard of its label. One task searches a shard
pair in both directions, so a link is counted once regardless of which endpoint found it. The task widens the beam
until a recall audit against brute force passes, verifies each cosine similarity in double precision, and returns
link counts and a spanning forest instead of the matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from skytally.llm.arrays import (
    union_find_roots,
    lengths_to_offsets,
    pack_lists,
    unpack_lists,
)
from skytally.llm.frames import in_blocks, salted_lookup_join, stored
from skytally.llm.small_world import (
    BATCH,
    MAX_DEGREE,
    LINKS_PER_INSERT,
    NO_NODE,
    SmallWorld,
    layer_sizes,
)
from skytally.operators.components import connected_components
from skytally.operators.latest import deduplicate_by_key
from skytally.operators.tasks import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

THRESHOLD = 0.98
TARGET_RECALL = 0.99
VECTORS_PER_SHARD = 16_384
INITIAL_BEAM_WIDTH = 16
AUDIT_QUERIES = 256
# A beam with this many matches may have dropped others, so the query falls back to a full scan of the shard.
DENSE_NEIGHBOUR_THRESHOLD = INITIAL_BEAM_WIDTH // 2
SEARCH_RESULT_SCHEMA = "node string, root string, links long, beam int, recall double"


@dataclass(frozen=True)
class VectorClusters:
    """Clustering result. `members` has `vec_id`, `n_links`, `component_id` and `kept` for every input row.

    `audits` has one row per shard-to-shard search, with the accepted `beam` width and its measured `recall`.
    `beam` is null if no width met the recall target and the search fell back to a full scan.
    """

    members: DataFrame
    audits: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> VectorClusters:
    """Cluster rows (`vec_id`, `embedding`, `label`) into connected components of near-duplicates.

    Rows are linked if they have the same label and dimension and a cosine similarity of at least `threshold`.
    `n_links` counts a row's direct neighbours, `component_id` is the smallest id in its component, and the row with
    that id is marked `kept`. A row has no links if its label is null, or its vector is null, zero or has a null or
    non-finite element. Duplicate rows are preserved and link to each other. Rows with a null id are clustered, but
    `component_id` is null only if the component has no other id. Other columns are ignored, and empty input
    produces empty output.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    node = concat_ws(
        "-", *(F.hex(xxhash64(lit(seed), "label", vector)) for seed in range(2))
    )
    length = array_size("embedding").alias("length")
    keyed_df = stored(
        embeddings.select("vec_id", "label", length, when(is_valid, node).alias("node"))
    )
    valid_df = keyed_df.filter(F.col("node").isNotNull())
    nodes = stored(
        valid_df.groupBy("node", "label", "length").agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
    )

    # Shuffle single-precision vectors as they are; the tasks upcast them to double.
    shuffle_vector = (
        F.col("embedding")
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else vector
    )
    vectors = deduplicate_by_key(
        embeddings.filter(is_valid).select(
            node.alias("node"), shuffle_vector.alias("vector")
        ),
        ["node"],
    )
    search_results = stored(
        _search_shard_pairs(
            _build_shard_graphs(nodes, vectors, vectors_per_shard),
            threshold,
            target_recall,
        )
    )
    clustered_df = salted_lookup_join(
        valid_df.select("vec_id", "node"),
        _summaries(nodes, search_results),
        ["node"],
        "vec_id",
    )
    invalid_df = keyed_df.filter(F.col("node").isNull()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    members = (
        clustered_df.drop("node")
        .unionByName(invalid_df)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
    return VectorClusters(
        members, search_results.filter(F.col("node").isNull()).select("beam", "recall")
    )


def _build_shard_graphs(
    nodes: DataFrame, vectors: DataFrame, vectors_per_shard: int
) -> DataFrame:
    """Build one graph per shard and return each node with its `vector`, shard (`block`) and per-layer `links`.

    Shards are assigned before joining the vectors, so counting and salting do not shuffle vector data.
    """
    sharded_df = vectors.join(
        in_blocks(
            nodes.drop("first_id"), ["label", "length"], "node", vectors_per_shard
        ),
        "node",
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        layers = SmallWorld.build(_unit_vectors(shard)).layers
        node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
        links_by_node = np.concatenate(layers)[np.argsort(node_indices, kind="stable")]
        return shard.append_column(
            "links",
            pack_lists(links_by_node.ravel(), MAX_DEGREE * np.bincount(node_indices)),
        )

    keys = ["label", "length", "block"]
    shards = sharded_df.repartition(get_shuffle_partitions(nodes), *keys).groupBy(*keys)
    return stored(
        shards.applyInArrow(build_graph, f"{sharded_df.schema.toDDL()}, links binary")
    )


def _search_shard_pairs(
    graphs: DataFrame, threshold: float, target_recall: float
) -> DataFrame:
    """Search each shard pair and return every linked `node` with its `root` and `links` count, plus audit rows."""

    def search_pair(pair_table: pa.Table) -> pa.Table:
        pair_table = pair_table.sort_by([("block", "ascending"), ("node", "ascending")])
        pair = _ShardPair(pair_table, threshold, target_recall)
        copies = pair_table["copies"].to_numpy()
        link_counts = np.zeros(len(pair_table), np.int64)

        def count_and_yield_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a, b in pair.links():
                np.add.at(link_counts, a, copies[b])
                np.add.at(link_counts, b, copies[a])
                yield a, b

        roots = pair_table["node"].take(
            union_find_roots(len(pair_table), count_and_yield_links())
        )
        linked_nodes = pa.table(
            {"node": pair_table["node"], "root": roots, "links": link_counts}
        ).filter(link_counts > 0)
        audits = pa.Table.from_pylist(
            pair.audits, pa.schema({"beam": pa.int32(), "recall": pa.float64()})
        )
        return pa.concat_tables([linked_nodes, audits], promote_options="default")

    replicated_df = graphs.withColumn(
        "partner", explode(sequence(lit(0), F.col("blocks") - 1))
    )
    paired_df = replicated_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    keys = ["label", "length", "low", "high"]
    return (
        paired_df.repartition(get_shuffle_partitions(graphs), *keys)
        .groupBy(*keys)
        .applyInArrow(search_pair, SEARCH_RESULT_SCHEMA)
    )


def _summaries(nodes: DataFrame, search_results: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector. Exact duplicates count as links."""
    link_counts = search_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        search_results.selectExpr("root AS a", "node AS b")
    )
    joined_df = (
        nodes.select("node", "copies", "first_id")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
    )
    node_stats = stored(
        joined_df.selectExpr(
            "node",
            "first_id",
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids = node_stats.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_lookup_join(node_stats, component_ids, ["component"], "node").select(
        "node", "n_links", "component_id"
    )


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class _ShardPair:
    """Similarity search between two shards, or within one. Nodes are identified by row index in the sorted table."""

    def __init__(self, pair_table: pa.Table, threshold: float, target_recall: float):
        self.cell = pair_table
        self.threshold = threshold
        self.target_recall = target_recall
        self.vectors = _unit_vectors(pair_table)
        self.audits: list[dict] = []
        low, high = (
            np.flatnonzero(pc.equal(pair_table["block"], pair_table[side]).to_numpy())
            for side in ("low", "high")
        )
        directions = (
            [(low, high)]
            if pair_table["low"][0] == pair_table["high"][0]
            else [(low, high), (high, low)]
        )
        self.directions = directions if len(low) and len(high) else []

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each discovered link exactly once, in batches of bounded size."""
        needs_scan = np.zeros(len(self.vectors), bool)
        graph_links = [np.zeros((0, 2), np.int64)]
        for queries, shard in self.directions:
            graph = self._graph(shard)
            beam_width = self._audited_beam(graph, queries, shard)
            if beam_width is None:
                needs_scan[queries] = True
                continue
            for batch in _split_batches(queries):
                candidates, is_match = self._matches(
                    graph, shard, self.vectors[batch], beam_width
                )
                needs_scan[batch] = is_match.sum(axis=1) >= DENSE_NEIGHBOUR_THRESHOLD
                row, col = np.nonzero(is_match & ~needs_scan[batch, None])
                graph_links.append(
                    np.stack([batch[row], shard[candidates[row, col]]], axis=1)
                )

        a, b = np.unique(np.sort(np.concatenate(graph_links), axis=1), axis=0).T
        is_graph_only = (a != b) & ~needs_scan[a] & ~needs_scan[b]
        yield a[is_graph_only], b[is_graph_only]
        for queries, shard in self.directions:
            for batch in _split_batches(queries[needs_scan[queries]]):
                is_match = self.vectors[batch] @ self.vectors[shard].T >= self.threshold
                row, col = np.nonzero(
                    is_match & (~needs_scan[shard] | (shard > batch[:, None]))
                )
                yield batch[row], shard[col]

    def _graph(self, shard: np.ndarray) -> SmallWorld:
        flat_links, lengths = unpack_lists(self.cell["links"].take(shard), np.int32)
        adjacency = flat_links.reshape(-1, MAX_DEGREE)
        offsets = lengths_to_offsets(lengths // MAX_DEGREE)
        layers = [
            adjacency[offsets[:size] + level]
            for level, size in enumerate(layer_sizes(len(shard)))
        ]
        return SmallWorld(self.vectors[shard], layers)

    def _matches(
        self, graph: SmallWorld, shard: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's beam search candidates and a mask of those that meet the similarity threshold."""
        candidates = graph.search(queries, beam_width)
        cosine = np.stack(
            [
                np.einsum("qd,qd->q", self.vectors[shard[nodes]], queries)
                for nodes in candidates.T
            ],
            axis=1,
        )
        return candidates, (candidates != NO_NODE) & (cosine >= self.threshold)

    def _audited_beam(
        self, graph: SmallWorld, queries: np.ndarray, shard: np.ndarray
    ) -> int | None:
        """Double the beam width until it meets the recall target, or return None once a full scan is as cheap.

        Recall is measured against brute force. Real queries may have no matches at all, so synthetic queries near
        the threshold are audited as well.
        """
        rng = np.random.default_rng(len(shard))
        query_sample, shard_sample = (
            self.vectors[rng.permutation(rows)[:AUDIT_QUERIES]]
            for rows in (queries, shard)
        )
        samples = [
            query_sample,
            _rotate_randomly(shard_sample, 0.99 * np.arccos(self.threshold), rng),
        ]
        expected_counts = [
            (sample @ self.vectors[shard].T >= self.threshold).sum(axis=1)
            for sample in samples
        ]

        def measure_recall(
            sample: np.ndarray, expected: np.ndarray, beam_width: int
        ) -> float:
            actual = self._matches(graph, shard, sample[expected > 0], beam_width)[
                1
            ].sum(axis=1)
            return (
                np.where(
                    actual >= DENSE_NEIGHBOUR_THRESHOLD,
                    1,
                    actual / expected[expected > 0],
                ).mean()
                if len(actual)
                else 1.0
            )

        beam_width = INITIAL_BEAM_WIDTH
        while (
            recall := min(
                measure_recall(*audit, beam_width)
                for audit in zip(samples, expected_counts)
            )
        ) < self.target_recall:
            if beam_width * LINKS_PER_INSERT >= len(shard):
                beam_width, recall = None, 1.0
                break
            beam_width *= 2
        self.audits.append({"beam": beam_width, "recall": recall})
        return beam_width


def _rotate_randomly(
    vectors: np.ndarray, angle: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector by `angle` in a random direction."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return np.cos(angle) * vectors + np.sin(angle) * orthogonal


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[start : start + BATCH] for start in range(0, len(rows), BATCH)]
