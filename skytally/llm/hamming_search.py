"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing (Norouzi et al., 2012).

Each code is split into `m` 16-bit segments, with one hash table per segment. A search probes each table at radius 0,
then at radius 1, and so on. By the pigeonhole principle, `n` such steps visit every code that differs in fewer
than `n` bits, so a query is complete as soon as its kth verified distance is below `n`.

Distinct codes are hash-partitioned into bounded shards, and pending queries into blocks. The per-shard results are
merged after radius 1 and radius 3, which completes most queries and tightens the distance bound for the rest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_length,
    ceil,
    col,
    conv,
    count,
    explode,
    isnan,
    least,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName, let
from skytally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    slice_by_size,
    unpack_lists,
)
from skytally.llm.frames import salted_lookup_join, stored, materialize_with_metrics
from skytally.operators.latest import top_n_per_key
from skytally.operators.tasks import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

SEGMENT_BITS = 16
RADII_PER_PASS = (range(0, 2), range(2, 4), range(4, SEGMENT_BITS + 1))
CODES_PER_SHARD = 1 << 20
QUERIES_PER_BLOCK = 1 << 16
CANDIDATE_BATCH_SIZE = 1 << 20
CELL_KEY = ("width", "shard", "block")
SEARCH_RESULT_SCHEMA = (
    "query binary, code binary, first_id bigint, holders bigint, distance int"
)


def sign_code(vector: ColumnOrName) -> Column:
    """Quantize a vector to one bit per element, padded to whole bytes: 1 if positive, else 0 (also for null or NaN)."""

    def pack_bits(bits: Column) -> Column:
        octets = regexp_extract_all(bits, lit(".{1,8}"), 0)
        hex_digits = transform(
            octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
        )
        return unhex(array_join(hex_digits, ""))

    signs = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    return let(array_join(signs, ""), pack_bits)


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    codes_per_shard: int = CODES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's `k` nearest rows by Hamming distance, as `query_id`, 1-based `rank`, `id` and `distance`.

    Both inputs need an integer `id` and a binary `code`; other columns are ignored. Ties go to the smaller id.
    A query that is also in the corpus matches itself. A query has fewer than `k` results only if there are fewer
    rows to compare, and only codes of equal length are compared. Both inputs are deduplicated, and rows with a
    null id or a null or empty code are dropped.
    """
    # Among rows that share a code, only the k smallest ids can appear in a result.
    ids_by_code = stored(
        top_n_per_key(_distinct_valid_codes(corpus), ["code"], ["id"], keep=k)
    )
    distinct_codes = ids_by_code.groupBy("code").agg(
        F.min("id").alias("first_id"), count("*").alias("holders")
    )
    codes, metrics = materialize_with_metrics(distinct_codes, count=count("*"))
    num_shards = max(math.ceil(metrics["count"] / codes_per_shard), 1)

    valid_queries = stored(_distinct_valid_codes(queries).toDF("query_id", "query"))
    pending_queries = (
        valid_queries.select("query")
        .distinct()
        .withColumn("reach", bit_length("query"))
    )
    neighbours = codes.selectExpr("code AS query", "*", "0 AS distance").limit(0)
    for radii in RADII_PER_PASS:
        min_unseen_distance = ceil(bit_length("query") / SEGMENT_BITS) * radii.start
        pending_queries, metrics = materialize_with_metrics(
            pending_queries.filter(col("reach") >= min_unseen_distance),
            count=count("*"),
        )
        if not metrics["count"]:
            break
        parallelism = corpus.sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(
            max(metrics["count"] / queries_per_block, parallelism / num_shards)
        )
        merged_df = neighbours.unionByName(
            _search_shards(codes, num_shards, pending_queries, num_blocks, radii, k)
        ).distinct()
        neighbours = stored(
            top_n_per_key(
                merged_df, ["query"], ["distance", "first_id", "code"], keep=k
            )
        )
        pending_queries = _tighten_search_radius(pending_queries, neighbours, k)

    rank = (
        row_number()
        .over(Window.partitionBy("query").orderBy("distance", "id"))
        .alias("rank")
    )
    ranked_df = neighbours.join(ids_by_code, "code").select(
        "query", rank, "id", "distance"
    )
    return salted_lookup_join(
        valid_queries, ranked_df.filter(col("rank") <= k), ["query"], "query_id"
    ).drop("query")


def _distinct_valid_codes(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("id").cast("bigint"), col("code").cast("binary"))
    return typed_df.filter(
        col("id").isNotNull() & (octet_length("code") > 0)
    ).distinct()


def _tighten_search_radius(
    pending_queries: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Cap each query's distance bound (`reach`) at its kth-nearest distance once it has matched `k` rows."""
    running_count = F.sum("holders").over(
        Window.partitionBy("query").orderBy("distance")
    )
    at_least_k_df = neighbours.withColumn("so_far", running_count).filter(
        col("so_far") >= k
    )
    kth_distances = at_least_k_df.groupBy("query").agg(F.min("distance").alias("kth"))
    return pending_queries.join(kth_distances, "query", "left").select(
        "query", least("reach", "kth").alias("reach")
    )


def _search_shards(
    codes: DataFrame,
    num_shards: int,
    queries: DataFrame,
    num_blocks: int,
    radii: range,
    k: int,
) -> DataFrame:
    """Search every shard with every query block at the given radii, keeping the top `k` codes per query and shard."""

    def replicate_and_group(
        df: DataFrame,
        code_col: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumns(
            {
                "width": octet_length(code_col),
                bucket_col: pmod(xxhash64(code_col), lit(num_buckets)),
            }
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1).cast("bigint")))
        )
        return replicated_df.repartition(get_shuffle_partitions(df), *CELL_KEY).groupBy(
            *CELL_KEY
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by([("first_id", "ascending"), ("code", "ascending")])
        query_indices = row_indices = distances = np.zeros(0, np.int64)
        if len(shard) and len(block):
            searcher = _ShardSearch(
                _split_segments(shard["code"]),
                _split_segments(block["query"]),
                block["reach"].to_numpy(),
                k,
            )
            query_indices, distances, row_indices = searcher.run(radii)
        matches = (
            shard.drop_columns(list(CELL_KEY))
            .take(row_indices)
            .add_column(0, "query", block["query"].take(query_indices))
        )
        return matches.append_column("distance", [distances.astype("i4")])

    grouped_codes = replicate_and_group(
        codes, "code", "shard", num_shards, "block", num_blocks
    )
    return grouped_codes.cogroup(
        replicate_and_group(queries, "query", "block", num_blocks, "shard", num_shards)
    ).applyInArrow(search_shard, SEARCH_RESULT_SCHEMA)


def _split_segments(codes: pa.ChunkedArray) -> np.ndarray:
    octets = unpack_lists(codes, np.uint8)[0].reshape(len(codes), -1)
    return (
        np.pad(octets, [(0, 0), (0, octets.shape[1] % 2)])
        .copy(order="C")
        .view(np.uint16)
    )


class _ShardSearch:
    """Top-k search of one shard for one query block.

    Each match is encoded as a single integer that sorts by query, distance and row.
    """

    def __init__(
        self, codes: np.ndarray, queries: np.ndarray, max_distances: np.ndarray, k: int
    ):
        self.codes = codes
        self.queries = queries
        self.reach = max_distances.copy()
        self.k = k
        self.shape = (len(queries), codes.shape[1] * SEGMENT_BITS + 1, len(codes))
        self.finds = np.zeros(0, np.int64)

    def run(self, radii: range) -> tuple[np.ndarray, ...]:
        keys = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
        tables = [
            (
                np.argsort(values, kind="stable"),
                np.bincount(values, minlength=len(keys)),
            )
            for values in self.codes.T
        ]
        for radius in radii:
            flip_masks = keys[np.bitwise_count(keys) == radius]
            for segment, (rows, bucket_sizes) in enumerate(tables):
                pending_queries = np.flatnonzero(
                    self.reach >= radius * len(tables) + segment
                )
                for query_indices, positions in self._probe(
                    pending_queries, segment, flip_masks, bucket_sizes
                ):
                    self._verify(query_indices, rows[positions])
        return np.unravel_index(self.finds, self.shape)

    def _probe(
        self,
        pending_queries: np.ndarray,
        segment: int,
        flip_masks: np.ndarray,
        bucket_sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and table positions whose segment keys differ by one of `flip_masks`."""
        bucket_offsets = lengths_to_offsets(bucket_sizes)
        for query_slice in slice_by_size(
            np.full(len(pending_queries), len(flip_masks)), CANDIDATE_BATCH_SIZE
        ):
            query_batch = pending_queries[query_slice]
            keys = (self.queries[query_batch, segment, None] ^ flip_masks).ravel()
            for key_slice in slice_by_size(bucket_sizes[keys], CANDIDATE_BATCH_SIZE):
                counts = bucket_sizes[keys[key_slice]]
                yield query_batch[
                    (key_slice.start + parent_indices(counts)) // len(flip_masks)
                ], concat_ranges(bucket_offsets[keys[key_slice]], counts)

    def _verify(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        distances = np.bitwise_count(
            self.queries[query_indices] ^ self.codes[row_indices]
        ).sum(axis=1, dtype=np.int64)
        in_range = distances <= self.reach[query_indices]
        matches = np.union1d(
            self.finds,
            np.ravel_multi_index(
                (query_indices[in_range], distances[in_range], row_indices[in_range]),
                self.shape,
            ),
        )
        query_indices, distances, _ = np.unravel_index(matches, self.shape)
        starts, counts = find_runs(query_indices)
        self.finds = matches[concat_ranges(starts, np.minimum(counts, self.k))]
        kth_positions = starts[counts >= self.k] + self.k - 1
        self.reach[query_indices[kth_positions]] = distances[kth_positions]
