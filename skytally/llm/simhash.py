"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, with one hash table per segment. Two fingerprints within Hamming distance `d`
differ by at most `d // segments` bits in some segment, so probing that Hamming ball in every table finds all matches.
Fingerprints are deduplicated before the search, large buckets are compared in blocks, and each task returns a
spanning forest of its verified edges. The full set of pairs within a component is never materialised.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName, make_struct
from skytally.llm.arrays import (
    union_find_roots,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
)
from skytally.llm.frames import (
    in_blocks,
    salted_lookup_join,
    stored,
    sanitize_text,
    unique_column_name,
)
from skytally.operators.components import connected_components
from skytally.operators.latest import top_n_per_key
from skytally.operators.tasks import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints are split into the fewest segments that keep the probed Hamming balls within this radius.
BALL_RADIUS = 1
FINGERPRINTS_PER_BLOCK = 1024
SHINGLE_BATCH_SIZE = 1 << 16
CANDIDATE_BATCH_SIZE = 1 << 20


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts.
    Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return arrow_udf(compute_fingerprints, "bigint")(sanitize_text(text).cast("binary"))


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Duplicate rows are preserved. Null ids are included, but `component_id` is null only if all of the component's
    ids are. Reads only `doc_id` and `text`. Empty input produces empty output.
    """
    fingerprints = stored(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    component_ids = _min_per_component(fingerprints, "doc_id", max_distance).toDF(
        "fingerprint", "component_id"
    )
    labelled = salted_lookup_join(
        _force_shuffle_join(fingerprints), component_ids, ["fingerprint"], "doc_id"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one full row per component: the smallest `doc_id`, nulls last.

    Ties on id are broken by text, then by the remaining columns.
    Null and blank texts form a single component.
    """
    identity = make_struct(
        unnamed=isnull("doc_id"), doc_id="doc_id", text=xxhash64(sanitize_text("text"))
    )
    fingerprints = stored(
        documents.select(
            identity.alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    join_key = unique_column_name(documents, "_identity")
    min_identities = _min_per_component(fingerprints, "identity", max_distance)
    canonical_keys = min_identities.select(
        col("smallest").cast("string").alias(join_key)
    ).distinct()
    row_hash = xxhash64(struct("*").cast("string"))
    deduplicated = top_n_per_key(
        documents.withColumn(join_key, identity.cast("string")), [join_key], [row_hash]
    )
    # An inner join on a plain key reuses the window's partitioning, so the text is shuffled only once.
    return deduplicated.join(_force_shuffle_join(canonical_keys), join_key).drop(
        join_key
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    per_block: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct fingerprints, with the same connectivity as all pairs within range."""
    num_segments = max_distance // (BALL_RADIUS + 1) + 1
    segments = [
        range(start, stop)
        for start, stop in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    keys = array(*(col("fingerprint").bitwiseAND(_bitmask(bits)) for bits in segments))
    entries = fingerprints.select(
        "fingerprint", posexplode(keys).alias("segment", "key")
    )
    blocks = stored(
        in_blocks(
            _force_shuffle_join(entries), ["segment", "key"], "fingerprint", per_block
        )
        .groupBy("segment", "key", "block")
        .agg(collect_list("fingerprint").alias("members"), count("*").alias("size"))
    )

    candidates = _candidate_block_pairs(
        blocks,
        [_hamming_ball_masks(bits, max_distance // num_segments) for bits in segments],
    )
    members = blocks.drop("size")
    for side in (
        members,
        members.toDF("segment", "other_key", "other_block", "others"),
    ):
        candidates = candidates.join(_force_shuffle_join(side), side.columns[:3])
    return candidates.select("members", "others").mapInArrow(
        partial(_build_spanning_forest, max_distance), "a bigint, b bigint"
    )


def _min_per_component(
    fingerprints: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum of `value_col` in its component, as `smallest`."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(value_col).alias("own"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    joined = _force_shuffle_join(distinct).join(components, "fingerprint", "left")
    with_component = stored(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_mins = with_component.groupBy("component").agg(
        F.min("own").alias("smallest")
    )
    labelled = salted_lookup_join(
        _force_shuffle_join(with_component),
        component_mins,
        ["component"],
        "fingerprint",
    )
    return labelled.select("fingerprint", "smallest")


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join on this DataFrame or any DataFrame derived from it.

    Both sides grow with the corpus. Spark estimates their size from compressed files and ignores exploded rows,
    so a few megabytes on disk can exhaust the heap of the process that builds the broadcast.
    """
    return df.hint("merge")


def _candidate_block_pairs(blocks: DataFrame, probe_masks: list[Column]) -> DataFrame:
    """Return the unique block pairs with keys within the probe radius. Each bucket probes once for all its members."""
    buckets = blocks.groupBy("segment", "key").agg(
        collect_list("block").alias("blocks"), F.sum("size").alias("size")
    )
    probes = (
        buckets.withColumn("flips", explode(array(*probe_masks)[col("segment")]))
        .withColumn("other_key", col("key").bitwiseXOR(col("flips")))
        .filter("other_key < key OR (other_key = key AND size > 1)")
    )
    other_buckets = buckets.drop("size").toDF("segment", "other_key", "other_blocks")
    bucket_pairs = _force_shuffle_join(probes).join(
        other_buckets, ["segment", "other_key"]
    )
    by_block = bucket_pairs.withColumn("block", explode("blocks")).drop("blocks")
    return (
        by_block.repartition(get_shuffle_partitions(blocks), "segment", "key", "block")
        .select(
            "segment",
            "key",
            "block",
            "other_key",
            explode("other_blocks").alias("other_block"),
        )
        .filter("other_key < key OR other_block <= block")
    )


def _build_spanning_forest(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [batch[name].flatten().to_numpy() for name in ("members", "others")]
        fingerprints, node_ids = np.unique(np.concatenate(sides), return_inverse=True)
        left_ids, right_ids = np.split(node_ids, [len(sides[0])])
        pairs = _find_close_pairs(batch["members"], batch["others"], max_distance)
        roots = fingerprints[
            union_find_roots(
                len(fingerprints), ((left_ids[a], right_ids[b]) for a, b in pairs)
            )
        ]
        yield pa.record_batch(
            {
                "a": roots[roots != fingerprints],
                "b": fingerprints[roots != fingerprints],
            }
        )


def _find_close_pairs(
    members: pa.Array, others: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened indices of same-row pairs whose full Hamming distance is at most `max_distance`."""
    left, right = (
        side.flatten().to_numpy().view(np.uint64) for side in (members, others)
    )
    row_indices = parent_indices(members.value_lengths().to_numpy())
    sizes = others.value_lengths().to_numpy()
    starts = lengths_to_offsets(sizes)[row_indices]
    counts = sizes[row_indices]
    for chunk in slice_by_size(counts, CANDIDATE_BATCH_SIZE):
        a = chunk.start + parent_indices(counts[chunk])
        b = concat_ranges(starts[chunk], counts[chunk])
        is_match = np.bitwise_count(left[a] ^ right[b]) <= max_distance
        yield a[is_match], b[is_match]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + offset : start + offset + SHINGLE_BATCH_SIZE]
            for offset in range(width)
        )
        digests = b"".join(
            [
                xxhash.xxh64_digest(shingle, HASH_SEED)
                for shingle in map(b" ".join, zip(*shifted_words))
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    return array(
        *(
            _bitmask(flipped)
            for size in range(radius + 1)
            for flipped in combinations(bits, size)
        )
    )


def _bitmask(bits: range | tuple[int, ...]) -> Column:
    """Return a signed 64-bit literal with only the given bits set."""
    return lit(sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)).cast(
        "bigint"
    )
