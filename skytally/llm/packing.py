"""Pack documents into training sequences so that each context window holds related documents.

Every document is indexed in exactly one shard of a BM25 index, so no two tasks can pack the same document.
Shards are bounded in size and group documents that share rare terms. Within a shard, the document at the start
of a window is its seed, and the seed's top-ranked unused neighbours fill it. A neighbour that overflows is split,
and its remainder seeds the next window. Only the last window of a shard needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from skytally.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    slice_by_text_bytes,
    unpack_lists,
)
from skytally.llm.bm25 import (
    MAX_CHUNK_BYTES,
    InvertedIndex,
    TermStatistics,
    top_k_indices,
)
from skytally.llm.frames import materialize_with_metrics, uniform_hash
from skytally.llm.tokens import Vocabulary, token_ids
from skytally.operators.tasks import register_pickle_by_value, get_shuffle_partitions
from skytally.session import changed_settings

register_pickle_by_value(__name__)

WINDOW = 4096
SHARD_TOKENS = 1 << 21
QUERY_TERMS = 32
# This many neighbours fill most windows; the remaining candidates are ranked only when needed.
INITIAL_NEIGHBOURS = 16
# Shorter documents count as this many tokens when sizing shards, which also bounds the documents per shard.
MIN_REMAINING_TOKENS = 256
# A sequence id is the shard number followed by this many bits for the sequence's index within the shard.
SHARD_SHIFT = 32
# Each batch is copied off-heap several times on its way to Python. Small batches leave memory for the word cache.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, "
    "occurrence long, likeness double, token_ids binary"
)


def pack_by_retrieval(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = WINDOW,
    shard_tokens: int = SHARD_TOKENS,
    query_terms: int = QUERY_TERMS,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    A piece has its document's `doc_id` and `doc_tokens`, its `start` within the document, its `length`, its
    `sequence_id`, its `offset` within the sequence, and `token_ids` as little-endian unsigned 32-bit integers.
    `likeness` is the document's BM25 retrieval score, or zero. Each query uses the seed document's `query_terms`
    most informative terms.

    Null or empty text encodes to just the end-of-text token, and null ids pass through. Duplicate rows are each
    packed and are distinguished by `occurrence`. Identical texts share a window only when their shard has no other
    documents left. Ties are broken by a seeded hash, so packing is deterministic for the same rows and partitioning.
    Columns other than `doc_id` and `text` are ignored, and empty input produces empty output.
    """
    id_type = vocabulary.id_type
    encoded_df = documents.select("doc_id", token_ids("text", vocabulary).alias("ids"))
    # Hashing the row id distributes even duplicate rows. It is materialized before use, so retries cannot change it.
    hashed_df = encoded_df.withColumn(
        "draw", uniform_hash(lit(seed), monotonically_increasing_id())
    )
    with changed_settings(documents.sparkSession, SMALL_BATCH_CONF):
        encoded_df, metrics = materialize_with_metrics(hashed_df, documents=count("*"))
        statistics = TermStatistics.of(
            encoded_df, metrics["documents"], vocabulary.size, id_type
        )
        sharded_df = _shard_by_topic(
            encoded_df, statistics, id_type, shard_tokens, seed
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw").combine_chunks()
        # Duplicates concentrate in the same shards as the corpus grows. They score the same, so index each text once.
        dict_encoded = shard["ids"].chunk(0).dictionary_encode()
        ids, lengths = unpack_lists(dict_encoded.dictionary, id_type)
        index = InvertedIndex(ids, lengths, statistics)
        text_ids = dict_encoded.indices.to_numpy()
        order, retrieval_scores = _fill_windows(
            index, lengths[text_ids], text_ids, window, query_terms
        )
        return _pieces(
            shard, id_type, lengths[text_ids], order, retrieval_scores, window
        )

    shards = sharded_df.repartition(get_shuffle_partitions(documents), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(
        pack_shard, f"{encoded_df.select('doc_id').schema.toDDL()}, {PIECE_SCHEMA}"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per `sequence_id`, with `token_ids` padded to `window` and the piece `lengths` for masking."""
    grouped_df = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "length", "token_ids"))).alias(
            "pieces"
        )
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = call_function(
        "rpad", concatenated, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped_df.select(
        "sequence_id", padded.alias("token_ids"), col("pieces.length").alias("lengths")
    )


def _shard_by_topic(
    encoded_df: DataFrame,
    statistics: TermStatistics,
    id_type: np.dtype,
    shard_tokens: int,
    seed: int,
) -> DataFrame:
    """Range-partition documents by topic into shards of roughly equal token count.

    Each topic gets a contiguous range proportional to its size. Documents are placed at a random point in their
    topic's range, so a large topic spans many shards. There are no more topics than terms, which bounds the data
    collected to the driver and broadcast.
    """
    with_topic_df = encoded_df.withColumn(
        "topic", _topic_minhash(statistics, id_type, seed)
    )
    effective_tokens = greatest(
        octet_length("ids") / id_type.itemsize, lit(MIN_REMAINING_TOKENS)
    )
    topic_sizes = (
        with_topic_df.groupBy("topic")
        .agg(F.sum(effective_tokens).alias("room"))
        .toArrow()
        .sort_by("topic")
    )
    bounds = lengths_to_offsets(topic_sizes["room"].to_numpy())
    bounds = bounds * np.ceil(bounds[-1] / shard_tokens) / max(bounds[-1], 1)
    topic_ranges = pa.table(
        {"topic": topic_sizes["topic"], "begin": bounds[:-1], "width": np.diff(bounds)}
    )
    joined_df = with_topic_df.join(
        broadcast(encoded_df.sparkSession.createDataFrame(topic_ranges)),
        "topic",
        "left",
    )
    return joined_df.select(
        *encoded_df.columns,
        floor(col("begin") + col("draw") * col("width")).alias("shard"),
    )


def _topic_minhash(statistics: TermStatistics, id_type: np.dtype, seed: int) -> Column:
    """Compute a MinHash of each document's terms. The collision probability is the IDF-weighted Jaccard similarity."""
    permuted_terms = np.argsort(
        np.random.default_rng(seed).exponential(size=len(statistics.idf))
        / statistics.idf
    )
    term_ranks = np.argsort(permuted_terms).astype(np.int32)

    def lowest_rank(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch, MAX_CHUNK_BYTES):
                ids, lengths = unpack_lists(batch[chunk], id_type)
                yield pa.array(
                    np.minimum.reduceat(
                        term_ranks.take(ids), lengths_to_offsets(lengths)[:-1]
                    )
                )

    return arrow_udf(lowest_rank, "int")("ids")


def _fill_windows(
    index: InvertedIndex,
    lengths: np.ndarray,
    text_ids: np.ndarray,
    window: int,
    query_terms: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily fill a shard's windows and return the packing order and each document's retrieval score."""
    is_unused = np.ones(len(lengths), bool)
    retrieval_scores = np.zeros(len(lengths))
    order, filled_tokens = [], 0
    while len(order) < len(lengths):
        candidates = np.flatnonzero(is_unused)
        if filled_tokens == 0:
            scores, ranked = retrieval_scores, candidates[:1]
        else:
            scores = index.likeness(text_ids[order[-1]], query_terms).take(text_ids)
            ranked = _rank_candidates(
                candidates, scores[candidates], text_ids, order[-1]
            )
        for doc_index in ranked:
            order.append(doc_index)
            is_unused[doc_index], retrieval_scores[doc_index] = False, scores[doc_index]
            filled_tokens += lengths[doc_index]
            if filled_tokens >= window:
                filled_tokens %= window
                break
    return np.array(order), retrieval_scores


def _rank_candidates(
    candidates: np.ndarray, scores: np.ndarray, text_ids: np.ndarray, seed: int
) -> Iterator[int]:
    """Yield candidates by descending score, deferring duplicates of texts already in the window.

    Duplicates within a window would only teach a model to copy.
    """
    seen_texts = {text_ids[seed]}
    for doc_index in candidates[top_k_indices(scores, INITIAL_NEIGHBOURS)]:
        if text_ids[doc_index] not in seen_texts:
            seen_texts.add(text_ids[doc_index])
            yield doc_index
    ranked = candidates[top_k_indices(scores, len(scores))]
    is_new = np.zeros(len(ranked), bool)
    is_new[np.unique(text_ids[ranked], return_index=True)[1]] = True
    is_new &= text_ids[ranked] != text_ids[seed]
    yield from ranked[is_new][len(seen_texts) - 1 :]
    yield from ranked[~is_new]


def _pieces(
    shard: pa.Table,
    id_type: np.dtype,
    lengths: np.ndarray,
    order: np.ndarray,
    retrieval_scores: np.ndarray,
    window: int,
) -> pa.Table:
    """Concatenate the documents in packing order and split the tokens at every document and window boundary."""
    doc_offsets = lengths_to_offsets(lengths[order])
    split_points = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
    starts = split_points[:-1]
    sizes = np.diff(split_points)
    positions = np.searchsorted(doc_offsets, starts, side="right") - 1
    doc_indices = order[positions]
    base_id = shard["shard"][0].as_py() << SHARD_SHIFT
    flat_tokens = unpack_lists(shard["ids"].take(order), id_type)[0].astype("<u4")
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[positions],
            "length": sizes,
            "doc_tokens": lengths[doc_indices],
            "sequence_id": base_id + starts // window,
            "offset": starts % window,
            "occurrence": base_id + positions,
            "likeness": retrieval_scores[doc_indices],
            "token_ids": pack_lists(flat_tokens, sizes),
        }
    )
