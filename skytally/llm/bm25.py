"""BM25 retrieval over token ids (Robertson and Zaragoza, 2009): corpus statistics and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    count_pairs,
    find_runs,
    slice_by_text_bytes,
    unpack_lists,
)
from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard values for the BM25 parameters k1 and b.
SATURATION, LENGTH_DISCOUNT = 1.2, 0.75
MAX_CHUNK_BYTES = 1 << 21
TERM_STATS_SCHEMA = "term long, holders long, uses long"


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-level BM25 statistics. Memory use scales with vocabulary size, not corpus size."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, encoded: DataFrame, num_docs: int, terms: int, id_type: np.dtype
    ) -> "TermStatistics":
        """Compute IDF and mean document length from the `ids` column. `terms` is the vocabulary size."""
        partition_stats = encoded.select("ids").mapInArrow(
            partial(_compute_term_stats, terms, id_type), TERM_STATS_SCHEMA
        )
        totals = (
            partition_stats.groupBy("term")
            .agg(F.sum("holders").alias("holders"), F.sum("uses").alias("uses"))
            .toArrow()
        )
        doc_freq = np.bincount(
            totals["term"].to_numpy(), totals["holders"].to_numpy(), terms
        )
        idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        return cls(idf, totals["uses"].to_numpy().sum() / max(num_docs, 1))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length norm: the term frequency at which a term reaches half its maximum score."""
        return SATURATION * (
            1 - LENGTH_DISCOUNT + LENGTH_DISCOUNT * lengths / self.mean_length
        )

    def impact(
        self,
        term_ids: np.ndarray,
        term_freq: np.ndarray,
        length_norm: np.ndarray | float,
    ) -> np.ndarray:
        """Return each term's contribution to a document's BM25 score, given the length norm from `damping`."""
        return (
            self.idf.take(term_ids)
            * term_freq
            * (SATURATION + 1)
            / (term_freq + length_norm)
        )


class InvertedIndex:
    """Posting lists for one shard, mapping each term to its documents and precomputed BM25 impact scores."""

    def __init__(
        self, token_ids: np.ndarray, lengths: np.ndarray, statistics: TermStatistics
    ):
        self._ids = token_ids
        self._offsets = lengths_to_offsets(lengths)
        self._statistics = statistics
        term_ids, self._holders, term_freq = count_pairs(
            token_ids, parent_indices(lengths)
        )
        self._damping = statistics.damping(lengths)
        self._impacts = statistics.impact(
            term_ids, term_freq, self._damping.take(self._holders)
        )
        self._starts = lengths_to_offsets(np.bincount(term_ids))

    def likeness(self, seed_doc: int, max_query_terms: int) -> np.ndarray:
        """Score every document against a query built from the highest-impact terms of the full seed document."""
        token_ids = np.sort(
            self._ids[self._offsets[seed_doc] : self._offsets[seed_doc + 1]].astype(
                np.int32
            )
        )
        run_starts, term_freq = find_runs(token_ids)
        term_ids = token_ids[run_starts]
        query = term_ids[
            top_k_indices(
                self._statistics.impact(term_ids, term_freq, self._damping[seed_doc]),
                max_query_terms,
            )
        ]
        postings = [
            slice(0),
            *map(slice, self._starts[query].tolist(), self._starts[query + 1].tolist()),
        ]
        doc_indices, impacts = (
            np.concatenate([array[span] for span in postings])
            for array in (self._holders, self._impacts)
        )
        return np.bincount(doc_indices, impacts, len(self._offsets) - 1)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first, without a full sort. Lower indices win ties."""
    threshold = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _compute_term_stats(
    terms: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freq, collection_freq = np.zeros((2, terms), np.int64)
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["ids"], MAX_CHUNK_BYTES):
            token_ids, lengths = unpack_lists(batch["ids"][chunk], id_type)
            token_ids = token_ids.astype(np.intp)
            for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
                # Fancy indexing increments a repeated index only once, so each term counts once per document.
                doc_freq[token_ids[start:stop]] += 1
            collection_freq += np.bincount(token_ids, minlength=terms)
    term_ids = np.flatnonzero(doc_freq)
    yield pa.record_batch(
        {
            "term": term_ids,
            "holders": doc_freq[term_ids],
            "uses": collection_freq[term_ids],
        }
    )
