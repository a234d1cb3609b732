"""Hashed bag-of-subwords features: each word plus its character n-grams (Bojanowski et al., 2017)."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    count_pairs,
    concat_ranges,
    find_runs,
    slice_by_size,
    split_words,
)
from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS
SHORTEST_GRAM, LONGEST_GRAM = 3, 7
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a batch's hashes to fit in the CPU cache.
CHARS_PER_BATCH = 1 << 13


class SubwordBags:
    """Subword bags for a batch of texts. Words are lowercased and stripped of surrounding punctuation.

    Words are dictionary-encoded, so each distinct word is hashed only once.
    """

    def __init__(self, texts: pa.Array):
        word_lists = split_words(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self._texts = len(texts)
        self._words = encoded.indices.to_numpy()
        self._text_of_word = parent_indices(word_lists.value_lengths().to_numpy())
        self._spellings = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary), string.punctuation
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of `bucket_values` over each text's subwords, or zero for a text with no subwords."""
        totals, subword_counts = np.zeros((2, len(self._spellings)))
        for word_ids, buckets in _word_buckets(self._spellings):
            totals[word_ids], subword_counts[word_ids] = bucket_values.take(
                buckets
            ).sum(axis=0, dtype=np.float64), len(buckets)
        return self._sum_per_text(totals) / np.maximum(
            self._sum_per_text(subword_counts), 1
        )

    def shares(
        self, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO matrix of (text index, bucket, relative frequency), sorted by text index.

        `bucket_mask` selects the buckets to return. Excluded buckets still count towards each text's subword total.
        """
        subword_counts, starts, lengths = np.zeros((3, len(self._spellings)), np.int64)
        bucket_chunks, offset = [np.zeros(0, np.int32)], 0
        for word_ids, buckets in _word_buckets(self._spellings):
            is_selected = (
                np.ones(buckets.shape, bool)
                if bucket_mask is None
                else bucket_mask.take(buckets)
            )
            subword_counts[word_ids], lengths[word_ids] = len(buckets), is_selected.sum(
                axis=0
            )
            starts[word_ids] = offset + lengths_to_offsets(lengths[word_ids])[:-1]
            bucket_chunks.append(buckets.T[is_selected.T].astype(np.int32))
            offset += len(bucket_chunks[-1])

        starts = starts[self._words]
        lengths = lengths[self._words]
        occurrences = np.concatenate(bucket_chunks)[concat_ranges(starts, lengths)]
        text_indices, bucket_ids, counts = count_pairs(
            np.repeat(self._text_of_word, lengths), occurrences
        )
        return (
            text_indices,
            bucket_ids,
            counts / self._sum_per_text(subword_counts)[text_indices],
        )

    def _sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._text_of_word, word_values[self._words], self._texts)


def _word_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, buckets) for batches of equal-length words, one column per word. Empty words are skipped.

    Words are padded with spaces so that prefixes and suffixes hash to their own buckets.
    """
    lengths = pc.utf8_length(words).to_numpy()
    padded_text = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    starts = lengths_to_offsets(lengths + 1)
    ids_by_length = np.argsort(lengths)[np.count_nonzero(lengths == 0) :]
    for run_start, run_length in zip(*find_runs(lengths[ids_by_length])):
        word_ids = ids_by_length[run_start : run_start + run_length]
        char_offsets = np.arange(lengths[word_ids[0]] + 2)[:, None]
        for chunk in slice_by_size(lengths[word_ids], CHARS_PER_BATCH):
            yield word_ids[chunk], _hash_ngrams(
                code_points.take(starts[word_ids[chunk]] + char_offsets).astype(
                    np.uint64
                )
            )


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash character n-grams into buckets, one column per word. Words longer than any n-gram are also hashed whole."""
    char_hashes = ngram_hashes = _mix_hash(code_points)
    hashes = []
    for size in range(2, LONGEST_GRAM + 1):
        ngram_hashes = _mix_hash(ngram_hashes[:-1] + code_points[size - 1 :])
        if size >= SHORTEST_GRAM:
            hashes.append(ngram_hashes)
    if len(code_points) > LONGEST_GRAM:
        positions_from_end = np.arange(len(code_points), 0, -1).astype(np.uint64)
        hashes.append(
            _mix_hash(char_hashes + positions_from_end[:, None]).sum(
                axis=0, keepdims=True
            )
        )
    return (np.concatenate(hashes) >> 64 - BUCKET_BITS).view(np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * HASH_FACTOR
    return (values ^ values >> 32) * HASH_FACTOR
