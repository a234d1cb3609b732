"""A cache of token ids by word, which avoids tokenizing the same word again in every batch of texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import (
    lengths_to_offsets,
    split_words,
    slice_by_text_bytes,
    unpack_lists,
)
from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Each cached word uses about 36 bytes.
WORD_CACHE_CAPACITY = 1 << 20
LOOKUP_CHUNK_BYTES = 1 << 18
# A word of up to this many bytes fits into two 64-bit integers together with its length.
KEY_BYTES = 15

# Flattened token ids and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


class Lexicon:
    """An open-addressing hash table that caches the token ids of up to `capacity` short words.

    Lookups compare all bytes of a word. Words that are too long or do not fit in the cache are encoded once per call.
    """

    def __init__(self, id_type: np.dtype, capacity: int = WORD_CACHE_CAPACITY):
        self._id_type = id_type
        self._capacity = capacity
        self._bits = (2 * capacity - 1).bit_length()
        self._heads, self._tails = np.zeros((2, capacity + 1), np.uint64)
        # Entry 0 is a sentinel that marks both empty slots and uncached words.
        self._slots = np.zeros(1 << self._bits, np.int32)
        self._ids = pa.array([b""])
        self._size, self._full = 1, False

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> Iterator[Encoded]:
        """Yield the token ids of `texts` in chunks. `encode_words` returns the ids of each cache miss as bytes."""
        if not len(texts):
            return
        if self._full:
            self._make_room()
        lookups = (
            self._look_up(texts[chunk])
            for chunk in slice_by_text_bytes(texts, LOOKUP_CHUNK_BYTES)
        )
        entries, word_counts, inserted, uncached = zip(*lookups)
        self._ids = pa.concat_arrays(
            [self._ids, encode_words(pa.concat_arrays(inserted))]
        )
        uncached_dict = pa.concat_arrays(uncached).dictionary_encode()
        ids_by_entry = pa.concat_arrays(
            [self._ids, encode_words(uncached_dict.dictionary)]
        )
        self._ids = ids_by_entry[: self._size]
        temp_entries = np.split(
            self._size + uncached_dict.indices.to_numpy(),
            np.cumsum([len(words) for words in uncached]),
        )
        for chunk_entries, chunk_word_counts, chunk_temp_entries in zip(
            entries, word_counts, temp_entries
        ):
            chunk_entries[chunk_entries == 0] = chunk_temp_entries
            ids, lengths = unpack_lists(ids_by_entry.take(chunk_entries), self._id_type)
            yield ids, np.diff(
                lengths_to_offsets(lengths)[lengths_to_offsets(chunk_word_counts)]
            )

    def _make_room(self) -> None:
        """Evict the newest entries, down to half capacity.

        Frequent words tend to be inserted early, and an entry's probe sequence never passes through a newer entry.
        """
        self._size, self._full = min(self._size, self._capacity // 2 + 1), False
        self._slots[self._slots >= self._size] = 0
        self._ids = self._ids[: self._size]

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Look up the words of `texts`, inserting cache misses where possible.

        Returns each word's entry index, each text's word count, the newly inserted words and the uncached words.
        """
        word_lists = split_words(texts)
        words = word_lists.flatten()
        heads, tails, is_cacheable = _pack_keys(words)
        slots = (
            (heads * 0x9E3779B185EBCA87 + tails * 0xC2B2AE3D27D4EB4F) >> 64 - self._bits
        ).view(np.int64)
        entries = self._slots.take(slots)
        pending = np.flatnonzero(self._differ(entries, heads, tails))
        entries[pending] = 0
        pending, inserted = pending[is_cacheable[pending]], [pending[:0]]
        if self._size + len(pending) > self._capacity:
            pending, self._full = pending[:0], True
        while len(pending):
            probe_slots = slots[pending]
            is_free = self._slots[probe_slots] == 0
            new_slots, first_indices = np.unique(
                probe_slots[is_free], return_index=True
            )
            new_words = pending[is_free][first_indices]
            new_entries = np.arange(self._size, self._size + len(new_slots))
            (
                self._slots[new_slots],
                self._heads[new_entries],
                self._tails[new_entries],
            ) = (new_entries, heads[new_words], tails[new_words])
            self._size += len(new_words)
            entries[pending] = probed_entries = self._slots[probe_slots]
            pending = pending[
                self._differ(probed_entries, heads[pending], tails[pending])
            ]
            # Quadratic probing with steps of 1, 2, 3, ... visits every slot and avoids primary clustering.
            slots[pending] = (slots[pending] + len(inserted)) % len(self._slots)
            inserted.append(new_words)
        uncached = words.take(np.flatnonzero(entries == 0))
        return (
            entries,
            word_lists.value_lengths().to_numpy(),
            words.take(np.concatenate(inserted)),
            uncached,
        )

    def _differ(
        self, entries: np.ndarray, heads: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        return (self._heads.take(entries) != heads) | (
            self._tails.take(entries) != tails
        )


def _pack_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word into a 64-bit head and tail, and return both with a mask of the words that fit entirely.

    The head holds the first eight bytes. The tail holds the next seven bytes and the word's length plus one.
    """
    word_bytes, lengths = unpack_lists(words, np.uint8)
    padded = np.concatenate([word_bytes, np.zeros(16, np.uint8)])
    sliding_view = np.ndarray(len(word_bytes) + 9, "<u8", padded, strides=1)
    starts = lengths_to_offsets(lengths)[:-1]
    sizes = np.minimum(lengths, KEY_BYTES + 1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    heads = sliding_view[starts] & masks.take(sizes, mode="clip")
    tails = (sizes + 1 << 56).view(np.uint64)
    long_words = np.flatnonzero(sizes > 8)
    tails[long_words] |= sliding_view[starts[long_words] + 8] & masks[:8].take(
        sizes[long_words] - 8, mode="clip"
    )
    return heads, tails, sizes <= KEY_BYTES
