"""NumPy and Arrow helpers for executor-side code. A ragged array is stored as flat values plus list lengths."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (major, minor) pairs and their counts. Values must be small, non-negative integers."""
    shift = int(minor.max(initial=0)).bit_length()
    dtype = (
        np.int32 if shift + int(major.max(initial=0)).bit_length() < 32 else np.int64
    )
    pairs = np.sort(major.astype(dtype) << shift | minor.astype(dtype))
    starts, counts = find_runs(pairs)
    distinct = pairs[starts]
    return distinct >> shift, distinct & (1 << shift) - 1, counts


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices with a total size of at most `limit`. Oversized items get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, limit_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit_bytes)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace, treating null as an empty string. A list may start or end with an empty token."""
    return pc.ascii_split_whitespace(texts.fill_null(""))


def pack_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each list to a single binary value containing the raw bytes of its elements."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_lists(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `pack_lists` into flat values and list lengths. The input must not contain nulls."""
    packed = packed.cast(pa.large_binary())
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def union_find_roots(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run union-find over batches of edges and return the smallest node id in each node's connected component."""
    root = np.arange(num_nodes)
    for a, b in edge_batches:
        while (unmerged := root[a] != root[b]).any():
            a, b = root[a[unmerged]], root[b[unmerged]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root
