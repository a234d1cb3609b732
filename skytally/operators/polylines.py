"""Vectorised Douglas-Peucker simplification for batches of polylines."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skytally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def simplification_margins(
    x_column: str, y_column: str, margin_column: str, tolerance: float
) -> Column:
    """Return an array of per-vertex error margins, null where a vertex can be dropped. Input arrays must be non-empty.

    A retained vertex's new margin is the maximum distance from its adjacent segments to the vertices they replace.
    A vertex's input margin is added to its distance, so a simplified line can safely be simplified again.
    """

    @arrow_udf("array<double>")
    def simplify(
        x_lists: pa.Array, y_lists: pa.Array, margin_lists: pa.Array
    ) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(x_lists.value_lengths().to_numpy())])
        vertices = x_lists.flatten().to_numpy() + 1j * y_lists.flatten().to_numpy()
        vertex_tolerances = tolerance - margin_lists.flatten().to_numpy()
        keep_mask = _douglas_peucker(
            vertices, offsets[:-1], offsets[1:] - 1, vertex_tolerances
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            pa.array(_compute_margins(vertices, keep_mask), mask=~keep_mask),
        )

    return simplify(x_column, y_column, margin_column)


def _compute_margins(vertices: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    kept_indices = np.flatnonzero(keep_mask)
    chord_ids = np.cumsum(keep_mask)[~keep_mask]
    endpoint_indices = kept_indices[chord_ids - 1], kept_indices[chord_ids]
    distances = _distance_to_chord(
        vertices[~keep_mask], *(vertices[indices] for indices in endpoint_indices)
    )
    margins = np.zeros(len(vertices))
    for indices in endpoint_indices:
        np.maximum.at(margins, indices, distances)
    return margins


def _douglas_peucker(
    vertices: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    vertex_tolerances: np.ndarray,
) -> np.ndarray:
    """Return a mask of vertices to keep, splitting out-of-tolerance chords `first`..`last` of all lines one level per pass.

    Vertices are complex numbers. `inner_indices` lists all chords' inner vertices and `chord_ids` maps each to its chord.
    """
    keep_mask = np.zeros(len(vertices), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_inner_vertices := last - first > 1).any():
        first = first[has_inner_vertices]
        last = last[has_inner_vertices]
        inner_counts = last - first - 1
        offsets = np.cumsum(inner_counts) - inner_counts
        chord_ids = np.repeat(np.arange(len(first)), inner_counts)
        inner_indices = (
            np.arange(inner_counts.sum()) - offsets[chord_ids] + first[chord_ids] + 1
        )

        excess = (
            _distance_to_chord(
                vertices[inner_indices],
                vertices[first][chord_ids],
                vertices[last][chord_ids],
            )
            - vertex_tolerances[inner_indices]
        )
        max_excess = np.maximum.reduceat(excess, offsets)
        farthest_indices = np.minimum.reduceat(
            np.where(excess == max_excess[chord_ids], inner_indices, len(vertices)),
            offsets,
        )

        exceeds_tolerance = max_excess > 0
        split_indices = farthest_indices[exceeds_tolerance]
        keep_mask[split_indices] = True
        first = np.concatenate([first[exceeds_tolerance], split_indices])
        last = np.concatenate([split_indices, last[exceeds_tolerance]])
    return keep_mask


def _distance_to_chord(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    chord = end - start
    projection = np.divide(
        point - start, chord, out=np.zeros_like(point), where=chord != 0
    ).real
    return np.abs(point - start - projection.clip(0, 1) * chord)
