"""Find similar row pairs by multiplying two row blocks of a sparse binary matrix."""

import numpy as np
import pyarrow as pa

# Number of columns multiplied per strip. Pairs that can't reach the threshold are pruned between strips.
_STRIP_COLUMNS = 1024


def find_similar_rows(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multiply the `left` and `right` row blocks, and return both row indices and the overlap of each similar pair.

    `sets` lists each row's nonzero columns. Two rows are similar if their Jaccard similarity is at least
    `threshold_pct` percent, so the required overlap depends only on their sizes. Overlaps accumulate over column
    strips, rarest columns first. A pair is pruned once its remaining columns can't reach the required overlap.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    rows, columns = _find_shared_cells(
        np.repeat(np.arange(len(sets)), sizes), sets.flatten().to_numpy()
    )
    n_columns = columns.max(initial=-1) + 1
    remaining = np.bincount(rows, minlength=len(sets))
    min_overlaps = (
        threshold_pct * np.add.outer(sizes[left], sizes[right]) + 99 + threshold_pct
    ) // (100 + threshold_pct)
    overlaps = np.zeros_like(min_overlaps)
    is_candidate = np.not_equal.outer(left, right)
    for start in range(0, n_columns, _STRIP_COLUMNS):
        is_candidate &= (
            overlaps + np.minimum.outer(remaining[left], remaining[right])
            >= min_overlaps
        )
        if not is_candidate.any():
            break
        cells = slice(*np.searchsorted(columns, [start, start + _STRIP_COLUMNS]))
        strip = np.zeros(
            (len(sets), min(_STRIP_COLUMNS, n_columns - start)), np.float32
        )
        strip[rows[cells], columns[cells] - start] = 1
        left_idx = is_candidate.any(axis=1)
        right_idx = is_candidate.any(axis=0)
        overlaps[np.ix_(left_idx, right_idx)] += (
            strip[left[left_idx]] @ strip[right[right_idx]].T
        ).astype(np.int64)
        remaining -= np.bincount(rows[cells], minlength=len(sets))
    left_idx, right_idx = np.nonzero(is_candidate & (overlaps >= min_overlaps))
    return left[left_idx], right[right_idx], overlaps[left_idx, right_idx]


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in a tile's graph with the lowest node ID in its connected component, given `src`-`dst` edges."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels


def _find_shared_cells(
    rows: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells in columns shared by multiple rows, with columns renumbered and sorted by ascending frequency."""
    _, columns, frequencies = np.unique(
        column_ids, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(frequencies[columns] > 1)
    shared_idx = shared_idx[
        np.lexsort((columns[shared_idx], frequencies[columns[shared_idx]]))
    ]
    return (
        rows[shared_idx],
        np.cumsum(np.diff(columns[shared_idx], prepend=-1) != 0) - 1,
    )
