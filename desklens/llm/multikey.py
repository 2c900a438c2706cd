"""Multikey quicksort of fixed-width byte strings (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np

from desklens.llm.arrays import sizes_to_offsets, concat_ranges


def multikey_quicksort(
    strings: np.ndarray, bounds: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices that sort a byte matrix's rows within each segment given by ``bounds``.

    Each segment is partitioned three ways on eight bytes of a random pivot. The equal partition
    advances to the next eight bytes, so a common prefix is compared only once. All segments are
    partitioned together, which replaces recursion with a few vectorized operations per level.
    """
    num_rows, width = strings.shape
    digits = np.pad(strings, ((0, 0), (0, -width % 8))).view(">u8").astype(np.uint64)
    max_depth = digits.shape[1]
    digits = digits.T.ravel()
    rng = np.random.default_rng(0)

    order = np.arange(num_rows)
    bounds = np.array([0, num_rows]) if bounds is None else bounds
    starts, sizes = bounds[:-1], np.diff(bounds)
    depths = np.zeros_like(starts)
    while True:
        unsorted = np.flatnonzero((sizes > 1) & (depths < max_depth))
        if not len(unsorted):
            return order
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = sizes_to_offsets(sizes)
        rows = order[concat_ranges(starts, sizes)]
        values = digits[np.repeat(depths * num_rows, sizes) + rows]
        pivots = np.repeat(values[offsets[:-1] + rng.integers(sizes)], sizes)

        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            indices = np.flatnonzero(mask)
            sizes = np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
            order[concat_ranges(starts, sizes)] = rows[indices]
            partitions.append((starts, sizes, depths + depth_step))
            starts = starts + sizes
        starts, sizes, depths = (np.concatenate(column) for column in zip(*partitions))


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length in bytes with the previous row (0 for the first)."""
    is_mismatch = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)
