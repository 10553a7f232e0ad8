"""Matrix multiplication for two blocks of sparse rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgermill.llm.arrays import bounded_slices, flat, concat_ranges

# Dense multiplication is cheaper for columns that affect more than this fraction of output cells.
DENSITY_THRESHOLD = 1 / 128

# Number of entry pairs or dense values held in memory at once.
STEP = 2**20


class _BlockEntries(NamedTuple):
    """A block's entries in coordinate (COO) format, sorted by column."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _BlockEntries:
        (columns, counts), (weights, _) = flat(block["columns"]), flat(block["weights"])
        order = np.argsort(columns)
        return cls(
            np.repeat(np.arange(len(block)), counts)[order],
            columns[order],
            weights[order],
        )

    def extents(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and entry count for each of `columns`."""
        starts = np.searchsorted(self.columns, columns)
        return starts, np.searchsorted(self.columns, columns, "right") - starts

    def dense(self, columns: np.ndarray, num_rows: int) -> np.ndarray:
        starts, counts = self.extents(columns)
        matrix = np.zeros((num_rows, len(columns)))
        idx = concat_ranges(starts, counts)
        matrix[self.rows[idx], np.repeat(np.arange(len(columns)), counts)] = (
            self.weights[idx]
        )
        return matrix


def overlaps(left_block: pa.Table, right_block: pa.Table) -> np.ndarray:
    """Sum the `weights` of the shared `columns` for each pair of left and right rows."""
    left = _BlockEntries.of(left_block)
    right = _BlockEntries.of(right_block)
    height, width = len(left_block), len(right_block)
    product = np.zeros((height, width))
    shared_cols = np.intersect1d(left.columns, right.columns)
    pair_counts = left.extents(shared_cols)[1] * right.extents(shared_cols)[1]
    is_dense = pair_counts > DENSITY_THRESHOLD * product.size

    dense_cols = shared_cols[is_dense]
    for chunk in bounded_slices(np.full(len(dense_cols), height + width), STEP):
        product += (
            left.dense(dense_cols[chunk], height)
            @ np.sign(right.dense(dense_cols[chunk], width)).T
        )

    sparse_cols = shared_cols[~is_dense]
    for chunk in bounded_slices(pair_counts[~is_dense], STEP):
        left_idx = concat_ranges(*left.extents(sparse_cols[chunk]))
        starts, counts = right.extents(left.columns[left_idx])
        right_idx = concat_ranges(starts, counts)
        cells = np.repeat(left.rows[left_idx], counts) * width + right.rows[right_idx]
        product += np.bincount(cells, right.weights[right_idx], product.size).reshape(
            product.shape
        )
    return product.astype(np.int64)
