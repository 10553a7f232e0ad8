"""Convert texts to sets of word n-grams (shingles), represented as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    mix64,
    to_utf8_buffer,
)

# Bit masks that select the first 0 to 8 bytes of a little-endian uint64.
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, and per-text offsets.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words yields a single shingle of all its words. Text that is null or has no words
    yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    factors = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    windows = sum(
        padded[i : i + starts[-1]] * factor for i, factor in enumerate(factors)
    )

    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = mix64(windows[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_duplicate = np.r_[False, shingles[1:] == shingles[:-1], False]
    is_duplicate[offsets] = False
    duplicates_before = np.searchsorted(np.flatnonzero(is_duplicate), offsets)
    return shingles[~is_duplicate[: len(shingles)]], offsets - duplicates_before


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks, and return the hashes and per-text word counts."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    in_word = np.r_[False, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), False]
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])

    chunk_counts = (ends - starts + 7) // 8
    positions = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - positions
    uint64_view = np.ndarray(
        len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=1
    )
    values = uint64_view[positions] & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    hashes = mix64(values ^ mix64(remaining_bytes.view(np.uint64)))
    return run_sums(hashes, lengths_to_offsets(chunk_counts)), np.diff(
        np.searchsorted(starts, offsets)
    )
