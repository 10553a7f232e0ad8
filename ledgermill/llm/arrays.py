"""Small numpy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, with the constants of the SplitMix64 generator."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions `start, start + 1, ...` of each range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all of `keys` stay the same."""
    bounds = np.zeros(len(keys[0]) + 1, bool)
    bounds[[0, -1]] = True
    for key in keys:
        bounds[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(bounds)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of `values` within each run. The runs cover all values, and may be empty."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cost at most `limit` each. A dearer item gets a slice of its own."""
    offsets = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of `texts` with at most `limit` bytes, or one longer text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `texts` end to end, and the offsets of the texts. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists end to end, and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, kind: type = float
) -> np.ndarray:
    """A row for each vector. Shorter vectors are filled up with zeros."""
    values, lengths = flat(vectors)
    present = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(present.shape, kind)
    matrix[present] = values
    return matrix


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each run of `values`, as one binary value per run."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_blocks(block: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per value of `block`, with the entries of each column packed into a binary value.

    Shuffling such rows costs a fraction of what one row per entry would.
    """
    order = np.argsort(
        block.astype(np.min_scalar_type(block.max(initial=0))), kind="stable"
    )
    block = block[order]
    offsets = run_offsets(block)
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"block": block[offsets[:-1]].astype(np.int64), **packed})


def unpack_column(blobs: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The entries of one column of bundled rows."""
    return np.frombuffer(
        b"".join(to_utf8_buffer(chunk)[0] for chunk in blobs.chunks if len(chunk)), kind
    )
