"""Vectorised helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ROW_OVERHEAD_BYTES = 64


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array | pa.ChunkedArray) -> Self:
        """Create a ragged byte array from an Arrow string or binary array without nulls."""
        array = strings.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> Self:
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return type(self)(self.values[ranges(starts, sizes)], sizes_to_offsets(sizes))

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        n_rows = len(self.offsets) - 1
        return pa.Array.from_buffers(pa.large_binary(), n_rows, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        for start, stop in iter_row_ranges(offsets, max_bytes):
            yield batch.slice(start, stop - start)


def iter_row_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges that span at most ``limit``, or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sliding_int64_windows(
    data: np.ndarray, dtype: str = "<u8", padding: int = 0
) -> np.ndarray:
    """Read a 64-bit integer at each byte offset, plus ``padding`` more, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8 + padding, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively using the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, deterministic across tasks."""
    sizes = ends - starts
    block_counts = (sizes + 7) >> 3
    offsets = sizes_to_offsets(block_counts)
    block_indices = ranges(0, block_counts)
    blocks = sliding_int64_windows(data)[
        np.repeat(starts, block_counts) + 8 * block_indices
    ]
    blocks[offsets[1:] - 1] <<= (8 * (-sizes & 7)).astype(np.uint64)
    blocks += block_indices.astype(np.uint64) * ODD_MULTIPLIER
    return mix64(np.add.reduceat(mix64(blocks), offsets[:-1]) + sizes.astype(np.uint64))


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping byte ranges into an Arrow binary array."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return RaggedArray(
        views.flatten().to_numpy(), sizes_to_offsets(ends - starts)
    ).to_binary()


def factorize_windows(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode windows of 32-bit ids, with one zero-based code per distinct window."""
    if not len(starts):
        return np.empty(0, np.int32)
    windows = np.ndarray(len(ids) - width + 1, f"V{4 * width}", ids, strides=(4,))[
        starts
    ]
    buffers = [None, pa.py_buffer(windows.view(np.uint8))]
    values = pa.Array.from_buffers(pa.binary(4 * width), len(starts), buffers)
    return values.dictionary_encode().indices.to_numpy()


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, given zero-based group ids."""
    minimums = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minimums, group_ids, values)
    return minimums
