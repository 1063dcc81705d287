"""Vectorized word splitting, line splitting and hashing over a batch of texts stored in one byte array."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadflow.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    runs,
    segment_sums,
)

# Target amount of text per batch, small enough for a task's arrays to stay in the CPU cache.
BATCH_BYTES = 192 << 10
BATCH_ROWS = 4096

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters, digits or part of a non-ASCII character."""
    return (
        (data >= 0x80)
        | ((data | np.uint8(0x20)) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )


class Spans(NamedTuple):
    """Byte ranges in a batch. The slice ``offsets[i]:offsets[i + 1]`` selects the spans of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return group_indices(self.counts)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` spans within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))


class TextBatch:
    """Concatenated UTF-8 texts, each terminated by a newline. Null text is treated as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        """Build the batch. If ``lower`` is set, lowercase only ASCII letters, which preserves byte offsets."""
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        joined = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.offsets = counts_to_offsets(pc.binary_length(joined).to_numpy())
        size = self.offsets[-1]
        padded = np.zeros(size + 8, np.uint8)
        self.data = padded[:size]
        self.data[:] = np.frombuffer(joined.buffers()[2], np.uint8, size)
        if lower:
            self.data |= (self.data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
        # Strided view of the eight bytes at every position as a little-endian uint64.
        self.lanes = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each text, excluding the appended newline."""
        return np.diff(self.offsets) - 1

    def words(self, is_word_byte=not_space) -> Spans:
        """Return word spans: the maximal runs of bytes that satisfy ``is_word_byte``."""
        return self._spans(*runs(is_word_byte(self.data)))

    def lines(self) -> Spans:
        """Return line spans, including empty lines and excluding trailing newlines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate(([0], ends[:-1] + 1)), ends)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range that depends only on its content."""
        lengths = ends - starts
        hashes = mix64(self.lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_idx] - 1) // 8
        lane_idx = concat_ranges(1, counts)
        positions = np.repeat(starts[long_idx], counts) + 8 * lane_idx
        lanes = (
            self.lanes[positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_idx], counts) - positions, 8)
            ]
        )
        hashes[long_idx] += segment_sums(
            mix64(mix64(lanes) + lane_idx.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(counts),
            np.uint64,
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the byte ranges as an Arrow binary array."""
        view = self.data.data
        return pa.array(
            [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "data"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches with about ``BATCH_BYTES`` in ``column``."""
    # After freeing a block this large, the C allocator reuses memory instead of calling mmap for each array.
    np.empty(31 << 20, np.uint8)
    for batch in batches:
        offsets = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start_row = 0
        while start_row < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start_row] + BATCH_BYTES, "right")
                - 1
                - start_row
            )
            num_rows = min(max(rows_within_limit, 1), BATCH_ROWS)
            yield batch.slice(start_row, num_rows)
            start_row += num_rows
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
