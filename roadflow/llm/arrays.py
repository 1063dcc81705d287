"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element in a flat array with the given group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment between consecutive ``offsets``. Empty segments sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    if non_empty.any():
        totals[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
        )
    return totals


def coverage_depth(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the half-open spans that cover each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including the first index."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def sliding_extrema(
    values: np.ndarray, width: int, reducer: np.ufunc = np.minimum
) -> np.ndarray:
    """Return the minimum (or maximum, depending on ``reducer``) of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty half-open range. ``values`` must extend beyond the largest end.

    Ranges should be in ascending order: they are reduced in reverse, which avoids scanning the gaps between them.
    """
    if not len(starts):
        return values[:0]
    bounds = np.column_stack((starts, ends))[::-1].ravel()
    return np.minimum.reduceat(values[: ends.max() + 1], bounds)[::2][::-1]


def find_previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the previous occurrence of each 64-bit hash, or -1 if there is none.

    Replacing the low bits of each hash with its index allows a plain sort, which is several times faster than a
    stable sort. Falls back to a stable sort in the rare case that hashes differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & index_mask).view(np.int64)
    matches = np.flatnonzero(packed[1:] ^ packed[:-1] <= index_mask)
    if not np.array_equal(hashes[order[matches]], hashes[order[matches + 1]]):
        order = np.argsort(hashes, kind="stable")
        matches = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    previous = np.full(len(hashes), -1)
    previous[order[matches + 1]] = order[matches]
    return previous


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling polynomial hash of every ``length`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for step in range(1, length):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[step : step + count]
    return mix64(ngram_hashes)


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flattened values."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the segments of ``values`` between ``offsets`` into an Arrow binary array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(column: pa.Array, dtype: str) -> np.ndarray:
    """Unpack a binary column into a flat array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))
