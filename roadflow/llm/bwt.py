"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2011) with its LCP extension (2012). The strings form the rows of a
matrix whose columns are stored on disk in reverse order. Each iteration reads one column and inserts the next longer
suffix of every string into the partial BWT. The partial BWT is also stored on disk, with its LCP and suffix arrays:
each iteration reads it sequentially and writes the updated version to a second file.

Every iteration rewrites the BWT, so the cost is quadratic in the number of columns. To reduce it, each symbol packs
several bytes, and the caller left-pads the strings so that equal windows have the same symbol boundaries. LCP lengths
are still measured in bytes.

The temporary files are local to their task, which restarts from scratch on failure.
"""

from __future__ import annotations

from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np

from roadflow.llm.arrays import find_run_starts, range_minima

# A symbol packs one digit per byte: the byte value plus one, or zero for padding, which never counts as a match.
SYMBOL_BYTES = 7
DIGIT_BITS = 9

_POSITION_MASK = (1 << 32) - 1


class ColumnBWT(NamedTuple):
    """All suffixes that start at a column boundary, in sorted order. Ties are broken by string index."""

    symbols: np.ndarray
    """The symbol preceding each suffix, or 0 if the suffix is a whole string."""
    prefixes: np.ndarray
    """The LCP of each suffix with the previous one, in bytes."""
    strings: np.ndarray
    columns: np.ndarray


def _build_symbol_matrix(
    data: np.ndarray, lengths: np.ndarray, indents: np.ndarray, symbol_bytes: int
) -> np.ndarray:
    """Build a zero-padded matrix of symbols with one row per string."""
    positions = np.arange(-(-(indents + lengths).max() // symbol_bytes) * symbol_bytes)
    digits = np.zeros((len(lengths), len(positions)), np.uint16)
    digits[
        (positions >= indents[:, None]) & (positions < (indents + lengths)[:, None])
    ] = data + np.uint16(1)
    symbols = digits[:, ::symbol_bytes].astype(np.int64)
    for digit in range(1, symbol_bytes):
        symbols = symbols << DIGIT_BITS | digits[:, digit::symbol_bytes]
    return symbols


def _common_prefix_bytes(
    left: np.ndarray, right: np.ndarray, symbol_bytes: int
) -> np.ndarray:
    """Return the common prefix length of each pair of symbols, in bytes."""
    lcp = np.zeros(len(left), np.int32)
    matching = True
    for shift in reversed(range(0, symbol_bytes * DIGIT_BITS, DIGIT_BITS)):
        matching = (
            matching
            & (left >> shift == right >> shift)
            & (left >> shift & (1 << DIGIT_BITS) - 1 > 0)
        )
        lcp += matching
    return lcp


def _read_array(file: BinaryIO, *shape: int) -> np.ndarray:
    file.readinto(values := np.empty(shape, np.int32))
    return values


def collection_transform(
    data: np.ndarray, offsets: np.ndarray, indents: np.ndarray, symbol_bytes: int
) -> ColumnBWT:
    """Build the BWT of the non-empty strings delimited by ``offsets``, left-padded by ``indents`` bytes."""
    matrix = _build_symbol_matrix(data, np.diff(offsets), indents, symbol_bytes)
    n_strings, n_columns = matrix.shape
    alphabet, symbol_ids = np.unique(
        np.column_stack((matrix[:, ::-1], np.zeros(n_strings, int))).T,
        return_inverse=True,
    )
    end_columns = -(-(indents + np.diff(offsets)) // symbol_bytes)
    positions, size = np.zeros(0, int), n_strings

    with TemporaryFile() as column_file, TemporaryFile() as input_file, TemporaryFile() as output_file:
        column_file.write(np.ascontiguousarray(symbol_ids, np.int32))
        column_file.seek(0)
        # Each record is (symbol id, LCP, suffix id). The empty suffixes come first, and a sentinel record comes last.
        records = np.zeros((3, n_strings + 1), np.int32)
        records[2, :-1] = end_columns * n_strings + np.arange(n_strings)
        output_file.write(records)
        column = _read_array(column_file, n_strings)
        for column_index in reversed(range(n_columns)):
            input_file, output_file = output_file, input_file
            input_file.seek(0)
            symbols, lcp, suffixes = records = _read_array(input_file, 3, size + 1)
            # A string is active from its last symbol, which precedes its empty suffix, through its first symbol.
            activated = np.flatnonzero(end_columns == column_index + 1)
            symbols[activated] = column[activated]
            positions = np.concatenate((activated, positions[symbols[positions] > 0]))

            # Order the new suffixes by their first symbol, then by the rank of the suffix they extend.
            keys = symbols.astype(np.int64) << 32 | np.arange(size + 1)
            active_keys, keys = keys[positions], np.append(np.sort(keys), 0)
            rank = keys[:-1].searchsorted(active_keys)
            new_positions, string_ids = (
                rank + n_strings - keys[:-1].searchsorted(1 << 32),
                suffixes[positions] % n_strings,
            )
            size, column = size + len(new_positions), _read_array(
                column_file, n_strings
            )
            merged, is_existing = np.zeros((3, size + 1), np.int32), np.ones(
                size + 1, bool
            )
            is_existing[new_positions] = False
            for field, values in zip(merged, records):
                field[is_existing] = values
            merged[0, new_positions], merged[2, new_positions] = (
                column[string_ids],
                column_index * n_strings + string_ids,
            )

            # For neighbours with the same first symbol, the LCP is that symbol plus the minimum LCP between their old positions.
            block_ids = np.cumsum(lcp == 0, dtype=np.int32)
            for direction in (-1, 1):
                neighbours = keys[rank + direction]
                new_lcp = _common_prefix_bytes(
                    alphabet[active_keys >> 32],
                    alphabet[neighbours >> 32],
                    symbol_bytes,
                )
                matches = np.flatnonzero(new_lcp == symbol_bytes)
                left, right = (
                    positions[matches],
                    neighbours[matches] & _POSITION_MASK,
                )[::direction]
                same_block = block_ids[left] == block_ids[right]
                new_lcp[matches[same_block]] += range_minima(
                    lcp, left[same_block] + 1, right[same_block] + 1
                )
                merged[1, new_positions + (direction > 0)] = new_lcp
            output_file.seek(0)
            output_file.write(merged)
            positions = np.sort(new_positions)
        output_file.seek(0)
        symbols, lcp, suffixes = _read_array(output_file, 3, size + 1)[:, :-1]
    return ColumnBWT(
        alphabet[symbols], lcp, suffixes % n_strings, suffixes // n_strings
    )


def find_repeated_spans(
    data: np.ndarray, offsets: np.ndarray, indents: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of ``length``-byte windows that another string has in the same columns.

    A window that starts mid-symbol consists of the tail of that symbol and a prefix of the following suffix. It is a
    duplicate if another suffix has the same prefix and the same tail in its BWT symbol.
    """
    symbol_bytes = min(SYMBOL_BYTES, length)
    duplicate_starts = []
    bwt = collection_transform(data, offsets, indents, symbol_bytes)
    starts = bwt.strings.astype(np.int64) << 32 | bwt.columns * symbol_bytes
    for tail_bytes in range(symbol_bytes):
        matches_previous = bwt.prefixes >= length - tail_bytes
        candidates = np.flatnonzero(
            matches_previous | np.append(matches_previous[1:], False)
        )
        prefix_ids = np.cumsum(~matches_previous[candidates])
        tails = bwt.symbols[candidates] & (1 << tail_bytes * DIGIT_BITS) - 1
        order = np.lexsort((tails, prefix_ids))
        group_sizes = np.diff(
            find_run_starts(prefix_ids[order], tails[order]), append=len(order)
        )
        has_full_tail = tails[order] >= (1 << tail_bytes * DIGIT_BITS) >> DIGIT_BITS
        duplicate_starts.append(
            starts[
                candidates[order][
                    has_full_tail & np.repeat(group_sizes > 1, group_sizes)
                ]
            ]
            - tail_bytes
        )
    windows = np.sort(np.concatenate(duplicate_starts))
    run_starts = find_run_starts(windows - np.arange(len(windows)))
    string_ids = windows[run_starts] >> 32
    span_starts = (windows[run_starts] & _POSITION_MASK) - indents[string_ids]
    return (
        string_ids,
        span_starts,
        span_starts + np.diff(run_starts, append=len(windows)) + length - 1,
    )
