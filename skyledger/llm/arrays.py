"""NumPy helpers for working on many rows of varying length at once, inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Multipliers of the SplitMix64 generator, which spread every input bit over the whole word.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class RaggedArray:
    """Rows laid end to end: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """The row of every position."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The rows in which the given positions lie."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """`sizes[i]` consecutive numbers from `starts[i]`, for all i in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first or differs from the one before it in any column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of positions that are equal in all columns."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; several times faster than `np.unique` on hashes."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def to_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """One Arrow list per row, from values and their ascending row numbers."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values after which they look random."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """A hash of every `width` consecutive tokens, from hashes that each cover `span` of them."""
    while span < width:
        step = min(span, width - span)
        left = hashes[:-step] * _GOLDEN_RATIO_64
        left ^= left >> np.uint64(29)
        left += hashes[step:]
        left *= _MIX_MULTIPLIERS[0]
        hashes, span = left, span + step
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
