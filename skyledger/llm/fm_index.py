"""An FM-index over one shard's word ids, with vectorized phrase search."""

import numpy as np

from skyledger.llm.arrays import sizes_to_offsets, is_run_start, concat_ranges


class BitVector:
    """A bit vector that supports rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions along the `bits` branches to the next level, where zeros precede ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A balanced wavelet tree without pointers: all nodes at the same depth share a bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols & (1 << shift)) != 0
            self.levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(is_run_start(symbols))
        self.leaf_starts = np.zeros(alphabet_size, np.int64)
        self.leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, level in self.levels:
            positions = level.descend(positions, symbols >> shift & 1)
        return positions - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self.levels:
            bits = level.at(positions)
            symbols = symbols << 1 | bits
            positions = level.descend(positions, bits)
        return symbols, positions - self.leaf_starts[symbols]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Input must end in a unique 0 sentinel.

    Uses prefix doubling: each round doubles the compared length and sorts only the tied suffixes.
    """
    suffixes = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    keys = np.zeros(len(symbols), np.int64)
    prefix_len = 63 // symbol_bits
    for offset in range(prefix_len):
        keys = keys << symbol_bits | np.roll(symbols, -offset)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied] = suffixes[tied][order]
        is_group_start = is_run_start(keys[order])
        ranks[starts] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes


class FmIndex:
    """A text's Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        """Index `symbols`, which must be positive, sampling every `sample_every`-th text position."""
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self.uses = np.bincount(text)
        self.smaller = sizes_to_offsets(self.uses)
        self.transform = WaveletTree(text[suffixes - 1], len(self.uses))
        is_sampled = suffixes // sample_every * sample_every == suffixes
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and text positions for all matches of each `symbols[start:end]`.

        A symbol that is not in the indexed text, such as -1, matches nothing.
        """
        first_rows, counts = self._search(symbols, starts, ends)
        return np.repeat(np.arange(len(starts)), counts), self._locate(
            concat_ranges(first_rows, counts)
        )

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the start and size of each phrase's suffix array range using backward search."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.smaller[-1])
        active, match_len = np.arange(len(starts)), 0
        while len(active):
            match_len += 1
            symbol = symbols[ends[active] - match_len]
            in_text = (symbol < len(self.uses)) & (symbol > 0)
            in_text[in_text] = self.uses[symbol[in_text]] > 0
            high[active[~in_text]] = low[active[~in_text]]
            active, symbol = active[in_text], symbol[in_text]
            for bound in (low, high):
                bound[active] = self.smaller[symbol] + self.transform.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active])
                & (ends[active] - match_len > starts[active])
            ]
        return low, high - low

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sample."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.transform.symbol_and_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self.smaller[symbols] + ranks
            steps = steps + 1
        return positions
