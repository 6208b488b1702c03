"""Index-level and answer-level skipping for the set-similarity join, run within each task.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017).
Thresholds are integer percentages so that all comparisons are exact.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.arrays import (
    distinct,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    rolling_hashes,
)
from skyledger.llm.tokens import split_words


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle, or
    none if it has no words.
    """
    words = split_words(texts, fold_case=True)
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, width).view(np.int64)

    def get_shingles(start: int, n_words: int) -> np.ndarray:
        if n_words >= width:
            return distinct(shingles[start : start + n_words - width + 1])
        full_text_hash = (
            [xxhash.xxh3_64_intdigest(hashes[start : start + n_words].tobytes())]
            if n_words
            else []
        )
        return np.array(full_text_hash, np.uint64).view(np.int64)

    return list(map(get_shingles, words.offsets[:-1].tolist(), words.counts.tolist()))


def are_similar(
    overlap: np.ndarray | int,
    size: np.ndarray | int,
    other_size: int,
    threshold_percent: float,
) -> np.ndarray | bool:
    return 100 * overlap >= threshold_percent * (size + other_size - overlap)


def probe_posting_list(entries: Iterable[tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Yield candidate pairs from a posting list whose entries satisfy each other's size bound.

    Each entry starts with a set's size and its size bound: the largest set it can still match,
    given its length and the token's position in it. Entries must be sorted by size, then position.
    Entries of equal size form a block, and the scan of a block stops at the first entry whose bound
    is too small. Once that is the block's first entry, the block is pruned from later probes.
    """
    blocks: list[list[tuple]] = []
    for entry in entries:
        size, max_match_size = entry[:2]
        blocks = [block for block in blocks if block[0][1] >= size]
        for block in takewhile(lambda block: block[0][0] <= max_match_size, blocks):
            for candidate in takewhile(lambda candidate: candidate[1] >= size, block):
                yield entry, candidate
        if not blocks or blocks[-1][0][0] != size:
            blocks.append([])
        blocks[-1].append(entry)


class OverlapIndex:
    """Inverted index that computes the overlap between a query set and each indexed set.

    The last fully computed result is cached. If a query's symmetric difference with the cached set
    is smaller than the query itself, its result is derived incrementally from the cached one, so
    only the posting lists of the differing tokens are scanned.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens)
        self.tokens, self.holders = (
            tokens[order],
            offsets_to_row_indices(sizes_to_offsets(self.sizes))[order],
        )
        self.remembered = tokens[:0]
        self.answer = np.zeros(len(sets), np.int64)

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        added = difference(tokens, self.remembered)
        removed = difference(self.remembered, tokens)
        if len(added) + len(removed) < len(tokens):
            return self.answer + self._count(added) - self._count(removed)
        self.remembered, self.answer = tokens, self._count(tokens)
        return self.answer

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        starts = self.tokens.searchsorted(tokens)
        posting_indices = concat_ranges(
            starts, self.tokens.searchsorted(tokens, side="right") - starts
        )
        return np.bincount(self.holders[posting_indices], minlength=len(self.sizes))


def difference(tokens: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return the `tokens` that are not in `excluded`, which must be sorted in ascending order."""
    if not len(excluded):
        return tokens
    return tokens[excluded.take(excluded.searchsorted(tokens), mode="clip") != tokens]
