"""Tokenize a text column into bytes, words or character n-grams. Nulls are treated as empty."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)

# Lookup tables of word bytes. NON_SPACE matches everything except ASCII whitespace; ALPHANUMERIC
# matches digits, a-z and all non-ASCII bytes.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte).isdigit() or chr(byte).islower() for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary column as a ragged array."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow array of consecutive binary values of the given sizes."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return `data[start:end]` for each start and end as an Arrow binary array."""
    raw_bytes = data.tobytes()
    byte_ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([raw_bytes[start:end] for start, end in byte_ranges], pa.binary())


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words, where word i is `text.values[starts[i]:ends[i]]`.

    `offsets` delimits the words of each text, and `inside` is a boolean mask of word bytes.
    """

    text: RaggedArray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(self.text.values[self.inside], self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = uint64_windows(self.text.values)
        sizes = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = blocks[self.starts[word_indices] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(sizes[word_indices] - block_offsets, 8)
        ]
        tail_blocks = mix64(tail_blocks + mix64(block_offsets))
        hashes[long_words] += np.add.reduceat(
            tail_blocks, sizes_to_offsets(n_tail_blocks)[:-1]
        )
        return hashes + sizes.astype(np.uint64)


def split_words(
    texts: pa.Array, alphabet: bytes = NON_SPACE, fold_case: bool = False
) -> Words:
    """Split texts into maximal runs of `alphabet` bytes, lowercasing ASCII first if `fold_case`."""
    text = utf8_bytes(texts)
    data = text.values.tobytes().lower() if fold_case else text.values.tobytes()
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    normalized_text = RaggedArray(np.frombuffer(data, np.uint8), text.offsets)
    return Words(
        normalized_text,
        is_word_byte,
        starts,
        ends,
        np.searchsorted(starts, text.offsets),
    )


def lowercase_code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each lowercased text, padded with a space on each side."""
    strings = [
        f" {str(row, 'utf-8', 'replace').lower()} " for row in utf8_bytes(texts).rows()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        code_points, sizes_to_offsets([len(string) for string in strings])
    )


def ngram_cells(
    code_points: RaggedArray, orders: Sequence[int], hash_bits: int
) -> np.ndarray:
    """Hash each n-gram of the given orders to a bucket and return `row << hash_bits | bucket`."""
    if len(code_points.sizes) > 1 << (32 - hash_bits):
        raise ValueError(f"too many rows to number beside {hash_bits} bits")
    row_prefixes = offsets_to_row_indices(code_points.offsets, np.uint32) << np.uint32(
        hash_bits
    )
    hashes = np.ones(len(row_prefixes) + 1, np.uint32)
    cells = []
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1] ^ (hashes[:-1] >> np.uint32(15))
        hashes += code_points.values[order - 1 :]
        hashes *= _GOLDEN_RATIO_32
        if order in orders:
            start_prefixes = row_prefixes[: len(hashes)]
            cells.append(
                (start_prefixes | hashes >> np.uint32(32 - hash_bits))[
                    start_prefixes == row_prefixes[order - 1 :]
                ]
            )
    return np.concatenate(cells)
