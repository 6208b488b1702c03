"""Brute-force reference implementations of the exact operators. All take (doc_id, text) rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(tokens: list | bytes, width: int) -> list:
    tokens = tuple(tokens) if isinstance(tokens, list) else tokens
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def get_covered_positions(starts: list[int], width: int) -> set[int]:
    return {pos for start in starts for pos in range(start, start + width)}


def _doc_id_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def compute_base_metrics(rows: list) -> Counter:
    result = Counter()
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        window_counts = Counter(sliding_windows(words, 8))
        n_repeated = len(
            get_covered_positions(
                [
                    pos
                    for pos, w in enumerate(sliding_windows(words, 8))
                    if window_counts[w] > 1
                ],
                8,
            )
        )
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        result[doc_id, *metrics, n_repeated, failed] += 1
    return result


def compute_benchmark_overlap(rows: list, items: list, width: int) -> Counter:
    """Return a multiset of (doc_id, word count, matched word count, comma-separated item IDs)."""
    inverted_index = defaultdict(set)
    result = Counter()
    for item_id, text in items:
        if words := ALPHANUMERIC_WORD.findall(fold(text)):
            for window in sliding_windows(words, min(width, len(words))):
                inverted_index[window].add(item_id)
    for doc_id, text in rows:
        words = ALPHANUMERIC_WORD.findall(fold(text))
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, inverted_index)):
            for start, window in enumerate(sliding_windows(words, size)):
                if window in inverted_index:
                    matched_positions |= get_covered_positions([start], size)
                    item_ids |= inverted_index[window]
        result[
            doc_id,
            len(words),
            len(matched_positions),
            ",".join(sorted(map(str, item_ids - {None}))),
        ] += 1
    return result


def near_duplicates(rows: list, width: int, threshold_pct: int) -> Counter:
    """Return a multiset of (doc_id, shingle count, component ID, degree in the similarity graph)."""
    tokenized_docs = [WORD.findall(fold(text)) for _, text in rows]
    shingles = [
        set(sliding_windows(words, min(width, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    components = [{idx} for idx in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min((rows[member][0] for member in component), key=_doc_id_sort_key)
        for component in components
    ]
    return Counter(
        (row[0], len(shingles[n]), component_ids[n], degrees[n])
        for n, row in enumerate(rows)
    )


def repeated_bytes(rows: list, width: int) -> Counter:
    """Return a multiset of (doc_id, byte count, removed byte count, removed span count, kept bytes)."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        w for _, data in encoded_docs for w in sliding_windows(data, width)
    )
    result = Counter()
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, width)):
            if window_counts[window] > 1:
                removal_mask[start : start + width] = b"\1" * width
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        result[
            doc_id,
            len(data),
            sum(removal_mask),
            sum(flag for flag, _ in groupby(removal_mask)),
            kept_bytes,
        ] += 1
    return result


def repeated_phrases(rows: list, width: int) -> Counter:
    """Return a multiset of (doc_id, word count, removed word count, kept words joined by spaces)."""
    tokenized_docs = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    first_occurrences, result = {}, Counter()
    for doc_id, words in sorted(
        tokenized_docs, key=lambda row: _doc_id_sort_key(row[0])
    ):
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if first_occurrences.setdefault(window, (doc_id, start)) != (doc_id, start)
        ]
        removed_positions = get_covered_positions(duplicate_starts, width)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), kept_text] += 1
    return result
