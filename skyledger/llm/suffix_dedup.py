"""Suffix-array deduplication with a depth-limited radix sort.

Suffixes are sorted by their first `min_bytes` bytes only, most significant digit first. The groups
still tied at that depth are exactly the duplicate windows. Suffixes are shuffled as `segments`,
which co-locates all members of a group in the same task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from skyledger.llm import frames
from skyledger.llm.arrays import (
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    find_row_indices,
)
from skyledger.llm.frames import ROW_KEY
from skyledger.llm.segments import (
    MAX_SEGMENTS_PER_ANCHOR,
    SEGMENT_GROUP_KEY,
    SEGMENT_KEY,
    ByteWindows,
    find_shared_segments,
)
from skyledger.llm.spans import SPANS_SCHEMA, Spans, remove_byte_spans, total_length
from skyledger.llm.tokens import uint64_windows, utf8_bytes


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    carry: Sequence[str] = (),
    max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every window of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Windows
    never cross text boundaries. Returns `doc_id`, the passthrough columns in `carry`, `n_bytes`,
    `n_removed`, the maximal removed `spans`, `kept_bytes`, and `kept_text`, which also excludes any
    partial UTF-8 characters left at span boundaries.

    Returns one row per input row, including rows with null ids. Duplicate rows count as separate
    occurrences. A null text is treated as empty, and its `kept_text` is null.
    """
    keyed_docs = frames.with_row_key(documents, carry)
    with frames.scratch_tables(documents.sparkSession) as store:
        segments, occurrences = find_shared_segments(
            keyed_docs, ByteWindows(min_bytes), store, max_per_anchor
        )
        segment_spans = frames.map_groups(
            segments.select(*SEGMENT_KEY, "part", "copies", "text"),
            SEGMENT_GROUP_KEY,
            [],
            lambda batch, group_offsets: _find_repeated_spans(
                batch, group_offsets, min_bytes
            ),
            "anchor long, digest long, first long, last long",
        )
        span = expr("struct(start + first AS start, start + last AS end)")
        unmerged_spans = (
            occurrences.join(store(segment_spans), SEGMENT_KEY)
            .groupBy(*ROW_KEY)
            .agg(collect_list(span).alias("spans"))
        )
        merged_spans = frames.store(
            frames.map_texts(
                unmerged_spans, _merge, f"spans {SPANS_SCHEMA}", keep=ROW_KEY
            )
        )

    text = coalesce("text", lit(b""))
    spans = coalesce("spans", array().cast(SPANS_SCHEMA))
    aligned_spans = frames.let(
        text, lambda data: _expand_to_utf8_boundaries(data, spans)
    )
    kept_text = remove_byte_spans(text, aligned_spans).cast("string")
    return frames.join_findings(keyed_docs, merged_spans).select(
        "row.*",
        octet_length(text).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        spans.alias("spans"),
        remove_byte_spans(text, spans).alias("kept_bytes"),
        when(col("text").isNotNull(), kept_text).alias("kept_text"),
    )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` of `data` that share a `depth`-byte prefix with another in their bucket.

    `bucket_ids` must be ascending and less than the number of suffixes. Each pass sorts every bucket
    by the next digit, splits it where the digit changes, and drops singleton buckets. A digit is as
    many bytes as fit in a 64-bit sort key alongside the bucket id.
    """
    leading_bytes = uint64_windows(data).byteswap()
    digit_bytes = (64 - max(len(suffixes).bit_length(), 1)) // 8
    bucket_ids = bucket_ids.astype(np.uint64)
    for offset in range(0, depth, digit_bytes):
        digit_bits = 8 * min(digit_bytes, depth - offset)
        keys = bucket_ids << digit_bits | leading_bytes[offset:].take(suffixes) >> (
            64 - digit_bits
        )
        order = np.argsort(keys, kind="stable" if offset else None)
        is_bucket_start = is_run_start(keys.take(order))
        tied_indices = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        suffixes = suffixes.take(order.take(tied_indices))
        bucket_ids = is_bucket_start.take(tied_indices).cumsum(dtype=np.uint64)
    return suffixes


def _find_repeated_spans(
    segments: pa.RecordBatch, group_offsets: np.ndarray, depth: int
) -> frames.Columns:
    """Return the byte spans of each segment that are covered by duplicate windows."""
    text = utf8_bytes(segments["text"])
    n_windows = text.sizes - depth + 1
    suffixes = concat_ranges(text.offsets[:-1], n_windows)
    is_duplicate = np.zeros(len(text.values), bool)
    # Segments are deduplicated, so suffixes of one with several copies are duplicates without a tie.
    is_duplicate[suffixes] = np.repeat(segments["copies"].to_numpy() > 1, n_windows)
    bucket_ids = np.repeat(offsets_to_row_indices(group_offsets), n_windows)
    is_duplicate[find_tied_suffixes(text.values, suffixes, bucket_ids, depth)] = True

    is_boundary = np.append(is_run_start(is_duplicate), True)
    is_boundary[text.offsets] = True
    first_indices = np.flatnonzero(is_duplicate & is_boundary[:-1])
    last_indices = np.flatnonzero(is_duplicate & is_boundary[1:])
    rows = find_row_indices(text.offsets, first_indices)
    spans = Spans(
        rows,
        first_indices - text.offsets[rows],
        last_indices + depth - text.offsets[rows],
    ).merged()
    keys = {name: segments[name].take(spans.rows) for name in SEGMENT_KEY}
    return keys | {"first": spans.starts, "last": spans.ends}


def _merge(batch: pa.RecordBatch) -> frames.Columns:
    return {"spans": Spans.from_lists(batch["spans"]).merged().to_lists(len(batch))}


def _expand_to_utf8_boundaries(text: Column, spans: Column) -> Column:
    """Expand spans to UTF-8 character boundaries, skipping up to three continuation bytes."""

    def to_boundary(position: Column, direction: int) -> Column:
        def is_boundary(offset: Column) -> Column:
            return ~substring(text, offset + 1, 1).between(b"\x80", b"\xbf")

        candidates = [position + direction * distance for distance in range(4)]
        return coalesce(
            *(when(is_boundary(offset), offset) for offset in candidates), position
        )

    return transform(
        spans,
        lambda span: struct(
            to_boundary(span.start, -1).alias("start"),
            to_boundary(span.end, 1).alias("end"),
        ),
    )
