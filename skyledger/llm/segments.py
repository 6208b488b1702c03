"""Co-locate identical token windows across a corpus without shuffling every window.

A window is a fixed number of consecutive tokens. Its *anchor* (minimizer) is the minimum hash of
the shorter n-grams inside it, so identical windows have the same anchor. Adjacent windows usually
share an anchor and are shuffled together as one *segment*. Three steps limit data volume and skew:

- Segments whose anchor is unique in the corpus cannot contain a duplicate window and are pruned.
- Identical segments are deduplicated and shuffled once with a count, however frequent the passage.
- An anchor with too many distinct segments is salted into *parts* that each fit in a task. A window
  found in several parts is *bridged* so it can be matched across them: its first occurrence in each
  part is also emitted as a separate segment, with the window's hash as its anchor.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    struct,
)

from skyledger.llm import frames
from skyledger.llm.arrays import (
    RaggedArray,
    distinct,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    find_row_indices,
    mix64,
    rolling_hashes,
    rolling_min,
)
from skyledger.llm.frames import ROW_KEY
from skyledger.llm.spans import list_parent_indices
from skyledger.llm.tokens import slice_bytes, uint64_windows, split_words, utf8_bytes

# Two independent 64-bit hashes that identify a segment's content.
SEGMENT_KEY = ["anchor", "digest"]
# Only segments that share this key need to be compared.
SEGMENT_GROUP_KEY = ["anchor", "part"]

MAX_SEGMENT_WINDOWS = 512
MAX_SEGMENTS_PER_ANCHOR = 2048
# Parts are smaller than the per-anchor limit by this factor, because one task may receive several.
_PARTS_PER_LIMIT = 4

_OCCURRENCES_SCHEMA = """id long, variant int, start int, length int,
                  anchor long, digest long, recurs boolean"""
_SEGMENTS_SCHEMA = "anchor long, digest long, id long, variant int, start int, copies long, text binary"

Excerpt = Callable[[np.ndarray, np.ndarray], pa.Array]


@dataclass(frozen=True)
class Windows(ABC):
    """Tokenization and hashing strategy for sliding windows of `width` tokens."""

    width: int

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("a window needs at least one token")

    @abstractmethod
    def tokenize(self, texts: pa.Array) -> tuple[RaggedArray, Excerpt]:
        """Return the tokens of all texts and a function that maps token ranges to their bytes."""

    @abstractmethod
    def hash_runs(self, tokens: np.ndarray, length: int) -> np.ndarray:
        """Hash every n-gram of `length` tokens."""


class ByteWindows(Windows):
    """Sliding windows over UTF-8 bytes."""

    def tokenize(self, texts: pa.Array) -> tuple[RaggedArray, Excerpt]:
        text = utf8_bytes(texts)
        return text, lambda starts, ends: slice_bytes(text.values, starts, ends)

    def hash_runs(self, tokens: np.ndarray, length: int) -> np.ndarray:
        if length > 8:
            return rolling_hashes(uint64_windows(tokens).copy(), length, span=8)
        return rolling_hashes(mix64(tokens), length)


class WordWindows(Windows):
    """Sliding windows over words split on ASCII whitespace, without normalization."""

    def tokenize(self, texts: pa.Array) -> tuple[RaggedArray, Excerpt]:
        words = split_words(texts)

        def slice_text(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            return slice_bytes(
                words.text.values, words.starts[starts], words.ends[ends - 1]
            )

        return RaggedArray(words.hashes(), words.offsets), slice_text

    def hash_runs(self, tokens: np.ndarray, length: int) -> np.ndarray:
        return rolling_hashes(tokens, length)


def find_shared_segments(
    documents: DataFrame,
    windows: Windows,
    store: frames.Store,
    max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> tuple[DataFrame, DataFrame]:
    """Return the segments that may contain a duplicate window, and their occurrences.

    `documents` must come from `with_row_key`. Both results have `SEGMENT_KEY`, `ROW_KEY` and the
    token offset `start`. The first has one row per distinct segment, with its first occurrence,
    `part`, number of `copies` and `text`. The second has one row per occurrence.
    """
    texts = documents.select(*ROW_KEY, "text", lit(0).alias("text_start"))
    all_occurrences = frames.map_texts(
        texts, lambda batch: _split_into_segments(batch, windows), _OCCURRENCES_SCHEMA
    )
    occurrences = _filter_repeated_anchors(all_occurrences, store).withColumn(
        "text_start", lit(0)
    )
    segments = store(_distinct_segments(occurrences, texts, windows))

    skewed_counts = (
        segments.groupBy("anchor").count().filter(col("count") > max_per_anchor)
    )
    n_parts = ceil(_PARTS_PER_LIMIT * col("count") / max_per_anchor)
    skewed_anchors = store(skewed_counts.select("anchor", n_parts.alias("parts")))
    salt = coalesce(pmod("digest", "parts"), lit(0))
    segments = segments.join(skewed_anchors, "anchor", "left").withColumn("part", salt)
    if skewed_anchors.isEmpty():
        return segments, occurrences

    salted_segments = segments.filter(col("parts").isNotNull())
    first_occurrences = frames.map_groups(
        salted_segments,
        SEGMENT_GROUP_KEY,
        [*ROW_KEY, "start"],
        lambda batch, group_offsets: _deduplicate_windows(
            batch, group_offsets, windows
        ),
        f"{_OCCURRENCES_SCHEMA}, text_start int",
    )
    bridge_occurrences = _filter_repeated_anchors(first_occurrences, store)
    salted_texts = salted_segments.selectExpr(*ROW_KEY, "text", "start AS text_start")
    bridge_segments = _distinct_segments(bridge_occurrences, salted_texts, windows)
    return (
        segments.drop("parts").unionByName(bridge_segments.withColumn("part", lit(0))),
        occurrences.unionByName(bridge_occurrences),
    )


def _filter_repeated_anchors(occurrences: DataFrame, store: frames.Store) -> DataFrame:
    """Materialize the occurrences whose anchor repeats, including within a single segment."""
    with frames.scratch_tables(occurrences.sparkSession) as store_temp:
        all_occurrences = store_temp(occurrences)
        anchor_counts = all_occurrences.groupBy("anchor").agg(
            F.sum(col("recurs").cast("int") + 1).alias("uses")
        )
        # Materialize both sides of the join so that AQE can split the partitions of skewed anchors.
        repeated_anchors = store_temp(anchor_counts.filter("uses > 1").select("anchor"))
        return store(
            all_occurrences.join(repeated_anchors, "anchor", "left_semi").drop("recurs")
        )


def _distinct_segments(
    occurrences: DataFrame, texts: DataFrame, windows: Windows
) -> DataFrame:
    """Deduplicate occurrences by `SEGMENT_KEY` and extract each segment's text from `texts`.

    `text_start` is the token offset of each text within its document.
    """

    def extract_segments(batch: pa.RecordBatch) -> frames.Columns:
        tokens, slice_text = windows.tokenize(batch["text"])
        rows = list_parent_indices(batch["wanted"])
        segments = batch["wanted"].flatten()
        start, length = (
            segments.field(name).to_numpy() for name in ("start", "length")
        )
        starts = (tokens.offsets[:-1] - batch["text_start"].to_numpy())[rows] + start
        columns = {
            name: segments.field(name) for name in (*SEGMENT_KEY, "start", "copies")
        }
        return (
            columns
            | _take_row_keys(batch, rows)
            | {"text": slice_text(starts, starts + length)}
        )

    text_key = [*ROW_KEY, "text_start"]
    first_occurrence = F.min(struct(*text_key, "start", "length")).alias("first")
    segments_per_text = (
        occurrences.groupBy(*SEGMENT_KEY)
        .agg(first_occurrence, count("*").alias("copies"))
        .select(*SEGMENT_KEY, "first.*", "copies")
        .groupBy(*text_key)
        .agg(
            collect_list(struct(*SEGMENT_KEY, "start", "length", "copies")).alias(
                "wanted"
            )
        )
    )
    with_texts = texts.join(segments_per_text, text_key).dropDuplicates(text_key)
    return frames.map_texts(with_texts, extract_segments, _SEGMENTS_SCHEMA)


def _take_row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> frames.Columns:
    return {name: batch[name].take(rows) for name in ROW_KEY}


def _split_into_segments(batch: pa.RecordBatch, windows: Windows) -> frames.Columns:
    """Split texts into segments wherever the anchor changes."""
    tokens, _ = windows.tokenize(batch["text"])
    ngram_size = max(windows.width // 3, 1)
    hashes = windows.hash_runs(tokens.values, ngram_size)
    anchors = rolling_min(hashes, windows.width - ngram_size + 1)

    # A window fits within a text only if it starts before that text's limit.
    start_limits = np.maximum(
        tokens.offsets[1:] - windows.width + 1, tokens.offsets[:-1]
    )
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = distinct(
        np.concatenate([anchor_changes, tokens.offsets, start_limits])
    )
    within_text = (
        boundaries[:-1]
        < start_limits[find_row_indices(tokens.offsets, boundaries[:-1])]
    )
    starts = boundaries[:-1][within_text]
    ends = boundaries[1:][within_text]

    n_chunks = -((starts - ends) // MAX_SEGMENT_WINDOWS)
    starts = np.repeat(starts, n_chunks) + MAX_SEGMENT_WINDOWS * concat_ranges(
        0, n_chunks
    )
    ends = np.minimum(np.repeat(ends, n_chunks), starts + MAX_SEGMENT_WINDOWS)

    # The anchor recurs within a segment if it is the last n-gram of any window after the first.
    anchored_at_end = np.flatnonzero(hashes[windows.width - ngram_size :] == anchors)
    recurs = np.searchsorted(anchored_at_end, ends) > np.searchsorted(
        anchored_at_end, starts, side="right"
    )
    columns = _describe_segments(batch, tokens, starts, ends + windows.width - 1)
    return columns | {"anchor": anchors[starts].view(np.int64), "recurs": recurs}


def _deduplicate_windows(
    segments: pa.RecordBatch, group_offsets: np.ndarray, windows: Windows
) -> frames.Columns:
    """Return the first occurrence of every distinct window in each segment group."""
    tokens, _ = windows.tokenize(segments["text"])
    n_windows = tokens.sizes - windows.width + 1
    starts = concat_ranges(tokens.offsets[:-1], n_windows)
    hashes = windows.hash_runs(tokens.values, windows.width)[starts].view(np.int64)
    order = np.argsort(hashes, kind="stable")
    first_indices = np.sort(
        order[
            is_run_start(
                hashes[order],
                np.repeat(offsets_to_row_indices(group_offsets), n_windows)[order],
            )
        ]
    )

    columns = _describe_segments(
        segments, tokens, starts[first_indices], starts[first_indices] + windows.width
    )
    text_start = np.repeat(segments["start"].to_numpy(), n_windows)[first_indices]
    return columns | {
        "anchor": hashes[first_indices],
        "start": columns["start"] + text_start,
        "text_start": text_start,
        "recurs": np.zeros(len(first_indices), bool),
    }


def _describe_segments(
    batch: pa.RecordBatch, tokens: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> frames.Columns:
    data = tokens.values.tobytes()
    itemsize = tokens.values.itemsize
    byte_ranges = zip(
        (starts * itemsize).tolist(), (ends * itemsize).tolist(), strict=True
    )
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in byte_ranges],
        np.uint64,
    )
    rows = find_row_indices(tokens.offsets, starts)
    return _take_row_keys(batch, rows) | {
        "start": starts - tokens.offsets[rows],
        "length": ends - starts,
        "digest": digests.view(np.int64),
    }
