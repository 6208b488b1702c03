"""Substring deduplication with repeated-phrase automata.

First, find the repeated passages in the corpus's shared `segments` and record the position of each
one's first occurrence. Then split the documents into shards. Each shard builds an Aho-Corasick
automaton from only the passages joined to its documents, and scans those documents to locate every
occurrence. This keeps each automaton small regardless of how many passages the corpus repeats.
"""

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from skyledger.llm import frames
from skyledger.llm.arrays import (
    RaggedArray,
    is_run_start,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from skyledger.llm.frames import ROW_KEY
from skyledger.llm.segments import (
    MAX_SEGMENTS_PER_ANCHOR,
    SEGMENT_GROUP_KEY,
    SEGMENT_KEY,
    WordWindows,
    find_shared_segments,
)
from skyledger.llm.spans import SPANS_SCHEMA, Spans, total_length
from skyledger.llm.tokens import split_words

# Sort key for positions in the corpus.
_POSITION_KEY = [*ROW_KEY, "start"]

# Keep shards small: every word is checked against the first word of every passage in the shard.
_SHARD_BYTES = 1 << 16


def remove_repeated_phrases(
    documents: DataFrame,
    min_words: int = 20,
    passthrough_cols: Sequence[str] = (),
    max_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by doc_id,
    then by start position, and the first is kept. Returns `doc_id`, the `passthrough_cols`,
    `n_words`, `n_removed`, the removed `spans` as word offsets, and `kept_text`, which is the
    remaining words joined by single spaces.

    Returns one row per input row. Null ids sort last, different texts with the same id are ordered
    by hash, and duplicate rows do not count as earlier than each other. A null text has no words.
    """
    rows = frames.with_row_key(documents, passthrough_cols)
    windows = WordWindows(min_words)
    with frames.scratch_tables(documents.sparkSession) as store:
        segments, occurrences = find_shared_segments(
            rows, windows, store, max_per_anchor
        )
        repeated_passages = frames.map_groups(
            segments,
            SEGMENT_GROUP_KEY,
            _POSITION_KEY,
            lambda batch, group_offsets: _find_repeated_passages(
                batch, group_offsets, windows
            ),
            "anchor long, digest long, within int, id long, variant int, start int, text binary",
        )
        passage = struct(*_POSITION_KEY, "text").alias("passage")
        first_position = struct(*(f"passage.{name}" for name in _POSITION_KEY))
        current_position = struct(
            *ROW_KEY, (col("start") + col("within")).alias("start")
        )
        later_occurrences = frames.store(
            occurrences.join(
                store(repeated_passages.select(*SEGMENT_KEY, "within", passage)),
                SEGMENT_KEY,
            )
            .filter(first_position < current_position)
            .select(*ROW_KEY, "passage")
        )

    passages = later_occurrences.groupBy(*ROW_KEY).agg(
        collect_list("passage").alias("passages")
    )
    deduplicated = frames.map_texts(
        frames.join_findings(rows, passages),
        _remove_later_occurrences,
        f"n_words long, spans {SPANS_SCHEMA}, kept_text binary",
        keep=["row"],
        max_bytes=_SHARD_BYTES,
    )
    return deduplicated.select(
        "row.*",
        "n_words",
        total_length("spans").alias("n_removed"),
        "spans",
        col("kept_text").cast("string"),
    )


def _find_repeated_passages(
    segments: pa.RecordBatch, group_offsets: np.ndarray, windows: WordWindows
) -> frames.Columns:
    """Find repeated passages in segments that are sorted by first occurrence.

    A passage is either a whole segment with duplicates, or a run of windows matching an earlier
    run. Returns its segment key, its offset `within` the segment, and its earlier position and text.
    """
    words, extract_text = windows.tokenize(segments["text"])
    window_counts = words.sizes - windows.width + 1
    starts = concat_ranges(words.offsets[:-1], window_counts)
    segment_idx = offsets_to_row_indices(words.offsets)
    hashes = windows.hash_runs(words.values, windows.width)[starts]

    order = np.argsort(hashes, kind="stable")
    hash_offsets = run_offsets(
        hashes[order],
        np.repeat(offsets_to_row_indices(group_offsets), window_counts)[order],
    )
    earliest = np.empty(len(starts), np.int64)
    earliest[order] = np.repeat(starts[order][hash_offsets[:-1]], np.diff(hash_offsets))

    repeat_starts = starts[earliest < starts]
    source_starts = earliest[earliest < starts]
    indices = np.arange(len(repeat_starts))
    runs = run_offsets(
        repeat_starts - indices,
        source_starts - indices,
        segment_idx[repeat_starts],
        segment_idx[source_starts],
    )
    repeat_starts = repeat_starts[runs[:-1]]
    source_starts = source_starts[runs[:-1]]
    sizes = np.diff(runs) + windows.width - 1
    # Periodic text repeats the same passage many times in a row, so drop consecutive duplicates.
    is_first = is_run_start(segment_idx[repeat_starts], source_starts, sizes)

    duplicated_segments = np.flatnonzero(segments["copies"].to_numpy() > 1)
    repeat_starts = np.append(
        repeat_starts[is_first], words.offsets[duplicated_segments]
    )
    source_starts = np.append(
        source_starts[is_first], words.offsets[duplicated_segments]
    )
    sizes = np.append(sizes[is_first], words.sizes[duplicated_segments])
    target = segment_idx[repeat_starts]
    source = segment_idx[source_starts]
    return {
        **{name: segments[name].take(target) for name in SEGMENT_KEY},
        **{name: segments[name].take(source) for name in ROW_KEY},
        "within": repeat_starts - words.offsets[target],
        "start": segments["start"].to_numpy()[source]
        + source_starts
        - words.offsets[source],
        "text": extract_text(source_starts, source_starts + sizes),
    }


def _remove_later_occurrences(shard: pa.RecordBatch) -> frames.Columns:
    words = split_words(shard["text"])
    tokens = words.spellings()
    spans = _locate(shard, tokens, words.offsets).merged()

    keep_mask = np.ones(len(tokens), bool)
    keep_mask[
        concat_ranges(
            words.offsets[spans.rows] + spans.starts, spans.ends - spans.starts
        )
    ] = False
    kept_offsets = np.searchsorted(np.flatnonzero(keep_mask), words.offsets)
    kept_words = pa.LargeListArray.from_arrays(kept_offsets, tokens.filter(keep_mask))
    return {
        "n_words": words.counts,
        "spans": spans.to_lists(len(shard)),
        "kept_text": pc.binary_join(kept_words, pa.scalar(b" ", tokens.type)),
    }


def _locate(shard: pa.RecordBatch, tokens: pa.Array, offsets: np.ndarray) -> Spans:
    """Find every match of the shard's passages that comes after the passage's first occurrence.

    The automaton's alphabet is the dictionary-encoded words, so matches are exact.
    """
    passages = pa.RecordBatch.from_struct_array(shard["passages"].flatten())
    if not len(passages):
        return Spans(*np.empty((3, 0), np.int64))
    phrases = split_words(passages["text"])
    encoded = pa.concat_arrays([tokens, phrases.spellings()]).dictionary_encode()
    token_ids = encoded.indices.to_numpy()

    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    positions = zip(
        *(
            column.tolist()
            for column in frames.columns_to_numpy(passages, *_POSITION_KEY)
        ),
        strict=True,
    )
    patterns = RaggedArray(token_ids, len(tokens) + phrases.offsets).rows()
    # Re-adding a pattern overwrites its value, so insert the earliest position last.
    for position, pattern in sorted(
        zip(positions, map(_key, patterns), strict=True), reverse=True
    ):
        automaton.add_word(pattern, (position, len(pattern)))
    automaton.make_automaton()

    keys = zip(
        *(column.tolist() for column in frames.columns_to_numpy(shard, *ROW_KEY)),
        strict=True,
    )
    matches = [
        (row, last_idx + 1 - size, last_idx + 1)
        for row, (key, text) in enumerate(
            zip(keys, RaggedArray(token_ids, offsets).rows(), strict=True)
        )
        for last_idx, (position, size) in automaton.iter(_key(text))
        if position < (*key, last_idx + 1 - size)
    ]
    return Spans(*np.array(matches, np.int64).reshape(-1, 3).T)


def _key(letters: np.ndarray) -> tuple[int, ...]:
    return tuple(letters.tolist())
