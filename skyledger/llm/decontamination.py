"""Benchmark decontamination: search an FM-index of each training shard for benchmark n-grams.

A shard is a few megabytes of a task's input documents. Each shard is indexed locally, so the corpus
is never shuffled; the benchmark is sent to the executors in blocks of bounded size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import frames
from skyledger.llm.arrays import (
    to_list_array,
    distinct,
    concat_ranges,
    find_row_indices,
    run_offsets,
)
from skyledger.llm.fm_index import FmIndex
from skyledger.llm.spans import SPANS_SCHEMA, Spans, remove_byte_spans, total_length
from skyledger.llm.tokens import ALPHANUMERIC, slice_bytes, split_words

# In a shard's index, the separator terminates each document and word ids start after it.
_SEPARATOR_ID = 1
_FIRST_WORD_ID = 2


class BenchmarkNgrams:
    """Inverted index from the distinct n-grams of a benchmark block to the items containing them."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = split_words(
            items["text"].combine_chunks(), ALPHANUMERIC, fold_case=True
        )
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.item_ids = items["item_id"].combine_chunks()

        sizes = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        item_indices = np.repeat(np.arange(len(items)), ngram_counts)
        ends = starts + sizes[item_indices]
        bytes_per_id = self.words.itemsize
        ngram_bytes = slice_bytes(
            self.words, starts * bytes_per_id, ends * bytes_per_id
        )
        ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy()
        order = np.argsort(ngram_ids, kind="stable")
        self.holders = item_indices[order]
        self.holder_offsets = run_offsets(ngram_ids[order])
        first_occurrences = order[self.holder_offsets[:-1]]
        self.starts = starts[first_occurrences]
        self.ends = ends[first_occurrences]

    def items_by_row(
        self, rows: np.ndarray, ngram_ids: np.ndarray, row_count: int
    ) -> pa.Array:
        """Return, for each row, the ids of the items containing any of its matched n-grams."""
        rows, ngram_ids = np.divmod(distinct(rows << 32 | ngram_ids), 1 << 32)
        counts = self.holder_offsets[ngram_ids + 1] - self.holder_offsets[ngram_ids]
        items = self.holders[concat_ranges(self.holder_offsets[ngram_ids], counts)]
        rows, items = np.divmod(
            distinct(np.repeat(rows, counts) << 32 | items), 1 << 32
        )
        return to_list_array(rows, self.item_ids.take(items), row_count)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    carry: Sequence[str] = (),
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find and remove every occurrence of a benchmark n-gram of `ngram_size` words.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A benchmark
    item (item_id, text) with fewer words is matched as a single n-gram, or skipped if it has none.
    The corpus is scanned roughly once per `block_bytes` of benchmark text.

    Returns `doc_id`, the passthrough columns in `carry`, `n_words`, `n_hit`, the merged
    `word_spans` and `byte_spans`, the sorted `item_ids` as strings, and `kept_text`. There is one
    output row per input row, including duplicates and null ids. Null text has no words and stays
    null. Item ids are deduplicated; matches for an item with a null id are removed but not listed.
    """
    matches = documents.select(
        struct("doc_id", *carry).alias("row"),
        col("text").cast("string").cast("binary").alias("text"),
        array().cast(SPANS_SCHEMA).alias("word_spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        previous_matches = frames.store(matches) if block_index else matches
        matches = _search(
            previous_matches, BenchmarkNgrams(items, ngram_size), shard_bytes
        )
    kept_text = remove_byte_spans(col("text"), col("byte_spans")).cast("string")
    return matches.select(
        "row.*",
        "n_words",
        total_length("word_spans").alias("n_hit"),
        "word_spans",
        "byte_spans",
        sort_array(array_compact("item_ids")).alias("item_ids"),
        when(col("text").isNotNull(), kept_text).alias("kept_text"),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items, hash-partitioned into one or more blocks of about `block_bytes`."""
    items = benchmark.select(
        *(col(name).cast("string") for name in ("item_id", "text"))
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(num_blocks):
        bucket = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        yield items.filter(bucket == block_index).distinct().toArrow()


def _search(matches: DataFrame, ngrams: BenchmarkNgrams, shard_bytes: int) -> DataFrame:
    """Search each shard for `ngrams` and merge the hits into the existing spans and item ids."""

    def search_shard(shard: pa.RecordBatch) -> frames.Columns:
        words = split_words(shard["text"], ALPHANUMERIC, fold_case=True)
        encoded = words.spellings().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD_ID
        index = FmIndex(np.insert(symbols, words.offsets[1:], _SEPARATOR_ID))

        vocab_symbols = pc.add(
            pc.index_in(ngrams.vocabulary, encoded.dictionary), _FIRST_WORD_ID
        )
        query_symbols = pc.fill_null(vocab_symbols, -1).to_numpy()[ngrams.words]
        ngram_ids, positions = index.find(query_symbols, ngrams.starts, ngrams.ends)

        row_starts = words.offsets + np.arange(len(words.offsets))
        rows = find_row_indices(row_starts, positions)
        starts = positions - row_starts[rows]
        new_spans = Spans(
            rows, starts, starts + ngrams.ends[ngram_ids] - ngrams.starts[ngram_ids]
        )
        word_spans = new_spans.plus(Spans.from_lists(shard["word_spans"])).merged()
        first_word = words.offsets[word_spans.rows]
        first_byte = words.text.offsets[word_spans.rows]
        byte_spans = Spans(
            word_spans.rows,
            words.starts[first_word + word_spans.starts] - first_byte,
            words.ends[first_word + word_spans.ends - 1] - first_byte,
        )
        return {
            "n_words": words.counts,
            "word_spans": word_spans.to_lists(len(shard)),
            "byte_spans": byte_spans.to_lists(len(shard)),
            "new_ids": ngrams.items_by_row(rows, ngram_ids, len(shard)),
        }

    results = frames.map_texts(
        matches,
        search_shard,
        f"n_words long, word_spans {SPANS_SCHEMA}, byte_spans {SPANS_SCHEMA}, new_ids array<string>",
        keep=["row", "text", "item_ids"],
        max_bytes=shard_bytes,
        max_rows=shard_bytes,
    )
    return results.withColumn("item_ids", array_union("item_ids", "new_ids")).drop(
        "new_ids"
    )
