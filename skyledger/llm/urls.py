"""Rule-based URL filter that falls back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. The difference
between their per-character log-likelihoods is calibrated to a probability on held-out URLs.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftright,
    size,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.llm import frames, learning
from skyledger.llm.arrays import (
    distinct,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from skyledger.llm.tokens import utf8_bytes

# Symbols are byte values plus one, an end marker, and a start padding marker. An n-gram is packed
# into a single integer, with the predicted symbol in the lowest bits.
_END, _START = 257, 258
_SYMBOL_BITS = 9
MAX_ORDER = 6

_CALIBRATION_FOLDS = 5
_RATIO_STEPS = 200
_COUNT_SLICE_LIMITS = {"max_bytes": 1 << 20, "max_rows": 1 << 14}
_LEVELS_PER_DOUBLING = 8

_CLASSES = ("accepted", "rejected")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], block_threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_chance` per page.

    The longest matching rule applies, with ties broken by rule order. Matched pages are used to
    train the models, which block an unmatched page if its `block_chance` exceeds `block_threshold`.

    Every row gets a result, including duplicates and null ids. A null URL is treated as empty;
    without `://`, host and path are empty. Unless the rules produce both allowed and blocked
    pages, the models allow everything.
    """
    labelled = apply_rules(pages, rules)
    examples = labelled.select("url", (col("verdict") == "block").alias("rejected"))
    scored = fit_url_model(examples).score(labelled)
    model_verdict = when(col("block_chance") > block_threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict)).drop("url")


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the matching `rule` and `verdict` (or nulls)."""
    url, pattern = coalesce(col("url").cast("string"), lit("")), "://([^/?#]*)([^?#]*)"
    host = regexp_extract(url, pattern, 1)
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, pattern, 2).alias("path"),
    )

    def matches(rule: Rule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        return in_domain & col("path").startswith(rule.path)

    def get_rule_attr(attribute: str) -> Column:
        longest_first = sorted(rules, key=lambda rule: -len(rule.name))
        candidates = (
            when(matches(rule), getattr(rule, attribute)) for rule in longest_first
        )
        return coalesce(*candidates, lit(None).cast("string"))

    return parsed.withColumns(
        {"rule": get_rule_attr("name"), "verdict": get_rule_attr("verdict")}
    )


@dataclass(frozen=True)
class Evidence:
    """Sorted n-grams with their counts, context counts and numbers of distinct successors."""

    grams: np.ndarray
    figures: np.ndarray

    @classmethod
    def of(cls, tail_stats: pa.Table, class_name: str) -> "Evidence":
        """Extract one class's statistics from the rows looked up in `UrlModel.tail`."""
        tail_stats = (
            tail_stats.select(["gram", class_name])
            .drop_null()
            .flatten()
            .sort_by("gram")
        )
        ngrams, *stats = (column.to_numpy() for column in tail_stats.columns)
        return cls(
            np.append(ngrams, np.iinfo(np.int64).max), np.pad(stats, ((0, 0), (0, 1)))
        )


class MarkovModel:
    """Predicts a symbol from the longest known context, with Witten-Bell smoothing.

    A context seen n times with t distinct successors backs off to the next shorter context with
    weight t / (n + t). The empty context backs off to the uniform distribution.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """Build the model from the known `ngrams`, which must be in ascending order."""
        offsets = run_offsets(ngrams >> _SYMBOL_BITS)
        sentinel = np.iinfo(np.int64).max
        self.order = order
        self.grams = np.append(ngrams, sentinel)
        self.counts = np.append(counts, 0)
        self.contexts = np.append(ngrams[offsets[:-1]] >> _SYMBOL_BITS, sentinel)
        self.cases = np.append(np.add.reduceat(counts, offsets[:-1]), 0)
        self.followers = np.append(np.diff(offsets), 1)

    def mean_log_likelihood(
        self, urls: pa.Array, tail: Evidence | None = None
    ) -> np.ndarray:
        """Return the mean log-probability of each URL's bytes and end marker.

        `tail` supplies statistics for n-grams whose contexts are known but not held in memory.
        """
        lengths = utf8_bytes(urls).sizes + 1
        probs = 1 / _END
        for ngrams in _ngrams(urls, self.order):
            context_indices = _lookup_indices(self.contexts, ngrams >> _SYMBOL_BITS)
            counts = self.counts[_lookup_indices(self.grams, ngrams)]
            totals = self.cases[context_indices]
            successors = self.followers[context_indices]
            if tail is not None:
                indices = _lookup_indices(tail.grams, ngrams)
                found = indices >= 0
                counts[found], totals[found], successors[found] = tail.figures[
                    :, indices[found]
                ]
            probs = (counts + successors * probs) / (totals + successors)
        return (
            np.bincount(
                offsets_to_row_indices(sizes_to_offsets(lengths)), np.log(probs)
            )
            / lengths
        )


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in `sorted_keys`, or -1 (the trailing sentinel) if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def _ngrams(urls: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each symbol of each URL, for context lengths 0 to `order`."""
    text = utf8_bytes(urls)
    symbols = np.insert(text.values.astype(np.int64) + 1, text.offsets[1:], _END)
    positions = concat_ranges(0, text.sizes + 1)
    ngrams = np.zeros(len(symbols), np.int64)
    for lag in range(order + 1):
        lagged_symbols = np.where(positions >= lag, np.roll(symbols, lag), _START)
        ngrams = ngrams | lagged_symbols << (_SYMBOL_BITS * lag)
        yield ngrams


@dataclass(frozen=True)
class UrlModel:
    """Two language models and a linear calibration from their log ratio to rejection log-odds.

    `accepted` and `rejected` hold the frequent contexts and are sent to every task. The remaining
    contexts are rows of `tail`. A context's n-grams are never split between head and tail.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 0.0
    intercept: float = 0.0
    tail: DataFrame | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add `log_ratio` (rejected over accepted, per character of `url`) and `block_chance`."""
        return self._score(df, frames.store)

    def _score(self, df: DataFrame, store: frames.Store) -> DataFrame:
        accepted, rejected = self.accepted, self.rejected

        def score_batch(batch: pa.RecordBatch) -> frames.Columns:
            rejected_ll = rejected.mean_log_likelihood(batch["text"])
            return {
                "log_ratio": rejected_ll - accepted.mean_log_likelihood(batch["text"])
            }

        unscored = df.drop("log_ratio", "block_chance")
        packed = unscored.select(struct("*").alias("row"), col("url").alias("text"))
        if self.tail is None:
            scored = frames.map_texts(
                packed, score_batch, "log_ratio double", keep=["row"]
            )
        else:
            scored = self._ratios_with_tail(store(_with_block_id(packed)))
        probability = 1 / (1 + exp(-self.slope * col("log_ratio") - self.intercept))
        return scored.select("row.*", "log_ratio", probability.alias("block_chance"))

    def _ratios_with_tail(self, blocks: DataFrame) -> DataFrame:
        """Return `row` and `log_ratio`, deduplicating n-grams per block before the tail join."""
        accepted, rejected = self.accepted, self.rejected
        head_contexts = np.union1d(accepted.contexts, rejected.contexts)
        order = accepted.order

        def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
            for batch in batches:
                (block_ids,) = frames.columns_to_numpy(batch, "block")
                for start, end in pairwise(run_offsets(block_ids).tolist()):
                    ngrams = distinct(
                        np.concatenate([*_ngrams(batch["text"][start:end], order)])
                    )
                    ngrams = ngrams[
                        _lookup_indices(head_contexts, ngrams >> _SYMBOL_BITS) < 0
                    ]
                    yield {
                        "block": np.full(len(ngrams), block_ids[start]),
                        "gram": ngrams,
                    }

        def get_class_stats(name: str) -> Column:
            stats = col(name)
            count = coalesce(try_element_at(stats.uses, col("gram")), lit(0))
            return when(
                stats.cases > 0, struct(count, stats.cases, size(stats.uses))
            ).alias(name)

        def score_block(block: pa.Table, stats: pa.Table) -> pa.Table:
            urls = block["text"].combine_chunks()
            rejected_ll = rejected.mean_log_likelihood(
                urls, Evidence.of(stats, "rejected")
            )
            ratios = rejected_ll - accepted.mean_log_likelihood(
                urls, Evidence.of(stats, "accepted")
            )
            return pa.table({"row": block["row"], "log_ratio": ratios})

        tail_stats = (
            frames.map_batches(
                blocks.select("block", "text"), emit_keys, "block long, gram long"
            )
            .withColumn("context", shiftright("gram", _SYMBOL_BITS))
            .join(self.tail.hint("merge"), "context")
            .select("block", "gram", *map(get_class_stats, _CLASSES))
        )
        schema = StructType([blocks.schema["row"]]).add("log_ratio", "double")
        return (
            blocks.groupBy("block")
            .cogroup(tail_stats.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


def _with_block_id(packed: DataFrame) -> DataFrame:
    """Add a `block` id to each bounded slice of rows. Ids are only stable once materialized."""

    def number_rows(batch: pa.RecordBatch) -> frames.Columns:
        return {"place": np.arange(len(batch))}

    indexed = frames.map_texts(packed, number_rows, "place long", keep=["row", "text"])
    first_row_id = monotonically_increasing_id() - col("place")
    return indexed.select("row", "text", first_row_id.alias("block"))


def fit_url_model(
    examples: DataFrame, order: int = 5, head_ngrams: int = 1_000_000
) -> UrlModel:
    """Train on `url` and `rejected`, ignoring rows where either is null.

    Contexts have up to `order` bytes, and no n-gram is pruned. At most `head_ngrams` are held in
    memory and the rest are joined from a table, which affects performance but never the result.
    One URL in five is held out for calibration with balanced class weights. If either class is
    missing from the calibration set, every probability is 0.5.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    examples = examples.select("url", "rejected").dropna()
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        for batch in frames.iter_text_slices(batches, **_COUNT_SLICE_LIMITS):
            (labels,) = frames.columns_to_numpy(batch, "rejected")
            for label in np.unique(labels):
                for ngrams in _ngrams(batch["text"].filter(labels == label), order):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield {
                        "rejected": np.full(len(ngrams), label),
                        "gram": ngrams,
                        "uses": counts,
                    }

    train_df = examples.filter(~is_holdout).withColumnRenamed("url", "text")
    contexts = frames.store(
        frames.map_batches(
            train_df, count_ngrams, "rejected boolean, gram long, uses long"
        )
        .groupBy("rejected", "gram")
        .agg(F.sum("uses").alias("uses"))
        .groupBy(shiftright("gram", _SYMBOL_BITS).alias("context"))
        .agg(
            floor(_LEVELS_PER_DOUBLING * log2(F.sum("uses"))).alias("level"),
            F.count("*").alias("ngrams"),
            _class_counts(~col("rejected")).alias("accepted"),
            _class_counts(col("rejected")).alias("rejected"),
        )
    )
    tail_level = _highest_tail_level(contexts, head_ngrams)
    head = contexts.filter(col("level") > tail_level)
    tail = contexts.filter(col("level") <= tail_level) if tail_level >= 0 else None

    def collect_head(class_name: str) -> MarkovModel:
        table = head.select(explode(f"{class_name}.uses")).toArrow().sort_by("key")
        return MarkovModel(table["key"].to_numpy(), table["value"].to_numpy(), order)

    return _calibrate(
        UrlModel(*map(collect_head, _CLASSES), tail=tail), examples.filter(is_holdout)
    )


def _class_counts(in_class: Column) -> Column:
    """Aggregate a context's total (`cases`) and up to 257 n-gram counts (`uses`) for one class."""
    counts = map_from_entries(collect_list(when(in_class, struct("gram", "uses"))))
    return struct(
        F.sum(when(in_class, col("uses"))).alias("cases"), counts.alias("uses")
    )


def _highest_tail_level(contexts: DataFrame, head_ngrams: int) -> int:
    """Return the highest frequency level that does not fit in the head, or -1 if all levels fit."""
    total_ngrams = 0
    for level, count in sorted(
        contexts.groupBy("level").sum("ngrams").collect(), reverse=True
    ):
        total_ngrams += count
        if total_ngrams > head_ngrams:
            return level
    return -1


def _calibrate(model: UrlModel, examples: DataFrame) -> UrlModel:
    # Smoothing keeps log ratios within a few hundred, so the bin count is bounded for any input.
    ratio_bin = F.round(col("log_ratio") * _RATIO_STEPS).alias("step")
    with frames.scratch_tables(examples.sparkSession) as store:
        histogram = (
            model._score(examples, store)
            .groupBy("rejected", ratio_bin)
            .count()
            .toArrow()
        )
    histogram = histogram.sort_by([("rejected", "ascending"), ("step", "ascending")])
    rejected, bins, counts = (column.to_numpy() for column in histogram.columns)
    if rejected.all() or not rejected.any():
        return model
    class_sizes = np.where(rejected, counts[rejected].sum(), counts[~rejected].sum())
    features = np.column_stack([bins / _RATIO_STEPS, np.ones(len(bins))])
    signed = np.where(rejected, 1, -1)[:, None] * features
    weights = counts * counts.sum() / (2.0 * class_sizes)
    slope, intercept = learning.fit_logistic(
        signed.dot, signed.T.dot, np.full(2, 0.1), weights
    )
    return replace(model, slope=float(slope), intercept=float(intercept))
