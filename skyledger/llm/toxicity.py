"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss. An n-gram that occurs
n times has the feature value log2(1 + n). Values are not normalised by text length, so a few
insults are still detected in a long text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, try_divide, xxhash64

from skyledger.llm import frames, learning
from skyledger.llm.arrays import (
    to_list_array,
    distinct,
    sizes_to_offsets,
    run_offsets,
    mix64,
)
from skyledger.llm.set_index import build_shingle_sets
from skyledger.llm.tokens import lowercase_code_points, ngram_cells

ORDERS = (3, 4, 5)
_HASH_BITS = 21
_BUCKET_MASK = np.uint32((1 << _HASH_BITS) - 1)

# Feature selection threshold. About one n-gram in 600 reaches it by chance.
_MIN_CHI_SQUARED = 10.0

# Near-duplicates are detected with MinHash. Shingle sets with a Jaccard similarity of 0.8 have a
# signature similarity of 0.8 +/- 0.035, so the threshold is about three standard deviations lower.
_SHINGLE_WORDS = 5
_MINHASH_MULTIPLIERS = mix64(np.arange(128)) | np.uint64(1)
_LSH_BANDS = 32
_MIN_SIGNATURE_SIMILARITY = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets of the selected n-grams, with their log-count ratios and fitted weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 (non-toxic) to 1 (toxic) for each full text.

        Every row is scored without a shuffle, including duplicates and null ids. A null or empty
        text has no n-grams, so its score depends only on the intercept.
        """
        buckets = self.buckets
        coefs = self.ratios * self.weights
        intercept = self.intercept
        is_selected = _bucket_mask(buckets)

        def score_batch(batch: pa.RecordBatch) -> frames.Columns:
            rows, features, values = _encode(batch["text"], buckets, is_selected)
            margins = (
                np.bincount(rows, values * coefs[features], len(batch)) + intercept
            )
            return {"score": learning.sigmoid(margins)}

        texts = documents.select("doc_id", col("text").cast("string"))
        return frames.map_texts(texts, score_batch, "score double", keep=["doc_id"])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 1.0,
    local_cells: int = 16_000_000,
) -> ToxicityModel:
    """Train on the documents that `labels` (doc_id, label) marks as toxic (1) or non-toxic (0).

    Uses at most `max_examples` labelled documents and every discriminative n-gram. Exact and
    near-duplicates are removed within each label. Class weights are balanced, however rare toxic
    texts are. Labels are parsed by `to_binary_labels`, and only one row is used per id. With no
    training examples, every text scores just under 0.5.

    A feature matrix with up to `local_cells` non-zero values is collected to the driver; a larger
    one is multiplied on the executors. This affects performance but not the fitted model.
    """
    with frames.scratch_tables(documents.sparkSession) as store:
        examples = _sample_training_examples(documents, labels, max_examples, store)
        targets = (
            examples.select("example", "label").toArrow().sort_by("example")["label"]
        )
        buckets, ratios = _log_count_ratios(examples)
        is_selected = _bucket_mask(buckets)

        def encode_batch(batch: pa.RecordBatch) -> frames.Columns:
            rows, *columns = _encode(batch["text"], buckets, is_selected)
            features, values = (
                to_list_array(rows, column, len(batch)) for column in columns
            )
            return {"features": features, "values": values}

        schema = "features array<int>, values array<float>"
        encoded = frames.map_texts(examples, encode_batch, schema, keep=["example"])
        # Add an empty non-toxic example to keep the intercept finite if that class is missing.
        signs = np.append(2.0 * targets.to_numpy() - 1, -1)
        matrix = _SparseMatrix(store(encoded), (len(signs), len(ratios)), local_cells)

        def compute_margins(weights: np.ndarray) -> np.ndarray:
            return signs * (matrix.times(ratios * weights[:-1]) + weights[-1])

        def rmatvec(errors: np.ndarray) -> np.ndarray:
            return np.append(
                ratios * matrix.transposed_times(signs * errors), signs @ errors
            )

        penalties = np.append(np.full(len(ratios), penalty), 1.0)
        sample_weights = np.where(
            signs > 0, np.sum(signs < 0) / max(np.sum(signs > 0), 1), 1.0
        )
        weights = learning.fit_logistic(
            compute_margins, rmatvec, penalties, sample_weights
        )
    return ToxicityModel(buckets, ratios, weights[:-1], float(weights[-1]))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, store: frames.Store
) -> DataFrame:
    """Sample `text` and `label`, deduplicated per label, with a zero-based `example` index.

    Exact duplicates are removed before sampling, so they count only once towards `max_examples`.
    """
    text = col("text").cast("string")
    texts = documents.select("doc_id", text, xxhash64(text).alias("content"))
    deduplicated = (
        texts.groupBy("doc_id")
        .agg(F.min("content").alias("content"))
        .join(learning.to_binary_labels(labels), "doc_id")
        .groupBy("content", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sample_keys = broadcast(learning.bounded_sample(deduplicated, max_examples))
    sampled = store(
        texts.join(sample_keys, ["doc_id", "content"]).dropDuplicates(["doc_id"])
    )
    table = frames.map_texts(
        sampled, _minhash_signatures, "sketch array<long>", keep=["doc_id", "label"]
    )
    table = table.toArrow().sort_by("doc_id")
    signatures = (
        table["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_MINHASH_MULTIPLIERS))
    )
    # Deduplicate per label to keep both a non-toxic text and a copy of it with an insult added.
    signatures = signatures ^ table["label"].to_numpy()[:, None]
    retained_ids = table.select(["doc_id"]).filter(~_flag_near_duplicates(signatures))
    indexed_ids = retained_ids.append_column(
        "example", pa.array(np.arange(len(retained_ids)))
    )
    example_ids = broadcast(documents.sparkSession.createDataFrame(indexed_ids))
    return sampled.join(example_ids, "doc_id").select("example", "text", "label")


def _minhash_signatures(batch: pa.RecordBatch) -> frames.Columns:
    """Compute the MinHash signature of each text's shingles; all zeros if it has no words."""
    sets = build_shingle_sets(batch["text"], _SHINGLE_WORDS)
    sets = [shingles if len(shingles) else np.zeros(1, np.int64) for shingles in sets]
    hashes = np.concatenate(sets).view(np.uint64)
    starts = sizes_to_offsets(list(map(len, sets)))[:-1]
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, starts)
        for multiplier in _MINHASH_MULTIPLIERS
    ]
    return {"sketch": list(np.column_stack(min_hashes).view(np.int64))}


def _flag_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Flag signatures similar to an earlier one, comparing only to the first in each LSH bucket."""
    is_duplicate = np.zeros(len(signatures), bool)
    for band in np.hsplit(signatures, _LSH_BANDS):
        keys = mix64(band).sum(axis=1)
        _, first_idx, groups = np.unique(keys, return_index=True, return_inverse=True)
        candidates = np.flatnonzero(first_idx[groups] < np.arange(len(keys)))
        similarity = np.mean(
            signatures[candidates] == signatures[first_idx[groups[candidates]]], axis=1
        )
        is_duplicate[candidates] |= similarity >= _MIN_SIGNATURE_SIMILARITY
    return is_duplicate


class _SparseMatrix:
    """A sparse matrix backed by stored rows of `example` with `features` and `values` arrays."""

    def __init__(self, rows: DataFrame, shape: tuple[int, int], local_cells: int):
        self.rows = rows.filter(F.size("features") > 0)
        self.shape = shape
        nnz = self.rows.agg(F.sum(F.size("features"))).first()[0] or 0
        self.batches = None
        if nnz <= local_cells:
            self.batches = self.rows.toArrow().to_batches(frames.SLICE_ROWS)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self._summed(partial(_row_sums, vector, self.shape[0]), self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return self._summed(partial(_column_sums, vector, self.shape[1]), self.shape[1])

    def _summed(self, sum_batches: partial[np.ndarray], size: int) -> np.ndarray:
        if self.batches is not None:
            return sum_batches(self.batches)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[frames.Columns]:
            sums = sum_batches(frames.iter_text_slices(batches))
            indices = np.flatnonzero(sums)
            yield {"place": indices, "part": sums[indices]}

        partial_sums = frames.map_batches(
            self.rows, sum_partition, "place long, part double"
        )
        indices, sums = partial_sums.groupBy("place").sum("part").toArrow().columns
        return np.bincount(indices.to_numpy(), sums.to_numpy(), size)


def _row_sums(
    vector: np.ndarray, size: int, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    sums = np.zeros(size)
    for rows, sizes, features, values in map(_unpack_sparse_rows, batches):
        sums[rows] = np.add.reduceat(
            values * vector.take(features), sizes_to_offsets(sizes)[:-1]
        )
    return sums


def _column_sums(
    vector: np.ndarray, size: int, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    sums = np.zeros(size)
    for rows, sizes, features, values in map(_unpack_sparse_rows, batches):
        sums += np.bincount(features, values * np.repeat(vector[rows], sizes), size)
    return sums


def _unpack_sparse_rows(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return a batch's row indices, per-row feature counts, and flattened features and values."""
    features = batch["features"]
    values = batch["values"]
    columns = (
        batch["example"],
        features.value_lengths(),
        features.flatten(),
        values.flatten(),
    )
    return [column.to_numpy() for column in columns]


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select buckets by chi-squared and return them in ascending order with their ratios.

    The log-count ratio is log(P(bucket | toxic) / P(bucket | non-toxic)).
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        counts = np.zeros(2 << _HASH_BITS, np.int32)
        for batch in frames.iter_text_slices(batches):
            cells = distinct(
                ngram_cells(lowercase_code_points(batch["text"]), ORDERS, _HASH_BITS)
            )
            label = batch["label"].to_numpy()[cells >> _HASH_BITS]
            np.add.at(counts, label << _HASH_BITS | cells & _BUCKET_MASK, np.int32(1))
        nontoxic, toxic = counts.reshape(2, -1)
        buckets = np.flatnonzero(nontoxic | toxic)
        yield {
            "bucket": buckets,
            "harmless": nontoxic[buckets],
            "toxic": toxic[buckets],
        }

    class_sizes = dict(examples.groupBy("label").count().collect())
    total_nontoxic = float(class_sizes.get(0, 0))
    total_toxic = float(class_sizes.get(1, 0))
    nontoxic = F.sum("harmless")
    toxic = F.sum("toxic")
    total = total_nontoxic + total_toxic
    chi_squared = try_divide(
        total * (toxic * total_nontoxic - nontoxic * total_toxic) ** 2,
        (toxic + nontoxic) * (total - toxic - nontoxic) * total_toxic * total_nontoxic,
    )
    ratio = log((toxic + 1) / (total_toxic + 2)) - log(
        (nontoxic + 1) / (total_nontoxic + 2)
    )
    selected = (
        frames.map_batches(
            examples, count_buckets, "bucket int, harmless int, toxic int"
        )
        .groupBy("bucket")
        .agg(chi_squared.alias("chi_squared"), ratio.alias("ratio"))
        .filter(col("chi_squared") >= min(_MIN_CHI_SQUARED, total / 4))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(1 << _HASH_BITS, bool)
    is_selected[buckets] = True
    return is_selected


def _encode(
    texts: pa.Array, buckets: np.ndarray, is_selected: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Encode texts as sparse COO features: row indices, indices into `buckets`, and values."""
    cells = ngram_cells(lowercase_code_points(texts), ORDERS, _HASH_BITS)
    cells = np.sort(cells[is_selected.take(cells & _BUCKET_MASK)])
    offsets = run_offsets(cells)
    cells = cells[offsets[:-1]]
    values = np.log2(1 + np.diff(offsets), dtype=np.float32)
    return (
        (cells >> _HASH_BITS).astype(np.int64),
        np.searchsorted(buckets, cells & _BUCKET_MASK),
        values,
    )
