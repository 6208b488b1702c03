"""Quality classifier: a Bradley-Terry model fitted on preference pairs, with a quantile threshold.

A document's strength is a weighted sum of its features. The probability that one document is
preferred to another is the sigmoid of their strength difference, so the weights are fitted by
logistic regression on feature differences. Strengths are only relative, so a quantile sets the
filtering threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    when,
)

from skyledger.llm import frames, learning
from skyledger.llm.arrays import distinct, offsets_to_row_indices, rolling_hashes
from skyledger.llm.tokens import split_words

# Byte classes whose frequency in a text is a feature: uppercase letters, digits, newlines,
# sentence punctuation, exclamation and question marks, and symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
FEATURE_COUNT = 2 * (len(_BYTE_CLASSES) + 6)
_FEATURES_SCHEMA = "features array<float>"

# Strengths are binned at this resolution and clipped to this range to bound the histogram size.
_STEPS_PER_UNIT = 256
_MAX_STRENGTH = 128.0


@dataclass(frozen=True)
class RankingSettings:
    """Settings for quality ranking.

    The lowest-ranked `drop_share` of documents score below `pass_score` and are dropped. It
    defaults to the fraction that best fits the labels. The weights are fitted on at most
    `max_examples` labelled documents; the quantile is computed over all documents.
    """

    drop_share: float | None = None
    pass_score: float = 0.7
    max_examples: int = 20_000


def rank_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Return `doc_id`, `strength`, `score` (0 to 1) and `kept` for every row of `documents`.

    In `labels` (doc_id, label), documents labelled 1 are preferred to those labelled 0.

    If the quantile falls among tied documents, all of them are kept. Duplicate rows and null ids
    are scored normally. Null texts and texts without words score 0 and are excluded from the fit
    and the quantile. If either label class is missing, all other texts tie and are kept.
    """
    features = frames.store(extract_text_features(documents))
    return features.select("doc_id", *_fit_score_columns(features, labels, settings))


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Return the rows that `rank_quality` marks as kept, with all their columns.

    Features are recomputed, which is cheaper than shuffling the texts for a join.
    """
    with frames.scratch_tables(documents.sparkSession) as store:
        *_, is_kept = _fit_score_columns(
            store(extract_text_features(documents)), labels, settings
        )
    rows = frames.with_row_key(
        documents, documents.drop("doc_id", "text").columns
    ).select("row", "text")
    filtered = frames.map_texts(
        rows, _extract_batch_features, _FEATURES_SCHEMA, keep=rows.columns
    ).filter(is_kept)
    return filtered.select("row.*", col("text").cast("string")).select(
        *documents.columns
    )


def _fit_score_columns(
    features: DataFrame, labels: DataFrame, settings: RankingSettings
) -> list[Column]:
    """Fit the weights and threshold, and return the `strength`, `score` and `kept` expressions."""
    binary_labels = learning.to_binary_labels(labels)
    train_labels = binary_labels.join(
        features.filter(col("features").isNotNull()), "doc_id", "left_semi"
    )
    strength = predict_strength(
        fit_strengths(
            features, build_preference_pairs(train_labels, settings.max_examples)
        )
    )

    strengths = features.select("doc_id", strength.alias("strength"))
    histogram = StrengthHistogram.of(strengths.join(binary_labels, "doc_id", "left"))
    drop_share = (
        histogram.best_drop_share()
        if settings.drop_share is None
        else settings.drop_share
    )
    odds_at_threshold = settings.pass_score / (1 - settings.pass_score)
    odds_against = exp(histogram.quantile(drop_share) - strength) / odds_at_threshold
    score = coalesce(1 / (1 + odds_against), lit(0.0))
    is_kept = score >= settings.pass_score
    return [strength.alias("strength"), score.alias("score"), is_kept.alias("kept")]


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `features` computed over the full text (null if it has no words)."""
    texts = documents.select("doc_id", col("text").cast("string"))
    return frames.map_texts(
        texts, _extract_batch_features, _FEATURES_SCHEMA, keep=["doc_id"]
    )


def _extract_batch_features(batch: pa.RecordBatch) -> frames.Columns:
    words = split_words(batch["text"])
    n_rows = len(batch)
    n_bytes = np.maximum(words.text.sizes, 1)
    n_words = np.maximum(words.counts, 1)
    word_rows = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts

    byte_classes = np.frombuffer(
        words.text.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    byte_fractions = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(byte_classes == class_id), words.text.offsets
            )
        )
        / n_bytes
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    def word_fraction(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=n_rows) / n_words

    within_row = word_rows[3:] == word_rows[:-3]
    ngram_rows = word_rows[3:][within_row]
    ngram_hashes = rolling_hashes(hashes, 4)[within_row]
    distinct_ngram_rows = (
        distinct(ngram_rows << 48 | (ngram_hashes >> np.uint64(16)).astype(np.int64))
        >> 48
    )
    repeats_previous = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    base_features = np.column_stack(
        [
            *byte_fractions,
            word_fraction(word_rows[word_lengths == 1]),
            word_fraction(word_rows[(word_lengths == 2) | (word_lengths == 3)]),
            word_fraction(word_rows[word_lengths > 20]),
            word_fraction(word_rows[1:][repeats_previous]),
            word_fraction(ngram_rows) - word_fraction(distinct_ngram_rows),
            1 / np.sqrt(n_words),
        ]
    )
    values = np.hstack([base_features, base_features**2]).astype(np.float32).ravel()
    offsets = np.arange(n_rows + 1, dtype=np.int32) * FEATURE_COUNT
    return {
        "features": pa.ListArray.from_arrays(
            offsets, values, mask=pa.array(words.counts == 0)
        )
    }


def build_preference_pairs(
    labels: DataFrame, max_examples: int, min_pairs_per_doc: int = 4
) -> DataFrame:
    """Build (`winner`, `loser`) pairs from a sample of at most `max_examples` labelled ids.

    Each sampled id appears in at least `min_pairs_per_doc` pairs.
    """
    sample = learning.bounded_sample(labels, max_examples).toArrow().sort_by("doc_id")
    ids = sample["doc_id"].to_numpy().astype(np.int64)
    label = sample["label"].to_numpy()
    positives = ids[label == 1]
    negatives = ids[label == 0]
    n_pairs = (
        min_pairs_per_doc * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(negatives, n_pairs))
    pairs = pa.table({"winner": np.resize(positives, n_pairs), "loser": losers})
    return labels.sparkSession.createDataFrame(pairs)


def fit_strengths(
    features: DataFrame,
    pairs: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 0.01,
) -> np.ndarray:
    """Fit weights for `extract_text_features` on at most `max_pairs` (winner, loser) pairs.

    Pairs that reference an unknown document, or one without words, are ignored.
    """
    sampled_pairs = learning.bounded_sample(
        pairs.select("winner", "loser").dropna(), max_pairs
    ).toArrow()
    pair_ids = np.column_stack(
        [column.to_numpy() for column in sampled_pairs.columns]
    ).astype(np.int64)
    sampled_ids = features.sparkSession.createDataFrame(
        pa.table({"doc_id": distinct(pair_ids.ravel())})
    )
    sampled_features = (
        features.dropna()
        .join(broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = sampled_features["doc_id"].to_numpy()
    winners, losers = np.searchsorted(
        ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
    ).T
    if not len(winners):
        return np.zeros(FEATURE_COUNT)
    values = (
        sampled_features["features"].combine_chunks().flatten().to_numpy().astype(float)
    )
    values = values.reshape(-1, FEATURE_COUNT)
    # Add a small constant so that scaling does not amplify low-variance features.
    scale = values.std(axis=0) + 0.01
    differences = (values[winners] - values[losers]) / scale
    penalties = np.full(FEATURE_COUNT, penalty * len(differences))
    return learning.fit_logistic(differences.dot, differences.T.dot, penalties) / scale


def predict_strength(weights: np.ndarray) -> Column:
    """Return the clipped weighted sum of the `features` column, or null if it is null."""
    weighted_sum = sum(
        col("features")[i] * weight for i, weight in enumerate(weights.tolist())
    )
    clipped = greatest(lit(-_MAX_STRENGTH), least(lit(_MAX_STRENGTH), weighted_sum))
    return when(col("features").isNotNull(), clipped)


@dataclass(frozen=True)
class StrengthHistogram:
    """Total, positive and negative document counts per strength bin, in ascending bin order."""

    steps: np.ndarray
    documents: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(cls, strengths: DataFrame) -> "StrengthHistogram":
        """Build a histogram from `strength` and a nullable `label`, ignoring null strengths."""
        table = (
            strengths.filter(col("strength").isNotNull())
            .groupBy(floor(col("strength") * _STEPS_PER_UNIT).alias("step"))
            .agg(count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
            .toArrow()
            .sort_by("step")
        )
        return cls(*(column.to_numpy() for column in table.columns))

    def best_drop_share(self) -> float:
        """Return the fraction of documents to drop that minimizes classification errors.

        Labels are noisy, so fractions within one standard error of the best are treated as tied.
        Ties are broken by placing the threshold at the widest gap between strengths.
        """
        if len(self.steps) < 2:
            return 0.0
        errors = self.bad.sum() + np.append(0, np.cumsum(self.good - self.bad)[:-1])
        gaps = np.diff(self.steps, prepend=-math.inf)
        first_kept_bin = np.argmax(
            np.where(errors <= errors.min() + errors.min() ** 0.5, gaps, 0)
        )
        return self.documents[:first_kept_bin].sum() / self.documents.sum()

    def quantile(self, fraction: float) -> float:
        """Return a strength threshold with as many documents below it as possible, up to `fraction`."""
        if not len(self.steps):
            return 0.0
        n_dropped_bins = np.searchsorted(
            np.cumsum(self.documents) / self.documents.sum(), fraction, "right"
        )
        bins = np.concatenate([[self.steps[0] - 2], self.steps, [self.steps[-1] + 2]])
        return (
            float(bins[n_dropped_bins] + 1 + bins[n_dropped_bins + 1])
            / 2
            / _STEPS_PER_UNIT
        )
