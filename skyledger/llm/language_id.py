"""Language identification for texts that may mix languages.

A text's character n-grams are modelled as draws from a mixture of per-language n-gram
distributions. Expectation-maximisation estimates the mixture weights, and a language is selected
only if it improves the log-likelihood by more than a penalty, as in Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm import frames
from skyledger.llm.arrays import RaggedArray, run_offsets
from skyledger.llm.tokens import lowercase_code_points, ngram_cells

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 4)

# Upper bound on model size. With more languages, each gets fewer hash buckets.
MAX_MODEL_CELLS = 1 << 24
_MAX_BITS, _MIN_BITS = 18, 10

# Fraction of each language's probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.01
_EM_TOLERANCE = 1e-3

_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model, where `likelihoods[bucket, language]` is P(bucket | language)."""

    languages: list[str]
    likelihoods: np.ndarray

    def identify(
        self, documents: DataFrame, penalty_per_ngram: float = 0.02
    ) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and `mixture` for each full text, without a shuffle.

        `mixture` lists the selected languages and their shares, largest first. `lang_pred` is the
        top language, and `score` is its weight in the mixture over all languages. For n n-grams,
        each extra language must add over `penalty_per_ngram * n + log(n)` to the log-likelihood.

        Returns one row per input row, including duplicates and null ids. Ties are broken by
        language name. If the text is null or has no letters, or the model has no languages, the
        result is `und` with score 0 and an empty mixture.
        """
        languages = self.languages
        likelihoods = self.likelihoods
        letter_table = _letter_table()
        bits = len(likelihoods).bit_length() - 1

        def predict_text(
            buckets: np.ndarray, counts: np.ndarray
        ) -> tuple[str, float, list]:
            if not (languages and len(buckets)):
                return UNDETERMINED, 0.0, []
            ngram_probs = likelihoods.take(buckets, axis=0)
            all_weights, selected = choose_mixture(
                ngram_probs, counts, penalty_per_ngram
            )
            order = sorted(
                selected, key=lambda lang_idx: (-selected[lang_idx], lang_idx)
            )
            mixture = [(languages[lang_idx], selected[lang_idx]) for lang_idx in order]
            return languages[order[0]], min(float(all_weights[order[0]]), 1.0), mixture

        def predict_batch(batch: pa.RecordBatch) -> frames.Columns:
            cells = np.sort(_letter_ngrams(batch["text"], letter_table, bits))
            runs = run_offsets(cells)
            cells = cells[runs[:-1]]
            counts = np.diff(runs).astype(np.float32)
            offsets = np.searchsorted(cells >> bits, np.arange(len(batch) + 1))
            buckets = cells & ((1 << bits) - 1)
            predictions = [
                predict_text(buckets[a:b], counts[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            predicted_langs, scores, mixtures = map(
                list, zip(*predictions, strict=True)
            )
            return {"lang_pred": predicted_langs, "score": scores, "mixture": mixtures}

        texts = documents.select("doc_id", col("text").cast("string"))
        return frames.map_texts(texts, predict_batch, _RESULT_SCHEMA, keep=["doc_id"])


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit n-gram distributions on rows with a `lang`, dropping languages that have no letters."""
    examples = documents.select(
        *(col(name).cast("string") for name in ("lang", "text"))
    )
    examples = examples.filter(col("lang").isNotNull())
    max_languages = MAX_MODEL_CELLS >> _MIN_BITS
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values, more than there are languages"
        )
    bits = min(_MAX_BITS, int(math.log2(MAX_MODEL_CELLS / max(len(languages), 1))))
    letter_table = _letter_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        counts = np.zeros((len(languages), 1 << bits), np.int64)
        for batch in frames.iter_text_slices(batches):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                buckets = _letter_ngrams(texts, letter_table, bits) & ((1 << bits) - 1)
                np.add.at(counts[languages.index(lang.as_py())], buckets, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield {"cell": nonzero_cells, "uses": counts.ravel()[nonzero_cells]}

    counts_df = (
        frames.map_batches(examples, count_ngrams, "cell int, uses long")
        .groupBy("cell")
        .sum("uses")
    )
    cells, cell_counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.zeros((len(languages), 1 << bits), np.float32)
    counts.ravel()[cells] = cell_counts
    nonempty_langs = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[nonempty_langs] / counts[nonempty_langs].sum(
        axis=1, keepdims=True
    )
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << bits)
    return LanguageModel(
        [languages[i] for i in nonempty_langs], np.ascontiguousarray(smoothed.T)
    )


def choose_mixture(
    ngram_probs: np.ndarray, counts: np.ndarray, penalty_per_ngram: float
) -> tuple[np.ndarray, dict[int, float]]:
    """Return one text's mixture weights over all languages, and over a greedily selected subset.

    `ngram_probs[n-gram, language]` and `counts[n-gram]` describe the text. Languages are tried in
    descending weight order, stopping once even the full mixture would not improve the
    log-likelihood by more than the penalty.
    """
    n_ngrams = float(counts.sum())
    penalty = penalty_per_ngram * n_ngrams + math.log(n_ngrams)
    all_weights, max_loglik = _fit_mixture_em(ngram_probs, counts)
    top_lang, *other_langs = np.argsort(-all_weights, kind="stable").tolist()
    selected = {top_lang: 1.0}
    current_loglik = float(counts @ np.log(ngram_probs[:, top_lang]))
    for lang_idx in other_langs:
        if max_loglik - current_loglik <= penalty:
            break
        candidate_langs = [*selected, lang_idx]
        weights, loglik = _fit_mixture_em(ngram_probs[:, candidate_langs], counts)
        if loglik - current_loglik > penalty:
            selected = dict(zip(candidate_langs, weights.tolist(), strict=True))
            current_loglik = loglik
    return all_weights, selected


def _fit_mixture_em(
    ngram_probs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run EM to convergence and return the mixture weights and their log-likelihood."""
    weights = np.full(ngram_probs.shape[1], 1 / ngram_probs.shape[1], np.float32)
    frequencies, delta = counts / counts.sum(), 1.0
    while delta > _EM_TOLERANCE:
        new_weights = weights * (frequencies / ngram_probs.dot(weights)).dot(
            ngram_probs
        )
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    return weights, float(counts @ np.log(ngram_probs.dot(weights)))


def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _letter_ngrams(texts: pa.Array, letter_table: np.ndarray, bits: int) -> np.ndarray:
    """Return the texts' `ngram_cells` after collapsing each run of non-letters to one space."""
    characters = lowercase_code_points(texts)
    is_letter = letter_table.take(characters.values)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[characters.offsets[:-1]] = True
    indices = np.flatnonzero(keep_mask)
    normalized = np.maximum(characters.values * is_letter, ord(" ")).take(indices)
    return ngram_cells(
        RaggedArray(normalized, np.searchsorted(indices, characters.offsets)),
        NGRAM_ORDERS,
        bits,
    )
