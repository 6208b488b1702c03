"""Quality filters based on how far character and word distributions diverge from known languages.

Uses only built-in Spark functions. Scoring documents takes one scan and no shuffle.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    from_json,
    get,
    greatest,
    ifnull,
    least,
    length,
    lit,
    log,
    lower,
    median,
    regexp_replace,
    rint,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from skyledger.llm.frames import let

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"

# Character classes: non-uppercase letters, whitespace, uppercase letters, prose punctuation
# and digits. All remaining characters fall into an implicit "other" class.
_CHAR_CLASSES = (
    r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    _WHITESPACE,
    r"\p{Lu}\p{Lt}",
    r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}""",
    r"\p{N}",
)
_WHITESPACE_CLASS_INDEX = _CHAR_CLASSES.index(_WHITESPACE)

REPEAT_WINDOW = 8

# Minimum relative frequency of a common word, which limits each language to 1,000 of them.
_MIN_COMMON_SHARE = 0.001

_REFERENCES_SCHEMA = """array<struct<
    lang: string, class_shares: array<double>,
    bands: array<array<int>>, word_shares: array<double>>>"""


@dataclass(frozen=True)
class LanguageReference:
    """Reference character class and word distributions for one language.

    `bands` groups the common words by frequency rank into bins of size 1, 2, 4 and so on, so even
    a short text populates every bin. `word_shares` has one extra entry for all other words.
    """

    lang: str | None
    class_shares: list[float]
    bands: list[list[str]]
    word_shares: list[float]


@dataclass(frozen=True)
class DivergenceThresholds:
    """Document quality thresholds. Distances range from 0 (identical) to 1 (disjoint).

    A histogram is checked only if it has at least `min_*_to_compare` items. To allow for sampling
    noise, `chance * k / n` is added to the squared threshold, for k bins and n words. The word
    count is the sample size for both histograms, because a word's characters are not independent.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.13
    max_word_distance: float = 0.27
    min_chars_to_compare: int = 100
    min_words_to_compare: int = 50
    chance: float = 0.3


def build_language_references(documents: DataFrame) -> list[LanguageReference]:
    """Build reference distributions for each `lang`, treating null as a separate language.

    Character class shares are medians across documents, which makes them robust to junk text.
    Every language with at least one word gets a reference whose bands hold all its common words.
    """
    texts_df = documents.select(
        col("lang").cast("string"), _text_or_empty().alias("text")
    )
    # An exact median stores a count per distinct value, so round to cap the cardinality at 1,001.
    medians = [
        median(rint(1000 * (col("classes")[index] / col("n_chars"))))
        for index in range(len(_CHAR_CLASSES) + 1)
    ]
    language_stats = (
        _with_words_and_classes(texts_df.filter(col("text") != ""))
        .groupBy("lang")
        .agg(array(*medians).alias("classes"), F.sum(size("words")).alias("words"))
        .filter("words > 0")
        .orderBy(desc("words"), "lang")
        .collect()
    )
    if not language_stats:
        return []
    word_totals = pa.table(
        {
            "language": pa.array([row.lang for row in language_stats], pa.string()),
            "words": [row.words for row in language_stats],
        }
    )
    word_totals = broadcast(documents.sparkSession.createDataFrame(word_totals))
    frequent_words = (
        texts_df.select(
            "lang",
            explode(array_remove(_split_on_whitespace("text"), "")).alias("word"),
        )
        .groupBy("lang", lower("word").alias("word"))
        .agg(F.count("*").alias("uses"))
        .join(word_totals, col("lang").eqNullSafe(col("language")))
        .filter(col("uses") >= _MIN_COMMON_SHARE * col("words"))
        .select("lang", "word", "uses")
        .collect()
    )
    # Drop separators and other symbols, which are frequent in junk text but are not real words.
    frequent_words = [row for row in frequent_words if row.word[0].isalpha()]
    words_by_lang = defaultdict(list)
    for row in sorted(frequent_words, key=lambda row: (-row.uses, row.word)):
        words_by_lang[row.lang].append(row)

    def build_reference(
        lang: str | None, per_mille: list[float], n_words: int
    ) -> LanguageReference:
        ranked = words_by_lang[lang]
        bands = [
            ranked[2**n - 1 : 2 ** (n + 1) - 1] for n in range(len(ranked).bit_length())
        ]
        band_counts = [sum(row.uses for row in band) for band in bands]
        # Apply add-one smoothing so that no class has zero probability.
        smoothed = [share + 1 for share in per_mille]
        return LanguageReference(
            lang,
            [share / sum(smoothed) for share in smoothed],
            [[row.word for row in band] for band in bands],
            [count / n_words for count in (*band_counts, n_words - sum(band_counts))],
        )

    return [build_reference(*row) for row in language_stats]


def score_divergence(
    documents: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: DivergenceThresholds = DivergenceThresholds(),
) -> DataFrame:
    """Compute quality metrics over each document's full text and flag passing documents as `kept`.

    Words are split on ASCII whitespace. The base metrics are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in
    8-word windows that occur more than once). `base_failed` flags texts that are too short or too
    repetitive. `class_distance` and `word_distance` are the Jensen-Shannon distances to
    `nearest_lang`, the reference that minimizes their sum.

    Returns one row per input row, including duplicates and null ids. A null or empty text has zero
    counts and null distances, and fails. Without references, only the base checks apply.
    """
    vocabulary = sorted(
        {word for reference in references for word in chain(*reference.bands)}
    )
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    indexed_references = [
        asdict(ref)
        | {"bands": [[word_to_index[word] for word in band] for band in ref.bands]}
        for ref in references
    ]
    references_col = from_json(lit(json.dumps(indexed_references)), _REFERENCES_SCHEMA)
    texts_df = documents.select("doc_id", _text_or_empty().alias("text"))
    metrics_df = _with_words_and_classes(texts_df).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        (col("n_chars") - col("classes")[_WHITESPACE_CLASS_INDEX])
        .cast("long")
        .alias("word_chars"),
        length(regexp_replace("rest", f"[^{_SYMBOLS}]+", ""))
        .cast("long")
        .alias("n_symbols"),
        _count_duplicate_lines(col("text")).cast("long").alias("n_dup_lines"),
        _count_repeated_words(col("words")).cast("long").alias("n_repeat_words"),
        "n_chars",
        "classes",
        _word_counts(col("words"), vocabulary).alias("common"),
    )
    nearest_expr = let(
        struct("n_chars", "classes", "n_words", "common"),
        lambda stats: array_min(
            transform(references_col, lambda ref: _reference_distances(stats, ref))
        ),
    )
    n_words = col("n_words")
    n_chars = col("n_chars")
    nearest = col("nearest")

    def exceeds_threshold(distance: Column, threshold: float, n_bins: Column) -> Column:
        max_divergence = threshold**2 + try_divide(thresholds.chance * n_bins, n_words)
        return coalesce(distance**2 > max_divergence, lit(False))

    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    classes_failed = exceeds_threshold(
        nearest.classes, thresholds.max_class_distance, lit(len(_CHAR_CLASSES) + 1)
    )
    classes_failed &= n_chars >= thresholds.min_chars_to_compare
    words_failed = exceeds_threshold(
        nearest.words, thresholds.max_word_distance, nearest.bins
    )
    words_failed &= n_words >= thresholds.min_words_to_compare
    return metrics_df.withColumn("nearest", when(n_words > 0, nearest_expr)).select(
        *metrics_df.columns[:6],
        base_failed.alias("base_failed"),
        (~(base_failed | classes_failed | words_failed)).alias("kept"),
        nearest.lang.alias("nearest_lang"),
        nearest.classes.alias("class_distance"),
        nearest.words.alias("word_distance"),
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _split_on_whitespace(col_name: str) -> Column:
    """Split text into words. Leading, trailing or consecutive whitespace yields empty strings."""
    return split(regexp_replace(col_name, r"[\x09-\x0D]", " "), " ")


def _with_words_and_classes(df: DataFrame) -> DataFrame:
    """Add `words`, `n_chars`, `classes` (counts per class) and `rest` (the "other" characters).

    Letters and whitespace are stripped together, which takes only a few long regex matches. The
    remaining classes are then stripped one at a time from the much shorter remainder.
    """
    df = df.withColumn("words", _split_on_whitespace("text")).withColumns(
        {
            "spaces": size("words") - 1,
            "words": array_remove("words", ""),
            "rest": col("text"),
            "n_chars": length("text"),
        }
    )
    letters, whitespace, *remaining_classes = _CHAR_CLASSES
    char_sets = [whitespace + letters, *remaining_classes]
    length_cols = ["n_chars", *(f"left_{index}" for index in range(len(char_sets)))]
    for char_set, length_col in zip(char_sets, length_cols[1:], strict=True):
        df = df.withColumn("rest", regexp_replace("rest", f"[{char_set}]+", ""))
        df = df.withColumn(length_col, length("rest"))
    n_letters_and_spaces, *counts = (
        col(before) - col(after) for before, after in pairwise(length_cols)
    )
    class_counts = array(
        n_letters_and_spaces - col("spaces"), "spaces", *counts, length_cols[-1]
    )
    return df.withColumn("classes", class_counts).drop("spaces", *length_cols[1:])


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _window_hashes(words: Column) -> Column:
    """Hash every sliding window of words by repeatedly combining half-length window hashes."""

    def combine_hashes(hashes: Column, span: int) -> Column:
        halves = (
            F.slice(hashes, start, size(hashes) - span) for start in (1, span + 1)
        )
        return zip_with(*halves, lambda left, right: left * 11**span + right)

    hashes, span = transform(words, lambda word: F.hash(word).cast("long")), 1
    while span < REPEAT_WINDOW:
        hashes, span = let(hashes, partial(combine_hashes, span=span)), 2 * span
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, skipping the exact count if all hashes differ."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    distinct_hashes = array_distinct(_window_hashes(words))

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return struct(phrase.alias("phrase"), start.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.phrase.isin(
                *(get(sorted_ngrams, index + offset).phrase for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).at)

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, index: least(
                start - get(dup_starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(distinct_hashes) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(exact_count)
    )


def _word_counts(words: Column, vocabulary: list[str]) -> Column:
    """Count each word of the sorted `vocabulary`, including its capitalized and uppercase forms.

    Returns an array in vocabulary order, because Spark map lookups are linear scans. The vocabulary
    is added to the words before sorting, so every entry has a run of length count + 1.
    """

    def count_runs(sorted_words: Column) -> Column:
        def index_if_run_end(word: Column, index: Column) -> Column:
            return when(~word.eqNullSafe(get(sorted_words, index + 1)), index)

        return let(
            array_compact(transform(sorted_words, index_if_run_end)),
            lambda ends: transform(
                ends, lambda end, index: end - ifnull(get(ends, index - 1) + 1, lit(0))
            ),
        )

    case_variants = sorted(
        {form for w in vocabulary for form in (w, w.capitalize(), w.upper())}
    )
    matches = transform(
        F.filter(words, lambda word: word.isin(case_variants)), lambda w: lower(w)
    )
    # Case conversion does not always round-trip: "daß" becomes "dass".
    matches = F.filter(matches, lambda word: word.isin(vocabulary))
    vocabulary_col = from_json(lit(json.dumps(vocabulary)), "array<string>")
    return let(sort_array(concat(vocabulary_col, matches)), count_runs)


def _reference_distances(stats: Column, reference: Column) -> Column:
    """Return a document's distances to one reference as a struct that sorts by their sum."""

    def count_band_words(band: Column) -> Column:
        return aggregate(band, lit(0), lambda acc, index: acc + stats.common[index])

    word_histogram = let(
        transform(reference.bands, count_band_words),
        lambda counts: array_append(
            counts.cast("array<long>"),
            aggregate(counts, stats.n_words, lambda acc, x: acc - x),
        ),
    )
    distances = array(
        _jensen_shannon_distance(stats.classes, stats.n_chars, reference.class_shares),
        _jensen_shannon_distance(word_histogram, stats.n_words, reference.word_shares),
    )
    return let(
        distances,
        lambda distances: struct(
            (distances[0] + distances[1]).alias("total"),
            reference.lang.alias("lang"),
            distances[0].alias("classes"),
            distances[1].alias("words"),
            size(reference.word_shares).alias("bins"),
        ),
    )


def _jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the base-2 distance between a histogram of `total` items and a distribution."""

    def divergence_term(count: Column, expected: Column) -> Column:
        observed = count / total
        parts = (
            when(p > 0, p * log(2 * p / (observed + expected)))
            for p in (observed, expected)
        )
        return sum(part.otherwise(0.0) for part in parts)

    nats = aggregate(
        zip_with(counts, shares, divergence_term), lit(0.0), lambda acc, x: acc + x
    )
    return sqrt(greatest(nats, lit(0.0)) / (2 * math.log(2)))
