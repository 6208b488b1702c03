"""Tests for executor-side kernels against their reference definitions, using generated input."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import learning, tables
from skyledger.llm.arrays import sizes_to_offsets
from skyledger.llm.encoding import ID_TYPE, Encoder
from skyledger.llm.fm_index import FmIndex, build_suffix_array
from skyledger.llm.language_id import choose_mixture
from skyledger.llm.packing import pack_by_dot_product
from skyledger.llm.set_index import OverlapIndex, probe_posting_list
from skyledger.llm.spans import Spans
from skyledger.llm.suffix_dedup import find_tied_suffixes
from skyledger.llm.tokens import split_words
from tests.llm import brute_force

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
SYMBOLS = st.lists(st.integers(1, 3), max_size=150)


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("ab \t\né\0", max_size=60), max_size=6),
    st.integers(0, 2),
)
def test_words_are_split_and_hashed_by_spelling(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    expected = [brute_force.WORD.findall(text or "") for text in texts[offset:]]
    spellings = [word.decode() for word in words.spellings().to_pylist()]
    assert (spellings, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(spellings))
        == len(set(zip(hashes, spellings, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    rows, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    merged = Spans(rows, starts, starts + sizes).merged()
    actual = list(zip(merged.rows, merged.starts, merged.ends, strict=True))
    covered = {
        (row, start + offset) for row, start, size in spans for offset in range(size)
    }
    assert [
        (row, pos) for row, start, end in actual for pos in range(start, end)
    ] == sorted(covered)
    assert not {(row, end) for row, _, end in actual} & covered


@hypothesis_settings
@given(SYMBOLS, st.integers(1, 4))
def test_suffix_array_orders_all_suffixes(symbols, repeats):
    text = [*symbols * repeats, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text)).tolist() == expected


@hypothesis_settings
@given(
    SYMBOLS, st.lists(st.lists(st.integers(-1, 5), min_size=1, max_size=4), max_size=12)
)
def test_fm_index_locates_every_occurrence(text, phrases):
    offsets = sizes_to_offsets(list(map(len, phrases)))
    index = FmIndex(np.array(text, np.int64), sample_every=4)
    matches = index.find(
        np.array(sum(phrases, []), np.int64), offsets[:-1], offsets[1:]
    )
    assert sorted(zip(*matches, strict=True)) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=60), st.integers(1, 25))
def test_radix_sort_ties_match_repeated_windows(prefix, depth):
    data = bytes(prefix + prefix[5:])
    windows = brute_force.sliding_windows(data, depth)
    starts = np.arange(len(windows))
    tied_starts = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, 0 * starts, depth
    )
    assert sorted(tied_starts) == [
        start for start in starts if windows.count(windows[start]) > 1
    ]
    assert [windows[start] for start in tied_starts] == sorted(
        windows[start] for start in tied_starts
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(5, 12), st.integers(4, 15)), max_size=25))
def test_block_skipping_returns_all_pairs_that_pass_filters(sizes_and_bounds):
    ordered = sorted(sizes_and_bounds, key=lambda entry: (entry[0], -entry[1]))
    entries = [(*entry, set_id) for set_id, entry in enumerate(ordered)]
    assert sorted(
        (small, large) for large, small in probe_posting_list(entries)
    ) == sorted(
        (small, large)
        for small, large in combinations(entries, 2)
        if small[1] >= large[0] and large[1] >= small[0]
    )


@hypothesis_settings
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=10))
def test_overlap_index_matches_set_intersection_sizes(sets):
    arrays = [np.array(sorted(tokens)) for tokens in sets]
    index = OverlapIndex(arrays)
    for tokens, array in zip(sets, arrays, strict=True):
        assert index.overlaps(array).tolist() == [len(tokens & other) for other in sets]


def test_logistic_fit_converges():
    rng = np.random.default_rng(1)
    signed_features = rng.normal(0.3, 1, (400, 5)) * [1, 10, 0.1, 1, 1]
    penalties = np.full(5, 0.5)
    weights = learning.fit_logistic(
        signed_features.dot, signed_features.T.dot, penalties
    )
    gradient = penalties * weights - signed_features.T @ learning.sigmoid(
        -signed_features @ weights
    )
    assert np.abs(gradient).max() < 0.05


def test_mixture_recovers_weights_and_omits_low_gain_components():
    probabilities = np.array(
        [[0.98, 0.01, 0.01], [0.01, 0.98, 0.01], [0.01, 0.01, 0.98]], np.float32
    )
    counts = probabilities @ np.array([700, 297, 3], np.float32)
    assert choose_mixture(probabilities, counts, 0.02)[1] == pytest.approx(
        {0: 0.7, 1: 0.3}, abs=0.01
    )
    assert choose_mixture(probabilities, counts, 5.0)[1] == {0: 1.0}


def test_dot_product_packing_pairs_items_with_complementary_demands():
    demands = np.array([[8, 8, 2, 2], [1, 1, 1, 1], [0, 0, 2, 2]])
    bins, offsets = pack_by_dot_product(demands, np.array([10, 4, 2]))
    assert sorted(bins[:2]) == sorted(bins[2:]) == [0, 1]
    assert (offsets + demands[0] <= 10).all()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_tokenizer_ids(name, by_word):
    tokenizer_json = (
        Path(tables.resolve_tokenizer_file())
        .with_stem(name)
        .read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(3)
    parts = [
        *"  \n\t\v\x01\x1c\x85\u00a0\u0301\u030c\u2000ΣİJe'.,1😀",
        "'s",
        "The",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [text.replace("\x01", "q") for text in texts]
    assert encoder.by_word == by_word
    for batch in (texts[:400], texts[400:]):
        actual = encoder.encode(pa.array(batch, pa.binary()))
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
            e.ids for e in expected
        ]
