"""Tests for predefined text queries on the provided tables, against brute force or held-out labels."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries, tables
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import collect_multiset, read_table_columns


@pytest.fixture(scope="module")
def texts(small_data) -> list[tuple]:
    return read_table_columns(small_data, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "kind", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
    ids=["toxic", "quality"],
)
def test_classifiers_predict_held_out_labels(
    spark, large_data, query, kind, folds, fold
):
    true_labels = dict(read_table_columns(large_data, "labels", "doc_id", kind))
    results = query(spark, large_data).collect()
    assert len(results) == len(read_table_columns(large_data, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in results
    )
    for label in (0, 1):
        correct = [
            r.predicted == label
            for r in results
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert np.mean(correct) >= 0.9


def test_detects_languages_of_held_out_documents(spark, medium_data):
    true_langs = dict(read_table_columns(medium_data, "documents", "doc_id", "lang"))
    results = queries.detect_languages(spark, medium_data).filter("held_out").collect()
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in results]) >= 0.97


def test_divergence_agrees_with_unseen_quality_labels(spark, large_data):
    true_labels = dict(read_table_columns(large_data, "labels", "doc_id", "quality"))
    results = queries.evaluate_divergence(spark, large_data).collect()
    expected = brute_force.compute_base_metrics(
        read_table_columns(large_data, "documents", "doc_id", "text")
    )
    assert Counter(row[:7] for row in results) == expected
    for label in (0, 1):
        predictions = [
            r.kept
            for r in results
            if not r.base_failed and true_labels.get(r.doc_id) == label
        ]
        assert abs(np.mean(predictions) - label) <= 0.05


def test_every_page_gets_a_verdict(spark, medium_data):
    verdicts_df = queries.classify_urls(spark, medium_data)
    assert collect_multiset(verdicts_df, "page_id") == Counter(
        read_table_columns(medium_data, "pages", "page_id")
    )
    assert set(collect_multiset(verdicts_df.filter("rule IS NULL"), "verdict")) == {
        ("allow",),
        ("block",),
    }


def test_benchmark_overlap(spark, small_data, texts):
    benchmark = read_table_columns(small_data, "benchmark", "item_id", "text")
    expected = brute_force.compute_benchmark_overlap(texts, benchmark, 10)
    assert collect_multiset(
        queries.measure_benchmark_overlap(spark, small_data)
    ) == Counter(
        (
            doc_id,
            num_words,
            num_matched,
            item_ids.count(",") + bool(item_ids),
            sha256(item_ids),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in expected
    )


def test_near_duplicate_groups(spark, small_data, texts):
    expected = Counter(row[:3] for row in brute_force.near_duplicates(texts, 5, 80))
    assert (
        collect_multiset(queries.find_near_duplicate_groups(spark, small_data))
        == expected
    )


def test_repeated_bytes(spark, small_data, texts):
    expected = Counter(
        (*row, sha256(deduped_text))
        for *row, deduped_text in brute_force.repeated_bytes(texts, 200)
    )
    assert (
        collect_multiset(queries.measure_repeated_bytes(spark, small_data)) == expected
    )


def test_repeated_phrases(spark, small_data, texts):
    expected = Counter(
        (*row, sha256(deduped_text))
        for *row, deduped_text in brute_force.repeated_phrases(texts, 20)
    )
    assert (
        collect_multiset(queries.measure_repeated_phrases(spark, small_data))
        == expected
    )


def test_packing_preserves_all_tokens_with_little_padding(spark, small_data, texts):
    tokenizer = Tokenizer.from_file(tables.resolve_tokenizer_file())
    ids_by_doc = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in texts
    }
    segments = queries.pack_documents(spark, small_data).collect()
    for segment in segments:
        expected_ids = np.array(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[segment.doc_id]),
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert (
        len({segment.sequence_id for segment in segments})
        <= 1.01 * total_tokens / 4096 + 1
    )
