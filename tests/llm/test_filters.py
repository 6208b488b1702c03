"""Tests for the trained filters and quality rules, using synthetic text with known results."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.divergence import (
    LanguageReference,
    score_divergence,
    build_language_references,
)
from skyledger.llm.language_id import fit_language_model
from skyledger.llm.queries import URL_RULES
from skyledger.llm.ranking import RankingSettings, StrengthHistogram, rank_quality
from skyledger.llm.tokens import lowercase_code_points, ngram_cells
from skyledger.llm.toxicity import ORDERS, _SparseMatrix, fit_toxicity_model
from skyledger.llm.urls import Rule, filter_urls, fit_url_model
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    collect_multiset,
    documents,
    labels,
    generate_edge_case_rows,
    generate_text,
    table,
)

EDGE_CASE_ID_COUNTS = Counter(doc_id for doc_id, _ in generate_edge_case_rows())


def generate_corrupted_text(rng: random.Random, kind: int) -> str:
    """Generate synthetic corrupted text: symbol noise, all caps or a keyword list."""
    words = generate_text(rng, 150).split()
    return [
        " ".join(word + rng.choice("#$%") * 3 for word in words),
        "!! ".join(words).upper(),
        " | ".join(word for word in generate_text(rng, 400).split() if len(word) > 4),
    ][kind % 3]


def test_toxicity_detects_insults_anywhere_in_unseen_texts(spark):
    rng = random.Random(1)

    def make_text(toxic: bool, num_words: int = 80) -> str:
        # The insults are synthetic.
        insults = rng.sample(["grubwit", "Dolthead", "snivelquack"], 2 * toxic)
        return " ".join(
            [generate_text(rng, num_words, rng.choice(list(SYLLABLES))), *insults]
        )

    rows = [(n, make_text(n % 4 == 0)) for n in range(300)] + [
        (300, make_text(True, 30_000))
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (250, None),
        (777, 0),
    ]
    docs = documents(spark, rows + generate_edge_case_rows())
    scores = fit_toxicity_model(docs, labels(spark, label_rows)).score(docs).collect()
    assert (
        Counter(row.doc_id for row in scores)
        == Counter(range(301)) + EDGE_CASE_ID_COUNTS
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(0, 301, 4))


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["no rows", "no labels"]
)
def test_toxicity_without_examples_flags_nothing(spark, rows):
    docs = documents(spark, rows)
    scores = fit_toxicity_model(docs, labels(spark, [])).score(docs).collect()
    assert [row.score < 0.5 for row in scores] == [True] * len(rows)


@pytest.mark.parametrize("ending", ["", " copy {}"], ids=["exact", "near"])
def test_toxicity_counts_large_duplicate_group_once(spark, ending):
    rng = random.Random(7)
    # The insults and the duplicated text of random letters are synthetic.
    rows = [
        (n, generate_text(rng, 80) + " grubwit dolthead" * (n % 4 == 0))
        for n in range(300)
    ]
    duplicate_text = (
        " ".join("".join(rng.choices("cfjpqvxyz", k=6)) for _ in range(900))
        + " grubwit"
    )
    docs = documents(
        spark, rows + [(n, duplicate_text + ending.format(n)) for n in range(300, 460)]
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (n, 1) for n in range(300, 460)
    ]
    baseline, model = (
        fit_toxicity_model(docs, labels(spark, subset))
        for subset in (label_rows[:201], label_rows)
    )
    flagged = model.score(documents(spark, rows[200:])).filter("score >= 0.5").collect()
    assert {row.doc_id for row in flagged} == set(range(200, 300, 4))
    assert np.array_equal(model.buckets, baseline.buckets)
    assert model.weights == pytest.approx(baseline.weights, abs=1e-4)


def test_toxicity_retains_all_discriminative_ngrams(spark):
    rng = random.Random(8)
    # The insults are synthetic strings of random letters.
    insults = ["".join(rng.choices("bcdfghjpqrvwxyz", k=12)) for _ in range(200)]
    rows = [
        (n, " ".join([generate_text(rng, 40), *rng.sample(insults, n % 2 * 60)]))
        for n in range(200)
    ]
    model = fit_toxicity_model(
        documents(spark, rows), labels(spark, [(n, n % 2) for n in range(200)])
    )
    toxic_buckets, benign_buckets = (
        set(ngram_cells(lowercase_code_points(pa.array(texts)), ORDERS, 21) % 2**21)
        for texts in (insults, [text for _, text in rows[::2]])
    )
    assert len(toxic_buckets) > 5_000
    assert toxic_buckets <= set(model.buckets[model.weights != 0])
    # A hash bucket shared by toxic and benign n-grams may contribute with either sign.
    assert toxic_buckets - benign_buckets <= set(
        model.buckets[model.ratios * model.weights > 0]
    )


@pytest.mark.parametrize("local_cells", [0, 5], ids=["stored", "collected"])
def test_sparse_matrix_products_match_in_distributed_and_local_modes(
    spark, local_cells
):
    rows = [(2, [0, 2], [1.0, 2.0]), (1, [], []), (0, [0, 1, 2], [3.0, 4.0, 5.0])]
    features_df = spark.createDataFrame(
        rows, "example long, features array<int>, values array<float>"
    )
    matrix = _SparseMatrix(features_df, (4, 3), local_cells)
    assert (matrix.batches is None) == (local_cells == 0)
    assert matrix.times(np.array([1.0, 10, 100])).tolist() == [543, 0, 201, 0]
    assert matrix.transposed_times(np.array([1.0, 7, -10, 7])).tolist() == [-7, 4, -15]


@pytest.fixture(scope="module")
def good_and_bad() -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            n,
            (
                generate_text(rng, rng.randint(60, 300))
                if n % 5
                else generate_corrupted_text(rng, n)
            ),
        )
        for n in range(300)
    ]


def test_ranking_keeps_unseen_good_texts_despite_label_noise(spark, good_and_bad):
    label_rows = [(n, int((n % 5 > 0) != (n % 23 == 1))) for n in range(200)] + [
        (None, 0),
        (9_000, 1),
    ]
    docs = documents(spark, good_and_bad + generate_edge_case_rows())
    results = rank_quality(docs, labels(spark, label_rows)).collect()
    assert (
        Counter(row.doc_id for row in results)
        == Counter(range(300)) + EDGE_CASE_ID_COUNTS
    )
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.7) for row in results
    )
    assert {r.doc_id for r in results if not r.kept} - set(EDGE_CASE_ID_COUNTS) == set(
        range(0, 300, 5)
    )
    assert {row.score for row in results if row.doc_id in (9_000, 9_001, 9_002)} == {
        0.0
    }


def test_ranking_drops_configured_share(spark, good_and_bad):
    labels_df = labels(spark, [(n, int(n % 5 > 0)) for n in range(100)])
    ranked_df = rank_quality(
        documents(spark, good_and_bad), labels_df, RankingSettings(drop_share=0.5)
    )
    assert 140 <= ranked_df.filter("NOT kept").count() <= 150


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b"), (2, "###")]], ids=["no rows", "one class"]
)
def test_ranking_without_training_pairs_keeps_all_rows(spark, rows):
    ranked_df = rank_quality(documents(spark, rows), labels(spark, [(1, 1)]))
    assert [row.kept for row in ranked_df.collect()] == [True] * len(rows)


def test_quantile_keeps_ties_at_cutoff():
    histogram = StrengthHistogram(
        np.array([0, 256, 512]), np.array([2, 6, 2]), *np.zeros((2, 3))
    )
    assert (
        histogram.quantile(0)
        < 0
        < histogram.quantile(0.5)
        < 1
        < histogram.quantile(0.8)
        < 2
    )
    assert histogram.quantile(1) > 2


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["a", "b", "a", "a", "É#", "<|>", "\n", "\n", "\r\n", "\u00a0"]
    rows = [
        (n, " ".join(rng.choices(parts[: 2 + n % 9], k=n))) for n in range(120)
    ] + generate_edge_case_rows()
    scored_df = score_divergence(documents(spark, rows), [])
    assert collect_multiset(
        scored_df, *scored_df.columns[:7]
    ) == brute_force.compute_base_metrics(rows)
    assert not scored_df.filter("kept = base_failed").collect()


def test_divergence_rejects_corrupted_text_and_reports_nearest_language(spark):
    rng = random.Random(4)
    langs = list(SYLLABLES) * 40
    rows = [
        (n, generate_text(rng, rng.randint(20, 400), lang), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [(200 + n, generate_corrupted_text(rng, n), "aa") for n in range(3)]
    rare_words = [word for word in generate_text(rng, 900).split() if len(word) > 4]
    rows += [(203, " ".join(rare_words), "aa"), (120, " ".join(rare_words[:49]), "aa")]
    rows += [(121, generate_text(rng, 200, "bb"), "cc"), (204, None, None)]
    docs = documents(spark, rows)
    scored_df = score_divergence(docs, build_language_references(docs))
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == set(
        range(200, 205)
    )
    assert [rows_by_id[n].nearest_lang for n in (*range(120), 121)] == [*langs, "bb"]
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_divergence_reference_includes_all_common_words(spark):
    rng = random.Random(10)
    common_words = ["".join(rng.choices("abcdefghijklm", k=5)) for _ in range(80)]

    def make_text(vocabulary: list[str]) -> str:
        words = vocabulary * 4
        words += [
            "".join(rng.choices("nopqrstuvwxyz", k=5)) for _ in range(600 - len(words))
        ]
        return " ".join(rng.sample(words, len(words)))

    docs = documents(spark, [(n, make_text(common_words), "aa") for n in range(20)])
    (reference,) = build_language_references(docs)
    rows = [(1, make_text(common_words)), (2, make_text(sorted(common_words)[:15]))]
    scored_df = score_divergence(documents(spark, rows), [reference])
    assert collect_multiset(scored_df, "doc_id", "kept") == Counter(
        [(1, True), (2, False)]
    )
    assert [word for band in reference.bands for word in band] == sorted(common_words)


def test_builds_reference_for_every_language(spark):
    rows = [(n, f"word{n}", f"lang{n}" if n else None) for n in range(300)]
    bands_by_lang = {
        ref.lang: ref.bands for ref in build_language_references(documents(spark, rows))
    }
    assert bands_by_lang == {lang: [[word]] for _, word, lang in rows}


def test_divergence_uses_jensen_shannon_distance(spark):
    reference = LanguageReference(
        "xx", [0.5, 0.5, 0, 0, 0, 0], [["a"], ["b"]], [0.5, 0.5, 0]
    )
    rows = [(1, "a b "), (2, "A A "), (3, "9")]
    results = (
        score_divergence(documents(spark, rows), [reference])
        .orderBy("doc_id")
        .collect()
    )
    half_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [row.word_distance for row in results] == pytest.approx(
        [0, half_overlap_distance, 1]
    )
    assert [row.class_distance for row in results] == pytest.approx(
        [0, math.sqrt(0.5), 1]
    )


def test_common_words_are_counted_by_index_without_map_lookup(spark):
    class_shares = [0.5, 0.5, 0, 0, 0, 0]
    band_shares = [0.25, 0.5, 0.25]
    references = [
        LanguageReference("xx", class_shares, [["daß"], ["zu", "à"]], band_shares),
        LanguageReference("yy", class_shares, [["zu"], ["a", "b"]], band_shares),
    ]
    docs = documents(spark, [(1, "Daß DASS À zu"), (2, "b\tB  ZU\nother")])
    scored_df = score_divergence(docs, references)
    actual = collect_multiset(scored_df, "doc_id", "nearest_lang", "word_distance")
    assert actual == Counter([(1, "xx", 0.0), (2, "yy", 0.0)])
    assert "map_from" not in scored_df._jdf.queryExecution().analyzed().toString()


def test_divergence_handles_empty_input(spark):
    docs = documents(spark, [])
    assert not score_divergence(docs, build_language_references(docs)).collect()


def test_language_id_handles_monolingual_mixed_and_non_alphabetic_texts(spark):
    rng = random.Random(5)
    training_rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    training_rows += [
        (50, None, "aa"),
        (51, "123", "digits"),
        (52, generate_text(rng, 50), None),
    ]
    model = fit_language_model(documents(spark, training_rows))
    mixed_text = f"{generate_text(rng, 300, 'bb')} {generate_text(rng, 100, 'cc')}"
    rows = [
        (1, generate_text(rng, 3, "cc").upper()),
        (2, mixed_text),
        (3, "12 + 3 = ²"),
        *generate_edge_case_rows(),
    ]
    results = model.identify(documents(spark, rows)).collect()
    rows_by_id = {row.doc_id: row for row in results}
    assert model.languages == list(SYLLABLES)
    assert (
        Counter(row.doc_id for row in results)
        == Counter([1, 2, 3]) + EDGE_CASE_ID_COUNTS
    )
    assert all(0 <= row.score <= 1 for row in results)
    assert [rows_by_id[n].lang_pred for n in (1, 2, 9_008)] == ["cc", "bb", "aa"]
    assert dict(rows_by_id[2].mixture) == pytest.approx(
        {"bb": 0.78, "cc": 0.22}, abs=0.05
    )
    assert dict(rows_by_id[9_008].mixture) == {"aa": 1.0}
    assert {rows_by_id[n][1:3] for n in (3, 9_000, 9_001, 9_002)} == {("und", 0.0)}
    assert rows_by_id[9_003].lang_pred in SYLLABLES


def test_language_id_without_training_rows_returns_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert not model.identify(documents(spark, [])).collect()
    assert collect_multiset(
        model.identify(documents(spark, [(1, "text")])), "lang_pred"
    ) == {("und",): 1}


def test_url_rules(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/1?q=/x#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("http://internet/", "internet", "/", None),
        ("a://É.org/fr/\nb://c", "É.org", "/fr/\nb://c", "org/fr/"),
        ("x://a.example.com/de/", "a.example.com", "/de/", "example.com/de/"),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
        (
            "http://example.org/" + "a" * 300_000,
            "example.org",
            "/" + "a" * 300_000,
            None,
        ),
    ]
    pages = table(
        spark, [(None, row[0]) for row in cases], page_id="int64", url="string"
    )
    results = filter_urls(pages, URL_RULES).collect()
    verdicts_by_rule = {rule.name: {rule.verdict} for rule in URL_RULES} | {
        None: {"allow", "block"}
    }
    assert Counter(row[1:4] for row in results) == Counter(row[1:] for row in cases)
    assert all(row.verdict in verdicts_by_rule[row.rule] for row in results)


def test_url_model_classifies_urls_without_matching_rule(spark):
    rng = random.Random(6)

    def make_url(domain: str, lang: str) -> str:
        return f"https://{generate_text(rng, 1, lang)}.{domain}/{generate_text(rng, 4, lang).replace(' ', '/')}"

    url_specs = [("a.example", "aa"), ("b.example", "bb")] * 200
    url_specs += [("c.test", "aa"), ("c.test", "bb")] * 20
    pages = table(
        spark,
        enumerate(make_url(*spec) for spec in url_specs),
        page_id="int64",
        url="string",
    )
    verdicts_df = filter_urls(
        pages, [Rule("allow", "a.example", "/"), Rule("block", "b.example", "/")]
    )
    assert collect_multiset(verdicts_df, "page_id", "verdict") == Counter(
        enumerate(["allow", "block"] * 220)
    )


def test_markov_model_uses_witten_bell_smoothing(spark):
    rows = [(letter * 2, False) for letter in "abcdefgh"]
    model = fit_url_model(table(spark, rows, url="string", rejected="bool"), order=0)
    num_letters = len(model.accepted.grams) - 2
    end_probability = (num_letters + (num_letters + 1) / 257) / (
        3 * num_letters + num_letters + 1
    )
    assert model.accepted.mean_log_likelihood(pa.array([""])) == pytest.approx(
        [math.log(end_probability)]
    )
    assert model.rejected.mean_log_likelihood(pa.array(["zz"])) == pytest.approx(
        [-math.log(257)]
    )
    assert (model.slope, model.intercept) == (0, 0)


@pytest.mark.parametrize("head_ngrams", [0, 500])
def test_url_scores_are_independent_of_in_memory_ngram_limit(spark, head_ngrams):
    rng = random.Random(9)
    # The URLs are synthetic.
    rows = [
        (
            f"https://{generate_text(rng, 1, lang)}.test/{rng.getrandbits(40):x}",
            lang == "bb",
        )
        for lang in ["aa", "bb"] * 150
    ]
    examples = table(spark, rows, url="string", rejected="bool")
    urls = [
        *(url for url, _ in rows),
        None,
        "",
        "é" * 70_000,
        *["ftp://unseen.test/ka"] * 2_500,
    ]
    pages = table(spark, enumerate(urls), page_id="int64", url="string").repartition(2)
    in_memory_model = fit_url_model(examples)
    split_model = fit_url_model(examples, 5, head_ngrams)
    assert collect_multiset(split_model.score(pages)) == collect_multiset(
        in_memory_model.score(pages)
    )
    assert (
        len(split_model.accepted.grams) + len(split_model.rejected.grams) - 2
        <= head_ngrams
    )
    assert (
        in_memory_model.tail is None and not split_model.score(pages.limit(0)).collect()
    )


def test_url_filter_handles_empty_input(spark):
    assert not filter_urls(
        table(spark, [], page_id="int64", url="string"), URL_RULES
    ).collect()
