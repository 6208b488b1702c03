"""Test deduplication and decontamination against brute-force reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_join, is_valid_utf8, size

from skyledger.llm import frames
from skyledger.llm.components import connected_components
from skyledger.llm.decontamination import decontaminate
from skyledger.llm.jaccard_join import JoinSettings, find_near_duplicates
from skyledger.llm.phrase_dedup import remove_repeated_phrases
from skyledger.llm.segments import ByteWindows, find_shared_segments
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_edge_case_rows,
    generate_text,
    table,
)


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2), "bb"
        ).split()
    return " ".join(words)


def generate_shared_passage_docs(seed: int) -> list[tuple]:
    """Generate documents with shared passages of varying length, internal repeats or a two-word vocabulary."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, num_words, "cc") for num_words in (8, 15, 19, 20, 21, 30, 80)
    ]
    texts = [
        rng.choice(" \n").join(
            rng.choice([generate_text(rng, rng.randrange(30)), *passages])
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices(["a", "b"], [9, 1], k=150)) for _ in range(5)]
    texts += [*texts[:3], edited(rng, passages[-1], 2), passages[-1].replace(" ", "  ")]
    return [
        *zip(rng.sample(range(500), len(texts)), texts, strict=True),
        *generate_edge_case_rows(),
    ]


def generate_near_duplicate_docs(seed: int) -> list[tuple]:
    """Generate clusters of edited copies above and below the threshold, a long chain, and very short texts."""
    rng = random.Random(seed)
    texts = []
    for cluster_size in (2, 2, 3, 5, 8, 60):
        base_text = generate_text(rng, rng.randint(60, 160))
        texts += [
            edited(rng, base_text, rng.randint(0, 4)) for _ in range(cluster_size)
        ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(rng.choices(["a", "B", "b"], k=rng.randint(1, 14))) for _ in range(80)
    ]
    boundary_words = generate_text(rng, 14, "cc").split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:]),
    ]
    return [
        *zip(rng.sample(range(500), len(texts)), texts, strict=True),
        *generate_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(tile_weight=4_000, list_entries=3),
        JoinSettings(3, 70, count_links=True, tile_weight=6_000, list_entries=4),
    ],
    ids=["components", "counted links"],
)
def test_jaccard_join_matches_brute_force_regardless_of_partitioning(spark, settings):
    rows = generate_near_duplicate_docs(settings.percent)
    expected = brute_force.near_duplicates(
        rows, settings.shingle_words, settings.percent
    )
    result_df = find_near_duplicates(documents(spark, rows), settings)
    assert collect_multiset(result_df) == Counter(
        row[: len(result_df.columns)] for row in expected.elements()
    )


def test_jaccard_threshold_must_exceed_one_half():
    with pytest.raises(ValueError, match="51"):
        JoinSettings(percent=50)


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(150, n) for n in range(100, 130)]
        + [(7, 7), (3, 2)]
    )
    with frames.scratch_tables(spark) as store:
        actual = collect_multiset(
            connected_components(table(spark, edges, a="int64", b="int64"), store)
        )
    expected_roots = dict.fromkeys(range(1, 13), 0) | dict.fromkeys(
        [*range(101, 130), 150], 100
    )
    assert actual == Counter(expected_roots.items())


@pytest.mark.parametrize(("width", "max_per_anchor"), [(200, 2), (13, 1024)])
def test_remove_repeated_bytes_matches_brute_force(spark, width, max_per_anchor):
    rows = generate_shared_passage_docs(width)
    result_df = remove_repeated_bytes(
        documents(spark, rows), width, ["id"], max_per_anchor
    )
    span_counts_df = result_df.withColumn("n_spans", size("spans"))
    assert collect_multiset(
        span_counts_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    ) == (brute_force.repeated_bytes(rows, width))
    assert collect_multiset(result_df.select("id", is_valid_utf8("kept_text"))) == {
        ("?", True): len(rows) - 2,
        ("?", None): 2,
    }


def test_frequent_passage_does_not_skew_anchor_groups(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 25)
    rows = [
        (n, f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}")
        for n in range(150)
    ]
    rows += [(n, rows[0][1]) for n in range(150, 300)]
    keyed_df = frames.with_row_key(documents(spark, rows))
    with frames.scratch_tables(spark) as store:
        segments_df, _ = find_shared_segments(keyed_df, ByteWindows(200), store, 8)
        segment_rows = segments_df.select("anchor", "part", "copies").collect()
    assert max(Counter(row[:2] for row in segment_rows).values()) <= 8
    assert max(row.copies for row in segment_rows) == 151


@pytest.mark.parametrize(("width", "max_per_anchor"), [(20, 2), (7, 1024)])
def test_remove_repeated_phrases_matches_brute_force(spark, width, max_per_anchor):
    rows = generate_shared_passage_docs(width)
    result_df = remove_repeated_phrases(
        documents(spark, rows), width, max_per_anchor=max_per_anchor
    )
    expected = brute_force.repeated_phrases(rows, width)
    assert (
        collect_multiset(result_df, "doc_id", "n_words", "n_removed", "kept_text")
        == expected
    )


def test_remove_repeated_phrases_handles_empty_input(spark):
    assert not remove_repeated_phrases(documents(spark, [])).collect()


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 2_000, "block_bytes": 400}], ids=str
)
def test_benchmark_overlap_matches_brute_force(spark, limits):
    rng = random.Random(5)
    long_text = generate_text(rng, 40, "bb")
    ngram = generate_text(rng, 10, "cc")
    items = [
        (10, long_text),
        (9, long_text[60:]),
        (2, ngram),
        (2, ngram),
        (3, "Ab, AB"),
        (None, "x"),
    ]
    items += [(4, None), (5, "?!"), (6, "ka"), (7, "never seen")]
    excerpts = [
        long_text,
        long_text.title().replace(" ", ", "),
        ngram,
        ngram.rpartition(" ")[0],
        long_text[:130],
    ]
    rows = [
        (n, f"{generate_text(rng, n)} {rng.choice(excerpts)} {rng.choice(excerpts)}")
        for n in range(30)
    ]
    rows += [
        (30, ngram.rpartition(" ")[0]),
        (31, ngram.rpartition(" ")[2]),
        *generate_edge_case_rows(),
    ]
    benchmark_df = table(spark, items, item_id="int64", text="string")
    result_df = decontaminate(documents(spark, rows), benchmark_df, **limits)
    formatted_df = result_df.withColumn("items", array_join("item_ids", ","))
    expected = brute_force.compute_benchmark_overlap(rows, items, 10)
    assert (
        collect_multiset(formatted_df, "doc_id", "n_words", "n_hit", "items")
        == expected
    )


@pytest.mark.parametrize(
    ("items", "kept"),
    [([(1, "b c"), (2, "c d"), (3, "f")], "Ä ! e  g"), ([], "Ä B, c-d! e f g")],
    ids=["overlapping", "no benchmark"],
)
def test_decontaminate_removes_only_matched_words(spark, items, kept):
    benchmark_df = table(spark, items, item_id="int64", text="string")
    result_df = decontaminate(
        documents(spark, [(1, "Ä B, c-d! e f g"), (2, None)]), benchmark_df
    )
    assert collect_multiset(result_df, "doc_id", "kept_text") == Counter(
        [(1, kept), (2, None)]
    )
