"""Tests for the pipeline stages, run in sequence on documents with injected defects."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import frames, stages
from skyledger.llm.tables import DOCUMENT_COLUMNS
from skyledger.sources import storage
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text

STAGES = [
    stages.keep_good_documents,
    stages.keep_one_per_group,
    stages.cut_repeated_passages,
    stages.cut_benchmark_passages,
    stages.pack,
]
BENCHMARK_QUESTION = generate_text(random.Random(0), 15)
# Synthetic, deliberately corrupted texts.
CORRUPTED_DOCS = {
    n: "### ".join(generate_text(random.Random(n), 100).split())
    for n in range(100, 110)
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = {
        "doc_id": [*range(40), *list(CORRUPTED_DOCS)[:8]],
        "quality": [1] * 40 + [0] * 8,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_fixes_only_its_target_defect(spark, data_dir):
    rng = random.Random(1)
    passage, texts = generate_text(rng, 60), {
        n: generate_text(rng, 150) for n in range(50)
    }
    texts |= {
        50: texts[1],
        51: f"{texts[2]} lo",
        52: f"{generate_text(rng, 90)} {BENCHMARK_QUESTION}",
        **CORRUPTED_DOCS,
    }
    texts |= {
        53: f"{generate_text(rng, 90)}x{passage}",
        54: f"{generate_text(rng, 90)}y{passage}",
        55: None,
    }
    rows = [(n, text, "aa", None, len(text or "")) for n, text in texts.items()]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    inputs = []

    def capture_inputs(stage: stages.Stage) -> stages.Stage:
        def run(spark, docs, data_dir):
            inputs.append((docs.columns, {row.doc_id: row for row in docs.collect()}))
            return stage(spark, docs, data_dir)

        return run

    segments = stages.run_stages(
        spark, list(map(capture_inputs, STAGES)), data_dir
    ).collect()

    filtered = {
        n: text for n, text in texts.items() if text and n not in CORRUPTED_DOCS
    }
    doc_deduped = {n: text for n, text in filtered.items() if n not in (50, 51)}
    passage_deduped = {n: text.removesuffix(passage) for n, text in doc_deduped.items()}
    decontaminated = {
        n: text.removesuffix(BENCHMARK_QUESTION) for n, text in passage_deduped.items()
    }
    for (columns, actual), expected in zip(
        inputs[1:],
        [filtered, doc_deduped, passage_deduped, decontaminated],
        strict=True,
    ):
        assert columns == DOCUMENT_COLUMNS
        assert actual == {
            n: (n, text, "aa", None, len(text)) for n, text in expected.items()
        }
    assert Counter(segment.doc_id for segment in segments) == Counter(
        list(decontaminated)
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (stages.keep_one_per_group, [9_007, None]),
        (stages.cut_repeated_passages, [9_005, 9_006, 9_007, 9_007, None]),
        (stages.cut_benchmark_passages, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stages_handle_edge_case_rows(spark, data_dir, stage, dropped):
    results = stage(
        spark, documents(spark, generate_edge_case_rows()), data_dir
    ).collect()
    assert Counter([row.doc_id for row in results] + dropped) == Counter(
        n for n, _ in generate_edge_case_rows()
    )
    assert {tuple(row) for row in results} <= {
        (*row, None, None, None) for row in generate_edge_case_rows()
    }


def test_quality_stage_without_labels_drops_only_blank_documents(spark, data_dir):
    results = stages.keep_good_documents(
        spark, documents(spark, generate_edge_case_rows()), data_dir
    ).collect()
    non_blank_rows = [
        (doc_id, text)
        for doc_id, text in generate_edge_case_rows()
        if text and text.strip()
    ]
    assert Counter(row[:2] for row in results) == Counter(non_blank_rows)


@pytest.mark.parametrize("stage", STAGES, ids=lambda stage: stage.__name__)
def test_stages_handle_empty_input(spark, data_dir, stage):
    assert not stage(spark, documents(spark, []), data_dir).collect()


def test_scratch_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with frames.scratch_tables(spark) as store:
        scratch_df = store(spark.range(3))
        stored_df = frames.store(scratch_df)
    assert not any(map(storage.exists, scratch_df.inputFiles()))
    assert stored_df.count() == 3
