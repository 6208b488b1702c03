"""Tests that sequence packing round-trips exactly within token, segment and loss-token limits."""

import random
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import tables
from skyledger.llm.encoding import ID_TYPE
from skyledger.llm.packing import SequenceCapacity, assemble_sequences, pack_examples
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text, table

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tables.resolve_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_of(row) -> list[int]:
    return np.frombuffer(row.ids, ID_TYPE).tolist()


def group_and_sort(segments: list, group_key: str, sort_key: str) -> dict[int, list]:
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[sort_key]):
        groups[segment[group_key]].append(segment)
    return groups


def assert_within_capacity(capacity: SequenceCapacity, segments: list) -> None:
    for sequence in group_and_sort(segments, "sequence_id", "offset").values():
        ends = np.cumsum([segment.length for segment in sequence]).tolist()
        assert [segment.offset for segment in sequence] == [0, *ends[:-1]]
        assert ends[-1] <= capacity.tokens and len(sequence) <= capacity.segments
        assert sum(segment.loss_tokens for segment in sequence) <= capacity.loss_tokens


def test_instruction_examples_round_trip_within_all_limits(spark, encode):
    rng = random.Random(1)
    capacity = SequenceCapacity(tokens=128, segments=4, loss_tokens=48)
    # The prompts and answers are synthetic.
    rows = [
        (
            n,
            generate_text(rng, rng.choice([0, 2, 20, 70])),
            generate_text(rng, rng.randrange(25)),
        )
        for n in range(200)
    ]
    rows.append((200, None, None))
    examples = table(
        spark, rows, doc_id="int64", question="string", text="string"
    ).coalesce(2)
    packed_df = pack_examples(
        examples,
        tables.resolve_tokenizer_file(),
        EOS_TOKEN_ID,
        capacity,
        "question",
        100,
    )
    segments = packed_df.collect()
    assert_within_capacity(capacity, segments)
    segments_by_doc = group_and_sort(segments, "doc_id", "start")
    for doc_id, question, answer in rows:
        doc_segments, answer_ids = segments_by_doc[doc_id], [
            *encode(answer),
            EOS_TOKEN_ID,
        ]
        assert sum(map(ids_of, doc_segments), []) == encode(question) + answer_ids
        assert (
            sum((ids_of(s)[s.length - s.loss_tokens :] for s in doc_segments), [])
            == answer_ids
        )

    sequences = group_and_sort(segments, "sequence_id", "offset")
    # Lower bound: one sequence per full segment, plus what the tightest limit requires for the rest.
    demands = np.array(
        [(s.length, 1, s.loss_tokens) for s in segments if s.length < capacity.tokens]
    )
    min_sequences = (
        len(segments) - len(demands) + (demands.sum(axis=0) / astuple(capacity)).max()
    )
    assert len(sequences) <= 1.25 * min_sequences
    assert {
        row.sequence_id: ids_of(row) for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: sum(map(ids_of, sequence), [])
        for sequence_id, sequence in sequences.items()
    }


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, encode):
    packed_df = pack_examples(
        documents(spark, generate_edge_case_rows()),
        tables.resolve_tokenizer_file(),
        EOS_TOKEN_ID,
    )
    # Coalescing makes one task pack several partitions; sequence IDs must remain unique.
    segments = packed_df.coalesce(1).collect()
    assert_within_capacity(SequenceCapacity(), segments)
    encoded_docs = [
        (doc_id, (*encode(text), EOS_TOKEN_ID))
        for doc_id, text in generate_edge_case_rows()
    ]
    assert Counter(
        (s.doc_id, s.doc_tokens, s.start, *ids_of(s)) for s in segments
    ) == Counter(
        (doc_id, len(ids), start, *ids[start : start + 4096])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 4096)
    )


def test_packing_rejects_zero_capacity(spark):
    with pytest.raises(ValueError, match="at least 1"):
        pack_examples(
            documents(spark, []),
            tables.resolve_tokenizer_file(),
            EOS_TOKEN_ID,
            SequenceCapacity(loss_tokens=0),
        )
