"""Test that per-word tokenization preserves token IDs and that packing matches a piece-by-piece reference."""

import json
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from iqloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
)
from iqloom.llm.queries import PACKING_VOCABULARY, SHARD_VOCABULARY
from iqloom.llm.tokens import Encoder, get_tokenizer_path
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *" \n\t\r.,'sAÉéß×÷ΣİK9\0\x1c\x85\xa0\u0301\u2003\u2029\u3000語🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(vocabulary: str) -> Encoder:
    return Encoder(get_tokenizer_path(vocabulary).read_text(encoding="utf-8"), 2)


def encode_texts(text_encoder: Encoder, texts: list[str]) -> list[list[int]]:
    batches = text_encoder.encode(pa.array(["skipped", *texts])[1:])
    return [
        text_ids.tolist()
        for offsets, ids in batches
        for text_ids in np.split(ids, offsets[1:-1])
    ]


def validated_sequence_sizes(placements: list) -> list[int]:
    """Assert that the sequences have no gaps or overlaps, and return their sorted sizes."""
    sizes = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return sorted(sizes.values())


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, SHARD_VOCABULARY])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6)
)
def test_per_word_token_ids_match_full_text_encoding(vocabulary, texts):
    assert encoder(vocabulary).by_word
    assert encode_texts(encoder(vocabulary), texts) == [
        brute_force.token_ids(text, vocabulary) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        get_tokenizer_path(PACKING_VOCABULARY).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    text_encoder = Encoder(json.dumps(tokenizer_config), 2)
    assert not text_encoder.by_word
    assert encode_texts(text_encoder, ["One, two.", ""]) == [
        [*text_encoder.tokenizer.encode("One, two.").ids, 2],
        [2],
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_packing_plan_matches_brute_force(case):
    capacity, lengths = case[0], case[1] * 3
    placements, ranks = [], defaultdict(list)
    for length, start_rank, end_rank, sequence_id, per_sequence, offset in plan_packing(
        Counter(lengths), capacity
    ):
        ranks[length] += range(start_rank, end_rank)
        placements += [
            (
                sequence_id + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for n in range(end_rank - start_rank)
        ]
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert validated_sequence_sizes(placements) == brute_force.packed_bin_sizes(
        lengths, capacity
    )


def test_packing_of_skewed_lengths_is_independent_of_partitioning(spark):
    lengths = [40] * 1000 + Random(0).choices(range(1, 101), k=2000)
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id int, length int"
    ).selectExpr("*", "0 AS piece")
    packed_rows = pack_pieces(pieces_df, 100).collect()
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert validated_sequence_sizes(placements) == brute_force.packed_bin_sizes(
        lengths, 100
    )
    assert sorted(pack_pieces(pieces_df.repartition(5), 100).collect()) == sorted(
        packed_rows
    )


def test_invalid_lengths_get_null_placement_and_extra_columns_are_preserved(spark):
    rows = [(n, 0, length, "r", "o") for n, length in enumerate([None, 0, 11, 10])]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, rank string, offset string"
    )
    packed_rows = sorted(pack_pieces(pieces_df, 10).collect())
    assert [row[3:] for row in packed_rows] == [("r", None, None)] * 3 + [("r", 0, 0)]


def test_edge_case_documents_round_trip_through_sequences(odd_documents):
    packed_df = pack_pieces(
        split_into_pieces(
            odd_documents, get_tokenizer_path(PACKING_VOCABULARY), 256, 2
        ),
        256,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 256
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed_df.collect()
    )
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = brute_force.token_ids(text, PACKING_VOCABULARY)
        boundaries = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        expected.update(
            (doc_id, n, start, *ids[start:end])
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        )
    assert actual == expected


def test_empty_input_returns_no_sequences(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), get_tokenizer_path(PACKING_VOCABULARY), 8, 2
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).isEmpty()
