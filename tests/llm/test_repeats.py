"""Tests for suffix arrays and repeated span removal against a brute-force sliding window reference."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from iqloom.llm.repeats import remove_repeats
from iqloom.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9, b"\0" * 20]),
        max_size=30,
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    adjacent_pairs = zip([b"", *suffixes], suffixes)
    assert build_lcp_array(text, suffix_array).tolist() == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


def assert_matches_brute_force(df, rows, length, **options):
    rows = collect_sorted_by_id(rows)
    expected = brute_force.remove_repeated_spans([row[1] for row in rows], length)
    actual = collect_sorted_by_id(remove_repeats(df, length, **options).collect())
    assert [row[:2] for row in actual] == [
        (row[0], len((row[1] or "").encode())) for row in rows
    ]
    assert [(row.removed, row.kept) for row in actual] == expected
    assert any(spans for spans, _ in expected)


@pytest.mark.parametrize(
    "shard_bytes", [1, 3000, 900_000], ids=["across shards", "mixed", "within a shard"]
)
def test_handles_near_duplicates_shared_passages_overlaps_and_boundaries(
    spark, shard_bytes
):
    passage = prose(1, 200)[:400]
    base_text = prose(2, 600, "ru")
    texts = [
        *(f"{prose(n, 80)}{n}{passage}{n}{prose(-n, 30)}" for n in range(3, 8)),
        f"[{passage[:-1]}]",
        passage[:200],
        passage[200:],
        *(apply_random_edits(base_text, n, n) for n in range(6)),
        "a" * 400,
        "b" * 401,
        "xyz" * 134 + "x",
        f"{prose(8, 100)} | {prose(8, 100)}",
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        documents(spark, rows), rows, 400, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize("length", [2, 9, 17, 40])
def test_small_alphabet_texts_match_brute_force(spark, length):
    rng = Random(length)
    fragments = ["a", "b", "\0", "é", "ab" * 8, "abba" * 5]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(120)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, length, shard_bytes=500)


def test_frequent_passage_does_not_hide_rarer_matches_at_its_boundaries(spark):
    passage = prose(0, 30)[:70]
    rows = [
        (n, prose(n, 9) + prose(n % 1100, 2) + passage + prose(-n, 9))
        for n in range(1, 1200)
    ]
    rows += [(-n, prose(5000, 40)) for n in range(600)]
    assert_matches_brute_force(
        documents(spark, rows).repartition(4), rows, 80, shard_bytes=8000
    )


def test_finds_repeats_in_multi_chunk_documents(spark):
    long_text = prose(3, 40_000)
    rows = [
        (1, long_text),
        (2, long_text[65_300:65_800]),
        (3, long_text[100_000:200_000]),
        (4, long_text[-400:]),
        (5, "ha" * 100_000),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 400)


@pytest.mark.parametrize(
    "shard_bytes", [1, 3000, 900_000], ids=["across shards", "mixed", "within a shard"]
)
def test_flags_repeated_word_ngrams_without_removing_extra_spans(spark, shard_bytes):
    rng = Random(shard_bytes)
    fragments = ["a ", "b ", "a\n", " ", "\0", "é\t", "abba" * 3]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    texts += [
        None,
        f"{prose(1, 20_000).replace(' ', '_')[:65_529]} 1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7",
    ]
    results = brute_force.remove_repeated_spans(texts, 40)
    ngram_flags = brute_force.flag_repeated_word_ngrams(texts, 7)
    expected = [
        (spans, kept, bool(spans) or flag)
        for (spans, kept), flag in zip(results, ngram_flags)
    ]
    result_df = remove_repeats(
        documents(spark, enumerate(texts)), 40, shard_bytes, flag_words=7
    )
    assert [row[2:] for row in collect_sorted_by_id(result_df.collect())] == expected
    assert {(bool(spans), flag) for spans, _, flag in expected} == {
        (True, True),
        (False, True),
        (False, False),
    }


def test_handles_edge_case_documents(odd_documents):
    assert_matches_brute_force(odd_documents, EDGE_CASE_ROWS, 64)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
