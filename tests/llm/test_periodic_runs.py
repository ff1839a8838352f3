"""Test that runs found from Lyndon roots match a brute-force search over all periods."""

import time
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from iqloom.llm.extensions import LongestCommonExtensionIndex
from iqloom.llm.lyndon import lyndon_array, maximal_runs
from iqloom.llm.periodic_runs import collapse_runs, summarise_runs
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

REPEATS = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 4)
)
SEQUENCES = st.lists(REPEATS, max_size=6).map(
    lambda repeats: [letter for unit, n in repeats for letter in unit * n]
)


def fibonacci_word(size: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


@settings(deadline=None, max_examples=300)
@given(SEQUENCES)
def test_lyndon_array_finds_longest_words_and_groups_equal_ones(letters):
    lengths, groups = lyndon_array(np.array(letters, int))
    assert lengths.tolist() == brute_force.lyndon_lengths(letters)
    words = [
        tuple(letters[start : start + length]) for start, length in enumerate(lengths)
    ]
    assert len(set(words)) == len(set(groups)) == len(set(zip(words, groups)))


@settings(deadline=None, max_examples=200)
@given(SEQUENCES)
def test_longest_common_extensions_match_brute_force(letters):
    lce_index, (left, right) = LongestCommonExtensionIndex(
        np.array(letters, int)
    ), np.triu_indices(len(letters) + 1, 1)
    expected_forward = [
        len(commonprefix([letters[a:], letters[b:]])) for a, b in zip(left, right)
    ]
    expected_backward = [
        len(commonprefix([letters[:a][::-1], letters[:b][::-1]]))
        for a, b in zip(left, right)
    ]
    assert lce_index.measure(left, right).tolist() == expected_forward
    assert lce_index.measure(left, right, backwards=True).tolist() == expected_backward


@settings(deadline=None, max_examples=500)
@given(SEQUENCES | st.integers(0, 200).map(fibonacci_word), st.integers(2, 4))
def test_maximal_runs_match_brute_force(letters, min_exponent):
    actual = [
        (start, length, period)
        for start, period, length in maximal_runs(np.array(letters, int), min_exponent)
    ]
    assert actual == brute_force.periodic_runs(letters, 0, min_exponent)


def test_nested_runs_are_each_extended_once(monkeypatch):
    def measure_spy(*args, **kwargs):
        lengths = original_measure(*args, **kwargs)
        comparison_counts.append(lengths.sum())
        return lengths

    comparison_counts = []
    letters = np.array(([0] * 5000 + [1]) * 4)
    original_measure = LongestCommonExtensionIndex.measure
    monkeypatch.setattr(LongestCommonExtensionIndex, "measure", measure_spy)
    inner_runs = [[start, 1, 5000] for start in range(0, len(letters), 5001)]
    assert maximal_runs(letters, 4).tolist() == sorted(
        [*inner_runs, [0, 5001, len(letters)]]
    )
    assert sum(comparison_counts) < 4 * len(letters)


@pytest.mark.parametrize(
    "letters",
    [
        [7] * 200_000,
        range(200_000),
        [*range(500)] * 400,
        fibonacci_word(200_000),
        ([0] * 99_999 + [1]) * 3,
    ],
    ids=["one letter", "rising", "long period", "most runs", "a loop within a loop"],
)
def test_worst_case_inputs_avoid_quadratic_time(letters):
    start = time.process_time()
    maximal_runs(np.array(letters))
    assert time.process_time() - start < 10


@pytest.mark.parametrize("min_words, min_exponent", [(6, 4), (2, 2), (9, 3)])
def test_collapses_nested_and_overlapping_runs_per_document(
    spark, min_words, min_exponent
):
    rng = Random(min_words)

    def make_nested_runs(depth: int) -> list[str]:
        parts = (
            (
                make_nested_runs(depth - 1)
                if depth
                else [rng.choice(["a", "A", "é", "a\xa0"])]
            )
            for _ in range(2)
        )
        return [
            word
            for part in parts
            for word in (part * 5)[: rng.randint(1, 5 * len(part))]
        ]

    texts = [
        rng.choice([" ", "\t", "\r\n", " \v\f"]).join(make_nested_runs(n % 3))
        for n in range(150)
    ]
    texts += [
        "x x x",
        "x x x",
        "x x x x x x",
        f"{prose(1, 50)} {f'{prose(2, 30)} ' * 4}{prose(3, 50)}",
    ]
    actual = collapse_runs(
        documents(spark, enumerate(texts)), min_words, min_exponent
    ).collect()
    for row, words in zip(actual, map(brute_force.words_of, texts), strict=True):
        runs = brute_force.periodic_runs(words, min_words, min_exponent)
        assert (row.runs, row.collapsed) == (runs, brute_force.collapsed(words, runs))


def test_summary_reports_earliest_longest_run(spark):
    texts = ["a " * 6 + "b c " * 4 + "d " * 8, "one two", None]
    actual = summarise_runs(
        collapse_runs(with_conflicting_columns(documents(spark, enumerate(texts))))
    ).collect()
    assert actual == [
        (n, *brute_force.run_summary(brute_force.words_of(text)))
        for n, text in enumerate(texts)
    ]
    assert actual[0][1:6] == (3, 6, 8, 2, 4000)


def test_handles_edge_case_documents(spark):
    long_text = EDGE_CASE_ROWS[4][1]
    rows = [*EDGE_CASE_ROWS, *[(20, long_text + " tick tock" * 50_000, None)] * 2]
    actual = collapse_runs(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "1 AS runs", "2 AS collapsed"
        )
    ).collect()
    assert [row.runs for row in actual] == [[]] * len(EDGE_CASE_ROWS) + [
        [(180_000, 100_000, 2)]
    ] * 2
    expected_texts = [
        " ".join(brute_force.words_of(text))
        for text in (*(row[1] for row in EDGE_CASE_ROWS), f"{long_text} tick tock")
    ]
    assert [row.collapsed for row in actual] == [
        *expected_texts,
        expected_texts[-1],
    ] and actual[0].start == "extra"


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert collapse_runs(documents(spark, rows)).select(
        "runs", "collapsed"
    ).collect() == [([], "")] * len(rows)
