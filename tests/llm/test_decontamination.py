"""Test that block-max WAND matches exhaustive scoring and only true overlap is flagged. All items are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from iqloom.llm import wand
from iqloom.llm.batches import sizes_to_offsets
from iqloom.llm.decontamination import LeakRule, find_leaks, split_questions
from iqloom.llm.words import fold, split_words
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = "Which river runs through the old town of Velmora, and who first bridged it?"
ANSWER = "The Ansk, Mira Tol."


def index_of(entries: list[list[int]], threshold: float) -> wand.InvertedIndex:
    terms, frequencies = np.array(
        sorted(Counter(term for entry in entries for term in set(entry)).items())
    ).T
    stats = wand.CollectionStats(
        len(entries), np.mean(list(map(len, entries))), terms, frequencies
    )
    return wand.InvertedIndex(list(map(np.array, entries)), stats, threshold)


def encode_queries(
    index: wand.InvertedIndex, queries: list[set[int]]
) -> tuple[np.ndarray, np.ndarray]:
    term_ids = index.term_numbers(
        np.array([term for query in queries for term in query])
    )
    return sizes_to_offsets(list(map(len, queries))), term_ids


@pytest.mark.parametrize("threshold", [0.15, 0.4, 1.0])
@pytest.mark.parametrize("common_share", [0, 0.5, 0.95])
def test_search_finds_every_entry_above_threshold(monkeypatch, threshold, common_share):
    monkeypatch.setattr(wand, "COMMON_SHARE", common_share)
    monkeypatch.setattr(wand, "MAX_SUMS", 2000)
    rng = np.random.default_rng(0)
    entries = [(rng.zipf(1.4, rng.integers(1, 25)) % 150).tolist() for _ in range(90)]
    index = index_of(entries, threshold)
    queries = [
        set(),
        *(
            {*rng.choice(index.terms, 30), *entry[: n % 30]}
            for n, entry in enumerate(entries)
        ),
    ]
    hits = {hit[:2]: hit[2] for hit in index.search(*encode_queries(index, queries))}
    scores = np.array(
        [brute_force.normalized_bm25_scores(entries, query) for query in queries]
    )
    assert hits and hits == pytest.approx(
        {pair: s for pair, s in np.ndenumerate(scores) if s >= threshold - 1e-9}
    )


def test_large_index_prunes_most_blocks_without_losing_hits(recorded_folder):
    texts = pq.read_table(f"{recorded_folder}/documents.parquet")[
        "text"
    ].combine_chunks()
    words = split_words(fold(texts)).codes.tolist()
    entries = [words[start : start + 30] for start in range(0, 2000 * 150, 150)]
    index = index_of(entries, 0.4)
    queries = [
        set(words[start : start + 128]) & set(index.terms.tolist())
        for start in range(0, 300_000, 10_007)
    ]
    hits = {hit[:2]: hit[2] for hit in index.search(*encode_queries(index, queries))}
    scores = np.array(
        [brute_force.normalized_bm25_scores(entries, query) for query in queries]
    )
    assert hits and hits == pytest.approx(
        {pair: s for pair, s in np.ndenumerate(scores) if s >= 0.4 - 1e-9}
    )
    n_unpruned = sum(
        len(blocks) for _, blocks in index.candidates(*encode_queries(index, queries))
    )
    assert n_unpruned < 0.02 * len(queries) * index.blocks


@pytest.fixture(scope="module")
def planted(spark):
    items = [(n, prose(n, 30), prose(-n, 8)) for n in range(1, 40)]
    items += [
        (40, QUESTION, ANSWER),
        (41, QUESTION, "Nobody knows."),
        (42, prose(42, 12), prose(43, 400)),
    ]
    item_text = " ".join(items[0][1:])
    cases = {
        1: (f"{prose(100, 700)} {QUESTION} {ANSWER} {prose(101, 300)}", [40, 41]),
        2: (prose(102, 5000) + " " + item_text.upper().replace(" ", " |\n"), [1]),
        3: (
            f"{prose(103, 60)} {apply_random_edits(item_text, 3, 0)} {prose(104, 60)}",
            [1],
        ),
        4: (f"{prose(105, 90)} {items[-1][1]}", [42]),
        5: (" ".join(Random(0).sample(item_text.split(), 38)), []),
        6: (prose(106, 3000), []),
        **{
            100 + n: (f"{prose(n + 200, n)} {item_text} {prose(107, 200)}", [1])
            for n in range(20, 140, 7)
        },
    }
    docs_df = documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    return (
        docs_df,
        spark.createDataFrame(items, ITEM_SCHEMA),
        {doc_id: ids for doc_id, (_, ids) in cases.items()},
    )


def test_finds_leaks_at_any_position_and_ignores_shuffled_words(planted):
    docs_df, items_df, expected = planted
    rows = find_leaks(docs_df, items_df).collect()
    matches = {row.doc_id: row.leaks + row.bare_questions for row in rows}
    assert {
        doc_id: [leak.item_id for leak in leaks] for doc_id, leaks in matches.items()
    } == expected
    assert [leak[2:4] for leak in matches[1]] == [(1.0, 1.0), (1.0, 0.0)] and matches[
        1
    ][0].score == pytest.approx(1)
    assert [
        (row.doc_id, question.item_id)
        for row in rows
        for question in row.bare_questions
    ] == [(1, 41), (4, 42)]


def test_short_item_requires_full_match_and_partial_question_is_not_a_leak(spark):
    items = [
        (1, "Who wrote Hamlet?", "William Shakespeare"),
        (2, " ".join(QUESTION.split()[:10]), ANSWER),
    ]
    texts = [
        f"{prose(1, 200)} Who wrote Hamlet? William Shakespeare",
        "Who wrote Hamlet is one thing, and William Shakespeare another.",
        "Which river runs through the old mill we never learnt",
    ]
    result_df = find_leaks(
        documents(spark, enumerate(texts)), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert result_df.select("leaks.item_id", "bare_questions.item_id").collect() == [
        ([1], []),
        ([], []),
        ([], [2]),
    ]


def test_sharded_index_finds_same_leaks(planted):
    def collect_leaks(rule):
        leaks_df = find_leaks(*planted[:2], rule).selectExpr("doc_id", "inline(leaks)")
        return sorted(
            leaks_df.withColumn("score", leaks_df.score.cast("decimal(9, 8)")).collect()
        )

    assert collect_leaks(LeakRule(index_words=700)) == collect_leaks(LeakRule())


def test_handles_edge_case_documents_and_items(spark, odd_documents):
    suffix = " ".join(EDGE_CASE_ROWS[4][1].split()[-30:])
    items = [
        (1, None, None),
        (2, "", "x"),
        *[(3, suffix, None)] * 2,
        (None, None, EDGE_CASE_ROWS[7][1]),
    ]
    result_df = find_leaks(odd_documents, spark.createDataFrame(items, ITEM_SCHEMA))
    leaks = collect_sorted_by_id(
        result_df.selectExpr("doc_id", "rank", "inline(leaks)")
        .drop("score", "is_leak")
        .collect()
    )
    assert leaks.pop(0) == (-(2**63), "extra", 2, None, 1.0)
    assert leaks == [(5, "extra", 3, 1.0, None), *[(8, "extra", None, None, 1.0)] * 2]


def test_handles_empty_input(spark, planted):
    assert find_leaks(documents(spark, []), planted[1]).isEmpty()
    assert {
        len(row.leaks)
        for row in find_leaks(
            planted[0], spark.createDataFrame([], ITEM_SCHEMA)
        ).collect()
    } == {0}


def test_splits_item_text_into_question_and_answer(spark):
    expected_splits = {
        "Who? Why? Nobody. Ever.\n": ("Who? Why?", "Nobody. Ever."),
        "It is 3.5 m.\nSo it fits.": ("It is 3.5 m.", "So it fits."),
        "Is it so?": ("Is it so?", ""),
        None: ("", ""),
    }
    items_df = spark.createDataFrame(
        list(enumerate(expected_splits)), "item_id long, text string"
    )
    assert [row[1:] for row in split_questions(items_df).collect()] == list(
        expected_splits.values()
    )
