"""Test that passage deduplication with fixed-block anchors removes the same words as brute-force window counting."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from iqloom.llm.block_search import BlockSearch, rolling_hashes
from iqloom.llm.passages import remove_repeated_passages
from iqloom.llm.words import split_words
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
)


def assert_matches_brute_force(df, rows, size, **options):
    rows = collect_sorted_by_id(rows)
    expected = brute_force.remove_duplicate_passages([row[1] for row in rows], size)
    actual = collect_sorted_by_id(
        remove_repeated_passages(df, size, **options).collect()
    )
    assert actual == [(row[0], *result) for row, result in zip(rows, expected)]
    assert any(spans for _, spans, _ in expected)


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}-{n}" for n in range(count))


def test_rolling_hash_depends_on_window_values_not_position():
    values = np.random.default_rng(0).integers(2**64, size=3, dtype=np.uint64)[
        Random(0).choices(range(3), k=500)
    ]
    windows = [tuple(values[start : start + 4]) for start in range(497)]
    hashes = rolling_hashes(values, 4)
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert not len(rolling_hashes(values[:3], 4))


def test_finds_full_window_at_every_block_offset_and_ignores_shorter_match(spark):
    texts = [
        f"{make_numbered_words(f'{side}{size}.{a}.{b}', offset)} {make_numbered_words(f'p{size}.{a}.{b}', size)} {make_numbered_words(side, b % 3)}"
        for size in (34, 35)
        for a in range(19)
        for b in range(19)
        for side, offset in (("left", a), ("right", b))
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows, 35)


@pytest.mark.parametrize(
    "options",
    [{}, {"parcel_bytes": 900}, {"crowd": 1}],
    ids=["plain", "scattered", "crowded"],
)
def test_handles_duplicates_overlaps_and_document_boundaries(spark, options):
    passage = prose(1, 35)
    base_text = prose(2, 600, "ru")
    texts = [
        *(f"{prose(n, 80)} {passage} {prose(n + 50, 30)}" for n in range(3, 8)),
        passage.replace(" ", " \t\r\n"),
        passage.upper(),
        " ".join(passage.split()[:20]),
        " ".join(passage.split()[20:]),
        *(apply_random_edits(base_text, 4 * n, n) for n in range(6)),
        "a " * 35,
        "b " * 36,
        "x y z " * 12 + "x y",
        f"{prose(8, 100)} | {prose(8, 100)}",
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows, 35, **options)


@pytest.mark.parametrize(
    "size, crowd", [(1, 256), (2, 256), (9, 5), (16, 40), (35, 256)]
)
def test_small_vocabulary_texts_match_brute_force(spark, size, crowd):
    rng = Random(size)
    fragments = ["a", "b", "\0", "é", "a b " * 8, "a b b a " * 5]
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(400)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, size, crowd=crowd)


def test_frequent_passage_does_not_hide_rare_matches_at_its_boundaries(spark):
    rows = [
        (
            n,
            f"{prose(n, n % 23)} {make_numbered_words(n % 1100, 3)} {make_numbered_words('all', 32)} {n}",
        )
        for n in range(1, 1200)
    ]
    rows += [(-n, prose(5000, 40)) for n in range(600)]
    assert_matches_brute_force(documents(spark, rows).repartition(4), rows, 35)


@pytest.mark.parametrize("lead", [0, 23], ids=["as a header", "anywhere"])
def test_boilerplate_hits_do_not_cause_key_skew(lead):
    texts = [
        f"{make_numbered_words(n, n % (lead + 1))} {make_numbered_words('all', 60)} {make_numbered_words(-n, 30)}"
        for n in range(1, 3000)
    ]
    search = BlockSearch(window=35, shards=1, crowd=64)
    words = split_words(pa.array(texts))
    excerpts = search.excerpts(0, words, search.look_up(search.probes(0, words)))
    assert max(Counter(excerpts["anchor"].to_pylist()).values()) <= search.crowd
    assert max(Counter(excerpts["text"].drop_null().to_pylist()).values()) == 1


def test_shuffles_texts_once(spark, recorded_folder, capsys):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{recorded_folder}/documents.parquet")
    )
    result_df.collect()
    result_df.explain()
    assert (
        capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan parquet")
        == 1
    )


def test_handles_edge_case_documents(odd_documents):
    assert_matches_brute_force(
        odd_documents.selectExpr("*", "0 AS parcel"), EDGE_CASE_ROWS, 35
    )


def test_finds_repeats_throughout_text_exceeding_parcel_bytes(spark):
    long_text = prose(3, 60_000)
    rows = [
        (1, long_text),
        (2, long_text[100_000:200_000]),
        (3, long_text[-400:]),
        (4, "ha " * 50_000),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 35, parcel_bytes=50_000)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert remove_repeated_passages(documents(spark, rows)).collect() == [
        (1, 0, [], "")
    ] * len(rows)
