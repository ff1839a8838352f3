"""Test that near-duplicate components match an all-pairs comparison, however the work is partitioned."""

from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if

from iqloom.llm import minhash, near_duplicates
from iqloom.llm.components import connected_components
from iqloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
)


@pytest.fixture(scope="module")
def permutation():
    return minhash.circulant_permutation(256, seed=1)


def test_signature_holds_minimum_for_each_circular_shift(permutation):
    universe = np.arange(minhash.UNIVERSE_SIZE)
    first_perm = minhash.permute_elements(universe)
    second_perm = permutation[: minhash.UNIVERSE_SIZE]
    assert np.array_equal(np.sort(first_perm), universe) and np.array_equal(
        np.sort(second_perm), universe
    )
    random_elements = np.random.default_rng(0).integers(
        minhash.UNIVERSE_SIZE, size=3000
    )
    wraparound_elements = np.array([first_perm.argmax()])
    for elements in (random_elements, wraparound_elements):
        [signature] = minhash.compute_signatures(
            [elements.astype(np.uint64) << (64 - minhash.UNIVERSE_BITS)], permutation
        )
        assert signature.tolist() == [
            second_perm[(first_perm[elements] + k) % minhash.UNIVERSE_SIZE].min()
            for k in range(256)
        ]


def test_signature_agreement_estimates_jaccard_similarity(permutation):
    unions = np.random.default_rng(2).integers(2**64, size=(200, 100), dtype=np.uint64)
    left, right = (
        minhash.compute_signatures(list(sets), permutation)
        for sets in (unions[:, :90], unions[:, 10:])
    )
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.01)
    rows_per_band = minhash.choose_rows_per_band(256, 0.8, 1e-5)
    assert (
        (
            minhash.band_keys(left, rows_per_band)
            == minhash.band_keys(right, rows_per_band)
        )
        .any(axis=1)
        .all()
    )


def make_near_duplicate_texts() -> dict[int, str]:
    """Build exact duplicates, near-threshold variants, an edit chain with dissimilar ends, and shared boilerplate."""
    original = prose(1, 150)
    boilerplate = prose(2, 100)
    chain = [prose(3, 120)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 2, step))
    variants = [apply_random_edits(original, 1 + n % 9, n) for n in range(90)]
    texts = [
        *[original] * 120,
        original.upper().replace(" ", "\t "),
        *variants,
        *(
            apply_random_edits(text, 1, 1000 + n)
            for n, text in enumerate(variants[::2])
        ),
        *chain,
        *(f"{boilerplate} {prose(100 + n, 5 + n)}" for n in range(50)),
        *("a b", "A  B", "a", "a b c", "É b", "é b", "a\xa0b"),
    ]
    return dict(zip(Random(0).sample(range(10**6), len(texts)), texts))


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 85, block_documents=8),
        SimilarityConfig(3, 85, block_shingles=2000),
    ],
    ids=["whole circles", "few documents per block", "few shingles per block"],
)
def test_components_match_all_pairs_comparison(spark, likeness):
    texts = make_near_duplicate_texts()
    shingle_size = likeness.shingle_words
    roots = brute_force.duplicate_components(texts, shingle_size, likeness.percent)
    expected = [
        (n, len(brute_force.shingles(text, shingle_size)), roots[n], roots[n] == n)
        for n, text in texts.items()
    ]
    components_df = near_duplicate_components(
        documents(spark, texts.items()).repartition(3), likeness
    )
    assert sorted(components_df.collect()) == sorted(expected)


def test_many_near_misses_avoid_all_pairs_comparison(spark):
    original = prose(1, 200)
    texts = [
        original,
        *(apply_random_edits(original, 1 if n % 2 else 9, n) for n in range(1500)),
    ]
    assignment_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.selectExpr("explode(seats)").count())
        return original_compare(assignments_df, *args)

    with patch.object(near_duplicates, "_compare", compare_spy):
        components_df = near_duplicate_components(
            documents(spark, enumerate(texts)),
            SimilarityConfig(3, 85, block_documents=20),
        )
    assert (
        components_df.filter("component_id = 0").count()
        == components_df.filter("kept").count()
        == 751
    )
    assert assignment_counts[1] <= len(texts)


def test_comparison_cost_scales_subquadratically_on_templated_pages(spark):
    def measure_cost(n_pages: int) -> np.ndarray:
        """Count the texts and pairs compared. Pages are near-duplicates if at least three of their eight fields match."""
        fields = np.random.default_rng(n_pages).integers(30, size=(n_pages, 8))
        texts = [
            " ".join(
                f"w{n}-{row[n // 25]}" if n % 25 == 9 else f"w{n}" for n in range(200)
            )
            for row in fields
        ]
        edges = (
            (a, b)
            for a, row in enumerate(fields)
            for b in np.flatnonzero((fields[:a] == row).sum(axis=1) >= 3)
        )
        costs = []
        original_compare = near_duplicates._compare

        def compare_spy(assignments_df, *args):
            tiles = assignments_df.selectExpr("circle", "inline(seats)").groupBy(
                "circle", "tile"
            )
            sizes_df = tiles.agg(
                count("*").alias("texts"),
                (count_if("asks") * count_if("answers")).alias("pairs"),
            )
            costs.append(
                sizes_df.selectExpr(
                    "coalesce(sum(texts), 0)", "coalesce(sum(pairs), 0)"
                ).first()
            )
            return original_compare(assignments_df, *args)

        with patch.object(near_duplicates, "_compare", compare_spy):
            components_df = near_duplicate_components(
                documents(spark, enumerate(texts)).repartition(8),
                SimilarityConfig(3, 85),
            )
        roots = brute_force.smallest_linked(range(n_pages), edges)
        assert dict(components_df.select("doc_id", "component_id").collect()) == roots
        return np.sum(costs, axis=0)

    assert (measure_cost(10_000) <= 6 * measure_cost(2_500)).all()


def test_merges_components_across_tasks(spark):
    nodes = Random(1).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], leaf) for leaf in nodes[62:190]),
        (nodes[199], nodes[199]),
    ]
    roots = brute_force.smallest_linked(nodes, edges)
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, root long"), task_links=70
    )
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_edge_case_documents(odd_documents):
    expected = [
        (n, len(brute_force.shingles(text, 5)), 6 if n == 7 else n, n not in (7, None))
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_by_id(
        near_duplicate_components(odd_documents).collect()
    ) == collect_sorted_by_id(expected)


def test_keeps_unrelated_texts_with_same_id(spark):
    rows = [(1, prose(1, 50), None), (1, prose(2, 50), None)]
    assert sorted(drop_near_duplicates(documents(spark, rows * 2)).collect()) == sorted(
        rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
