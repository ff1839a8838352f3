"""Tests for product quantization against arbitrary-precision integers, including where doubles would round."""

import numpy as np
import pytest

from iqloom.llm import queries
from iqloom.llm.exact_products import dot_products, nearest_entries
from iqloom.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks
from tests.llm import brute_force

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, rows):
    return spark.createDataFrame(
        [(*row, None)[:3] for row in rows],
        "vec_id long, embedding array<float>, label int",
    )


@pytest.mark.parametrize(
    "left_bits, right_bits, width",
    [(10, 10, 16), (29, 29, 16), (55, 4, 7), (25, 25, 3000)],
)
def test_dot_products_are_exact(left_bits, right_bits, width):
    rng = np.random.default_rng(width)
    left, right = (
        rng.integers(-(2**bits), 2**bits, (9, width))
        for bits in (left_bits, right_bits)
    )
    left[0], right[0], left[1] = 2**left_bits - 1, 2**right_bits - 1, -(2**left_bits)
    assert (
        dot_products(left, right).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


def test_nearest_centroid_is_exact_beyond_double_precision_and_breaks_ties_by_index():
    point = np.full((1, 4), 2**29 + 1)
    centroids = point + np.array([[1, 1, 0, 0], [0, 0, 0, -1], [0, 1, 0, 0]])
    assert [result.tolist() for result in nearest_entries(point, centroids)] == [
        [1],
        [1],
    ]


@pytest.mark.parametrize(
    "spread", [0.002, 0.5, 300_000], ids=["many ties", "one limb", "two limbs"]
)
def test_codes_match_brute_force_regardless_of_partitioning(spark, spread):
    vectors = (
        np.random.default_rng(0)
        .uniform(-spread, spread, (1500, 8))
        .astype(np.float32)
        .tolist()
    )
    codes, errors, centroids = brute_force.product_quantize(vectors, 4, 20, 3)
    for num_partitions in (1, 5):
        df = embeddings(spark, list(enumerate(vectors))[::-1]).repartition(
            num_partitions
        )
        codebooks = fit_codebooks(df, size=20, rounds=3)
        assert codebooks.entries.tolist() == centroids
        encoded_df = encode_vectors(df, codebooks).select("vec_id", "code", "error")
        assert sorted(encoded_df.collect()) == list(zip(range(1500), codes, errors))


def test_error_is_squared_distance_to_decoded_vector(spark):
    df = embeddings(
        spark, enumerate(np.random.default_rng(1).normal(size=(200, 12)).tolist())
    )
    codebooks = fit_codebooks(df, parts=3, size=16, rounds=1)
    for row in decode_vectors(encode_vectors(df, codebooks), codebooks).collect():
        assert (
            (
                np.floor(np.multiply(row.embedding, 1024))
                - np.multiply(row.decoded, 1024)
            )
            ** 2
        ).sum() == row.error


def test_pads_short_vectors_and_drops_invalid_vectors(spark):
    valid_rows = [
        (1, [-0.0001, 2.0, 3.0, 4.0, 5.0]),
        (2, []),
        *[(3, [0.5, 0.25])] * 2,
        (3, [0.75]),
        (None, [9.0] * 5),
    ]
    invalid_rows = [
        (-1, None),
        (-2, [1.0, None]),
        (-3, [NAN] * 9),
        (-4, [INFINITY]),
        (-5, [1.0, -INFINITY]),
    ]
    df = embeddings(spark, invalid_rows + valid_rows).selectExpr(
        "*", "'extra' AS code", "'extra' AS error", "1 AS slot"
    )
    padded = [
        np.pad(np.float32(vector), (0, 8 - len(vector))).tolist()
        for _, vector in valid_rows
    ]
    codes, errors, _ = brute_force.product_quantize(padded, 4, 4, 4)
    encoded_df = encode_vectors(df, fit_codebooks(df, size=4)).select(
        "vec_id", "code", "error", "slot"
    )
    assert encoded_df.collect() == [
        (row[0], code, error, 1) for row, code, error in zip(valid_rows, codes, errors)
    ]


def test_null_labels_are_aggregated_as_one_group(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).tolist()
    rows = [(n, vector, n % 3 or None) for n, vector in enumerate(vectors)]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(queries.vector_codes(spark, str(tmp_path)).collect())
    totals = [sum(row.error for row in actual[offset::3]) for offset in range(3)]
    assert [row.label_error for row in actual] == totals * 100 and all(totals)


def test_outlier_points_and_centroids_preserve_exact_distances_and_tie_breaking():
    large_value = 2**31
    centroids = np.array([[large_value + 2], [2], [-(2**100)], [2], [0]], object)
    points = np.array(
        [
            [large_value // 2 + 2],
            [1],
            [large_value],
            [-(2**99)],
            [-(2**99) + 1],
            [2**62],
        ],
        object,
    )
    distances = (points - centroids.T) ** 2
    nearest_indices, min_distances = nearest_entries(points, centroids)
    assert (
        nearest_indices.tolist()
        == distances.argmin(axis=1).tolist()
        == [0, 1, 0, 2, 4, 0]
    )
    assert min_distances.tolist() == distances.min(axis=1).tolist()


@pytest.mark.parametrize("outlier", [2e6, 1e15, 3e38])
def test_encodes_huge_components_with_null_error_only_on_int64_overflow(spark, outlier):
    vectors = np.random.default_rng(3).normal(size=(1200, 8)).astype(np.float32)
    vectors[[2, 700, 701, 702, 1100], [0, 0, 0, 5, 5]] = (
        np.array([1, 0.7, 0.9, -1, 1]) * outlier
    )
    codes, errors, centroids = brute_force.product_quantize(vectors.tolist(), 4, 6, 3)
    df = embeddings(spark, enumerate(vectors.tolist())).coalesce(2)
    codebooks = fit_codebooks(df, size=6, rounds=3)
    assert codebooks.entries.tolist() == centroids and (max(errors) >= 2**63) == (
        outlier > 2e6
    )
    encoded_df = encode_vectors(df, codebooks).select("vec_id", "code", "error")
    assert sorted(encoded_df.collect()) == [
        (n, codes[n], e if e < 2**63 else None) for n, e in enumerate(errors)
    ]


def test_label_error_is_null_when_any_row_error_overflows_int64(spark, tmp_path):
    rows = [(n, [n / 8] * 4, n % 2) for n in range(256)] + [
        (256, [1e30] * 4, 1),
        (257, [2e30] * 4, 1),
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(queries.vector_codes(spark, str(tmp_path)).collect())
    assert [row.vec_id for row in actual if row.error is None] == [256, 257]
    assert [row.label_error for row in actual[:2]] == [
        sum(row.error for row in actual[:256:2]),
        None,
    ]


@pytest.mark.parametrize(
    "rows, codes", [([], []), ([(1, None)], []), ([(1, [])], [(bytes(4), 0)])]
)
def test_handles_empty_input_and_null_or_empty_vectors(spark, rows, codes):
    df = embeddings(spark, rows)
    assert (
        encode_vectors(df, fit_codebooks(df)).select("code", "error").collect() == codes
    )
