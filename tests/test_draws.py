"""Tests that random noise, splits, folds and samples are deterministic regardless of partitioning and row order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from iqloom.constants import LABEL, SCHEME_NAMES
from iqloom.operators import sampling
from iqloom.operators.captures import add_noise, truncate_samples
from iqloom.plans import captures, captures_sql, training, training_sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def steady_captures(spark):
    return spark.range(400).selectExpr(
        "string(id) capture_id", "array_repeat(3F, 250) i", "array_repeat(-1F, 250) q"
    )


def test_added_noise_is_white_gaussian_with_uniformly_distributed_snr(steady_captures):
    rows = add_noise(steady_captures).collect()
    snr = np.array([row.added_snr_db for row in rows])
    noise_std = 10 ** (-snr[:, None] / 20) / math.sqrt(2)
    i = (np.array([row.noisy_i for row in rows]) - 3) / noise_std
    q = (np.array([row.noisy_q for row in rows]) + 1) / noise_std
    iq = np.stack([i, q])
    tolerance = 6 / math.sqrt(iq.size)
    assert 0 <= snr.min() < 1 and 39 < snr.max() < 40
    assert abs(snr.mean() - 20) < 60 / math.sqrt(len(snr))
    assert abs(iq.mean()) < tolerance and abs(iq.var() - 1) < tolerance
    assert (iq**4).mean() == pytest.approx(3, abs=0.1)
    for product in (i * q, iq[..., 1:] * iq[..., :-1], i[1:] * i[:-1]):
        assert abs(product.mean()) < tolerance


def test_noise_depends_only_on_seed_capture_id_and_sample_index(steady_captures):
    baseline_by_id = {
        row.capture_id: row for row in add_noise(steady_captures).collect()
    }
    subset_df = truncate_samples(
        steady_captures.filter("capture_id LIKE '%7'"), 10
    ).repartition(3)
    for row in add_noise(subset_df.union(subset_df)).collect():
        assert row.added_snr_db == baseline_by_id[row.capture_id].added_snr_db
        assert row.noisy_q == baseline_by_id[row.capture_id].noisy_q[:10]
    reseeded = add_noise(subset_df, seed=1).first()
    assert reseeded.noisy_i != baseline_by_id[reseeded.capture_id].noisy_i[:10]


def test_add_noise_returns_one_full_length_row_per_valid_capture(spark, awkward_folder):
    noisy_df = captures.add_noise(spark, awkward_folder).selectExpr(
        "capture_id", "size(noisy_i) AS n_samples"
    )
    assert_same_rows(
        noisy_df.toArrow(),
        run_sql(awkward_folder, captures_sql.POWER_ENERGY).select(noisy_df.columns),
    )


@pytest.mark.parametrize(
    "n_rows, n_test",
    [(0, 0), (1, 1), (3, 1), (1000, 333), (1500, 500), (200_001, 66_601)],
)
def test_splits_have_exact_sizes(spark, n_rows, n_test):
    split_df = sampling.split_train_test(
        spark.range(-9, n_rows), ["id"], col("id") >= 0
    )
    sizes = Counter(dict(split_df.groupBy("split").count().collect()))
    assert sizes == Counter(test=n_test, train=n_rows - n_test, none=9)


def test_split_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "string(id div 2000) AS file", "id % 2000 AS line"
    )

    def collect_test_rows(input_df):
        return set(
            sampling.split_train_test(input_df, ["file", "line"], lit(True))
            .filter("split = 'test'")
            .collect()
        )

    test_rows = collect_test_rows(df)
    assert test_rows == collect_test_rows(
        df.repartition(7).sortWithinPartitions(desc("line"))
    )
    for count in Counter(row.file for row in test_rows).values():
        assert abs(count / 2000 - 0.333) < 3 / math.sqrt(2000)


def test_split_contains_exactly_the_valid_labelled_rows(spark, awkward_folder):
    split_df = training.split_train_test(spark, awkward_folder)
    labelled_sql = f"SELECT row_id, {LABEL} FROM ({training_sql.ASSEMBLE_FEATURES}) WHERE label_idx IS NOT NULL"
    expected = run_sql(awkward_folder, labelled_sql)
    assert_same_rows(split_df.drop("split").toArrow(), expected)
    assert split_df.filter("split = 'test'").count() == math.ceil(
        0.333 * expected.num_rows
    )


@pytest.mark.parametrize("sizes", [(1003, 17, 5), (2, 1, 0)])
def test_folds_are_stratified(spark, sizes):
    labels = [label for label, size in zip(SCHEME_NAMES, sizes) for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(labels)), ["id", LABEL])
    counts = Counter(
        (row[LABEL], row.fold)
        for row in sampling.assign_folds(df, ["id"], SCHEME_NAMES, 5).collect()
    )
    for label, size in zip(SCHEME_NAMES, sizes):
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1
