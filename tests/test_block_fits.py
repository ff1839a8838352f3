"""Tests that block-wise training for large datasets produces the same models as MLlib. All data is synthetic."""

from dataclasses import dataclass
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from iqloom.constants import LABEL, MODEL_INPUTS
from iqloom.ml import boosting, learners, validation
from iqloom.ml.ensemble import fit_members, with_votes
from iqloom.ml.learners import GradientBoosting, KernelSvm, RandomForest
from iqloom.ml.scaling import KernelMap, ScalerStats


def make_noisy_rows(spark, n_rows, num_partitions=3):
    """Generate three overlapping classes, with a constant feature and a low-cardinality feature that includes zero."""
    feature_exprs = (f"hash(id, '{name}') / 2e9 AS {name}" for name in MODEL_INPUTS)
    df = spark.range(n_rows, numPartitions=num_partitions).selectExpr(
        "id", *feature_exprs
    )
    df = df.withColumns({"energy": lit(7.0), "snr_db": F.round(2 * col("snr_db"))})
    score_expr = "mean + variance * skewness + snr_db / 5 + hash(id) / 2e9"
    return df.withColumn(
        LABEL,
        expr(
            f"CASE WHEN {score_expr} < -0.4 THEN 'a' WHEN {score_expr} < 0.4 THEN 'b' ELSE 'c' END"
        ),
    )


def votes(df, members):
    return (
        with_votes(df, members).select(*(member.column for member in members)).collect()
    )


def test_block_boosting_matches_mllib_across_tasks_and_checkpoints(spark, monkeypatch):
    df = make_noisy_rows(spark, 3_000)
    learner = GradientBoosting(n_stages=4, learning_rate=0.3, max_depth=3)
    expected = learner.fit(df)
    monkeypatch.setattr(learners, "MANY_ROWS", 0)
    monkeypatch.setattr(boosting, "TASK_ROWS", 700)
    monkeypatch.setattr(boosting, "CHECKPOINT_STAGES", 2)
    actual = learner.fit(df)
    assert votes(df, [actual]) == votes(df, [expected])
    for model, mllib_model in zip(actual.models, expected.models, strict=True):
        assert (model.totalNumNodes, model.treeWeights) == (
            mllib_model.totalNumNodes,
            mllib_model.treeWeights,
        )
        assert model.featureImportances.toArray() == pytest.approx(
            mllib_model.featureImportances.toArray(), abs=1e-9
        )


@pytest.mark.parametrize("constant", [False, True])
def test_block_svm_matches_mllib_coefficients(spark, monkeypatch, constant):
    df = make_noisy_rows(spark, 1_000, 1)
    learner = KernelSvm(kernel_size=64)
    if constant:
        df = df.withColumns(dict.fromkeys(MODEL_INPUTS, lit(0.3))).withColumn(
            LABEL, expr("string(id < 300)")
        )
    expected = learner.fit(df)
    monkeypatch.setattr(learners, "MANY_ROWS", 0)
    actual = learner.fit(df)
    assert votes(df, [actual]) == votes(df, [expected])
    for model, mllib_model in zip(actual.models, expected.models, strict=True):
        assert [*model.coefficients, model.intercept] == pytest.approx(
            [*mllib_model.coefficients, mllib_model.intercept], abs=1e-6
        )


@pytest.mark.parametrize("spread", [1e-3, 1, 1e4, 1e45])
def test_estimated_dot_products_stay_within_error_bound(spread):
    rng = np.random.default_rng(5)
    kernel = KernelMap(
        ScalerStats([1e6] * 9, [0.0] + [2.0] * 8), rng.normal(size=(9, 256)).tolist()
    )
    features = rng.normal(1e6, spread, (1_200, 9))
    weights = rng.normal(0, 3, 512)
    estimate, error_bound = kernel.estimate_products(features, weights)
    assert not (
        np.abs(estimate - np.vstack(list(kernel.map_slices(features))) @ weights)
        > error_bound
    ).any()
    assert spread > 1 or (np.isfinite(estimate).all() and error_bound.max() < 0.01)


def test_unsupported_params_fall_back_to_mllib(spark):
    @dataclass(frozen=True)
    class Subsampled(GradientBoosting):
        def classifier(self, n_rows):
            return super().classifier(n_rows).setSubsamplingRate(0.5)

    assert GradientBoosting().uses_blocks(10**6) and not Subsampled().uses_blocks(10**6)


def test_caching_node_ids_does_not_change_random_forest(spark):
    @dataclass(frozen=True)
    class Uncached(RandomForest):
        def classifier(self, n_rows):
            return super().classifier(n_rows).setCacheNodeIds(False)

    forests = fit_members(
        make_noisy_rows(spark, 2_000), [RandomForest(n_trees=5), Uncached(n_trees=5)]
    )
    cached, uncached = (forest.models[0] for forest in forests)
    assert cached.getCacheNodeIds()
    assert (
        cached.toDebugString.splitlines()[1:] == uncached.toDebugString.splitlines()[1:]
    )


def test_large_folds_are_fitted_concurrently_with_unchanged_scores(spark, monkeypatch):
    def compute_cv_scores():
        estimators = [GradientBoosting(n_stages=2, max_depth=2)]
        return sorted(
            row[:-2]
            for row in validation.cross_validate(
                df, ["id"], estimators, 3, ["a", "b"]
            ).collect()
        )

    def fit_after_barrier(*args):
        barrier.wait()
        return original_fit(*args)

    df = make_noisy_rows(spark, 1_500).filter(col(LABEL) != "c")
    original_fit = boosting.fit
    barrier_releases = []
    expected = compute_cv_scores()
    barrier = Barrier(3, lambda: barrier_releases.append(True), timeout=120)
    monkeypatch.setattr(learners, "MANY_ROWS", 0)
    monkeypatch.setattr(validation, "task_count", lambda _: 10_000)
    monkeypatch.setattr(boosting, "fit", fit_after_barrier)
    assert compute_cv_scores() == expected and barrier_releases == [True]
