"""Test the ML pipeline: feature scaling, the kernel map, the model store, profiles and training job outputs."""

import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, length, spark_partition_id

from iqloom.constants import (
    FEATURE_TABLE_COLUMNS,
    LABEL,
    MODEL_COLUMNS,
    MODEL_INPUTS,
    SCHEME_NAMES,
    VOTE_COLUMNS,
)
from iqloom.jobs import features
from iqloom.jobs.training import Training, train_and_evaluate
from iqloom.ml.dataset import has_finite_inputs, filter_splits, is_trainable, with_split
from iqloom.ml.ensemble import PREDICTION_COLUMN, Ensemble
from iqloom.ml.learners import VECTOR, GradientBoosting, KernelSvm, input_vector
from iqloom.ml.scaling import KernelMap, ScalerStats
from iqloom.ml.validation import boosting_stage_curve, cross_validate
from iqloom.operators.evaluation import accuracy_aggregates
from iqloom.plans import training
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from iqloom.sources.versions import VersionLog
from tests import one_core
from tests.learnable import SMALL_LEARNERS
from tests.support import assert_same_rows, write_folder

KEY = ["row_id"]
TREE_LEARNERS = SMALL_LEARNERS[:2]


@pytest.fixture(scope="module")
def rows(spark, learnable_folder):
    return Inputs(spark, learnable_folder).read("feature_rows")


@pytest.fixture(scope="module")
def mislabelled(rows):
    """Return rows with label noise, so that no model fits perfectly and predictions differ between models."""
    return with_split(
        rows.withColumn(LABEL, expr(f"if(row_id % 4 = 0, 'QPSK', {LABEL})")), KEY
    )


@pytest.fixture(scope="module")
def trained(rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    train_and_evaluate(rows, KEY, "iq", output_dir, Training(SMALL_LEARNERS, n_folds=2))
    return output_dir


@pytest.mark.parametrize("tables", ["awkward_folder", "learnable_folder"])
def test_kernel_map_approximates_gaussian_kernel(spark, request, tables):
    folder = request.getfixturevalue(tables)
    normalized = sorted(training.normalize_features(spark, folder).collect())
    mapped = sorted(training.kernel_feature_map(spark, folder).collect())
    assert [row.row_id for row in mapped] == [row.row_id for row in normalized]
    x = np.array([row[1:10] for row in normalized])
    z = np.array([row.mapped for row in mapped])
    exact_kernel = np.exp(-np.square(x[:, None] - x).sum(axis=2) / 9)
    assert z.shape[1] == 512
    assert np.sqrt(np.mean((z @ z.T - exact_kernel) ** 2)) < 0.06


def test_saved_scaler_and_kernel_map_reproduce_job_output(spark, rows, tmp_path):
    finite_df = rows.filter(has_finite_inputs())
    normalized_df = features.normalize_features(rows, tmp_path)
    scaler = ScalerStats(
        **Table(spark, tmp_path / "normalized").properties()["scaling"]
    )
    assert_same_rows(
        scaler.apply(finite_df).toArrow(), normalized_df.toArrow(), tolerance=0
    )
    mapped_df = features.map_to_kernel_space(rows, tmp_path)
    kernel = KernelMap.from_dict(VersionLog(spark, tmp_path / "kernel_map").record())
    assert_same_rows(
        finite_df.withColumn("mapped", kernel.apply(array(*MODEL_INPUTS))).toArrow(),
        mapped_df.toArrow(),
    )


def test_training_job_publishes_models_and_evaluation_tables(spark, trained):
    def read_output(name):
        return Table(spark, trained / name).read()

    assert read_output("predictions").columns == [
        *KEY,
        *FEATURE_TABLE_COLUMNS,
        "split",
        *VOTE_COLUMNS,
        PREDICTION_COLUMN,
    ]
    high_accuracy_df = read_output("cross_validation").filter("mean_accuracy > 0.9")
    assert {row.model for row in high_accuracy_df.collect()} == set(MODEL_COLUMNS)
    overall = read_output("test_report").filter("row_label = 'accuracy'").first()
    assert overall.support == 100 and overall.f1 >= 0.95
    [example] = read_output("example").collect()
    assert example.split == "test" and example in read_output("predictions").collect()
    assert {path.name for path in trained.glob("models/v*/*")} == set(MODEL_COLUMNS)


def test_fit_is_independent_of_partitioning_test_labels_and_link_metrics(mislabelled):
    def fit_and_score(df):
        return (
            Ensemble.fit(filter_splits(df, "train"), KEY, "iq", TREE_LEARNERS)
            .score(mislabelled, "iq")
            .toArrow()
        )

    altered_test_labels = expr(f"if(split = 'test', 'BPSK', {LABEL})")
    overrides = {
        LABEL: altered_test_labels,
        "ber": length(LABEL),
        "throughput": F.hash(LABEL),
    }
    assert_same_rows(
        fit_and_score(mislabelled.withColumns(overrides).repartition(5)),
        fit_and_score(mislabelled),
    )


def test_stage_curve_matches_models_trained_with_same_stage_count(mislabelled):
    learner = GradientBoosting(n_stages=12, learning_rate=0.5)
    curve = {
        row.stage: row
        for row in boosting_stage_curve(mislabelled, KEY, learner).collect()
    }
    assert curve[12].train_accuracy > curve[1].train_accuracy
    for stage in (1, 5, 12):
        model = Ensemble.fit(
            filter_splits(mislabelled, "train"),
            KEY,
            "iq",
            [replace(learner, n_stages=stage)],
        )
        scored_df = model.score(filter_splits(mislabelled, "train", "test"), "iq")
        for row in (
            scored_df.groupBy("split").agg(*accuracy_aggregates("gb_pred")).collect()
        ):
            assert curve[stage][f"{row.split}_accuracy"] == row.accuracy


@pytest.mark.parametrize("labels", [["QPSK"], ["16-QAM", "QPSK"]])
def test_models_predict_only_labels_seen_in_training(rows, labels):
    ensemble = Ensemble.fit(
        rows.filter(is_trainable(labels)), KEY, "iq", SMALL_LEARNERS
    )
    scored_df = ensemble.score(rows.filter(has_finite_inputs()), "iq")
    assert {
        vote for row in scored_df.select(*VOTE_COLUMNS).collect() for vote in row
    } == set(labels)


def test_empty_input_returns_no_predictions_and_zero_counts(spark, tmp_path):
    folder = write_folder(tmp_path, {"feature_rows": [], "captures": []})
    for query in (
        training.fit_random_forest,
        training.fit_gradient_boosting,
        training.fit_kernel_svm,
    ):
        assert query(spark, folder).isEmpty()
    scores = sorted(training.train_on_captures(spark, folder).collect())
    assert scores == [(scheme, *[0] * 7) for scheme in sorted(SCHEME_NAMES)]


def test_predictions_are_independent_of_core_count(spark):
    single_core_run = subprocess.run(
        [sys.executable, "-m", "tests.one_core"],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
    )
    assert single_core_run.stdout.split()[
        -1
    ].decode() == one_core.predict_with_random_forest(spark)


def test_kernel_mapped_partitions_do_not_exceed_100_mb(spark, monkeypatch):
    row_counts = []

    def record_partition_sizes(classifier, dataset):
        row_counts.extend(
            n_rows
            for _, n_rows in dataset.groupBy(spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(LinearSVC, "fit", record_partition_sizes)
    feature_exprs = (f"hash(id, '{name}') / 1e9 AS {name}" for name in MODEL_INPUTS)
    KernelSvm().fit(
        spark.range(90_000, numPartitions=1).selectExpr(
            *feature_exprs, f"string(id % 2) AS {LABEL}"
        )
    )
    assert sum(row_counts) == 90_000 and max(row_counts) * 512 * 8 <= 100 << 20


def test_svm_votes_match_mllib_without_returning_kernel_features_to_jvm(
    mislabelled, capsys
):
    usable_df = filter_splits(mislabelled, "train", "test")
    svm = KernelSvm(kernel_size=128).fit(usable_df)
    perturbed_df = usable_df.withColumn(
        "mean", explode(expr("array(mean, mean + 0.1, mean - 0.2, 1e308)"))
    ).coalesce(1)
    votes_df = svm.vote(perturbed_df)
    votes_df.explain()
    assert "fourier_features" not in capsys.readouterr().out
    predictions_df = votes_df.withColumn(VECTOR, input_vector(svm.kernel))
    for model in svm.models:
        predictions_df = model.transform(predictions_df)
    predictions = predictions_df.select("svm_pred", "_answer0", "_answer1").collect()
    assert [row.svm_pred for row in predictions] == [
        svm.labels[[*row[1:], 1].index(1)] for row in predictions
    ]
    assert {row.svm_pred for row in predictions} == set(SCHEME_NAMES)
