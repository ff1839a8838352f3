"""Tests for the training queries, using full-size models evaluated on held-out rows."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from iqloom.constants import MODEL_COLUMNS, SCHEME_NAMES, VOTE_COLUMNS
from iqloom.ml.parallel import run_concurrently
from iqloom.plans import training
from tests.learnable import N_USABLE_CAPTURES, N_USABLE_ROWS

PREDICTION_COLUMN_BY_QUERY = {
    "fit_random_forest": "rf_pred",
    "fit_gradient_boosting": "gb_pred",
    "fit_kernel_svm": "svm_pred",
}
N_TEST_ROWS = math.ceil(0.333 * N_USABLE_ROWS)


@pytest.fixture(scope="module")
def results(spark, learnable_folder):
    """Return the collected rows by query name. Queries run concurrently as fitting mostly waits on Spark jobs."""
    query_names = [
        *PREDICTION_COLUMN_BY_QUERY,
        "split_train_test",
        "boosting_stage_curve",
        "cross_validate",
        "model_store_round_trip",
        "train_evaluate_ensemble",
        "train_on_captures",
        "train_on_bit_features",
    ]

    def run_query(name):
        return getattr(training, name)(spark, learnable_folder).collect()

    return dict(
        zip(
            query_names,
            run_concurrently(spark, (partial(run_query, name) for name in query_names)),
        )
    )


def accuracy(rows, column, split="test"):
    return np.mean(
        [row[column] == row.modulation_type for row in rows if row.split == split]
    )


def assert_majority_vote(row):
    votes = [row[column] for column in VOTE_COLUMNS]
    assert row.predicted_modulation == (
        max(votes, key=votes.count) if len(set(votes)) < 3 else "16-QAM"
    )


@pytest.mark.parametrize("name, column", PREDICTION_COLUMN_BY_QUERY.items())
def test_each_model_classifies_held_out_rows(results, name, column):
    assert sorted(row[:3] for row in results[name]) == sorted(
        results["split_train_test"]
    )
    assert accuracy(results[name], column) >= 0.95


def test_final_boosting_stage_matches_full_model_accuracy(results):
    curve = sorted(results["boosting_stage_curve"])
    assert [row[:3] for row in curve] == [
        (stage, N_USABLE_ROWS - N_TEST_ROWS, N_TEST_ROWS) for stage in range(1, 101)
    ]
    for split in ("train", "test"):
        assert curve[-1][f"{split}_accuracy"] == accuracy(
            results["fit_gradient_boosting"], "gb_pred", split
        )


def test_cross_validation_builds_stratified_folds_from_training_rows_only(results):
    n_train = Counter(
        row.modulation_type
        for row in results["split_train_test"]
        if row.split == "train"
    )
    for model in MODEL_COLUMNS:
        folds = sorted(row for row in results["cross_validate"] if row.model == model)
        assert [row.fold for row in folds] == [0, 1, 2, 3, 4]
        counts = np.array([(row.n_bpsk, row.n_qpsk, row.n_16qam) for row in folds])
        assert counts.sum(axis=0).tolist() == [n_train[name] for name in SCHEME_NAMES]
        assert np.ptp(counts, axis=0).max() <= 1
        scores = [row.n_correct for row in folds] / counts.sum(axis=1)
        assert [row[-3:] for row in folds] == [
            pytest.approx((score, scores.mean(), scores.std())) for score in scores
        ]
        assert scores.mean() >= 0.95


def test_loaded_model_predictions_match_original_and_standalone_models(results):
    rows_by_id = {row.row_id: row for row in results["model_store_round_trip"]}
    assert len(rows_by_id) == N_USABLE_ROWS + 5
    assert {row_id for row_id, row in rows_by_id.items() if not row.scored} == {
        -1,
        -2,
        -3,
    }
    for row in rows_by_id.values():
        assert row.same_as_fitted and all(
            (row[column] in SCHEME_NAMES) == row.scored for column in VOTE_COLUMNS
        )
        assert_majority_vote(row)
    for name, column in PREDICTION_COLUMN_BY_QUERY.items():
        assert all(
            rows_by_id[row.row_id][column] == row[column] for row in results[name]
        )


def test_training_from_csv_lines_predicts_every_valid_line(results):
    rows = results["train_evaluate_ensemble"]
    assert Counter(row.split for row in rows) == {
        "train": N_USABLE_ROWS - N_TEST_ROWS,
        "test": N_TEST_ROWS,
        "none": 4,
    }
    assert sum(row.predicted_modulation is None for row in rows) == 2
    assert accuracy(rows, "predicted_modulation") >= 0.95
    for row in rows:
        assert_majority_vote(row)


def test_training_from_captures_reports_held_out_metrics(results):
    rows = results["train_on_captures"]
    assert {row.scheme: row.n_captures for row in rows} == dict.fromkeys(
        SCHEME_NAMES, N_USABLE_CAPTURES // 3
    )
    assert (
        sum(row.support for row in rows) == sum(row.n_predicted for row in rows) == 80
    )
    assert sum(row.n_correct for row in rows) >= 0.95 * 80
    assert all(
        row.f1 == pytest.approx(2 / (1 / row.precision + 1 / row.recall))
        for row in rows
    )


def test_bit_profile_models_fit_training_rows_but_do_not_transfer_to_iq_features(
    results,
):
    bit_rows, iq_rows = (
        [
            row
            for row in results["train_on_bit_features"]
            if row.served_profile == profile
        ]
        for profile in ("bits", "iq")
    )
    assert sorted((row.capture_id, row.split) for row in bit_rows) == sorted(
        (row.capture_id, row.split) for row in iq_rows
    )
    assert Counter(row.split for row in bit_rows) == {
        "train": 160,
        "test": 80,
        "none": 1,
    }
    assert accuracy(bit_rows, "predicted_modulation", "train") >= 0.9
    assert accuracy(iq_rows, "predicted_modulation", "train") < 0.6
