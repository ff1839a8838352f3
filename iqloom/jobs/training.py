"""Jobs that train, save and evaluate an ensemble from a feature table."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from iqloom import __version__
from iqloom.constants import IQ_PROFILE, ROW_KEY, SCHEME_NAMES
from iqloom.ml.dataset import filter_splits, with_split
from iqloom.ml.ensemble import PREDICTION_COLUMN, Ensemble
from iqloom.ml.learners import DEFAULT_LEARNERS, Learner
from iqloom.ml.parallel import run_concurrently
from iqloom.ml.store import ModelStore
from iqloom.ml.validation import N_FOLDS, cross_validate
from iqloom.operators.evaluation import classification_report
from iqloom.operators.sampling import sample_one_row
from iqloom.sources.inputs import Inputs
from iqloom.sources.table import Table
from iqloom.sources.workspace import get_shared_folder


@dataclass(frozen=True)
class Training:
    """Learners and class labels to use for training. Set `n_folds` to 0 to disable cross-validation."""

    learners: Sequence[Learner] = DEFAULT_LEARNERS
    labels: Sequence[str] = SCHEME_NAMES
    n_folds: int = N_FOLDS


def train_and_save(
    split_rows: DataFrame,
    key: Sequence[str],
    profile: str,
    output: str,
    learners: Sequence[Learner] = DEFAULT_LEARNERS,
) -> Ensemble:
    """Fit the learners on the train split and save the ensemble to `models`.

    If the train split is empty, nothing is saved and all votes are null. This is an error only if `models` already
    contains an ensemble, which would be mistaken for the new one.
    """
    ensemble = Ensemble.fit(filter_splits(split_rows, "train"), key, profile, learners)
    store = ModelStore(split_rows.sparkSession, f"{output}/models")
    if ensemble.has_learnt or store.exists():
        store.save(ensemble)
    else:
        logging.getLogger(__name__).warning(
            "there are no usable rows to train on, so no models are saved"
        )
    return ensemble


def load_or_train_ensemble(inputs: Inputs) -> Ensemble:
    """Load the cached ensemble for the input `feature_rows`, training and saving it on first use.

    The cache is stored in the shared folder and keyed on the table's files and the model settings, so changing
    either triggers retraining.
    """

    def train() -> Ensemble:
        return Ensemble.fit(
            filter_splits(with_split(inputs.read("feature_rows"), ROW_KEY), "train"),
            ROW_KEY,
            IQ_PROFILE,
        )

    cache_key = repr(
        (inputs.fingerprint("feature_rows"), DEFAULT_LEARNERS, __version__)
    )
    path = f"{get_shared_folder(inputs.spark)}/iqloom/models-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
    return ModelStore(inputs.spark, path).load_or_train(train)


def train_and_evaluate(
    features: DataFrame,
    key: Sequence[str],
    profile: str,
    output: str,
    config: Training = Training(),
) -> DataFrame:
    """Split a feature table into train and test sets, fit and evaluate an ensemble, and return its predictions.

    Saves `models` and writes these CSV tables: `predictions` for every row, tagged with its split;
    `cross_validation` on the train split; `test_report`, with the ensemble's accuracy and per-class metrics;
    and `example`, a single test row.
    """
    spark = features.sparkSession
    split_rows = with_split(features, key, config.labels)

    def write_csv(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{output}/{name}").replace(
            df, "csv", properties={"profile": profile}
        )

    def run_cross_validation() -> None:
        if config.n_folds:
            scores = cross_validate(
                filter_splits(split_rows, "train"),
                key,
                config.learners,
                config.n_folds,
                config.labels,
            )
            write_csv("cross_validation", scores)

    def train_and_test() -> DataFrame:
        ensemble = train_and_save(split_rows, key, profile, output, config.learners)
        predictions = write_csv("predictions", ensemble.score(split_rows, profile))
        test_predictions = filter_splits(predictions, "test")
        write_csv(
            "test_report",
            classification_report(test_predictions, PREDICTION_COLUMN, config.labels),
        )
        write_csv("example", sample_one_row(test_predictions, key))
        return predictions

    return run_concurrently(spark, [train_and_test, run_cross_validation])[0]
