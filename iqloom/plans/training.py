"""Queries that profile and prepare training data and train models on it. Models are always trained from scratch."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from iqloom.constants import (
    BIT_PROFILE,
    CAPTURE_KEY,
    IQ_PROFILE,
    LABEL,
    ROW_KEY,
    SCHEME_NAMES,
    VOTE_COLUMNS,
)
from iqloom.jobs import features
from iqloom.jobs.training import train_and_evaluate, train_and_save
from iqloom.ml import dataset, validation
from iqloom.ml.dataset import has_finite_inputs, filter_splits, is_trainable, with_split
from iqloom.ml.ensemble import PREDICTION_COLUMN
from iqloom.ml.learners import GradientBoosting, KernelSvm, Learner, RandomForest
from iqloom.ml.store import ModelStore
from iqloom.operators import profiles
from iqloom.operators.evaluation import class_scores
from iqloom.operators.features import bit_features, iq_features
from iqloom.sources.feature_csv import LINE_KEY
from iqloom.sources.inputs import Inputs
from iqloom.sources.workspace import materialize, new_run_folder


def feature_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each feature per scheme, to show which ones separate the schemes and which have missing values."""
    return profiles.feature_profile(Inputs(spark, folder).read("feature_rows"))


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of each feature per scheme, to show where the schemes overlap."""
    return profiles.feature_quantiles(Inputs(spark, folder).read("feature_rows"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble the nine features of each complete row in model input order, and index its label."""
    inputs = Inputs(spark, folder)
    return dataset.assemble_features(
        inputs.read("feature_rows"), ROW_KEY, inputs.catalogue
    )


def normalize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a standardised copy of the training table, saving its means and standard deviations with it."""
    features_df = Inputs(spark, folder).read("feature_rows").drop("ber", "throughput")
    return features.normalize_features(features_df, new_run_folder(spark, "normalize"))


def kernel_feature_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each complete row to a 512-dimensional vector whose dot products approximate the Gaussian kernel."""
    features_df = Inputs(spark, folder).read("feature_rows")
    return features.map_to_kernel_space(
        features_df, new_run_folder(spark, "kernel")
    ).select(*ROW_KEY, "mapped")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Split the trainable rows deterministically into train and test sets of exact sizes."""
    return _load_split_rows(spark, folder).select(*ROW_KEY, LABEL, "split")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest on the train split, save it, and return its predictions for both splits."""
    return _fit_and_score(spark, folder, RandomForest())


def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a gradient boosting model on the train split, save it, and return its predictions for both splits."""
    return _fit_and_score(spark, folder, GradientBoosting())


def fit_kernel_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Gaussian-kernel SVM on the train split, save it, and return its predictions for both splits."""
    return _fit_and_score(spark, folder, KernelSvm())


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's stratified five-fold accuracy on the train split, with mean and standard deviation."""
    return validation.cross_validate(
        filter_splits(_load_split_rows(spark, folder), "train"), ROW_KEY
    )


def boosting_stage_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return train and test accuracy after each boosting stage, to show whether 100 stages are too few or too many."""
    return validation.boosting_stage_curve(_load_split_rows(spark, folder), ROW_KEY)


def model_store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload an ensemble, then return its votes and whether they match those of the original."""
    output_dir = new_run_folder(spark, "store")
    fitted = train_and_save(
        _load_split_rows(spark, folder), ROW_KEY, IQ_PROFILE, output_dir
    )
    loaded = ModelStore(spark, f"{output_dir}/models").load()
    fitted_votes_df = fitted.score(
        Inputs(spark, folder).read("feature_rows"), IQ_PROFILE
    )
    comparison_df = loaded.score(
        fitted_votes_df.withColumnsRenamed(
            {vote: f"fitted_{vote}" for vote in VOTE_COLUMNS}
        ),
        IQ_PROFILE,
    )
    votes_match = reduce(
        and_, (col(vote).eqNullSafe(col(f"fitted_{vote}")) for vote in VOTE_COLUMNS)
    )
    return comparison_df.select(
        *ROW_KEY,
        has_finite_inputs().alias("scored"),
        *VOTE_COLUMNS,
        PREDICTION_COLUMN,
        votes_match.alias("same_as_fitted"),
    )


def train_evaluate_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, cross-validate and test an ensemble on feature CSV lines, and return the votes per line."""
    output_dir = new_run_folder(spark, "train")
    lines_df = features.load_feature_lines(
        Inputs(spark, folder).read("feature_lines"), output_dir
    )
    predictions_df = train_and_evaluate(
        lines_df.filter("valid").drop("valid"), LINE_KEY, IQ_PROFILE, output_dir
    )
    return predictions_df.select(
        *LINE_KEY, LABEL, "split", *VOTE_COLUMNS, PREDICTION_COLUMN
    )


def train_on_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Train an ensemble directly on raw captures and return its blind test metrics per scheme."""
    features_df = materialize(
        iq_features(Inputs(spark, folder).read("captures"), LABEL).filter(
            is_trainable()
        )
    )
    split_df = with_split(features_df, CAPTURE_KEY)
    ensemble = train_and_save(
        split_df, CAPTURE_KEY, IQ_PROFILE, new_run_folder(spark, "train-captures")
    )
    scores_df = class_scores(
        ensemble.score(filter_splits(split_df, "test"), IQ_PROFILE),
        PREDICTION_COLUMN,
        SCHEME_NAMES,
    )
    class_counts_df = features_df.groupBy(col(LABEL).alias("scheme")).count()
    n_captures = coalesce("count", lit(0)).alias("n_captures")
    return scores_df.join(class_counts_df, "scheme", "left").select(
        "scheme", n_captures, *scores_df.drop("scheme").columns
    )


def train_on_bit_features(
    spark: SparkSession, folder: str, serve_raw: bool = True
) -> DataFrame:
    """Train an ensemble on demodulated bits and true SNR, and return its votes per capture and `served_profile`.

    The `bits` rows leak the label, because it selects the demodulator. With `serve_raw`, the same models
    also score raw-sample features, and the `iq` rows show the cost of that training-serving skew.
    """
    inputs = Inputs(spark, folder)
    features_df = materialize(
        bit_features(inputs.read("captures"), inputs.receiver, "snr_db", LABEL)
    )
    split_df = with_split(features_df, CAPTURE_KEY, inputs.catalogue.names)
    ensemble = train_and_save(
        split_df, CAPTURE_KEY, BIT_PROFILE, new_run_folder(spark, "train-bits")
    )
    features_by_profile = {BIT_PROFILE: split_df}
    if serve_raw:
        ensemble = ensemble.for_any_profile()
        assignments_df = split_df.select(*CAPTURE_KEY, LABEL, "split")
        features_by_profile[IQ_PROFILE] = iq_features(inputs.read("captures")).join(
            assignments_df, list(CAPTURE_KEY)
        )
    scored_dfs = (
        ensemble.score(df, profile).select(
            *CAPTURE_KEY,
            lit(profile).alias("served_profile"),
            LABEL,
            "split",
            *VOTE_COLUMNS,
            PREDICTION_COLUMN,
        )
        for profile, df in features_by_profile.items()
    )
    return reduce(DataFrame.union, scored_dfs)


def _load_split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return with_split(
        Inputs(spark, folder).read("feature_rows").filter(is_trainable()), ROW_KEY
    )


def _fit_and_score(spark: SparkSession, folder: str, learner: Learner) -> DataFrame:
    split_df = _load_split_rows(spark, folder)
    model = train_and_save(
        split_df, ROW_KEY, IQ_PROFILE, new_run_folder(spark, "fit"), [learner]
    )
    return model.score(split_df, IQ_PROFILE).select(
        *ROW_KEY, LABEL, "split", learner.column
    )
