"""Model validation on held-out data."""

import re
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
)

from iqloom.catalogue import Catalogue
from iqloom.constants import (
    FEATURE_WINDOW,
    IQ_PROFILE,
    LABEL,
    MODEL_INPUTS,
    SCHEME_NAMES,
)
from iqloom.functions.arrays import label_index
from iqloom.functions.arrow import as_list_array, as_matrix
from iqloom.functions.draws import with_gaussian_noise
from iqloom.functions.names import scheme_column_name
from iqloom.ml.dataset import filter_splits, laid_out, task_count
from iqloom.ml.ensemble import PREDICTION_COLUMN, Ensemble, with_votes
from iqloom.ml.learners import (
    DEFAULT_LEARNERS,
    VECTOR,
    GradientBoosting,
    Learner,
    EnsembleMember,
    input_vector,
)
from iqloom.ml.parallel import run_concurrently
from iqloom.operators.captures import (
    truncate_samples,
    filter_labelled,
    deduplicate_captures,
)
from iqloom.operators.evaluation import (
    accuracy_aggregates,
    unpivot_predictions,
    with_empty_groups,
)
from iqloom.operators.features import with_iq_features
from iqloom.operators.sampling import assign_folds
from iqloom.session import limit_arrow_batch_size
from iqloom.sources.workspace import materialize

N_FOLDS = 5

# Block-based fits cache little data and mostly idle between passes, so run several at once to saturate the cluster.
BLOCK_FITS_AT_ONCE = 5


def cross_validate(
    train: DataFrame,
    key: Sequence[str],
    learners: Sequence[Learner] = DEFAULT_LEARNERS,
    n_folds: int = N_FOLDS,
    labels: Sequence[str] = SCHEME_NAMES,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return one row per model and fold.

    Each fold is scored by a model fitted on the other folds, including its feature scaling. Each row contains
    the fold's label counts, `n_correct` and `accuracy`, plus the model's `mean_accuracy` and population
    `std_accuracy` over the non-empty folds.
    """
    spark = train.sparkSession
    model_cols = {learner.name: learner.column for learner in learners}
    label_counts = [
        count_if(col(LABEL) == label).alias(scheme_column_name("n", label))
        for label in labels
    ]

    def fit_folds(
        df: DataFrame, learner: Learner, n_rows: int, parallelism: int
    ) -> list[EnsembleMember]:
        fit_tasks = (
            partial(learner.fit, df.filter(col("fold") != fold))
            for fold in range(n_folds)
        )
        return run_concurrently(
            spark,
            fit_tasks,
            (
                max(parallelism, BLOCK_FITS_AT_ONCE)
                if learner.uses_blocks(n_rows)
                else parallelism
            ),
        )

    def score_fold(
        df: DataFrame, fold: int, members: Sequence[EnsembleMember]
    ) -> DataFrame:
        predictions = unpivot_predictions(
            with_votes(df.filter(col("fold") == fold), members), model_cols, LABEL
        )
        grouped = with_empty_groups(predictions, {"model": model_cols}).groupBy(
            "model", lit(fold).alias("fold")
        )
        return materialize(
            grouped.agg(*label_counts, *accuracy_aggregates("prediction")).drop(
                "n_rows"
            )
        )

    with laid_out(assign_folds(train, key, labels, n_folds), key, "fold") as df:
        # Each running fold caches its own copies of the data, so run only enough folds to saturate the cluster.
        parallelism = max(
            1, 2 * spark.sparkContext.defaultParallelism // task_count(df)
        )
        n_rows = df.filter(col("fold") != 0).count()
        fitted = run_concurrently(
            spark,
            (
                partial(fit_folds, df, learner, n_rows, parallelism)
                for learner in learners
            ),
        )
        score_tasks = (
            partial(score_fold, df, fold, members)
            for fold, members in enumerate(zip(*fitted))
        )
        fold_scores = run_concurrently(spark, score_tasks, parallelism)
    model_window = Window.partitionBy("model")
    return reduce(DataFrame.union, fold_scores).withColumns(
        {
            "mean_accuracy": avg("accuracy").over(model_window),
            "std_accuracy": stddev_pop("accuracy").over(model_window),
        }
    )


def boosting_stage_curve(
    split_df: DataFrame,
    key: Sequence[str],
    learner: GradientBoosting = GradientBoosting(),
) -> DataFrame:
    """Compute train and test accuracy after each boosting stage of a single model.

    One pass computes each row's leaf index in every tree. Cumulative sums of the leaf values then give
    the margins at every stage.
    """
    with laid_out(filter_splits(split_df, "train"), key) as train:
        member = learner.fit(train)
    df = filter_splits(split_df, "train", "test").withColumn(VECTOR, input_vector())
    for model_idx, model in enumerate(member.models):
        df = model.transform(df, {model.leafCol: f"_leaves{model_idx}"})
    leaf_values = [_leaf_values(model) for model in member.models]
    n_stages = learner.n_stages

    def is_correct_by_stage(label_idx, *leaf_indices):
        predicted_idx = np.full((len(label_idx), n_stages), len(leaf_indices))
        for model_idx in reversed(range(len(leaf_indices))):
            margins = leaf_values[model_idx][
                np.arange(n_stages), as_matrix(leaf_indices[model_idx]).astype(int)
            ].cumsum(axis=1)
            predicted_idx[margins > 0] = model_idx
        return as_list_array(
            predicted_idx == label_idx.fill_null(-1).to_numpy()[:, None]
        )

    leaf_cols = (
        vector_to_array(f"_leaves{model_idx}")
        for model_idx in range(len(member.models))
    )
    correct_flags = arrow_udf(is_correct_by_stage, "array<boolean>")(
        label_index(LABEL, member.labels), *leaf_cols
    )
    stages = df.select(
        "split", posexplode(correct_flags).alias("stages_before", "right")
    )
    row_counts = {split: count_if(col("split") == split) for split in ("train", "test")}
    correct_counts = {
        split: count_if((col("split") == split) & col("right")) for split in row_counts
    }
    return (
        with_empty_groups(stages, {"stages_before": range(n_stages)})
        .groupBy((col("stages_before") + 1).alias("stage"))
        .agg(
            *(count.alias(f"n_{split}") for split, count in row_counts.items()),
            *(
                try_divide(correct_counts[split], count).alias(f"{split}_accuracy")
                for split, count in row_counts.items()
            ),
        )
    )


def evaluate_noise_robustness(
    captures: DataFrame,
    catalogue: Catalogue,
    ensemble: Ensemble,
    snr_levels_db: Sequence[int] = (0, 10, 20, 30, 40),
) -> DataFrame:
    """Compute ensemble accuracy on all labelled captures after adding noise at each SNR level."""
    # Truncating first is safe: features use only the leading samples, whose noise doesn't depend on the rest.
    clean = deduplicate_captures(
        truncate_samples(filter_labelled(captures, catalogue), FEATURE_WINDOW).select(
            "capture_id", LABEL, "i", "q"
        )
    )
    exploded = limit_arrow_batch_size(clean).withColumn(
        "added_snr_db", explode(lit(list(snr_levels_db)))
    )
    noisy = exploded.withColumn(
        "noisy", with_gaussian_noise("i", "q", "added_snr_db", "capture_id")
    )
    features = with_iq_features(noisy.select("added_snr_db", LABEL, "noisy.*"))
    scored = ensemble.score(
        features.select("added_snr_db", LABEL, *MODEL_INPUTS), IQ_PROFILE
    )
    grouped = with_empty_groups(scored, {"added_snr_db": snr_levels_db}).groupBy(
        "added_snr_db"
    )
    return grouped.agg(*accuracy_aggregates(PREDICTION_COLUMN, "n_captures"))


def _leaf_values(model: GBTClassificationModel) -> np.ndarray:
    """Parse the weighted leaf values, one row per tree. MLlib's debug string lists leaves in index order."""
    trees = re.split(r"\n *Tree \d+ ", model.toDebugString)[1:]
    values = np.zeros((len(trees), 1 << model.getMaxDepth()))
    parsed_leaves = [re.findall(r"Predict: (\S+)", tree) for tree in trees]
    if sum(2 * len(leaves) - 1 for leaves in parsed_leaves) != model.totalNumNodes:
        raise RuntimeError(
            "the leaves that MLlib prints don't add up to the model's nodes"
        )
    for row, leaves, weight in zip(
        values, parsed_leaves, model.treeWeights, strict=True
    ):
        row[: len(leaves)] = [weight * float(value) for value in leaves]
    return values
