"""The ensemble's three base learners and a common wrapper for their fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import (
    ClassificationModel,
    Classifier,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from iqloom.constants import LABEL, MODEL_COLUMNS, MODEL_INPUTS, SEED
from iqloom.functions.arrays import label_index
from iqloom.functions.numeric import finite_or_default
from iqloom.ml import boosting, svm
from iqloom.ml.dataset import has_finite_inputs, repartition_for_kernel
from iqloom.ml.parallel import run_concurrently
from iqloom.ml.scaling import KERNEL_DIM, KernelMap

MAX_LABELS = 64

# A block-based pass has more startup overhead than MLlib's but a far lower per-row cost. It is faster above this size.
MANY_ROWS = 100_000

VECTOR = "_vector"
_TARGET = "_target"
_ABOVE = "_above"


@dataclass(frozen=True)
class EnsembleMember:
    """A fitted member of the ensemble. `labels` holds the labels seen in training, in byte order.

    It has either one multiclass model that predicts the label index, or a chain of binary models in which model k
    predicts whether the index is k, given that it is not lower. The first positive prediction determines the label.
    """

    name: str
    column: str
    labels: list[str]
    models: list[ClassificationModel]
    chained: bool
    kernel: KernelMap | None

    def vote(self, df: DataFrame) -> DataFrame:
        """Add this member's prediction column. It is null where an input isn't finite, or if `labels` is empty."""
        scored_df, predictions = self._answer(df)
        if self.chained:
            predictions = [
                when(prediction == 1, idx) for idx, prediction in enumerate(predictions)
            ]
        label = get(
            lit(self.labels).cast("array<string>"),
            coalesce(*predictions, lit(len(self.labels) - 1)),
        )
        return scored_df.select(
            *df.columns, when(has_finite_inputs(), label).alias(self.column)
        )

    def _answer(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Apply the models and return the scored DataFrame with one integer prediction column per model."""
        if self.kernel and {type(model) for model in self.models} == {LinearSVCModel}:
            weights = np.array([model.coefficients.toArray() for model in self.models])
            thresholds = np.array(
                [model.getThreshold() - model.intercept for model in self.models]
            )
            scored_df = df.withColumn(
                _ABOVE, self.kernel.above_planes(_input_array(), weights, thresholds)
            )
            return scored_df, [
                col(_ABOVE)[step].cast("int") for step in range(len(self.models))
            ]
        scored_df = df.withColumn(VECTOR, input_vector(self.kernel))
        for model in self.models:
            scored_df = model.transform(scored_df)
        return scored_df, [
            col(model.getPredictionCol()).cast("int") for model in self.models
        ]


class Learner(ABC):
    """The configuration of a base learner. Subclass it to add any MLlib classifier to the ensemble."""

    name: ClassVar[str]

    # Whether the classifier supports only two classes. If so, it is fitted as a chain, which needs one model
    # fewer than one-vs-rest and trains each model on fewer rows than the previous one.
    binary: ClassVar[bool] = False

    @property
    def column(self) -> str:
        return MODEL_COLUMNS.get(self.name, f"{self.name.lower()}_pred")

    @abstractmethod
    def classifier(self, n_rows: int) -> Classifier:
        """Create a classifier configured for `n_rows` training rows."""

    def kernel(self, df: DataFrame) -> KernelMap | None:
        """Return the kernel feature map to apply to the inputs, if any."""
        return None

    def uses_blocks(self, n_rows: int) -> bool:
        """Return whether to train on `n_rows` rows with `fit_blocks`, which caches no more per row than its inputs."""
        return False

    def fit_blocks(
        self,
        classifier: Classifier,
        train_df: DataFrame,
        n_rows: int,
        kernel: KernelMap | None,
    ) -> ClassificationModel:
        """Fit the same model as the binary classifier would, from unmapped `inputs` and a boolean `target`."""
        raise NotImplementedError

    def fit(self, df: DataFrame) -> EnsembleMember:
        """Fit an ensemble member. Every row must have finite inputs and a label."""
        counts = dict(df.groupBy(LABEL).count().take(MAX_LABELS + 1))
        if len(counts) > MAX_LABELS:
            raise ValueError(f"the training rows have more than {MAX_LABELS} labels")
        labels = sorted(counts)
        kernel = self.kernel(df)
        label_idx = label_index(LABEL, labels)

        def fit_step(step: int) -> ClassificationModel:
            target, n_classes = (
                (label_idx == step, 2) if self.binary else (label_idx, len(labels))
            )
            target_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
            remaining_df = df.filter(label_idx >= step)
            n_remaining = sum(counts[label] for label in labels[step:])
            classifier = _configure_columns(
                self.classifier(n_remaining), f"_answer{step}"
            )
            if self.uses_blocks(sum(counts.values())):
                train_df = remaining_df.select(
                    _input_array().alias("inputs"), target.alias("target")
                )
                return self.fit_blocks(classifier, train_df, n_remaining, kernel)
            train_df = (
                repartition_for_kernel(remaining_df, n_remaining)
                if kernel
                else remaining_df
            ).select(
                input_vector(kernel).alias(VECTOR),
                target.cast("double").alias(_TARGET, metadata=target_metadata),
            )
            return classifier.fit(train_df)

        n_steps = len(labels) - 1 if self.binary else int(len(labels) > 1)
        models = run_concurrently(
            df.sparkSession, (partial(fit_step, step) for step in range(n_steps))
        )
        return EnsembleMember(
            self.name, self.column, labels, models, self.binary, kernel
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    name = "RandomForest"

    n_trees: int = 100
    max_depth: int = 8
    min_leaf_rows: int = 2
    seed: int = SEED

    def classifier(self, n_rows: int) -> Classifier:
        # Cache node IDs to avoid traversing every tree from the root for every row on each pass.
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            cacheNodeIds=True,
        )


@dataclass(frozen=True)
class GradientBoosting(Learner):
    name = "GradientBoosting"
    binary = True

    n_stages: int = 100
    learning_rate: float = 0.05
    max_depth: int = 4
    seed: int = SEED

    def classifier(self, n_rows: int) -> Classifier:
        # Checkpoint often, because every task is serialised with all trees built since the last checkpoint.
        return GBTClassifier(
            maxIter=self.n_stages,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            seed=self.seed,
            checkpointInterval=5,
        )

    def uses_blocks(self, n_rows: int) -> bool:
        return n_rows > MANY_ROWS and boosting.can_fit(self.classifier(n_rows))

    def fit_blocks(
        self,
        classifier: Classifier,
        train_df: DataFrame,
        n_rows: int,
        kernel: KernelMap | None,
    ) -> ClassificationModel:
        mapped_df = (
            train_df.withColumn("inputs", kernel.apply(col("inputs")))
            if kernel
            else train_df
        )
        return boosting.fit(classifier, mapped_df, n_rows)


@dataclass(frozen=True)
class KernelSvm(Learner):
    """A Gaussian-kernel SVM, approximated by a linear SVM on `KernelMap` features. `cost` is the C parameter."""

    name = "SVM"
    binary = True

    cost: float = 0.5
    tolerance: float = 1e-3
    kernel_size: int = KERNEL_DIM
    seed: int = SEED

    def classifier(self, n_rows: int) -> Classifier:
        return LinearSVC(
            regParam=1 / (self.cost * n_rows), tol=self.tolerance, standardization=False
        )

    def kernel(self, df: DataFrame) -> KernelMap:
        return KernelMap.fit(df, self.kernel_size, seed=self.seed)

    def uses_blocks(self, n_rows: int) -> bool:
        return n_rows > MANY_ROWS and svm.can_fit(self.classifier(n_rows))

    def fit_blocks(
        self,
        classifier: Classifier,
        train_df: DataFrame,
        n_rows: int,
        kernel: KernelMap | None,
    ) -> ClassificationModel:
        return svm.fit(classifier, train_df, n_rows, kernel)


DEFAULT_LEARNERS = (RandomForest(), GradientBoosting(), KernelSvm())


def input_vector(kernel: KernelMap | None = None) -> Column:
    """Return the model inputs as an MLlib vector. Null and non-finite inputs become 0 so they can't fail the job."""
    return array_to_vector(kernel.apply(_input_array()) if kernel else _input_array())


def _input_array() -> Column:
    return array(*(finite_or_default(name, 0.0) for name in MODEL_INPUTS))


def _configure_columns(classifier: Classifier, prediction_col: str) -> Classifier:
    classifier.setFeaturesCol(VECTOR).setLabelCol(_TARGET).setPredictionCol(
        prediction_col
    ).setRawPredictionCol("")
    return (
        classifier.setProbabilityCol("")
        if classifier.hasParam("probabilityCol")
        else classifier
    )
