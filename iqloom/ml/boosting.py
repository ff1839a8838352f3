"""Histogram-based training of a `GBTClassifier` on blocks of rows.

A cached row takes 18 bytes: one bin index per feature, its signed label and its margin. Each tree level takes one
pass, in which tasks aggregate the residuals by bin. Binning, loss and splits match MLlib. Ties between splits, which
MLlib leaves to rounding error, are broken in favour of the first feature.
"""

import math
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import Classifier, GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from iqloom.ml.blocks import (
    build_mllib_model,
    to_matrix_blocks,
    build_model_metadata,
    has_only_supported_params,
    total,
)
from iqloom.sources.workspace import get_shared_folder

# The per-row cost of a pass is so low that smaller tasks would be dominated by startup overhead.
TASK_ROWS = 500_000

# Each pass builds one mask per node, which is only efficient for shallow trees.
MAX_DEPTH = 6

N_BINS = 32
BINNING_ROWS = 10_000
CHECKPOINT_STAGES = 25

_NODES = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
        leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


class Split(NamedTuple):
    feature: int
    last_left_bin: int
    gain: float


@dataclass
class Tree:
    """A regression tree in which the root is node 1 and the children of node n are 2n and 2n + 1.

    `sums` holds each node's row count, sum of residuals and sum of squared residuals.
    """

    weight: float
    splits: dict[int, Split] = field(default_factory=dict)
    sums: dict[int, list[float]] = field(default_factory=dict)

    def value(self, node: int) -> float:
        return self.sums[node][1] / self.sums[node][0]

    def masks(self, bins: np.ndarray) -> dict[int, np.ndarray]:
        """Return, for each node, a boolean mask of the block's rows that reach it."""
        node_masks = {1: np.ones(bins.shape[1], bool)}
        for node, split in self.splits.items():
            left_mask = node_masks[node] & (bins[split.feature] <= split.last_left_bin)
            node_masks[2 * node], node_masks[2 * node + 1] = (
                left_mask,
                node_masks[node] ^ left_mask,
            )
        return node_masks


def can_fit(classifier: Classifier) -> bool:
    supported = has_only_supported_params(
        classifier, "maxIter", "stepSize", "maxDepth", "seed", "checkpointInterval"
    )
    return (
        type(classifier) is GBTClassifier
        and supported
        and 1 <= classifier.getMaxDepth() <= MAX_DEPTH
    )


def fit(
    classifier: GBTClassifier, train_df: DataFrame, n_rows: int
) -> GBTClassificationModel:
    """Fit a model that predicts the boolean `target` from the `inputs` array. `n_rows` is the total row count."""
    get_shared_folder(train_df.sparkSession)
    thresholds = _compute_bin_thresholds(train_df, n_rows, classifier.getSeed())
    blocks = to_matrix_blocks(train_df, math.ceil(n_rows / TASK_ROWS)).map(
        partial(_bin_block, thresholds)
    )
    trees, cached_rdds = [], []
    try:
        for stage in range(classifier.getMaxIter()):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if stage and stage % CHECKPOINT_STAGES == 0:
                blocks.checkpoint()
            tree = Tree(classifier.getStepSize() if stage else 1.0)
            _grow_tree(tree, blocks, classifier.getMaxDepth(), is_first=stage == 0)
            trees.append(tree)
            if stage:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_margins, tree))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _build_gbt_model(train_df.sparkSession, classifier, trees, thresholds)


def _compute_bin_thresholds(
    train_df: DataFrame, n_rows: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's bin thresholds from the same ~10,000 rows that MLlib samples for this seed."""
    spark, sample_df, fraction = (
        train_df.sparkSession,
        train_df.select("inputs"),
        min(BINNING_ROWS / n_rows, 1.0),
    )
    if fraction < 1:
        # Use the JVM RDD sampler, as the DataFrame and Python RDD samplers would select different rows.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = sample_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )
    inputs = np.array([row.inputs for row in sample_df.collect()])
    return [
        _quantile_thresholds(values, fraction * n_rows, min(N_BINS, n_rows))
        for values in inputs.T
    ]


def _quantile_thresholds(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints that best give equal-frequency bins. Any shortfall from `expected_size` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 0.5:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    thresholds, ranks = [], counts.cumsum().tolist()
    target_rank = stride = expected_size / n_bins
    for midpoint, rank, next_rank in zip(midpoints, ranks, ranks[1:]):
        if abs(rank - target_rank) < abs(next_rank - target_rank):
            thresholds.append(midpoint)
            target_rank += stride
    return np.array(thresholds)


def _bin_block(thresholds: list[np.ndarray], block: tuple) -> tuple:
    inputs, signs = block
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(thresholds, inputs.T)],
        np.uint8,
    )
    return bins, max(map(len, thresholds)) + 1, signs, np.zeros(len(signs))


def _update_margins(tree: Tree, block: tuple) -> tuple:
    """Return the block with a fitted tree's weighted predictions added to its margins."""
    bins, n_bins, signs, margins = block
    leaf_masks = {
        node: mask for node, mask in tree.masks(bins).items() if node not in tree.splits
    }
    leaf_idx = sum(
        mask.view(np.uint8) * np.uint8(idx)
        for idx, mask in enumerate(leaf_masks.values())
    )
    return (
        bins,
        n_bins,
        signs,
        margins
        + np.take([tree.value(node) * tree.weight for node in leaf_masks], leaf_idx),
    )


def _compute_histograms(
    tree: Tree, nodes: list[int], is_first: bool, block: tuple
) -> np.ndarray:
    """Compute the count, sum and sum of squares of a block's residuals, indexed by node, statistic, feature and bin.

    The first tree fits the signed labels. Each later tree fits the negative gradient of the logistic loss.
    """
    bins, n_bins, signs, margins = block
    node_masks = tree.masks(bins)
    histograms = np.empty((len(nodes), 3, len(bins), n_bins))
    for node, histogram in zip(nodes, histograms):
        row_idx = slice(None) if node == 1 else np.flatnonzero(node_masks[node])
        residuals = signs[row_idx].astype(float)
        if not is_first:
            residuals = 4 * residuals / (1 + np.exp(2 * residuals * margins[row_idx]))
        stat_weights = (None, residuals, residuals * residuals)
        for feature, feature_bins in enumerate(bins):
            bin_idx = feature_bins[row_idx].astype(np.intp)
            for stat_idx, weights in enumerate(stat_weights):
                histogram[stat_idx, feature] = np.bincount(bin_idx, weights, n_bins)
    return histograms


def _grow_tree(tree: Tree, blocks: RDD, max_depth: int, is_first: bool) -> None:
    """Grow the tree level by level. Only the smaller sibling is scanned; the other uses histogram subtraction."""
    scan_nodes, parent_histograms = [1], {}
    for _ in range(max_depth):
        histograms = dict(
            zip(
                scan_nodes,
                total(blocks, partial(_compute_histograms, tree, scan_nodes, is_first)),
            )
        )
        if parent_histograms:
            histograms |= {
                node ^ 1: parent_histograms[node // 2] - histograms[node]
                for node in scan_nodes
            }
        else:
            tree.sums[1] = histograms[1][:, 0].sum(axis=1).tolist()
        scan_nodes, parent_histograms = [], histograms
        for node, histogram in histograms.items():
            if split := _find_best_split(histogram):
                tree.splits[node] = split
                for side, bin_stats in enumerate(
                    np.hsplit(histogram[:, split.feature], [split.last_left_bin + 1])
                ):
                    tree.sums[2 * node + side] = bin_stats.sum(axis=1).tolist()
                scan_nodes.append(
                    min(2 * node, 2 * node + 1, key=lambda child: tree.sums[child][0])
                )
        if not scan_nodes:
            return


def _find_best_split(histogram: np.ndarray) -> Split | None:
    """Return the split with the largest variance reduction, or None if no gain exceeds machine epsilon."""
    n_left, left_sum = histogram[:2].cumsum(axis=2)
    n_right = n_left[:, -1:] - n_left
    right_sum = left_sum[:, -1:] - left_sum
    mean_diff = left_sum / np.maximum(n_left, 1) - right_sum / np.maximum(n_right, 1)
    gains = n_left * n_right * np.square(mean_diff / (n_left + n_right))
    if gains.max() <= np.finfo(float).eps:
        return None
    feature, last_left_bin = np.argwhere(gains >= gains.max() * (1 - 1e-10))[0].tolist()
    return Split(feature, last_left_bin, float(gains[feature, last_left_bin]))


def _build_gbt_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    trees: list[Tree],
    thresholds: list[np.ndarray],
) -> GBTClassificationModel:
    node_rows, metadata_rows = [], []
    for stage, tree in enumerate(trees):
        # A node's binary representation encodes its path from the root, so sorting by it assigns depth-first IDs.
        ids = {node: idx for idx, node in enumerate(sorted(tree.sums, key=bin))}
        for node, (count, residual_sum, sum_squares) in tree.sums.items():
            split_data = (-1.0, -1, -1, (-1, [], -1))
            if split := tree.splits.get(node):
                threshold = float(thresholds[split.feature][split.last_left_bin])
                split_data = (
                    split.gain,
                    ids[2 * node],
                    ids[2 * node + 1],
                    (split.feature, [threshold], -1),
                )
            variance = (
                max(0.0, sum_squares - residual_sum * residual_sum / count) / count
            )
            node_rows.append(
                (
                    stage,
                    (
                        ids[node],
                        tree.value(node),
                        variance,
                        tree.sums[node],
                        int(count),
                        *split_data,
                    ),
                )
            )
        metadata = build_model_metadata(
            spark, "regression.DecisionTreeRegressionModel", f"{classifier.uid}_{stage}"
        )
        metadata_rows.append((stage, metadata, tree.weight))
    tables = {
        "data": spark.createDataFrame(node_rows, _NODES),
        "treesMetadata": spark.createDataFrame(
            metadata_rows, "treeID int, metadata string, weights double"
        ),
    }
    return build_mllib_model(
        GBTClassificationModel,
        classifier,
        tables,
        numFeatures=len(thresholds),
        numTrees=len(trees),
    )
