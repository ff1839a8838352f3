"""Training of a `LinearSVC` in kernel space without materialising the mapped features.

A mapped row takes 4 kB, compared with 72 bytes for its inputs. Only rows that violate the margin contribute to the
hinge loss, so each pass maps only those that a cheap estimate can't rule out. Scaling, optimiser steps and
convergence criteria match MLlib.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import Classifier, LinearSVC, LinearSVCModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from iqloom.ml.blocks import (
    build_mllib_model,
    to_matrix_blocks,
    has_only_supported_params,
    total,
)
from iqloom.ml.scaling import SLICE_ROWS, KernelMap

TASK_ROWS = 125_000

LBFGS_HISTORY_SIZE = 10
LOSS_HISTORY_SIZE = 20
MAX_LINE_SEARCH_STEPS = 19

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def can_fit(classifier: Classifier) -> bool:
    supported = has_only_supported_params(
        classifier, "regParam", "tol", "maxIter", "standardization"
    )
    return (
        type(classifier) is LinearSVC
        and supported
        and not classifier.getStandardization()
    )


def fit(
    classifier: LinearSVC, train_df: DataFrame, n_rows: int, kernel: KernelMap
) -> LinearSVCModel:
    """Fit a model that predicts the boolean `target` from kernel-mapped `inputs`. `n_rows` is the total row count."""
    reg_param = classifier.getRegParam()
    # Shift by one of the rows so that the variance of a constant feature is exactly 0.
    [[shift]] = kernel.map_slices(np.array([train_df.first().inputs]))
    blocks = to_matrix_blocks(train_df, math.ceil(n_rows / TASK_ROWS)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        moments = total(blocks, partial(_compute_moments, kernel, shift)) / n_rows
        offset, mean_squares, initial_stats = np.split(
            moments, [len(shift), 2 * len(shift)]
        )
        mean = shift + offset
        variance = (mean_squares - offset * offset) * n_rows / (n_rows - 1)
        scale = 1 / np.sqrt(np.where(variance > 0, variance, np.inf))

        def unscale(params: np.ndarray) -> tuple[np.ndarray, float]:
            """Convert the optimiser's standardised parameters to weights and an intercept for unscaled features."""
            weights = params[:-1] * scale
            return weights, float(params[-1] - weights @ mean)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, intercept = unscale(params)
            sum_violations = partial(_margin_violation_sums, kernel, weights, intercept)
            (violation_rate, sign_mean), signed_features = np.split(
                (
                    total(blocks, sum_violations) / n_rows
                    if params.any()
                    else initial_stats
                ),
                [2],
            )
            loss = (
                violation_rate
                - signed_features @ weights
                - sign_mean * intercept
                + reg_param / 2 * weights @ weights
            )
            return loss, np.append(
                (reg_param * weights - signed_features + sign_mean * mean) * scale,
                -sign_mean,
            )

        weights, intercept = unscale(
            _minimise_owlqn(
                objective, len(shift) + 1, classifier.getMaxIter(), classifier.getTol()
            )
        )
    finally:
        blocks.unpersist()
    model_df = train_df.sparkSession.createDataFrame(
        [(Vectors.dense(weights), intercept)], ["coefficients", "intercept"]
    )
    return build_mllib_model(LinearSVCModel, classifier, {"data": model_df})


def _signed_sums(mapped: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the count of non-zero signs, the sum of the signs and the sign-weighted sum of the mapped features."""
    return np.concatenate([[np.count_nonzero(signs), signs.sum()], signs @ mapped])


def _map_slices_with_signs(
    kernel: KernelMap, inputs: np.ndarray, signs: np.ndarray
) -> zip:
    return zip(
        kernel.map_slices(inputs),
        np.split(signs.astype(float), range(SLICE_ROWS, len(signs), SLICE_ROWS)),
    )


def _compute_moments(kernel: KernelMap, shift: np.ndarray, block: tuple) -> np.ndarray:
    """Return the sums and sums of squares of the mapped features minus `shift`, followed by the signed sums."""
    sums = 0
    for mapped, signs in _map_slices_with_signs(kernel, *block):
        delta = mapped - shift
        sums += np.concatenate(
            [
                delta.sum(axis=0),
                np.einsum("rf,rf->f", delta, delta),
                _signed_sums(mapped, signs),
            ]
        )
    return sums


def _margin_violation_sums(
    kernel: KernelMap, weights: np.ndarray, intercept: float, block: tuple
) -> np.ndarray:
    """Return the signed sums of the rows with non-zero hinge loss."""
    inputs, signs = block
    estimate, error_bound = kernel.estimate_products(inputs, weights)
    candidate_mask = ~(signs * (estimate + intercept) - error_bound > 1)
    sums = np.zeros(len(weights) + 2)
    for mapped, slice_signs in _map_slices_with_signs(
        kernel, inputs[candidate_mask], signs[candidate_mask]
    ):
        sums += _signed_sums(
            mapped, slice_signs * (slice_signs * (mapped @ weights + intercept) < 1)
        )
    return sums


def _minimise_owlqn(
    objective: Objective, n_params: int, max_iter: int, tolerance: float
) -> np.ndarray:
    """Minimise from zero using OWL-QN (Andrew and Gao, 2007). A failed step is retried with the history cleared."""
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    losses = deque([math.inf], LOSS_HISTORY_SIZE)
    n_iter = 0
    while n_iter < max_iter and max(losses) - loss > tolerance:
        if (grad_norm := np.linalg.norm(gradient)) <= max(tolerance * loss, 1e-8):
            break
        step_size, shrink = (0.5, 0.5) if n_iter else (0.05 / grad_norm, 0.1)
        result = _line_search(
            objective,
            params,
            loss,
            gradient,
            _search_direction(gradient, history),
            step_size,
            shrink,
        )
        if result:
            history.appendleft((result[0] - params, result[2] - gradient))
            params, loss, gradient = result
            losses.append(loss)
            n_iter += 1
        elif history:
            history.clear()
        else:
            break
    return params


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the L-BFGS direction's descent components. `history` holds (step, gradient delta) pairs, newest first."""
    if not all(step @ grad_delta > 0 for step, grad_delta in history):
        return np.zeros_like(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[0]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return np.where(direction * gradient < 0, direction, 0)


def _line_search(
    objective: Objective,
    params: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
    step_size: float,
    shrink: float,
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return parameters, loss and gradient for a step meeting the strong Wolfe conditions, or the last step tried."""
    slope = gradient @ direction
    orthant = np.sign(np.where(params != 0, params, -gradient))
    if not slope < 0:
        return None
    for _ in range(MAX_LINE_SEARCH_STEPS):
        new_params = params + step_size * direction
        new_params[np.sign(new_params) != orthant] = 0
        new_loss, new_gradient = objective(new_params)
        new_slope = new_gradient @ direction
        if new_loss > loss + 1e-4 * step_size * slope or new_slope > -0.9 * slope:
            step_size *= shrink
        elif new_slope < 0.9 * slope:
            step_size *= 2.1
        else:
            break
        if not 1e-10 <= step_size <= 1e10:
            return None
    return new_params, new_loss, new_gradient
