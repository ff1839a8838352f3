"""Exact integer matrix multiplication using floating-point BLAS for speed."""

import math

import numpy as np

# float64 represents every integer up to 2^53, so sums within that range are exact regardless of summation order.
EXACT_BITS = 53
MAX_LONG = 2**63 - 1


def as_integers(values: np.ndarray) -> np.ndarray:
    """Cast whole numbers to int64, or to arbitrary-precision Python ints if any is close to overflowing int64."""
    return (
        values.astype(np.int64)
        if np.abs(values).max(initial=0) < 2**62
        else np.frompyfunc(int, 1, 1)(values)
    )


def split_into_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into float64 limbs of magnitude at most 2^`bits`, least significant first.

    Limb `k` has weight 2^(k * bits). The last limb carries the sign.
    """
    max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    *lower_shifts, top_shift = range(0, max(max_abs.bit_length(), 1), bits)
    limbs = [
        *((values >> shift) % (1 << bits) for shift in lower_shifts),
        values >> top_shift,
    ]
    return [limb.astype(np.float64) for limb in limbs]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the dot product of each row of `left` with each row of `right`.

    A result is exact if it fits in 64 bits or the inputs are arbitrary-precision integers.
    """
    bits = (EXACT_BITS - left.shape[1].bit_length()) // 2
    dtype = np.result_type(left, right, np.int64)
    products = np.zeros((len(left), len(right)), dtype)
    right_limbs = split_into_limbs(right, bits)
    for left_index, left_limb in enumerate(split_into_limbs(left, bits)):
        for right_index, right_limb in enumerate(right_limbs):
            partial = (left_limb @ right_limb.T).astype(np.int64)
            products += partial.astype(dtype, copy=False) << bits * (
                left_index + right_index
            )
    return products


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and the squared distance to it, exact at any magnitude.

    Ties go to the lowest index. Limbs are recombined in int64. Only pairs involving an outlier, whose distance
    could overflow, fall back to arbitrary-precision integers.
    """
    limit = math.isqrt(MAX_LONG // max(4 * points.shape[1], 1))
    outlier_points, outlier_entries = (
        np.abs(vectors).max(axis=1, initial=0) > limit for vectors in (points, entries)
    )
    nearest = np.zeros(len(points), np.int64)
    min_distances = np.full(len(points), math.inf, object)
    blocks = (
        (~outlier_points, ~outlier_entries, np.int64),
        (~outlier_points, outlier_entries, object),
        (outlier_points, np.ones_like(outlier_entries), object),
    )
    for point_mask, entry_mask, dtype in blocks:
        rows = np.flatnonzero(point_mask)
        columns = np.flatnonzero(entry_mask)
        if len(rows) and len(columns):
            distances = _squared_distances(
                points[rows].astype(dtype), entries[columns].astype(dtype)
            )
            local_indices = distances.argmin(axis=1)
            index = columns[local_indices]
            distance = distances[np.arange(len(rows)), local_indices]
            is_better = (distance < min_distances[rows]) | (
                distance == min_distances[rows]
            ) & (index < nearest[rows])
            nearest[rows[is_better]], min_distances[rows[is_better]] = (
                index[is_better],
                distance[is_better],
            )
    return nearest, min_distances


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        + (entries**2).sum(axis=1)
        - 2 * dot_products(points, entries)
    )
