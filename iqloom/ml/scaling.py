"""Standardisation and Gaussian kernel feature mapping for the model inputs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from iqloom.constants import MODEL_INPUTS, SEED
from iqloom.functions.arrow import as_list_array, as_matrix
from iqloom.functions.sql import literal

KERNEL_DIM = 512

# The kernel map makes a row over 50 times larger, so each batch is processed in slices of this many rows.
SLICE_ROWS = 500


@dataclass(frozen=True)
class ScalerStats:
    """The mean and population standard deviation of each model input. The deviation is 0 for a constant input."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> ScalerStats:
        """Compute the statistics of `df`. All inputs must be finite."""
        means = ", ".join(f"coalesce(avg({name}), 0)" for name in MODEL_INPUTS)
        deviations = ", ".join(
            f"if(min({name}) < max({name}), stddev_pop({name}), 0)"
            for name in MODEL_INPUTS
        )
        return cls(*df.selectExpr(f"array({means})", f"array({deviations})").first())

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise the input columns. A constant input becomes 0."""
        scaled_cols = (
            expr(
                f"({name} - {literal(mean)}) / {literal(deviation)}"
                if deviation
                else "0D"
            )
            for name, mean, deviation in zip(
                MODEL_INPUTS, self.means, self.deviations, strict=True
            )
        )
        return df.withColumns(dict(zip(MODEL_INPUTS, scaled_cols)))


@dataclass(frozen=True)
class KernelMap:
    """Random Fourier features (Rahimi and Recht, 2007) of the standardised inputs.

    The dot product of two mapped rows approximates `exp(-gamma * squared distance)`. A linear model on these
    features approximates a kernel model, at a cost that is linear rather than quadratic in the row count.
    """

    scaling: ScalerStats
    frequencies: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_components: int = KERNEL_DIM,
        gamma: float = 1 / len(MODEL_INPUTS),
        seed: int = SEED,
    ) -> KernelMap:
        """Sample a map to `n_components` features, a cosine and a sine per frequency. Only the scaling uses `df`."""
        frequencies = np.random.default_rng(seed).normal(
            0.0, np.sqrt(2 * gamma), (len(MODEL_INPUTS), n_components // 2)
        )
        return cls(ScalerStats.fit(df), frequencies.tolist())

    @classmethod
    def from_dict(cls, data: dict) -> KernelMap:
        """Deserialise a map from the output of `dataclasses.asdict`."""
        return cls(ScalerStats(**data["scaling"]), data["frequencies"])

    def apply(self, inputs: Column) -> Column:
        """Compute the Fourier features of an array column of finite inputs in `MODEL_INPUTS` order."""

        def fourier_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(as_list_array, self._mapped(batch))

        return arrow_udf(fourier_features, "array<double>")(inputs)

    def above_planes(
        self, inputs: Column, weights: np.ndarray, thresholds: np.ndarray
    ) -> Column:
        """Return a boolean array: whether each `weights` row's dot product with the features exceeds its threshold.

        The mapped features stay in the Python worker that computes them.
        """

        def compare_margins(batch):
            margins = [
                np.einsum("rf,pf->rp", mapped, weights)
                for mapped in self._mapped(batch)
            ]
            return as_list_array(np.vstack(margins) > thresholds)

        return arrow_udf(compare_margins, "array<boolean>")(inputs)

    def map_slices(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the Fourier features of an input matrix, `SLICE_ROWS` rows at a time. Runs on executors."""
        means = np.array(self.scaling.means)
        frequencies = np.array(self.frequencies) / self._divisors()[:, None]
        for start in range(0, len(inputs), SLICE_ROWS):
            # Unlike BLAS, einsum uses the same summation order for every row, so equal inputs give equal vectors.
            angles = np.einsum(
                "ri,if->rf", inputs[start : start + SLICE_ROWS] - means, frequencies
            )
            mapped = np.empty((len(angles), 2, angles.shape[1]))
            np.cos(angles, out=mapped[:, 0])
            np.sin(angles, out=mapped[:, 1])
            mapped /= np.sqrt(angles.shape[1])
            yield mapped.reshape(len(angles), -1)

    def estimate_products(
        self, inputs: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each mapped row's float32 dot product with `weights`, and its error bound. Runs on executors.

        A weighted cosine and sine of the same angle sum to one phase-shifted cosine, which halves the work.
        An estimate is NaN where float32 overflows.
        """
        cos_weights, sin_weights = np.split(weights, 2)
        amplitudes = np.hypot(cos_weights, sin_weights) / np.sqrt(len(sin_weights))
        scaled = np.column_stack(
            [(inputs - self.scaling.means) / self._divisors(), np.ones(len(inputs))]
        )
        projection = np.vstack(
            [self.frequencies, -np.arctan2(sin_weights, cos_weights)]
        )
        # The error of an n-term sum is below n * eps * sum(abs(terms)); the added constants cover casts and cosines.
        angle_error = (len(projection) + 4) * (
            np.abs(scaled) @ (np.abs(projection) @ amplitudes)
        )
        error_bound = np.finfo(np.float32).eps * (
            angle_error + (len(amplitudes) + 8) * amplitudes.sum()
        )
        estimate = np.empty(len(inputs))
        with np.errstate(over="ignore", invalid="ignore"):
            scaled, projection, amplitudes = (
                values.astype(np.float32) for values in (scaled, projection, amplitudes)
            )
            for start in range(0, len(inputs), SLICE_ROWS):
                angles = scaled[start : start + SLICE_ROWS] @ projection
                estimate[start : start + SLICE_ROWS] = (
                    np.cos(angles, out=angles) @ amplitudes
                )
        return estimate, error_bound

    def _divisors(self) -> np.ndarray:
        deviations = np.array(self.scaling.deviations)
        return np.where(deviations > 0, deviations, np.inf)

    def _mapped(self, batch: pa.ListArray) -> Iterator[np.ndarray]:
        if len(batch):
            yield from self.map_slices(as_matrix(batch))
