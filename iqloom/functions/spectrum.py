"""Magnitude spectra and the signal features used as model inputs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from iqloom.constants import NOISE_FLOOR, SAMPLE_RATE, SIGNAL_FEATURES
from iqloom.functions.arrow import array_udf, as_complex, as_matrix
from iqloom.functions.sql import ColumnLike, literal

# Sequences are batched into matrices of about this many values so that each batch fits in the CPU cache.
MAX_BATCH_VALUES = 1 << 15


def magnitude_spectrum(i: ColumnLike, q: ColumnLike) -> Column:
    """Return the magnitudes of the unscaled two-sided FFT of a non-empty sequence."""

    @array_udf("array<double>")
    def fft_magnitudes(i, q):
        return np.abs(np.fft.fft(as_complex(i, q)))

    return fft_magnitudes(i, q)


def bin_frequency(index: str, n_bins: str, sample_rate: float = SAMPLE_RATE) -> Column:
    """Return the frequency of an FFT bin in Hz. Bins in the upper half map to negative frequencies."""
    return expr(
        f"({index} - if(2L * {index} < {n_bins}, 0, {n_bins})) * {literal(float(sample_rate))} / {n_bins}"
    )


def segment_spectra(i: ColumnLike, q: ColumnLike, length: int) -> Column:
    """Return the `total` and `peak` magnitude per bin across complete segments. Requires at least one segment."""

    @array_udf("struct<n_segments:int, total:array<double>, peak:array<double>>")
    def segment_magnitudes(i, q):
        n_segments = len(i) // length
        magnitudes = np.abs(
            np.fft.fft(
                as_complex(i, q)[: n_segments * length].reshape(n_segments, length)
            )
        )
        return n_segments, magnitudes.sum(axis=0), magnitudes.max(axis=0)

    return segment_magnitudes(i, q)


def signal_features(i: ColumnLike, q: ColumnLike | None = None) -> Column:
    """Return a struct of the eight `SIGNAL_FEATURES` of a finite sequence, treated as real if `q` is omitted.

    Moments are computed on `i` without small-sample correction, and kurtosis is excess kurtosis.
    Entropy is computed over magnitudes rather than powers, in nats. Undefined features are null: skewness and
    kurtosis of a constant signal, entropy of an all-zero signal, and every feature of an empty sequence.

    The FFT already requires NumPy, where the moments are cheaper to compute than with Spark higher-order functions.
    """
    features_udf = arrow_udf(
        _compute_signal_features,
        ", ".join(f"{name} double" for name in SIGNAL_FEATURES),
    )
    return features_udf(i) if q is None else features_udf(i, q)


def estimate_snr(signal_power: str, noise_floor: float = NOISE_FLOOR) -> Column:
    """Estimate SNR in dB as total power over an assumed noise floor, or null for zero power.

    Total power includes noise, so more noise raises this estimate.
    """
    return expr(f"10 * log10(({signal_power}) / {literal(float(noise_floor))})")


def _compute_signal_features(i, q=None):
    lengths = i.value_lengths().fill_null(0).to_numpy()
    features = np.full((len(SIGNAL_FEATURES), len(i)), np.nan)
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        batch_size = max(1, MAX_BATCH_VALUES // length)
        for batch in np.split(
            row_indices, range(batch_size, len(row_indices), batch_size)
        ):
            real = as_matrix(i.take(batch))
            features[:, batch] = _compute_matrix_features(
                real, 0.0 if q is None else as_matrix(q.take(batch))
            )
    return pa.StructArray.from_arrays(
        [pa.array(row, mask=np.isnan(row)) for row in features], SIGNAL_FEATURES
    )


def _compute_matrix_features(
    real: np.ndarray, imag: np.ndarray | float
) -> list[np.ndarray]:
    length = real.shape[1]
    mean = real.mean(axis=1)
    is_non_constant = real.min(axis=1) < real.max(axis=1)
    centred = (real - mean[:, None]) * is_non_constant[:, None]
    squared = centred * centred
    variance = squared.mean(axis=1)
    energy = (real * real + imag * imag).sum(axis=1)
    magnitudes = np.abs(np.fft.fft(as_complex(real, imag)))
    magnitude_sum = magnitudes.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        skewness = (squared * centred).mean(axis=1) / variance**1.5
        kurtosis = (squared * squared).mean(axis=1) / variance**2 - 3
        probabilities = magnitudes / magnitude_sum[:, None]
        entropy = 0.0 - (
            probabilities * np.log(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=1)
    return [
        mean,
        variance,
        skewness,
        kurtosis,
        magnitude_sum / length,
        entropy,
        energy / length,
        energy,
    ]
