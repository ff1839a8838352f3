"""Matched filters for the supported transmit pulse shapes."""

import numpy as np

from iqloom.constants import SAMPLES_PER_SYMBOL

# Matched filter for rectangular pulses.
MATCHED_TAPS = (1 / SAMPLES_PER_SYMBOL,) * SAMPLES_PER_SYMBOL


def root_raised_cosine(
    roll_off: float = 0.35, n_symbols: int = 10
) -> tuple[float, ...]:
    """Return root-raised-cosine taps spanning `n_symbols` symbols plus one sample, normalised to sum to 1."""
    fft_size = 1024 * SAMPLES_PER_SYMBOL
    frequency = np.fft.rfftfreq(fft_size, 1 / SAMPLES_PER_SYMBOL)
    response = np.cos(
        np.pi / 2 * np.clip((frequency - (1 - roll_off) / 2) / roll_off, 0, 1)
    )
    half_length = n_symbols * SAMPLES_PER_SYMBOL // 2
    taps = np.fft.irfft(response)[np.arange(-half_length, half_length + 1)]
    return tuple((taps / taps.sum()).tolist())


def apply_fir_filter(values: np.ndarray, taps: tuple[float, ...]) -> np.ndarray:
    """Cross-correlate `values` with `taps`, looking ahead and zero-padding past the end. Runs on executors."""
    return np.correlate(np.concatenate([values, np.zeros(len(taps))]), taps)[:-1]
