"""Synthetic input tables with separable scheme classes for model training, plus some invalid rows."""

from itertools import cycle, islice
from math import inf, nan

import numpy as np

from iqloom.constants import FEATURE_TABLE_COLUMNS
from iqloom.ml.learners import GradientBoosting, KernelSvm, RandomForest
from tests import awkward
from tests.awkward import CONSTELLATION_SIZES, CHUNK_MICROS, START
from tests.support import modulate, noise

# Small models for testing the pipeline around training. The full-size models are tested separately.
SMALL_LEARNERS = (
    RandomForest(n_trees=10),
    GradientBoosting(n_stages=4),
    KernelSvm(kernel_size=128),
)

N_USABLE_ROWS = 300
N_USABLE_CAPTURES = 240


def tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(11)

    def generate_recordings(count):
        for idx, scheme in enumerate(islice(cycle(CONSTELLATION_SIZES), count)):
            symbols = rng.integers(CONSTELLATION_SIZES[scheme], size=130)
            snr_db = rng.uniform(20, 35)
            yield idx, scheme, snr_db, modulate(scheme, symbols) + noise(
                rng, 520, snr_db
            ), symbols

    rows = [
        (idx, *compute_reference_features(z), scheme, 0.0, None)
        for idx, scheme, _, z, _ in generate_recordings(N_USABLE_ROWS)
    ]
    rows += [
        (-1 - k, invalid_value, *rows[k][2:])
        for k, invalid_value in enumerate([None, nan, inf])
    ]
    rows += [
        (-9 - k, *rows[k][1:10], label, None, None)
        for k, label in enumerate([None, "bpsk"])
    ]
    lines = [
        ",".join("" if value is None else str(value) for value in row[1:])
        for row in rows
    ]

    captures = [
        (f"c{n}", START, s, snr, z.real, z.imag, t)
        for n, s, snr, z, t in generate_recordings(N_USABLE_CAPTURES)
    ]
    captures += [
        ("unlabelled", None, None, None, *captures[0][4:6], None),
        ("constant", START, "BPSK", None, [1.0] * 9, [0.0] * 9, [0]),
        ("empty", START, "BPSK", 1.0, [], [], [0]),
    ]

    samples = [(9, idx, None, START, 0.0, 0.0) for idx in range(8)] + [
        (0, 600, START, START, nan, 1.0)
    ]
    transmissions = []
    for idx, scheme, snr_db, z, symbols in generate_recordings(30):
        stream_id, chunk_no = idx % 2, idx // 2
        samples += [
            (stream_id, chunk_no * CHUNK_MICROS + k, START, START, z[k].real, z[k].imag)
            for k in range(520)
            if k != 8
        ]
        transmissions.append((stream_id, chunk_no, START, scheme, snr_db, symbols))

    return {
        **awkward.tables(),
        "feature_rows": rows,
        "feature_lines": [
            ("f.csv", k + 1, text)
            for k, text in enumerate([",".join(FEATURE_TABLE_COLUMNS), *lines])
        ],
        "captures": captures + captures[:40],
        "stream_samples": samples + samples[:700],
        "transmissions": transmissions[1:] + transmissions[1:4],
    }


def compute_reference_features(samples: np.ndarray) -> list[float]:
    """Compute the nine model features directly from their definitions."""
    z = samples[:500]
    standardized = (z.real - z.real.mean()) / z.real.std()
    magnitudes = np.abs(np.fft.fft(z))
    power = np.mean(np.abs(z) ** 2)
    probs = magnitudes / magnitudes.sum()
    moments = [
        z.real.mean(),
        z.real.var(),
        np.mean(standardized**3),
        np.mean(standardized**4) - 3,
    ]
    return [
        *moments,
        magnitudes.mean(),
        -probs @ np.log(probs),
        power,
        power * len(z),
        10 * np.log10(100 * power),
    ]
