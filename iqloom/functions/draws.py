"""Deterministic pseudo-random values derived from row keys, stable across task retries and repartitioning."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from iqloom.constants import SEED
from iqloom.functions.arrow import array_udf
from iqloom.functions.sql import ColumnLike


def draw(salt: str, *key_cols: ColumnLike, seed: int = SEED) -> Column:
    """Hash the key to a uniformly distributed 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_uniform(
    salt: str, *key_cols: ColumnLike, low: float, high: float, seed: int = SEED
) -> Column:
    """Return a uniformly distributed value in `[low, high)`."""
    fraction = shiftrightunsigned(draw(salt, *key_cols, seed=seed), 12) / float(1 << 52)
    return low + (high - low) * fraction


def with_gaussian_noise(
    i: ColumnLike,
    q: ColumnLike,
    snr_db: ColumnLike,
    key_col: ColumnLike,
    seed: int = SEED,
) -> Column:
    """Return a struct of `i` and `q` with complex white Gaussian noise added at `snr_db`, assuming unit signal power.

    Noise is generated in sample order, so truncating a sequence before or after adding it gives the same values.
    """

    @array_udf("struct<i:array<double>, q:array<double>>")
    def add_gaussian_noise(i, q, snr_db, row_seed):
        noise_std = 10 ** (-snr_db / 20) / np.sqrt(2)
        noise = np.random.default_rng(row_seed % (1 << 64)).normal(
            0.0, noise_std, (len(i), 2)
        )
        return i + noise[:, 0], q + noise[:, 1]

    return add_gaussian_noise(i, q, snr_db, draw("noise", key_col, seed=seed))
