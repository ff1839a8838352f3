"""The catalogue of modulation schemes: names, bits per symbol and constellations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from iqloom.constants import SAMPLE_RATE, SAMPLES_PER_SYMBOL
from iqloom.functions.sql import build_case_sql, literal

MAX_SCHEMES = 64


@dataclass(frozen=True, eq=False)
class Scheme:
    """A modulation scheme. `symbols[k]` is the symbol encoded by the complex constellation point `points[k]`."""

    name: str
    index: int
    bits_per_symbol: int
    points: np.ndarray
    symbols: np.ndarray

    @cached_property
    def symbol_bits(self) -> np.ndarray:
        """Lookup table whose row `s` holds the bits of symbol `s`, most significant first."""
        values = np.arange(1 << self.bits_per_symbol, dtype=np.int32)
        return (
            values[:, None] >> np.arange(self.bits_per_symbol, dtype=np.int32)[::-1]
        ) & 1


@dataclass(frozen=True, eq=False)
class Catalogue:
    """Modulation schemes, ordered by catalogue index.

    The size is bounded at load time, so lookups can be literal expressions and constellations can be serialised
    in task closures. This avoids joining on the label, a low-cardinality join key that would cause data skew.
    """

    schemes: tuple[Scheme, ...]
    symbol_rate: float = SAMPLE_RATE / SAMPLES_PER_SYMBOL

    @classmethod
    def from_table(cls, schemes_df: DataFrame) -> Catalogue:
        """Load a `schemes` table. Raise `ValueError` if it is empty or has more than `MAX_SCHEMES` rows."""
        rows = schemes_df.take(MAX_SCHEMES + 1)
        if not 0 < len(rows) <= MAX_SCHEMES:
            raise ValueError(f"a catalogue holds 1 to {MAX_SCHEMES} schemes")
        schemes = (
            Scheme(
                row.scheme,
                row.scheme_idx,
                row.bits_per_symbol,
                np.array([complex(point.i, point.q) for point in sorted(row.points)]),
                np.array(
                    [point.symbol for point in sorted(row.points)], dtype=np.int32
                ),
            )
            for row in rows
        )
        return cls(tuple(sorted(schemes, key=lambda scheme: scheme.index)))

    @classmethod
    def standard(cls) -> Catalogue:
        """Build a catalogue of Gray-coded BPSK, QPSK and 16-QAM, each with unit mean power."""
        gray_code = np.array([0, 1, 3, 2], dtype=np.int32)
        levels = np.array([-3, -1, 1, 3]) / np.sqrt(10)
        qam_points = np.add.outer(levels, 1j * levels).ravel()
        return cls(
            (
                Scheme("BPSK", 0, 1, np.array([1 + 0j, -1 + 0j]), gray_code[:2]),
                Scheme(
                    "QPSK",
                    1,
                    2,
                    np.array([1 + 1j, -1 + 1j, -1 - 1j, 1 - 1j]) / np.sqrt(2),
                    gray_code,
                ),
                Scheme(
                    "16-QAM",
                    2,
                    4,
                    qam_points,
                    np.add.outer(4 * gray_code, gray_code).ravel(),
                ),
            )
        )

    def __iter__(self) -> Iterator[Scheme]:
        return iter(self.schemes)

    def __getitem__(self, name: str) -> Scheme:
        return self.schemes[self.names.index(name)]

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(scheme.name for scheme in self.schemes)

    def throughput(self, name: str) -> float:
        """Return a scheme's nominal throughput in bits per second, ignoring errors."""
        return self[name].bits_per_symbol * float(self.symbol_rate)

    def contains(self, label_col: str) -> Column:
        """Check whether the label exactly matches a scheme name. Return null for a null label."""
        return expr(f"{label_col} IN ({', '.join(map(literal, self.names))})")

    def index_of(self, label_col: str) -> Column:
        """Map the label to its catalogue index, or null for an unknown scheme."""
        return expr(
            build_case_sql(label_col, {scheme.name: scheme.index for scheme in self})
        )

    def throughput_of(self, label_col: str) -> Column:
        """Map the label to its nominal `throughput`, or null for an unknown scheme."""
        return expr(
            build_case_sql(
                label_col, {name: self.throughput(name) for name in self.names}
            )
        )

    def accepts(self, label_col: str, symbols_col: str) -> Column:
        """Check that the symbol array is non-empty and contains only valid symbols for the labelled scheme."""
        alphabet_size = build_case_sql(
            label_col, {scheme.name: 1 << scheme.bits_per_symbol for scheme in self}
        )
        return expr(
            f"(array_max({symbols_col}) < {alphabet_size} AND forall({symbols_col}, symbol -> symbol >= 0)) IS TRUE"
        )
