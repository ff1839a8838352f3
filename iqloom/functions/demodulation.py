"""Hard-decision (nearest-point) demodulation of synchronised samples, and its error rates."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from iqloom.catalogue import Catalogue, Scheme
from iqloom.constants import SAMPLES_PER_SYMBOL
from iqloom.functions.arrow import array_udf, as_complex
from iqloom.functions.filters import apply_fir_filter
from iqloom.functions.layout import SampleLayout
from iqloom.functions.sql import ColumnLike


class ErrorMetrics(NamedTuple):
    """Error metrics for a received sequence, truncated or zero-padded to the transmitted length.

    `ber` and `ser` are the bit and symbol error rates. `raw_ber` compares transmitted *symbols* directly with
    received *bits*: it equals `ber` for one-bit schemes, but is high for other schemes even on an error-free link.
    """

    n_bits: int
    bit_errors: int
    ber: float
    ser: float
    raw_ber: float


@dataclass(frozen=True)
class Receiver:
    """Builds Column expressions that demodulate arrays of finite samples.

    Symbol k is sampled at index `samples_per_symbol * k + offset`. With `taps`, it is the FIR filter output over
    the samples starting at that index, zero-padded past the end. With `normalize`, each row's symbols are scaled
    to unit mean power, making the result independent of gain. A `differential` receiver decodes the difference
    between consecutive constellation point indices. Scheme columns must contain catalogue scheme names.
    """

    catalogue: Catalogue
    samples_per_symbol: int = SAMPLES_PER_SYMBOL
    offset: int = 0
    taps: tuple[float, ...] = ()
    normalize: bool = True
    differential: bool = False

    def decisions(self, i: ColumnLike, q: ColumnLike, scheme: ColumnLike) -> Column:
        """Return a struct of the detected constellation `point_idxs` and their corresponding `symbols`."""

        @array_udf("struct<point_idxs:array<int>, symbols:array<int>>")
        def decide(i, q, scheme_name):
            point_idxs = self._decide(
                self.symbol_samples(i, q), self.catalogue[scheme_name]
            )
            return (
                point_idxs.astype(np.int32),
                self.catalogue[scheme_name].symbols[point_idxs],
            )

        return decide(i, q, scheme)

    def bits(
        self,
        i: ColumnLike,
        q: ColumnLike,
        scheme: ColumnLike,
        length: int | None = None,
    ) -> Column:
        """Demodulate to bits, most significant first, truncated or zero-padded to `length` if given."""

        @array_udf("array<int>")
        def decide_bits(i, q, scheme_name):
            modulation = self.catalogue[scheme_name]
            bits = _symbols_to_bits(
                modulation.symbols[self._decide(self.symbol_samples(i, q), modulation)],
                modulation,
            )
            return bits if length is None else _truncate_or_pad(bits, length)

        return decide_bits(i, q, scheme)

    def both_codings(self, i: ColumnLike, q: ColumnLike, scheme: ColumnLike) -> Column:
        """Return a struct of non-differential `bits` and `differential_bits`, decoded from the same decisions."""

        @array_udf("struct<bits:array<int>, differential_bits:array<int>>")
        def decode_both_ways(i, q, scheme_name):
            modulation = self.catalogue[scheme_name]
            point_idxs = nearest_points(self.symbol_samples(i, q), modulation.points)
            return _symbols_to_bits(
                modulation.symbols[point_idxs], modulation
            ), _symbols_to_bits(
                modulation.symbols[_differential_decode(point_idxs, modulation)],
                modulation,
            )

        return decode_both_ways(i, q, scheme)

    def errors(self, i: ColumnLike, q: ColumnLike, truth: str, scheme: str) -> Column:
        """Return a struct of `ErrorMetrics` against `truth`, or null if `truth` is invalid for the scheme."""

        @array_udf(
            "struct<n_bits:int, bit_errors:int, ber:double, ser:double, raw_ber:double>"
        )
        def count_errors(i, q, tx_symbols, scheme_name):
            return (
                None
                if tx_symbols is None
                else self._compare(
                    tx_symbols,
                    scheme_name,
                    *self._numbered_symbols(i, q, None),
                    scheme_name
                )
            )

        return count_errors(i, q, self._valid(truth, scheme), scheme)

    def ber_by_offset(
        self, i: ColumnLike, q: ColumnLike, truth: str, scheme: str
    ) -> Column:
        """Return an array of bit error rates, one per sampling offset within a symbol. `truth` must be valid."""
        receivers = [
            replace(self, offset=offset) for offset in range(self.samples_per_symbol)
        ]

        @array_udf("array<double>")
        def sweep_offsets(i, q, tx_symbols, scheme_name):
            return [
                self._compare(
                    tx_symbols,
                    scheme_name,
                    *receiver._numbered_symbols(i, q, None),
                    scheme_name
                ).ber
                for receiver in receivers
            ]

        return sweep_offsets(i, q, truth, scheme)

    def receive_with(
        self,
        settings: Sequence[ColumnLike],
        i: ColumnLike,
        q: ColumnLike,
        truth: str,
        scheme: str,
        n_bits: int | None,
    ) -> Column:
        """Demodulate with per-row settings into a struct of `bits` and `ber`, or null for null samples.

        `settings` holds the taps, offset and differential flag columns. Only symbols whose pulse lies entirely
        within the recording are demodulated. `bits` is truncated or zero-padded to `n_bits` if given.
        """

        @array_udf("struct<bits:array<int>, ber:double>")
        def receive_pulses(taps, offset, differential, i, q, tx_symbols, scheme_name):
            return (
                None
                if i is None
                else self.read_pulses(
                    taps, offset, differential, i, q, tx_symbols, scheme_name, n_bits
                )
            )

        return receive_pulses(*settings, i, q, self._valid(truth, scheme), scheme)

    def sweep(
        self,
        i: ColumnLike,
        q: ColumnLike,
        truth: str,
        scheme: str,
        layout: SampleLayout | None = None,
    ) -> Column:
        """Return the `throughput` of every catalogue scheme, along with its `ber` and `raw_ber` against `truth`.

        The error rates are null if `truth` is invalid for the transmitted scheme. `layout` gives the sample
        positions of a packed chunk. Missing samples count as zero in the filter, and a symbol whose first
        sample is missing is decoded as 0.
        """
        catalogue = self.catalogue

        @array_udf(
            "array<struct<scheme:string, ber:double, raw_ber:double, throughput:double>>"
        )
        def sweep_schemes(i, q, tx_symbols, tx_scheme_name, *layout_arrays):
            if tx_symbols is None:
                return [
                    (candidate.name, None, None, catalogue.throughput(candidate.name))
                    for candidate in catalogue
                ]
            symbol_idxs, samples = self._numbered_symbols(
                i, q, layout.positions(*layout_arrays) if layout else None
            )
            metrics_by_scheme = {
                name: self._compare(
                    tx_symbols, tx_scheme_name, symbol_idxs, samples, name
                )
                for name in catalogue.names
            }
            return [
                (name, metrics.ber, metrics.raw_ber, catalogue.throughput(name))
                for name, metrics in metrics_by_scheme.items()
            ]

        return sweep_schemes(
            i,
            q,
            self._valid(truth, scheme),
            scheme,
            *(layout.columns if layout else ())
        )

    def read_pulses(
        self,
        taps: np.ndarray,
        offset: int,
        differential: bool,
        i: np.ndarray,
        q: np.ndarray,
        tx_symbols: np.ndarray | None,
        scheme_name: str,
        n_bits: int | None,
    ) -> tuple[np.ndarray, float | None]:
        """Return the bits and bit error rate for one row of `receive_with`. Runs on executors."""
        receiver = replace(self, differential=differential)
        modulation = self.catalogue[scheme_name]
        complete_pulses = slice(
            offset, max(len(i) - len(taps) + 1, 0), self.samples_per_symbol
        )
        samples = self._scaled(
            apply_fir_filter(i, taps)[complete_pulses],
            apply_fir_filter(q, taps)[complete_pulses],
        )
        rx_bits = _symbols_to_bits(
            modulation.symbols[receiver._decide(samples, modulation)], modulation
        )
        tx_bits = (
            None if tx_symbols is None else _symbols_to_bits(tx_symbols, modulation)
        )
        ber = (
            None
            if tx_symbols is None
            else np.mean(tx_bits != _truncate_or_pad(rx_bits, len(tx_bits)))
        )
        return rx_bits if n_bits is None else _truncate_or_pad(rx_bits, n_bits), ber

    def symbol_samples(self, i: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Downsample a row to one complex value per symbol. Runs on executors."""
        if self.taps:
            i = apply_fir_filter(i, self.taps)
            q = apply_fir_filter(q, self.taps)
        sampling_instants = slice(self.offset, None, self.samples_per_symbol)
        return self._scaled(i[sampling_instants], q[sampling_instants])

    def _valid(self, truth: str, scheme: str) -> Column:
        return when(self.catalogue.accepts(scheme, truth), expr(truth))

    def _numbered_symbols(
        self, i: np.ndarray, q: np.ndarray, positions: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        if positions is None:
            samples = self.symbol_samples(i, q)
            return np.arange(len(samples)), samples
        if self.taps:
            dense_iq = np.zeros((2, positions[-1] + 1))
            dense_iq[:, positions] = i, q
            i, q = (
                apply_fir_filter(values, self.taps)[positions] for values in dense_iq
            )
        symbol_idxs, phases = np.divmod(
            positions - self.offset, self.samples_per_symbol
        )
        is_sampling_instant = (phases == 0) & (symbol_idxs >= 0)
        return symbol_idxs[is_sampling_instant], self._scaled(
            i[is_sampling_instant], q[is_sampling_instant]
        )

    def _decide(self, samples: np.ndarray, scheme: Scheme) -> np.ndarray:
        point_idxs = nearest_points(samples, scheme.points)
        return (
            _differential_decode(point_idxs, scheme)
            if self.differential
            else point_idxs
        )

    def _compare(
        self,
        tx_symbols: np.ndarray,
        tx_scheme_name: str,
        symbol_idxs: np.ndarray,
        samples: np.ndarray,
        rx_scheme_name: str,
    ) -> ErrorMetrics:
        """Compute error metrics, demodulating only enough symbols to cover the transmitted sequence.

        `symbol_idxs` holds the symbol index of each sample, in ascending order.
        """
        tx_bits = _symbols_to_bits(tx_symbols, self.catalogue[tx_scheme_name])
        rx_scheme = self.catalogue[rx_scheme_name]
        n_bits = len(tx_bits)
        rx_symbols = np.zeros(
            max(len(tx_symbols), math.ceil(n_bits / rx_scheme.bits_per_symbol)),
            np.int32,
        )
        n_in_range = np.searchsorted(symbol_idxs, len(rx_symbols))
        rx_symbols[symbol_idxs[:n_in_range]] = rx_scheme.symbols[
            self._decide(samples[:n_in_range], rx_scheme)
        ]
        rx_bits = _symbols_to_bits(rx_symbols, rx_scheme)
        pairs = ((tx_bits, rx_bits), (tx_symbols, rx_symbols), (tx_symbols, rx_bits))
        bit_errors, symbol_errors, raw_errors = (
            np.count_nonzero(tx != rx[: len(tx)]) for tx, rx in pairs
        )
        return ErrorMetrics(
            n_bits,
            bit_errors,
            bit_errors / n_bits,
            symbol_errors / len(tx_symbols),
            raw_errors / len(tx_symbols),
        )

    def _scaled(self, i: np.ndarray, q: np.ndarray) -> np.ndarray:
        i, q = i.astype(np.float64), q.astype(np.float64)
        energy = (i * i + q * q).sum() if self.normalize else 0.0
        scale = np.sqrt(energy / len(i)) if energy else 1.0
        return as_complex(i / scale, q / scale)


def squared_distances(samples: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per sample. Runs on executors."""
    return (samples.real - points.real[:, None]) ** 2 + (
        samples.imag - points.imag[:, None]
    ) ** 2


def nearest_points(samples: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the index of each sample's nearest point, breaking ties by lowest index. Runs on executors."""
    return squared_distances(samples, points).argmin(axis=0)


def _differential_decode(point_idxs: np.ndarray, scheme: Scheme) -> np.ndarray:
    return np.diff(point_idxs, prepend=0) % len(scheme.points)


def _symbols_to_bits(symbols: np.ndarray, scheme: Scheme) -> np.ndarray:
    return scheme.symbol_bits.take(symbols, axis=0).ravel()


def _truncate_or_pad(values: np.ndarray, length: int) -> np.ndarray:
    pad_length = length - len(values)
    return (
        values[:length]
        if pad_length <= 0
        else np.concatenate([values, np.zeros(pad_length, values.dtype)])
    )
