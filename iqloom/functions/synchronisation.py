"""Blind estimation of symbol timing, gain and carrier.

A hardware receiver tracks these with feedback loops, one sample at a time. A stored recording allows
feed-forward estimators, which are non-causal and can be vectorised: Oerder and Meyr (1988) for timing, and Viterbi
and Viterbi (1983) for the carrier. None of them uses the transmitted symbols.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from iqloom.catalogue import Catalogue
from iqloom.constants import SAMPLES_PER_SYMBOL
from iqloom.functions.arrow import array_udf, as_complex
from iqloom.functions.demodulation import Receiver, nearest_points, squared_distances
from iqloom.functions.filters import MATCHED_TAPS, apply_fir_filter
from iqloom.functions.sql import ColumnLike

# Averaging window of each estimator, in symbols. Drift slower than the window is tracked.
TIMING_SPAN = 192
GAIN_SPAN = 256
PHASE_SPAN = 64
FREQUENCY_SPAN = 256

# Search range for the receiver's clock error, as a fraction of the nominal rate.
MAX_CLOCK_ERROR = 0.0025

# Zero-padding factor for FFT peak searches. Padding uses up to a kilobyte per sample, so a spectrum larger
# than WHOLE_SPECTRUM_BINS is computed in PADDING parts, one at a time.
PADDING = 16
WHOLE_SPECTRUM_BINS = 1 << 19


def refine_phase(
    i: ColumnLike,
    q: ColumnLike,
    scheme: ColumnLike,
    receiver: Receiver,
    iterations: int,
) -> Column:
    """Return a constant, decision-directed `phase_rad` estimate per row and the derotated symbols `i`, `q`."""

    @array_udf("struct<phase_rad:double, i:array<double>, q:array<double>>")
    def fit_phase(i, q, name):
        received = receiver.symbol_samples(i, q)
        points = receiver.catalogue[name].points
        phase, derotated = 0.0, received
        for _ in range(iterations):
            correlation = (
                received * points[nearest_points(derotated, points)].conj()
            ).sum()
            previous_phase = phase
            phase = float(np.angle(correlation)) if correlation else 0.0
            if phase == previous_phase:
                break
            derotated = received * np.exp(-1j * phase)
        return phase, derotated.real.copy(), derotated.imag.copy()

    return fit_phase(i, q, scheme)


def recover_timing(
    i: ColumnLike, q: ColumnLike, taps: tuple[float, ...] = MATCHED_TAPS
) -> Column:
    """Return one unit-power sample per symbol (`i`, `q`) and the `sample_offset` of the first symbol.

    The matched filter output peaks when aligned with a symbol, so its power contains a tone at
    the symbol rate. The phase of that tone gives the symbol clock.
    """
    sps = SAMPLES_PER_SYMBOL

    @array_udf("struct<sample_offset:int, i:array<double>, q:array<double>>")
    def track_symbol_clock(i, q):
        filtered = as_complex(apply_fir_filter(i, taps), apply_fir_filter(q, taps))
        sample_indices = np.arange(len(filtered))
        power = np.abs(filtered) ** 2
        tone = (power - _moving_average(power, TIMING_SPAN * sps)) * np.exp(
            2j * np.pi * sample_indices / sps
        )
        delay = (
            np.unwrap(np.angle(_moving_average(tone, TIMING_SPAN * sps)))
            * sps
            / (2 * np.pi)
        )
        delay -= sps * (np.rint(delay[0]) // sps)
        clock = (sample_indices - delay) / sps
        symbol_indices = np.arange(max(1, int(clock[-1] + 0.5 / sps) + 1))
        instants = np.rint(np.interp(symbol_indices, clock, sample_indices)).astype(int)
        # A symbol truncated by the end of the recording overlaps only part of the filter, so scale it up to compensate.
        overlap = apply_fir_filter(
            np.ones(len(i)), np.square(taps) / np.square(taps).sum()
        )[instants]
        received = filtered[instants] / np.maximum(overlap, 1 / sps)
        gain = np.sqrt(_moving_average(np.abs(received) ** 2, GAIN_SPAN))
        symbols = received / np.where(gain > 0, gain, 1.0)
        return instants[0], symbols.real.copy(), symbols.imag.copy()

    return track_symbol_clock(i, q)


def recover_pulse_timing(
    i: ColumnLike, q: ColumnLike, taps: ColumnLike, offset: ColumnLike
) -> Column:
    """Return one unit-power sample per pulse (`i`, `q`) using per-row `taps`, or empty arrays for null samples.

    The first pulse starts `delay_samples` after the row's `offset`, from half a sample early to nearly a symbol
    late. `clock_error` is the fraction by which the pulse period exceeds its nominal value. They are estimated from
    the phase and frequency of the tone in the matched filter's output power. The filter output is then interpolated
    at the sampling instants.
    """
    timing_udf = array_udf(
        "struct<delay_samples:double, clock_error:double, i:array<double>, q:array<double>>"
    )
    return timing_udf(_estimate_pulse_timing)(i, q, taps, offset)


def recover_carrier(
    i: ColumnLike, q: ColumnLike, label: ColumnLike, catalogue: Catalogue
) -> Column:
    """Remove the carrier from unit-power symbols (`i`, `q`) and report its mean `frequency_hz` and initial `phase_rad`.

    `scheme` is the label if it is in the catalogue, otherwise the best-fitting scheme. Candidate phase tracks of
    increasing complexity, starting with no correction, are compared using the Bayesian information criterion (BIC)
    so that noise isn't mistaken for drift. A constellation is invariant under rotation by `ambiguity_rad`;
    the ambiguity is resolved by choosing the initial phase closest to zero.
    """
    carrier_fields = "frequency_hz:double, phase_rad:double, ambiguity_rad:double"

    @array_udf(
        f"struct<scheme:string, {carrier_fields}, i:array<double>, q:array<double>>"
    )
    def track_carrier(i, q, name):
        return _fit_carrier(i, q, name, catalogue)

    return track_carrier(i, q, label)


def receive_synchronised(
    settings: Sequence[ColumnLike],
    i: ColumnLike,
    q: ColumnLike,
    truth: str,
    scheme: str,
    catalogue: Catalogue,
    n_bits: int | None,
) -> Column:
    """Run `recover_pulse_timing`, `recover_carrier` and `Receiver.receive_with` in sequence in a single Python UDF.

    Returns a struct of their estimates, `bits` and `ber`, without the intermediate symbols. Null for null samples.
    """
    receiver = Receiver(catalogue, samples_per_symbol=1)
    estimate_fields = "delay_samples:double, clock_error:double, frequency_hz:double, phase_rad:double"

    @array_udf(f"struct<{estimate_fields}, bits:array<int>, ber:double>")
    def synchronise_pulses(taps, offset, differential, i, q, transmitted, name):
        if i is None:
            return None
        delay, clock_error, *resampled_iq = _estimate_pulse_timing(i, q, taps, offset)
        _, frequency, phase, _, *derotated_iq = _fit_carrier(
            *resampled_iq, name, catalogue
        )
        demodulated = receiver.read_pulses(
            np.ones(1), 0, differential, *derotated_iq, transmitted, name, n_bits
        )
        return delay, clock_error, frequency, phase, *demodulated

    return synchronise_pulses(
        *settings, i, q, when(catalogue.accepts(scheme, truth), expr(truth)), scheme
    )


def _estimate_pulse_timing(
    i: np.ndarray | None, q: np.ndarray | None, taps: np.ndarray, offset: int
) -> tuple:
    sps = SAMPLES_PER_SYMBOL
    if i is None or (n_valid := len(i) - len(taps) + 1 - offset) <= 0:
        return None, None, np.zeros(0), np.zeros(0)
    filtered = as_complex(apply_fir_filter(i, taps), apply_fir_filter(q, taps))
    power = np.abs(filtered[offset : offset + n_valid]) ** 2
    size = PADDING << n_valid.bit_length()
    search_radius = int(size / sps * MAX_CLOCK_ERROR)
    candidate_bins = size // sps + np.array(
        sorted(range(-search_radius, search_radius + 1), key=abs)
    )
    spectrum = _padded_spectrum_bins(power - power.mean(), size, candidate_bins)
    peak_index = np.abs(spectrum).argmax()
    period = size / candidate_bins[peak_index]
    delay = (0.5 - np.angle(spectrum[peak_index]) / (2 * np.pi) * period) % period - 0.5
    received = _interpolate_cubic(
        filtered,
        offset + delay + period * np.arange((n_valid + 1 - delay) // period + 1),
    )
    gain = np.sqrt(_moving_average(np.abs(received) ** 2, GAIN_SPAN))
    symbols = received / np.where(gain > 0, gain, 1.0)
    return delay, period / sps - 1, symbols.real.copy(), symbols.imag.copy()


def _fit_carrier(
    i: np.ndarray, q: np.ndarray, name: str | None, catalogue: Catalogue
) -> tuple:
    if not len(i):
        return name, None, None, None, i, q
    symbols = as_complex(i, q)
    penalty = np.log(len(i) + 1) / len(i)
    fits = (
        (
            _negative_log_likelihood(symbols * np.exp(-1j * track), scheme.points)
            + dof * penalty,
            scheme.name,
            track,
        )
        for scheme in ([catalogue[name]] if name in catalogue.names else catalogue)
        for dof, track in _candidate_phase_tracks(symbols, scheme.points)
    )
    _, name, track = min(fits, key=lambda fit: fit[0])
    derotated = symbols * np.exp(-1j * track)
    frequency = (
        (track[-1] - track[0])
        / max(1, len(i) - 1)
        * catalogue.symbol_rate
        / (2 * np.pi)
    )
    ambiguity = 2 * np.pi / _symmetry_order(catalogue[name].points)
    return (
        name,
        frequency,
        track[0],
        ambiguity,
        derotated.real.copy(),
        derotated.imag.copy(),
    )


def _candidate_phase_tracks(
    symbols: np.ndarray, points: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the degrees of freedom and per-symbol carrier phase of each candidate track."""
    # Raising the symbols to the constellation's order of symmetry removes the modulation and leaves a tone.
    order = _symmetry_order(points)
    tone = symbols**order * np.mean(points**order).conj()
    indices = np.arange(len(tone))
    yield 0, 0.0 * indices
    ramps = [(1, 0.0 * indices), (3, _peak_frequency(tone) * indices)]
    if len(tone) > FREQUENCY_SPAN:
        blocks = np.array_split(indices, -(-len(tone) // FREQUENCY_SPAN))
        frequencies = [_peak_frequency(tone[block]) for block in blocks]
        ramps.append(
            (
                1 + 2 * len(blocks),
                np.interp(
                    indices, [block.mean() for block in blocks], frequencies
                ).cumsum(),
            )
        )
    for dof, ramp in ramps:
        residual = tone * np.exp(-1j * ramp)
        yield dof, (ramp + np.angle(residual.sum())) / order
        phase_drift = np.unwrap(np.angle(_moving_average(residual, PHASE_SPAN)))
        yield dof + len(tone) / PHASE_SPAN, (ramp + phase_drift) / order


def _symmetry_order(points: np.ndarray) -> int:
    return next(
        (n for n in (2, 4, 8, 16) if abs(np.mean(points**n)) > 0.05), len(points)
    )


def _peak_frequency(tone: np.ndarray) -> float:
    """Return the frequency of the spectral peak, in radians per sample."""
    size = PADDING << len(tone).bit_length()
    if size <= WHOLE_SPECTRUM_BINS:
        peak_bin = np.abs(np.fft.fft(tone, size)).argmax()
    else:
        spectra = (
            np.abs(_decimated_spectrum(tone, size, first_bin))
            for first_bin in range(PADDING)
        )
        _, peak_bin = min(
            (-part.max(), first_bin + PADDING * part.argmax())
            for first_bin, part in enumerate(spectra)
        )
    return 2 * np.pi * ((peak_bin / size + 0.5) % 1 - 0.5)


def _padded_spectrum_bins(
    values: np.ndarray, size: int, bins: np.ndarray
) -> np.ndarray:
    """Return the given lower-half FFT bins of a real signal zero-padded to `size`."""
    if size <= WHOLE_SPECTRUM_BINS:
        return np.fft.rfft(values, size)[bins]
    spectrum = np.empty(len(bins), np.complex128)
    for first_bin in range(PADDING):
        mask = bins % PADDING == first_bin
        spectrum[mask] = _decimated_spectrum(values, size, first_bin)[
            bins[mask] // PADDING
        ]
    return spectrum


def _decimated_spectrum(values: np.ndarray, size: int, first_bin: int) -> np.ndarray:
    """Return every `PADDING`th bin of the padded spectrum from `first_bin`, using a frequency shift and a short FFT."""
    shifted = np.zeros(size // PADDING, np.complex128)
    np.multiply(
        values,
        np.exp(-2j * np.pi * first_bin / size * np.arange(len(values))),
        out=shifted[: len(values)],
    )
    return np.fft.fft(shifted, out=shifted)


def _negative_log_likelihood(symbols: np.ndarray, points: np.ndarray) -> float:
    """Return the negative log-likelihood per symbol, assuming equiprobable points and Gaussian noise."""
    distances = squared_distances(symbols, points)
    min_dist = distances.min(axis=0)
    variance = max(min_dist.mean(), 1e-6)
    return np.log(variance) + np.mean(
        min_dist / variance
        - np.log(np.exp((min_dist - distances) / variance).mean(axis=0))
    )


def _interpolate_cubic(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Interpolate at fractional positions using a cubic through the four nearest samples."""
    base_indices = np.floor(positions).astype(int)
    nodes = np.arange(-1, 3)
    weights = np.vander(positions - base_indices, 4) @ np.linalg.inv(np.vander(nodes))
    return (weights * values.take(base_indices[:, None] + nodes, mode="clip")).sum(
        axis=1
    )


def _moving_average(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a centred moving average, with the window truncated at both ends."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    indices = np.arange(len(values))
    start = np.maximum(indices - window_size // 2, 0)
    end = np.minimum(indices + window_size // 2, len(values))
    return (prefix_sums[end] - prefix_sums[start]) / (end - start)
