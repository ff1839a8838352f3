"""Blind demodulation recovers the exact bits transmitted over a time-varying channel."""

import numpy as np
import pytest

from iqloom.functions.demodulation import Receiver
from iqloom.functions.filters import root_raised_cosine
from iqloom.operators.demodulation import demodulate_unsynchronised
from iqloom.operators.link import sweep_chunks, build_symbol_chunks
from iqloom.plans import captures_sql, demodulation
from iqloom.sources.inputs import Inputs
from tests.awkward import CONSTELLATION_SIZES
from tests.support import modulate, noise, run_sql, shape_pulses

SCHEMA = "capture_id string, modulation_type string, i array<float>, q array<float>, truth array<int>"
N_SYMBOLS = 3000
CHANNELS = {
    "clean": {},
    "late": {"delay": 3},
    "turned": {"phase": -0.6, "gain": 0.02},
    "detuned": {"frequency_hz": 140.0},
    "slow clock": {"delay": 1, "clock_error": 5e-4},
    "fast clock": {"delay": 2, "clock_error": -5e-4},
    "all drifting": {
        "delay": 2,
        "phase": 0.4,
        "frequency_hz": -25.0,
        "sweep_hz": 40.0,
        "fading": 0.25,
        "wobble": 0.4,
    },
}


def apply_channel(
    samples,
    delay=0,
    clock_error=0,
    gain=1,
    fading=0,
    phase=0,
    wobble=0,
    frequency_hz=0,
    sweep_hz=0,
):
    indices = np.arange(int((len(samples) + delay) * (1 + clock_error)))
    progress = indices / len(indices)
    resampled = np.interp(
        indices / (1 + clock_error) - delay, np.arange(len(samples)), samples, left=0
    )
    carrier_phase = (
        phase
        + wobble * np.sin(9 * progress)
        + 2 * np.pi * np.cumsum(frequency_hz + sweep_hz * progress) / 32_000
    )
    noisy = resampled + noise(np.random.default_rng(1), len(indices), 24)
    return (
        noisy * gain * (1 + fading * np.sin(5 * progress)) * np.exp(1j * carrier_phase)
    )


@pytest.mark.parametrize("scheme", CONSTELLATION_SIZES)
def test_recovers_bits_on_all_channels_with_and_without_label(spark, catalogue, scheme):
    truth = np.random.default_rng(0).integers(
        CONSTELLATION_SIZES[scheme], size=N_SYMBOLS
    )
    tx_bits = [
        int(bit)
        for symbol in truth
        for bit in f"{symbol:0{catalogue[scheme].bits_per_symbol}b}"
    ]
    rows = []
    for name, channel in CHANNELS.items():
        rx_samples = apply_channel(modulate(scheme, truth), **channel)
        i, q = rx_samples.real.tolist(), rx_samples.imag.tolist()
        rows += [(f"{name}/{label}", label, i, q, None) for label in (scheme, None)]
    demodulated_rows = demodulate_unsynchronised(
        spark.createDataFrame(rows * 2, SCHEMA), catalogue
    ).collect()
    assert len(demodulated_rows) == len(rows)
    for row in demodulated_rows:
        channel = CHANNELS[row.capture_id.split("/")[0]]
        assert (row.scheme, row.sample_offset) == (
            scheme,
            channel.get("delay", 0),
        ), row.capture_id
        assert row.frequency_hz == pytest.approx(
            channel.get("frequency_hz", 0) + channel.get("sweep_hz", 0) / 2, abs=1
        )
        assert row.bits[: len(tx_bits)] == tx_bits, row.capture_id


@pytest.mark.parametrize("scheme", ["BPSK", "QPSK"])
def test_recovers_band_limited_differential_signals_at_any_phase_offset(
    spark, catalogue, scheme
):
    modulation = catalogue[scheme]
    taps = root_raised_cosine()
    phase_steps = np.random.default_rng(2).integers(len(modulation.points), size=600)
    impulses = np.kron(
        modulation.points[phase_steps.cumsum() % len(modulation.points)], [4, 0, 0, 0]
    )
    rows = []
    for phase in range(7):
        rx_samples = apply_channel(
            np.convolve(impulses, taps), delay=1, phase=phase, frequency_hz=30
        )
        rows.append(
            (
                str(phase),
                scheme,
                rx_samples.real.tolist(),
                rx_samples.imag.tolist(),
                modulation.symbols[phase_steps].tolist(),
            )
        )
    demodulated_df = demodulate_unsynchronised(
        spark.createDataFrame(rows, SCHEMA), catalogue, taps, differential=True
    )
    # Skip only the first symbol, which has no phase reference.
    expected_bits = (
        modulation.symbol_bits[modulation.symbols[phase_steps[1:]]].ravel().tolist()
    )
    for row in demodulated_df.collect():
        assert (
            row.bits[modulation.bits_per_symbol :][: len(expected_bits)]
            == expected_bits
        )
        assert row.ber <= 1 / len(phase_steps)


def test_demodulates_all_valid_captures_even_if_short_or_silent(spark, awkward_folder):
    demodulated_rows = demodulation.demodulate_unsynchronised(
        spark, awkward_folder
    ).collect()
    valid_ids = run_sql(awkward_folder, captures_sql.POWER_ENERGY)[
        "capture_id"
    ].to_pylist()
    assert sorted(row.capture_id for row in demodulated_rows) == sorted(valid_ids)
    assert all(
        row.bits and np.isfinite([row.frequency_hz, row.phase_rad]).all()
        for row in demodulated_rows
    )


def test_matched_filter_receiver_sweeps_chunk_with_packet_loss(spark, catalogue):
    truth = np.random.default_rng(3).integers(4, size=2000).tolist()
    taps = root_raised_cosine()
    indexed_samples = enumerate(
        shape_pulses("QPSK", truth, taps, offset=5, differential=True).tolist()
    )
    rows = [
        (1, 480_000 + index, z.real, z.imag)
        for index, z in indexed_samples
        if index not in range(4000, 4032)
    ]
    samples_df = spark.createDataFrame(
        rows, "stream_id long, sample_idx long, i float, q float"
    )
    log_schema = "stream_id long, chunk_no long, modulation_type string, snr_db double, truth array<int>"
    log_df = spark.createDataFrame([(1, 1, "QPSK", None, truth)], log_schema)
    receiver = Receiver(catalogue, taps=taps, offset=5, differential=True)
    bpsk, qpsk, _ = (
        sweep_chunks(build_symbol_chunks(samples_df, log_df, receiver), receiver)
        .first()
        .sweep
    )
    assert 0 < qpsk.ber < 0.006 and bpsk.ber > 0.4


@pytest.mark.parametrize("tables", ["recorded_folder", "large_recorded_folder"])
def test_synchronisation_improves_on_baseline_ber_for_recorded_captures(
    spark, request, tables
):
    recorded_folder = request.getfixturevalue(tables)
    baseline_df = demodulation.error_rates(spark, recorded_folder).selectExpr(
        "capture_id", "ber AS plain"
    )
    joined_df = demodulation.demodulate_unsynchronised(spark, recorded_folder).join(
        baseline_df, "capture_id"
    )
    assert joined_df.filter("ber > plain + 0.02").isEmpty()
    # Exclude flat and truncated recordings: no receiver can recover their missing symbols.
    recoverable_df = (
        Inputs(spark, recorded_folder)
        .read("captures")
        .filter("array_min(i) < array_max(i) AND 4 * size(truth) < size(i) + 4")
    )
    recovered_ber, baseline_ber = (
        joined_df.join(recoverable_df, "capture_id", "left_semi")
        .selectExpr("avg(ber)", "avg(plain)")
        .first()
    )
    assert recovered_ber < baseline_ber / 4
