"""Pulse-shaped signals are recovered despite fractional delay, clock error, gain drift and carrier offset."""

import tracemalloc
from itertools import product

import duckdb
import numpy as np
import pytest

from iqloom.cli import main
from iqloom.functions import synchronisation
from iqloom.functions.filters import root_raised_cosine
from iqloom.operators.shaped import recover_shaped
from iqloom.plans import demodulation, files, files_sql
from iqloom.plans.shared_sql import SNR_BAND
from iqloom.sources.inputs import Inputs
from iqloom.sources.schemas import INPUT_SCHEMAS
from iqloom.sources.table import Table
from tests.awkward import CONSTELLATION_SIZES
from tests.support import assert_same_rows, noise, run_sql, shape_pulses


def simulate_unsynchronised_signal(
    tx_samples: np.ndarray, offset: int, delay: float, clock_error: float, phase: float
) -> np.ndarray:
    """Simulate an unsynchronised receiver's samples, using sinc interpolation rather than the receiver's own method."""
    indices = np.arange(len(tx_samples) + 12)
    resampled = (
        np.sinc(
            (offset + (indices - offset - delay) / (1 + clock_error))[:, None]
            - np.arange(len(tx_samples))
        )
        @ tx_samples
    )
    carrier_phase = phase + np.cumsum(0.002 + 0.001 * np.sin(indices / 400))
    noisy = resampled + noise(np.random.default_rng(1), len(indices), 25)
    return noisy * 0.3 * (1 + 0.3 * np.sin(indices / 450)) * np.exp(1j * carrier_phase)


@pytest.mark.parametrize(
    "scheme, differential",
    [("BPSK", True), ("QPSK", True), ("QPSK", False), ("16-QAM", False)],
)
def test_recovers_all_bits_with_fractional_delay_and_clock_error(
    spark, catalogue, scheme, differential
):
    truth = np.random.default_rng(0).integers(CONSTELLATION_SIZES[scheme], size=500)
    rows = []
    channels = list(
        product([0.25, 0.35, 0.5], [0, 0.5, 1.25, 2.5, 3], [-0.002, 0, 0.002])
    )
    for recording_id, (roll_off, delay, clock_error) in enumerate(channels):
        taps = root_raised_cosine(roll_off, 11)
        offset = recording_id % 24
        tx_samples = shape_pulses(scheme, truth, taps, offset, differential)
        rx_samples = simulate_unsynchronised_signal(
            tx_samples,
            offset,
            delay,
            clock_error,
            recording_id if differential else 0.3,
        )
        arrays = rx_samples.real.tolist(), rx_samples.imag.tolist(), truth.tolist()
        rows.append((recording_id, scheme, 25.0, taps, offset, differential, *arrays))
    recovered_rows = recover_shaped(
        spark.createDataFrame(rows * 2, INPUT_SCHEMAS["shaped_captures"]), catalogue
    ).collect()
    # With differential coding, skip only the first symbol, which has no phase reference.
    tx_bits = catalogue[scheme].symbol_bits[truth].ravel()
    start_bit = differential * catalogue[scheme].bits_per_symbol
    for row, (_, delay, clock_error) in zip(
        sorted(recovered_rows), channels, strict=True
    ):
        assert row.bits[start_bit : len(tx_bits)] == tx_bits[start_bit:].tolist()
        assert row.delay_samples == pytest.approx(delay, abs=0.3)
        assert row.clock_error == pytest.approx(clock_error, abs=3e-4)


def test_returns_bits_or_failure_reason_even_for_short_or_silent_recordings(
    spark, awkward_folder
):
    recovered_df = demodulation.recover_shaped_captures(spark, awkward_folder)
    expected_ids = run_sql(
        awkward_folder, "SELECT DISTINCT recording_id FROM shaped_captures"
    )
    assert_same_rows(
        recovered_df.where("(reason IS NULL) != (bits IS NULL)")
        .select("recording_id")
        .toArrow(),
        expected_ids,
    )
    baseline = run_sql(
        awkward_folder,
        f"SELECT recording_id, ber AS plain_ber FROM ({files_sql.EXTRACT_SHAPED_FEATURES})",
    )
    assert_same_rows(
        recovered_df.where("reason IS NULL").select(*baseline.column_names).toArrow(),
        baseline,
    )


@pytest.mark.parametrize(
    "tables, bound", [("recorded_folder", 0.05), ("large_recorded_folder", 0.015)]
)
def test_ber_is_bounded_across_all_recordings(spark, request, tables, bound):
    folder = request.getfixturevalue(tables)
    ber_pdf = (
        demodulation.recover_shaped_captures(spark, folder)
        .drop("bits")
        .toPandas()
        .set_index("recording_id")
    )
    assert (
        ber_pdf.ber.mean() < bound < 0.1 < ber_pdf.plain_ber.mean()
        and (ber_pdf.ber - ber_pdf.plain_ber).max() < 0.02
    )
    # Exclude flat and truncated recordings: no receiver can recover their missing symbols.
    complete_df = (
        Inputs(spark, folder)
        .read("shaped_captures")
        .where("array_max(i) > 0 AND 4 * size(truth) < size(i)")
    )
    recoverable_pdf = ber_pdf.loc[
        complete_df.select("recording_id").distinct().toPandas().recording_id
    ]
    assert (
        recoverable_pdf.ber.mean() < 0.01
        and recoverable_pdf.ber[recoverable_pdf.snr_db >= 12].max() <= 0.005
    )


def test_ber_curves_cover_all_verifiable_recordings(spark, large_recorded_folder):
    curves = demodulation.shaped_recovery_by_snr(spark, large_recorded_folder).toArrow()
    baseline_sql = f"""
        SELECT modulation_type, {SNR_BAND} AS snr_band, count(*) AS n_recordings, avg(ber) AS mean_plain_ber
        FROM features WHERE ber IS NOT NULL AND snr_db IS NOT NULL GROUP BY ALL
    """
    features = files.extract_shaped_features(spark, large_recorded_folder).toArrow()
    expected = (
        duckdb.from_arrow(features).query("features", baseline_sql).to_arrow_table()
    )
    assert_same_rows(curves.select(expected.column_names), expected)
    assert all(
        band["mean_ber"] <= band["mean_plain_ber"] for band in curves.to_pylist()
    )


def test_synchronise_option_builds_training_csv_from_recovered_bits(
    spark, recorded_folder, tmp_path
):
    main(["shaped-features", "--synchronise", recorded_folder, str(tmp_path)], spark)
    recovered_df = demodulation.recover_shaped_captures(spark, recorded_folder).where(
        "reason IS NULL"
    )
    written_df = Table(spark, tmp_path / "features").read()
    assert_same_rows(
        written_df.select("snr_db", "ber").toArrow(),
        recovered_df.select("snr_db", "ber").toArrow(),
    )


def synchronise_and_demodulate(samples: np.ndarray, taps, catalogue) -> list:
    """Return the timing and carrier estimates and the demodulated symbols."""
    delay, clock_error, *aligned_iq = synchronisation._estimate_pulse_timing(
        samples.real, samples.imag, np.array(taps), 0
    )
    return [
        delay,
        clock_error,
        *synchronisation._fit_carrier(*aligned_iq, "QPSK", catalogue)[1:],
    ]


def test_synchronising_long_recording_uses_bounded_memory_per_sample(catalogue):
    samples = noise(np.random.default_rng(2), 300_000, 0)
    tracemalloc.start()
    try:
        synchronise_and_demodulate(samples, root_raised_cosine(0.35, 11), catalogue)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 150 * len(samples)


@pytest.mark.parametrize("gain", [0, 1])
@pytest.mark.parametrize("clock_error", [-0.002, 0, 0.0011])
def test_chunked_spectrum_estimates_match_full_spectrum(
    catalogue, monkeypatch, gain, clock_error
):
    taps = root_raised_cosine(0.35, 11)
    tx_samples = shape_pulses(
        "QPSK", np.random.default_rng(3).integers(4, size=300), taps, 0, True
    )
    samples = gain * simulate_unsynchronised_signal(
        tx_samples, 0, 1.25, clock_error, 0.3
    )
    expected = synchronise_and_demodulate(samples, taps, catalogue)
    monkeypatch.setattr(synchronisation, "WHOLE_SPECTRUM_BINS", 0)
    assert np.hstack(
        synchronise_and_demodulate(samples, taps, catalogue)
    ) == pytest.approx(np.hstack(expected), abs=1e-10)
