"""Queries that demodulate stored captures."""

from pyspark.sql import DataFrame, SparkSession

from iqloom.functions.demodulation import Receiver
from iqloom.ml import constellations
from iqloom.operators import demodulation, link, shaped
from iqloom.sources.inputs import Inputs


def decide_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hard decision (nearest constellation point) for each symbol of each labelled capture."""
    return demodulation.decide_symbols(*_load_captures_and_receiver(spark, folder))


def symbols_to_bits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demodulated bits of each labelled capture, with and without differential decoding."""
    return demodulation.symbols_to_bits(*_load_captures_and_receiver(spark, folder))


def error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bit, symbol and raw error rates of each labelled capture."""
    return demodulation.error_rates(*_load_captures_and_receiver(spark, folder))


def sweep_schemes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error rates and throughput for each capture under every scheme, regardless of its label."""
    return link.explode_sweep(
        link.sweep_captures(*_load_captures_and_receiver(spark, folder)), "capture_id"
    )


def matched_filter_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bit errors of each capture with and without a matched filter before the symbol decision."""
    return demodulation.matched_filter_errors(
        *_load_captures_and_receiver(spark, folder)
    )


def timing_offset_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each capture's bit error rate at all four sampling offsets, and identify the best offset."""
    return demodulation.timing_offset_search(
        *_load_captures_and_receiver(spark, folder)
    )


def refine_carrier_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each capture's constant phase error, and compute its bit error rate before and after correction."""
    return demodulation.refine_carrier_phase(
        *_load_captures_and_receiver(spark, folder)
    )


def demodulate_unsynchronised(spark: SparkSession, folder: str) -> DataFrame:
    """Demodulate each capture using blind recovery of drifting gain, timing, phase and frequency."""
    inputs = Inputs(spark, folder)
    return demodulation.demodulate_unsynchronised(
        inputs.read("captures"), inputs.catalogue
    )


def recover_shaped_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the bits of each pulse-shaped recording, synchronised or not, and estimate its receiver offsets."""
    inputs = Inputs(spark, folder)
    return shaped.recover_shaped(inputs.read("shaped_captures"), inputs.catalogue)


def shaped_recovery_by_snr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scheme's BER curve on the pulse-shaped recordings, with and without synchronisation."""
    inputs = Inputs(spark, folder)
    return shaped.recovery_by_snr(inputs.read("shaped_captures"), inputs.catalogue)


def ber_by_snr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scheme's BER curve: the pooled bit error rate per 5 dB band of true SNR."""
    return demodulation.ber_by_snr(*_load_captures_and_receiver(spark, folder))


def symbol_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Build the confusion matrix of transmitted and received symbols, to find error-prone constellation points."""
    return demodulation.symbol_confusion(*_load_captures_and_receiver(spark, folder))


def fit_constellations(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each scheme's constellation points to all received symbols, to validate or replace the catalogue."""
    return constellations.fit_constellations(
        *_load_captures_and_receiver(spark, folder)
    )


def _load_captures_and_receiver(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Receiver]:
    inputs = Inputs(spark, folder)
    return inputs.read("captures"), inputs.receiver
