"""Queries on the samples, features and spectra of stored captures."""

from pyspark.sql import DataFrame, SparkSession

from iqloom.operators import captures, features, profiles
from iqloom.sources.inputs import Inputs


def iq_components(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each capture into one row per sample, with its squared magnitude."""
    return captures.explode_samples(Inputs(spark, folder).read("captures"))


def fit_length(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate or zero-pad each capture to 2,000 samples and 500 symbols."""
    return captures.standardise_length(Inputs(spark, folder).read("captures"))


def add_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Add reproducible noise to each capture, at a random per-capture SNR between 0 and 40 dB."""
    return captures.add_noise(Inputs(spark, folder).read("captures"))


def iq_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the nine model inputs for each capture from its first 500 raw samples."""
    return features.iq_features(Inputs(spark, folder).read("captures"))


def bit_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eight signal features for each labelled capture from its first 500 demodulated bits."""
    inputs = Inputs(spark, folder)
    return features.bit_features(inputs.read("captures"), inputs.receiver)


def power_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute power, energy and the power-based SNR estimate over all samples of each capture."""
    return features.power_energy(Inputs(spark, folder).read("captures"))


def fft_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the two-sided magnitude spectrum over all samples of each capture, with one row per bin."""
    return features.fft_magnitude(Inputs(spark, folder).read("captures"))


def capture_spectral_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean spectral magnitude and spectral entropy over all samples of each capture."""
    return features.spectral_features(Inputs(spark, folder).read("captures"))


def mean_spectrum_by_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and peak spectrum of each scheme over all 500-sample segments of its captures."""
    inputs = Inputs(spark, folder)
    return features.mean_spectrum(inputs.read("captures"), inputs.catalogue)


def snr_estimate_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias and RMSE of the SNR estimate, per 5 dB band of true SNR."""
    return profiles.snr_estimate_bias(Inputs(spark, folder).read("captures"))


def train_serve_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew between each bit-profile feature and the I/Q-profile feature of the same name."""
    inputs = Inputs(spark, folder)
    return profiles.train_serve_skew(inputs.read("captures"), inputs.receiver)
