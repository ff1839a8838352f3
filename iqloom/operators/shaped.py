"""Operators on pulse-shaped (band-limited) recordings, each with its own receiver settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, coalesce, col, count, when

from iqloom.catalogue import Catalogue
from iqloom.constants import FEATURE_WINDOW, LABEL
from iqloom.functions.arrays import is_finite_array
from iqloom.functions.demodulation import Receiver
from iqloom.functions.numeric import finite_or_default, is_finite, snr_band
from iqloom.functions.spectrum import signal_features
from iqloom.functions.synchronisation import receive_synchronised
from iqloom.operators.captures import has_valid_samples
from iqloom.session import limit_arrow_batch_size

RECEIVER_SETTING_COLUMNS = ("taps", "sample_offset", "differential")


def shaped_features(
    recordings: DataFrame, catalogue: Catalogue, synchronise: bool = False
) -> DataFrame:
    """Return one row per recording with its bit-profile features, or the first `reason` it can't be demodulated.

    Pulses are sampled at their nominal timing unless `synchronise` is set, which synchronises as in `recover_shaped`.
    Samples are read once and never shuffled. Samples of invalid recordings don't leave the JVM.
    """
    receive_fn = _receive_with_sync if synchronise else _receive_nominal
    received_df = _validate_recordings(recordings, catalogue).withColumn(
        "received", receive_fn(catalogue, FEATURE_WINDOW)
    )
    features_df = received_df.withColumn(
        "features", signal_features("received.bits")
    ).select(
        "recording_id",
        "features.*",
        finite_or_default("snr_db").alias("snr_db"),
        LABEL,
        "received.ber",
        catalogue.throughput_of(LABEL).alias("throughput"),
        "reason",
    )
    return features_df.dropDuplicates(["recording_id"])


def recover_shaped(recordings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per recording with its bits after clock, gain and carrier recovery, or the failure `reason`.

    `delay_samples`, `clock_error`, `frequency_hz` and `phase_rad` are the estimated receiver offsets; they are null if
    the recording is shorter than one pulse. Where the transmitted symbols are known, `ber` and `plain_ber` are the bit
    error rates with and without synchronisation. Those symbols are used only for scoring. Without differential
    coding, the first symbol's phase offset must be less than half the constellation's rotational symmetry angle.
    """
    validated_df = _validate_recordings(recordings, catalogue).withColumn(
        "plain", _receive_nominal(catalogue, 0)
    )
    recovered_df = validated_df.withColumn(
        "received", _receive_with_sync(catalogue, None)
    ).select(
        "recording_id",
        LABEL,
        finite_or_default("snr_db").alias("snr_db"),
        "reason",
        "received.delay_samples",
        "received.clock_error",
        "received.frequency_hz",
        "received.phase_rad",
        array_size("received.bits").alias("n_bits"),
        "received.bits",
        col("plain.ber").alias("plain_ber"),
        "received.ber",
    )
    return recovered_df.dropDuplicates(["recording_id"])


def recovery_by_snr(recordings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Aggregate BER with and without synchronisation, per scheme and 5 dB band of true SNR.

    Only recordings with valid ground truth are included.
    """
    recovered_df = recover_shaped(
        recordings.filter(is_finite("snr_db") & catalogue.accepts(LABEL, "truth")),
        catalogue,
    )
    grouped = recovered_df.filter("reason IS NULL").groupBy(
        LABEL, snr_band("snr_db").alias("snr_band")
    )
    return grouped.agg(
        count("*").alias("n_recordings"),
        avg("plain_ber").alias("mean_plain_ber"),
        avg("ber").alias("mean_ber"),
        F.max("ber").alias("max_ber"),
    )


def _validate_recordings(recordings: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add `reason`, the first failed validation check, and null out the samples of invalid recordings."""
    checks = {
        "bad_samples": has_valid_samples(),
        "unknown_scheme": catalogue.contains(LABEL),
        "bad_taps": is_finite_array("taps"),
        "bad_offset": col("sample_offset") >= 0,
        "unknown_coding": col("differential").isNotNull(),
    }
    reason = coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in checks.items())
    )
    masked_samples = {name: when(col("reason").isNull(), col(name)) for name in "iq"}
    return (
        limit_arrow_batch_size(recordings)
        .withColumn("reason", reason)
        .withColumns(masked_samples)
    )


def _receive_nominal(catalogue: Catalogue, n_bits: int) -> Column:
    return Receiver(catalogue).receive_with(
        RECEIVER_SETTING_COLUMNS, "i", "q", "truth", LABEL, n_bits
    )


def _receive_with_sync(catalogue: Catalogue, n_bits: int | None) -> Column:
    return receive_synchronised(
        RECEIVER_SETTING_COLUMNS, "i", "q", "truth", LABEL, catalogue, n_bits
    )
