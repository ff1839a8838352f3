"""Feature extraction and spectral analysis for captures.

Two feature profiles share the same column names. The I/Q profile is computed from raw samples and requires
no information about the sender. The bit profile is computed from bits demodulated with the labelled scheme,
so it depends on the label and can't be computed for an unknown signal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, posexplode, size

from iqloom.catalogue import Catalogue
from iqloom.constants import (
    CAPTURE_SYMBOLS,
    FEATURE_TABLE_COLUMNS,
    FEATURE_WINDOW,
    LABEL,
    MODEL_INPUTS,
    NOISE_FLOOR,
)
from iqloom.functions.arrays import energy, head
from iqloom.functions.demodulation import Receiver
from iqloom.functions.spectrum import (
    bin_frequency,
    estimate_snr,
    magnitude_spectrum,
    segment_spectra,
    signal_features,
)
from iqloom.operators.captures import (
    truncate_samples,
    intact,
    filter_labelled,
    deduplicate_captures,
)
from iqloom.session import limit_arrow_batch_size


def with_iq_features(df: DataFrame, window: int = FEATURE_WINDOW) -> DataFrame:
    """Add the nine model inputs, computed from the first `window` samples. Overwrites `snr_db` with the estimate."""
    with_features = df.withColumn(
        "_features", signal_features(head("i", window), head("q", window))
    )
    return (
        with_features.select("*", "_features.*")
        .drop("_features")
        .withColumn("snr_db", estimate_snr("signal_power"))
    )


def iq_features(captures: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the I/Q-profile features of each valid capture, followed by `extra_cols`."""
    return deduplicate_captures(
        with_iq_features(intact(captures)).select(
            "capture_id", *MODEL_INPUTS, *extra_cols
        )
    )


def bit_profile_features(receiver: Receiver) -> Column:
    """Return a struct of features from a labelled capture's leading bits, demodulated over the standard length."""
    return signal_features(
        receiver.bits(
            *_truncate_to_standard_length(receiver), LABEL, length=FEATURE_WINDOW
        )
    )


def bit_features(
    captures: DataFrame, receiver: Receiver, *extra_cols: str
) -> DataFrame:
    """Return the bit-profile features of each labelled capture, followed by `extra_cols`."""
    with_features = filter_labelled(captures, receiver.catalogue).withColumn(
        "features", bit_profile_features(receiver)
    )
    return deduplicate_captures(
        with_features.select("capture_id", "features.*", *extra_cols)
    )


def bit_feature_table(
    captures: DataFrame, receiver: Receiver, *extra_cols: str
) -> DataFrame:
    """Build the bit-profile feature table at standard length, plus `extra_cols`. Expects distinct labelled captures."""
    errors = receiver.errors(
        *_truncate_to_standard_length(receiver),
        f"slice(truth, 1, {CAPTURE_SYMBOLS})",
        LABEL,
    )
    return captures.withColumns(
        {"features": bit_profile_features(receiver), "errors": errors}
    ).select(
        "capture_id",
        "features.*",
        "snr_db",
        LABEL,
        "errors.ber",
        receiver.catalogue.throughput_of(LABEL).alias("throughput"),
        "errors.raw_ber",
        *extra_cols,
    )


def build_iq_feature_table(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Build the I/Q-profile feature table from valid captures. Link metrics are null if the scheme is unknown."""
    with_errors = intact(limit_arrow_batch_size(captures)).withColumn(
        "errors", receiver.errors("i", "q", "truth", LABEL)
    )
    metrics = {
        "ber": col("errors.ber"),
        "throughput": receiver.catalogue.throughput_of(LABEL),
    }
    return deduplicate_captures(
        with_iq_features(with_errors)
        .withColumns(metrics)
        .select("capture_id", *FEATURE_TABLE_COLUMNS)
    )


def power_energy(
    captures: DataFrame,
    *extra_cols: str,
    window: int | None = None,
    noise_floor: float = NOISE_FLOOR,
) -> DataFrame:
    """Compute power, energy and estimated SNR per valid capture, over all samples or only the first `window`."""
    valid_df = (
        intact(captures)
        if window is None
        else truncate_samples(intact(captures), window)
    )
    with_energy = valid_df.select(
        "capture_id",
        size("i").alias("n_samples"),
        energy("i", "q").alias("energy"),
        *extra_cols,
    )
    with_power = deduplicate_captures(with_energy).withColumn(
        "signal_power", expr("energy / n_samples")
    )
    estimated_snr = estimate_snr("signal_power", noise_floor).alias("estimated_snr_db")
    return with_power.select(
        "capture_id", "n_samples", "signal_power", "energy", estimated_snr, *extra_cols
    )


def spectral_features(captures: DataFrame) -> DataFrame:
    """Compute mean spectral magnitude and spectral entropy over all samples of each valid capture."""
    with_features = intact(captures).withColumns(
        {"n_samples": size("i"), "features": signal_features("i", "q")}
    )
    return deduplicate_captures(
        with_features.select(
            "capture_id", "n_samples", "features.fft_mean", "features.spectral_entropy"
        )
    )


def fft_magnitude(captures: DataFrame) -> DataFrame:
    """Return the full-length FFT magnitude of each valid capture, one row per frequency bin."""
    deduplicated = deduplicate_captures(intact(captures).select("capture_id", "i", "q"))
    bins = deduplicated.select(
        "capture_id",
        size("i").alias("n_bins"),
        posexplode(magnitude_spectrum("i", "q")).alias("bin", "magnitude"),
    )
    frequency = bin_frequency("bin", "n_bins")
    return bins.select(
        "capture_id", "bin", frequency.alias("frequency_hz"), "magnitude"
    )


def mean_spectrum(
    captures: DataFrame, catalogue: Catalogue, segment_length: int = FEATURE_WINDOW
) -> DataFrame:
    """Compute mean and peak magnitude per scheme and bin, over all complete segments of the labelled captures."""
    eligible = filter_labelled(captures, catalogue).filter(size("i") >= segment_length)
    spectra = deduplicate_captures(
        eligible.select(
            "capture_id",
            LABEL,
            segment_spectra("i", "q", segment_length).alias("spectra"),
        )
    )
    bins = spectra.select(LABEL, "spectra.*").select(
        LABEL,
        "n_segments",
        posexplode(arrays_zip("total", "peak")).alias("bin", "magnitude"),
    )
    return bins.groupBy(LABEL, "bin").agg(
        F.sum("n_segments").alias("n_segments"),
        (F.sum("magnitude.total") / F.sum("n_segments")).alias("mean_magnitude"),
        F.max("magnitude.peak").alias("max_magnitude"),
    )


def _truncate_to_standard_length(receiver: Receiver) -> tuple[Column, Column]:
    """Truncate `i` and `q` to the standard number of symbols, including the last symbol's full pulse."""
    samples_per_symbol = receiver.samples_per_symbol
    length = (
        receiver.offset
        + (CAPTURE_SYMBOLS - 1) * samples_per_symbol
        + max(len(receiver.taps), samples_per_symbol)
    )
    return head("i", length), head("q", length)
