"""Filter, reshape and augment captures: rows with a `capture_id` and arrays `i` and `q`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    expr,
    posexplode,
    unix_millis,
    when,
)

from iqloom.catalogue import Catalogue
from iqloom.constants import CAPTURE_SAMPLES, CAPTURE_SYMBOLS, LABEL, SEED, SNR_RANGE_DB
from iqloom.functions.arrays import truncate_or_pad, head, is_finite_array
from iqloom.functions.draws import random_uniform, with_gaussian_noise
from iqloom.functions.names import SIGNAL_FILE, TRUTH_FILE
from iqloom.functions.numeric import finite_or_default


def deduplicate_captures(df: DataFrame) -> DataFrame:
    """Return one row per `capture_id`, assuming rows with the same ID are identical.

    Duplicates are dropped map-side before the shuffle, however many there are. Most operators call this after
    reducing the samples to a few values, to avoid shuffling samples. Operators whose per-capture work costs more
    than the shuffle call it first, so that a heavily duplicated capture can't cause a straggler task.
    """
    return df.dropDuplicates(["capture_id"])


def has_valid_samples() -> Column:
    """Return true if `i` and `q` are non-empty, of equal length and all finite; otherwise false or null."""
    return (
        expr("array_size(i) = array_size(q)")
        & is_finite_array("i")
        & is_finite_array("q")
    )


def intact(captures: DataFrame) -> DataFrame:
    return captures.filter(has_valid_samples())


def filter_labelled(captures: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Keep valid captures whose label exactly matches a scheme in the catalogue."""
    return intact(captures.filter(catalogue.contains(LABEL)))


def filter_verifiable(captures: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Keep labelled captures whose transmitted symbols are known and valid for their scheme."""
    return filter_labelled(captures, catalogue).filter(
        catalogue.accepts(LABEL, "truth")
    )


def truncate_samples(df: DataFrame, length: int) -> DataFrame:
    """Truncate `i` and `q` to their first `length` samples."""
    return df.withColumns({"i": head("i", length), "q": head("q", length)})


def resize_arrays(df: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Truncate or zero-pad each array column in `lengths` to its target length."""
    return df.withColumns(
        {
            name: truncate_or_pad(name, size, df.schema[name].dataType.elementType)
            for name, size in lengths.items()
        }
    )


def standardise_length(
    captures: DataFrame,
    n_samples: int = CAPTURE_SAMPLES,
    n_symbols: int = CAPTURE_SYMBOLS,
) -> DataFrame:
    """Resize each capture to the standard length and record how many samples were truncated or padded."""
    length_diff = array_size("i") - n_samples
    with_counts = deduplicate_captures(
        captures.select("capture_id", "i", "q", "truth")
    ).withColumns(
        {
            "n_cut": when(length_diff < 0, 0).otherwise(length_diff),
            "n_padded": when(length_diff > 0, 0).otherwise(-length_diff),
        }
    )
    return resize_arrays(
        with_counts, {"i": n_samples, "q": n_samples, "truth": n_symbols}
    )


def explode_samples(captures: DataFrame) -> DataFrame:
    """Return one row per sample with its squared magnitude. Non-finite components become null."""
    deduplicated = deduplicate_captures(
        captures.filter("array_size(i) = array_size(q)").select("capture_id", "i", "q")
    )
    samples = deduplicated.select(
        "capture_id", posexplode(arrays_zip("i", "q")).alias("place", "sample")
    )
    i, q = (finite_or_default(f"double(sample.{name})") for name in "iq")
    return samples.select(
        "capture_id",
        col("place").cast("bigint").alias("sample_idx"),
        i.alias("i"),
        q.alias("q"),
        (i * i + q * q).alias("sample_power"),
    )


def add_noise(
    captures: DataFrame,
    snr_range_db: tuple[float, float] = SNR_RANGE_DB,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic noisy copy of each valid capture, at an SNR drawn uniformly per capture."""
    low, high = snr_range_db
    return (
        deduplicate_captures(intact(captures).select("capture_id", "i", "q"))
        .withColumn(
            "added_snr_db",
            random_uniform("snr", "capture_id", low=low, high=high, seed=seed),
        )
        .withColumn(
            "noisy", with_gaussian_noise("i", "q", "added_snr_db", "capture_id", seed)
        )
        .selectExpr(
            "capture_id", "added_snr_db", "noisy.i AS noisy_i", "noisy.q AS noisy_q"
        )
    )


def select_sidecar_fields(captures: DataFrame) -> DataFrame:
    """Return the six sidecar fields of each capture. `samples` is the symbol count, as in the sidecar format."""
    return deduplicate_captures(
        captures.select(
            "capture_id",
            when(col(LABEL) != "", col(LABEL)).alias("signal_type"),
            finite_or_default("snr_db").alias("snr_db"),
            array_size("truth").alias("samples"),
            unix_millis("captured_at").alias("timestamp"),
        )
    ).withColumns(
        {
            "file_path": SIGNAL_FILE.path_of("capture_id"),
            "bits_file": TRUTH_FILE.path_of("capture_id"),
        }
    )
