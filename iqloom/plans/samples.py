"""Batch and streaming queries on sample rows from live receivers."""

from pyspark.sql import DataFrame, SparkSession

from iqloom.constants import CHUNK_KEY
from iqloom.ml.dataset import is_trainable
from iqloom.operators import chunks, drift, profiles, samples
from iqloom.sources.inputs import Inputs
from iqloom.sources.workspace import new_run_folder
from iqloom.streaming.chunks import (
    start_chunk_features,
    start_chunking_by_count,
    start_chunking_by_time,
    whole_windows,
)


def signal_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, variance, skewness and kurtosis over all samples of each chunk."""
    return samples.signal_moments(Inputs(spark, folder).read("stream_samples"))


def chunk_spectral_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean spectral magnitude and spectral entropy over all samples of each chunk."""
    return chunks.chunk_spectral_features(Inputs(spark, folder).read("stream_samples"))


def filter_stream_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the four-tap matched filter to each stream, across chunk boundaries and lost packets."""
    return samples.apply_fir_filter(Inputs(spark, folder).read("stream_samples"))


def stream_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of missing samples in each stream."""
    return samples.find_stream_gaps(Inputs(spark, folder).read("stream_samples"))


def stream_power_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate sample power percentiles per stream to detect dead, noisy or overdriven receivers."""
    return profiles.power_quantiles(Inputs(spark, folder).read("stream_samples"))


def sample_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate delivery latency percentiles per stream and count samples that miss the 15-second cycle."""
    return profiles.delay_quantiles(Inputs(spark, folder).read("stream_samples"))


def live_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly drift per feature between live chunks and the training table to detect stale training data."""
    inputs = Inputs(spark, folder)
    live = drift.monthly_features(inputs.read("stream_samples"))
    train = inputs.read("feature_rows").filter(is_trainable())
    return drift.feature_drift(live, train, "month")


def chunk_stream_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Split the sample stream into chunks of 480,000 sample indices, with one row of ordered samples per chunk."""
    job = start_chunking_by_count(
        Inputs(spark, folder), new_run_folder(spark, "chunks")
    ).wait()
    stored = job.table("chunks").read()
    return stored.select(
        *CHUNK_KEY,
        "chunk_start",
        "n_samples",
        "first_idx",
        "last_idx",
        "is_complete",
        "i",
        "q"
    )


def chunk_stream_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Group the sample stream into 15-second tumbling windows so that receivers can be compared."""
    job = start_chunking_by_time(
        Inputs(spark, folder), new_run_folder(spark, "windows")
    ).wait()
    return whole_windows(job.table("windows").read())


def stream_chunk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the nine model features for each chunk, updating them as its samples arrive."""
    job = start_chunk_features(
        Inputs(spark, folder), new_run_folder(spark, "chunk-features")
    ).wait()
    return job.table("features").read()
