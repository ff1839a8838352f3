"""Descriptive statistics of features and streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    unix_micros,
)

from iqloom.constants import (
    CHUNK_SECONDS,
    FEATURE_WINDOW,
    LABEL,
    MODEL_INPUTS,
    SCHEME_NAMES,
)
from iqloom.functions.demodulation import Receiver
from iqloom.functions.numeric import finite_or_default, is_finite, snr_band
from iqloom.operators.captures import filter_labelled, deduplicate_captures
from iqloom.operators.features import (
    bit_profile_features,
    power_energy,
    with_iq_features,
)
from iqloom.operators.samples import usable, deduplicate_sample_values

# The rank error of an approximate percentile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 5_000


def feature_profile(
    features: DataFrame, labels: Sequence[str] = SCHEME_NAMES
) -> DataFrame:
    """Compute count, mean, population standard deviation and range of each model input's finite values, per label."""
    return (
        _unpivot_features(features, labels)
        .groupBy(LABEL, "feature")
        .agg(
            F.count("value").alias("n_values"),
            count_if(col("value").isNull()).alias("n_missing"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def feature_quantiles(
    features: DataFrame,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    labels: Sequence[str] = SCHEME_NAMES,
) -> DataFrame:
    """Compute approximate percentiles of each model input's finite values, per label."""
    values_df = _unpivot_features(features, labels).filter(col("value").isNotNull())
    return _approx_percentiles(
        values_df, [LABEL, "feature"], percents, "quantile_value", n_values=F.count("*")
    )


def power_quantiles(
    samples: DataFrame, percents: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of sample power per stream, to detect dead or overdriven receivers."""
    i = col("i").cast("double")
    q = col("q").cast("double")
    powers_df = deduplicate_sample_values(usable(samples), ["stream_id"], i * i + q * q)
    return _approx_percentiles(
        powers_df, ["stream_id"], percents, "sample_power", n_samples=F.count("*")
    )


def delay_quantiles(
    samples: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of delivery delay per stream, and count samples more than one chunk late."""
    delay_us = unix_micros("received_at") - unix_micros("ts")
    delays_df = deduplicate_sample_values(
        samples.filter(col("ts").isNotNull()), ["stream_id"], delay_us
    )
    n_late = count_if(col("value") > CHUNK_SECONDS * 1_000_000)
    return _approx_percentiles(
        delays_df,
        ["stream_id"],
        percents,
        "delay_us",
        n_samples=F.count("*"),
        n_late=n_late,
    )


def snr_estimate_bias(captures: DataFrame) -> DataFrame:
    """Compute the bias and RMSE of the I/Q profile's SNR estimate, per band of true SNR."""
    estimates_df = power_energy(
        captures.filter(is_finite("snr_db")), "snr_db", window=FEATURE_WINDOW
    )
    error = col("estimated_snr_db") - col("snr_db")
    return (
        estimates_df.filter(col("estimated_snr_db").isNotNull())
        .groupBy(snr_band("snr_db").alias("snr_band"))
        .agg(
            F.count("*").alias("n_captures"),
            avg("snr_db").alias("mean_true_db"),
            avg("estimated_snr_db").alias("mean_estimate_db"),
            avg(error).alias("bias_db"),
            sqrt(avg(error * error)).alias("rmse_db"),
        )
    )


def train_serve_skew(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Compare each bit-profile (training) feature with the I/Q (serving) feature of the same name, per scheme."""
    bit_features_df = filter_labelled(captures, receiver.catalogue).withColumn(
        "bits", bit_profile_features(receiver)
    )
    combined_df = with_iq_features(
        bit_features_df.withColumn("trained", struct("bits.*", "snr_db"))
    )
    stack_args = ", ".join(f"'{name}', trained.{name}, {name}" for name in MODEL_INPUTS)
    return (
        deduplicate_captures(
            combined_df.select("capture_id", LABEL, "trained", *MODEL_INPUTS)
        )
        .selectExpr(
            LABEL,
            f"stack({len(MODEL_INPUTS)}, {stack_args}) AS (feature, train, serve)",
        )
        .withColumn("comparable", is_finite("train", "serve"))
        .groupBy(LABEL, "feature")
        .agg(
            expr("count_if(comparable) AS n_captures"),
            expr("avg(train) FILTER (WHERE comparable) AS train_mean"),
            expr("avg(serve) FILTER (WHERE comparable) AS serve_mean"),
            expr("avg(abs(train - serve)) FILTER (WHERE comparable) AS mean_abs_gap"),
        )
    )


def _unpivot_features(features: DataFrame, labels: Sequence[str]) -> DataFrame:
    values_df = features.filter(col(LABEL).isin(*labels)).unpivot(
        LABEL, list(MODEL_INPUTS), "feature", "value"
    )
    return values_df.withColumn("value", finite_or_default("value"))


def _approx_percentiles(
    values_df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    output_col: str,
    **counts: Column,
) -> DataFrame:
    """Return one row per group and percentile. Only bounded-size sketches are shuffled, never the raw values."""
    percentiles = percentile_approx(
        "value", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    aggregated_df = values_df.groupBy(*keys).agg(
        percentiles.alias("found"),
        *(count.alias(name) for name, count in counts.items()),
    )
    exploded_percentiles = inline(arrays_zip(lit(list(percents)), "found")).alias(
        "percent", output_col
    )
    return aggregated_df.select(*keys, *counts, exploded_percentiles).select(
        *keys, "percent", *counts, output_col
    )
