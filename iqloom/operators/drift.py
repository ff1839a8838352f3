"""Measure feature drift between serving data and training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, inline, struct, when

from iqloom.constants import CHUNK_KEY, MODEL_INPUTS
from iqloom.functions.clock import utc_month
from iqloom.functions.numeric import is_finite
from iqloom.operators.chunks import FEATURE_WINDOW_PACKING
from iqloom.operators.features import with_iq_features
from iqloom.operators.ordering import with_range_partition_id, with_running_total
from iqloom.operators.samples import assign_chunks


def monthly_features(samples: DataFrame) -> DataFrame:
    """Return each chunk's model inputs, if all are finite, with the UTC `month` in which its first sample arrived."""
    chunked = assign_chunks(samples)
    arrival_times = chunked.groupBy(*CHUNK_KEY).agg(
        F.min("received_at").alias("received_at")
    )
    with_features = with_iq_features(
        FEATURE_WINDOW_PACKING.pack(chunked).join(arrival_times, list(CHUNK_KEY))
    )
    # Inline a one-element or null array, because a filter would be pushed down and compute the features twice.
    valid_features = when(is_finite(*MODEL_INPUTS), array(struct(*MODEL_INPUTS)))
    return with_features.select(
        utc_month("received_at").alias("month"), inline(valid_features)
    )


def feature_drift(
    live: DataFrame,
    train: DataFrame,
    period_col: str,
    features: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each period of `live` and all of `train`, per `feature`.

    Features must be finite and periods non-null. The distance is null if `train` is empty.

    The largest gap between the two empirical CDFs occurs at or just below a live value, so training values are
    counted once rather than once per period. Equal values are aggregated before the shuffle, and cumulative counts
    are computed over range partitions, so no single task sorts an entire feature.
    """
    combined = live.select(period_col, *features).unionByName(
        train.select(*features), allowMissingColumns=True
    )
    value_counts = (
        combined.unpivot(period_col, list(features), "feature", "value")
        .groupBy("feature", "value", period_col)
        .count()
    )
    is_live = col(period_col).isNotNull()
    count = col("count")
    distinct_values = value_counts.groupBy("feature", "value").agg(
        F.sum(when(is_live, 0).otherwise(count)).alias("train"),
        collect_list(when(is_live, struct(period_col, count.alias("live")))).alias(
            "periods"
        ),
    )
    train_cumulative = with_running_total(
        with_range_partition_id(distinct_values, "feature", "value"),
        ["feature"],
        "value",
        "train",
    )
    live_counts = train_cumulative.select("*", inline("periods")).drop("periods")
    cumulative_counts = with_running_total(
        live_counts, ["feature", period_col], "value", "live"
    )
    gap_at_value = "running_live / n_live - try_divide(running_train, n_train)"
    gap_below_value = (
        "try_divide(running_train - train, n_train) - (running_live - live) / n_live"
    )
    ks_distance = expr(
        f"max(greatest({gap_at_value}, {gap_below_value})) AS ks_distance"
    )
    return cumulative_counts.groupBy(period_col, "feature", "n_live", "n_train").agg(
        ks_distance
    )
