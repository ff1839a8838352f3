"""Lag and running totals over ordered groups that may be too large for a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, shiftright, spark_partition_id, struct

from iqloom.sources.workspace import materialize

# Positions are bucketed by dropping their lowest 21 bits, then 42. The final level partitions by key alone.
LEVEL_BITS = (21, 42)


def with_lag(
    df: DataFrame, keys: Sequence[str], position_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `value_cols` from the preceding row with the same keys (null for the first row).

    Equivalent to `lag`, but avoids putting all rows of a key in one window partition. `position_col` must be
    an integer that is unique per key. Most rows are resolved within their own bucket of positions. Only the
    first row of each bucket moves to the next, coarser level, carrying the bucket's last values for the next
    bucket to use. No window partition at any level exceeds about four million rows.
    """
    pending_df = df.withColumn("_tail", struct(*value_cols))
    resolved_dfs = []
    for bits in LEVEL_BITS:
        bucket_window = Window.partitionBy(
            *keys, shiftright(position_col, bits)
        ).orderBy(position_col)
        full_bucket_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged_df = pending_df.select(
            *df.columns,
            lag("_tail").over(bucket_window).alias("previous"),
            last("_tail").over(full_bucket_window).alias("_tail"),
        )
        resolved_dfs.append(lagged_df.filter(col("previous").isNotNull()))
        pending_df = lagged_df.filter(col("previous").isNull())
    key_window = Window.partitionBy(*keys).orderBy(position_col)
    resolved_dfs.append(
        pending_df.withColumn("previous", lag("_tail").over(key_window))
    )
    return reduce(DataFrame.unionByName, resolved_dfs).drop("_tail")


def with_range_partition_id(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition into roughly equal parts and add `range`, the partition ID, non-decreasing in `order_cols`.

    Spark resamples the range boundaries each time it executes the plan, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("range", spark_partition_id())
    )


def with_running_total(
    partitioned_df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Add `running_<value_col>`, the cumulative sum per key in position order, and `n_<value_col>`, the key's total.

    The input must come from `with_range_partition_id`. Each range is summed independently, then offset by the
    total of the preceding ranges.
    """
    key_window = Window.partitionBy(*keys)
    range_window = Window.partitionBy(*keys, "range").orderBy(position_col)
    range_sums_df = partitioned_df.groupBy(*keys, "range").agg(
        F.sum(value_col).alias("sum")
    )
    preceding_sum = F.sum("sum").over(key_window.orderBy("range")) - col("sum")
    offsets_df = range_sums_df.select(
        *keys,
        "range",
        preceding_sum.alias("_before"),
        F.sum("sum").over(key_window).alias(f"n_{value_col}"),
    )
    running_total = col("_before") + F.sum(value_col).over(range_window)
    return (
        partitioned_df.join(offsets_df, [*keys, "range"])
        .withColumn(f"running_{value_col}", running_total)
        .drop("_before")
    )
