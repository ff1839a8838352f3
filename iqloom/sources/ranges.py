"""Range partitioning by key on write, and file pruning for key lookups on read."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnull,
    lag,
    lead,
    spark_partition_id,
)

from iqloom.functions.sql import literal
from iqloom.operators.joins import broadcast_if_small

# Maximum number of keys pushed down as an IN list. With more, a Bloom filter would match every file anyway.
MAX_IN_LIST_KEYS = 1_000

# Larger value sets are sorted in this many partitions and pushed down as this many ranges.
# Each partition uses up two of the ranges.
NUM_SORT_PARTITIONS = 16
MAX_RANGES = 96


def range_partition_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows by key, so that each partition, and thus each file, holds one key range.

    Spark samples the range bounds from the data and then coalesces adjacent partitions by size, up to
    `spark.sql.adaptive.advisoryPartitionSizeInBytes`. The file count therefore scales with data volume regardless
    of the ids, and a high-volume stream is split across many files.
    """
    return df.repartitionByRange(*key_columns).sortWithinPartitions(*key_columns)


def bloom_filter_options(key_columns: Sequence[str]) -> dict:
    """Return Parquet options that enable a Bloom filter on each key column, sized adaptively for each file."""
    options = {"parquet.bloom.filter.adaptive.enabled": True}
    for column in key_columns:
        options |= {
            f"parquet.bloom.filter.enabled#{column}": True,
            f"parquet.bloom.filter.candidates.number#{column}": 10,
        }
    return options


class KeySet(NamedTuple):
    """Lookup keys, with a broadcast hint if they are small, and a predicate that every matching row satisfies.

    Parquet checks the predicate against each file's min/max statistics and Bloom filters to skip non-matching files.
    """

    keys: DataFrame
    condition: str
    is_empty: bool

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeySet":
        prunable_columns = [
            column
            for column, dtype in keys_df.dtypes
            if dtype in ("int", "bigint", "string")
        ]
        if len(first_rows := keys_df.take(MAX_IN_LIST_KEYS + 1)) <= MAX_IN_LIST_KEYS:
            hinted_df = broadcast(keys_df)
            predicates = [
                _build_in_predicate(column, {row[column] for row in first_rows})
                for column in prunable_columns
            ]
        else:
            hinted_df = broadcast_if_small(keys_df)
            predicates = [
                _build_pruning_predicate(keys_df, column) for column in prunable_columns
            ]
        return cls(hinted_df, " AND ".join(predicates) or "true", not first_rows)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set (semi join)."""
        return df.filter(self.condition).join(self.keys, self.keys.columns, "left_semi")

    def besides(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this set (anti join)."""
        return df.join(self.keys, self.keys.columns, "left_anti")


def _build_in_predicate(column: str, values: set) -> str:
    return f"{column} IN ({', '.join(map(literal, values or [None]))})"


def _build_pruning_predicate(keys_df: DataFrame, column: str) -> str:
    """Build a predicate that covers all values of a column: an IN list if there are few, otherwise a set of ranges.

    The ranges exclude the widest gaps, so one late key among many new ones doesn't scan all the files in between.
    """
    values_df = (
        keys_df.select(col(column).alias("value"))
        .distinct()
        .repartitionByRange(NUM_SORT_PARTITIONS, "value")
    )
    # Approximate the distance between two strings from their first eight bytes.
    is_string = dict(keys_df.dtypes)[column] == "string"
    numeric_value = expr(
        "conv(rpad(hex(value), 16, '0'), 16, 10)" if is_string else "value"
    ).cast("decimal(20, 0)")
    window = Window.partitionBy("part").orderBy("value")
    gaps_df = values_df.withColumn("part", spark_partition_id()).select(
        "value",
        lag("value").over(window).alias("before"),
        lead("value").over(window).isNull().alias("is_last"),
        (numeric_value - lag(numeric_value).over(window)).alias("gap"),
    )
    limit = max(MAX_IN_LIST_KEYS + 1, MAX_RANGES)
    boundaries = gaps_df.orderBy(
        desc(isnull("before") | col("is_last")), desc("gap")
    ).take(limit)
    if len(boundaries) <= MAX_IN_LIST_KEYS:
        return _build_in_predicate(column, {row.value for row in boundaries})
    boundaries = boundaries[:MAX_RANGES]
    starts = sorted(row.value for row in boundaries)
    ends = sorted(
        [row.before for row in boundaries if row.before is not None]
        + [row.value for row in boundaries if row.is_last]
    )
    predicates = (
        f"{column} BETWEEN {literal(start)} AND {literal(end)}"
        for start, end in zip(starts, ends, strict=True)
    )
    return f"({' OR '.join(predicates)})"
