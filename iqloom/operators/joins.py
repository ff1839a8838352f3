"""Joins that adaptive query execution (AQE) does not handle well: wide-table joins and streaming joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

MAX_BROADCAST_BYTES = 128 << 20

# Estimated hash table overhead per key, in addition to the key's string length.
ENTRY_OVERHEAD_BYTES = 64


def broadcast_if_small(
    keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the estimated size of the keys is within `max_bytes`, else a sort-merge join.

    AQE would also detect a small table, but only after it has started shuffling the other side, which
    here is a wide table of sample arrays.
    """
    size_bytes = keys_df.agg(
        F.sum(octet_length(concat_ws("", *keys_df.columns)) + ENTRY_OVERHEAD_BYTES)
    ).first()[0]
    return (
        broadcast(keys_df) if (size_bytes or 0) <= max_bytes else keys_df.hint("merge")
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    n_salts: int = 1024,
) -> DataFrame:
    """Inner join a skewed table to a lookup table with unique keys, using salting. Supports streaming input.

    Each row of `skewed_df` is salted with a hash of `spread_by`. Lookup rows are replicated only for the salts
    in use, so a key that occurs once needs one replica. No step groups more than `n_salts` rows or one salt's
    share of a key.
    """
    salted_df = skewed_df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_salts)))
    replicated_df = salted_df.select(key, "salt").dropDuplicates().join(lookup_df, key)
    # Join on a struct: a two-column join could reuse the replicas' partitioning by key alone and reintroduce the skew.
    salted_key = struct(key, "salt").alias("salted_key")
    joined_df = salted_df.select("*", salted_key).join(
        replicated_df.select("*", salted_key).drop(key, "salt"), "salted_key"
    )
    return joined_df.drop("salt", "salted_key")
