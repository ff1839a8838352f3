"""Operators on stream samples: rows of `stream_id`, `sample_idx`, `i` and `q`, which may contain duplicates.

This is the largest table and it can be heavily skewed by stream, so no operator puts a whole stream in one task.
The common first step is `aggregate_blocks`, a hash aggregation that packs adjacent samples into one row.
It deduplicates samples, reduces the shuffle to one row per block, and distributes each stream across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    kurtosis,
    skewness,
    var_pop,
    when,
)

from iqloom.constants import CHUNK_KEY, CHUNK_SAMPLES
from iqloom.functions.filters import MATCHED_TAPS
from iqloom.functions.layout import BLOCK_SLOTS
from iqloom.functions.numeric import floor_div, is_finite, is_not_finite
from iqloom.functions.sql import literal
from iqloom.operators.ordering import with_lag

WORD_BITS = 64


def usable(samples: DataFrame) -> DataFrame:
    """Return the valid samples: those where both `i` and `q` are finite."""
    return samples.filter(is_finite("i", "q"))


def get_invalid_samples(samples: DataFrame) -> DataFrame:
    """Return the deduplicated samples where `i` or `q` is not finite."""
    return samples.filter(is_not_finite("i", "q")).dropDuplicates(
        ["stream_id", "sample_idx"]
    )


def assign_chunks(samples: DataFrame) -> DataFrame:
    """Filter to valid samples and add `chunk_no`."""
    return usable(samples).withColumn(
        "chunk_no", floor_div("sample_idx", CHUNK_SAMPLES)
    )


def with_block(samples: DataFrame, width: int = BLOCK_SLOTS) -> DataFrame:
    """Split `sample_idx` into `block_start`, a multiple of `width`, and `slot`, the offset within the block."""
    slot_expr = f"pmod(sample_idx, {width})"
    return samples.selectExpr(
        "*", f"sample_idx - {slot_expr} AS block_start", f"int({slot_expr}) AS slot"
    )


def aggregate_blocks(
    slotted_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    slots: range,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate to one row per key and block. Each value column becomes an array by slot, null for missing samples."""
    array_aggs = (
        expr(
            f"array({', '.join(f'max({name}) FILTER (WHERE slot = {slot})' for slot in slots)})"
        ).alias(name)
        for name in value_cols
    )
    return slotted_df.groupBy(*keys, "block_start").agg(*array_aggs, *extra_aggs)


def deduplicate_sample_values(
    samples: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return `keys` and the non-null `value` of each distinct sample. `keys` must include `stream_id`."""
    blocks_df = aggregate_blocks(
        with_block(samples.withColumn("value", value)),
        keys,
        ["value"],
        range(BLOCK_SLOTS),
    )
    return blocks_df.select(*keys, explode("value").alias("value")).filter(
        col("value").isNotNull()
    )


def signal_moments(samples: DataFrame) -> DataFrame:
    """Compute population moments of `i` over each entire chunk. Skewness and kurtosis are null if `i` is constant."""
    # Merging partial aggregates can give a constant signal a tiny nonzero variance, so compare min and max instead.
    is_non_constant = F.min("value") < F.max("value")
    return (
        deduplicate_sample_values(assign_chunks(samples), CHUNK_KEY, col("i"))
        .groupBy(*CHUNK_KEY)
        .agg(
            count("*").alias("n_samples"),
            avg("value").alias("mean"),
            when(is_non_constant, var_pop("value")).otherwise(0.0).alias("variance"),
            when(is_non_constant, skewness("value")).alias("skewness"),
            when(is_non_constant, kurtosis("value")).alias("kurtosis"),
        )
    )


def apply_fir_filter(
    samples: DataFrame, taps: Sequence[float] = MATCHED_TAPS
) -> DataFrame:
    """Apply an FIR filter over each valid sample and the positions after it, treating missing samples as zero.

    The leading samples of each block are replicated to the preceding blocks whose filter window overlaps them.
    Each block is then self-contained, so the filter needs one shuffle and no sort.
    """
    width = BLOCK_SLOTS + len(taps) - 1
    replicated_df = (
        with_block(usable(samples))
        .selectExpr("*", f"explode(sequence(0, {width - 1}, {BLOCK_SLOTS})) AS back")
        .selectExpr(
            "stream_id",
            "block_start - back AS block_start",
            "slot + back AS slot",
            "i",
            "q",
        )
        .filter(f"slot < {width}")
    )
    blocks_df = aggregate_blocks(replicated_df, ["stream_id"], "iq", range(width))
    output_slots_df = blocks_df.selectExpr(
        "*", f"explode(sequence(0, {BLOCK_SLOTS - 1})) AS slot"
    ).filter("i[slot] IS NOT NULL")

    def build_weighted_sum(col_name: str) -> str:
        return " + ".join(
            f"coalesce({col_name}[slot + {k}] * {literal(float(tap))}, 0)"
            for k, tap in enumerate(taps)
        )

    n_taps_expr = " + ".join(
        f"int(i[slot + {k}] IS NOT NULL)" for k in range(len(taps))
    )
    return output_slots_df.selectExpr(
        "stream_id",
        "block_start + slot AS sample_idx",
        f"{build_weighted_sum('i')} AS filtered_i",
        f"{build_weighted_sum('q')} AS filtered_q",
        f"{n_taps_expr} AS n_taps",
    )


def find_stream_gaps(samples: DataFrame) -> DataFrame:
    """Find every range of missing sample indices between two valid samples of a stream.

    Samples are first aggregated into 64-bit presence bitmaps, which are then converted to contiguous spans.
    """
    bitmaps_df = (
        with_block(usable(samples), WORD_BITS)
        .groupBy("stream_id", "block_start")
        .agg(expr("bit_or(shiftleft(1L, slot))").alias("word"))
    )
    edges_df = bitmaps_df.selectExpr(
        "*",
        "word & ~shiftleft(word, 1) AS firsts",
        "word & ~shiftrightunsigned(word, 1) AS lasts",
    )
    bit_spans_df = edges_df.selectExpr(
        "*",
        f"inline(arrays_zip({_set_bit_positions('firsts')}, {_set_bit_positions('lasts')})) AS (low, high)",
    )
    spans_df = bit_spans_df.selectExpr(
        "stream_id", "block_start + low AS first_idx", "block_start + high AS last_idx"
    )
    is_same_chunk = floor_div("previous.last_idx", CHUNK_SAMPLES) == floor_div(
        "first_idx", CHUNK_SAMPLES
    )
    return (
        with_lag(spans_df, ["stream_id"], "first_idx", ["last_idx"])
        .filter("first_idx - 1 > previous.last_idx")
        .withColumn("within_chunk", is_same_chunk)
        .selectExpr(
            "stream_id",
            "previous.last_idx + 1 AS first_missing",
            "first_idx - 1 AS last_missing",
            "first_idx - previous.last_idx - 1 AS n_missing",
            "within_chunk",
        )
    )


def _set_bit_positions(bitmap_col: str) -> str:
    """Build SQL for the positions of a bitmap's set bits.

    Nearly every bitmap has only its lowest or highest bit set, so those cases have a fast path.
    """
    highest_bit = WORD_BITS - 1
    positions_expr = (
        f"filter(sequence(0, {highest_bit}), place -> getbit({bitmap_col}, place) = 1)"
    )
    return f"CASE {bitmap_col} WHEN 1 THEN array(0) WHEN shiftleft(1L, {highest_bit}) THEN array({highest_bit}) ELSE {positions_expr} END"
