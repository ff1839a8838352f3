"""Pack sample rows into one row of ordered arrays per chunk."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    dense_rank,
    expr,
    size,
    struct,
    when,
)

from iqloom.constants import CHUNK_KEY, FEATURE_WINDOW, LABEL
from iqloom.functions.arrow import array_udf, prevent_inlining
from iqloom.functions.layout import BLOCK_SLOTS, SampleLayout, merge_pieces
from iqloom.functions.spectrum import signal_features
from iqloom.operators.samples import aggregate_blocks, assign_chunks, with_block

_FULL_BLOCK_MASK = (1 << BLOCK_SLOTS) - 1


@dataclass(frozen=True)
class PackingSpec:
    """Configuration for packing a group's samples into a single row.

    A packed row contains the `keys`, the deduplicated samples in order with gaps removed (`i`, `q`), and a
    compact `layout` recording their original positions. Duplicates are dropped before a group is collected into
    one task, so a chunk's row is bounded by the chunk size.

    `stride` keeps only positions that are multiples of it, and `limit` keeps only the first N samples.
    `extremes` maps additional columns to `F.min` or `F.max`, aggregated over all samples within the limit.
    """

    keys: tuple[str, ...] = CHUNK_KEY
    stride: int = 1
    limit: int | None = None
    extremes: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def layout(self) -> SampleLayout:
        return SampleLayout(self.stride)

    def pack(self, samples: DataFrame) -> DataFrame:
        """Pack valid samples into one row per group, even if the stride filters out all of a group's samples."""
        slots = range(0, BLOCK_SLOTS * self.stride, self.stride)
        samples = self._leading(samples) if self.limit else samples
        min_max_aggs = self._extremes()
        filled_mask = expr(
            f"bit_or(shiftleft(int(slot % {self.stride} = 0), int(slot div {self.stride}))) AS filled"
        )
        blocks = aggregate_blocks(
            with_block(samples, slots.stop),
            self.keys,
            "iq",
            slots,
            filled_mask,
            *min_max_aggs,
        )
        compacted_sql = ", ".join(
            f"if(filled = {_FULL_BLOCK_MASK}, {name}, array_compact({name})) AS {name}"
            for name in "iq"
        )
        sorted_blocks = expr(
            f"sort_array(collect_list(struct(block_start, filled, {compacted_sql}))) AS blocks"
        )
        grouped = blocks.groupBy(*self.keys).agg(sorted_blocks, *min_max_aggs)
        return grouped.selectExpr(
            *self.keys,
            *self.extremes,
            "struct(blocks.block_start AS block_start, blocks.filled AS filled) AS layout",
            *(f"flatten(blocks.{name}) AS {name}" for name in "iq"),
        )

    def merge(self, partial_rows: DataFrame) -> DataFrame:
        """Merge partial, possibly overlapping packed rows into one row per group."""
        collected = collect_list(struct("layout", "i", "q")).alias("pieces")
        grouped = partial_rows.groupBy(*self.keys).agg(collected, *self._extremes())
        # Most groups have a single partial row, so avoid sending their data to the Python UDF.
        merged = merge_pieces(when(size("pieces") > 1, col("pieces")), self.limit)
        merged_df = grouped.withColumn(
            "whole", prevent_inlining(coalesce(merged, col("pieces")[0]))
        )
        return merged_df.select(*self.keys, *self.extremes, "whole.*")

    def _extremes(self) -> list[Column]:
        return [agg_func(name).alias(name) for name, agg_func in self.extremes.items()]

    def _leading(self, samples: DataFrame) -> DataFrame:
        """Keep the first `limit` positions per group. Spark applies the rank limit both before and after the shuffle."""
        rank = dense_rank().over(Window.partitionBy(*self.keys).orderBy("sample_idx"))
        return (
            samples.withColumn("place", rank)
            .filter(col("place") <= self.limit)
            .drop("place")
        )


WHOLE_CHUNK_PACKING = PackingSpec()
TIMED_CHUNK_PACKING = PackingSpec(extremes={"ts": F.min})
FEATURE_WINDOW_PACKING = PackingSpec(limit=FEATURE_WINDOW)


def deduplicate_transmissions(transmissions: DataFrame) -> DataFrame:
    """Return one row per chunk, assuming rows with the same chunk key are identical."""
    return transmissions.dropDuplicates(list(CHUNK_KEY))


def attach_transmissions(chunks: DataFrame, transmissions: DataFrame) -> DataFrame:
    """Left join chunks to the senders' transmission log. Chunks without a log entry get nulls."""
    return chunks.join(
        deduplicate_transmissions(transmissions), list(CHUNK_KEY), "left"
    )


def chunk_spectral_features(samples: DataFrame) -> DataFrame:
    """Compute mean spectral magnitude and spectral entropy over all samples of each chunk."""
    with_features = WHOLE_CHUNK_PACKING.pack(assign_chunks(samples)).withColumn(
        "features", signal_features("i", "q")
    )
    n_samples = size("i").cast("bigint").alias("n_samples")
    return with_features.select(
        *CHUNK_KEY, n_samples, "features.fft_mean", "features.spectral_entropy"
    )


def chunks_to_captures(samples: DataFrame, transmissions: DataFrame) -> DataFrame:
    """Convert each chunk to a labelled capture, including sample `positions` to preserve gap information."""
    layout = TIMED_CHUNK_PACKING.layout
    return attach_transmissions(
        TIMED_CHUNK_PACKING.pack(assign_chunks(samples)), transmissions
    ).select(
        *CHUNK_KEY,
        concat_ws("_", *CHUNK_KEY).alias("capture_id"),
        col("ts").alias("captured_at"),
        LABEL,
        "snr_db",
        array_udf("array<int>")(layout.positions)(*layout.columns).alias("positions"),
        "i",
        "q",
        "truth",
    )
