"""Block and bitmask encoding of the stream positions of packed samples.

A layout is a struct of two arrays with one entry per block of slots: `block_start` is the block's starting stream
position, and `filled` is a bitmask of the slots that contain a sample. Slots are `stride` positions apart.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from iqloom.constants import CHUNK_SAMPLES

# Wider blocks shuffle fewer rows, but their generated code exceeds the JVM's size limit for compilation.
BLOCK_SLOTS = 16

PIECE_SCHEMA = "struct<layout:struct<block_start:array<bigint>, filled:array<int>>, i:array<float>, q:array<float>>"


class SampleLayout(NamedTuple):
    """Decodes the `layout` column into sample positions."""

    stride: int = 1

    @property
    def columns(self) -> tuple[str, str]:
        return "layout.block_start", "layout.filled"

    def indexes(self, block_start: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Return the stream position of each sample. Runs on executors."""
        block_idxs, slot_idxs = np.divmod(
            np.flatnonzero(_unpack_slot_mask(filled)), BLOCK_SLOTS
        )
        return block_start[block_idxs] + slot_idxs * self.stride

    def positions(self, block_start: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Return the offset of each sample within its chunk. Runs on executors."""
        return (self.indexes(block_start, filled) % CHUNK_SAMPLES).astype(np.int32)


def merge_pieces(pieces: Column, limit: int | None = None) -> Column:
    """Merge an array of `PIECE_SCHEMA` structs into one, deduplicating and sorting samples by position.

    Keep at most `limit` samples if given. Return null if there are no pieces.
    """
    spark_type = DataType.fromDDL(PIECE_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def merge_blocks(batch):
        bounds = pairwise(batch.offsets.to_pylist())
        return pa.array(
            [
                (
                    _merge_row_pieces(batch.values[start:end], limit)
                    if start < end
                    else None
                )
                for start, end in bounds
            ],
            arrow_type,
        )

    return arrow_udf(merge_blocks, spark_type)(pieces)


def _merge_row_pieces(pieces: pa.StructArray, limit: int | None) -> tuple:
    layouts, *iq_arrays = pieces.flatten()
    block_start, filled, i, q = (
        list_array.flatten().to_numpy()
        for list_array in (*layouts.flatten(), *iq_arrays)
    )
    unique_starts, block_idxs = np.unique(block_start, return_inverse=True)
    slot_to_sample = np.full(len(unique_starts) * BLOCK_SLOTS, -1)
    slot_to_sample[
        (block_idxs[:, None] * BLOCK_SLOTS + np.arange(BLOCK_SLOTS))[
            _unpack_slot_mask(filled)
        ]
    ] = np.arange(len(i))
    selected_slots = np.flatnonzero(slot_to_sample >= 0)[:limit]
    filled = np.bincount(
        selected_slots // BLOCK_SLOTS, 1 << selected_slots % BLOCK_SLOTS
    ).astype(np.int32)
    return (
        (unique_starts[: len(filled)], filled),
        i[slot_to_sample[selected_slots]],
        q[slot_to_sample[selected_slots]],
    )


def _unpack_slot_mask(filled: np.ndarray) -> np.ndarray:
    return (filled[:, None] >> np.arange(BLOCK_SLOTS, dtype=np.int32) & 1).astype(bool)
