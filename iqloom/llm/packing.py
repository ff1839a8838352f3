"""Pack documents into training sequences by pairing large pieces and placing small ones with best-fit decreasing.

Pieces of equal length are interchangeable, so the packing of the whole corpus is planned on a length histogram.
Each piece is then placed according to its rank among pieces of the same length. Sharding costs no packing
efficiency, and the size of the plan depends only on the capacity.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from iqloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    from_bytes,
    parent_indices,
)
from iqloom.llm.frames import sanitize_text
from iqloom.llm.tokens import TOKEN_ID_DTYPE, Encoder
from iqloom.sources.workspace import materialize


class Placement(NamedTuple):
    """Assigns pieces of one length with ranks [`first_rank`, `end_rank`) to consecutive sequences at `first_offset`."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only the documents longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit). Every piece except
    a document's first has exactly `capacity` tokens. A null or empty text yields only `end_id`. Each row is treated
    as a separate document, even if it is a duplicate or has a null id. Other columns are ignored. Empty input
    yields empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @arrow_udf("array<struct<start: long, length: long, ids: binary>>")
    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_json, end_id)
        for texts in batches:
            for doc_offsets, token_ids in encoder.encode(texts):
                yield _split_token_ids(doc_offsets, token_ids, capacity)

    pieces = documents.select(
        "doc_id",
        posexplode(tokenize_and_split(sanitize_text("text"))).alias("piece", "cut"),
    )
    return pieces.select("doc_id", "piece", "cut.*")


def pack_pieces(
    pieces: DataFrame, capacity: int, key_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add `sequence_id` and `offset` columns that pack pieces of `length` tokens contiguously into sequences.

    `key_columns` break ties between equal lengths, so the result is independent of partitioning. Duplicate rows
    are placed separately. All columns are preserved, except that existing `sequence_id` and `offset` columns are
    overwritten. Both are null if `length` is null or outside [1, `capacity`]. Empty input yields empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed = materialize(
        pieces.select(
            "length", xxhash64(*key_columns).alias("draw"), struct("*").alias("row")
        )
    )
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    counts = dict(hashed.filter(has_valid_length).groupBy("length").count().collect())
    plan = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )
    placed = (
        _rank_within_length(hashed.filter(has_valid_length), counts, capacity)
        .join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    unplaced = hashed.filter(~has_valid_length).select("row")
    return placed.unionByName(unplaced, allowMissingColumns=True).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the `doc_ids`, `offsets` and concatenated token `ids` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        placed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a bin-packing plan for `counts[length]` pieces of each length.

    A sequence holds at most two pieces longer than a third of the capacity, so each of these, longest first, is
    paired with the longest other such piece that fits. The remaining pieces are placed with best-fit decreasing.
    """
    plan = _PackingPlan(counts, capacity)
    min_large_length = capacity // 3 + 1
    for length in range(capacity, min_large_length - 1, -1):
        while plan.waiting[length]:
            candidate_lengths = range(
                min(length, capacity - length), min_large_length - 1, -1
            )
            paired_length = next(
                (
                    other
                    for other in candidate_lengths
                    if plan.waiting[other] > (other == length)
                ),
                None,
            )
            plan.open_sequences([length, paired_length] if paired_length else [length])
    for length in range(min_large_length - 1, 0, -1):
        while plan.waiting[length]:
            plan.fill_tightest(length)
    return plan.placements


class _PackingPlan:
    """Mutable packing state. Sequences with the same layout are stored as an id range, indexed by free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = counts
        self.waiting = Counter(counts)
        self.capacity = capacity
        self.by_gap: defaultdict[int, list[range]] = defaultdict(list)
        self.opened = 0
        self.placements: list[Placement] = []

    def open_sequences(self, lengths: list[int]) -> None:
        """Open as many sequences with the given piece lengths as the unplaced pieces allow."""
        sequences = self._new(
            min(self.waiting[length] // lengths.count(length) for length in lengths)
        )
        gap = self.capacity
        for length in lengths:
            gap = self._place(length, sequences, 1, gap)
        self.by_gap[gap].append(sequences)

    def fill_tightest(self, length: int) -> None:
        """Place pieces in one range of best-fit sequences. A gap remains the best fit until no more pieces fit."""
        gap = next(
            (gap for gap in range(length, self.capacity) if self.by_gap[gap]),
            self.capacity,
        )
        per_sequence = min(gap // length, self.waiting[length])
        num_needed = self.waiting[length] // per_sequence
        sequences = (
            self.by_gap[gap].pop() if gap < self.capacity else self._new(num_needed)
        )
        if sequences[num_needed:]:
            self.by_gap[gap].append(sequences[num_needed:])
        self.by_gap[
            self._place(length, sequences[:num_needed], per_sequence, gap)
        ].append(sequences[:num_needed])

    def _new(self, count: int) -> range:
        self.opened += count
        return range(self.opened - count, self.opened)

    def _place(self, length: int, sequences: range, per_sequence: int, gap: int) -> int:
        rank = self.counts[length] - self.waiting[length]
        count = len(sequences) * per_sequence
        self.placements.append(
            Placement(
                length,
                rank,
                rank + count,
                sequences.start,
                per_sequence,
                self.capacity - gap,
            )
        )
        self.waiting[length] -= count
        return gap - per_sequence * length


def _split_token_ids(
    doc_offsets: np.ndarray, token_ids: np.ndarray, capacity: int
) -> pa.ListArray:
    piece_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_indices = parent_indices(piece_offsets)
    remaining_pieces = piece_offsets[doc_indices + 1] - np.arange(len(doc_indices))
    splits = np.append(
        np.maximum(
            doc_offsets[doc_indices + 1] - remaining_pieces * capacity,
            doc_offsets[doc_indices],
        ),
        len(token_ids),
    )
    fields = [
        splits[:-1] - doc_offsets[doc_indices],
        np.diff(splits),
        from_bytes(splits * TOKEN_ID_DTYPE.itemsize, token_ids),
    ]
    return to_list_array(
        piece_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "ids"])
    )


def _rank_within_length(
    pieces: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based `rank` within each length, salting to keep window partitions at about sqrt(count) rows."""
    bucket_counts = ", ".join(
        str(math.isqrt(counts.get(length, 1))) for length in range(capacity + 1)
    )
    bucketed = pieces.withColumn(
        "bucket", expr(f"pmod(draw, array({bucket_counts})[length])")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    bucket_starts = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", rank_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "bucket").orderBy("draw")) - 1
    )
    with_offsets = bucketed.join(bucket_starts.hint("merge"), ["length", "bucket"])
    return with_offsets.withColumn("rank", col("earlier") + rank_in_bucket)
