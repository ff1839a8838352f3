"""A tokenised corpus as shards that can be read back, counted and searched without a second index.

A shard is one Zstandard-compressed file with one record: the bit-planes and alphabet of a wavelet matrix, and
the ids and lengths of its documents. The container is Parquet, so Spark commits the files on any store and a
retried task leaves nothing behind.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iqloom.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    from_bytes,
    iter_batch_slices,
)
from iqloom.llm.frames import sanitize_text
from iqloom.llm.tokens import TOKEN_ID_DTYPE, Encoder
from iqloom.llm.wavelet import BitPlane, WaveletMatrix
from iqloom.operators.joins import broadcast_if_small

# `part` numbers the ranges of doc_id, and `part_start` counts the tokens in that range's earlier shards.
SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet binary, planes array<binary>"
)

SHARD_TOKENS = 1 << 23


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: str | Path,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Encode each `text`, append `end_id`, and write the ids in ascending `doc_id` order to a new folder.

    A shard ends with the document that brings it to `shard_tokens`, so no document is split, however long.
    A null or empty text is the end id alone. Every row is written: null ids come first, and rows with the same
    id follow the order of their texts. Other columns are ignored, and no rows give a folder without shards.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for doc_ids, lengths, ids in _build_shards(
            batches, Encoder(definition, end_id), shard_tokens
        ):
            matrix = WaveletMatrix.of(ids)
            planes = [plane.data for plane in matrix.planes]
            record = (
                part,
                written,
                len(ids),
                doc_ids,
                lengths,
                matrix.alphabet.tobytes(),
                planes,
            )
            yield pa.record_batch([[value] for value in record], schema)
            written += len(ids)

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    writer = in_order.mapInArrow(build_shards, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.option("parquet.enable.dictionary", False).parquet(
        folder, compression="zstd"
    )
    return TokenShards(documents.sparkSession, folder)


class TokenShards:
    """A folder of shards. A position counts the tokens of the whole corpus before it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = spark.read.schema(SHARD_SCHEMA).parquet(folder)

    def documents(self) -> DataFrame:
        """Each document's `doc_id`, `start` position, `n_tokens` and `ids` (little-endian 32-bit)."""

        def decode(
            shard: pa.StructScalar, matrix: WaveletMatrix, start: int
        ) -> Iterator[list]:
            ids = matrix.decode()
            bounds = _document_offsets(shard)
            for rows in iter_batch_slices(bounds, SLICE_BYTES):
                cuts = bounds[rows.start : rows.stop + 1]
                encoded = from_bytes(
                    (cuts - cuts[0]) * TOKEN_ID_DTYPE.itemsize, ids[cuts[0] : cuts[-1]]
                )
                yield [
                    shard["doc_ids"].values[rows],
                    start + cuts[:-1],
                    np.diff(cuts),
                    encoded,
                ]

        return self._scan(decode, "doc_id long, start long, n_tokens long, ids binary")

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """The `occurrences` of each given `token`, from two ranks per plane and shard."""
        tokens = sorted(set(tokens))

        def count_in_shard(
            _: pa.StructScalar, matrix: WaveletMatrix, __: int
        ) -> Iterator[list]:
            yield [tokens, [matrix.count(token) for token in tokens]]

        counts = self._scan(count_in_shard, "token long, occurrences long")
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Every `position` of a token, with its `doc_id` and its `offset` in that document."""

        def locate(
            shard: pa.StructScalar, matrix: WaveletMatrix, start: int
        ) -> Iterator[list]:
            positions = matrix.locate(token)
            bounds = _document_offsets(shard)
            rows = np.searchsorted(bounds, positions, "right") - 1
            yield [
                start + positions,
                shard["doc_ids"].values.take(rows),
                positions - bounds[rows],
            ]

        return self._scan(locate, "position long, doc_id long, offset long")

    def between(self, first: int, end: int) -> DataFrame:
        """The `token` at each `position` from `first` up to `end`, looked up without decoding the shards."""

        def access(
            _: pa.StructScalar, matrix: WaveletMatrix, start: int
        ) -> Iterator[list]:
            wanted = np.arange(max(first - start, 0), min(end - start, len(matrix)))
            for positions in np.array_split(wanted, len(wanted) // 65536 + 1):
                yield [start + positions, matrix.access(positions).astype(np.int64)]

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > first)
        low, high = (
            self._placed.where(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        # The range of parts reaches the scan, which then skips all other files.
        return self._scan(
            access,
            "position long, token long",
            overlaps & col("part").between(low, high),
        )

    @cached_property
    def _placed(self) -> DataFrame:
        """The shards with their `start` position. The running total has one row per task that wrote."""
        sizes = self.files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        earlier = sizes.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("earlier"),
        )
        return self.files.join(broadcast_if_small(earlier), "part").withColumn(
            "start", expr("earlier + part_start")
        )

    def _scan(
        self, over_shard: Callable[..., Iterator[list]], columns: str, condition="true"
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(columns))

        def over_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    planes = [
                        BitPlane(data, shard["n_tokens"].as_py())
                        for data in shard["planes"].as_py()
                    ]
                    matrix = WaveletMatrix(
                        np.frombuffer(shard["alphabet"].as_py(), TOKEN_ID_DTYPE), planes
                    )
                    for values in over_shard(shard, matrix, shard["start"].as_py()):
                        yield pa.record_batch(values, schema)

        over_batches.__name__ = over_shard.__name__
        return self._placed.where(condition).mapInArrow(over_batches, columns)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[int], np.ndarray]]:
    """The document ids, document lengths and token ids of one shard after the other."""
    doc_ids, lengths, pending = [], [], bytearray()
    for batch in batches:
        names = iter(batch["doc_id"].to_pylist())
        for bounds, ids in encoder.encode(batch["text"]):
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                doc_ids.append(next(names))
                lengths.append(end - start)
                pending += ids[start:end].data
                if len(pending) >= shard_tokens * TOKEN_ID_DTYPE.itemsize:
                    yield doc_ids, lengths, np.frombuffer(pending, TOKEN_ID_DTYPE)
                    doc_ids, lengths, pending = [], [], bytearray()
    if doc_ids:
        yield doc_ids, lengths, np.frombuffer(pending, TOKEN_ID_DTYPE)


def _document_offsets(shard: pa.StructScalar) -> np.ndarray:
    return sizes_to_offsets(shard["doc_lengths"].values.to_numpy())
