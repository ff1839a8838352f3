"""Exact substring deduplication with suffix arrays: remove every long byte string that occurs more than once.

1. Anchors identify the document regions that may contain a duplicate, with no false negatives.
2. The regions are partitioned into shards, with similar regions co-located. A suffix array and an LCP array are
   built for each shard to find the duplicates within it.
3. When an anchor occurs in several shards, each shard emits its windows as a run sorted in suffix order, and the
   runs are merged by binary search. A shard emits each distinct window once, and the windows of a frequent anchor
   are spread over many groups by content hash to limit skew.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing the bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    collect_set,
    concat_ws,
    count,
    lit,
    md5,
    posexplode,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iqloom.llm.anchors import CHUNK_WINDOWS, segments
from iqloom.llm.batches import get_offsets_and_bytes
from iqloom.llm.frames import (
    text_udf,
    sanitize_text,
    with_struct_fields,
    with_group_aggregates,
)
from iqloom.llm.shard_search import Region, Run, merge_runs, search_shard
from iqloom.llm.suffix_array import MAX_BYTES
from iqloom.sources.workspace import materialize

# An anchor's regions are salted into one bucket (the `heap` column) per this many of its segments.
BUCKET_SEGMENTS = 128

# Number of rows that a task converts between Arrow and Python objects at a time.
ROW_BATCH_SIZE = 256

REGIONS_SCHEMA = (
    "heap long, document binary, start int, text binary, "
    "anchors array<long>, windows array<int>, frequencies array<long>"
)
SPANS_SCHEMA = "document binary, start int, end int"
RUNS_AND_SPANS_SCHEMA = f"group long, run binary, {SPANS_SCHEMA}"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 18,
    flag_words: int | None = None,
) -> DataFrame:
    """Remove every byte of `text` that is part of a duplicated substring of at least `min_bytes` bytes.

    Returns `doc_id`, `n_bytes`, `removed` (the maximal spans, as byte offsets `start` and `end`) and `kept` (the
    remaining UTF-8 bytes; a span may end inside a character). All occurrences are removed, whether they overlap,
    share a document or are in different documents; matches never cross a document boundary. Null text is treated
    as empty. Every row is a document, with or without an id, so a repeated row counts as a duplicate. Other columns
    are ignored, and empty input gives empty output. `shard_bytes` affects only performance.

    A passage of many short words can stay below `min_bytes`. If `flag_words` is set, the same search also returns
    `has_duplicates`: whether the document has bytes removed or contains a duplicated substring of that many words.
    Words are separated by whitespace, and a word truncated by the substring boundary counts. The flag does not
    change what is removed.
    """
    if (
        not 2 <= min_bytes <= CHUNK_WINDOWS
        or 2 * (shard_bytes + CHUNK_WINDOWS) > MAX_BYTES
    ):
        raise ValueError(
            f"min_bytes must be from 2 to {CHUNK_WINDOWS}, and shard_bytes at most 900,000"
        )
    if flag_words is not None and flag_words < 2:
        raise ValueError("flag_words must be at least 2")
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    doc_key = unhex(md5(concat_ws(":", "doc_id", xxhash64("text"))))
    # A non-nullable join key adds no null filter, so both joins below reuse the same shuffle of the texts.
    texts_df = texts_df.withColumn("document", coalesce(doc_key, lit(b"")))
    candidates_df = texts_df.join(
        _find_shared_segments(texts_df, min_bytes, flag_words).hint("merge"), "document"
    )
    regions_df = _map_partitions(
        candidates_df, lambda rows: _build_regions(rows, min_bytes), REGIONS_SCHEMA
    )
    bucketed_df = regions_df.repartition("heap").sortWithinPartitions(
        "heap", "document", "start"
    )
    shard_results_df = _map_partitions(
        bucketed_df,
        lambda rows: _search_shards(rows, min_bytes, flag_words, shard_bytes),
        RUNS_AND_SPANS_SCHEMA,
    )
    grouped_df = shard_results_df.repartition("group").sortWithinPartitions(
        "group", "run"
    )
    spans_df = _map_partitions(
        grouped_df, lambda rows: _merge_shard_results(rows, min_bytes), SPANS_SCHEMA
    )
    doc_spans_df = spans_df.groupBy("document").agg(
        array_sort(collect_set(struct("start", "end"))).alias("spans")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    with_spans_df = texts_df.join(doc_spans_df.hint("merge"), "document", "left")
    deduplicated_df = _map_partitions(
        with_spans_df, _remove_spans, f"{output_schema}, has_duplicates boolean"
    )
    return deduplicated_df if flag_words else deduplicated_df.drop("has_duplicates")


def _find_shared_segments(
    texts_df: DataFrame, window_length: int, min_words: int | None
) -> DataFrame:
    """Return each document's segments, in order, whose anchor occurs in more than one segment of the corpus."""

    @text_udf("struct<anchors: array<long>, bounds: array<int>>")
    def compute_segments(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        offsets, data = get_offsets_and_bytes(texts)
        text_segments = (
            segments(text, window_length, min_words)
            for text in np.split(data, offsets[1:-1])
        )
        return [
            (anchors, segment_bounds.astype(np.int32))
            for anchors, segment_bounds in text_segments
        ]

    anchors_df = materialize(
        with_struct_fields(texts_df, compute_segments("text")).select(
            "document", "anchors", "bounds"
        )
    )
    segments_df = anchors_df.select(
        "document", "bounds", posexplode("anchors").alias("n", "anchor")
    )
    segments_df = segments_df.selectExpr(
        "document",
        "anchor",
        "bounds[n] AS first",
        "bounds[n + 1] - bounds[n] AS windows",
    )
    shared_df = with_group_aggregates(
        segments_df,
        "anchor",
        [count("*").alias("frequency")],
        "document",
        "frequency > 1",
    )
    sorted_segments = array_sort(
        collect_set(struct("first", "windows", "anchor", "frequency"))
    )
    doc_segments_df = shared_df.groupBy("document").agg(sorted_segments.alias("all"))
    return doc_segments_df.select(
        "document", "all.first", "all.windows", "all.anchor", "all.frequency"
    )


def _build_regions(documents: Iterable[tuple], window_length: int) -> Iterator[tuple]:
    """Merge adjacent segments into regions, bucketed by minimum anchor to co-locate likely duplicates."""
    for (
        doc_key,
        _,
        text,
        segment_starts,
        window_counts,
        anchors,
        frequencies,
    ) in documents:
        data, start_idx = text.encode(), 0
        for end_idx in range(1, len(segment_starts) + 1):
            stop = segment_starts[end_idx - 1] + window_counts[end_idx - 1]
            if (
                end_idx == len(segment_starts)
                or segment_starts[end_idx] != stop
                or stop % CHUNK_WINDOWS == 0
            ):
                region_slice = slice(start_idx, end_idx)
                start = segment_starts[start_idx]
                anchor, frequency = min(
                    zip(anchors[region_slice], frequencies[region_slice])
                )
                bucket = anchor ^ (int.from_bytes(doc_key[:4]) + start) % -(
                    -frequency // BUCKET_SEGMENTS
                )
                region_text = data[start : stop + window_length - 1]
                yield bucket, doc_key, start, region_text, anchors[
                    region_slice
                ], window_counts[region_slice], frequencies[region_slice]
                start_idx = end_idx


def _search_shards(
    regions: Iterable[tuple],
    window_length: int,
    min_words: int | None,
    shard_bytes: int,
) -> Iterator[tuple]:
    """Search each shard in turn. Resolved spans pass through the merge stage so that shards are built only once."""
    for shard in _build_shards(regions, shard_bytes):
        spans, runs = search_shard(shard, window_length, min_words)
        yield from ((int.from_bytes(span[0][:7]), None, *span) for span in spans)
        yield from ((group, run.pack(), None, None, None) for group, run in runs)


def _build_shards(regions: Iterable[tuple], shard_bytes: int) -> Iterator[list[Region]]:
    """Pack regions into shards. A shard may grow to twice `shard_bytes` to avoid splitting a bucket."""
    shard, size, prev_bucket = [], 0, None
    for bucket, *fields in regions:
        if size >= shard_bytes * (2 if bucket == prev_bucket else 1):
            yield shard
            shard, size = [], 0
        shard.append(Region(*fields))
        size = size + len(shard[-1].text)
        prev_bucket = bucket
    if shard:
        yield shard


def _merge_shard_results(
    shard_results: Iterable[tuple], window_length: int
) -> Iterator[tuple]:
    for (_, is_resolved), rows in groupby(
        shard_results, lambda row: (row[0], row[1] is None)
    ):
        if is_resolved:
            yield from map(itemgetter(2, 3, 4), rows)
        else:
            yield from merge_runs(
                (Run.unpack(row[1], window_length) for row in rows), window_length
            )


def _remove_spans(documents: Iterable[tuple]) -> Iterator[tuple]:
    for _, doc_id, text, spans in documents:
        data = text.encode()
        removed_spans = []
        kept_chunks = []
        position = 0
        for span in spans or ():
            if span["start"] == span["end"]:
                continue
            if not removed_spans or span["start"] > position:
                kept_chunks.append(data[position : span["start"]])
                removed_spans.append(span)
            removed_spans[-1]["end"] = position = max(position, span["end"])
        yield doc_id, len(data), removed_spans, b"".join(
            [*kept_chunks, data[position:]]
        ), bool(spans)


def _map_partitions(df: DataFrame, func, output_schema: str) -> DataFrame:
    """Apply a generator function to each partition's rows as tuples, transferring them in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, ROW_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), ROW_BATCH_SIZE)
        )
        rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        for results in batched(func(rows), ROW_BATCH_SIZE):
            yield pa.record_batch(list(map(list, zip(*results))), arrow_schema)

    return df.mapInArrow(process_batches, output_schema)
