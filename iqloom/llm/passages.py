"""Remove passages that occur more than once, using fixed-block anchors (based on Bentley and McIlroy, 1999).

1. Each document is split into blocks of half a window, so that every window contains a complete block. The blocks
   of the corpus form an index, sharded by block hash.
2. The index is probed with the rolling hash at every word of every document.
3. The hits for a block are grouped, along with their surrounding words, and extended in both directions. Extensions
   that reach the window length overlap those of adjacent hits, and so merge into maximal repeats.

Hashes only select candidates; every repeat is verified by comparing words. Documents are hash-partitioned once into
"parcels" of a few megabytes, and each parcel deduplicates its probes and hits before they are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from iqloom.llm.batches import (
    to_list_array,
    coverage_mask,
    parent_indices,
    release_memory,
    find_true_spans,
)
from iqloom.llm.block_search import (
    EXCERPTS_SCHEMA,
    HITS_SCHEMA,
    PROBES_SCHEMA,
    SPANS_SCHEMA,
    BlockSearch,
)
from iqloom.llm.frames import sanitize_text
from iqloom.llm.words import TokenizedTexts, split_words


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 35,
    parcel_bytes: int = 4 << 20,
    crowd: int = 256,
) -> DataFrame:
    """Remove every word of `text` covered by a window of `min_words` words that also occurs elsewhere.

    Returns `doc_id`, `n_words`, `removed` (maximal spans, as `start` and `end` word offsets) and `kept` (the
    remaining words, joined by single spaces). Words are split on ASCII whitespace and compared exactly. All
    occurrences are removed, whether overlapping, within one document or across documents. Windows never cross
    document boundaries. A null text has no words, and long texts are not truncated. Each row is treated as a
    document regardless of its id, so duplicate rows count as repeats. Other columns are ignored. Empty input
    yields empty output.

    `parcel_bytes` (the target parcel size) and `crowd` (the maximum number of a block's hits grouped together)
    affect only performance.
    """
    if min_words < 1 or crowd < 1:
        raise ValueError("min_words and crowd must be at least 1")
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_parcels = max(
        total_bytes // parcel_bytes + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    search = BlockSearch(min_words, num_parcels, crowd)

    def group_by_parcel():
        """Group the texts by parcel. All three call sites reuse the same shuffle."""
        return texts.withColumn(
            "parcel", pmod(xxhash64("doc_id", "text"), lit(num_parcels))
        ).groupBy("parcel")

    def build_probes(key: tuple, parcel: pa.Table) -> pa.Table:
        return search.probes(key[0].as_py(), _tokenize_parcel(parcel)[1])

    def find_hits(probes: pa.Table) -> pa.Table:
        return search.look_up(probes)

    def extract_excerpts(key: tuple, parcel: pa.Table, hits: pa.Table) -> pa.Table:
        return search.excerpts(key[0].as_py(), _tokenize_parcel(parcel)[1], hits)

    hits = (
        group_by_parcel()
        .applyInArrow(build_probes, PROBES_SCHEMA)
        .groupBy("shard")
        .applyInArrow(find_hits, HITS_SCHEMA)
    )
    excerpts = (
        group_by_parcel()
        .cogroup(hits.groupBy("parcel"))
        .applyInArrow(extract_excerpts, EXCERPTS_SCHEMA)
    )
    spans = (
        excerpts.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search.extend, SPANS_SCHEMA)
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    output_schema = f"doc_id {id_type}, n_words long, removed array<struct<start: long, end: long>>, kept string"
    return (
        group_by_parcel()
        .cogroup(spans.groupBy("parcel"))
        .applyInArrow(_remove_spans, output_schema)
    )


def _tokenize_parcel(parcel: pa.Table) -> tuple[pa.ChunkedArray, TokenizedTexts]:
    """Return a parcel's document ids and words, sorted so the order is deterministic across tasks and retries."""
    release_memory()
    sorted_docs = parcel.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_docs["doc_id"], split_words(
        sorted_docs["text"].cast(pa.string()).combine_chunks()
    )


def _remove_spans(parcel: pa.Table, spans: pa.Table) -> pa.Table:
    doc_ids, words = _tokenize_parcel(parcel)
    is_removed = coverage_mask(
        len(words.codes), spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    # Insert a separator after each text so that spans cannot merge across documents.
    starts, ends = find_true_spans(np.insert(is_removed, words.bounds[1:], False))
    doc_starts = words.bounds + np.arange(len(words.bounds))
    span_offsets = np.searchsorted(starts, doc_starts)
    origins = doc_starts[parent_indices(span_offsets)]
    removed = to_list_array(
        span_offsets,
        pa.StructArray.from_arrays(
            [starts - origins, ends - origins], ["start", "end"]
        ),
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": np.diff(words.bounds),
            "removed": removed,
            "kept": words.joined(~is_removed),
        }
    )
