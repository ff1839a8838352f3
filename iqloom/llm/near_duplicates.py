"""Near-duplicate detection using circulant MinHash LSH, exact Jaccard verification and connected components.

Any two documents that share a band are either compared or connected transitively, without ever materializing a
table of candidate pairs:

1. Documents with identical shingle sets are deduplicated.
2. LSH buckets with the same minimum document id form a candidate group (the `circle` column). One task compares
   the shingle sets of the group's members and returns one link per member.
3. A group too large for one task is split into blocks, each with a copy of the most central member, the pivot.
   Members connected to the pivot are connected to each other and need no further comparison.
4. The remaining members are compared with all blocks of their group, unless they have too many unique shingles to
   meet the threshold. This prunes documents that share only boilerplate, and copies with too many new words.
5. These comparisons run in passes over a growing number of blocks, and stop for a member once any path connects it
   to the pivot. Pages from one template, which each link to a few others, are therefore compared with only a small
   part of a large group.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    max_by,
    struct,
    when,
)

from iqloom.llm import minhash
from iqloom.llm.batches import to_list_array, sizes_to_offsets
from iqloom.llm.components import connected_components, find_component_roots
from iqloom.llm.frames import (
    text_udf,
    sanitize_text,
    with_struct_fields,
    with_group_aggregates,
)
from iqloom.operators.joins import broadcast_if_small
from iqloom.sources.workspace import materialize

# Number of blocks an unconnected member is compared with in the first pass, and the growth factor per pass.
FIRST_BLOCKS = 4
BLOCK_GROWTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` percent. LSH bands are sized so that the false negative rate is at most `miss_rate` at the threshold,
    and far lower for more similar pairs. A block holds about `block_documents` documents or `block_shingles`
    shingles, whichever is reached first.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 256
    miss_rate: float = 1e-5
    seed: int = 42
    block_documents: int = 512
    block_shingles: int = 1_000_000


def near_duplicate_components(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` flag.

    A text shorter than one shingle is treated as a single shingle. A null or blank text has no shingles and is
    never linked. A row with a null id is never linked either, has a null component and is not kept. Rows with
    duplicate ids each produce an output row, and the components of their different texts may merge through that
    id. Other columns are ignored. Empty input yields empty output.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sketches = materialize(
        with_struct_fields(texts, _compute_sketch(texts, likeness)).drop("text")
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    deduped = sketches.filter(is_linkable).groupBy("digest", "n_shingles")
    deduped = materialize(
        deduped.agg(F.min("doc_id").alias("node"), first("bands").alias("bands"))
    )
    roots = connected_components(_find_verified_links(deduped, texts, likeness))
    components = deduped.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    # Exact duplicates skew the digest join key. Both sides are plain shuffles, so AQE can split skewed partitions.
    linked = (
        sketches.filter(is_linkable)
        .join(components, "digest")
        .select("doc_id", "n_shingles", "root")
    )
    all_rows = linked.union(
        sketches.filter(~is_linkable).select("doc_id", "n_shingles", "doc_id")
    )
    return all_rows.selectExpr(
        "doc_id",
        "n_shingles",
        "root AS component_id",
        "coalesce(doc_id = root, false) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the documents with the minimum id of their component, preserving all columns.

    Rows that share an id are kept or dropped together; a kept id retains one row per distinct text. The filtering
    joins do not shuffle text as long as the ids to drop are small enough to broadcast.
    """
    by_id = (
        near_duplicate_components(documents, likeness)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    flagged = materialize(
        by_id.agg(bool_or("kept").alias("kept"), count("*").alias("n")).filter(
            "NOT kept OR n > 1"
        )
    )
    unique_docs = documents.filter("doc_id IS NOT NULL").join(
        broadcast_if_small(flagged.select("doc_id")), "doc_id", "anti"
    )
    duplicate_ids = flagged.filter("kept").select("doc_id")
    if not duplicate_ids.count():
        return unique_docs
    duplicate_id_docs = documents.join(
        broadcast_if_small(duplicate_ids), "doc_id", "semi"
    )
    return unique_docs.unionByName(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketch(texts: DataFrame, likeness: SimilarityConfig) -> Column:
    # The permutation takes 16 MB regardless of corpus size.
    permutation = minhash.circulant_permutation(likeness.coordinates, likeness.seed)
    permutation_bc = texts.sparkSession.sparkContext.broadcast(permutation)
    rows_per_band = minhash.choose_rows_per_band(
        likeness.coordinates, likeness.percent / 100, likeness.miss_rate
    )

    @text_udf("struct<n_shingles: long, digest: binary, bands: array<long>>")
    def sketch_texts(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch, likeness.shingle_words)
        keys = minhash.band_keys(
            minhash.compute_signatures(sets, permutation_bc.value), rows_per_band
        )
        bands = to_list_array(np.arange(len(sets) + 1) * keys.shape[1], keys.ravel())
        fields = [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), bands]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "bands"])

    return sketch_texts("text")


def _find_verified_links(
    sketches: DataFrame, all_texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    buckets = sketches.select("node", "n_shingles", explode("bands").alias("bucket"))
    bucket_aggs = [count("*").alias("size"), F.min("node").alias("circle")]
    collisions = with_group_aggregates(
        buckets, "bucket", bucket_aggs, spread_by="node", having="size > 1"
    )
    node_aggs = collect_set("circle").alias("circles"), F.sum("size").alias("company")
    candidates = materialize(collisions.groupBy("node", "n_shingles").agg(*node_aggs))
    texts = _get_node_texts(candidates, all_texts.toDF("node", "text"))
    block_links = materialize(
        _compare(_assign_blocks_with_pivot(candidates, likeness), texts, likeness)
    )
    split_links = block_links.filter("split")
    if not split_links.count():
        return block_links
    return _add_links_for_unconnected(
        block_links.select("node", "root"),
        split_links,
        _get_node_texts(split_links, texts),
        likeness,
    )


def _add_links_for_unconnected(
    links: DataFrame,
    split_links: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Compare members not connected to their pivot with their group, until they connect or no blocks remain.

    Groups with the same pivot contain mostly the same documents, so they are merged.
    """
    members = split_links.groupBy("pivot", "node", "n_shingles").agg(
        bool_and(expr("root != pivot")).alias("straggles")
    )
    members = _filter_linkable_members(members, texts, likeness)
    blocks = range(FIRST_BLOCKS)
    grid_aggs = [
        _block_count(likeness, "straggles").alias("rows"),
        _block_count(likeness).alias("columns"),
    ]
    max_columns = (
        members.groupBy("pivot")
        .agg(*grid_aggs)
        .filter("rows > 0")
        .agg(F.max("columns"))
        .first()[0]
        or 0
    )
    while True:
        grid = with_group_aggregates(
            members,
            "pivot",
            grid_aggs,
            "node",
            having=f"rows > 0 AND columns > {blocks.start}",
        )
        links = links.union(
            _compare(_assign_unconnected_tiles(grid, blocks), texts, likeness).select(
                "node", "root"
            )
        )
        if max_columns <= blocks.stop:
            return links
        links = connected_components(links)
        blocks = range(blocks.stop, blocks.stop * BLOCK_GROWTH)
        with_roots = members.join(links, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        # If the pivot was pruned as unlinkable, fall back to the member with the minimum id.
        pivot_root = expr("min_by(root, struct(node != pivot, node)) AS hub")
        flagged = with_group_aggregates(
            with_roots, "pivot", [pivot_root], "node"
        ).withColumn("straggles", expr("root != hub"))
        members = materialize(
            flagged.select("pivot", "node", "n_shingles", "straggles")
        )


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return materialize(
        texts.join(broadcast_if_small(nodes.select("node")), "node", "left_semi")
    )


def _block_count(likeness: SimilarityConfig, predicate: str = "true") -> Column:
    """Return an aggregate expression for the number of blocks needed by the group members matching `predicate`."""
    num_docs = count_if(expr(predicate))
    num_shingles = F.sum(when(expr(predicate), col("n_shingles")))
    blocks_needed = greatest(
        num_docs / likeness.block_documents, num_shingles / likeness.block_shingles
    )
    return least(num_docs, ceil(blocks_needed))


def _assign_blocks_with_pivot(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group's members into blocks, replicating the pivot to every block."""
    members = candidates.select(
        "node", "company", "n_shingles", explode("circles").alias("circle")
    )
    pivot = max_by("node", struct("company", bitwise_not("node")))
    group_aggs = [_block_count(likeness).alias("blocks"), pivot.alias("pivot")]
    assignments = with_group_aggregates(
        members, "circle", group_aggs, spread_by="node"
    ).selectExpr(
        "circle",
        "pivot",
        "blocks > 1 AS split",
        "pmod(xxhash64(node), blocks) AS tile",
        "explode(array(node, pivot))",
    )
    return assignments.distinct().selectExpr(
        "circle",
        "pivot",
        "split",
        "col AS node",
        "array(struct(tile, true AS asks, true AS answers)) AS seats",
    )


def _assign_unconnected_tiles(grid: DataFrame, blocks: range) -> DataFrame:
    """Assign members to the tiles of their group's comparison grid, limited to the column range `blocks`.

    Each tile pairs one of the `rows` blocks of unconnected members with one of the `columns` blocks of all members.
    """
    row_index = "pmod(xxhash64(node), rows)"
    column_index = "pmod(xxhash64(node), columns)"
    left_tiles = f"""transform(sequence({blocks.start}, least(columns, {blocks.stop}) - 1), column ->
        struct({row_index} * columns + column AS tile, true AS asks, false AS answers))"""
    right_tiles = f"""transform(sequence(0, rows - 1), row ->
        struct(row * columns + {column_index} AS tile, false AS asks, true AS answers))"""
    in_range = f"{column_index} BETWEEN {blocks.start} AND {blocks.stop - 1}"
    tiles_expr = f"concat(if(straggles, {left_tiles}, array()), if({in_range}, {right_tiles}, array())) AS seats"
    return grid.selectExpr(
        "pivot AS circle", "pivot", "true AS split", "node", tiles_expr
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune members that have too many unique shingles (`own`) to meet the similarity threshold.

    Shingles unique to either document count toward the union but never the intersection, which gives an upper
    bound on Jaccard similarity. The first filter assumes the best possible match, and the second the best match
    remaining in the group.
    """

    @text_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch, likeness.shingle_words)
        return to_list_array(
            sizes_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    def can_meet_threshold(union_size: str) -> str:
        return f"100 * (n_shingles - own) >= {likeness.percent} * {union_size}"

    node_shingles = texts.select(
        "node", explode(hash_shingles("text")).alias("shingle")
    )
    doc_frequencies = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    candidates = materialize(
        members.join(unique_counts, "node", "left")
        .fillna(0, ["own"])
        .filter(can_meet_threshold("n_shingles"))
    )
    min_aggs = [
        F.min("own").alias("least_own"),
        F.min("n_shingles").alias("least_shingles"),
    ]
    with_minima = with_group_aggregates(candidates, "pivot", min_aggs, spread_by="node")
    return materialize(
        with_minima.filter(
            can_meet_threshold("greatest(n_shingles + least_own, least_shingles + own)")
        )
    )


def _compare(
    assignments: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each tile's left side (`asks`) with its right side (`answers`) by exact Jaccard similarity.

    Each member gets the `root` of its component within the tile: the pivot if connected, otherwise the minimum id.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        shingles = minhash.shingle_sets(
            tile["text"].combine_chunks(), likeness.shingle_words
        )
        nodes = tile["node"].to_numpy()
        sizes = np.array(list(map(len, shingles)))
        left = np.flatnonzero(tile["asks"].to_numpy())
        right = np.flatnonzero(tile["answers"].to_numpy())
        overlap = minhash.intersection_sizes(shingles, left, right)
        rows, columns = np.nonzero(
            100 * overlap
            >= likeness.percent * (sizes[left, None] + sizes[right] - overlap)
        )
        priority_order = np.lexsort((nodes, nodes != tile["pivot"].to_numpy()))
        ranks = np.argsort(priority_order)
        roots = priority_order[
            find_component_roots(len(nodes), ranks[left[rows]], ranks[right[columns]])[
                ranks
            ]
        ]
        members = tile.select(["circle", "pivot", "split", "node"])
        return members.append_column("n_shingles", [sizes]).append_column(
            "root", [nodes[roots]]
        )

    # Shuffle the texts rather than their shingle sets, which are twice as large after compression.
    tiles = (
        assignments.join(texts, "node")
        .select("*", inline("seats"))
        .drop("seats")
        .groupBy("circle", "tile")
    )
    output_schema = (
        "circle long, pivot long, split boolean, node long, n_shingles long, root long"
    )
    return tiles.applyInArrow(link_tile, output_schema)
