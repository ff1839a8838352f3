"""Task-side steps for finding duplicate word windows with a fixed-size block index: probe, look up and extend hits."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from iqloom.llm.batches import (
    get_offsets_and_bytes,
    coverage_mask,
    from_bytes,
    parent_indices,
    concat_ranges,
    run_starts,
    find_true_spans,
)
from iqloom.llm.words import GOLDEN_RATIO_64, TokenizedTexts, hash_strings, split_words

# Keys and counts are shuffled as packed arrays. A key is its index shard ID followed by 32 hash bits.
PROBES_SCHEMA = "parcel long, shard long, blocks binary, keys binary, counts binary"
HITS_SCHEMA = "parcel long, shard long, keys binary, counts binary"
SPANS_SCHEMA = "parcel long, start long, end long"
EXCERPTS_SCHEMA = f"{SPANS_SCHEMA}, anchor long, lead long, text string"

# Number of hits to extend per batch.
HIT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class BlockSearch:
    """Finds duplicate windows of `window` words using an index split into `shards` shards.

    A block that occurs more than `crowd` times is a hot key. Positions are word offsets within a parcel, which is
    a batch of documents.
    """

    window: int
    shards: int
    crowd: int

    @property
    def block(self) -> int:
        """The largest block size for which every window contains a full block, regardless of alignment."""
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words needed to extend a block to a full window."""
        return self.window - self.block

    def probes(self, parcel_id: int, words: TokenizedTexts) -> pa.Table:
        """Build one row per shard with the parcel's distinct blocks and its distinct block-length n-grams and counts."""
        keys = self._keys(words)
        starts = self._starts(words, self.block)
        unique_keys, counts = np.unique(keys[starts], return_counts=True)
        shard_ids = (unique_keys >> 32)[run_starts(unique_keys >> 32)]
        block_keys = np.sort(keys[starts[self._next_block(words, starts) == starts]])
        block_keys = block_keys[run_starts(block_keys)]
        block_offsets, key_offsets = (
            np.append(np.searchsorted(arr, shard_ids << 32), len(arr))
            for arr in (block_keys, unique_keys)
        )
        columns = {
            "parcel": np.full(len(shard_ids), parcel_id),
            "shard": shard_ids,
            "blocks": _pack(block_offsets, block_keys),
        }
        return pa.table(
            columns
            | {
                "keys": _pack(key_offsets, unique_keys),
                "counts": _pack(key_offsets, counts),
            }
        )

    def look_up(self, probes: pa.Table) -> pa.Table:
        """Return one shard's probe keys that are duplicated indexed blocks or hot keys, with their total counts."""
        offsets, keys = _unpack(probes["keys"])
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(key_indices, _unpack(probes["counts"])[1]).clip(
            max=2**32 - 1
        )
        is_indexed = np.zeros(len(unique_keys), bool)
        is_indexed[np.searchsorted(unique_keys, _unpack(probes["blocks"])[1])] = True
        hits = np.flatnonzero(
            (is_indexed & (totals > 1) | (totals > self.crowd))[key_indices]
        )
        offsets = np.searchsorted(hits, offsets)
        packed = {
            "keys": _pack(offsets, keys[hits]),
            "counts": _pack(offsets, totals[key_indices[hits]]),
        }
        return pa.table(
            {"parcel": probes["parcel"], "shard": probes["shard"], **packed}
        ).filter(np.diff(offsets) > 0)

    def excerpts(
        self, parcel_id: int, words: TokenizedTexts, hits: pa.Table
    ) -> pa.Table:
        """Return the hits to extend, each with its surrounding `text` and its word offset in that text (`lead`).

        A window can be a duplicate only if its aligned block is a hit. It may contain several hits, but one anchor
        is enough as long as identical windows choose the same one. Adjacent windows usually share an anchor too,
        and then share an excerpt. Identical excerpts within a parcel are already known duplicates, so only one copy
        is shuffled and their spans are emitted with a null `text`.
        """
        keys = self._keys(words)
        window_starts = self._starts(words, self.window)
        counts = _lookup_counts(keys, hits)
        window_starts = window_starts[
            counts[self._next_block(words, window_starts)] > 1
        ]
        anchors = self._anchors(keys, counts, window_starts)
        group_starts = run_starts(anchors)
        starts, anchors = window_starts[group_starts], anchors[group_starts]
        ends = (
            window_starts[
                group_starts + np.diff(group_starts, append=len(window_starts)) - 1
            ]
            + self.window
        )
        offsets, data = get_offsets_and_bytes(
            pc.binary_join_element_wise(words.vocabulary, "", " ").take(words.codes)
        )
        texts = (
            data[begin:end].tobytes()
            for begin, end in zip(offsets[starts], offsets[ends] - 1)
        )
        index_by_text: dict[bytes, int] = {}
        first_indices = np.fromiter(
            (index_by_text.setdefault(text, index) for index, text in enumerate(texts)),
            np.int64,
        )
        unique_indices = np.fromiter(index_by_text.values(), np.int64)
        is_duplicate = np.bincount(first_indices)[first_indices] > 1
        excerpt_columns = {
            "start": starts,
            "end": ends,
            "anchor": keys[anchors],
            "lead": anchors - starts,
        }
        starts, ends = find_true_spans(
            coverage_mask(len(words.codes), starts[is_duplicate], ends[is_duplicate])
        )
        tables = (
            pa.table(excerpt_columns)
            .take(unique_indices)
            .append_column("text", pa.array(list(index_by_text), pa.string())),
            pa.table(
                {"start": starts, "end": ends, "anchor": ~(parcel_id << 32 | starts)}
            ),
        )
        rows = pa.concat_tables(tables, promote_options="default")
        return rows.add_column(0, "parcel", [np.full(len(rows), parcel_id)])

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate span around each hit, if any. Excerpts must be sorted by anchor.

        Only the last anchor's distinct excerpts carry over between batches, so memory does not grow with copy count.
        """
        carryover = []
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(
                ["parcel", "start", "end"]
            )
            candidates = pa.table(batch.drop_null())
            for start in range(0, len(candidates), HIT_BATCH_SIZE):
                excerpts = pa.concat_tables(
                    [*carryover, candidates.slice(start, HIT_BATCH_SIZE)]
                ).combine_chunks()
                yield self._repeated_spans(excerpts)
                last_group = excerpts.filter(
                    pc.equal(excerpts["anchor"], excerpts["anchor"][-1])
                )
                carryover = [
                    last_group.take(
                        pc.index_in(last_group["text"].unique(), last_group["text"])
                    )
                ]

    def _repeated_spans(self, excerpts: pa.Table) -> pa.RecordBatch:
        """Extend all hits at once, word by word in both directions, refining equivalence classes of matching hits.

        This avoids pairwise comparisons. A hit extends to a duplicate window if another hit shares both its left
        and right classes at that width.
        """
        words = split_words(excerpts["text"].combine_chunks())
        leads = excerpts["lead"].to_numpy()
        # Each hit is a column centered on its block, padded with a unique sentinel so that padding never matches.
        grid = np.tile(
            len(words.vocabulary) + np.arange(len(excerpts)),
            (self.window + self.reach, 1),
        )
        grid[
            concat_ranges(self.reach - leads, np.diff(words.bounds)),
            parent_indices(words.bounds),
        ] = words.codes
        block_classes = reduce(_refine_classes, grid[self.reach : self.window])
        left_classes = accumulate(
            grid[: self.reach][::-1], _refine_classes, initial=block_classes
        )
        right_classes = list(
            accumulate(grid[self.window :], _refine_classes, initial=block_classes)
        )
        is_duplicate = np.array(
            [
                np.bincount(ids)[ids] > 1
                for ids in map(_refine_classes, left_classes, reversed(right_classes))
            ]
        )
        block_starts = excerpts["start"].to_numpy() + leads
        spans = {
            "parcel": excerpts["parcel"].to_numpy(),
            "start": block_starts - self.reach + is_duplicate[::-1].argmax(axis=0),
            "end": block_starts + self.window - is_duplicate.argmax(axis=0),
        }
        return pa.record_batch(spans).filter(is_duplicate.any(axis=0))

    def _anchors(
        self, keys: np.ndarray, counts: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Choose each window's anchor position from its content alone, so identical windows are grouped together.

        The anchor is one of the window's hits. If all are hot keys, a rarer n-gram in the window is used, such as one
        that extends past boilerplate. This reduces skew without separating identical windows.
        """
        if not len(window_starts):
            return window_starts
        rank = (
            np.where(counts > self.crowd, np.frexp(counts)[1], counts < 2).astype(
                np.int64
            )
            << 32
            | keys & 2**32 - 1
        )
        candidate_ranks = sliding_window_view(rank, self.reach + 1)
        chunks = np.array_split(window_starts, len(window_starts) // HIT_BATCH_SIZE + 1)
        return window_starts + np.concatenate(
            [candidate_ranks[chunk].argmin(axis=1) for chunk in chunks]
        )

    def _keys(self, words: TokenizedTexts) -> np.ndarray:
        """Return the key of the block-length n-gram starting at each word."""
        hashes = rolling_hashes(hash_strings(words.vocabulary)[words.codes], self.block)
        return (hashes % np.uint64(self.shards << 32)).view(np.int64)

    def _starts(self, words: TokenizedTexts, length: int) -> np.ndarray:
        """Return the start of every `length`-word n-gram within a text, skipping texts shorter than a window."""
        sizes = np.diff(words.bounds)
        return concat_ranges(
            words.bounds[:-1], np.where(sizes >= self.window, sizes - length + 1, 0)
        )

    def _next_block(self, words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
        """Return the first block boundary at or after each position. Blocks are aligned to the start of each text."""
        return (
            positions
            + (
                np.repeat(words.bounds[:-1], np.diff(words.bounds))[positions]
                - positions
            )
            % self.block
        )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every `length` consecutive 64-bit values from a difference of prefix sums."""
    powers, inverses = (
        np.cumprod(
            np.full(len(values), pow(int(GOLDEN_RATIO_64), sign, 2**64), np.uint64)
        )
        for sign in (1, -1)
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers)))
    differences = prefix_sums[length:] - prefix_sums[:-length]
    return differences * inverses[: len(differences)]


def _lookup_counts(keys: np.ndarray, hits: pa.Table) -> np.ndarray:
    """Return each key's corpus frequency, or 0 if the key is not in `hits`."""
    offsets, low_bits = _unpack(hits["keys"])
    hit_keys = hits["shard"].to_numpy()[parent_indices(offsets)] << 32 | low_bits
    indices = pc.index_in(keys, pa.array(hit_keys)).fill_null(len(hit_keys)).to_numpy()
    return np.append(_unpack(hits["counts"])[1], 0)[indices]


def _refine_classes(class_ids: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Assign a new class ID to each distinct pair of values from `class_ids` and `letters`."""
    return (
        pa.array(class_ids.astype(np.int64) << 32 | letters)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _pack(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return from_bytes(4 * offsets, values.astype("<u4"))


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = get_offsets_and_bytes(packed.combine_chunks())
    return offsets // 4, data.view("<u4")
