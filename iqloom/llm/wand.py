"""A BM25 inverted index that finds all entries above a score threshold using block-max WAND (Ding and Suel, 2011).

Blocks are ranges of entry ids, aligned across all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013).
A query's rare terms select the candidate blocks, the block maxima of all its terms prune most of those, and cursors
traverse only the remainder. Each step is vectorised over many queries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from iqloom.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    iter_batch_slices,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

BLOCK_ENTRIES = 4

# Candidate generation skips an entry's most common terms, up to this fraction of the threshold, and assumes they match.
COMMON_SHARE = 0.5

# Maximum number of block-max sums or cursors held in memory at once.
MAX_SUMS = 1 << 18

# The query, block and maximum weight (rounded up to one of these steps) are packed into one integer sort key.
WEIGHT_BITS, WEIGHT_STEPS = 16, 1 << 15

# Floating-point tolerance, needed because upper bounds and scores sum the same weights in different orders.
SLACK = 1e-9


class CollectionStats(NamedTuple):
    """BM25 statistics for the whole collection, of which an index may hold only one shard."""

    entries: int
    mean_length: float
    terms: np.ndarray
    frequencies: np.ndarray


class InvertedIndex:
    """An index over entries, each an array of word hashes from the collection's sorted terms.

    A query is a set of terms. Each entry's BM25 score is normalised by its score against its own words, so that
    a single threshold from 0 to 1 works for both short and long entries.
    """

    def __init__(
        self, entries: list[np.ndarray], stats: CollectionStats, threshold: float
    ):
        self.threshold = threshold
        self.terms = stats.terms
        self.blocks = -(-len(entries) // BLOCK_ENTRIES)
        lengths = np.array(list(map(len, entries)))
        term_ids = np.searchsorted(self.terms, np.concatenate(entries))
        entry_ids = parent_indices(sizes_to_offsets(lengths))
        # A cell holds one term's postings within one block. The cells of a block are stored contiguously.
        cells = entry_ids // BLOCK_ENTRIES * len(self.terms) + term_ids
        _, unique_indices, _, term_freqs = np.unique_all(
            cells * BLOCK_ENTRIES + entry_ids % BLOCK_ENTRIES
        )
        cells = cells[unique_indices]
        term_ids = term_ids[unique_indices]
        entry_ids = entry_ids[unique_indices]
        idf = np.log1p(
            (stats.entries - stats.frequencies + 0.5) / (stats.frequencies + 0.5)
        )
        length_norm = K1 * (1 - B + B * lengths / stats.mean_length)
        weights = (
            idf[term_ids]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[entry_ids])
        )
        self.postings = entry_ids.astype(np.int32)
        self.weights = weights / np.bincount(entry_ids, weights)[entry_ids]
        starts = run_starts(cells)
        self.cells = cells[starts]
        self.cell_bounds = np.append(starts, len(cells))
        self.cell_maxima = np.maximum.reduceat(self.weights, starts)

        # No entry can reach the threshold on common terms alone, so candidate generation only needs its rare terms.
        order = np.lexsort((idf[term_ids], entry_ids))
        is_common = np.empty(len(order), bool)
        is_common[order] = (
            np.cumsum(self.weights[order]) - entry_ids[order] < COMMON_SHARE * threshold
        )
        common_weights = np.bincount(
            entry_ids, self.weights * is_common, self.blocks * BLOCK_ENTRIES
        )
        self.common_maxima = common_weights.reshape(self.blocks, -1).max(axis=1)
        rare_maxima = np.maximum.reduceat(self.weights * ~is_common, starts)
        quantised_maxima = np.ceil(rare_maxima * WEIGHT_STEPS).astype(np.int64)
        rare_cells = np.flatnonzero(rare_maxima)
        rare_cells = rare_cells[np.argsort(term_ids[starts[rare_cells]], stable=True)]
        self.lead_bounds = np.searchsorted(
            term_ids[starts[rare_cells]], np.arange(len(self.terms) + 1)
        )
        self.leads = (
            entry_ids[starts[rare_cells]] // BLOCK_ENTRIES << WEIGHT_BITS
            | quantised_maxima[rare_cells]
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is out of vocabulary."""
        term_ids = np.searchsorted(self.terms, hashes)
        return np.where(self.terms.take(term_ids, mode="clip") == hashes, term_ids, -1)

    def search(
        self, offsets: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for each match at or above the threshold.

        The distinct terms of query `q` are `term_ids[offsets[q]:offsets[q + 1]]`.
        """
        for query_ids, block_ids in self.candidates(offsets, term_ids):
            sizes = np.diff(offsets)[query_ids]
            for batch in iter_batch_slices(sizes_to_offsets(sizes), MAX_SUMS):
                query_terms = term_ids[
                    concat_ranges(offsets[query_ids[batch]], sizes[batch])
                ]
                for search_id, entry_id, score in self._wand(
                    sizes_to_offsets(sizes[batch]), query_terms, block_ids[batch]
                ):
                    yield int(query_ids[batch][search_id]), entry_id, score

    def candidates(
        self, offsets: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, block) pairs whose score upper bound reaches the threshold."""
        cell_counts = self.lead_bounds[term_ids + 1] - self.lead_bounds[term_ids]
        cell_offsets = sizes_to_offsets(cell_counts)[offsets]
        for batch in iter_batch_slices(cell_offsets, MAX_SUMS):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            keys = self.leads[
                concat_ranges(
                    self.lead_bounds[term_ids[term_slice]], cell_counts[term_slice]
                )
            ]
            keys = np.sort(
                keys
                + (
                    parent_indices(cell_offsets[batch.start : batch.stop + 1])
                    * self.blocks
                    << WEIGHT_BITS
                )
            )
            starts = run_starts(keys >> WEIGHT_BITS)
            query_ids, block_ids = np.divmod(keys[starts] >> WEIGHT_BITS, self.blocks)
            upper_bounds = (
                np.add.reduceat(keys % (1 << WEIGHT_BITS), starts) / WEIGHT_STEPS
                + self.common_maxima[block_ids]
            )
            is_candidate = upper_bounds >= self.threshold - SLACK
            yield batch.start + query_ids[is_candidate], block_ids[is_candidate]

    def _wand(
        self, offsets: np.ndarray, term_ids: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND for many searches in lockstep and yield (search, entry, score) for each match.

        A search is one query's terms within one block. Its pivot is the first entry at which the cumulative maxima
        of the cursors reach the threshold. Cursors behind the pivot advance without scoring, and the pivot is
        scored once all of them have caught up.
        """
        num_searches = len(blocks)
        search_ids = parent_indices(offsets)
        threshold = self.threshold
        cell_keys = blocks[search_ids] * len(self.terms) + term_ids
        cells = np.searchsorted(self.cells, cell_keys)
        has_postings = self.cells.take(cells, mode="clip") == cell_keys
        search_ids = search_ids[has_postings]
        cells = cells[has_postings]
        cursors = self.cell_bounds[cells]
        while len(cursors):
            positions = self.postings[cursors] % BLOCK_ENTRIES
            maxima = np.bincount(
                search_ids * BLOCK_ENTRIES + positions,
                self.cell_maxima[cells],
                num_searches * BLOCK_ENTRIES,
            )
            pivots = (
                maxima.reshape(num_searches, -1).cumsum(axis=1) < threshold - SLACK
            ).sum(axis=1)
            is_behind = positions < pivots[search_ids]
            is_scored = (positions == pivots[search_ids]) & (
                np.bincount(search_ids[is_behind], minlength=num_searches) == 0
            )[search_ids]
            scores = np.bincount(
                search_ids[is_scored], self.weights[cursors[is_scored]], num_searches
            )
            for hit in np.flatnonzero(scores >= max(threshold - SLACK, SLACK)).tolist():
                yield hit, int(blocks[hit] * BLOCK_ENTRIES + pivots[hit]), min(
                    float(scores[hit]), 1.0
                )
            cursors += is_behind | is_scored
            is_active = (cursors < self.cell_bounds[cells + 1]) & (
                pivots < BLOCK_ENTRIES
            )[search_ids]
            search_ids = search_ids[is_active]
            cells = cells[is_active]
            cursors = cursors[is_active]
