"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li, 2022)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from iqloom.llm.batches import sizes_to_offsets, parent_indices, run_starts
from iqloom.llm.words import GOLDEN_RATIO_64, hash_ngrams, split_words

UNIVERSE_BITS = 22
UNIVERSE_SIZE = 1 << UNIVERSE_BITS

# Number of shingles looked up or compared at a time, regardless of text length.
CHUNK_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Texts are ASCII-lowercased and split on whitespace."""
    shingles = (
        np.sort(hash_ngrams(hashes, shingle_words))
        for hashes in split_words(pc.ascii_lower(texts)).hashes()
    )
    return [hashes[run_starts(hashes)] for hashes in shingles]


def circulant_permutation(num_hashes: int, seed: int) -> np.ndarray:
    """Return a random permutation of the universe, padded with its own prefix so each circular shift is a slice."""
    permutation = (
        np.random.default_rng(seed).permutation(UNIVERSE_SIZE).astype(np.int32)
    )
    return np.concatenate((permutation, permutation[: num_hashes - 1]))


def compute_signatures(sets: list[np.ndarray], permutation: np.ndarray) -> np.ndarray:
    """Return one signature per set. Entry k is the set's minimum under the permutation circularly shifted by k.

    An initial permutation scatters the elements so that structure in the set cannot align with the shifts. An
    element's hash values are contiguous in the second permutation, so a single read fetches them all.
    """
    shifts = sliding_window_view(permutation, len(permutation) - UNIVERSE_SIZE + 1)
    signatures = np.full((len(sets), shifts.shape[1]), UNIVERSE_SIZE, np.int32)
    for signature, shingles in zip(signatures, sets):
        elements = permute_elements((shingles >> (64 - UNIVERSE_BITS)).astype(np.int64))
        for start in range(0, len(elements), CHUNK_SIZE):
            np.minimum(
                signature,
                shifts[elements[start : start + CHUNK_SIZE]].min(axis=0),
                out=signature,
            )
    return signatures


def permute_elements(elements: np.ndarray) -> np.ndarray:
    """Apply the initial C-MinHash permutation. Multiplication by an odd constant and xorshift are both invertible."""
    elements = (elements * 0x2C9277) & (UNIVERSE_SIZE - 1)
    return ((elements ^ elements >> UNIVERSE_BITS // 2) * 0x1B56C5) & (
        UNIVERSE_SIZE - 1
    )


def choose_rows_per_band(num_hashes: int, similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size whose false negative rate at `similarity` is at most `miss_rate`, or 1."""
    choices = range(1, num_hashes + 1)
    return max(
        (
            rows
            for rows in choices
            if (1 - similarity**rows) ** (num_hashes // rows) <= miss_rate
        ),
        default=1,
    )


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit LSH bucket key, seeded by band index to keep bands distinct."""
    num_bands = signatures.shape[1] // rows_per_band
    keys = np.tile(np.arange(num_bands, dtype=np.uint64) << 32, (len(signatures), 1))
    for row in range(rows_per_band):
        keys = (
            keys
            + signatures[:, row * num_bands : (row + 1) * num_bands].astype(np.uint64)
        ) * GOLDEN_RATIO_64
        keys ^= keys >> 29
    return keys.view(np.int64)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by `left` and by `right`.

    The entry for a set paired with itself omits the elements unique to that set.
    """
    set_ids = parent_indices(sizes_to_offsets(list(map(len, sets))))
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    counts = np.diff(run_starts(elements[order]), append=len(order))
    # An element unique to one set is in no intersection, so it needs no column in the incidence matrix.
    set_ids = set_ids[order[np.repeat(counts > 1, counts)]]
    column_offsets = sizes_to_offsets(counts[counts > 1])
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(column_offsets) - 1, CHUNK_SIZE):
        chunk_offsets = column_offsets[start : start + CHUNK_SIZE + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            set_ids[chunk_offsets[0] : chunk_offsets[-1]], parent_indices(chunk_offsets)
        ] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
