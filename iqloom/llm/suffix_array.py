"""Suffix array and longest common prefix (LCP) array construction for one shard of text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Two ranks and a position are packed into one 63-bit sort key, which limits the size of a shard.
POSITION_BITS = 21
MAX_BYTES = (1 << POSITION_BITS) - 1

# Prefix length in bytes for the first sort. Each byte takes nine bits to distinguish end of text from a zero byte.
INITIAL_DEPTH = 4

# Budget for the total number of bytes compared in one step of suffix comparison.
MAX_COMPARED_BYTES = 1 << 22


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return all suffix start positions in lexicographic order, by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first `depth` bytes form a group, ranked by its position in the suffix array. Each pass
    sorts only the groups that still have several members, by the rank `depth` bytes ahead, which doubles the depth.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    keys = np.zeros(size, np.int64)
    depth = INITIAL_DEPTH
    for offset in range(INITIAL_DEPTH):
        keys <<= 9
        keys[: max(size - offset, 0)] += text[offset:] + np.int64(1)
    while len(slots):
        # After the first passes the keys are nearly sorted, which the stable sort takes advantage of.
        packed = np.sort(
            keys << POSITION_BITS | suffixes, stable=depth > 2 * INITIAL_DEPTH
        )
        keys = packed >> POSITION_BITS
        suffixes = packed & MAX_BYTES
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        new_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        suffix_array[slots], ranks[suffixes] = suffixes, new_ranks
        is_unsorted = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_unsorted]
        suffixes = suffixes[is_unsorted]
        keys = new_ranks[is_unsorted] << POSITION_BITS | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in `suffix_array` (Kasai et al., 2001).

    In text order, the LCP drops by at most one from one suffix to the next, and by exactly one if the predecessor
    also advances by one byte. Bytes are therefore compared only where the predecessor jumps (the irreducible
    positions), and the length is carried forward from there.
    """
    size = len(text)
    if size < 2:
        return np.zeros(size, np.int64)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.concatenate(([size], suffix_array[:-1]))
    is_reducible = (predecessor[1:] == predecessor[:-1] + 1) & (
        text[:-1] == text.take(predecessor[:-1], mode="clip")
    )
    irreducible_positions = np.flatnonzero(np.concatenate(([True], ~is_reducible)))
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible_positions] = irreducible_positions + match_lengths(
        text, irreducible_positions, predecessor[irreducible_positions]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes. Steps compare more bytes as fewer pairs remain."""
    max_lengths = len(text) - np.maximum(left, right)
    padded = np.concatenate((text, np.zeros_like(text)))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    width = 4
    while len(active_pairs):
        width = min(
            4 * width, max(MAX_COMPARED_BYTES // len(active_pairs), 8), len(text)
        )
        windows = sliding_window_view(padded, width)
        matched_bytes = lengths[active_pairs]
        mismatches = (
            windows[left[active_pairs] + matched_bytes]
            != windows[right[active_pairs] + matched_bytes]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active_pairs] = matched_bytes = matched_bytes + np.where(
            has_mismatch, first_mismatch, width
        )
        active_pairs = active_pairs[
            ~has_mismatch & (matched_bytes < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
