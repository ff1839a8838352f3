"""Find the runs (maximal repetitions) of a sequence using Lyndon arrays.

A Lyndon word is smaller than each of its proper suffixes. Every run has a period that is the longest Lyndon word
at its position, under either the symbol order or its reverse (Bannai et al., 2017).
"""

import numpy as np

from iqloom.llm.extensions import LongestCommonExtensionIndex


def lyndon_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, and a group id shared only by equal words.

    Implements the first phase of Baier's suffix sorting algorithm (2016), without sorting any suffixes. Each
    position has a context, initially its symbol, and equal contexts form a group. The contexts of the greatest
    group are final. Each is appended to the preceding unfinished context, whose position moves to a new group
    directly above its old one.
    """
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    groups = ranks.tolist()
    lengths = [1] * len(symbols)
    prev_positions = list(range(-1, len(symbols)))
    # The groups form a doubly linked list ordered by context, with an empty sentinel group at the top.
    current = len(alphabet)
    members = [[] for _ in range(current + 1)]
    lower = list(range(-1, current))
    higher = list(range(1, current + 2))
    for position, group in enumerate(groups):
        members[group].append(position)
    while (current := lower[current]) >= 0:
        append_counts: dict[int, int] = {}
        for position in members[current]:
            if groups[position] == current:
                parent = prev_positions[position + lengths[position]] = prev_positions[
                    position
                ]
                if parent >= 0:
                    lengths[parent] += lengths[position]
                    append_counts[parent] = append_counts.get(parent, 0) + 1
        members[current], successors = None, {}
        # A context with more appended copies is greater, so its group must be inserted first.
        for parent in sorted(append_counts, key=append_counts.get, reverse=True):
            old_group = groups[parent]
            groups[parent] = new_group = successors.setdefault(
                (old_group, append_counts[parent]), len(members)
            )
            if new_group == len(members):
                members.append([])
                lower.append(old_group)
                higher.append(higher[old_group])
                lower[higher[old_group]] = higher[old_group] = new_group
            members[new_group].append(parent)
    return np.array(lengths, np.int64), np.array(groups, np.int64)


def maximal_runs(symbols: np.ndarray, min_exponent: int = 2) -> np.ndarray:
    """Return sorted (start, period, length) rows for all runs of at least `min_exponent` periods.

    Such a run contains at least `min_exponent` - 1 consecutive complete Lyndon roots, which can be checked from
    group ids alone. Roots that pass this filter are extended in both directions, which takes O(n log n) steps in
    total regardless of how the runs nest.
    """
    size = len(symbols)
    lce_index = LongestCommonExtensionIndex(symbols)
    runs = []
    for signed_symbols in (symbols, -symbols):
        periods, groups = lyndon_array(signed_symbols)
        # Extend only the first of several consecutive equal roots, so that a long run is measured once.
        prev_starts = np.arange(size) - periods
        roots = np.flatnonzero(
            (prev_starts < 0) | (groups[np.maximum(prev_starts, 0)] != groups)
        )
        for repeat in range(1, min_exponent - 1):
            next_starts = roots + repeat * periods[roots]
            roots = roots[
                (next_starts < size)
                & (groups[np.minimum(next_starts, size - 1)] == groups[roots])
            ]
        periods = periods[roots]
        right_lce = lce_index.measure(roots, roots + periods)
        left_lce = lce_index.measure(roots, roots + periods, backwards=True)
        lengths = left_lce + periods + right_lce
        runs.append(
            np.column_stack((roots - left_lce, periods, lengths))[
                lengths >= min_exponent * periods
            ]
        )
    return np.unique(np.concatenate(runs), axis=0)
