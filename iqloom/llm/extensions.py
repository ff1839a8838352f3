"""Longest common extension (LCE) queries: the length of the match starting or ending at two positions in a sequence."""

import numpy as np
import pyarrow as pa


class LongestCommonExtensionIndex:
    """Exact LCE index using prefix doubling (Karp, Miller and Rosenberg, 1972).

    Query time is logarithmic in the match length. At level k, two positions have the same ID if and only if the
    substrings of length 2^k starting there are equal. Each level uses four bytes per symbol and is built lazily,
    once some pair matches for half its width.
    """

    def __init__(self, symbols: np.ndarray):
        self._names = [_dictionary_encode(symbols)]

    def measure(
        self, left: np.ndarray, right: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the match length starting at each pair of positions, or ending just before them if `backwards`.

        `left` must hold the earlier position of each pair.
        """
        lengths = np.zeros(len(left), np.int64)

        def filter_matching(pairs: np.ndarray, level: int) -> np.ndarray:
            substring_ids = self._level(level)
            offset = -lengths[pairs] - (1 << level) if backwards else lengths[pairs]
            left_pos = left[pairs] + offset
            right_pos = right[pairs] + offset
            in_bounds = (left_pos >= 0) & (right_pos < len(substring_ids))
            return pairs[in_bounds][
                substring_ids[left_pos[in_bounds]]
                == substring_ids[right_pos[in_bounds]]
            ]

        pairs, pairs_by_level = np.arange(len(left)), []
        while len(pairs := filter_matching(pairs, len(pairs_by_level))):
            pairs_by_level.append(pairs)
        for level in reversed(range(len(pairs_by_level))):
            lengths[filter_matching(pairs_by_level[level], level)] += 1 << level
        return lengths

    def _level(self, level: int) -> np.ndarray:
        while len(self._names) <= level:
            prev_ids = self._names[-1].astype(np.int64)
            width = 1 << len(self._names) - 1
            self._names.append(
                _dictionary_encode(prev_ids[:-width] << 32 | prev_ids[width:])
            )
        return self._names[level]


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()
