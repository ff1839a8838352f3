"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as bit-planes, searchable without decoding."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# Cumulative popcounts are precomputed per block of this many bits, which adds one eighth to a plane's memory use.
BLOCK_BITS = 512
BLOCK_WORDS = BLOCK_BITS // 64

# Number of positions processed per batch, chosen to fit in the CPU cache.
BATCH_SIZE = 1 << 15


class BitPlane:
    """A little-endian bit vector with rank and select, padded to whole blocks with at least one zero."""

    def __init__(self, data: bytes, length: int):
        self.data, self.length = data, length
        self.blocks = np.frombuffer(data, "<u8").reshape(-1, BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        num_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def ones_before_block(self) -> np.ndarray:
        return np.concatenate(
            ([0], np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64).cumsum())
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self.ones_before_block[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.data, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of `bit` before each position."""
        block_ids, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        )
        popcounts = np.bitwise_count(
            self.blocks[block_ids] << (64 - prefix_lengths).astype(np.uint64)
        )
        ones = self.ones_before_block[block_ids] + popcounts.sum(axis=1, dtype=np.int64)
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of `bit` with each zero-based rank."""
        ones = self.ones_before_block
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        block_ids = np.searchsorted(block_ranks, ranks, "right") - 1
        matches = (
            np.unpackbits(
                self.blocks[block_ids].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        is_before_target = (
            matches.cumsum(axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block_ids])[:, None]
        )
        return block_ids * BLOCK_BITS + is_before_target.sum(axis=1)

    def follow(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions holding `bit` to the next plane, which orders this plane's zeros before its ones."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A sequence of token ids, encoded as indices into `alphabet`, with one plane per bit, most significant first.

    The alphabet contains only the ids that occur, in descending order of frequency. This reduces the number of
    planes and keeps the first ones sparse, so they compress well.
    """

    def __init__(self, alphabet: np.ndarray, planes: Sequence[BitPlane]):
        self.alphabet, self.planes = alphabet, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        for batch in _batch_slices(len(ids), 32 * BATCH_SIZE):
            counts += np.bincount(ids[batch], minlength=len(counts))
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                batches = _batch_slices(len(codes))
                codes = np.concatenate(
                    [
                        codes[batch].compress(mask[batch])
                        for mask in (~bits, bits)
                        for batch in batches
                    ]
                )
        return cls(alphabet.astype(ids.dtype), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Return all ids in order. Decoding plane by plane is much faster than calling `access` on every position."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        codes |= self.planes[-1].bits()
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            bits = plane.bits()
            merged = np.empty_like(codes)
            offset = 0
            codes[plane.zeros :] |= 1 << shift
            for mask in (~bits, bits):
                for batch in _batch_slices(len(self)):
                    indices = np.flatnonzero(mask[batch])
                    merged[batch][indices] = codes[offset : offset + len(indices)]
                    offset += len(indices)
            codes = merged
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.follow(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the range [`start`, `end`)."""
        return len(self._descend(token, start, len(self) if end is None else end)[1])

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        bits, leaf_range = self._descend(token, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for batch in _batch_slices(len(positions)):
            for plane, bit in zip(reversed(self.planes), reversed(bits)):
                positions[batch] = plane.select(
                    bit, positions[batch] - bit * plane.zeros
                )
        return positions

    def _descend(self, token: int, start: int, end: int) -> tuple[list[int], range]:
        """Return the bits of a token's code and the range its occurrences map to after the last plane."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return [], range(0)
        bits = [
            int(codes[0]) >> shift & 1 for shift in reversed(range(len(self.planes)))
        ]
        bounds = np.array([start, end])
        for plane, bit in zip(self.planes, bits):
            bounds = plane.follow(bit, bounds)
        return bits, range(*bounds)


def _batch_slices(length: int, batch_size: int = BATCH_SIZE) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]
