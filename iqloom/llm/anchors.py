"""Anchors (minimizers): fingerprints that identical byte strings are guaranteed to share, regardless of position.

A window is a fixed-length byte string, or a shorter one that already reaches a given word count. Its anchor is
the minimum hash of its byte n-grams, with n chosen to fit in every window.
Adjacent windows usually share an anchor, so a text splits into a small number of segments of consecutive windows.
"""

import numpy as np

from iqloom.llm.batches import run_starts
from iqloom.llm.words import GOLDEN_RATIO_64

# Long texts are processed in chunks of this many windows. Segments never cross a chunk boundary.
CHUNK_WINDOWS = 1 << 16

POSITION_MASK = np.uint64((1 << 20) - 1)


def is_space(text: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (text == 0x20) | (text >= 0x09) & (text <= 0x0D)


def window_sizes(text: np.ndarray, max_bytes: int, max_words: int | None) -> np.ndarray:
    """Return the window size at each position where a complete window fits in the text.

    A window ends after `max_bytes` bytes, or as soon as `max_words - 1` words have started after its first byte.
    The boundary depends only on the window's content, so a string that forms a window does so wherever it occurs.
    """
    window_ends = np.zeros(0, np.int64)
    if max_words:
        space_mask = is_space(text)
        word_starts = np.flatnonzero(space_mask[:-1] & ~space_mask[1:]) + 1
        last_word_starts = word_starts[max_words - 2 :]
        window_ends = np.repeat(
            last_word_starts + 1,
            np.diff(word_starts[: len(last_word_starts)], prepend=0),
        )
    sizes = np.full(max(len(window_ends), len(text) - max_bytes + 1), max_bytes)
    sizes[: len(window_ends)] = np.minimum(
        window_ends - np.arange(len(window_ends)), max_bytes
    )
    return sizes


def segments(
    text: np.ndarray, max_bytes: int, max_words: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Split a text's windows into segments and return their anchors and boundaries (each start, then the final end).

    Two identical windows always fall either in two segments with the same anchor, or in a segment that shares its
    anchor with the preceding one. A window is therefore unique if its anchor appears in only one segment.
    """
    anchors = [np.zeros(0, np.uint64)]
    segment_starts = []
    end = 0
    # Each word takes at least two bytes, so even with the shortest words many windows share an n-gram of this size.
    ngram_size = min(
        (max_bytes + 1) // 2, 3 * (max_words - 1) // 2 if max_words else max_bytes
    )
    for start in range(0, len(text), CHUNK_WINDOWS):
        chunk = text[start : start + CHUNK_WINDOWS + max_bytes - 1]
        sizes = window_sizes(chunk, max_bytes, max_words)[:CHUNK_WINDOWS]
        if not len(sizes):
            break
        hashes = substring_hashes(chunk, ngram_size)
        end = start + len(sizes)
        minima = _sliding_minima(
            hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            sizes - ngram_size + 1,
        )
        boundaries = run_starts(minima)
        chunk_anchors = hashes[minima[boundaries] & POSITION_MASK]
        # Periodic text yields long runs of the same anchor. Two segments per run are enough to detect the repetition.
        keep_mask = np.ones(len(chunk_anchors), bool)
        keep_mask[2:] = (chunk_anchors[2:] != chunk_anchors[1:-1]) | (
            chunk_anchors[2:] != chunk_anchors[:-2]
        )
        anchors.append(chunk_anchors[keep_mask])
        segment_starts.append(start + boundaries[keep_mask])
    return np.concatenate(anchors).view(np.int64), np.concatenate(
        [*segment_starts, [end]]
    )


def substring_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every `length`-byte substring. The text must be at least `length` bytes long."""
    width = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=1).astype(
            np.uint64
        )
        * GOLDEN_RATIO_64
    )
    hashes ^= hashes >> 32
    for step in _doubling_steps(width, length):
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * step)) + hashes[step:]
        )
    return hashes


def _sliding_minima(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the minimum of `values[k : k + lengths[k]]` for each `k`, using two overlapping power-of-two ranges."""
    minima = np.empty(len(lengths), values.dtype)
    width = 1
    min_length = lengths.min()
    max_length = lengths.max()
    while width <= max_length:
        if 2 * width > min_length:
            indices = np.flatnonzero((width <= lengths) & (lengths < 2 * width))
            minima[indices] = np.minimum(
                values[indices], values[indices + lengths[indices] - width]
            )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the offsets at which to combine a windowed result with itself to extend `width` to `target_width`."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
