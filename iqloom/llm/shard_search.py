"""Task-level search for duplicate windows: search one shard, or merge sorted runs from several shards."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from iqloom.llm.anchors import is_space, substring_hashes, window_sizes
from iqloom.llm.batches import sizes_to_offsets, concat_ranges, run_starts
from iqloom.llm.suffix_array import build_lcp_array, build_suffix_array

# Start location of a window: a 128-bit document key and a byte offset.
LOCATION_DTYPE = np.dtype([("document", "<u8", 2), ("start", "<i4")])

# Sentinel start offset for a window already reported as a duplicate, kept only so that others can match it.
REPORTED = -1

# An anchor's windows are split by content hash into one merge group per this many segments.
GROUP_SEGMENTS = 256

# In a run, windows that reach the word limit before the byte limit are padded with a byte that UTF-8 never uses.
PADDING_BYTE = 0xFF

# A document key and the byte range to remove. An empty span flags a duplicate that is too short to remove.
Span = tuple[bytes, int, int]


class Region(NamedTuple):
    """Consecutive segments of one document: their bytes, and each one's anchor, window count and anchor frequency."""

    document: bytes
    start: int
    text: bytes
    anchors: list[int]
    windows: list[int]
    frequencies: list[int]


class Run(NamedTuple):
    """Distinct windows sorted in suffix order, with one location for each."""

    windows: np.ndarray
    places: np.ndarray

    def pack(self) -> bytes:
        """Serialize and compress the run. Overlapping windows compress to a few bytes each."""
        payload = pa.compress(
            self.places.tobytes() + self.windows.tobytes(), "zstd", asbytes=True
        )
        return len(self.places).to_bytes(4, "little") + payload

    @classmethod
    def unpack(cls, packed: bytes, window_length: int) -> "Run":
        count = int.from_bytes(packed[:4], "little")
        payload = pa.decompress(
            packed[4:],
            count * (LOCATION_DTYPE.itemsize + window_length),
            "zstd",
            asbytes=True,
        )
        windows = np.frombuffer(
            payload, f"S{window_length}", offset=count * LOCATION_DTYPE.itemsize
        )
        return cls(windows, np.frombuffer(payload, LOCATION_DTYPE, count).copy())


def search_shard(
    regions: list[Region], window_length: int, min_words: int | None
) -> tuple[list[Span], Iterator[tuple[int, Run]]]:
    """Return the duplicate spans within the shard, and the (group, run) pairs to merge with other shards.

    Runs contain only the windows whose anchor also occurs in another shard.
    """
    text = np.frombuffer(b"".join(region.text for region in regions), np.uint8)
    offsets = sizes_to_offsets([len(region.text) for region in regions])
    anchors, window_counts, frequencies = (
        np.concatenate(column) for column in list(zip(*regions))[3:]
    )
    anchors, first_segment, anchor_indices, local_counts = np.unique(
        anchors, True, True, True
    )
    anchor_index_at = np.full(len(text), -1, np.int32)
    anchor_index_at[
        concat_ranges(offsets[:-1], [sum(region.windows) for region in regions])
    ] = np.repeat(anchor_indices, window_counts)

    # No window starts too close to the end of its region, so matches never cross document boundaries.
    is_full, is_short = np.zeros((2, len(text)), bool)
    is_full[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window_length + 1, 0))
    ] = True
    # Every substring of `min_words` words contains a window that starts at the last byte of its first word.
    sizes = window_sizes(text, window_length, min_words)
    space_mask = is_space(text)
    is_short[: len(sizes)] = (sizes < window_length) & (
        ~space_mask[:-1] & space_mask[1:] & (anchor_index_at[:-1] >= 0)
    )[: len(sizes)]

    suffix_array = build_suffix_array(text)
    lcp = build_lcp_array(text, suffix_array)
    full_ranks, is_full_duplicate = _distinct_windows(
        suffix_array, lcp < window_length, is_full
    )
    short_ranks, is_short_duplicate = _distinct_windows(
        suffix_array, lcp < sizes.take(suffix_array, mode="clip"), is_short
    )

    base_locations = np.zeros(len(regions), LOCATION_DTYPE)
    base_locations["document"] = np.frombuffer(
        b"".join(region.document for region in regions), "<u8"
    ).reshape(-1, 2)
    base_locations["start"] = [region.start for region in regions] - offsets[:-1]

    def get_locations(positions: np.ndarray) -> np.ndarray:
        locations = base_locations.take(
            np.searchsorted(offsets, positions, "right") - 1
        )
        locations["start"] += positions
        return locations

    def iter_runs() -> Iterator[tuple[int, Run]]:
        global_counts = frequencies[first_segment]
        ranks = np.concatenate((full_ranks, short_ranks))
        is_padded = np.arange(len(ranks)) >= len(full_ranks)
        is_cross_shard = (local_counts < global_counts)[
            anchor_index_at[suffix_array[ranks]]
        ]
        ranks = ranks[is_cross_shard]
        is_padded = is_padded[is_cross_shard]
        positions = suffix_array[ranks]
        hashes = _hash_windows(
            text,
            positions,
            np.where(is_padded, sizes[positions], window_length),
            min(8, window_length, min_words or window_length),
        )
        groups = (
            anchors[anchor_index_at[positions]]
            ^ hashes % -(-global_counts // GROUP_SEGMENTS)[anchor_index_at[positions]]
        )
        # A padded window sorts after all the suffixes that begin with it.
        sort_order = np.lexsort((2 * ranks + is_padded, groups))
        positions = positions[sort_order]
        is_padded = is_padded[sort_order]
        groups = groups[sort_order]
        run_locations = get_locations(positions)
        run_locations["start"][
            np.where(
                is_padded, is_short_duplicate[positions], is_full_duplicate[positions]
            )
        ] = REPORTED
        all_windows = sliding_window_view(
            np.pad(text, (0, window_length)), window_length
        )
        padding_masks = sliding_window_view(
            np.repeat(np.uint8([0, PADDING_BYTE]), window_length), window_length
        )
        padding_lengths = is_padded * (window_length - sizes[positions])
        group_starts = run_starts(groups).tolist()
        for start, end in zip(group_starts, [*group_starts[1:], len(groups)]):
            contents = (
                all_windows[positions[start:end]]
                | padding_masks[padding_lengths[start:end]]
            )
            yield int(groups[start]), Run(
                contents.view(f"S{window_length}").ravel(), run_locations[start:end]
            )

    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_full_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return (
        _windows_to_spans(
            get_locations(range_starts), range_ends - range_starts, window_length
        )
        + _marker_spans(get_locations(np.flatnonzero(is_short_duplicate))),
        iter_runs(),
    )


def _distinct_windows(
    suffix_array: np.ndarray, differs_from_prev: np.ndarray, is_window: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last suffix array rank of each distinct window, and a mask of where duplicate windows start."""
    ranks = np.flatnonzero(is_window[suffix_array])
    group_starts = run_starts(np.cumsum(differs_from_prev)[ranks])
    counts = np.diff(group_starts, append=len(ranks))
    is_duplicate = np.zeros(len(suffix_array), bool)
    is_duplicate[suffix_array[ranks]] = np.repeat(counts > 1, counts)
    return ranks[group_starts + counts - 1], is_duplicate


def _hash_windows(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a 32-bit hash of each window, derived from the sum of its byte n-gram hashes."""
    prefix_sums = np.cumsum(np.pad(substring_hashes(text, ngram_size), (1, 0)))
    return (
        prefix_sums[starts + sizes - ngram_size + 1] - prefix_sums[starts] >> 32
    ).astype(np.int64)


def merge_runs(runs: Iterable[Run], window_length: int) -> Iterator[Span]:
    """Yield the spans of the windows that occur in more than one run.

    Runs of similar size are merged as they arrive and equal windows are deduplicated, so memory scales with the
    number of distinct windows rather than the number of shards.
    """
    stack: list[Run] = []
    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2].places) <= 2 * len(stack[-1].places):
            yield from _merge_last_two(stack, window_length)
    while len(stack) > 1:
        yield from _merge_last_two(stack, window_length)


def _merge_last_two(stack: list[Run], window_length: int) -> list[Span]:
    new_run, old_run = stack.pop(), stack.pop()
    insert_indices = np.searchsorted(old_run.windows, new_run.windows)
    is_match = old_run.windows.take(insert_indices, mode="clip") == new_run.windows
    locations = np.concatenate(
        (old_run.places[insert_indices[is_match]], new_run.places[is_match])
    )
    old_run.places["start"][insert_indices[is_match]] = REPORTED
    stack.append(
        old_run
        if is_match.all()
        else Run(
            *(
                np.insert(a, insert_indices[~is_match], b[~is_match])
                for a, b in zip(old_run, new_run)
            )
        )
    )

    is_unreported = locations["start"] != REPORTED
    if not is_unreported.any():
        return []
    is_padded = np.tile(
        new_run.windows.view(np.uint8)[window_length - 1 :: window_length][is_match]
        == PADDING_BYTE,
        2,
    )
    markers = _marker_spans(locations[is_unreported & is_padded])
    locations = locations[is_unreported & ~is_padded]
    locations = locations[np.lexsort((locations["start"], *locations["document"].T))]
    range_keys = locations.copy()
    range_keys["start"] -= np.arange(len(locations))
    range_starts = run_starts(range_keys.view(f"S{LOCATION_DTYPE.itemsize}"))
    return (
        _windows_to_spans(
            locations[range_starts],
            np.diff(range_starts, append=len(locations)),
            window_length,
        )
        + markers
    )


def _marker_spans(locations: np.ndarray) -> list[Span]:
    """Return one empty span for each distinct document in `locations`."""
    doc_keys = np.ascontiguousarray(locations["document"]).view("V16").ravel()
    return [(doc_key, 0, 0) for doc_key in dict.fromkeys(doc_keys.tolist())]


def _windows_to_spans(
    locations: np.ndarray, counts: np.ndarray, window_length: int
) -> list[Span]:
    """Return the byte span covered by `counts` consecutive windows starting at each location."""
    starts = locations["start"].tolist()
    ends = (locations["start"] + counts + window_length - 1).tolist()
    return [
        (doc_key.tobytes(), start, end)
        for doc_key, start, end in zip(locations["document"], starts, ends)
    ]
