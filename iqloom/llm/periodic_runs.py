"""Find and collapse consecutive repetitions in text, such as those from looping text generators and menus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr, format_string, sha2, size, transform

from iqloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    coverage_mask,
    parent_indices,
    concat_ranges,
    find_true_spans,
)
from iqloom.llm.frames import text_udf, with_struct_fields
from iqloom.llm.lyndon import maximal_runs
from iqloom.llm.words import GOLDEN_RATIO_64, TokenizedTexts, split_words

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(
    documents: DataFrame, min_words: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Add `runs`, the periodic spans of each `text`, and `collapsed`, the text with each run reduced to one period.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of at least `min_words`
    words and `min_exponent` periods, described by its `start`, `length` and smallest `period`. Runs may overlap or
    nest, and are sorted by start and then period. `collapsed` drops every word that falls after the first period
    of any run, and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Long texts are not truncated, and memory use
    is nearly linear in text length. Rows are processed independently, including duplicates. Other columns are
    preserved, but existing `runs` and `collapsed` columns are overwritten. Empty input yields empty output.
    """
    if min_exponent < 2:
        raise ValueError("a run has at least two periods")

    @text_udf(f"struct<runs: {RUNS_SCHEMA}, collapsed: string>")
    def find_and_collapse(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        starts, periods, lengths = _find_runs(words, min_words, min_exponent)
        run_offsets = np.searchsorted(starts, words.bounds)
        fields = {
            "start": starts - words.bounds[parent_indices(run_offsets)],
            "length": lengths,
            "period": periods,
        }
        runs = to_list_array(
            run_offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )
        collapsed = words.joined(
            ~coverage_mask(len(words.codes), starts + periods, starts + lengths)
        )
        return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])

    return with_struct_fields(documents, find_and_collapse("text"))


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Return the run count, longest run, and digests of the runs and collapsed text for each `collapse_runs` row.

    Ties for the longest run are broken by earliest start, then shortest period. It is null if there are no runs.
    """
    longest = expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_runs(
    words: TokenizedTexts, min_words: int, min_exponent: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, periods and lengths of the runs in a batch of texts. Starts are batch-level word offsets."""
    span_starts, span_sizes = _find_candidate_spans(words, min_words, min_exponent)
    # Search all spans as one sequence, terminating each with a unique sentinel that no run can cross.
    positions = concat_ranges(span_starts, span_sizes + 1)
    sentinel_indices = sizes_to_offsets(span_sizes + 1)[1:] - 1
    symbols = words.codes.take(positions, mode="clip").astype(np.int64)
    symbols[sentinel_indices] = -1 - sentinel_indices
    runs = maximal_runs(symbols, min_exponent)
    starts, periods, lengths = runs[runs[:, 2] >= min_words].T
    return positions[starts], periods, lengths


def _find_candidate_spans(
    words: TokenizedTexts, min_words: int, min_exponent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the spans that could contain a run.

    Every bigram in a run of `min_exponent` periods occurs at least `min_exponent` - 1 times, so a text can be split
    at any rarer bigram. Hash collisions only result in fewer splits.
    """
    text_ids = parent_indices(words.bounds).astype(np.uint64)
    codes = words.codes.astype(np.uint64)
    bigram_hashes = (codes[:-1] << 32 | codes[1:]) + text_ids[1:] * GOLDEN_RATIO_64
    _, bigram_ids, counts = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )
    starts, ends = find_true_spans(
        (counts[bigram_ids] >= min_exponent - 1) & (text_ids[:-1] == text_ids[1:])
    )
    sizes = ends - starts + 1
    return starts[sizes >= min_words], sizes[sizes >= min_words]
