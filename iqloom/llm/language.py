"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams in rank order. N-grams of one to three characters are taken
from lower-cased words padded with a space on each side. A document is assigned the language whose profile has the
smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    row_number,
    struct,
)

from iqloom.llm.batches import (
    SLICE_BYTES,
    get_offsets_and_bytes,
    run_starts,
    iter_batch_slices,
)
from iqloom.llm.frames import text_udf, sanitize_text, with_struct_fields
from iqloom.llm.words import fold

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# An n-gram is packed into one integer as three 21-bit code points, most significant first, zero-padded if it is
# shorter. Integer order then matches lexicographic order, which is used to break ties between equal counts.
CHARACTER_BITS = 21
SPACE = ord(" ")

NgramCounts = tuple[np.ndarray, np.ndarray]


class LanguageProfiles:
    """The `size` most frequent n-grams of each language, in rank order."""

    def __init__(self, profiles: Mapping[str, np.ndarray], size: int):
        self.languages, self.size = sorted(profiles), size
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self.grams = np.unique(
            np.concatenate([*profiles.values(), [np.iinfo(np.int64).max]])
        )
        self.ranks = np.full(
            (len(self.grams), len(profiles)), 2 * size, np.min_scalar_type(2 * size)
        )
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), column] = (
                np.arange(len(profiles[language]))
            )

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the closest language and its score, 1 - distance / max distance. A missing n-gram costs `size`."""
        profile = profile[: self.size]
        rows = np.searchsorted(self.grams, profile)
        rows[self.grams[rows] != profile] = -1
        rank_diffs = np.abs(self.ranks[rows].T - np.arange(len(profile)))
        distances = np.minimum(rank_diffs, self.size).sum(axis=1)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - int(distances[best_index]) / (
            len(profile) * self.size
        )


def fit_language_profiles(documents: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile for each `lang` by counting and ranking the n-grams in `text`.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time they occur.
    Counts are pre-aggregated by language and n-gram in each task, so a dominant language doesn't create a hot key.
    """
    texts_df = documents.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    counts_df = texts_df.filter("lang IS NOT NULL").mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked_df = totals_df.withColumn("rank", rank).filter(col("rank") <= size)
    profiles_df = ranked_df.groupBy("lang").agg(
        array_sort(collect_list(struct("rank", "gram")))["gram"]
    )
    rows = profiles_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        {language: np.array(ngrams, np.int64) for language, ngrams in rows}, size
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1), based on the `document_size` most frequent n-grams of the full `text`.

    Texts that are null or have no letters get `und` with score 0, as do all texts if `profiles` has no languages.
    Ties are broken alphabetically. Rows are processed independently, including duplicates. Existing columns with the
    two output names are overwritten and all others are preserved. Empty input produces empty output.
    """

    @text_udf("struct<lang_pred: string, lang_score: double>")
    def nearest_language(texts: pa.Array) -> list[tuple[str, float]]:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (
                profiles.nearest(_build_ngram_profile(text, document_size))
                if has_letter and profiles.languages
                else (UNDETERMINED, 0.0)
            )
            for text, has_letter in zip(
                fold(texts, digits=False).to_pylist(), letter_mask
            )
        ]

    return with_struct_fields(documents, nearest_language("text"))


def _build_ngram_profile(normalized_text: str, size: int) -> np.ndarray:
    ngrams, counts = _count_ngrams(_count_trigrams(normalized_text))
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trigrams_by_language = defaultdict(list)
        for row_slice in iter_batch_slices(
            get_offsets_and_bytes(batch["text"])[0], SLICE_BYTES
        ):
            languages = batch["lang"][row_slice]
            normalized_texts = fold(batch["text"][row_slice], digits=False)
            for language in languages.unique():
                texts = normalized_texts.filter(
                    pc.equal(languages, language)
                ).to_pylist()
                trigrams_by_language[language.as_py()].append(
                    _count_trigrams(" ".join(texts))
                )
        for language, partial_counts in trigrams_by_language.items():
            ngrams, counts = _count_ngrams(_merge_counts(*partial_counts))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _count_trigrams(normalized_text: str) -> NgramCounts:
    """Return the sorted distinct trigrams and their counts. The text is padded so every character starts a trigram."""
    padded = f" {normalized_text}  "

    def count_chunk(start: int) -> NgramCounts:
        code_points = np.frombuffer(
            padded[start : start + SLICE_BYTES + 2].encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        trigrams = np.sort(
            (code_points[:-2] << CHARACTER_BITS | code_points[1:-1]) << CHARACTER_BITS
            | code_points[2:]
        )
        starts = run_starts(trigrams)
        return trigrams[starts], np.diff(starts, append=len(trigrams))

    return reduce(
        _merge_counts, map(count_chunk, range(0, len(padded) - 2, SLICE_BYTES))
    )


def _count_ngrams(trigram_counts: NgramCounts) -> NgramCounts:
    """Count the n-grams that lie within a single padded word, deriving unigrams and bigrams from trigram prefixes."""
    trigrams, counts = trigram_counts
    unigrams = trigrams >> 2 * CHARACTER_BITS
    bigrams = trigrams >> CHARACTER_BITS
    first_in_word = unigrams != SPACE
    second_in_word = bigrams - (unigrams << CHARACTER_BITS) != SPACE
    either_in_word = first_in_word | second_in_word
    return _merge_counts(
        (unigrams[first_in_word] << 2 * CHARACTER_BITS, counts[first_in_word]),
        (bigrams[either_in_word] << CHARACTER_BITS, counts[either_in_word]),
        (trigrams[second_in_word], counts[second_in_word]),
    )


def _merge_counts(*parts: NgramCounts) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(ngrams, kind="stable")
    starts = run_starts(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)
