"""Detect benchmark items in training text: retrieve candidates with BM25, then verify them by n-gram overlap.

Items are indexed as entries of at most 64 words. Queries are 128-word passages with a stride of 64, so a copied
entry is always fully contained in one passage. Case, punctuation and layout are ignored throughout.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from iqloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    run_starts,
)
from iqloom.llm.frames import text_udf, sanitize_text, with_struct_fields
from iqloom.llm.wand import CollectionStats, InvertedIndex
from iqloom.llm.words import (
    TokenizedTexts,
    fold,
    hash_ngrams,
    hash_strings,
    split_words,
)
from iqloom.sources.workspace import materialize

MAX_ENTRY_WORDS = 64
MATCHES_SCHEMA = """array<struct<
    item_id: long, score: double, question_overlap: double, answer_overlap: double, is_leak: boolean>>"""


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    A passage must reach the fraction `min_score` of an entry's BM25 score against itself. Then `ngram`-word n-grams
    shared with the document must cover at least `min_overlap` of both the question and the answer, and `min_words`
    words in total. Items shorter than `min_words` could match by chance, so they require a full, contiguous match.
    Each index holds about `index_words` words; larger benchmarks are sharded, which does not affect the results.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    ngram: int = 4
    min_words: int = 6
    index_words: int = 1_000_000


def find_leaks(
    documents_df: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add `leaks` and `bare_questions` columns listing the items (`item_id`, `question`, `answer`) found in `text`.

    `bare_questions` holds the items for which only the question satisfies the rule. Each match has the `item_id`,
    its best `score`, and the `question_overlap` and `answer_overlap`, which are null for a part with no words.
    Matches are sorted by item ID, and score ties are all kept. Null texts are treated as empty, long texts are not
    truncated, duplicate items count once, and items with no words never match. Each document row is evaluated
    independently. Existing columns with either output name are replaced and all others are preserved. Empty input
    produces empty output.
    """
    searches = (
        text_udf(MATCHES_SCHEMA)(finder.find)("text")
        for finder in _build_leak_finders(items_df, rule)
    )
    matches = next(searches, array().cast(MATCHES_SCHEMA))
    digest = sha2(sanitize_text("text"), 256)
    temp_col = uuid4().hex
    # Keep at most one index per task. Each additional index gets its own scan, and only its matches are materialized.
    extra_match_dfs = [
        materialize(documents_df.select(digest.alias("digest"), explode(search)))
        for search in searches
    ]
    if extra_match_dfs:
        by_digest_df = (
            reduce(DataFrame.union, extra_match_dfs)
            .groupBy("digest")
            .agg(collect_set("col").alias("matches"))
        )
        struct_df = by_digest_df.select(struct("*").alias(temp_col))
        documents_df = documents_df.join(
            struct_df, digest == col(temp_col).digest, "left"
        )
        matches = concat(matches, coalesce(col(temp_col).matches, array()))
    matched_df = with_struct_fields(
        documents_df, struct(array_sort(matches).alias("leaks"))
    ).drop(temp_col, "bare_questions")
    predicates = {"leaks": "found.is_leak", "bare_questions": "NOT found.is_leak"}
    return matched_df.withColumns(
        {
            name: expr(f"filter(leaks, found -> {predicate})")
            for name, predicate in predicates.items()
        }
    )


def split_questions(items_df: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer` columns.

    The question ends at the last question mark that is followed by more text. If there is none, the item is treated
    as a completion task whose answer is the last sentence. A single sentence becomes a question with an empty answer.
    """
    text = regexp_replace(sanitize_text("text"), r"(?<!\s)\s++$", "")
    question_end, sentence_end = (
        F.length(regexp_extract(text, rf"(?s)^.*{end}(?=\s)", 0))
        for end in (r"\?", "[.!]")
    )
    split_pos = coalesce(
        nullif(question_end, lit(0)), nullif(sentence_end, lit(0)), F.length(text)
    )
    return items_df.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 2).alias("answer"),
    )


class _LeakFinder:
    """An inverted index over one shard of items, plus their word hashes for verifying retrieved candidates."""

    def __init__(
        self, items: pa.Table, collection_stats: CollectionStats, rule: LeakRule
    ):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.questions = _to_uint64_arrays(items["question"])
        self.answers = _to_uint64_arrays(items["answer"])
        entries = items["entries"].combine_chunks()
        self.item_grams: dict[tuple[bytes, int], list[int]] = {}
        self.item_of = entries.value_parent_indices().to_numpy()
        self.index = InvertedIndex(
            _to_uint64_arrays(entries.flatten()), collection_stats, rule.min_score
        )

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_words(fold(texts))
        hashes = hash_strings(words.vocabulary)
        passage_to_text, offsets, terms = self._passages(
            words, self.index.term_numbers(hashes)
        )
        candidates = defaultdict(lambda: defaultdict(float))
        for passage_idx, entry_idx, score in self.index.search(offsets, terms):
            scores = candidates[passage_to_text[passage_idx]]
            item_idx = self.item_of[entry_idx]
            scores[item_idx] = max(scores[item_idx], score)
        matches = [[] for _ in range(len(texts))]
        for text_idx, scores in candidates.items():
            matches[text_idx] = self._confirm(
                hashes[
                    words.codes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
                ],
                scores,
            )
        return matches

    def _passages(
        self, words: TokenizedTexts, code_to_term: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's text index, the offsets of each passage's distinct indexed terms, and those terms."""
        passage_offsets = sizes_to_offsets(
            np.maximum(-(-np.diff(words.bounds) // MAX_ENTRY_WORDS) - 1, 1)
        )
        indexed_positions = np.flatnonzero((code_to_term >= 0)[words.codes])
        text_idx = parent_indices(words.bounds)[indexed_positions]
        terms = code_to_term[words.codes[indexed_positions]]
        stride_idx = (
            passage_offsets[text_idx]
            + (indexed_positions - words.bounds[text_idx]) // MAX_ENTRY_WORDS
        )
        prev_passage = np.maximum(stride_idx - 1, passage_offsets[text_idx])
        next_passage = np.minimum(stride_idx, passage_offsets[text_idx + 1] - 1)
        pairs = np.sort(
            np.concatenate((prev_passage << 32 | terms, next_passage << 32 | terms))
        )
        pairs = pairs[run_starts(pairs)]
        term_offsets = np.searchsorted(pairs, np.arange(passage_offsets[-1] + 1) << 32)
        return parent_indices(passage_offsets), term_offsets, pairs & 0xFFFFFFFF

    def _confirm(
        self, word_hashes: np.ndarray, scores: dict[int, float]
    ) -> list[tuple]:
        text_ngrams: dict[int, set[int]] = {}

        def count_overlap(part: np.ndarray, n: int = self.rule.ngram) -> int:
            """Count the words in `part` covered by an n-gram that also occurs in the text."""
            if not (n := min(n, len(part))) or n > len(word_hashes):
                return 0
            if n not in text_ngrams:
                text_ngrams[n] = set(hash_ngrams(word_hashes, n).tolist())
            if (key := (part.tobytes(), n)) not in self.item_grams:
                self.item_grams[key] = hash_ngrams(part, n).tolist()
            match_starts = (
                start
                for start, ngram in enumerate(self.item_grams[key])
                if ngram in text_ngrams[n]
            )
            return len(
                {start + offset for start in match_starts for offset in range(n)}
            )

        matches = []
        min_overlap = self.rule.min_overlap
        min_words = self.rule.min_words
        for item_idx, score in scores.items():
            question, answer = self.questions[item_idx], self.answers[item_idx]
            question_hits, answer_hits, num_words = (
                count_overlap(question),
                count_overlap(answer),
                len(question) + len(answer),
            )
            if num_words < min_words:
                is_leak = (
                    count_overlap(np.concatenate((question, answer)), num_words) > 0
                )
            else:
                is_leak = question_hits >= min_overlap * len(
                    question
                ) and answer_hits >= max(
                    min_overlap * len(answer), min_words - question_hits
                )
            if is_leak or question_hits >= max(min_overlap * len(question), min_words):
                overlaps = (
                    n / len(part) if len(part) else None
                    for n, part in ((question_hits, question), (answer_hits, answer))
                )
                matches.append((self.item_ids[item_idx], score, *overlaps, is_leak))
        return matches


def _build_leak_finders(items_df: DataFrame, rule: LeakRule) -> Iterator[_LeakFinder]:
    """Shard the items according to their total size and yield a finder per shard, using global collection statistics."""

    # Two calls to a plain Arrow UDF share a worker, whereas two `text_udf` calls would each start a long-lived one.
    @arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        words = split_words(fold(texts))
        return to_list_array(
            words.bounds, hash_strings(words.vocabulary).view(np.int64)[words.codes]
        )

    hashed_cols = (
        hash_words(sanitize_text(col_name)).alias(col_name)
        for col_name in ("question", "answer")
    )
    hashed_df = items_df.select(col("item_id").cast("long"), *hashed_cols).distinct()
    question = col("question")
    all_words = concat("question", "answer")
    # A leaked question would score too low when its answer is long, so also index the question separately.
    has_long_answer = size(question).between(rule.min_words, size("answer"))
    entries = when(
        has_long_answer,
        concat(_split_into_entries(all_words), _split_into_entries(question)),
    ).otherwise(_split_into_entries(all_words))
    sized_df = hashed_df.withColumns(
        {"size": size(all_words), "draw": xxhash64("item_id", all_words)}
    )
    indexed_df = materialize(
        sized_df.filter(col("size") > 0).withColumn("entries", entries)
    )
    entries_df = indexed_df.select("draw", explode("entries").alias("entry"))
    num_entries, total_words = entries_df.agg(count("*"), F.sum(size("entry"))).first()
    num_shards = -(-(total_words or 0) // rule.index_words)
    for shard_id in range(num_shards):
        in_shard = pmod("draw", lit(num_shards)) == shard_id
        terms = entries_df.select(
            "draw", explode(array_distinct("entry")).alias("term")
        ).groupBy("term")
        terms = (
            terms.agg(count("*").alias("entries"), bool_or(in_shard).alias("here"))
            .filter("here")
            .toArrow()
        )
        if terms.num_rows:
            hashes = terms["term"].to_numpy().view(np.uint64)
            order = np.argsort(hashes)
            collection_stats = CollectionStats(
                num_entries,
                total_words / num_entries,
                hashes[order],
                terms["entries"].to_numpy()[order],
            )
            # Sort by size: entries of similar length have similar weights, which keeps the block-max bounds tight.
            yield _LeakFinder(
                indexed_df.filter(in_shard).toArrow().sort_by("size"),
                collection_stats,
                rule,
            )


def _split_into_entries(words: Column) -> Column:
    """Split the words into as few entries as possible, all of roughly equal length."""
    length = ceil(size(words) / ceil(size(words) / MAX_ENTRY_WORDS)).cast("int")
    return transform(
        sequence(lit(1), size(words), length),
        lambda start: F.slice(words, start, length),
    )


def _to_uint64_arrays(lists: pa.ChunkedArray | pa.ListArray) -> list[np.ndarray]:
    return [row.values.to_numpy().view(np.uint64) for row in lists]
