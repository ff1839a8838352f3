"""Brute-force reference implementations of the text operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from iqloom.llm.tokens import get_tokenizer_path


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def token_ids(text: str | None, tokenizer_name: str, eos_id: int = 2) -> list[int]:
    return [
        *tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the maximal removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def flag_repeated_word_ngrams(texts: list[str | None], n_words: int) -> list[bool]:
    """Flag each text containing a repeated substring that spans `n_words` words. The outer words may be partial."""
    ngram_pattern = re.compile(rb"(?=(\S(?:\s+\S+){%d}\s+\S))" % (n_words - 2))
    ngrams_by_text = [ngram_pattern.findall((text or "").encode()) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [any(counts[ngram] > 1 for ngram in ngrams) for ngrams in ngrams_by_text]


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def smallest_linked(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def duplicate_components(
    texts: dict[int, str | None], shingle_size: int, min_jaccard_pct: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(a: set, b: set) -> bool:
        return bool(a) and 100 * (n_common := len(a & b)) >= min_jaccard_pct * (
            len(a) + len(b) - n_common
        )

    return smallest_linked(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ),
    )


def packed_bin_sizes(lengths: list[int], capacity: int) -> list[int]:
    """Pack items into bins one at a time and return the sorted bin loads."""
    large_items = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_items:
        loads.append(large_items.pop(0))
        if candidate_items := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            loads[-1] += candidate_items[0]
            large_items.remove(candidate_items[0])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def ngram_profile(texts: list[str], size: int) -> list[str]:
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def out_of_place_distance(
    profile: list[str], language_profile: list[str], penalty: int
) -> int:
    return sum(
        (
            abs(rank - language_profile.index(ngram))
            if ngram in language_profile
            else penalty
        )
        for rank, ngram in enumerate(profile)
    )


def normalized_bm25_scores(docs: list[list], query: set) -> list[float]:
    """Return each document's BM25 score for the query, divided by its score for its own terms."""
    doc_freq = defaultdict(int)
    mean_length = sum(map(len, docs)) / len(docs)
    for doc in docs:
        for term in set(doc):
            doc_freq[term] += 1

    def score(doc: list, terms: set) -> float:
        total = 0.0
        for term in terms & set(doc):
            idf = math.log(
                1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            tf = doc.count(term)
            total += (
                idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean_length))
            )
        return total

    return [score(doc, query) / score(doc, set(doc)) for doc in docs]


def winnow(hashes: list[int], window_size: int) -> list[tuple[int, int]]:
    windows = [
        range(i, min(i + window_size, len(hashes)))
        for i in range(max(len(hashes) - window_size + 1, bool(hashes)))
    ]
    return [
        (hashes[i], i)
        for i in sorted(
            {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
        )
    ]


def find_secrets_by_pattern(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lyndon_lengths(symbols: list[int]) -> list[int]:
    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[i:] for i in range(1, len(word)))

    suffixes = (symbols[i:] for i in range(len(symbols)))
    return [
        max(size for size in range(1, len(suffix) + 1) if is_lyndon(suffix[:size]))
        for suffix in suffixes
    ]


def periodic_runs(
    words: list, min_words: int, min_exponent: int
) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each run by checking every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        min_match_length = max(min_words, min_exponent * period) - period
        for match in re.finditer(
            b"\1+", (word_ids[period:] == word_ids[:-period]).tobytes()
        ):
            if len(match[0]) >= min_match_length:
                min_period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def run_summary(words: list[str]) -> tuple:
    runs = periodic_runs(words, 6, 4)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        sha256("".join("%d,%d,%d\n" % run for run in runs)),
        sha256(collapsed(words, runs)),
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def remove_duplicate_passages(
    texts: list[str | None], min_words: int
) -> list[tuple[int, list[tuple[int, int]], str]]:
    """Return the word count, maximal removed spans and remaining words for each text."""
    tokenized = [tuple(words_of(text)) for text in texts]
    counts = Counter(
        words[i : i + min_words]
        for words in tokenized
        for i in range(len(words) - min_words + 1)
    )
    results = []
    for words in tokenized:
        removal_mask = bytearray(len(words))
        for i in range(len(words) - min_words + 1):
            if counts[words[i : i + min_words]] > 1:
                removal_mask[i : i + min_words] = b"x" * min_words
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                len(words),
                spans,
                " ".join(
                    word for word, removed in zip(words, removal_mask) if not removed
                ),
            )
        )
    return results


def product_quantize(
    vectors: list[list[float]], n_subspaces: int, n_centroids: int, n_iterations: int
) -> tuple[list, list, list]:
    """Return the codes, squared errors and codebooks for vectors ordered by ID, using arbitrary-precision integers."""
    fixed_point = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors], object
    )
    assignments, errors, codebooks = [], 0, []
    for subvectors in np.split(fixed_point, n_subspaces, axis=1):
        centroids = subvectors[:n_centroids].copy()
        for iterations_left in reversed(range(n_iterations + 1)):
            distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for cluster in set(nearest) if iterations_left else ():
                centroids[cluster] = subvectors[nearest == cluster].sum(axis=0) // int(
                    (nearest == cluster).sum()
                )
        assignments.append(nearest.tolist())
        codebooks.append(centroids.tolist())
        errors += distances.min(axis=1)
    return list(map(bytes, zip(*assignments))), errors.tolist(), codebooks
