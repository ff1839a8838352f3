"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

The text is tokenised, each k-gram gets a rolling hash, and the minimum of every `window` consecutive hashes is
selected, with ties going to the rightmost. Two texts that share `k + window - 1` consecutive tokens are guaranteed
to share a selected hash, and its positions locate the match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from iqloom.llm.frames import sanitize_text, with_struct_fields

# Karp-Rabin hashing modulo the largest 40-bit prime. The base and token codes are below 2^22, so no step overflows.
MODULUS = 2**40 - 87
BASE = 2_097_143
TOKEN_CODES = 2**22

# Rolling hashes are computed in segments of this length, because each append copies the accumulated array.
SEGMENT_LENGTH = 16

# A token is a word, or a single character in scripts written without spaces: Thai, Lao, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u9fff"
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|\S"
CHARACTER_PATTERN = r"\S"


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters.

    `token_pattern` is a regex applied to the lower-cased text. Unmatched text, such as whitespace, is ignored.
    """

    k: int = 3
    window: int = 6
    token_pattern: str = WORD_PATTERN

    def fingerprint(self, text: Column) -> Column:
        """Return a text's fingerprint as an ordered array of structs with `hash` and `position` (the token offset).

        Fewer than `k` tokens form a single k-gram, and fewer than `window` k-grams form a single window. A text
        with no tokens has an empty fingerprint.
        """
        tokens = regexp_extract_all(lower(text), lit(self.token_pattern), 0)
        codes = transform(
            tokens, lambda token: xxhash64(token).bitwiseAND(TOKEN_CODES - 1)
        )
        return _let(_let(codes, self.rolling_hashes), self.select)

    def rolling_hashes(self, codes: Column) -> Column:
        """Hash each k-gram of token codes by removing one token from the previous hash and adding the next."""
        num_kgrams = _runs(codes, self.k)
        removal_factor = MODULUS - pow(BASE, self.k, MODULUS)
        deltas = zip_with(
            codes,
            _drop_first(codes, self.k),
            lambda outgoing, incoming: outgoing * removal_factor + incoming,
        )

        def hash_segment(start: Column, bound_deltas: Column) -> Column:
            def append_next_hash(hashes: Column, i: Column) -> Column:
                return array_append(
                    hashes, (element_at(hashes, -1) * BASE + bound_deltas[i]) % MODULUS
                )

            kgram_indices = _range(start, least(start + self.k, size(codes)))
            first_hash = aggregate(
                kgram_indices,
                lit(0).cast("long"),
                lambda acc, i: (acc * BASE + codes[i]) % MODULUS,
            )
            return aggregate(
                _range(start, least(start + SEGMENT_LENGTH, num_kgrams) - 1),
                array(first_hash),
                append_next_hash,
            )

        starts = _range(lit(0), num_kgrams, SEGMENT_LENGTH)
        return _let(
            deltas,
            lambda bound_deltas: flatten(
                transform(starts, lambda start: hash_segment(start, bound_deltas))
            ),
        )

    def select(self, hashes: Column) -> Column:
        """Select the rightmost minimum of each window of hashes, deduplicated by position.

        The minima of two overlapping windows give the minimum of one up to twice as wide, so the number of passes
        is logarithmic in the window size.
        """

        def argmin(left: Column, right: Column) -> Column:
            return when(hashes[right] <= hashes[left], right).otherwise(left)

        min_indices = _range(lit(0), size(hashes))
        width = 1
        while step := min(width, self.window - width):
            min_indices = _let(
                min_indices,
                lambda indices: zip_with(indices, _drop_first(indices, step), argmin),
            )
            width = width + step
        positions = array_distinct(F.slice(min_indices, 1, _runs(hashes, self.window)))
        return transform(
            positions, lambda i: struct(hashes[i].alias("hash"), i.alias("position"))
        )


def fingerprint_documents(
    documents: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each text, without truncation. Null, empty and blank texts get an empty fingerprint.

    Rows are processed independently, so identical texts get identical fingerprints. Other columns are preserved,
    and an existing column named `output_col` is overwritten. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(
        documents, struct(config.fingerprint(sanitize_text(text_col)).alias(output_col))
    )


def jaccard_similarity(fingerprint: Column, other_fingerprint: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    hashes = fingerprint["hash"]
    other_hashes = other_fingerprint["hash"]
    intersection = array_intersect(hashes, other_hashes)
    union = array_union(hashes, other_hashes)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def match_fingerprints(fingerprint: Column, other_fingerprint: Column) -> Column:
    """Return each `position` whose hash also occurs in the other fingerprint, with its first `other_position`."""

    def find_matches(other_hashes: Column) -> Column:
        def locate(entry: Column) -> Column:
            other_entry = get(
                other_fingerprint,
                array_position(other_hashes, entry["hash"]).cast("int") - 1,
            )
            return struct(
                entry["position"].alias("position"),
                other_entry["position"].alias("other_position"),
            )

        return F.filter(
            transform(fingerprint, locate),
            lambda match: match["other_position"].isNotNull(),
        )

    return _let(other_fingerprint["hash"], find_matches)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` pairs, with the hash in hexadecimal."""
    return array_join(
        transform(
            fingerprint,
            lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
        " ",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def _runs(values: Column, window_size: int) -> Column:
    """Count the sliding windows in an array. An array shorter than the window has one, and an empty array has none."""
    return greatest(size(values) - window_size + 1, least(size(values), lit(1)))


def _drop_first(values: Column, n: int) -> Column:
    """Drop the first `n` values. Alongside lambdas, `slice` copies its whole input, so never call this per element."""
    return F.slice(values, n + 1, size(values))


def _range(start: Column, end: Column, step: int = 1) -> Column:
    return when(start < end, sequence(start, end - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )
