"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from iqloom.llm.batches import (
    to_list_array,
    get_offsets_and_bytes,
    sizes_to_offsets,
    from_bytes,
)

# 2^64 divided by the golden ratio: an odd multiplier that mixes every input bit into the higher bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text `t` consists of the words `vocabulary[codes[bounds[t]:bounds[t + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> list[np.ndarray]:
        """Return the 64-bit hashes of each text's words, in order."""
        return np.split(hash_strings(self.vocabulary)[self.codes], self.bounds[1:])[:-1]

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by `keep_mask`, separated by single spaces."""
        word_lists = to_list_array(
            sizes_to_offsets(keep_mask)[self.bounds],
            self.vocabulary.take(self.codes[keep_mask]),
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy().astype(bool)[codes]
    return TokenizedTexts(
        encoded.dictionary, codes[is_word], sizes_to_offsets(is_word)[offsets]
    )


def fold(texts: pa.Array, digits: bool = True) -> pa.Array:
    """Lower-case texts and replace everything except letters, combining marks and, optionally, digits with spaces."""
    is_allowed = bytes.isalnum if digits else bytes.isalpha
    translation_table = bytes(
        byte if byte > 0x7F or is_allowed(bytes([byte])) else 0x20
        for byte in range(256)
    )
    offsets, data = get_offsets_and_bytes(pc.utf8_lower(texts))
    # The translation table handles common ASCII punctuation, leaving few matches for the regex.
    translated = from_bytes(
        offsets, data.tobytes().translate(translation_table), pa.string()
    )
    return pc.replace_substring_regex(
        translated, r"[^\pL\pM\pN ]+" if digits else r"[^\pL\pM ]+", " "
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the 64-bit hash of each n-gram. Fewer than `n` words form a single n-gram, and empty input has none."""
    n = min(n, len(word_hashes))
    num_ngrams = len(word_hashes) - n + 1 if n else 0
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes ^= ngram_hashes >> 29
    return ngram_hashes
