"""Tokenize text with a `tokenizers` file, encoding each distinct word in a batch only once."""

import os
import re
import string
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from iqloom.llm.batches import (
    SLICE_BYTES,
    get_offsets_and_bytes,
    sizes_to_offsets,
    from_bytes,
    concat_ranges,
    release_memory,
    iter_text_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of bytes of text that share one dictionary of distinct words.
SHARED_BYTES = 32 << 20

# ASCII and Latin-1 letters, which every normalizer maps character by character.
LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)

# Per-word encoding is enabled only if it matches whole-text encoding on every sequence of three of these strings.
PROBE_STRINGS = ("the", "Été", " ", "  ", "\n", ".", ", ", "_", "'s", "42", "語")


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class Encoder:
    """Produces exactly the ids of `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    Most tokenizers never merge across word boundaries, so texts are split into words and each distinct word is
    encoded once. If that would change the ids, whole texts are encoded instead. `tokenizer_json` is the content of
    the tokenizer's JSON file, which is shipped with the job; any truncation or padding in it is disabled.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        # Map each Latin-1 letter, and a word's leading space, to its form after normalization and pre-tokenization.
        char_map = {letter: self._model_input(letter) for letter in LATIN_LETTERS}
        char_map[" "] = self._model_input(" a").removesuffix("a")
        self.spelling = pa.array([char_map.get(chr(code), "") for code in range(256)])
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        delimiters = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self.ends_word = bytes(chr(byte) in delimiters for byte in range(256))
        preserves_added_tokens = all(
            not (token.lstrip or token.rstrip or re.search(r"^\w|\s", token.content))
            for token in added_tokens
        )
        self.by_word = preserves_added_tokens and self._passes_probes()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the per-text offsets and the concatenated token ids for each consecutive slice of `texts`."""
        for batch in iter_text_batches(texts, SHARED_BYTES):
            release_memory()
            yield from (
                self._encode_words(batch)
                if self.by_word
                else map(self._encode_whole, iter_text_batches(batch))
            )
        release_memory()

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [
            np.array([*self._ids(text), self.end_id], TOKEN_ID_DTYPE)
            for text in texts.to_pylist()
        ]
        return sizes_to_offsets(list(map(len, token_ids))), np.concatenate(token_ids)

    def _encode_words(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        distinct_words, encoded_slices = self._code_words(texts)
        id_starts, id_counts, token_ids = self._encode_distinct(distinct_words)
        for codes, offsets in encoded_slices:
            codes = np.insert(codes, offsets[1:], len(distinct_words)).astype(np.intp)
            counts = id_counts[codes]
            yield sizes_to_offsets(counts)[
                offsets + np.arange(len(offsets))
            ], token_ids.take(concat_ranges(id_starts[codes], counts))

    def _code_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
        """Return the distinct words and, for each slice of `texts`, its dictionary codes and per-text offsets."""
        words, text_offsets = zip(
            *map(self._cut_at_word_ends, iter_text_batches(texts))
        )
        distinct_words, codes = _dictionary_encode(words)
        return distinct_words, list(zip(codes, text_offsets))

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start offset and token count in a flat array of token ids, and that array.

        `end_id` is appended as the last word. Words of Latin letters are passed directly to the model, which is
        several times faster than the full tokenizer pipeline.
        """
        is_latin = pc.match_substring_regex(words, f"^ ?[{LATIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        normalized_words, codes = _dictionary_encode(
            list(
                map(
                    self._spell,
                    iter_text_batches(words.filter(is_latin), SLICE_BYTES // 8),
                )
            )
        )
        model_inputs = chain.from_iterable(
            batch.to_numpy(zero_copy_only=False)
            for batch in iter_text_batches(normalized_words, SLICE_BYTES // 8)
        )
        latin_token_ids = (
            [token.id for token in tokens]
            for tokens in map(self.tokenizer.model.tokenize, model_inputs)
        )
        counts, token_ids = array("q"), array("I")
        for word_token_ids in chain(
            latin_token_ids,
            map(self._ids, words.filter(~is_latin).to_pylist()),
            [[self.end_id]],
        ):
            counts.append(len(word_token_ids))
            token_ids.fromlist(word_token_ids)
        entry_indices = np.cumsum(np.append(~is_latin, True)) + (
            len(normalized_words) - 1
        )
        entry_indices[:-1][is_latin] = np.concatenate([np.zeros(0, np.int32), *codes])
        return (
            sizes_to_offsets(counts)[entry_indices],
            np.asarray(counts)[entry_indices],
            np.asarray(token_ids, TOKEN_ID_DTYPE),
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        latin1_bytes = (
            get_offsets_and_bytes(words)[1].tobytes().decode().encode("latin-1")
        )
        offsets, normalized_bytes = get_offsets_and_bytes(
            self.spelling.take(np.frombuffer(latin1_bytes, np.uint8))
        )
        return from_bytes(
            offsets[sizes_to_offsets(pc.utf8_length(words).to_numpy())],
            normalized_bytes,
            pa.string(),
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_input(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _passes_probes(self) -> bool:
        probes = pa.array(
            ["".join(parts) for parts in product(PROBE_STRINGS, repeat=3)]
        )
        return np.array_equal(
            next(self._encode_words(probes))[1], self._encode_whole(probes)[1]
        )

    def _cut_at_word_ends(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries, returning all the words and each text's offsets into them.

        Splits occur before whitespace that follows a visible character, between a letter and punctuation, and
        between a single line break and a letter. No split is made where the bytes are ambiguous.
        """
        offsets, data = get_offsets_and_bytes(texts)
        padded = np.concatenate((np.zeros(3, np.uint8), data, np.zeros(2, np.uint8)))
        next_byte, current_byte, prev_byte, prev2_byte, prev3_byte = (
            padded[shift:][: len(data) + 1] for shift in (4, 3, 2, 1, 0)
        )
        # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
        after_visible = (
            (prev_byte > 0x20) & (prev2_byte != 0xC2) & (prev3_byte - 0xE1 > 2)
        )
        is_line_end = after_visible & (current_byte == ord("\n"))
        is_boundary = is_line_end | after_visible & (current_byte == ord(" "))
        is_boundary[1:] |= (
            is_line_end[:-1]
            & (
                _is_ascii_letter(current_byte)
                | _is_latin_letter(current_byte, next_byte)
            )[1:]
        )
        after_letter = _is_ascii_letter(prev_byte) | _is_latin_letter(
            prev2_byte, prev_byte
        )
        is_boundary |= after_letter & np.frombuffer(
            current_byte.tobytes().translate(self.ends_word), bool
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return from_bytes(word_offsets, data, pa.string()), np.searchsorted(
            word_offsets, offsets
        )


def _dictionary_encode(arrays: Sequence[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct strings across all arrays, and each array as indices into that dictionary."""
    # Workers are reused across tasks, and Arrow's default memory pool would retain the large hash table's memory.
    encoded = pc.dictionary_encode(
        pa.chunked_array(arrays, pa.string()), memory_pool=pa.system_memory_pool()
    )
    non_empty_codes = (
        chunk.indices.to_numpy() for chunk in encoded.chunks if len(chunk)
    )
    codes = [
        next(non_empty_codes) if len(arr) else np.zeros(0, np.int32) for arr in arrays
    ]
    return (
        encoded.chunks[-1].dictionary if len(encoded) else pa.array([], pa.string())
    ), codes


def _is_ascii_letter(byte: np.ndarray) -> np.ndarray:
    return (byte | 0x20) - ord("a") < 26


def _is_latin_letter(
    lead_byte: np.ndarray, continuation_byte: np.ndarray
) -> np.ndarray:
    """Check for a UTF-8 encoded Latin-1 letter: lead byte C3, excluding the symbols × (C3 97) and ÷ (C3 B7)."""
    return (lead_byte == 0xC3) & ((continuation_byte | 0x20) != 0xB7)
