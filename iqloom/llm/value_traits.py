"""Constant-size string features for distinguishing credentials from placeholders and prose."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# A value is a placeholder if it contains a match for the pattern or equals one of the listed values.
PLACEHOLDER_PATTERN = re.compile(
    r"change_?me|example|placeholder|redacted|your[_ -]", re.IGNORECASE
)
PLACEHOLDER_VALUES = frozenset(
    "true false null none nil undefined string required optional todo".split()
)

WORDS_ONLY_PATTERN = re.compile(r"(?:[^\W\d]|[\s.,:!?'-])*+")

# Prefix and suffix length. It exceeds the longest placeholder word, so matches that span two parts are still found.
EDGE = 12


class Traits(NamedTuple):
    """A constant-size summary of a string value.

    The traits of a concatenation are derived from its parts' traits alone, so repeating `a = a + a` has a constant
    cost per step. `characters` is a bitset with one bit per ASCII character, plus 128 bits shared by all others.
    """

    head: str = ""
    tail: str = ""
    characters: int = 0
    words_only: bool = True
    has_stand_in_word: bool = False

    @classmethod
    def of(cls, text: str) -> "Traits":
        char_bits = {
            1 << (code if code < 128 else 128 + code % 128)
            for code in map(ord, set(text))
        }
        words_only = bool(WORDS_ONLY_PATTERN.fullmatch(text))
        has_placeholder = bool(PLACEHOLDER_PATTERN.search(text))
        return cls(
            text[:EDGE], text[-EDGE:], sum(char_bits), words_only, has_placeholder
        )

    @classmethod
    def joined(cls, parts: Iterable["Traits"]) -> "Traits":
        merged = cls()
        for part in parts:
            has_boundary_match = bool(
                PLACEHOLDER_PATTERN.search(merged.tail + part.head)
            )
            merged = cls(
                (merged.head + part.head)[:EDGE],
                (merged.tail + part.tail)[-EDGE:],
                merged.characters | part.characters,
                merged.words_only and part.words_only,
                merged.has_stand_in_word
                or part.has_stand_in_word
                or has_boundary_match,
            )
        return merged

    @property
    def variety(self) -> int:
        """The number of distinct characters in the value."""
        return self.characters.bit_count()

    @property
    def has_space(self) -> bool:
        return bool(self.characters >> ord(" ") & 1)

    @property
    def is_stand_in(self) -> bool:
        """Whether the value is a placeholder: too short, one repeated character, a keyword or a template variable."""
        if (
            len(self.head) < 4
            or self.variety == 1
            or self.has_stand_in_word
            or self.head.lower() in PLACEHOLDER_VALUES
        ):
            return True
        return (
            self.head[0] in "<[{%"
            and self.tail[-1] in ">]}%"
            or self.head.startswith(("${", "$("))
        )
