"""Detect credentials in text, by pattern matching and by the names they are assigned to."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from iqloom.llm.assignments import Constant, propagate_constants
from iqloom.llm.frames import text_udf, with_struct_fields

# Secret patterns, each with the minimum length of capture group 1: a value after a sensitive keyword, a cloud
# access key, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LITERAL_KIND = "literal"
SECRET_KINDS = (*SECRET_PATTERNS, LITERAL_KIND)

# Confidence that a name containing the word refers to a credential.
SENSITIVE_WORDS = {
    **dict.fromkeys(("password", "passwd", "passphrase", "secret", "apikey"), 1.0),
    **dict.fromkeys(("pwd", "token", "credential", "credentials"), 0.9),
    **dict.fromkeys(("pass", "auth", "authorization", "bearer"), 0.8),
}

# Words that indicate a credential when followed by "key".
KEY_QUALIFIERS = frozenset(
    "access account api app client encryption license master private session signing ssh".split()
)

# Name suffixes that indicate metadata about a credential rather than the credential itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length message method mode name path "
    "pattern policy prefix prompt size timeout type uri url user username".split()
)

# Any text with a finding matches this pattern, so all other texts can be skipped after a single regex pass.
PREFILTER_PATTERN = f"(?i:{'|'.join([*SENSITIVE_WORDS, 'key'])})|AKIA|[0-9a-f]{{24}}"

SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long, target: string, score: double, lead: long>>"


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    target: str | None = None
    score: float = 1.0
    lead: int = 0


def find_secrets(documents_df: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` column with the findings in each full `text`, sorted by `start`, then in `SECRET_KINDS` order.

    Each finding has a `kind`, a `start` and an exclusive `end` in code points, and a `score`. A `literal` is a value
    assigned to a sensitive name, its `target`, directly or through other constants; it is reported if it scores at
    least `min_score` and no pattern matched the same span. Null and empty texts have no findings. Rows are scanned
    independently, including duplicates. Other columns are preserved, but an existing `secrets` column is replaced.
    Empty input gives empty output.

    A span covers only the secret. An `assign` match begins `lead` code points earlier, at its keyword.
    """

    @text_udf(SECRETS_SCHEMA)
    def scan_batch(texts: pa.Array) -> list[list[Secret]]:
        return [
            scan_text(text, min_score) if text else []
            for text in _prefilter_texts(texts)
        ]

    return with_struct_fields(documents_df, struct(scan_batch("text").alias("secrets")))


def redact_secrets(
    documents_df: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace each contiguous span of `text` covered by findings with `mask`.

    Null texts stay null and long texts are scanned in full. Rows are scanned independently, and other columns are
    preserved.
    """

    @text_udf("string")
    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _redact(text, scan_text(text, min_score), mask) if text else None
            for text in _prefilter_texts(texts)
        ]

    return documents_df.withColumn("text", coalesce(redact_batch("text"), "text"))


def scan_text(text: str, min_score: float = 0.5) -> list[Secret]:
    """Return the findings in a single text."""
    findings = [
        Secret(kind, *match.span(1), lead=match.start(1) - match.start())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    matched_spans = {(secret.start, secret.end) for secret in findings}
    literals = _merge_adjacent_findings(_find_literal_secrets(text, min_score))
    findings += [
        secret for secret in literals if (secret.start, secret.end) not in matched_spans
    ]
    return sorted(
        findings,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a name refers to a credential."""
    words = [word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    if any(
        qualifier in KEY_QUALIFIERS and word == "key"
        for qualifier, word in zip(words, words[1:])
    ):
        return 1.0
    return max(
        1.0 if word.endswith(("password", "secret")) else SENSITIVE_WORDS.get(word, 0.0)
        for word in words
    )


def score_value_plausibility(constant: Constant) -> float:
    """Score from 0 to 1 how much a full value resembles a real credential. Character variety raises the score."""
    value = constant.value
    if value.is_stand_in:
        return 0.0
    # Space-separated words are likely a message, and an unquoted word is likely a variable or prose.
    if value.words_only and (value.has_space or not constant.quoted):
        return 0.3
    return min(1.0, 0.4 + 0.15 * math.log2(value.variety))


def _merge_adjacent_findings(findings: Iterator[Secret]) -> list[Secret]:
    """Merge adjacent findings, which arise when an unquoted value is split at its symbols."""
    findings_by_end: dict[int, list[Secret]] = defaultdict(list)
    for finding in sorted(findings):
        if preceding := findings_by_end[finding.start]:
            previous = preceding.pop()
            finding = previous._replace(
                end=finding.end, score=max(previous.score, finding.score)
            )
        findings_by_end[finding.end].append(finding)
    return [secret for group in findings_by_end.values() for secret in group]


def _find_literal_secrets(text: str, min_score: float) -> Iterator[Secret]:
    """Score each constant by name and value, and propagate the score back to the constants it was built from."""
    constants = propagate_constants(text)
    name_scores = (score_name_sensitivity(constant.name) for constant in constants)
    scored_targets = [
        (name_score and name_score * score_value_plausibility(constant), constant.name)
        for name_score, constant in zip(name_scores, constants)
    ]
    for index in reversed(range(len(constants))):
        score, target = scored_targets[index]
        if score >= min_score:
            for source in constants[index].sources:
                scored_targets[source] = max(
                    scored_targets[source], scored_targets[index]
                )
            for literal in constants[index].literals:
                yield Secret(
                    LITERAL_KIND,
                    literal.start,
                    literal.start + len(literal.text),
                    target,
                    score,
                )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _redact(text: str, secrets: list[Secret], mask: str) -> str:
    parts, position = [], 0
    for secret in secrets:
        if not parts or secret.start > position:
            parts += [text[position : secret.start], mask]
        position = max(position, secret.end)
    return "".join([*parts, text[position:]])
