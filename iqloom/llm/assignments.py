"""A language-agnostic lexer for assignments in source code and configuration files.

It does not need a file type, so it also handles snippets embedded in prose. Supported forms:

    name = value        name: value         name := value       name => value       name += value
    "name": value       table["name"] = value                   name: type = value
    setName(value)      call("name", value)                     <name>value</name>
    key="name" value="value"                                    "host=h;name=value"

A value is a quoted string, an unquoted word or a variable, or a concatenation of these. After a colon it may also
be indented on the next line, or be a block of indented lines, as in YAML.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from iqloom.llm.value_traits import Traits

STRING = r"""(?<![\w\\])[bfruBFRU@]{0,2}(?P<quote>"{3}|'{3}|["'`])
    (?P<body>(?:(?<="{3})|(?<='{3}))[\s\S]*?|(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)"""
TOKEN_PATTERN = re.compile(
    rf"""(?P<string>{STRING}) | (?P<name>[$@]?\w(?:[\w.]|-(?!>))*) | (?P<other>[=!<>]==?|::|->)
    | (?P<assign>:=|=>|\+=|[:=]) | (?P<mark>\S|\n)""",
    re.VERBOSE,
)

# A `:` or `=` inside an unquoted value may start a nested assignment whose value is the remaining suffix. Unquoted
# values are therefore split at these delimiters, and assignments that end together share suffixes to keep parsing linear.
UNQUOTED_CHAR_PATTERN = r"""(?:\$\{[\w.-]++\}|[^\s"'`,;&<>(){}\[\]:=])"""
OPERAND_PATTERN = re.compile(
    rf"[ \t]*+(?:\(\s*+)?(?:(?P<string>{STRING})|(?P<bare>{UNQUOTED_CHAR_PATTERN}++)(?![(\[]))",
    re.VERBOSE,
)
DELIMITED_PART_PATTERN = re.compile(rf"[:=]{UNQUOTED_CHAR_PATTERN}*+")

# Matches the gap between a colon and a value on the next line: an optional block indicator, then the indentation.
NEXT_LINE_PATTERN = re.compile(
    r"[ \t]*+(?P<block>[|>][-+\d]{0,2})?(?:[ \t\r]*+\n)++(?P<indent>[ \t]++)"
)
NESTED_ENTRY_PATTERN = re.compile(r"[-#]\s|\S+?:(?!\S)")
INDENTED_BLOCK_PATTERN = re.compile(
    r"([ \t]++)(?P<body>[^\r\n]*+(?:(?:[ \t\r]*+\n)++\1[^\r\n]++)*+)"
)
CONCATENATION_PATTERN = re.compile(
    r"""\s*+(?:\+|\|\||\.\.?(?=\s))\s*+|(?<=["'])[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
INTERPOLATION_PATTERN = re.compile(r"[$#]?\{([\w.-]+)\}|\$([A-Za-z_]\w*)")
SETTER_PATTERN = re.compile(r"(?:^|\.)(?:set|with)(?=[A-Z_])")

# Type names that some languages put between a variable name and its `=`.
TYPE_NAMES = frozenset({"string", "str", "text", "bytes"})


class Operand(NamedTuple):
    """A value's text without quotes and its start offset. `has_rest` marks an unquoted value that continues past `text`."""

    text: str
    start: int
    quoted: bool
    has_rest: bool = False


class Assignment(NamedTuple):
    name: str
    operands: list[Operand]
    appends: bool = False


class Constant(NamedTuple):
    """An assignment with variables resolved: its own literals and the indices of the constants it references."""

    name: str
    value: Traits
    quoted: bool
    literals: list[Operand]
    sources: list[int]


def parse_assignments(
    text: str, start: int = 0, end: int | None = None
) -> Iterator[Assignment]:
    """Yield the assignments in `text[start:end]`, in order."""
    end = len(text) if end is None else end
    recent_tokens: deque[tuple[str, str]] = deque([("mark", "\n")] * 4, maxlen=4)
    pending_key = None
    for token in TOKEN_PATTERN.finditer(text, start, end):
        kind = token.lastgroup
        lexeme = token["body"] if token.lastgroup == "string" else token[0]
        if kind == "string":
            if "=" in lexeme or ":" in lexeme:
                yield from parse_assignments(text, *token.span("body"))
        elif kind != "name" and (name := _target(kind, lexeme, recent_tokens)):
            indented_operands = (
                _parse_indented_value(text, token.end(), end) if lexeme == ":" else []
            )
            if operands := indented_operands or _parse_operands(text, token.end(), end):
                yield Assignment(
                    pending_key if pending_key and name.lower() == "value" else name,
                    operands,
                    lexeme == "+=",
                )
                pending_key = (
                    operands[0].text if name.lower() in ("key", "name") else None
                )
        recent_tokens.append((kind, lexeme))


def propagate_constants(text: str) -> list[Constant]:
    """Resolve each variable reference in a value, direct or interpolated, to its latest assignment.

    Each suffix of an unquoted value that starts at a `:` or `=` becomes an anonymous constant.
    """
    constants: list[Constant] = []
    symbol_table: dict[str, int] = {}
    suffix_cache: dict[int, int] = {}

    def add_constant(name: str, operands: list[Operand], parts: list[int | str]) -> int:
        """Append a constant and return its index. `parts` holds strings and indices of other constants."""
        literals = []
        for operand in operands:
            if (
                not (operand.quoted or operand.has_rest)
                and _normalize_variable_name(operand.text) in symbol_table
            ):
                parts.append(symbol_table[_normalize_variable_name(operand.text)])
                continue
            is_literal = bool(INTERPOLATION_PATTERN.sub("", operand.text))
            position = 0
            literals += [operand] * is_literal
            for ref in INTERPOLATION_PATTERN.finditer(operand.text):
                parts.append(operand.text[position : ref.start()])
                parts.append(
                    symbol_table.get(
                        _normalize_variable_name(ref[1] or ref[2]),
                        ref[0] * (is_literal or operand.has_rest),
                    )
                )
                position = ref.end()
            parts.append(operand.text[position:])
            if operand.has_rest:
                parts.append(resolve_suffix(operand.start + len(operand.text)))
        sources = [part for part in parts if isinstance(part, int)]
        value = Traits.joined(
            constants[part].value if isinstance(part, int) else Traits.of(part)
            for part in parts
        )
        quoted = any(
            part.quoted
            for part in (*literals, *(constants[source] for source in sources))
        )
        constants.append(Constant(name, value, quoted, literals, sources))
        return len(constants) - 1

    def resolve_suffix(delimiter_offset: int) -> int:
        pending_parts, position = [], delimiter_offset
        while position not in suffix_cache and (
            part := DELIMITED_PART_PATTERN.match(text, position)
        ):
            pending_parts.append(part)
            position = part.end()
        for part in reversed(pending_parts):
            suffix_cache[part.start()] = add_constant(
                "",
                [Operand(part[0], part.start(), False, part.end() in suffix_cache)],
                [],
            )
        return suffix_cache[delimiter_offset]

    for name, operands, is_append in parse_assignments(text):
        variable = _normalize_variable_name(name)
        symbol_table[variable] = add_constant(
            name,
            operands,
            [symbol_table[variable]] if is_append and variable in symbol_table else [],
        )
    return constants


def _target(
    kind: str, operator: str, recent_tokens: Sequence[tuple[str, str]]
) -> str | None:
    """Return the assignment target for this operator, if any, given the four preceding tokens."""
    (kind_4, lexeme_4), (kind_3, lexeme_3), (kind_2, lexeme_2), (kind_1, lexeme_1) = (
        recent_tokens
    )
    if kind == "assign":
        if lexeme_1 == "]" and lexeme_3 == "[":
            return (
                lexeme_2
                if kind_2 == "string"
                else lexeme_4 if kind_4 == "name" else None
            )
        if (
            operator == "="
            and kind_3 == "name"
            and (
                lexeme_2 + lexeme_1 == "[]"
                or lexeme_2 == ":"
                and _is_type_name(lexeme_1)
            )
        ):
            return lexeme_3
        if operator == "=" and kind_2 == "name" and _is_type_name(lexeme_1):
            return lexeme_2
        return lexeme_1 if kind_1 in ("name", "string") else None
    if operator == "(" and kind_1 == "name" and SETTER_PATTERN.search(lexeme_1):
        return lexeme_1
    if (
        operator == ","
        and kind_1 == "string"
        and lexeme_2 == "("
        or operator == ">"
        and kind_1 == "name"
        and lexeme_2 == "<"
    ):
        return lexeme_1
    return None


def _is_type_name(word: str) -> bool:
    return word.lower() in TYPE_NAMES


def _parse_operands(text: str, position: int, end: int) -> list[Operand]:
    operands = []
    while operand := OPERAND_PATTERN.match(text, position, end):
        group = "bare" if operand["bare"] else "body"
        has_rest = group == "bare" and text.startswith((":", "="), operand.end(), end)
        operands.append(
            Operand(operand[group], operand.start(group), group == "body", has_rest)
        )
        if has_rest or not (
            concat_match := CONCATENATION_PATTERN.match(text, operand.end(), end)
        ):
            break
        position = concat_match.end()
    return operands


def _parse_indented_value(text: str, position: int, end: int) -> list[Operand]:
    """Parse the value on the following lines, if they are indented further and are not nested entries."""
    if not (next_line := NEXT_LINE_PATTERN.match(text, position, end)):
        return []
    line = text[text.rfind("\n", 0, position) + 1 : position]
    if len(next_line["indent"]) <= len(line) - len(line.lstrip(" \t-")):
        return []
    if not next_line["block"]:
        return (
            []
            if NESTED_ENTRY_PATTERN.match(text, next_line.end(), end)
            else _parse_operands(text, next_line.end(), end)
        )
    return [
        Operand(
            INDENTED_BLOCK_PATTERN.match(text, next_line.start("indent"), end)["body"],
            next_line.end(),
            True,
        )
    ]


def _normalize_variable_name(name: str) -> str:
    return name.lstrip("$@").removeprefix("self.").removeprefix("this.")
