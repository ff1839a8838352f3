"""Parse a web page into a sequence of visible text blocks, each with its path of ancestor elements."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# Block-level elements, which delimit text blocks. All other tags are treated as inline and stripped from the text.
BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul"
).split()

# Elements whose content is not part of the page text.
SKIPPED_TAGS = "script style title textarea select noscript template iframe svg".split()

# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Keywords commonly used in class, id and role attributes to identify page sections.
SECTION_KEYWORDS = {
    "content": "article content entry main post story text",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar topbar",
    "masthead": "banner brand hdr header logo masthead",
    "colophon": "colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teasers trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promoted sponsor sponsored",
    "signup": "form login newsletter search signup subscribe subscription",
    "comments": "comment comments discussion disqus feedback reactions replies reply respond responses",
    "sharing": "byline meta share sharing social tags",
}

# A path is encoded as a bitmask of the tags and section names it contains.
PATH_STEPS = (*BLOCK_TAGS, *SECTION_KEYWORDS)
STEP_BITS = {step: 1 << index for index, step in enumerate(PATH_STEPS)}
TAG_BITS = {tag: STEP_BITS[tag] for tag in BLOCK_TAGS}
KEYWORD_BITS = {
    word: STEP_BITS[section]
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}

# An inline element matching one of these sections becomes its own block, e.g. an advert at the end of a paragraph.
NON_CONTENT_MASK = sum(
    STEP_BITS[section] for section in SECTION_KEYWORDS if section != "content"
)

ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    | (?P<unread>{"|".join(SKIPPED_TAGS)})(?![\w-]){ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=unread)\s*>|\Z))
    | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})>?
    | [!?][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PAIR_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|itemprop|style", re.IGNORECASE)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Skip modifier classes such as "has-sidebar" or "comments-open", which don't identify the element's section.
NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b\w++-(?:open|closed|free)\b|([A-Z]?[a-z]+|[A-Z]+)"
)

# Section keywords that are unambiguous even as substrings of a longer word, such as "sitefooter".
COMPOUND_KEYWORD_PATTERN = re.compile(
    r"advert|breadcrumb|comment(?!ary)|content|cookie|footer|menu|nav$|newsletter|sidebar"
)


class Element:
    """A DOM node. `own` and `path` are bitmasks of `PATH_STEPS`. `prose` counts non-link characters in its subtree."""

    __slots__ = ("tag", "parent", "own", "path", "depth", "hidden", "prose", "blocks")

    def __init__(
        self, tag: str = "", attributes: str = "", parent: "Element | None" = None
    ):
        section_mask, hidden = (
            _parse_attributes(attributes)
            if attributes and tag != "body"
            else (0, False)
        )
        self.tag, self.parent, self.own = (
            tag,
            parent or self,
            TAG_BITS.get(tag, 0) | section_mask,
        )
        self.path = self.own | (parent.path if parent and tag != "main" else 0)
        self.depth = parent.depth + 1 if parent else 0
        self.hidden = hidden or bool(parent and parent.hidden)
        self.prose = self.blocks = 0


class Block(NamedTuple):
    """A block of visible text.

    `linked` is the number of characters inside links. `fork` is the depth of the lowest common ancestor (LCA)
    of this block and the previous one.
    """

    text: str
    linked: int
    element: Element
    fork: int


def steps_to_bitmask(steps: Iterable[str]) -> int:
    return sum(STEP_BITS[step] for step in steps)


def parse_blocks(page: str) -> list[Block]:
    """Parse a page into blocks in document order, decoding character references and collapsing whitespace.

    Accepts any string: unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    parser, position = _BlockParser(), 0
    for match in MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            parser.read_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.read_text(page[position:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self.element = Element()
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.in_link, self.linked, self.fork = False, 0, 0

    def read_text(self, raw_text: str) -> None:
        if not self.element.hidden:
            self.pieces.append(
                _unescape_html(raw_text) if "&" in raw_text else raw_text
            )
            if self.in_link:
                self.linked += len(self.pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in TAG_BITS:
            self._end_block()
            while self.element.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave()
            self._enter(tag, attributes)
        elif tag == "hr":
            self._end_block()
        elif tag == "br":
            self.read_text(" ")
        elif tag not in VOID_TAGS:
            section_mask, hidden = (
                _parse_attributes(attributes)
                if RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
                else (0, False)
            )
            if section_mask & NON_CONTENT_MASK and not hidden:
                self._end_block()
            if section_mask & NON_CONTENT_MASK or hidden or self.open_tags[tag]:
                self._enter(tag, attributes)
            self.in_link = "href" in attributes.lower() if tag == "a" else self.in_link

    def end(self, tag: str) -> None:
        if tag in TAG_BITS:
            self._end_block()
        if tag == "a" or tag in TAG_BITS:
            self.in_link = False
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass

    def finish(self) -> list[Block]:
        self._end_block()
        while self.element.depth:
            self._leave()
        return self.blocks

    def _enter(self, tag: str, attributes: str) -> None:
        self.element = Element(tag, attributes, self.element)
        self.open_tags[tag] += 1

    def _leave(self) -> str:
        if self.element.own & NON_CONTENT_MASK and not self.element.hidden:
            self._end_block()
        closed, self.element = self.element, self.element.parent
        self.element.prose += closed.prose
        self.element.blocks += closed.blocks
        self.open_tags[closed.tag] -= 1
        self.fork = min(self.fork, self.element.depth)
        return closed.tag

    def _end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            link_chars = min(self.linked, len(text))
            self.blocks.append(Block(text, link_chars, self.element, self.fork))
            self.element.prose += len(text) - link_chars
            self.element.blocks += 1
            self.fork = self.element.depth
        self.pieces, self.linked = [], 0


def _unescape_html(raw_text: str) -> str:
    # Replace overlong numeric references first: no code point is this long, and Python rejects integer strings
    # with thousands of digits.
    return html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw_text))


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the bitmask of sections named in an element's attributes, and whether the attributes hide it."""
    section_mask, hidden = 0, False
    for name, value in ATTRIBUTE_PAIR_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in map(str.lower, NAME_WORD_PATTERN.findall(value)):
                for keyword in (
                    [word]
                    if word in KEYWORD_BITS
                    else COMPOUND_KEYWORD_PATTERN.findall(word)
                ):
                    section_mask |= KEYWORD_BITS[keyword]
        hidden = (
            hidden
            or name == "hidden"
            or name == "style"
            and bool(HIDDEN_STYLE_PATTERN.search(value))
        )
    return section_mask, hidden
