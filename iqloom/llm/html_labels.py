"""Generate labelled training pages for the block labeller without manual annotation.

Pages that mark up their article provide weak labels. A model trained only on those would overfit to the markup, so
their prose is also placed in synthetic layouts where the same sections are marked up differently or not at all.
"""

import html
import re
from itertools import compress
from random import Random

from iqloom.llm.html_blocks import (
    SECTION_KEYWORDS,
    Block,
    Element,
    steps_to_bitmask,
    parse_blocks,
)

BOILERPLATE_TAGS = (
    "nav",
    "aside",
    "footer",
    "form",
    "dialog",
    "menu",
    "button",
    "label",
)
BOILERPLATE_MASK = steps_to_bitmask(
    [*BOILERPLATE_TAGS, *SECTION_KEYWORDS.keys() - {"content", "masthead"}]
)
HEADER_MASK = steps_to_bitmask(["header", "masthead"])
ARTICLE = steps_to_bitmask(["article"])
HEADLINE = steps_to_bitmask(["h1"])

# The semantic HTML tag for each page section that has one.
SECTION_TAGS = {
    "content": "article",
    "navigation": "nav",
    "masthead": "header",
    "colophon": "footer",
    "sidebar": "aside",
    "signup": "form",
}

# Typical phrases for each boilerplate section.
BOILERPLATE_PHRASES = {
    "colophon": (
        "©",
        "© All rights reserved.",
        "Copyright. Terms of use and privacy policy.",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ),
    "advert": (
        "Advertisement",
        "Sponsored: buy now and save!",
        "Special offer, click here.",
    ),
    "signup": ("Subscribe to our newsletter.", "Sign in with your email address."),
    "comments": ("Comments", "Leave a reply", "What readers say"),
    "sidebar": ("Related articles", "Most read", "About the author"),
}

# Keywords from those phrases that rarely start an article paragraph.
BOILERPLATE_WORD_PATTERN = re.compile(
    r"©|copyright|cookies|privacy policy|advertisement|sponsored|newsletter|comments"
)

# A private-use character that marks main-content blocks in a synthetic page. It is stripped after parsing.
MAIN_CONTENT_MARKER = "\ue000"

LabelledPage = tuple[list[Block], list[bool]]


def self_labelled(blocks: list[Block]) -> LabelledPage | None:
    """Derive block labels from the page's own markup.

    Return None unless exactly one article has main content and at most 10% of the text is outside known sections.
    """

    def find_article_root(block: Block) -> Element:
        element = block.element
        while element.parent.path & ARTICLE:
            element = element.parent
        return element

    def is_main(block: Block) -> bool:
        path = block.element.path
        return bool(
            path & ARTICLE
            and not path & BOILERPLATE_MASK
            and (path & HEADLINE or not path & HEADER_MASK)
        )

    def is_link_list(block: Block) -> bool:
        return block.linked >= 0.8 * len(block.text) and block.element.tag not in (
            "p",
            "h1",
        )

    labels = [is_main(block) and not is_link_list(block) for block in blocks]
    unmarked_chars = sum(
        len(block.text)
        for block in blocks
        if not block.element.path & (ARTICLE | BOILERPLATE_MASK | HEADER_MASK)
    )
    has_coverage = unmarked_chars <= 0.1 * sum(len(block.text) for block in blocks)
    return (
        (blocks, labels)
        if has_coverage
        and len(set(map(find_article_root, compress(blocks, labels)))) == 1
        else None
    )


class SyntheticPageGenerator:
    """Generates labelled pages with random layouts, sampling both article and boilerplate text from the same prose."""

    def __init__(self, prose: list[str], seed: int):
        fallback = [
            phrase for phrases in BOILERPLATE_PHRASES.values() for phrase in phrases
        ]
        self.prose = [
            words
            for text in prose
            if (words := text.replace(MAIN_CONTENT_MARKER, "").split())
        ] or [" ".join(fallback).split()]
        self.random = Random(seed)
        self.uses_tags = self.uses_names = 0.0

    def page(self) -> LabelledPage:
        self.uses_tags, self.uses_names = self.random.choice(
            [(1, 1), (0, 1), (0, 0)] * 2 + [(1, 0), (0.5, 0.6)]
        )
        header = self._some(
            self._notice, self._masthead, self._menu, self._menu, self._advert
        )
        content = self._article()
        after_content = self._some(
            self._sharing, self._comments, self._sidebar, self._signup, chance=0.4
        )
        if self._chance(0.5):
            content, after_content = (
                (content + after_content, "")
                if self._chance(0.6)
                else (content, after_content)
            )
            content = (
                f"<main>{content}</main>"
                if self._chance(self.uses_tags)
                else self._part("content", content, "div")
            )
        left = self._some(self._sidebar, chance=0.25)
        right = self._some(self._sidebar, self._advert, chance=0.3)
        columns = [left, content + after_content, right]
        footer = self._some(self._colophon, chance=0.8) + self._some(
            self._notice, chance=0.2
        )
        if self._chance(0.05 if self.uses_tags or self.uses_names else 0.3):
            rows = (
                "".join(self._wrap("td", cell) for cell in row)
                for row in ([header], columns, [footer])
            )
            page = self._wrap("table", "".join(self._wrap("tr", row) for row in rows))
            page = (
                re.sub('<td>(<div class="">)+', "<td>", page)
                if self._chance(0.7)
                else self._nested(page)
            )
        else:
            page = self._nested(header + self._nested("".join(columns)) + footer)
        is_article_only = self._chance(0.1)
        page = self._article() if is_article_only else page
        if self._chance(0.4 if is_article_only else 0.04):
            page = (
                self._wrap("form", page)
                if self._chance(0.7)
                else self._part("sidebar", page, "div")
            )
        elif self._chance(0.03) and self.uses_names == 1:
            page = self.random.choice(
                [self._menu, self._colophon, self._notice, self._signup, self._comments]
            )()
        blocks = parse_blocks(f"<body>{page}" if self._chance(0.8) else page)
        labels = [MAIN_CONTENT_MARKER in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(MAIN_CONTENT_MARKER, ""))
            for block in blocks
        ], labels

    def _article(self) -> str:
        headline = (
            self._main(self.random.choice(["h1"] * 6 + ["h2", "h2", "div"]), 12)
            if self._chance(0.85)
            else ""
        )
        if self._chance(0.1):
            lines = self._times(8, lambda: f"{self._words(400)}<br>")
            return self._part(
                "content", headline * self._chance(0.7) + MAIN_CONTENT_MARKER + lines
            )
        tag, wrapper_tag = self.random.choice(
            [("p", "span")] * 7 + [("div", "span"), ("p", "div"), ("p", "section")]
        )
        sizes = self.random.choices(
            [4, 30, 400, 400], k=self.random.choice([1, 1, 2, 3, 4, 6, 9, 13, 25])
        )
        insert_rate = self.random.choice([0, 0.15, 0.4])
        body = "".join(
            self._wrap(wrapper_tag, self._main(tag, size))
            + self._some(self._insert, chance=insert_rate)
            for size in sizes
        )
        if self._chance(0.2 if self.uses_names == 1 else 0.08):
            return headline + body
        if headline and self._chance(0.2):
            headline = self._part("masthead", headline + self._some(self._sharing))
        return self._part(
            "content",
            headline
            + (self._part("content", body, "div") if self._chance(0.3) else body),
        )

    def _insert(self) -> str:
        """Generate markup to insert between two paragraphs: either other article content or boilerplate."""
        generators = (
            lambda: self._main(
                self.random.choice(["h2", "h2", "h3", "h4", "h5", "h6"]), 8
            ),
            lambda: self._wrap(
                self.random.choice(["ul", "ol"]),
                self._times(5, lambda: self._main("li", 16)),
            ),
            lambda: (
                self._wrap("blockquote", self._main("p"))
                if self._chance(0.5)
                else self._main("blockquote")
            ),
            lambda: self._wrap(
                "section", self._main("h2", 8) + self._times(3, self._main)
            ),
            lambda: self._wrap("div", self._times(3, self._main)),
            lambda: (
                self._wrap("figure", self._main("figcaption", 16))
                if self._chance(0.5)
                else self._main("pre")
            ),
            lambda: self._wrap(
                "dl", self._times(2, lambda: self._main("dt", 3) + self._main("dd", 20))
            ),
            self._table,
            lambda: self._advert() if self.uses_names == 1 else self._sharing(),
            lambda: self.random.choice([self._sidebar, self._signup, self._sharing])(),
            lambda: self.random.choice([self._comments, self._notice, self._colophon])()
            * (self.uses_names == 1),
        )
        return self.random.choice(generators)()

    def _table(self) -> str:
        header = self._wrap("tr", self._times(3, lambda: self._main("th", 2)))
        rows = self._times(
            3, lambda: self._wrap("tr", self._times(3, lambda: self._main("td", 5)))
        )
        if self._chance(0.5):
            header = self._main("caption", 6) + self._wrap("thead", header)
            rows = self._wrap("tbody", rows)
        return self._wrap("table", header * self._chance(0.6) + rows)

    def _menu(self) -> str:
        return self._part("navigation", self._links(2))

    def _masthead(self) -> str:
        site_name = self._wrap(
            self.random.choice(["div", "h1", "p"]),
            self.random.choice([self._link, self._words])(3),
        )
        return self._part(
            "masthead",
            site_name
            + self._some(lambda: self._wrap("p", self._words(10)), self._menu),
        )

    def _colophon(self) -> str:
        return self._part(
            "colophon", self._some(lambda: self._links(3)) + self._blurb("colophon")
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._blurb("notice")
            + self._some(lambda: self._wrap("button", self._words(2))),
        )

    def _advert(self) -> str:
        if self.uses_names == 1 and self._chance(0.2):
            return self._wrap("div", self._part("advert", self._words(20), "span"))
        return self._part(
            "advert", self._link(15) if self._chance(0.4) else self._blurb("advert")
        )

    def _signup(self) -> str:
        controls = self._some(lambda: self._wrap("label", self._words(3))) + self._wrap(
            "button", self._words(2)
        )
        return self._part("signup", self._blurb("signup") + controls)

    def _sharing(self) -> str:
        return self._part(
            "sharing",
            (
                self._links(2)
                if self._chance(0.7)
                else f"{self._words(2)} {self._link(3)}"
            ),
        )

    def _sidebar(self) -> str:
        def make_teaser() -> str:
            return self._nested(
                self._wrap("h4", self._link(8)) + self._wrap("p", self._words(30))
            )

        body = self.random.choice(
            [lambda: self._links(10), lambda: self._times(3, make_teaser), self._blurb]
        )()
        return self._part(
            "sidebar",
            self._heading("sidebar") + body + self._links(6) * self._chance(0.3),
        )

    def _comments(self) -> str:
        choice = self.random.choice
        tag = choice(["div", "div", "li", "li", "article", "p"])
        make_author = choice([self._link, self._words])
        is_inline = tag == "p" or self._chance(0.35)
        author_tag, text_tag = (
            ("b", "i")
            if is_inline
            else (choice(["div", "p", "b", "h4"]), choice(["p", "p", "div"]))
        )
        has_author = self._chance(0.8)
        has_reply_link = self._chance(0.3)
        is_section = self._chance(0.5)

        def make_comment() -> str:
            author = self._wrap(author_tag, make_author(3)) * has_author
            reply_link = self._link(1) * has_reply_link
            inner_html = f"{author} {self._wrap(text_tag, self._words(choice([30, 100, 400])))} {reply_link}"
            return (
                self._part("comments", inner_html, tag)
                if is_section
                else self._wrap(tag, inner_html)
            )

        comments = self._wrap(
            "ol" if tag == "li" else "span",
            self._times(choice([3, 5, 12]), make_comment),
        )
        wrapper_tag = "section" if self._chance(0.6 * self.uses_tags) else "div"
        return self._part("comments", self._heading("comments") + comments, wrapper_tag)

    def _part(self, section: str, inner_html: str, tag: str | None = None) -> str:
        """Wrap a page section, using a semantic tag and class name at rates set by `uses_tags` and `uses_names`."""
        tag = tag or (
            SECTION_TAGS.get(section, "div") if self._chance(self.uses_tags) else "div"
        )
        has_class = self._chance(
            self.uses_names * (0.4 if tag == SECTION_TAGS.get(section) else 1)
        )
        return f'<{tag} class="{SECTION_KEYWORDS[section].split()[0] * has_class}">{inner_html}</{tag}>'

    def _main(self, tag: str = "p", max_words: int = 400) -> str:
        suffix = (
            f" {self._link(4)} {self._words(30)}"
            if max_words > 20 and self._chance(0.2)
            else ""
        )
        notice_phrase = self.random.choice(
            BOILERPLATE_PHRASES["notice"]
        ) * self._chance(0.02)
        if tag in ("p", "h1") and self._chance(0.04):
            return self._wrap(
                tag,
                MAIN_CONTENT_MARKER
                + self._link(min(max_words, self.random.choice([6, 20, 60]))),
            )
        if tag == "p" and self.uses_names == 1 and self._chance(0.04):
            suffix += self._part("advert", self._words(20), "span") + (
                MAIN_CONTENT_MARKER + self._words(60)
            ) * self._chance(0.4)
        return self._wrap(
            tag, MAIN_CONTENT_MARKER + notice_phrase + self._words(max_words) + suffix
        )

    def _heading(self, section: str) -> str:
        text = (
            self.random.choice(BOILERPLATE_PHRASES[section])
            if self._chance(0.5)
            else self._words(3)
        )
        return self._wrap(self.random.choice(["h2", "h3", "h4"]), text) * self._chance(
            0.7
        )

    def _blurb(self, section: str = "sidebar") -> str:
        text = f"{self.random.choice(BOILERPLATE_PHRASES[section]) * self._chance(0.5)} {self._words(40)}"
        text += f" {self._link(3)}" * self._chance(0.3)
        return self._wrap("p", text) if self._chance(0.5) else text

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return self._wrap(
                "ul", self._times(6, lambda: self._wrap("li", self._link(max_words)))
            )
        separator = self.random.choice([" ", " | ", "<br>"])
        return separator.join(
            self._link(max_words) for _ in range(self.random.randint(2, 6))
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="">{self._words(max_words)}</a>'

    def _words(self, max_words: int) -> str:
        return html.escape(
            " ".join(
                self.random.choice(self.prose)[
                    : self.random.randint(-(-max_words // 4), max_words)
                ]
            )
        )

    def _nested(self, inner_html: str) -> str:
        return (
            self._wrap("div", self._nested(inner_html))
            if self._chance(0.4)
            else inner_html
        )

    def _some(self, *generators, chance: float = 0.5) -> str:
        return "".join(generate() for generate in generators if self._chance(chance))

    def _times(self, max_repeats: int, generate) -> str:
        return "".join(generate() for _ in range(self.random.randint(1, max_repeats)))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    @staticmethod
    def _wrap(tag: str, inner_html: str) -> str:
        return f"<{tag}>{inner_html}</{tag}>"
