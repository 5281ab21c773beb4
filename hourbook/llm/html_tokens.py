"""Tokenize HTML into tags and text runs, each with the features used to look up its score."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Token zones: inside or outside the page's declared article element, or on a page that declares none.
INSIDE = "inside"
OUTSIDE = "outside"
UNDECLARED = "undeclared"
# Token types. "Box" and "boxed" refer to boilerplate elements and their contents.
WORDS = "words"
LINK_WORDS = "link words"
BOXED_WORDS = "boxed words"
INLINE_TAG = "inline tag"
TEXT_TAG = "text tag"
LAYOUT_TAG = "layout tag"
BOX_TAG = "box tag"

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
_TEXT_BLOCK_TAGS = set(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# An element is boilerplate if its tag name, class, id or role indicates that it is not part of the article.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<unseen>iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>])
      (?:[^<>]*/>|.*?(?:</(?P=unseen)\s*>|\Z))
    | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | <\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]+header", re.IGNORECASE)
_BLANK_LINE = re.compile(r"<br\s*+/?>\s*+<br\s*+/?>", re.IGNORECASE)
# For writing systems without spaces, count one word per this many characters.
_MAX_WORD_LENGTH = 20


class Token(NamedTuple):
    """A tag, or a run of `n_words` words that can contribute `text` to the paragraph numbered `block`.

    `feature` is a (zone, type, name) tuple, and `style` is the nearest class or id.
    """

    feature: tuple[str, str, str]
    style: str
    block: int
    n_words: int
    text: str


class _Element:
    def __init__(self, name: str, raw_attributes: str, parent: _Element | None):
        attributes = {
            key.lower(): "".join(values)
            for key, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        hints = " ".join(
            attributes[key] for key in ("class", "id", "role") if key in attributes
        )
        self.name, self.parent = name, parent
        self.style = hints or (parent.style if parent else "")
        self.in_link = name == "a" or bool(parent and parent.in_link)
        self.is_main = name in ("article", "main") or attributes.get("role") == "main"
        self.in_main = self.is_main or bool(parent and parent.in_main)
        self.holds_title = name in ("h1", "main")
        self.n_words = self.n_free_words = 0

        words = (
            [word.lower() for word in _HINT_WORD.findall(hints)]
            if name not in ("html", "body")
            else []
        )
        self.box = (
            name
            if name in _BOILERPLATE_TAGS
            else next((word for word in words if word in _BOILERPLATE_KEYWORDS), "")
        )
        if self.box == "header" and (self.in_main or _ARTICLE_HEADER.search(hints)):
            self.box = ""
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            self.box = "hidden"
        self.is_boxed = False


class Page:
    """A parsed HTML page. Tolerates malformed or truncated markup and skips scripts, styles and comments."""

    def __init__(self, html: str | None):
        self._elements = [_Element("html", "", None)]
        self._events = list(self._parse(_BLANK_LINE.sub("<p>", html or "")))
        self._find_boxes()
        self.article = self._declared_article()

    def tokens(self, use_declared_article: bool = True) -> list[Token]:
        """Return tokens in document order. Boilerplate emits only its outermost tags, and its words carry no text."""
        article = self.article if use_declared_article else None
        zones = {None: OUTSIDE if article else UNDECLARED}
        for element in self._elements:
            zones[element] = INSIDE if element is article else zones[element.parent]

        tokens, block = [], 0
        for element, tag, text, n_words in self._events:
            if not tag:
                kind = (
                    BOXED_WORDS
                    if element.is_boxed
                    else LINK_WORDS if element.in_link else WORDS
                )
                text = "" if element.is_boxed else text
                tokens.append(
                    Token(
                        (zones[element], kind, ""), element.style, block, n_words, text
                    )
                )
            elif not element.parent.is_boxed:
                name = element.name
                block += name not in _INLINE_TAGS
                kind = (
                    INLINE_TAG
                    if name in _INLINE_TAGS
                    else TEXT_TAG if name in _TEXT_BLOCK_TAGS else LAYOUT_TAG
                )
                feature = (BOX_TAG, element.box) if element.is_boxed else (kind, tag)
                tokens.append(
                    Token(
                        (zones[element.parent], *feature),
                        element.style,
                        block,
                        0,
                        " " * (name == "br"),
                    )
                )

        # Treat link text as regular prose when its block also contains non-link words.
        prose_blocks = {
            token.block
            for token in tokens
            if token.n_words and token.feature[1] == WORDS
        }
        for index, token in enumerate(tokens):
            if token.feature[1] == LINK_WORDS and token.block in prose_blocks:
                tokens[index] = token._replace(feature=(token.feature[0], WORDS, ""))
        return tokens

    def _parse(self, html: str) -> Iterator[tuple[_Element, str, str, int]]:
        """Yield each tag and text run with its element. An end tag also closes any unclosed descendants."""
        current = self._elements[0]
        n_open = Counter()
        offset = 0
        for match in _MARKUP.finditer(html):
            if offset < match.start():
                yield self._text(current, html[offset : match.start()])
            offset = match.end()
            name = (match["name"] or "").lower()
            is_end_tag = bool(match["slash"])
            if is_end_tag and not n_open[name]:
                if name not in _INLINE_TAGS or name == "br":
                    yield self._text(current, " ")
            elif is_end_tag or (
                name in _IMPLICITLY_CLOSED_TAGS and current.name == name
            ):
                remaining = n_open[name] - 1
                while n_open[name] > remaining:
                    n_open[current.name] -= 1
                    if current.name == name or current.name not in _INLINE_TAGS:
                        yield current, f"/{current.name}", "", 0
                    current = current.parent
            if name and not is_end_tag:
                element = _Element(name, match["attributes"], current)
                self._elements.append(element)
                yield element, name, "", 0
                if name not in _VOID_TAGS:
                    current = element
                    n_open[name] += 1
        yield self._text(current, html[offset:])

    @staticmethod
    def _text(element: _Element, raw_text: str) -> tuple[_Element, str, str, int]:
        text = unescape(raw_text)
        words = text.split()
        n_words = max(len(words), len("".join(words)) // _MAX_WORD_LENGTH)
        element.n_words += n_words
        element.n_free_words += n_words
        return element, "", text, n_words

    def _find_boxes(self) -> None:
        """Flag boilerplate elements and their descendants, exempting wrappers that contain the title and most words."""
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.n_words += element.n_words
            element.parent.holds_title |= element.holds_title
        for element in elements:
            is_wrapper = element.holds_title and 2 * element.n_words > root.n_words
            element.is_boxed = element.parent.is_boxed or bool(
                element.box and not is_wrapper
            )
        for element in reversed(elements):
            element.n_free_words *= not element.is_boxed
            element.parent.n_free_words += element.n_free_words

    def _declared_article(self) -> _Element | None:
        """Return the `article` element, falling back to `main`, that has the title or most non-boilerplate words."""
        total_words = self._elements[0].n_free_words
        non_empty = (
            elem for elem in self._elements if elem.is_main and elem.n_free_words
        )
        candidates = (
            elem
            for elem in non_empty
            if elem.holds_title or 2 * elem.n_free_words > total_words
        )
        return max(
            candidates,
            key=lambda elem: (
                elem.name == "article",
                elem.holds_title,
                elem.n_free_words,
            ),
            default=None,
        )


def extract_paragraphs(tokens: Sequence[Token]) -> dict[int, str]:
    """Return the text of each non-empty paragraph by block number, with whitespace collapsed to single spaces."""
    paragraphs = groupby(tokens, lambda token: token.block)
    texts = (
        (block, " ".join("".join(token.text for token in group).split()))
        for block, group in paragraphs
    )
    return {block: text for block, text in texts if text}
