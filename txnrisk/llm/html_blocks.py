"""Parse a web page into text blocks, each with its path of block-level elements from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches a comment, raw text element, tag or declaration. An unclosed one consumes the rest of the page, so no page
# is scanned twice; the standard library's parser takes quadratic time on some malformed pages.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Long numeric character references are truncated: Python refuses to parse integers with thousands of digits, and eight
# digits already exceed the highest code point.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# HTML elements, grouped by how they affect text extraction.
INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rt ruby s samp small
    source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright foot footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share side sidebar social sponsor sponsored subscribe widget""".split()
)

# A class such as "has-sidebar" or "tag-social" describes the layout or the topic, not the element.
_LAYOUT_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")

# Numeric suffixes are stripped so that "section-1" and "section-2" share a path.
_SERIAL_NUMBER = re.compile(r"[-_]\d+\b")

# The open elements that each start tag implicitly closes. Any block-level element also closes a paragraph.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}


@dataclass(eq=False)
class TagPath:
    """A tree node shared by all elements of a page that have the same path of tags and classes.

    `furniture` holds the two outermost boilerplate elements on the path, and `article` is the innermost article
    element.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    is_unseen: bool = False
    is_in_main: bool = False
    furniture: tuple["TagPath", ...] = ()
    article: "TagPath | None" = None
    children: dict = field(default_factory=dict)

    def child(self, tag: str, attributes: dict[str, str]) -> "TagPath":
        names = _SERIAL_NUMBER.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        if (key := (tag, names, _is_hidden(attributes))) not in self.children:
            self.children[key] = self._new_child(
                *key, tag == "main" or attributes.get("role") == "main"
            )
        return self.children[key]

    def _new_child(
        self, tag: str, names: str, is_hidden: bool, is_main: bool
    ) -> "TagPath":
        is_invisible = self.is_unseen or is_hidden or tag in NON_TEXT_TAGS
        child = TagPath(
            tag, self, is_invisible, self.is_in_main or is_main or tag == "article"
        )
        child.article = child if tag == "article" else self.article
        words = {
            word.lower()
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _LAYOUT_CLASS.sub("", names))
        }
        markers = (words & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS) - (
            {"header"} if self.is_in_main else set()
        )
        if not is_main:
            child.furniture = (
                (*self.furniture, child)[:2] if markers else self.furniture
            )
        return child


class Block(NamedTuple):
    path: TagPath
    text: str
    link_share: float


def read_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed."""
    reader, pos = _BlockReader(), 0
    for markup in _MARKUP.finditer(html):
        reader.add_text(html[pos : markup.start()])
        pos = markup.end()
        if markup["end"]:
            reader.close(markup["tag"].lower())
        elif markup["tag"]:
            reader.open(markup["tag"].lower(), markup["attributes"])
    reader.add_text(html[pos:])
    reader.end_block()
    return reader.blocks


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Check for a void tag or a trailing slash. A slash in an unquoted value, as in action=/search/, does not count."""
    if not attributes.endswith("/"):
        return tag in VOID_TAGS
    return tag in VOID_TAGS or not any(
        value.endswith("/") for _, value in _ATTRIBUTE.findall(attributes)[-1:]
    )


class _BlockReader:
    def __init__(self):
        self.blocks = []
        self._path = TagPath()
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        # Stack holding the tag of the open hidden inline element, plus one entry per nested element with the same tag.
        self._hiding = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            hides_text = (
                tag == self._hiding[-1]
                if self._hiding
                else _is_hidden(_parse_attributes(attributes))
            )
            if hides_text and not _is_self_closing(tag, attributes):
                self._hiding.append(tag)
            return
        self.end_block()
        if tag not in ("html", "head", "body") and not _is_self_closing(
            tag, attributes
        ):
            while self._path.tag in _IMPLIED_END_TAGS.get(tag, ()) or (
                self._path.tag == "p" and tag not in NON_TEXT_TAGS
            ):
                self._leave()
            self._path = self._path.child(tag, _parse_attributes(attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if self._hiding[-1:] == [tag]:
            self._hiding.pop()
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_block()
            self._in_link = False
            while self._leave() != tag:
                continue
        elif tag in ("p", "br"):
            self.end_block()

    def add_text(self, source: str) -> None:
        if source and not self._hiding:
            self._parts.append(
                text := (
                    unescape(_LONG_REFERENCE.sub(r"&#\1", source))
                    if "&" in source
                    else source
                )
            )
            self._linked += len("".join(text.split())) if self._in_link else 0

    def end_block(self) -> None:
        if (
            self._parts
            and not self._path.is_unseen
            and (words := "".join(self._parts).split())
        ):
            text = " ".join(words)
            self.blocks.append(
                Block(self._path, text, self._linked / (len(text) - len(words) + 1))
            )
        self._parts, self._linked = [], 0

    def _leave(self) -> str:
        tag, self._path = self._path.tag, self._path.parent
        self._open[tag] -= 1
        self._hiding.clear()
        return tag
