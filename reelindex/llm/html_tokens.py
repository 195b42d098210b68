"""Tokenize HTML into tags and text runs, each with features of its enclosing elements."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in text flow.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote br dd dt h1 h2 h3 h4 h5 h6 li p pre td th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice popup promo related share sidebar social sponsor sponsored"
    " subscribe".split()
)
_LAYOUT_KEYWORDS = frozenset("has no with without".split())

# Every branch can match up to the end of input, so unclosed markup is scanned only once.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate long numeric character references: Python refuses to parse integers with thousands of
# digits, and eight digits already exceed the largest code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A text run of ``words`` words, or a tag if ``words`` is None. Block tags have no ``text``.

    ``landmarks`` holds the ids of the enclosing ``article`` and ``main`` elements, or 0 if absent.
    """

    kind: str
    container: str
    landmarks: tuple[int, int]
    words: int | None
    text: str | None


class _Element(NamedTuple):
    name: str
    block: str
    container: str
    landmarks: tuple[int, int]
    furniture: str


def _classify_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's first role, class or id, and whether its attributes mark boilerplate."""
    parsed = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(parsed.get(name, "") for name in ("role", "class", "id")).split()
    label_words = [re.findall("[a-z]+", label) for label in labels]
    has_boilerplate_keyword = any(
        _BOILERPLATE_KEYWORDS.intersection(words)
        for words in label_words
        if _LAYOUT_KEYWORDS.isdisjoint(words)
    )
    is_hidden = "hidden" in parsed or "display:none" in parsed.get("style", "").replace(
        " ", ""
    )
    return (
        "-".join(label_words[0]) if label_words else ""
    ), has_boilerplate_keyword or is_hidden


class _PageParser:
    """A lenient, browser-style HTML parser that tracks open elements and collects tokens.

    With ``trusts_headline``, the first article whose headline is inside boilerplate is treated as
    content.
    """

    def __init__(self, html: str, trusts_headline: bool = False) -> None:
        self.tokens: list[Token] = []
        self.buries_headline = False
        self._trusts_headline = trusts_headline
        self._open = [_Element("", "body", "", (0, 0), "")]
        self._depths: Counter[str] = Counter()
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self.text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, name, attributes = markup.groups()
            if closing_slash:
                self.end(name.lower())
            elif name:
                self.start(name.lower(), attributes)
        self.text(html[position:])

    def text(self, text: str) -> None:
        if not (parent := self._open[-1]).furniture:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            kind = "link" if self._depths["a"] else parent.block
            word_count = len(text.split())
            self.tokens.append(
                Token(kind, parent.container, parent.landmarks, word_count, text)
            )

    def _tag(self, kind: str, element: _Element) -> None:
        text = "" if element.name in INLINE_TAGS else None
        self.tokens.append(
            Token(kind, element.container, element.landmarks, None, text)
        )

    def _reopen_as_text(self) -> None:
        """Clear the boilerplate marker on open elements, up to the nearest unmarked ancestor."""
        for depth in reversed(range(len(self._open))):
            if not self._open[depth].furniture:
                return
            self._open[depth] = self._open[depth]._replace(furniture="")

    def start(self, name: str, attributes: str) -> None:
        if name not in INLINE_TAGS and name not in _VOID_TAGS:
            self.end("p")
        if name == "a" or (
            name in _SIBLING_CLOSED_TAGS and self._open[-1].block == name
        ):
            self.end(name)
        if name in ("article", "h1") and self._open[-1].furniture == "form":
            # Some sites wrap their whole page in one form.
            self._reopen_as_text()
        is_headline = (
            name == "h1" and self._depths["article"] and not self._depths["aside"]
        )
        if is_headline and self._open[-1].furniture and not self.buries_headline:
            self.buries_headline = True
            if self._trusts_headline:
                self._reopen_as_text()

        parent = self._open[-1]
        element_id = len(self.tokens) + 1
        label, has_boilerplate_attrs = (
            _classify_attributes(attributes) if attributes else ("", False)
        )
        article, main = parent.landmarks
        is_boilerplate = has_boilerplate_attrs or (
            name in _BOILERPLATE_TAGS and not (name == "header" and article)
        )
        boilerplate_tag = (
            name
            if is_boilerplate and name not in ("html", "body")
            else parent.furniture
        )
        if name == "main" or label == "main":
            main = main or element_id
            boilerplate_tag = "" if name == "main" else boilerplate_tag
        element = _Element(
            name,
            parent.block if name in INLINE_TAGS else name,
            label if label and name not in INLINE_TAGS else parent.container,
            (article or (element_id if name == "article" else 0), main),
            boilerplate_tag,
        )
        if not (boilerplate_tag and parent.furniture):
            self._tag("<furniture>" if boilerplate_tag else f"<{name}>", element)
        if name not in _VOID_TAGS and not (
            name in ("svg", "math") and attributes.endswith("/")
        ):
            self._open.append(element)
            self._depths[name] += 1

    def end(self, name: str) -> None:
        while self._depths[name]:
            element = self._open.pop()
            self._depths[element.name] -= 1
            if element.name == name:
                if not element.furniture:
                    self._tag(f"</{name}>", element)
                return


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and comments; a boilerplate block becomes one tag.

    A class such as ``sidebar-left`` on a wrapper, or an unclosed menu, can make the only article
    look like boilerplate. Such a page is parsed again, treating the article's headline as content.
    """
    parser = _PageParser(html)
    article_word_counts = (
        token.words
        for token in parser.tokens
        if token.landmarks[0] or token.kind == "h1"
    )
    if parser.buries_headline and not any(article_word_counts):
        parser = _PageParser(html, trusts_headline=True)
    return parser.tokens


def render(tokens: Iterable[Token]) -> str:
    """Render tokens as plain text, with one line per block and whitespace collapsed."""
    fragments = (
        "\n" if token.text is None else token.text.replace("\n", " ")
        for token in tokens
    )
    blocks = map(str.split, "".join(fragments).split("\n"))
    return "\n".join(" ".join(words) for words in blocks if words)
