"""Convert the standard library's HTML parser events into text lines with tag counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that can wrap an article.
_CONTAINER_TAGS = frozenset(
    "article body center div main section table tbody td tr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a line.
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure "
        "footer form header hgroup hr html legend li menu nav ol p pre summary tfoot th thead "
        "ul".split()
    )
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Maps each start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Boilerplate is detected by tag name and by keywords in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names that describe a layout or a topic rather than the element, such as "has-sidebar".
_MODIFIER = re.compile(r"\S*\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Container:
    """An element that can wrap an article. ``kind`` is its tag and class."""

    kind: tuple[str, str]
    parent: "Container | None"


@dataclass(slots=True)
class Line:
    """The text of one block and the number of start tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: str
    container: Container
    is_furniture: bool


@dataclass(slots=True)
class _OpenElement:
    """An open element and the state inherited from its ancestors."""

    tag: str
    block: str
    container: Container
    in_article: bool = False
    is_furniture: bool = False
    is_unshown: bool = False


class LineReader(HTMLParser):
    """Collects ``lines`` and ``containers`` in document order without building a DOM tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.containers = [Container(("html", ""), None)]
        self._open = [_OpenElement("", "", self.containers[0])]
        self._open_counts = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = False

    def read(self, html: str) -> None:
        """Parse a complete HTML page."""
        # Truncate long character references: eight digits already exceed the Unicode range, and
        # Python rejects integer strings with thousands of digits.
        self.feed(
            _LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
        )
        self.close()
        self._end_line()

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._open[-1].block in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close(self._open[-1].block)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._entered(tag, dict(attrs)))
            self._open_counts[tag] += 1
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].is_unshown:
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        # Browsers treat "<![...>" as a comment; some versions of the base class raise an error.
        return self.parse_bogus_comment(i, report)

    def _entered(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        parent = self._open[-1]
        container = parent.container
        if tag in _CONTAINER_TAGS:
            container = Container((tag, attributes.get("class") or ""), container)
            self.containers.append(container)
        markers = _get_boilerplate_markers(tag, attributes)
        if parent.in_article:
            markers -= {"header"}
        is_block = tag in _BLOCK_TAGS
        skip_text = (
            tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or bool(markers and not is_block)
        )
        return _OpenElement(
            tag,
            tag if is_block else parent.block,
            container,
            parent.in_article or tag == "article",
            # <main> resets the boilerplate flag because some sites wrap the whole page in a form,
            # or in an element named after its sidebar.
            tag != "main" and (parent.is_furniture or bool(markers)),
            parent.is_unshown or skip_text,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            innermost = self._open[-1].tag
            if (
                innermost in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _NON_TEXT_TAGS
            ):
                # A misnested inline end tag never closes a block element.
                self._in_link &= tag != "a"
                return
            self._open.pop()
            self._open_counts[innermost] -= 1
            self._in_link &= innermost != "a"
            if innermost == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            line = Line(
                text,
                self._link_chars,
                self._tags,
                element.block,
                element.container,
                element.is_furniture,
            )
            self.lines.append(line)
            self._tags = 0
        self._pieces.clear()
        self._link_chars = 0


def _get_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    markers = {tag} if tag in _BOILERPLATE_TAGS else set()
    if attributes and tag not in ("html", "body", "main") and tag not in _HEADING_TAGS:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        words = _NAME_WORD.findall(_MODIFIER.sub("", attribute_text))
        markers.update(_BOILERPLATE_WORDS.intersection(map(str.lower, words)))
    return markers


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
