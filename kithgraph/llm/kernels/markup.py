"""Split an HTML page into text blocks and annotate them with flags derived from the markup."""

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from enum import Enum
from html.parser import HTMLParser
from itertools import accumulate

# Tag names, grouped by their role in the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article body center div html main section table td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup hr
    li menu nav ol p pre summary tbody tfoot th thead tr ul""".split()
).union(_CONTAINER_TAGS, _HEADING_TAGS)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_NON_CONTENT_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template
    textarea title video""".split()
)
# Words commonly found in the class, id or role of boilerplate elements. The first set is rarely used for anything
# else. The second may also name an article's topic, and the third only describes position or container type.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo
    cookie footer masthead nav navbar newsletter pagination popup promo sidebar sponsored subscribe""".split()
)
_POSSIBLE_BOILERPLATE_WORDS = frozenset(
    """advertising alert consent cookies dialog menu modal navigation notice related replies reply share social
    sponsor""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons container content form inline inner item left links list
    main page panel post posts primary reader right secondary section signup site slot stories thread top unit user
    widget wrap wrapper""".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Bit flags for a block: it is mostly link text, it is an <h1> heading, it is a <p> element, or it is inside an element
# whose class, id or role suggests boilerplate but is not conclusive.
LINK, TITLE, PARAGRAPH, HINTED = 1, 2, 4, 8


class _NameCategory(Enum):
    """Classification of an element by its class, id and role: content, possible boilerplate or boilerplate."""

    CONTENT, MAYBE_FURNITURE, FURNITURE = range(3)


@dataclass(slots=True)
class _Element:
    """An open element. Its text is skipped if ``dropped`` is set; its ``named`` category is applied when it closes."""

    tag: str
    classes: str
    first_block: int
    dropped: bool = False
    named: _NameCategory = _NameCategory.CONTENT


class Page(HTMLParser):
    """A parsed HTML page. Text in scripts, forms, navigation and the like is dropped, and unclosed tags are tolerated.

    A block element is also dropped if a class, id or role consists solely of boilerplate and layout words, such as
    ``comment-list``. Any other name with a boilerplate word, such as ``social-history``, only flags its blocks as
    ``HINTED``. The names of inline elements, headings and preformatted text are ignored.

    ``blocks`` holds the texts, with character references decoded and whitespace collapsed, and ``marks`` holds their
    bit flags. ``containers`` lists each element that groups blocks, children before parents, as ``(start block, end
    block, is an article element, kind)``. Elements of the same kind share a tag, classes and depth. Kind 0 is for
    generic elements with no distinguishing markup.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = []
        self.marks = []
        self.containers = []
        self._banners = []
        self._open = [_Element("", "", 0)]
        self._is_open = defaultdict(int)
        self._parts = []
        self._link_chars = 0
        self._mark = 0
        self._after_break = False
        self._content_end = 0
        self.feed(html)
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        self.containers.append((0, len(self.blocks), False, 0))
        self._demote_banners()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag == "br":
            self._break_line()
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._pop()
        attributes = {} if tag in ("html", "body") else dict(attrs)
        should_classify = (
            attributes
            and tag in _BLOCK_TAGS
            and tag not in _HEADING_TAGS
            and tag != "pre"
            and not self._is_open["pre"]
        )
        category = (
            _NameCategory.FURNITURE
            if tag == "form"
            else (
                _classify_attributes(attributes)
                if should_classify
                else _NameCategory.CONTENT
            )
        )
        is_comment = tag == "article" and self._is_open["article"] > 0
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style") or "")
        )
        should_drop = tag in _NON_CONTENT_TAGS or is_comment or is_hidden
        classes = attributes.get("class") or ""
        self._open.append(
            _Element(
                tag,
                classes,
                len(self.blocks),
                should_drop or self._open[-1].dropped,
                category,
            )
        )
        self._is_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._is_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].dropped and (
            not self._is_open["header"] or self._in_headline()
        ):
            self._parts.append(data)
            if not data.isspace():
                self._link_chars += len(data.strip()) if self._is_open["a"] else 0
                self._mark = TITLE * bool(self._is_open["h1"]) | PARAGRAPH * bool(
                    self._is_open["p"]
                )
                self._after_break = False

    def _in_headline(self) -> bool:
        """Return whether the parser is in a heading of the main content, the only ``<header>`` text that is kept."""
        return bool(self._is_open["article"] or self._is_open["main"]) and any(
            self._is_open[tag] for tag in _HEADING_TAGS
        )

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive ones."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _pop(self) -> str:
        element = self._open.pop()
        tag, start = element.tag, element.first_block
        self._is_open[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "main" or (tag == "article" and self._has_title(start)):
            self._content_end = len(self.blocks)
        if element.named is not _NameCategory.CONTENT and self._content_end <= start:
            self._judge(element.named, start)
        if tag in _CONTAINER_TAGS and start < len(self.blocks):
            signature = (
                f"{len(self._open)} {tag} {element.classes}"
                if element.classes or tag == "section"
                else ""
            )
            self.containers.append(
                (
                    start,
                    len(self.blocks),
                    tag == "article",
                    zlib.crc32(signature.encode()),
                )
            )
        return tag

    def _has_title(self, start: int) -> bool:
        return any(flags & TITLE for flags in self.marks[start:])

    def _judge(self, category: _NameCategory, start: int) -> None:
        """Drop or flag the blocks of a boilerplate element, unless it contains a title.

        The exception is needed because some sites wrap the whole page in a form or in a class such as "sidebar-left".
        """
        if self._has_title(start):
            self._banners += [range(start, len(self.blocks))] * (
                category is _NameCategory.FURNITURE
            )
        elif category is _NameCategory.MAYBE_FURNITURE:
            self.marks[start:] = [flags | HINTED for flags in self.marks[start:]]
        else:
            del self.blocks[start:], self.marks[start:]
            while self.containers and self.containers[-1][0] >= start:
                self.containers.pop()

    def _demote_banners(self) -> None:
        """Replace ``TITLE`` with ``HINTED`` in titled boilerplate that holds less than half of the page's text.

        Such an element is a banner rather than a page wrapper.
        """
        char_offsets = [0, *accumulate(map(len, self.blocks))] if self._banners else []
        for banner in self._banners:
            if (
                2 * (char_offsets[banner.stop] - char_offsets[banner.start])
                < char_offsets[-1]
            ):
                self.marks[banner.start : banner.stop] = [
                    self.marks[block_idx] & ~TITLE | HINTED for block_idx in banner
                ]

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(text)
                self.marks.append(
                    self._mark | LINK * (2 * self._link_chars > len(text))
                )
            self._parts, self._link_chars = [], 0


def _classify_attributes(attributes: dict) -> _NameCategory:
    names = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    )
    category = _NameCategory.CONTENT
    for name in names.split():
        words = set(map(str.lower, _NAME_WORD.findall(name)))
        if (
            matched_words := words & _BOILERPLATE_WORDS
            | words & _POSSIBLE_BOILERPLATE_WORDS
        ):
            is_unambiguous = (
                words & _BOILERPLATE_WORDS
                or len(words) > 1
                or name == attributes.get("role")
            )
            if is_unambiguous and words - matched_words <= _LAYOUT_WORDS:
                return _NameCategory.FURNITURE
            category = _NameCategory.MAYBE_FURNITURE
    return category
