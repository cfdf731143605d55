"""Split an HTML page into blocks of visible text, tolerating malformed markup."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that delimit a text block. A tag's index is its bit position in the tag path bitmask.
BLOCK_TAGS = tuple(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)

# Bit flags for the kind of text in an element, inferred from its tag or from words in its class,
# id or role. FURNITURE marks boilerplate.
FURNITURE, HEADER, ARTICLE, CONTENT, LINK, HIDDEN = (1 << bit for bit in range(6))
_TAG_CUES = {
    FURNITURE: "aside dialog footer form label menu nav",
    HEADER: "header",
    ARTICLE: "article",
    CONTENT: "main",
    LINK: "a",
    HIDDEN: "audio button canvas datalist object select svg template video",
}
NAME_CUES = {
    FURNITURE: "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb "
    "breadcrumbs byline comment comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer disqus foot footer gdpr login masthead menu meta modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "responses search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "teaser toolbar topbar widget",
    HEADER: "head header",
    CONTENT: "article content entry main post story",
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FRAME_TAGS = frozenset(("html", "head", "body"))
# Open elements that a start tag implicitly closes if no other block element lies in between.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe) (?=[\s>]) [^<>]*+ (?<!/)>
             .*? (?: </\1 [^>]*+ >? | \Z )
           | (/?) ([a-z][^\s/>]*+) ( (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?
           | !(?=--) .*? (?: --> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:has|with|no|tag|category)-[\w-]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

_PATH_BITS = {tag: 1 << bit for bit, tag in enumerate(BLOCK_TAGS)}
_CUE_OF_TAG = {tag: cue for cue, tags in _TAG_CUES.items() for tag in tags.split()}
_CUE_OF_NAME = {name: cue for cue, names in NAME_CUES.items() for name in names.split()}


class Element(NamedTuple):
    """An open element, whose ``path`` and ``cues`` bitmasks include those of its ancestors.

    ``family`` holds the ids of the innermost block element, its parent and its grandparent.
    ``block_tag`` and ``depth`` describe the innermost block element. ``boxes`` counts the elements
    on the path that look like boilerplate.
    """

    tag: str
    block_tag: str
    path: int
    cues: int
    boxes: int
    depth: int
    family: tuple[int, int, int]


class Block(NamedTuple):
    """Whitespace-normalized text, its enclosing element, and the cues shared by all of the text."""

    text: str
    element: Element
    cues: int
    link_share: float


def page_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in order, excluding scripts, styles, controls and hidden elements."""
    parser = _PageParser()
    parts = _MARKUP.split(html or "")
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return _clear_wrapper_cues(parser.blocks)


def _clear_wrapper_cues(blocks: list[Block]) -> list[Block]:
    """Clear boilerplate cues that come from wrappers around the title, such as a page-wide form."""
    content_mask = ARTICLE | CONTENT
    if any(block.cues & content_mask and not block.element.boxes for block in blocks):
        return blocks
    titles = (
        b.element
        for b in blocks
        if b.element.block_tag == "h1" and b.cues & content_mask
    )
    wrapper_count = min((title.boxes for title in titles), default=0)
    return [
        (
            block._replace(cues=block.cues & ~FURNITURE)
            if block.cues & content_mask and block.element.boxes <= wrapper_count
            else block
        )
        for block in blocks
    ]


class _PageParser:
    """Track a page's open elements and collect the text between block boundaries."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [Element("", "div", 0, 0, 0, 0, (0, 0, 0))]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self._elements = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].cues & HIDDEN:
            decoded = unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            self._pieces.append((decoded, self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _PATH_BITS:
            self.end_block()
            for unclosed in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1].block_tag == unclosed:
                    self.close(unclosed)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _FRAME_TAGS or _is_self_closed(attributes):
            return

        _, block_tag, path, cues, boilerplate_depth, depth, ancestry = self._stack[-1]
        if tag == "main":
            cues = cues & ~(FURNITURE | HEADER)
            boilerplate_depth = 0
        own_cues = _CUE_OF_TAG.get(tag, 0) | (
            _attribute_cues(attributes) if attributes else 0
        )
        cues = cues | own_cues
        boilerplate_depth = boilerplate_depth + bool(own_cues & FURNITURE)
        if tag in _PATH_BITS:
            self._elements += 1
            block_tag = tag
            path = path | _PATH_BITS[tag]
            depth = depth + 1
            ancestry = (self._elements, *ancestry[:2])
        self._stack.append(
            Element(tag, block_tag, path, cues, boilerplate_depth, depth, ancestry)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _PATH_BITS:
            self.end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        raw_text = "".join([fragment for fragment, _ in fragments])
        if text := " ".join(raw_text.split()):
            cues, link_chars = -1, 0
            for fragment, element in fragments:
                if fragment.strip():
                    cues &= element.cues
                    link_chars += len(fragment) if element.cues & LINK else 0
            self.blocks.append(
                Block(text, fragments[0][1], cues, link_chars / len(raw_text))
            )


def _is_self_closed(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


@lru_cache(maxsize=4096)
def _name_cues(names: str) -> int:
    cues = 0
    for word in _NAME_WORD.findall(_STATE_NAME.sub("", names)):
        cues |= _CUE_OF_NAME.get(word.lower(), 0)
    return cues


def _attribute_cues(attributes: str) -> int:
    cues = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            cues |= _name_cues(value)
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            cues |= HIDDEN
    return cues
