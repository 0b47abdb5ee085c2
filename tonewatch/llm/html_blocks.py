"""Splits an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML tags grouped by their role in page layout.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tag names and class, id or role keywords that identify page regions.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog foot footer form "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_HEADER_NAMES = frozenset(("head", "header"))
_MAIN_NAMES = frozenset(("content", "main"))
_ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))

# Landmark levels, ordered by how strongly the enclosing markup indicates main text.
NO_LANDMARK, IN_MAIN, IN_ARTICLE = range(3)

_MAX_CONTAINERS = 6

# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Matches a comment, consecutive line breaks, a raw text element, a tag or a declaration. Unclosed
# constructs also match, so malformed pages parse in linear time without raising errors.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | (?P<gap>(?:<br\s*+/?>\s*+){2,}+)
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")

# Used to truncate decimal character references: eight digits is already out of range, and
# thousands of digits would exceed Python's integer conversion limit.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class ElementContext(NamedTuple):
    """Structural context that text inherits from its enclosing elements.

    ``holders`` contains the ids of the nearest few block-level elements, innermost first.
    ``is_furniture`` flags boilerplate.
    """

    block_tag: str = "body"
    ancestors: frozenset[str] = frozenset()
    landmark: int = NO_LANDMARK
    is_furniture: bool = False
    holders: tuple[int, ...] = (0,)


class Block(NamedTuple):
    """A leaf block with its whitespace-normalized text, link density and element context."""

    text: str
    link_share: float
    place: ElementContext


def _child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str], element_id: int
) -> ElementContext:
    names = {tag}
    if attributes and tag != "body":
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names.update(
            map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attr_text)))
        )
    landmark = (
        IN_ARTICLE
        if names & _ARTICLE_NAMES
        else IN_MAIN if names & _MAIN_NAMES else NO_LANDMARK
    )
    is_page_header = parent.landmark != IN_ARTICLE and bool(names & _HEADER_NAMES)
    is_boilerplate = (
        parent.is_furniture or is_page_header or bool(names & _BOILERPLATE_NAMES)
    )
    # Ancestors of the main element are page wrappers, so it never inherits their boilerplate flag.
    is_main = "main" in (tag, attributes.get("role"))
    ancestors = parent.ancestors | {parent.block_tag}
    container_ids = (element_id, *parent.holders)[:_MAX_CONTAINERS]
    return ElementContext(
        tag,
        ancestors,
        max(landmark, parent.landmark),
        is_boilerplate and not is_main,
        container_ids,
    )


class _Element(NamedTuple):
    tag: str
    place: ElementContext
    is_unread: bool


class _BlockParser:
    """Tracks the stack of open elements and collects the text between block-level tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", ElementContext(), False)]
        self._n_open = Counter()
        self._numbers = count(1)
        self._texts: list[str] = []
        self._link_chars = 0

    def end_block(self) -> None:
        if self._texts:
            raw = "".join(self._texts)
            if text := " ".join(raw.split()):
                self.blocks.append(
                    Block(text, self._link_chars / len(raw), self._open[-1].place)
                )
            self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (open_tag := self._open[-1].place.block_tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(open_tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS:
            _, context, is_skipped = self._open[-1]
            if tag in BLOCK_TAGS:
                context = _child_context(context, tag, attributes, next(self._numbers))
            style = attributes.get("style", "").replace(" ", "")
            is_skipped |= (
                tag in _SKIPPED_TAGS
                or "hidden" in attributes
                or "display:none" in style
            )
            self._open.append(_Element(tag, context, is_skipped))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if (closed_tag := self._open[-1].tag) in BLOCK_TAGS:
                self.end_block()
            self._n_open[self._open.pop().tag] -= 1

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unread:
            self._texts.append(unescape(text))
            self._link_chars += len(self._texts[-1]) if self._n_open["a"] else 0


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the blocks with visible text in document order, with character references decoded.

    Missing end tags are inferred and unmatched ones are ignored. A single ``<br>`` becomes a space,
    and two in a row end a block.
    """
    parser, offset = _BlockParser(), 0
    html = _DECIMAL_REFERENCE.sub(r"&#\1", html)
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        is_block_break, _, is_end_tag, tag, attr_text = markup.groups()
        if is_block_break:
            parser.end_block()
        if tag and not is_end_tag:
            attrs = _ATTRIBUTE.findall(attr_text)
            parser.open(
                tag.lower(), {name.lower(): value.strip("\"'") for name, value in attrs}
            )
        if tag and (is_end_tag or attr_text.endswith("/") and tag.lower() != "a"):
            parser.close(tag.lower())
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks
