"""Parse HTML into visible text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Element categories from the HTML standard.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noframes|noembed|xmp"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p"
    " pre summary table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header html main menu nav"
    " section td".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
HIDDEN = "hidden"

# Keywords in tags, roles, classes and IDs that commonly identify page sections.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies dialog disqus foot footer"
    " form gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo related replies reply search share sharing side sidebar signup social sponsor"
    " sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" and "tag-ads" describe an element's contents, not its role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_LABEL_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z][a-z0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks ``first`` to ``last`` (exclusive), with its inferred role.

    ``slot`` identifies its position in the layout. Unlabelled prose inherits the slot of its
    container, ``box``. Containers with the same tag, label and parent slot share a slot.
    """

    tag: str
    role: str | None
    slot: int
    box: "Element | None"
    first: int
    last: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, and the ``tags`` that precede it."""

    words: list[str]
    tags: list[str]
    element: Element
    mostly_links: bool


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's non-empty blocks, with entities decoded, and the elements that have a role."""
    parser, pos = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[pos:])
    return parser.finish()


@lru_cache(maxsize=1 << 12)
def _classify_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's label (its class or ID with numbers removed) and its role."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    label = re.sub(r"\b\d+\b", "", attrs.get("class") or attrs.get("id", ""))
    role_hints = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {
        tag,
        *map(str.lower, _LABEL_WORD.findall(_MODIFIER_CLASS.sub("", role_hints))),
    }
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if (
        is_hidden
        or tag in _NON_TEXT_TAGS
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return label, HIDDEN
    if tag in ("html", "body"):
        return label, None
    if MAIN in (tag, attrs.get("role")):
        return label, MAIN
    if words & _BOILERPLATE_WORDS:
        return label, FURNITURE
    if words & _ARTICLE_WORDS:
        return label, ARTICLE
    return label, HEADER if HEADER in words else None


class _BlockParser:
    """Tracks the stack of open elements. Unclosed inline elements end with their enclosing block."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._with_role: list[Element] = []
        self._open = [Element("", None, 0, None, 0)]
        self._open_tags: Counter[str] = Counter()
        self._slots: dict[tuple[int, str, str], int] = {}
        self._pieces: list[str] = []
        self._tags: list[str] = []
        self._linked = 0
        self._in_link = False
        # Set while inside a hidden element: (tag, block stack depth, nesting count of that tag).
        self._hiding: tuple[str, int, int] | None = None

    def add_text(self, raw: str) -> None:
        if self._hiding is None:
            text = _decode_entities(raw)
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        label, role = _classify_element(tag, attributes)
        is_block = tag in _PROSE_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_block()
            while tag != "br" and self._open[-1].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
        self._tags.append(f"<{tag} {label}>")
        if (
            tag in _VOID_TAGS
            or not is_block
            and attributes.endswith("/")
            and tag != "a"
        ):
            return
        if is_block:
            self._push(tag, label, role)
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if self._hiding:
            self._nest(tag, 1)
        elif role == HIDDEN:
            self._hiding = (tag, len(self._open), 1)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._hiding:
            self._nest(tag, -1)
        if self._open_tags[tag] or tag in ("p", "br"):
            self._end_block()
        if self._open_tags[tag]:
            self._tags.append(f"</{tag}>")
            while self._pop() != tag:
                pass

    def finish(self) -> tuple[list[Block], list[Element]]:
        self._end_block()
        while self._open:
            self._pop()
        return self._blocks, self._with_role

    def _nest(self, tag: str, delta: int) -> None:
        hidden_tag, depth, count = self._hiding
        if tag == hidden_tag:
            self._hiding = (hidden_tag, depth, count + delta) if count + delta else None

    def _push(self, tag: str, label: str, role: str | None) -> None:
        parent = self._open[-1]
        slot = parent.slot
        if tag in _CONTAINER_TAGS or label:
            slot = self._slots.setdefault((slot, tag, label), len(self._slots) + 1)
        container = None if tag in _CONTAINER_TAGS else parent.box or parent
        self._open.append(Element(tag, role, slot, container, len(self._blocks)))
        self._open_tags[tag] += 1
        if role:
            self._with_role.append(self._open[-1])

    def _pop(self) -> str:
        element = self._open.pop()
        element.last = len(self._blocks)
        self._open_tags[element.tag] -= 1
        self._in_link = False
        if self._hiding and self._hiding[1] > len(self._open):
            self._hiding = None
        return element.tag

    def _end_block(self) -> None:
        words = "".join(self._pieces).split()
        if words:
            mostly_links = self._linked > 0 and 2 * self._linked > len(" ".join(words))
            self._blocks.append(Block(words, self._tags, self._open[-1], mostly_links))
            self._tags = []
        self._pieces, self._linked = [], 0


def _decode_entities(raw: str) -> str:
    # Python cannot parse integers with thousands of digits, which are invalid code points anyway.
    return unescape(re.sub(r"&#\d{99,};?", "�", raw) if "&#" in raw else raw)
