"""Parse a web page into blocks of visible text, each linked to its ancestor elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements whose content is never rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes template iframe svg select datalist".split()
)
# Layout tags divide a page into areas; prose tags structure the text within an area.
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset menu dialog center td th".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption details summary "
    "table caption tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_LANDMARKS = frozenset(["main", "article"])
# Open elements that each start tag implicitly closes, because their end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and ARIA roles that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button label audio video canvas".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu toolbar dialog alertdialog".split()
)
# Words in a class or id that only hint at boilerplate. The priors below are the score multipliers for a name that
# ends in one, as in `user-comments`, and for a name that only uses one as a modifier, as in `ad-free`.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup "
    "modal newsletter subscribe signup login search nav navbar navigation menu breadcrumb breadcrumbs pagination "
    "header masthead footer sidebar widget related share social comment comments replies reply commentlist dialog "
    "toolbar".split()
)
_PRIOR_IF_NAMED, _PRIOR_IF_QUALIFIED = 0.25, 0.6
# Classes such as `has-sidebar` or `tag-search` describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"(?:has|with|without|no|tag|category)[-_A-Z]")
# Words that mark a header as part of the article, as in `entry-header`.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_COMMENTS_HEADING = re.compile(
    r"\d+ (?:comments?|repl(?:y|ies))|comments \(\d+\)|leave a (?:comment|reply)", re.I
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(
    r"display\s*:\s*none|(?<![\w-])visibility\s*:\s*hidden", re.I
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _TagInfo(NamedTuple):
    """A start tag's `names`, boilerplate-or-hidden flag (`furniture`), `landmark` and name-based `prior`."""

    names: tuple[str, ...]
    furniture: bool
    landmark: str | None
    prior: float = 1.0


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `chars` is its total text length; `has_title` is set if it is or has an h1 or main."""

    tag: str
    parent: Element | None
    names: tuple[str, ...] = ()
    furniture: bool = False
    landmark: str | None = None
    prior: float = 1.0
    is_area: bool = False
    has_title: bool = False
    has_heading: bool = False
    chars: int = 0


@dataclass(eq=False, slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


class _PageParser:
    """Parser state for one page. Like a browser, it infers omitted end tags and ignores unmatched ones."""

    def __init__(self) -> None:
        self.current = Element("body", None, is_area=True)
        self.elements, self.blocks = [self.current], []
        self.in_link = False
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)))
        if self.in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self.current)
            )
            self.current.chars += len(text)
            if self.current.tag in _SUBHEADING_TAGS and _COMMENTS_HEADING.fullmatch(
                text
            ):
                container = self.current.parent
                container.furniture |= not container.chars and not container.landmark
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, tag_info: _TagInfo) -> None:
        self.end_block()
        while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        self.current.is_area |= self.current.tag in _LAYOUT_TAGS
        self.current = Element(
            tag,
            self.current,
            *tag_info,
            has_title=tag == "h1" or tag_info.landmark == "main",
        )
        self.elements.append(self.current)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self.end_block()
        while self._open_tags[tag] and self._leave() != tag:
            continue

    def finish(self) -> None:
        self.end_block()
        while self.current.parent:
            self._leave()

    def _leave(self) -> str:
        closed, self.current = self.current, self.current.parent
        self.current.chars += closed.chars
        self.current.has_title |= closed.has_title
        self.current.has_heading |= closed.has_heading or closed.tag in HEADING_TAGS
        self._open_tags[closed.tag] -= 1
        self.in_link &= closed.tag not in ("li", "td", "nav", "p")
        return closed.tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "hidden" in attributes.get("class", "").split()
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


def _compute_name_prior(tag: str, name: str, is_free_text: bool) -> float:
    """Return the score multiplier for a class or id. Free text is penalized only if all its words are boilerplate."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    is_content = (
        tag in _PROSE_TAGS or tag == "th" or not _ARTICLE_WORDS.isdisjoint(words)
    )
    boilerplate_flags = [
        word in _BOILERPLATE_WORDS and not (is_content and word == "header")
        for word in words
    ]
    if (
        not any(boilerplate_flags)
        or _QUALIFIER.match(name)
        or is_free_text
        and not all(boilerplate_flags)
    ):
        return 1.0
    return _PRIOR_IF_NAMED if boilerplate_flags[-1] else _PRIOR_IF_QUALIFIED


def _parse_tag_info(tag: str, raw_attributes: str) -> _TagInfo:
    """Parse a start tag. Its names are the class, the role and the id without leading or trailing digits.

    A subheading's id is ignored because it only repeats the heading text. A section's id often does too, and the
    names of inline elements describe their text, so both are treated as free text.
    """
    if not raw_attributes:
        return _TagInfo(
            (), tag in _BOILERPLATE_TAGS, tag if tag in _LANDMARKS else None
        )
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    role = attributes.get("role")
    element_id = (
        None
        if tag in _SUBHEADING_TAGS
        else attributes.get("id", "").strip("0123456789")
    )
    names = tuple(filter(None, (attributes.get("class"), role, element_id)))
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or _is_hidden(attributes)
    )
    free_text = (
        names
        if tag not in _PROSE_TAGS and tag not in _LAYOUT_TAGS
        else [element_id] if tag == "section" else []
    )
    prior = min(
        (
            _compute_name_prior(tag, part, name in free_text)
            for name in names
            for part in name.split()
        ),
        default=1.0,
    )
    return _TagInfo(
        names,
        is_boilerplate,
        next((kind for kind in (tag, role) if kind in _LANDMARKS), None),
        prior,
    )


def _is_inline_boilerplate(tag_info: _TagInfo) -> bool:
    """Check whether an inline element is boilerplate. It has no ratios of its own, so an unambiguous name is enough."""
    return tag_info.furniture or tag_info.prior < 1


def parse_page(source: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (parents first) and text blocks (in document order).

    Character references are decoded, and whitespace within a block is collapsed. A line break ends a block.
    """
    parser, pos, skip_stack = _PageParser(), 0, []
    while markup := _MARKUP.search(source, pos):
        if markup.start() > pos and not skip_stack:
            parser.add_text(source[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if tag in _PROSE_TAGS or tag in _LAYOUT_TAGS:
            skip_stack = []
            if closing_slash:
                parser.close(tag)
            else:
                parser.open(tag, _parse_tag_info(tag, attributes))
        elif tag in ("br", "hr"):
            parser.end_block()
        elif closing_slash:
            parser.in_link &= tag != "a"
            if skip_stack and skip_stack[-1] == tag:
                skip_stack.pop()
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, pos)
            pos = end_tag.end() if end_tag else len(source)
        elif tag not in _VOID_TAGS:
            parser.in_link |= tag == "a" and "href" in attributes.lower()
            can_skip = not skip_stack and tag != "a" and parser.current.tag != "pre"
            if (
                tag in skip_stack[-1:]
                or can_skip
                and _is_inline_boilerplate(_parse_tag_info(tag, attributes))
            ):
                skip_stack.append(tag)
    if not skip_stack:
        parser.add_text(source[pos:])
    parser.finish()
    return parser.elements, parser.blocks
