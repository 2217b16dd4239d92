"""Parse possibly malformed HTML into text blocks with tag paths, in a single linear pass."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements, which end a text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements and document-level wrappers.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Raw text elements, whose content up to the end tag is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}
# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[0-9][A-Za-z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class TagPath:
    """A path from the root, shared by all elements with the same sequence of tags and classes."""

    tag: str
    parent: TagPath | None = None
    is_margin: bool = False
    children: dict[tuple, TagPath] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that can contain text blocks."""

    path: TagPath
    parent: Element | None = None


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element

    @property
    def path(self) -> TagPath:
        return self.element.path


class _OpenTag(NamedTuple):
    """A parser stack entry holding an open tag and its innermost block-level element."""

    tag: str
    element: Element
    is_unseen: bool
    is_link: bool


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    page, position = Page(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            page.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in ("br", "hr"):
            page.end_block()
        elif is_end_tag:
            page.close(tag)
        elif (
            attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag not in ("a", "script")
        ):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        else:
            page.open(tag, attributes)
    page.add_text(html[position:])
    page.end_block(at_end=True)
    return page


class Page:
    """A page's visible text blocks, elements and tag paths, in document order (parents first)."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.paths = [TagPath("body")]
        self.elements = [Element(self.paths[0])]
        self._stack = [_OpenTag("body", self.elements[0], False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].is_unseen:
            self._parts.append(text := _decode_entities(raw_text))
            self._link_chars += len(text.strip()) if self._stack[-1].is_link else 0

    def end_block(self, at_end: bool = False) -> None:
        current = self._stack[-1]
        if self._parts and (at_end or not current.is_unseen):
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(text, link_chars, current.element))
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        class_or_id, is_boilerplate, is_hidden, is_link = _parse_attributes(attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (block_tag := self._stack[-1].element.path.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                if self._stack[-1].tag in _HIDDEN_TAGS:
                    break
                self.close(block_tag)
        elif tag == "a":
            self.close(tag)
        _, element, in_hidden, in_link = self._stack[-1]
        if tag in _BLOCK_TAGS:
            path = self._step(
                element.path,
                tag,
                class_or_id,
                is_boilerplate or tag in _BOILERPLATE_TAGS,
            )
            self.elements.append(element := Element(path, element))
        in_hidden = in_hidden or is_hidden or tag in _HIDDEN_TAGS
        self._stack.append(_OpenTag(tag, element, in_hidden, in_link or is_link))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline tags cannot close blocks."""
        if tag in _BLOCK_TAGS:
            while self._open[tag] and self._stack[-1].tag not in _BLOCK_TAGS:
                self._open[self._stack.pop().tag] -= 1
            self.end_block()
        while self._open[tag]:
            current_tag = self._stack[-1].tag
            if (
                current_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _HIDDEN_TAGS
            ):
                break
            self._open[self._stack.pop().tag] -= 1
            if current_tag == tag:
                break

    def _step(
        self, parent: TagPath, tag: str, class_or_id: str, is_boilerplate: bool
    ) -> TagPath:
        if (tag, class_or_id, is_boilerplate) not in parent.children:
            self.paths.append(TagPath(tag, parent, is_boilerplate))
            parent.children[tag, class_or_id, is_boilerplate] = self.paths[-1]
        return parent.children[tag, class_or_id, is_boilerplate]


def _decode_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Python rejects integer strings with thousands of digits; they are invalid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", raw_text))


@lru_cache(maxsize=1024)
def _parse_attributes(source: str) -> tuple[str, bool, bool, bool]:
    """Parse an attribute string into ``(class_or_id, is_boilerplate, is_hidden, is_link)``."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    class_or_id = attrs.get("class") or attrs.get("id", "").rstrip("0123456789")
    return (
        class_or_id,
        any(map(_is_boilerplate_name, names)),
        is_hidden,
        "href" in attrs,
    )


def _is_boilerplate_name(name: str) -> bool:
    """Return whether a class, id or role name indicates boilerplate.

    ``site-footer`` matches; ``has-sidebar``, ``tag-cookies`` and ``x7ad3`` do not.
    """
    tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
    has_qualifier = not {"category", "has", "no", "tag", "with"}.isdisjoint(tokens[:-1])
    return not (
        has_qualifier
        or _GENERATED_NAME_PATTERN.search(name)
        or _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
    )
