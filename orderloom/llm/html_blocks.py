"""Extract text blocks from an HTML page with a single-pass parser that tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<opaque>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=opaque)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Tags grouped by their effect on text flow.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr button input option select svg".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th tr".split())
_CONTAINER_TAGS = set("article body div main section td".split())
# Tags, roles and class name fragments that commonly identify boilerplate or article content.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe".split()
)
_ARTICLE_NAME = re.compile(r"(article|entry|post|story)([-_]?(body|content|text))?")
_MAIN_NAME = re.compile(r"main|(main[-_]?)?content")
_STATE_NAME = re.compile(r"(category|has|no|tag|with)[-_].*")
_IN_MAIN, _IN_ARTICLE = 1, 2
# Fraction of a container's word count that is added to its parent container's score.
_NESTED_SCORE_WEIGHT = 0.6

BLOCK_TYPE = "struct<text:string,words:int,link_density:double,heading:int,furniture:int,article:int,core:int>"


@dataclass(eq=False)
class _Element:
    """An HTML element, with the state inherited from its ancestors and the range of blocks it spans."""

    tag: str = ""
    container: _Element | None = None
    first_block: int = 0
    end_block: float = float("inf")
    hidden: bool = False
    linked: bool = False
    furniture: bool = False
    frame: str = ""
    zone: int = 0
    heading: int = 0

    def child(self, tag: str, attribute_text: str, first_block: int) -> _Element:
        attributes = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE.findall(attribute_text.lower())
        }
        name_attrs = (
            ()
            if tag in ("html", "body") or tag in _INLINE_TAGS
            else ("class", "id", "role", "itemprop")
        )
        names = [
            name
            for key in name_attrs
            for name in attributes.get(key, "").split()
            if not _STATE_NAME.match(name)
        ]
        name_parts = {part for name in names for part in re.split(r"[^a-z]+", name)}
        is_article, is_main = (
            any(map(pattern.fullmatch, [tag, *names]))
            for pattern in (_ARTICLE_NAME, _MAIN_NAME)
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            name_parts & _BOILERPLATE_NAMES
        )
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        # Some sites wrap the page in a form or leave the header unclosed, so article or main content resets the frame.
        frame = min(
            {"form", "header"} & {tag, *name_parts},
            default="" if is_article or is_main else self.frame,
        )
        return _Element(
            tag=tag,
            container=self if self.tag in _CONTAINER_TAGS else self.container,
            first_block=first_block,
            hidden=self.hidden or is_hidden or tag in _NON_TEXT_TAGS,
            linked=self.linked or (tag == "a" and "href" in attributes),
            furniture=(self.furniture or is_boilerplate) and tag != "main",
            frame=frame,
            zone=max(self.zone, _IN_ARTICLE * is_article, _IN_MAIN * is_main),
            heading=int(tag[1]) if re.fullmatch(r"h[1-6]", tag) else self.heading,
        )


class _BlockParser:
    """Collects (text, link density, element) for each run of text between block-level tags."""

    def __init__(self, page: str):
        self.blocks: list[tuple[str, float, _Element]] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, bool]] = []
        position = 0
        for match in _MARKUP.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._add_tag(
                    match["tag"].lower(), match["attributes"], bool(match["closing"])
                )
        self._add_text(page[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._pieces.append(
                (
                    html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)),
                    self._open[-1].linked,
                )
            )

    def _add_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        in_svg = tag == "svg" or self._open_tags["svg"]
        is_opening = not (
            is_closing or tag in _VOID_TAGS or (in_svg and attributes.endswith("/"))
        )
        if tag not in _INLINE_TAGS and not in_svg:
            self._end_block()
            if is_opening:
                self._close("p")
        if is_closing or (tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag):
            self._close(tag)
        if is_opening:
            self._open.append(self._open[-1].child(tag, attributes, len(self.blocks)))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            element = self._open.pop()
            element.end_block = len(self.blocks)
            self._open_tags[element.tag] -= 1

    def _end_block(self) -> None:
        words = "".join(text for text, _ in self._pieces).split()
        if words:
            linked_words = sum(
                len(text.split()) for text, linked in self._pieces if linked
            )
            self.blocks.append(
                (" ".join(words), min(1.0, linked_words / len(words)), self._open[-1])
            )
        self._pieces = []


def extract_text_blocks(page: str) -> list[tuple]:
    """Return a page's text blocks in document order, as tuples matching ``BLOCK_TYPE``.

    ``heading`` is the heading level, or 0. ``furniture`` is 1 for boilerplate such as menus, ads and
    forms. ``article`` is 1 inside and -1 outside the element marked as the article. If none is marked,
    ``core`` uses the same encoding for the container with the most prose. Each is 0 when not applicable.
    """
    blocks = _BlockParser(page).blocks
    boilerplate_flags = [_is_boilerplate(element) for _, _, element in blocks]
    content_blocks = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
        if not is_boilerplate
    ]
    article_zone = max((element.zone for _, _, element in content_blocks), default=0)
    core = (
        range(len(blocks))
        if article_zone
        else _find_core_blocks(content_blocks, len(blocks))
    )
    records = []
    for index, (text, link_density, element) in enumerate(blocks):
        in_article = element.zone == article_zone or (
            element.zone and element.heading == 1
        )
        membership = _encode_membership(
            in_article, article_zone > 0
        ), _encode_membership(index in core, len(core) < len(blocks))
        records.append(
            (
                text,
                text.count(" ") + 1,
                link_density,
                element.heading,
                int(boilerplate_flags[index]),
                *membership,
            )
        )
    return records


def _is_boilerplate(element: _Element) -> bool:
    is_headline = element.frame == "header" and element.zone and element.heading
    return element.furniture or bool(element.frame and not is_headline)


def _find_core_blocks(
    content_blocks: list[tuple[str, float, _Element]], block_count: int
) -> range:
    scores = Counter()
    for text, link_density, element in content_blocks:
        container = element if element.tag in _CONTAINER_TAGS else element.container
        unlinked_words = (text.count(" ") + 1) * (1 - link_density)
        scores[container] += unlinked_words
        if container:
            scores[container.container] += _NESTED_SCORE_WEIGHT * unlinked_words
    best = max(scores, key=scores.get, default=None)
    return (
        range(best.first_block, min(best.end_block, block_count))
        if best
        else range(block_count)
    )


def _encode_membership(is_inside: bool, is_known: bool) -> int:
    return 0 if not is_known else 1 if is_inside else -1
