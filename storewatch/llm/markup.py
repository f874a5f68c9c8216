"""Blocks of text in a web page, with the elements they lie in.

A small reader for whole pages, also broken ones: unclosed elements end with
their parent, stray end tags are ignored, a page that stops short keeps what it
has but for a tag cut in two. Formatting inside a line, such as bold text or links, does not part blocks.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"""
                  r"""((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|<[/!?a-zA-Z][^>]*\Z""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript".split())
#: Elements that end an open element of the same group among their siblings.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
         "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Elements, and words in class, id or role names, that never hold a page's main text.
ASIDE_TAGS = frozenset("head nav header footer aside form button select script style noscript template "
                       "iframe svg dialog menu title textarea".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|"
    r"sidebar|widget|cookies?|consent|notices?|alert|popup|modal|overlay|comments?|disqus|replies|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|subscription|login|signup|search|"
    r"complementary|contentinfo|navigation)(?:$|[^a-z])")
_ROOTS = frozenset(("html", "body", "main", "article"))


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    link_chars: int


def element_name(tag: str, attributes: str) -> str:
    """Tag with its class, id and role names; digits, which often count, are left out."""
    if "=" not in attributes:
        return tag
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    words = re.sub(r"[0-9]+", "", names.lower()).split()
    return ".".join([tag, *sorted(set(words))])


def is_aside(name: str) -> bool:
    tag, _, words = name.partition(".")
    return tag in ASIDE_TAGS or bool(words and tag not in _ROOTS and ASIDE_WORDS.search(words))


def read_blocks(page: str) -> list[Block]:
    """The page's blocks in order, without empty ones."""
    blocks: list[Block] = []
    path: list[str] = []
    tags: list[str] = []
    pieces: list[str] = []
    at = links = link_chars = 0
    size = len(page)

    def flush() -> None:
        nonlocal link_chars
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(tuple(path), text, min(link_chars, len(text))))
            pieces.clear()
        link_chars = 0

    while at < size:
        tag = _TAG.search(page, at)
        end = tag.start() if tag else size
        if end > at:
            pieces.append(page[at:end])
            if links:
                link_chars += end - at
        if not tag:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "a":
            links = 0 if tag[1] else 1
        if tag[1]:
            if name in tags:
                flush()
                while tags.pop() != name:
                    path.pop()
                path.pop()
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name == "hr":
            flush()
            continue
        full = element_name(name, tag[3])
        if name in _VOID or name in _INLINE and not is_aside(full):
            continue
        flush()
        if "p" in tags and name not in _INLINE:
            while tags[-1] in ("p", *_INLINE):
                tags.pop()
                path.pop()
                if not tags:
                    break
        while tags and tags[-1] in _ENDS.get(name, ()):
            tags.pop()
            path.pop()
        if name in _RAW:
            close = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = close.start() if close else size
            close = page.find(">", at)
            at = close + 1 if close >= 0 else size
            continue
        if not tag[3].endswith("/"):
            tags.append(name)
            path.append(full)
    flush()
    return blocks
