"""Extract a web page's main text by scoring the tree of its elements.

Each paragraph passes points for its length and commas to the elements around
it, less the further out they are; an element's points are discounted by the
share of its text that is links.  The best element and those of its siblings
that hold text of the same kind are kept.

Menus, comments and the like are left out by tag and by class.  A class
that only mentions them, such as ``has-sidebar``, counts if the element holds
less than half of the page's points.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame

from seqdex.llm.rows import add_columns

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[A-Za-z!?][^>]*+(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title noscript template iframe svg select".split())
#: Those that hide the rest of the page if they have no end tag; of others only the tag is skipped then.
TO_THE_END = frozenset("script style textarea".split())
#: Elements that never belong to an article.
APART = frozenset("nav footer header aside form menu button dialog".split())
#: Words in an element's class, id or role that say the same.
APART_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices popup
    promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe widget""".split())
_ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}


#: How many of the elements around a paragraph get points from it.
LEVELS = 6


class Element:
    __slots__ = ("apart", "chars", "held", "link_chars", "mentions", "parent", "points", "tag")

    def __init__(self, tag: str, parent: Element | None, apart: bool, mentions: bool = False):
        self.tag, self.parent, self.apart, self.mentions = tag, parent, apart, mentions
        self.points, self.held, self.chars, self.link_chars = 0.0, 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(1, self.chars))


def _is_apart(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element surely isn't part of an article, and whether its names mention such parts."""
    if tag in APART:
        return True, False
    if tag in ("html", "body", "article", "main") or not attributes:
        return False, False
    names = {name for _, value in _NAMED.findall(attributes) for name in value.lower().strip("\"'").split()}
    return (bool(names & APART_WORDS or _HIDDEN.search(attributes)),
            any(not APART_WORDS.isdisjoint(re.split(r"[^a-z]+", name)) for name in names))


def blocks_of(page: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The page's elements, outer ones first, and its blocks of text in order, each with its element and the
    length of its links.  Text of parts that are surely set apart is left out."""
    now = Element("html", None, False)
    elements, out, text, linked, in_link, at, button = [now], [], [], 0, False, 0, 0
    endless = set()  # names with no end tag in the rest of the page

    def close() -> None:
        nonlocal text, linked
        if text and (found := " ".join("".join(text).split())):
            out.append((now, found, min(linked, len(found))))
        text, linked = [], 0

    def say(found: str) -> None:
        nonlocal linked
        if found and not now.apart and not button:
            found = html.unescape(found)
            text.append(found)
            linked += len(found) * in_link

    while tag := _TAG.search(page, at):
        say(page[at:tag.start()])
        at, name, ends = tag.end(), (tag[2] or "").lower(), bool(tag[1])
        if name in RAW and not ends:
            if name == "svg" and tag[3].endswith("/") or name in endless:
                continue
            if end := re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at):
                at = end.end()
            elif name in TO_THE_END:
                at = len(page)
            else:
                endless.add(name)
        elif name == "a":
            in_link = not ends
        elif name == "button":
            button = max(0, button + (-1 if ends else 1))
        elif name == "br":
            text.append(" ")
        elif name in BLOCKS or name == "dialog":
            close()
            if ends:
                up = now
                while up is not None and up.tag != name:
                    up = up.parent
                now = up.parent if up is not None and up.parent is not None else now
            elif name == "hr":
                continue
            else:
                if now.tag == "p":
                    now = now.parent
                if now.tag in _ENDS_BEFORE.get(name, ()):
                    now = now.parent
                apart, mentions = _is_apart(name, tag[3] or "")
                now = Element(name, now, now.apart or apart, mentions)
                elements.append(now)
                in_link = False
    say(page[at:])
    close()
    return elements, out


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _spread(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """Score the elements; returns the blocks but for those in elements that only mention other parts and hold little."""
    for element, text, _ in blocks:
        element.held += _points(text)
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.held += element.held
    for element in elements:
        up = element.parent
        element.apart = up is not None and up.apart or element.apart or element.mentions and 2 * element.held < elements[0].held
    blocks = [b for b in blocks if not b[0].apart]
    for element, text, linked in blocks:
        element.chars += len(text)
        element.link_chars += linked
        up, points = element if element.tag != "p" else element.parent, _points(text)
        for level in range(LEVELS):
            if up is None:
                break
            up.points += points / ((1, 2)[level] if level < 2 else 3 * level)
            up = up.parent
    for element in reversed(elements):
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
    return blocks


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by spaces; empty if there is none."""
    elements, blocks = blocks_of(page or "")
    blocks = _spread(elements, blocks)
    scored: dict[Element, None] = {}
    for element, _, _ in blocks:
        while element is not None and element not in scored:
            scored[element] = None
            element = element.parent
    if not scored:
        return ""
    best = max(scored, key=Element.score)
    outer = best
    while outer is not None and outer.tag not in ("article", "main"):
        outer = outer.parent
    if outer is not None:
        best = outer
    enough = max(3.0, best.score() / 5)
    kept = {best} | {e for e in scored if e.parent is best.parent and e.parent is not None
                     and (e.score() >= enough or e.tag in ("p", "h1", "h2", "h3") and 2 * e.link_chars < e.chars)}
    for element in elements:
        if element.parent in kept:
            kept.add(element)
    return " ".join(text for element, text, _ in blocks if element in kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``text_col``, which is replaced if there.

    White space in a block becomes one space and character references are
    decoded. A null or empty page, and one without text of its own, gives "".
    """
    return add_columns(pages, f"`{text_col}` string", lambda: lambda found: [[main_text(p) for p in found]], [html_col])
