"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every text block becomes a line and every menu,
footer, advert and the like leaves a gap of empty lines. Text lengths summed
over a window of lines surge where running text begins and dive to nothing in
the gaps; the text between such points is kept if enough of it is not links.
Text in an <article> or <main> weighs more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset(
    "head script style noscript template svg math iframe object canvas audio video nav header footer aside form "
    "button select textarea dialog menu datalist".split()
)
#: Words in class, id and role attributes that mark such parts.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar side menu nav "
    "navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended comment comments "
    "commentlist respond disqus reply replies widget toolbar pagination pager contentinfo complementary search dialog".split()
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea iframe title".split())
#: Unclosed ones end where the next block begins.
_SELF_ENDING = frozenset("p li dt dd td th tr option".split())
#: An unclosed tag ends where the next one begins.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]{0,2000}>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>?""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:\A|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Talk under an article may be longer than the article.
_TALK = frozenset("comment comments commentlist respond disqus reply replies".split())
#: Elements whose blocks belong together.
_CONTAINERS = frozenset("body div section article main td form fieldset center".split())
_WORD = re.compile(r"[a-z]+")
_HIDDEN = re.compile(r"""(?:\A|\s)hidden(?:\s|=|\Z)|display\s*:\s*none""", re.IGNORECASE)


def _names(attributes: str) -> list[str]:
    return _WORD.findall(" ".join("".join(found) for found in _NAMES.findall(attributes)).lower())


def _is_left_out(tag: str, attributes: str, wraps: bool = False) -> bool:
    """Whether an element is dropped; one that ``wraps`` the page's text isn't for its names or as a form."""
    if tag in LEFT_OUT and not (wraps and tag == "form"):
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return tag == "article" and "comment" in attributes.lower()
    return not wraps and not LEFT_OUT_NAMES.isdisjoint(_names(attributes)) or _HIDDEN.search(attributes) is not None


def _wrappers(html: str) -> set[int]:
    """Where forms and elements with names of left-out parts begin that hold most of the page's text.

    That is most of the text in articles or most of the running text, which is
    outside links, menus and the like. Running text proves nothing for comments, nor,
    where the page has an article elsewhere, for elements with no other names.
    """
    opened: dict[str, list[tuple[int, int, int, int]]] = {}
    held: list[tuple[int, int, int, int]] = []
    running = marked = link = inside = quiet = at = 0
    while found := _TAG.search(html, at):
        if not (link or quiet):
            length = len(html[at : found.start()].strip())
            running += length
            marked += length if inside else 0
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag or tag in _VOID or tag in _SELF_ENDING:
            continue
        closing, attributes = bool(found[1] or found[4]), found[3] or found[6] or ""
        if tag in _RAW:
            end = None if closing else re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = at if closing else end.end() if end else len(html)
        elif tag == "a":
            link = not closing
        elif tag in ("article", "main"):
            inside = max(0, inside + (-1 if closing else 1))
        elif tag in LEFT_OUT and tag != "form":
            quiet = max(0, quiet + (-1 if closing else 1))
        elif not closing:
            names = _names(attributes) if attributes else []
            named = tag == "form" or not LEFT_OUT_NAMES.isdisjoint(names)
            trust = 0 if not _TALK.isdisjoint(names) else 1 if names and LEFT_OUT_NAMES.issuperset(names) else 2
            opened.setdefault(tag, []).append((found.start() if named else -1, trust, running, marked))
        elif opened.get(tag):
            start, trust, before, marked_before = opened[tag].pop()
            if start >= 0:
                held.append((start, trust, running - before, marked - marked_before))
    running += 0 if link or quiet else len(html[at:].strip())
    held += [(start, trust, running - n, marked - m) for left in opened.values() for start, trust, n, m in left if start >= 0]
    return {start for start, trust, n, m in held if 2 * m > marked or 2 * n > running and trust > (marked > 0)}


def lines_of(html: str, window: int) -> list[tuple[str, int, bool, int]]:
    """Lines of a page as (text, characters in links, inside an article, number of the container); gaps are ``window`` empty lines."""
    lines: list[tuple[str, int, bool, int]] = []
    wrappers, around, containers = _wrappers(html), [("", 0)], 0
    unclosed = dict.fromkeys(_CONTAINERS, 0)
    pieces: list[str] = []
    linked, link, inside, skipped, depth, at = 0, 0, 0, "", 0, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            lines.append((text, min(linked, len(text)), inside > 0, around[-1][1]))
        pieces.clear()
        linked = 0

    while True:
        found = _TAG.search(html, at)
        if not skipped:
            text = html[at : found.start() if found else len(html)]
            pieces.append(text)
            linked += len(text.strip()) if link else 0
        if not found:
            break
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(found[1] or found[4]), found[3] or found[6] or ""
        if skipped:
            if tag == skipped and tag not in _SELF_ENDING:
                depth += -1 if closing else 1
            elif skipped in _SELF_ENDING and tag not in _INLINE and tag not in _VOID:
                depth = 0
                if not (closing and tag == skipped):
                    at = found.start()
            if depth <= 0:
                skipped = ""
            continue
        if not closing and tag not in _VOID and _is_left_out(tag, attributes, found.start() in wrappers):
            if tag not in _INLINE:
                end_line()
                lines += [("", 0, False, -1)] * window
            if tag in _RAW:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            else:
                skipped, depth = tag, 1
            continue
        if tag == "a":
            link = 0 if closing else 1
        if tag in ("br", "hr", "img"):
            pieces.append(" ")
        elif tag not in _INLINE:
            end_line()
            if tag in _CONTAINERS and not closing:
                containers += 1
                around.append((tag, containers))
                unclosed[tag] += 1
            elif tag in _CONTAINERS and unclosed[tag]:
                name = ""
                while name != tag:
                    name, _ = around.pop()
                    unclosed[name] -= 1
            if tag in ("article", "main"):
                inside = max(0, inside - 1) if closing else inside + 1
                lines += [("", 0, False, -1)] * window
    end_line()
    return lines


def main_text(html: str | None, window: int = 3, surge: int = 80, weight: int = 4) -> str:
    """The article of a page: its blocks in page order, joined by spaces.

    Text between a surge and a dive is kept if some ``window`` lines there hold
    ``surge`` characters outside links; those in an <article> or <main> count
    ``weight`` times. Shorter text that is not mostly links is kept between two such
    stretches, and where it shares their container. If no text is that long, all
    text in an <article> or <main> outside links is kept.
    """
    lines = lines_of(html or "", window)
    length = np.array([len(text) for text, *_ in lines] + [0] * window)
    free = length - np.array([linked for _, linked, _, _ in lines] + [0] * window)
    heavy = free * np.array([weight if inside else 1 for _, _, inside, _ in lines] + [1] * window)
    sums, plain = (np.convolve(x, np.ones(window, np.int64))[: len(x)] for x in (length, heavy))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], sums > 0, [False])))).reshape(-1, 2).tolist()
    surges = [i for i, (start, end) in enumerate(edges) if plain[start:end].max() >= surge]
    if not surges:  # a page with little text: what its article has
        surges = [i for i, (start, end) in enumerate(edges) if (heavy > free)[start:end].any()]
    strong = set(surges)
    homes = {lines[at][3] for i in surges for at in range(edges[i][0], min(edges[i][1], len(lines))) if length[at]}
    kept = []
    for i, (start, end) in enumerate(edges):
        whole = i in strong
        if not surges or not whole and 2 * free[start:end].sum() < length[start:end].sum():
            continue
        whole = whole or surges[0] < i < surges[-1]
        kept += [text for text, _, _, home in lines[start:end] if text and (whole or home in homes)]
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``main_text``, replacing a column of that name; pages without an article get an empty one.

    Null and empty pages have none. Broken markup is read as far as it makes
    sense: an unclosed menu or advert takes the rest of the page with it, unless
    that is most of the page's text.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([main_text(page) for page in column], dtype=object)

    return pages.withColumn("main_text", extract(F.col(f"`{html}`").cast("string")))
