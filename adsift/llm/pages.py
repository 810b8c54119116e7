"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped to lines, one per block element. What the markup itself marks as
something other than the article (menus, adverts, forms, comments and so on) counts
as empty. Text lengths are then summed over sliding windows of lines. The sum surges where the
article starts and dives for good where it ends; every line with text between the two is
kept. A page that marks its article needs no minimum length, any other does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines per window, and the characters a window needs to be part of an unmarked article.
WINDOW = 3
SURGE = 80

# Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|title|iframe|svg|math|object|select|button"
# Elements that are not part of an article.
APART = frozenset(("nav", "aside", "footer", "form", "menu", "dialog"))
# Words in a class, id or role that mark a part beside the article.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promoted recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# An article of such a name is not the page's own.
APART_ARTICLES = frozenset("ad advert comment promo promoted recommended related reply sponsored".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*+>|<[!?/][^>]*+>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article's text."""
    if name in APART or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    names = " ".join(found.strip("\"'") for found in _NAMES.findall(attributes))
    if _HIDDEN.search(attributes) or (not in_article and "header" in names.lower().split()):
        return True
    words = {word.lower() for word in _WORD.findall(names)}
    return not words.isdisjoint(APART_ARTICLES if name == "article" else APART_NAMES)


def _lines(html: str) -> Iterator[tuple[str, bool, bool, int]]:
    """Text, heading flag, article flag and characters of links of every line outside other parts."""
    open_elements: list[str] = []
    apart = article = header = 0  # depth at which such a part was opened, or 0
    heading = link = False
    text, linked, position = [], 0, 0
    for markup in _MARKUP.finditer(html):
        if not apart and markup.start() > position and not (header and not heading):
            piece = unescape(html[position : markup.start()])
            text.append(piece)
            linked += len(piece) if link else 0
        position = markup.end()
        name = (markup[3] or "").lower()
        if name in BLOCKS:
            if text:
                yield " ".join("".join(text).split()), heading, article > 0, linked
                text, linked = [], 0
            heading = name in HEADINGS and not markup[2]
        if name == "a":
            link = not markup[2]
        if not name or name in VOID or markup[4].endswith("/"):
            continue
        if not markup[2]:
            # A new block ends an open paragraph, and a new item the one before it.
            if open_elements and (open_elements[-1] == "p" and name in BLOCKS or open_elements[-1] == name == "li"):
                open_elements.pop()
                apart = 0 if apart > len(open_elements) else apart
            open_elements.append(name)
            if not apart and _is_apart(name, markup[4], article > 0):
                apart = len(open_elements)
            elif name in ("article", "main") and not article:
                article = len(open_elements)
            elif name == "header" and not header:
                header = len(open_elements)
        elif name in open_elements:
            while open_elements.pop() != name:
                pass
            depth = len(open_elements)
            apart, article, header = (0 if opened > depth else opened for opened in (apart, article, header))
    if not apart and position < len(html):
        text.append(unescape(html[position:]))
    yield " ".join("".join(text).split()), heading, article > 0, linked


def extract(html: str | None) -> str:
    """The main text of one page; see ``main_text``."""
    lines = list(_lines(html or ""))
    marked = any(text for text, _, article, _ in lines if article)
    if marked:
        lengths = [len(text) if article else 0 for text, _, article, _ in lines]
    else:  # lines that mostly consist of links are menus, whatever surrounds them
        lengths = [0 if 2 * linked > len(text) else len(text) for text, _, _, linked in lines]
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lines))]
    least = min(1 if marked else SURGE, max(sums, default=0))
    if not least:
        return ""
    surge = next(i for i, total in enumerate(sums) if total >= least)
    dive = max(i for i, total in enumerate(sums) if total >= least)
    first, last = range(surge, min(surge + WINDOW, len(lines))), range(dive, min(dive + WINDOW, len(lines)))
    # These windows may also hold a short line above or below the article; at least one line is not short.
    start = min(i for i in first if WINDOW * lengths[i] >= least or (lines[i][1] and lengths[i]))
    end = max(i for i in last if WINDOW * lengths[i] >= least)
    return " ".join(lines[i][0] for i in range(start, end + 1) if lengths[i])


def main_text(html: Column) -> Column:
    """The main text of each page in the column ``html``, its blocks joined by single spaces.

    Character references are decoded and white space is reduced to single spaces. Nothing
    else is changed and nothing is cut. A null or empty page, and one without an article, gives
    an empty text.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(extract, na_action=None)

    return extracted(html)
