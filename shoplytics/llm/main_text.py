"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines, one per block element, without what stands in
menus, forms, adverts and the like; one of these that holds the page's heading,
article or most of its text is gone into instead. The lengths of the text outside links are
summed over a sliding window of neighbouring lines. The main text lies around
the highest sum: it begins where the sums surge from zero and ends where they
dive to zero again, as they do over a list of links. Other regions whose sums rise
above the page's average belong to it, and so do the page's heading and the lines
between them. On a page with
<article> or <main> elements, the lines of all of them together are searched, and
each element with a line of main text is kept whole.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines whose text lengths are summed.
WINDOW = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|template|svg|math|object|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?>[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that never hold main text.
CHROME_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "button", "dialog", "header"}
#: Words in class, id or role that name what is not main text.
CHROME_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar"
    " navigation breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice notices alert popup"
    " modal overlay newsletter subscribe signup login search share sharing social related recommended"
    " comment comments reply replies respond disqus pagination pager toolbar widget complementary contentinfo topbar"
    " copyright disclaimer".split())
#: Those of them that name what readers wrote.
READERS_WORDS = set("comment comments reply replies respond disqus".split())
#: Words that say what shape an element has; beside one of CHROME_WORDS they leave its meaning as it is.
SHAPE_WORDS = set(
    "area bar block body box button buttons card container content count form group header icon icons inner item"
    " items label link links list outer panel row section slot text title top bottom unit wrap wrapper".split())
#: First parts of names that say what a page has, not what the element is, as in with-sidebar.
_LAYOUT = re.compile(r"(?<![^\s])(?:with|without|has|no)[_-]\S*|(?<![^\s])[^\s_-]+[_-](?:\S*[_-])?widget(?![^\s_-])\S*")
#: Elements that share a line with the text around them.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
             " strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that the next one of their kind ends.
_OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def _chrome_words(tag: str, attrs: str, in_article: bool) -> set[str] | None:
    """The words that name an element as other than main text; None if it may be main text."""
    if tag in CHROME_TAGS:
        return None if in_article and tag == "header" else {tag}
    if tag in ("body", "html", "article", "main") or "=" not in attrs:
        return {"comment"} if tag == "article" and "comment" in attrs.lower() else None
    names = re.sub("(?<=[a-z])(?=[A-Z])", "-", _LAYOUT.sub("", " ".join("".join(x) for x in _NAMED.findall(attrs)))).lower()
    words = {*re.split(r"[\s_-]+", names), *re.sub("[_-]", "", names).split()}
    found = words & CHROME_WORDS
    return found or ({"header"} if "header" in words and not in_article else None)


def _surely_chrome(attrs: str) -> bool:
    """Whether a whole name says so, as share-buttons does and share-price doesn't."""
    for name in " ".join("".join(x) for x in _NAMED.findall(attrs)).split():
        parts = {*re.split("[_-]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())} - {""}
        known = parts & CHROME_WORDS
        if known & READERS_WORDS or known and all(p in CHROME_WORDS or p in SHAPE_WORDS or p.isdigit() for p in parts):
            return True
        if re.sub("[_-]", "", name).lower() in CHROME_WORDS:
            return True
    return False


class _Content:
    """Where a page's headings, first article and text outside links stand among its tokens."""

    def __init__(self, page: str, tokens: list[re.Match], ends: dict[int, int]) -> None:
        self.marks: list[int] = []
        self.before = [0]  # length of the text outside links before each token
        self.linked = [0]  # and of the text in links
        seen: set[str] = set()
        at, link_end = 0, -1
        for k, token in enumerate(tokens):
            length = len(page[at : token.start()].strip())
            self.before.append(self.before[-1] + (length if k > link_end else 0))
            self.linked.append(self.linked[-1] + (length if k <= link_end else 0))
            at = token.end()
            tag = (token["tag"] or "").lower()
            if token["close"] or tag not in ("a", "h1", "article", "main"):
                continue
            if tag == "a":
                link_end = ends.get(k, k)
            elif tag == "h1" or tag not in seen and not _chrome_words(tag, token["attrs"], False):
                seen.add(tag)
                self.marks.append(k)
        self.length = self.before[-1] + len(page[at:].strip())

    def within(self, start: int, end: int, words: set[str]) -> bool:
        """Whether the element between two tokens holds main text, though words name it otherwise."""
        if bisect_right(self.marks, start) < bisect_right(self.marks, end):
            return True
        if self.marks and words & READERS_WORDS:  # a discussion may be longer than what it is about
            return False
        return 2 * (self.before[end + 1] - self.before[start + 1]) > self.length

    def mostly_links(self, start: int, end: int) -> bool:
        return self.linked[end + 1] - self.linked[start + 1] >= self.before[end + 1] - self.before[start + 1]


def _closings(tokens: list[re.Match]) -> dict[int, int]:
    """Index of the token that ends each element; an element that nothing ends is missing."""
    ends, open_ = {}, {}
    for k, token in enumerate(tokens):
        if not (tag := (token["tag"] or "").lower()) or tag in _VOID:
            continue
        held = open_.setdefault(tag, [])
        if tag in _OPEN_ENDED and held or token["close"] and held:
            ends[held.pop()] = k
        if not token["close"]:
            held.append(k)
    return ends


def page_lines(page: str) -> list[tuple[str, int, int, bool]]:
    """(text, article, own, heading) per line with text.

    article numbers the <article> or <main> around it, 0 for none; own is the
    length of the text outside links, 0 if that has no letter or digit; heading
    is True in an <h1>.
    """
    tokens = list(_TOKEN.finditer(page))
    ends = _closings(tokens)
    content = _Content(page, tokens, ends)
    lines: list[tuple[str, int, int, bool]] = []
    parts: list[str] = []
    outside: list[str] = []
    link_end = heading_end = -1
    articles = [(0, len(tokens))]

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            own = text if len(outside) == len(parts) else "".join(outside).strip()
            lines.append((text, articles[-1][0], len(own) if re.search(r"[^\W_]", own) else 0, k <= heading_end))
        parts.clear()
        outside.clear()

    def add(text: str) -> None:
        parts.append(text)
        if k > link_end:
            outside.append(text)

    at = k = 0
    while k < len(tokens):
        token = tokens[k]
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag and tag not in INLINE:
            end_line()
        if tag == "br":
            add(" ")
        if tag == "a" and not token["close"]:
            link_end = ends.get(k, k)
        if tag == "h1" and not token["close"]:
            heading_end = ends.get(k, k)
        while k >= articles[-1][1]:
            articles.pop()
        if tag and not token["close"]:
            words = _chrome_words(tag, token["attrs"], len(articles) > 1) if k in ends else None
            if words and len(articles) > 1 and tag not in CHROME_TAGS and tag != "article" and not (
                    _surely_chrome(token["attrs"]) or content.mostly_links(k, ends[k])):
                words = None
            if words and (tag == "article" or not content.within(k, ends[k], words)):
                end_line()
                k = ends[k]
                at = tokens[k].end() if tokens[k]["close"] else tokens[k].start()
                if not tokens[k]["close"]:
                    continue
            elif tag in ("article", "main"):
                articles.append((k + 1, ends.get(k, len(tokens))))
        k += 1
    add(page[at:])
    end_line()
    return lines


def _text_span(length: np.ndarray, heading: np.ndarray) -> slice:
    """The lines from the first to the last region between a surge and a dive that is main text."""
    sums = np.convolve(length, np.ones(WINDOW, dtype=int))[WINDOW // 2 :][: len(length)]
    edges = np.diff(np.r_[0, sums > 0, 0])
    surges, dives = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    main = np.maximum.reduceat(sums, surges) > sums.mean()
    peak = sums.argmax()
    main[np.searchsorted(surges, peak, side="right") - 1] = True
    start, end = surges[main][0], dives[main][-1]
    inside = start + np.flatnonzero(length[start:end])
    titles = np.flatnonzero(heading[: peak + 1])
    return slice(min([inside[0], *titles[-1:]]), inside[-1] + 1)


def main_text(page: str | None) -> str:
    """Main text of a page: its blocks joined by line feeds; empty for a null page."""
    lines = page_lines(page or "")
    if not lines:
        return ""
    _, article, length, heading = (np.array(x) for x in zip(*lines))
    if not length.any():  # nothing but links
        length = np.array([len(line[0]) for line in lines])
    inside = np.flatnonzero(article)
    if not length[inside].any():
        inside = np.arange(len(lines))
    kept = np.zeros(len(lines), dtype=bool)
    kept[inside[_text_span(length[inside], heading[inside])]] = True
    kept |= (article > 0) & np.isin(article, article[kept])
    return "\n".join(line[0] for line, keep in zip(lines, kept) if keep)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """The rows of pages with the html column replaced by its main text and n_chars, its length.

    A null or empty page, or one without text outside menus and the like, has
    an empty text. Columns named text_column or n_chars are replaced; the
    others stay as they are, repeated rows included.
    """
    others = [c for c in pages.columns if c not in (html_column, text_column, "n_chars")]
    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.col(html_column).alias("__html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("__html")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=[*others, text_column, "n_chars"])

    schema = rows.drop("__html").schema.add(text_column, "string").add("n_chars", "long")
    return rows.mapInArrow(extract, schema)
