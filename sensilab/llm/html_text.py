"""Main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them to the elements around it, discounted by
the share of link text. The element with the most points, widened to the article or main element around it, and its
siblings that read like text are the article."""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.session import table

TAG = re.compile(r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S)
#: Elements whose content is not markup; it goes up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "select", "object", "canvas", "xmp"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span "
             "strike strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and names of classes, ids and roles that hold menus, notices, adverts, forms and comments.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|header|login|masthead|"
                   r"menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|popup|promo\w*|related|"
                   r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|taboola|toolbar|widget)(?:$|[\s_-])"
                   r"|(?:^|\s)(?:site[_-]?)?search(?:[_-]?(?:form|box|bar))?(?:$|\s)", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: A start tag ends these open elements, as their end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}


class _Page:
    """Elements of a page as parallel lists, and its blocks of text in order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.names = ["body"], [-1], [""]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters inside links
        self._words: list[str] = []
        self._linked = 0
        self._read(html)
        self.aside = self._frame()

    def _end_block(self, element: int) -> None:
        text = " ".join("".join(self._words).split())
        if text:
            self.blocks.append((element, text, min(self._linked, len(text))))
        self._words, self._linked = [], 0

    def _text(self, raw: str, in_link: bool) -> None:
        if raw:
            text = unescape(raw)
            self._words.append(text)
            self._linked += len(text) if in_link else 0

    def _read(self, html: str) -> None:
        stack, in_link, at = [0], False, 0
        while found := TAG.search(html, at):
            self._text(html[at:found.start()], in_link)
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if tag in RAW and not found[1]:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                if not found[3].endswith("/"):
                    at = end.end() if end else len(html)
                continue
            if tag == "a":
                in_link = not found[1]
            if tag == "br":
                self._words.append(" ")
            if tag in INLINE or tag == "br":
                continue
            self._end_block(stack[-1])
            names = [self.tags[i] for i in stack]
            if found[1]:
                if tag in names[1:]:
                    del stack[len(names) - 1 - names[::-1].index(tag):]
                    in_link = False
                continue
            if tag in VOID:
                continue
            if names[-1] == "p" or names[-1] in CLOSES.get(tag, ()):
                stack.pop()
            if tag in ("html", "body"):
                continue
            self.tags.append(tag)
            self.parents.append(stack[-1])
            self.names.append(" ".join(m.strip("\"'") for m in NAMED.findall(found[3])) if found[3] else "")
            stack.append(len(self.tags) - 1)
        self._text(html[at:], in_link)
        self._end_block(stack[-1])

    def _frame(self) -> list[bool]:
        """Which elements belong to the frame around the article, by their tags and names.

        Names may speak of what an element stands beside, as 'has-sidebar' does. So an element isn't given up for its name if
        it holds the page's first article or main element or, on a page without one, nearly all text. Comments are given up if that
        article is but one of them."""
        framed = self._below([tag in ASIDE for tag in self.tags])
        size = self._sizes(framed)
        comments = [bool(name and COMMENTS.search(name)) for name in self.names]
        discussed = self._below([*comments])
        first = up = next((k for k, tag in enumerate(self.tags) if tag in ("article", "main") and not framed[k]
                           and (not discussed[k] or 2 * size[k] > size[0])), 0)
        holds_article = {first}
        while up > 0:
            up = self.parents[up]
            holds_article.add(up)
        framed = self._below([f or c and k not in holds_article for k, (f, c) in enumerate(zip(framed, comments))])
        size = self._sizes(framed)
        return self._below([f or bool(name and tag not in ("article", "main") and NAMES.search(name)) and k not in holds_article
                            and (first > 0 or size[k] <= 0.9 * size[0])
                            for k, (f, tag, name) in enumerate(zip(framed, self.tags, self.names))])

    def _below(self, marked: list[bool]) -> list[bool]:
        """Mark the elements inside marked ones, too."""
        for k, parent in enumerate(self.parents):
            marked[k] = marked[k] or parent >= 0 and marked[parent]
        return marked

    def _sizes(self, left_out: list[bool]) -> list[int]:
        """Characters inside each element, without those of the elements ``left_out``."""
        size = [0] * len(self.tags)
        for element, text, _ in self.blocks:
            while element >= 0 and not left_out[element]:
                size[element] += len(text)
                element = self.parents[element]
        return size

    def inside(self, element: int, container: int) -> bool:
        while element > container:
            element = self.parents[element]
        return element == container


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by one space. Empty if there is none."""
    page = _Page(html or "")
    blocks = [b for b in page.blocks if not page.aside[b[0]]]
    points = [0.0] * len(page.tags)
    length, linked = [0] * len(page.tags), [0] * len(page.tags)
    for element, text, links in blocks:
        up = element
        while up >= 0:
            length[up] += len(text)
            linked[up] += links
            up = page.parents[up]
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        up = page.parents[element] if page.tags[element] in ("p", "pre", "blockquote", "li", "td") or page.tags[element][:1] == "h" and len(page.tags[element]) == 2 else element
        share = 1.0
        while up >= 0 and share > 0.1:
            points[up] += worth * share
            up, share = page.parents[up], share / 2
    density = [b / a if a else 1.0 for a, b in zip(length, linked)]
    points = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(len(points)), key=points.__getitem__)
    if points[best] <= 0:
        return ""
    around = best
    while around > 0 and page.tags[around] not in ("article", "main"):
        around = page.parents[around]
    best = around if around > 0 else best
    last = {element: text for element, text, _ in blocks}

    def reads_like_text(k: int) -> bool:
        """A part beside the article: a paragraph, a heading, or an introduction before it in full sentences."""
        return length[k] > 0 and (page.tags[k] in ("p", "section") or re.fullmatch("h[1-6]", page.tags[k]) is not None
                                  or k < best and any(page.inside(e, k) and t[-1] in ".!?:\u2026" for e, t in last.items()))

    near = {best} | {k for k, parent in enumerate(page.parents) if parent == page.parents[best] and parent >= 0 and density[k] < 0.25
                     and (points[k] >= 0.2 * points[best] or reads_like_text(k))}
    # Outside an article or main element, items made of links are taken for menus.
    kept = [text for element, text, links in blocks if any(page.inside(element, k) for k in near)
            and (around > 0 or links < 0.5 * len(text) or page.tags[element] not in ("li", "td", "div"))]
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``. A null page has an empty text; an existing ``text`` is replaced."""

    @F.pandas_udf("string")
    def of(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return pages.withColumn("text", of("html")).drop("html")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(table(spark, table_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))
