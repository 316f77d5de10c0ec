"""Extract the main text of web pages by composite text density.

Every element of a page gets its characters per tag, lowered for text and
tags inside links. The element whose children have the largest sum of
densities holds the article; the lowest density on the path from it to the
body is the threshold that tells further content from clutter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-zA-Z][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Elements whose content is text to the parser, up to their end tag.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template"}
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: An opening tag ends the open elements of its entry, up to the nearest of the stops.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})} | {
    t: ({"td", "th", *({"tr"} if t == "tr" else ())}, {"table"}) for t in ("td", "th", "tr")
}
_CONTENT = {"article", "main"}
#: Elements, and words in their class, id or role, that mark what is not the article.
_CLUTTER = set("nav header footer aside form script style title textarea noscript iframe template svg button select dialog head menu".split())
_CLUTTER_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentform commentlist comments complementary consent contentinfo cookie cookies "
    "disclaimer disqus footer giscus header menu nav navbar navigation newsletter notice notices popup promo related replies reply respond search share "
    "sidebar social sponsor sponsored subscribe utterances widget".split()
)
#: What a reader never sees as text of the page.
_HIDDEN = set("head iframe noscript script select style svg template textarea title".split())
#: Those of the words that name what others than the page's author wrote, however long it is.
_FOREIGN_WORDS = set(
    "ad ads advert adverts advertisement comment commentform commentlist comments consent cookie cookies disclaimer disqus giscus newsletter "
    "notice notices popup replies reply respond sponsor sponsored subscribe utterances".split()
)
#: Those that also an article element can only bear when it is a reader's.
_READER_WORDS = set("comment commentform commentlist comments disqus giscus replies reply respond utterances".split())
#: Words that make a class name a setting of the layout, as in ``with-sidebar`` or ``comments-open``.
_LAYOUT_WORDS = set("closed enabled has no open with without".split())


#: How the class names begin that tell an article's topic, as in ``category-social-media``.
_TOPICS = ("category-", "tag-")


def _clutter_words(attributes: str) -> frozenset[str]:
    """The words in an element's class, id and role that mark it as clutter."""
    names = " ".join(n[1] or n[2] or n[3] or "" for n in _NAMES.finditer(attributes)).lower().split()
    found = (set(_WORD.findall(n)) for n in names if not n.startswith(_TOPICS))
    return frozenset().union(*(words & _CLUTTER_WORDS for words in found if not words & _LAYOUT_WORDS))


class Page:
    """A page's elements in page order, with the running text between them.

    Element 0 is the page itself. ``stream`` holds (element, text) pairs, and
    (element, None) where a block begins or ends.
    """

    def __init__(self, html: str):
        self.tag, self.parent, self.named = ["body"], [0], [frozenset()]
        self.stream: list[tuple[int, str | None]] = []
        self.open: dict[str, list[int]] = {}  # where in the stack each tag's open elements lie
        stack, at = [0], 0
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self.stream.append((stack[-1], html[at : found.start()]))
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            if tag in _BLOCKS:
                self.stream.append((stack[-1], None))
            elif tag in ("br", "td", "th"):
                self.stream.append((stack[-1], " "))
            if found[1]:
                self._end(stack, {tag}, ())
                continue
            if tag in ("html", "body"):
                continue
            if tag in _BLOCKS:
                self._end(stack, {"p"}, {"table", "td", "th", "button"})
            if tag in _ENDS:
                self._end(stack, *_ENDS[tag])
            self.tag.append(tag)
            self.parent.append(stack[-1])
            self.named.append(_clutter_words(found[3]) if found[3] else frozenset())
            if tag in _RAW:
                end = re.compile(f"</{tag}\\b", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            if tag in _RAW or tag not in _EMPTY and not found[3].endswith("/"):
                self.open.setdefault(tag, []).append(len(stack))
                stack.append(len(self.tag) - 1)
        if at < len(html):
            self.stream.append((stack[-1], html[at:]))
        self._mark_clutter()

    def _end(self, stack: list[int], ended: Iterable[str], stops: Iterable[str]) -> None:
        """End the innermost open element of the ``ended`` tags with all in it, unless one of the ``stops`` lies in it."""
        depth, stop = (max((self.open[t][-1] for t in tags if self.open.get(t)), default=0) for tags in (ended, stops))
        if depth > stop:
            for i in stack[depth:]:
                self.open[self.tag[i]].pop()
            del stack[depth:]

    def _mark_clutter(self) -> None:
        """Clutter is what its tag or a name marks so, unless it is or encloses the main content, and all that lies in clutter."""
        n = len(self.tag)
        in_article = [False] * n
        for i in range(1, n):
            in_article[i] = self.tag[i] == "article" or in_article[self.parent[i]]
            if in_article[i]:
                self.named[i] -= {"header"}  # an article's own header holds its headline
        marked = [bool(self.named[i]) or self.tag[i] in _CLUTTER and not (self.tag[i] == "header" and in_article[i]) for i in range(n)]
        main = self._main_content(marked) if any(marked) else set()
        for i in range(n - 1, 0, -1):
            if i in main:
                main.add(self.parent[i])
        self.clutter = [False] * n
        for i in range(1, n):
            self.clutter[i] = self.clutter[self.parent[i]] or marked[i] and i not in main

    def _main_content(self, marked: list[bool]) -> set[int]:
        """The elements with most of the text outside links, each text counted for the nearest part of the page around it.

        Parts are articles and marked elements; those marked by the same words
        count together. Where the author has an article or main element with
        text, only articles and what lies in main can be the main content, and
        a reader's article only where there is nothing else.
        """
        n = len(self.tag)
        part, in_link, in_main, foreign = [0] * n, [False] * n, [False] * n, [False] * n
        for i in range(1, n):
            up, article = self.parent[i], self.tag[i] in _CONTENT
            part[i] = i if marked[i] or article else part[up]
            in_link[i] = self.tag[i] == "a" or in_link[up]
            in_main[i] = self.tag[i] == "main" or in_main[up] and self.tag[up] != "article"
            foreign[i] = foreign[up] or bool(self.named[i] & (_READER_WORDS if article else _FOREIGN_WORDS))
        sizes: dict[int, int] = {}
        for i, text in self.stream:
            if text and not in_link[i] and not text.isspace():
                sizes[part[i]] = sizes.get(part[i], 0) + len(text) - text.count(" ")
        able = [i for i in sorted(sizes) if self.tag[i] == "form" or self.tag[i] not in _CLUTTER]
        own = [i for i in able if not foreign[i]]
        if any(self.tag[i] in _CONTENT for i in own):
            own = [i for i in own if self.tag[i] in _CONTENT or in_main[i]]
        alike: dict[object, list[int]] = {}
        for i in own or [i for i in able if self.tag[i] in _CONTENT]:
            alike.setdefault(i if self.tag[i] in _CONTENT or not i else (self.tag[i] == "form", self.named[i]), []).append(i)
        return set(max(alike.values(), key=lambda group: sum(sizes[i] for i in group), default=[]))

    def _tallies(self, left_out: list[bool]) -> list[list[int]]:
        """For each element its characters, those in links, its tags and its links."""
        n, in_link = len(self.tag), self.in_link
        chars, linked, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
        for i, text in self.stream:
            if text and not left_out[i]:
                size = len(text) - text.count(" ")
                chars[i] += size
                linked[i] += size * in_link[i]
        for i in range(n - 1, 0, -1):
            if not left_out[i]:
                up = self.parent[i]
                chars[up] += chars[i]
                linked[up] += linked[i]
                tags[up] += tags[i] + 1
                links[up] += links[i] + in_link[i]
        return [chars, linked, tags, links]

    def densities(self) -> tuple[list[float], list[float], list[float]]:
        """Each element's composite text density, the sum of its children's, and its density with all clutter that a reader sees."""
        n = len(self.tag)
        self.in_link, hidden = [False] * n, [False] * n
        for i in range(1, n):
            self.in_link[i] = self.tag[i] == "a" or self.in_link[self.parent[i]]
            hidden[i] = self.tag[i] in _HIDDEN or hidden[self.parent[i]]
        seen, kept = self._tallies(hidden), self._tallies(self.clutter)
        self.link_share = seen[1][0] / max(1, seen[0][0])
        density, seen_density = ([self._density(*t) if t[0] else 0.0 for t in zip(*tallies)] for tallies in (kept, seen))
        total = [0.0] * n
        for i in range(n - 1, -1, -1):
            total[i] = total[i] or density[i]
            if i:
                total[self.parent[i]] += density[i]
        return density, total, seen_density

    def _density(self, chars: int, linked: int, tags: int, links: int) -> float:
        tags = max(1, tags)
        base = log(chars * linked / max(1, chars - linked) + self.link_share * chars + e)
        unlinked = chars * tags / (max(1, linked) * max(1, links))
        return chars / tags * max(0.0, log(unlinked) / log(base) if base > 1.0001 else log(unlinked) / 1e-4)

    def content(self) -> tuple[set[int], set[int]]:
        """The elements that hold the article, each with all below it, and the places in ``stream`` of further text.

        On the path from the densest element to the body, every other element
        and every run of text that reaches the threshold is content. Articles
        are kept whole: the one around the densest element with its short
        parts, such as the headline, and those beside it that are not link lists.
        """
        density, total, seen = self.densities()
        best = max(range(len(total)), key=lambda i: (total[i], -i))
        path = [best]
        while path[-1]:
            path.append(self.parent[path[-1]])
        threshold = min(min(density[i], seen[i]) for i in path)
        chosen, on_path = {best}, set(path)
        around = next((i for i in path if self.tag[i] in _CONTENT), None)
        if around is not None:
            chosen.add(around)
        if threshold > 0:
            chosen.update(i for i in range(1, len(self.tag)) if self.parent[i] in on_path and i not in on_path and density[i] >= threshold)
        if around is not None and self.tag[around] == "article":
            text = {i: [0, 0] for i in range(1, len(self.tag)) if self.tag[i] == "article" and self.parent[i] == self.parent[around]}
            holder = list(range(len(self.tag)))
            for i in range(1, len(self.tag)):
                holder[i] = i if i in text else holder[self.parent[i]]
            for i, part in self.stream:
                if part and holder[i] in text:
                    text[holder[i]][self.in_link[i]] += len(part) - part.count(" ")
            chosen.update(i for i, (plain, linked) in text.items() if plain > linked)
        return chosen, self._dense_runs(on_path, threshold) if threshold > 0 and best else set()

    def _dense_runs(self, path: set[int], threshold: float) -> set[int]:
        """Where ``stream`` has text that stands directly in a block of the path, in runs that reach the threshold.

        A run goes from one block's border to the next, over inline elements.
        """
        block = list(range(len(self.tag)))
        for i in range(1, len(self.tag)):
            block[i] = i if self.tag[i] in _BLOCKS or self.tag[i] in ("td", "th") else block[self.parent[i]]
        found, run = set(), {}
        for at, (i, text) in enumerate([*self.stream, (0, None)]):
            if text is not None:
                if block[i] in path and not self.clutter[i]:
                    run.setdefault(block[i], []).append(at)
                continue
            for holder, places in run.items():
                sizes = [(j, len(t) - t.count(" ")) for j, t in (self.stream[p] for p in places)]
                inline = {j for j, _ in sizes if j != holder and j not in path}
                chars, linked = sum(size for _, size in sizes), sum(size for j, size in sizes if self.in_link[j])
                if chars and self._density(chars, linked, len(inline), sum(self.in_link[j] for j in inline)) >= threshold:
                    found.update(places)
            run = {}
        return found

    def text(self) -> str:
        """The article's blocks, each with single spaces, joined by empty lines."""
        inside = [False] * len(self.tag)
        chosen, places = self.content()
        for i in range(len(self.tag)):
            inside[i] = i in chosen or i > 0 and inside[self.parent[i]]
        blocks: list[list[str]] = [[]]
        for at, (i, text) in enumerate(self.stream):
            if text is None:
                blocks.append([])
            elif (inside[i] or at in places) and not self.clutter[i]:
                blocks[-1].append(unescape(text))
        return "\n\n".join(b for b in (" ".join("".join(parts).split()) for parts in blocks if parts) if b)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and its length n_chars.

    A null or empty page, and one that holds nothing but clutter, has the empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(h).text() if h else "" for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
