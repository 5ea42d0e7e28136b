"""Main text of web pages, by composite text density.

Every element of a page gets a density: its characters, less those of links, per tag.  The element
whose children have the largest sum of densities is the core of the article.  On the way from it to
the page's body, the highest element that is still as dense as the body as a whole is taken, so that
headings and short paragraphs beside the core stay in.  Elements that are marked as something other
than article text are left out beforehand, unless the article itself lies in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from streamkeel.llm.words import passes

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
OTHER_TAGS = frozenset(
    "audio button canvas datalist head iframe math noembed noframes noscript object script select style svg "
    "template textarea title video".split())
#: Elements that hold other parts of a page, but can also be wrapped around all of it.
OTHER_PARTS = frozenset("aside dialog footer form header menu nav".split())
#: Words in an element's class, id or role that mark it as something else.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer form header masthead menu nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted promotion related search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Elements that no mark removes.
FRAME = frozenset("html body main article".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one: those they end, and those beyond which they don't look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH_LIMITS = frozenset("article aside body button caption div main object section table td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WORDS = re.compile(r"[a-z]+")
#: A whole class or id that names reader comments; they are never part of an article.
COMMENTS = re.compile(r"(?:(?:user|reader)[-_]?)?comments?(?:[-_]?(?:area|block|body|content|item|list|section|text|thread|wrapper|\d+))?|commentary-list|disqus_thread")


class PageTree(HTMLParser):
    """Elements in page order: parents, own characters, own link characters, and last descendants."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.lasts = ["html"], [0], [0]
        self.chars, self.links, self.inline = [0], [0], [0]
        #: Each marked element is a part of its own within another; part 0 is the page.
        self.outer = [0]
        self.stack = [(0, "html", 0)]
        #: Depths in the stack of the open elements of each tag, and of all that are blocks.
        self.depths: dict[str, list[int]] = {}
        self.blocks = [0]
        self.skipped, self.linked = 0, 0
        #: Element, text or None for the end of a block, part, and whether it belongs to a link.
        self.texts: list[tuple[int, str | None, int, bool]] = []
        #: Elements made for the article, with the part they lie in.
        self.frames: list[tuple[int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html" or tag == "body" and self.depths.get("body"):
            return
        if tag not in INLINE:
            self.texts.append((self.stack[-1][0], None, 0, False))
            ends, limits = CLOSES.get(tag, ({"p"}, PARAGRAPH_LIMITS))
            depth = self.innermost(ends)
            if depth and depth > self.innermost(limits - ends):
                self.end(depth)
        if tag in VOID:
            self.inline[self.stack[-1][0]] += 1
            return
        if tag in INLINE:
            # inline elements count as tags of the block they stand in
            node = self.stack[-1][0]
            self.inline[node] += 1
        else:
            node = len(self.tags)
            self.tags.append(tag)
            self.parents.append(self.stack[-1][0])
            for values in (self.chars, self.links, self.inline):
                values.append(0)
            self.lasts.append(node)
        part = self.stack[-1][2]
        self.linked += tag == "a"
        if self.skipped or tag in OTHER_TAGS or any(
                name in ("class", "id") and value and any(map(COMMENTS.fullmatch, value.lower().split())) for name, value in attrs):
            self.skipped += 1
        else:
            marked = any(
                name in ("class", "id", "role") and value and not OTHER_WORDS.isdisjoint(WORDS.findall(value.lower()))
                for name, value in attrs)
            if tag not in FRAME and (marked or tag in OTHER_PARTS):
                self.outer.append(part)
                part = len(self.outer) - 1
            elif tag == "main" or (tag == "article" and not marked):
                self.frames.append((node, part))
        self.depths.setdefault(tag, []).append(len(self.stack))
        if tag not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append((node, tag, part))

    def innermost(self, tags: frozenset[str] | set[str]) -> int:
        """Depth of the innermost open element with one of the tags, or 0."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def end(self, depth: int) -> None:
        """End the element at ``depth`` of the stack and all within it."""
        last = len(self.tags) - 1
        while len(self.stack) > depth:
            node, tag, _ = self.stack.pop()
            self.depths[tag].pop()
            if tag not in INLINE:
                self.blocks.pop()
                self.lasts[node] = last
                self.texts.append((node, None, 0, False))
            self.linked -= tag == "a"
            self.skipped = max(0, self.skipped - 1)

    def handle_endtag(self, tag: str) -> None:
        depth = self.innermost({tag})
        if depth and (tag not in INLINE or depth > self.blocks[-1]):
            self.end(depth)

    def handle_data(self, data: str) -> None:
        if self.skipped:
            return
        node, _, part = self.stack[-1]
        self.texts.append((node, data, part, self.linked > 0))

    def article_parts(self) -> set[int]:
        """The part that holds the article, and those around it.

        The article is looked for in the largest article element, of those in the main element if
        there are any, then in the main element, then in the whole page.  It lies in a marked part if
        that has more than half of the text outside links; parts marked within it don't count for it.
        """
        own = [(node, part, len(text) - text.count(" ")) for node, text, part, linked in self.texts if text and not linked]

        sizes = [0] * len(self.tags)
        for node, _, n in own:
            sizes[node] += n
        before = [0, *accumulate(sizes)]

        def size(frame: tuple[int, int]) -> int:
            return before[self.lasts[frame[0]] + 1] - before[frame[0]]

        mains = [f for f in self.frames if self.tags[f[0]] == "main"]
        articles = [f for f in self.frames if self.tags[f[0]] == "article"]
        within = [f for f in articles if any(m[0] < f[0] <= self.lasts[m[0]] for m in mains)]
        top, part = max(within or mains or articles or [(0, 0)], key=size)
        held: dict[int, int] = {}
        for node, other, n in own:
            if top <= node <= self.lasts[top]:
                held[other] = held.get(other, 0) + n
        most = max(held, key=held.__getitem__, default=part)
        if 2 * held.get(most, 0) > sum(held.values()):
            part = most
        parts = {0}
        while part:
            parts.add(part)
            part = self.outer[part]
        return parts

    def main_text(self) -> str:
        self.end(1)
        self.lasts[0] = len(self.tags) - 1
        count = len(self.tags)
        parts = self.article_parts() if len(self.outer) > 1 else {0}
        self.texts = [t for t in self.texts if t[2] in parts]
        for node, text, _, linked in self.texts:
            size = len(text) - text.count(" ") if text else 0
            self.chars[node] += size
            self.links[node] += size * linked
        chars, links, tags = self.chars[:], self.links[:], [n + 1 for n in self.inline]
        density, sums = [0.0] * count, [0.0] * count
        for node in range(count - 1, -1, -1):
            density[node] = (chars[node] - links[node]) / tags[node]
            # a block's own text counts like that of a child
            sums[node] += (self.chars[node] - self.links[node]) / (self.inline[node] + 1)
            if node:
                parent = self.parents[node]
                chars[parent] += chars[node]
                links[parent] += links[node]
                tags[parent] += tags[node]
                sums[parent] += density[node]
        body = self.tags.index("body") if "body" in self.tags else 0
        if not chars[body]:
            body = 0
        core = max(range(body, self.lasts[body] + 1), key=lambda node: (sums[node], node))
        top = node = core
        while node != body:
            node = self.parents[node]
            if node != body and (density[node] >= density[body] or self.tags[node] in FRAME):
                top = node
        tops = {top}
        if top != body and self.parents[top] == body and not self.frames:
            # An article without an element of its own: its headings and other parts stand beside the core.
            tops |= {node for node in range(body + 1, self.lasts[body] + 1) if self.parents[node] == body and chars[node] > 2 * links[node]
                     and (self.tags[node] in HEADINGS or density[node] >= density[body])}
        chosen = [False] * count
        for node in range(count):
            chosen[node] = node in tops or node > 0 and chosen[self.parents[node]]
        blocks, now = [], []
        for node, text, _, _ in self.texts:
            if chosen[node]:
                if text is None:
                    blocks.append("".join(now))
                    now = []
                else:
                    now.append(text)
        blocks.append("".join(now))
        return " ".join(" ".join(blocks).split())


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order, joined by one space."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.close()
    return page.main_text()


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns page_id, url
    and text for each row.  A null or empty page, or one without article text, has an empty text;
    repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch, "html"):
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id").cast(pa.int64()), part.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
