"""Main text of web pages, found where most pages of a host keep theirs.

1. On each page, the parts that are never content (menus, forms, adverts, comments and the like)
   are left out, unless they are or hold the page's main part.  The deepest container that still
   holds nine tenths of the rest shows where the article is.  The page's candidate is the whole
   article around it, with title, introduction and last sections: the element article or main
   where present, and the outermost container that adds more text than links.  Its path of tags
   and classes is generalised: digits are dropped.
2. Each page of a host votes for its path.  Votes are counted in Spark, so one host may hold most
   pages.  The ``LAYOUTS`` paths with the most votes win; ties go to more text, then to the first by name.
3. Every page is read again by its host's first winning path.  A site has several layouts, so a later
   one, or else the page's own candidate, is used where it holds more than twice as much text.

Text comes in blocks (headings, paragraphs, list items and so on) joined by line breaks, with
white space inside a block turned into one space and character references decoded.

Null and empty pages give an empty text.  Pages with a null URL form a host of their own.  Markup
that is cut off or never closed is read as far as it goes.  Extra columns pass through; ``text``
is replaced.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import stored
from quarry.llm.text import blocks

SHARE = 0.9
LAYOUTS = 3  # winning paths of a host

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_CONTAINERS = set("html body main article section div form td".split())
_BLOCKS = _CONTAINERS | set(
    "address blockquote caption center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li nav aside ol p pre summary table tbody tfoot th thead tr ul".split()
)
_MAIN = ("article", "main")
_NEVER = set("nav header footer aside form button dialog menu head".split())
# Whole classes, ids and roles that mark a part as no content; digits at their end don't count.
_NEVER_NAMED = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary contentinfo cookie "
    "cookies copyright disclaimer footer header menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper cookie-banner cookie-bar cookie-consent cookie-notice footer-widgets "
    "main-menu main-nav main-navigation nav-bar nav-links nav-menu newsletter-signup page-footer post-navigation "
    "primary-menu primary-nav related-articles related-posts search-box search-form share-bar share-buttons share-links "
    "sidebar-left sidebar-primary sidebar-right sidebar-secondary site-footer site-header site-nav site-navigation "
    "social-icons social-links social-media social-share top-bar top-menu top-nav widget-area".split()
)
_COMMENTS = set("comment comments comment-form comment-list comment-section commentlist comments-area comments-section".split())
_MARKED, _COMMENT, _UNSEEN = 1, 2, 3  # why an element is no content


class Page:
    """Text blocks of a page, each with the containers it lies in, outermost first."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, tuple[int, ...]]] = []
        self.paths: list[str] = []  # by element; only containers have one
        self._tags: list[str] = []
        self._marks: list[int] = []
        self._above: list[int] = []
        self._plain: list[int] = []  # by block: characters outside links
        found: list[tuple[str, int, int]] = []  # text, innermost element, characters outside links
        open_tags: list[tuple[str, int]] = []  # tag, innermost element
        parts: list[str] = []
        linked = at = 0
        in_link = False

        def close_block() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                found.append((text, open_tags[-1][1] if open_tags else -1, max(len(text) - linked, 0)))
            linked = 0

        for markup in _MARKUP.finditer(source):
            parts.append(source[at : markup.start()])
            linked += (markup.start() - at) * in_link
            at = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag == "br":
                parts.append(" ")
            if tag in _BLOCKS:
                close_block()
            if not tag or tag in _VOID:
                continue
            if tag == "a":
                in_link = not markup["end"]
            if markup["end"]:
                if any(t == tag for t, _ in open_tags):
                    while open_tags.pop()[0] != tag:
                        pass
                continue
            if tag in _BLOCKS:  # a paragraph ends where another block begins, with all that is open in it
                last = max((i for i, (t, _) in enumerate(open_tags) if t in _BLOCKS), default=-1)
                if last >= 0 and open_tags[last][0] == "p":
                    del open_tags[last:]
            self._open(open_tags, tag, markup["attributes"])
        parts.append(source[at:])
        linked += (len(source) - at) * in_link
        close_block()
        self._keep_content(found)

    def _open(self, open_tags: list, tag: str, attributes: str) -> None:
        above = open_tags[-1][1] if open_tags else -1
        named = [(k.lower(), a or b or c) for k, a, b, c in _NAMES.findall(attributes)] if attributes else []
        names = {w.replace("_", "-").rstrip("-0123456789") for _, value in named for w in value.lower().split()}
        heads_article = any(t in _MAIN for t, _ in open_tags)  # there a header holds the title
        mark = 0
        if tag in ("html", "body"):
            pass
        elif attributes and _HIDDEN.search(attributes):
            mark = _UNSEEN
        elif names & _COMMENTS:
            mark = _COMMENT
        elif ({tag} & _NEVER | names & _NEVER_NAMED) - ({"header"} if heads_article else set()):
            mark = _MARKED
        if mark or tag in _CONTAINERS:
            path = ""
            if tag in _CONTAINERS:
                classes = next((re.sub(r"\d+", "", v.lower()).split() for k, v in named if k == "class"), [])
                outer = next((self.paths[e] for e in self._around(above) if self.paths[e]), "")
                path = f"{outer}/{'.'.join([tag, *sorted(classes)])}"
            self.paths.append(path)
            self._tags.append("main" if ("role", "main") in named else tag)
            self._marks.append(mark)
            self._above.append(above)
            above = len(self.paths) - 1
        open_tags.append((tag, above))

    def _around(self, element: int) -> Iterator[int]:
        """The element and all that it lies in, innermost first."""
        while element >= 0:
            yield element
            element = self._above[element]

    def _keep_content(self, found: list[tuple[str, int, int]]) -> None:
        """Fill ``blocks`` with what lies in no marked element; the page's main part is never one."""
        marks = self._marks
        if any(marks):
            size: dict[int, int] = defaultdict(int)  # characters outside links; -1 is the whole page
            for _, element, plain in found:
                around = [*self._around(element), -1]
                if not any(marks[e] == _UNSEEN for e in around[:-1]):
                    for e in around:
                        size[e] += plain
            mains = [
                e
                for e, tag in enumerate(self._tags)
                if tag in _MAIN and size[e] and marks[e] < _COMMENT and not any(marks[o] for o in self._around(self._above[e]))
            ]
            main = min(mains, key=lambda e: (marks[e], self._tags[e] == "main", -size[e]), default=-1)
            if main >= 0:
                marks[main] = 0
            for e, mark in enumerate(marks):
                most = size[e] and size[e] >= SHARE * size[main] and (main < 0 or main in self._around(e))
                if most and (mark == _MARKED or mark == _COMMENT and self._tags[e] in _MAIN):
                    marks[e] = 0
        for text, element, plain in found:
            around = [*self._around(element)]
            if not any(marks[e] for e in around):
                self.blocks.append((text, tuple(e for e in reversed(around) if self.paths[e])))
                self._plain.append(plain)

    def _article(self, container: int) -> int:
        """The whole article around a container that holds most of it."""
        around = [e for e in self._around(container) if self.paths[e]]
        article, main = (max((i for i, e in enumerate(around) if self._tags[e] == tag), default=-1) for tag in _MAIN)
        if article < 0 <= main or 0 <= main < article:
            return around[main]
        if article >= 0:  # the title may stand above it in main, but not outside of that
            container, around = around[article], around[article : max(article, main) + 1]
        size: dict[int, int] = defaultdict(int)
        plain: dict[int, int] = defaultdict(int)
        for (text, containers), n in zip(self.blocks, self._plain):
            for c in containers:
                size[c] += len(text)
                plain[c] += n
        for outer in around[1:]:
            added = size[outer] - size[container]
            if added and 2 * (plain[outer] - plain[container]) <= added:
                break
            if added:
                container = outer
        return container

    def candidate(self) -> tuple[str, int]:
        """The path of the article, found by the deepest container with most of the text, and the text's length."""
        held: dict[int, int] = defaultdict(int)
        for text, containers in self.blocks:
            for c in containers:
                held[c] += len(text)
        total = sum(len(text) for text, _ in self.blocks)
        able = [c for c, size in held.items() if size >= SHARE * total]
        best = max(able, key=lambda c: (self.paths[c].count("/"), -c), default=None)
        return ("", total) if best is None else (self.paths[self._article(best)], total)

    def _below(self, path: str) -> list[str]:
        """The blocks below a path; all of them if it is empty."""
        return [t for t, containers in self.blocks if not path or any(self.paths[c] == path for c in containers)]

    def text(self, paths: list[str]) -> str:
        """The text below the first of the host's paths, unless another, or the page's own candidate, holds far more."""
        chosen = [self._below(path) for path in paths]
        total = sum(len(t) for t, _ in self.blocks)
        if not chosen or 2 * sum(map(len, chosen[0])) < total:
            chosen.append(self._below(self.candidate()[0]))
        sizes = [sum(map(len, texts)) for texts in chosen]
        return "\n".join(next(texts for texts, size in zip(chosen, sizes) if 2 * size >= max(sizes)))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, paths): where most pages of each host keep their text, most votes first."""

    def vote(batches):
        for block in (b for batch in batches for b in blocks(batch, "html")):
            found = [Page(source or "").candidate() for source in block.column("html").to_pylist()]
            columns = [block.column("host"), pa.array([p for p, _ in found]), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "path", "size"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, size long").where("path <> ''")
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("n"), F.desc("size"), "path"))
    winners = votes.withColumn("place", place).where(f"place <= {LAYOUTS}").groupBy(F.col("host").alias("_host"))
    return winners.agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "path"))), lambda x: x["path"]).alias("_paths"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of every page, from columns url and html."""
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    pages = pages.drop("text").withColumn("_host", host)
    # The stored table has a known size, so Spark sends it to all tasks only if it is small.
    paths = stored(host_paths(pages.select(F.col("_host").alias("host"), "html")), "host-paths")
    joined = pages.join(paths, "_host", "left").drop("_host")

    def read(batches):
        for block in (b for batch in batches for b in blocks(batch, "html")):
            sources, chosen = block.column("html").to_pylist(), block.column("_paths").to_pylist()
            texts = [Page(source or "").text(paths or []) for source, paths in zip(sources, chosen)]
            yield block.drop_columns(["_paths"]).append_column("text", pa.array(texts, pa.string()))

    return joined.mapInArrow(read, joined.drop("_paths").withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_text(pages)
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
