"""Main text of web pages by the layout that a host's pages share.

Each page names the container that holds most of its running text, as a path
of tags and classes without numbers. The pages of a host vote, and every page
is then extracted from the container its host agreed on. A page whose own
article is short thus still gives the article and not a longer notice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfact.llm.common import staged, text_slices
from skyfact.sources.tables import read_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))
    |<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
ARTICLES = ("article", "main")
# Elements that begin and end a block of text.
BLOCKS = CONTAINERS - {"td"} | set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption hr address details summary caption thead tfoot".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article, and words in the class, id or
# role of others that are not.
ASIDES = set("head nav header footer aside form button select dialog menu".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs header footer "
    "sidebar aside widget comment comments reply replies discussion notice cookie cookies consent popup modal alert "
    "newsletter subscribe share sharing social related complementary contentinfo search".split()
)
# Long text in these is still no article.
DISCUSSIONS = {"comment", "comments", "reply", "replies", "discussion"}
# Elements beyond which a start tag ends nothing.
SCOPES = CONTAINERS | {"ul", "ol", "dl"}
# Open elements that a start tag ends.
ENDED_BY = {tag: ["p"] for tag in BLOCKS} | {"li": ["p", "li"], "dt": ["p", "dt", "dd"], "dd": ["p", "dt", "dd"], "tr": ["p", "td", "tr"], "td": ["td"]}
# Titles give these their ids, so only classes tell what they are.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "section"}
# Classes and roles, as a whole, of what is no part of the article around it.
INNER_ASIDES = set("ad ads advert advertisement sponsored promo newsletter subscribe share sharing social cookie cookies consent popup modal comments replies".split())
# Share of a page's running text that its main container must hold.
MOST_TEXT = 0.7


def _values(pattern: re.Pattern, attributes: str) -> list[str]:
    return [word for found in pattern.findall(attributes) for word in "".join(found).lower().split()]


def _named_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if "=" not in attributes or tag in ("html", "body", "main", "article"):
        return False
    if in_article:
        return not INNER_ASIDES.isdisjoint(_values(CLASS, attributes))
    return any(part in ASIDE_NAMES for name in _values(CLASS if tag in TITLED else NAMES, attributes) for part in re.split(r"[-_\d]+", name))


class Layout:
    """The containers of a page and its blocks of text, in order.

    Containers and asides by name are trees: lists in which each entry has the
    number of the one around it. Entry 0 stands for the page. So a page with
    thousands of unclosed elements takes time and memory in proportion.
    """

    def __init__(self, html: str):
        self.containers = [(0, "")]
        self.article = [0]  # innermost article or main element, itself included
        self.aside_at = [0]
        self.asides = [(0, False)]  # with whether it holds a discussion
        self.blocks: list[tuple[int, int, str]] = []  # container, aside, text
        self._read(html)
        self.blocks = self._kept()

    def _read(self, html: str) -> None:
        # Tag, container and aside of each open element; None within an element
        # that is an aside by its tag.
        open_tags: list[tuple[str, int, int | None]] = [("", 0, 0)]
        count: Counter = Counter()
        parts: list[str] = []
        place = 0

        def block() -> None:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                self.blocks.append((open_tags[-1][1], open_tags[-1][2] or 0, text))

        def close(tags: list[str], within: set[str] | None) -> None:
            """End the innermost open element of ``tags``, but none around an
            element of ``within``."""
            if any(count[tag] for tag in tags):
                for depth in range(len(open_tags) - 1, 0, -1):
                    if open_tags[depth][0] in tags:
                        count.subtract(tag for tag, *_ in open_tags[depth:])
                        del open_tags[depth:]
                        return
                    if within and open_tags[depth][0] in within:
                        return

        for markup in MARKUP.finditer(html):
            if place < markup.start() and open_tags[-1][2] is not None:
                parts.append(html[place : markup.start()])
            place = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("br", "td", "th"):
                parts.append(" ")
            if tag in BLOCKS or tag in ASIDES:
                block()
            if not tag or tag in VOID:
                continue
            if markup["end"]:
                close([tag], None)
                continue
            if tag in ENDED_BY:
                close(ENDED_BY[tag], SCOPES - set(ENDED_BY[tag]))
            _, container, aside = open_tags[-1]
            in_article = self.article[container] > 0
            # An article's own header has its title.
            if tag in ASIDES and not (tag == "header" and in_article):
                aside = None
            elif aside is not None and tag not in ASIDES and _named_aside(tag, markup["attributes"], in_article):
                self.asides.append((aside, not DISCUSSIONS.isdisjoint(_values(NAMES, markup["attributes"]))))
                aside = len(self.asides) - 1
            if tag in CONTAINERS:
                classes = (re.sub(r"\d+", "", c) for c in _values(CLASS, markup["attributes"]))
                self.containers.append((container, ".".join([tag, *classes])))
                self.article.append(len(self.containers) - 1 if tag in ARTICLES else self.article[container])
                self.aside_at.append(aside or 0)
                container = len(self.containers) - 1
            open_tags.append((tag, container, aside))
            count[tag] += 1
        if open_tags[-1][2] is not None:
            parts.append(html[place:])
        block()

    def _kept(self) -> list[tuple[int, int, str]]:
        """The blocks outside asides. An element that is an aside by name only,
        such as "has-sidebar", may wrap the page. It counts as a wrapper if no
        article is outside such elements, and it holds most of the text or an
        article longer than all text outside."""
        kept = [b for b in self.blocks if not b[1]]
        if len(kept) == len(self.blocks) or any(self.article[container] for container, *_ in kept):
            return kept
        outside, total = (sum(len(text) for *_, text in blocks) for blocks in (kept, self.blocks))
        held, articles = [0] * len(self.asides), [0] * len(self.asides)
        for container, aside, text in self.blocks:
            held[aside] += len(text)
            articles[self.aside_at[self.article[container]]] += len(text)
        for number in range(len(self.asides) - 1, 0, -1):
            around = self.asides[number][0]
            held[around] += held[number]
            articles[around] += articles[number]
        wraps = [True]
        for number, (around, discussion) in enumerate(self.asides[1:], 1):
            wraps.append(wraps[around] and not discussion and (held[number] >= MOST_TEXT * total or articles[number] > outside))
        return [b for b in self.blocks if wraps[b[1]]]

    def path_to(self, container: int) -> list[int]:
        """The containers around ``container``, outermost first, and itself."""
        path = []
        while container:
            path.append(container)
            container = self.containers[container][0]
        return path[::-1]

    def names(self, path: list[int]) -> str:
        return " ".join(self.containers[c][1] for c in path)

    def main_path(self) -> str | None:
        """The path of the container of the page's article, or None without
        text: an article or main element with any text, or else the outermost
        element in the body around the innermost container with most of the
        running text, so that headings, leads and further sections stay."""
        if not self.blocks:
            return None
        sizes, depth = [0] * len(self.containers), [0] * len(self.containers)
        for container, _, text in self.blocks:
            sizes[container] += len(text)
        for number in range(len(self.containers) - 1, 0, -1):
            sizes[self.containers[number][0]] += sizes[number]
        for number, (around, _) in enumerate(self.containers[1:], 1):
            depth[number] = depth[around] + 1
        by_size = lambda c: (sizes[c], depth[c])
        named = [c for c in range(1, len(sizes)) if sizes[c] and self.article[c] == c]
        if named:
            return self.names(self.path_to(max(named, key=by_size)))
        inner = max((c for c in range(len(sizes)) if sizes[c] >= MOST_TEXT * sizes[0]), key=depth.__getitem__)
        path = self.path_to(inner)
        page = sum(self.containers[c][1].startswith(("html", "body")) for c in path)
        # Text directly in the body, such as a heading, is the article's too.
        direct = (path[page - 1] if page else 0) in {container for container, *_ in self.blocks}
        return self.names(path[:page] if direct else path[: page + 1])

    def text_at(self, path: str) -> list[str]:
        """The blocks in all containers at ``path``."""
        wanted = path.split()
        # How much of the path each container and those around it spell out;
        # -1 once they differ.
        spelt = [0]
        for around, name in self.containers[1:]:
            done = spelt[around]
            spelt.append(done if done in (-1, len(wanted)) else done + 1 if name == wanted[done] else -1)
        return [text for container, _, text in self.blocks if spelt[container] == len(wanted)]


def main_path(html: str) -> str | None:
    return Layout(html).main_path()


def extract_text(html: str, path: str | None) -> str:
    """Text of all containers at ``path``, or of the page's own main container
    if it has none there. One line per block."""
    layout = Layout(html)
    found = [] if path is None else layout.text_at(path)
    return "\n".join(found or (layout.text_at(layout.main_path()) if layout.blocks else []))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page: ``page_id``, ``url``, ``text`` and
    ``n_chars``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments. Inside an article only what is plainly no part
    of it is left out, never a heading or section for its id. Character references are decoded, white space
    in a block becomes one space, and blocks are joined by a line break. A
    missing or empty page gives an empty text. A page without a URL takes no
    part in a vote and is extracted by its own layout; rows may repeat.
    """
    host = F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(html_col, F.lit("")).alias("html")
    )

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(main_path, batch.column(1).to_pylist()), pa.string())], ["host", "path"]
            )

    votes = rows.where("host <> ''").select("host", "html").mapInArrow(vote, "host string, path string")
    agreed = staged(
        votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("path")),
        "host-paths",
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column("html").to_pylist()
            paths = batch.column("path").to_pylist()
            for start, end in text_slices(html, 4_000_000):
                texts = list(map(extract_text, html[start:end], paths[start:end]))
                ids = [batch.column(c).slice(start, end - start) for c in ("page_id", "url")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.join(agreed, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, data_dir, "pages"))
