"""Main text of web pages by removal of site templates.

Menus, footers and notices come from a site's templates, so their markup repeats from page
to page. Every element's subtree is hashed; Spark counts the hashes per host and per section,
the first part of a path, as sections and languages have menus of their own. Subtrees found on
most pages of a host or section are cut from its pages. Copies of a page, as under URLs with
tracking parameters, count once, since they repeat the article too. Elements whose tag or class says that
they are no part of an article go too, which also covers hosts with few pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.llm.tables import read_corpus, saved, text_or_empty
from spotlight.llm.urls import host_and_path

#: A subtree is a template if it is on over this share of a host's or section's pages and on this many.
SHARE, PAGES = 0.5, 5

#: Elements without content, without readable text, and with text beside the article.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNREAD = frozenset("script style noscript template svg math iframe object head title textarea select".split())
ASIDE = frozenset("nav header footer aside button menu dialog".split())

#: Elements around an article, whose classes describe the page, as in "no-sidebar".
LAYOUT = frozenset("html body main article".split())

#: Elements inside a line of text; all others start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

#: Start tags that end an open element of the same group.
CLOSES = {
    **dict.fromkeys("p div h1 h2 h3 h4 h5 h6 ul ol dl table section article aside header footer nav form pre blockquote hr main figure".split(), {"p"}),
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
#: Elements that such a start tag doesn't look beyond.
SCOPE = frozenset("article section div aside nav header footer main form table ul ol dl blockquote body html".split())

#: Words in a class, id or role that mark menus, sidebars, notices, adverts and comments.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|contentinfo|cookies?|consent|disqus|footer|"
    r"menu|masthead|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|search|share|sharing|"
    r"sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Those of them that mark adverts and readers' comments, which may be longer than the article. A
#: class such as "comments-open" tells about the page instead.
REMARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|comments?|disqus|replies|respond|sponsor(?:ed)?)"
    r"(?!-(?:open|closed|enabled|disabled|on|off)\b)(?:$|[\s_-])",
    re.IGNORECASE,
)

SPACE = re.compile(r"\s+")


class Element:
    """An element with its children: elements and strings.

    ``marked`` elements are no part of an article unless they are around it, nor are
    ``remarks``: adverts and comments.
    """

    __slots__ = ("tag", "children", "marked", "remark", "hidden")

    def __init__(self, tag: str, marked: bool = False, remark: bool = False, hidden: bool = False):
        self.tag, self.marked, self.remark, self.hidden, self.children = tag, marked, remark, hidden, []


class TreeBuilder(HTMLParser):
    """Builds the element tree; unclosed and stray tags are mended as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        closes = CLOSES.get(tag, ())
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in closes:
                del self.open[i:]
            elif self.open[i].tag in SCOPE:
                break
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" for name, _ in attrs)
        marked = bool(named and MARKED.search(named))
        element = Element(tag, tag == "form" or marked, marked and bool(REMARKS.search(named)), hidden)
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """``<![`` starts no section in HTML, whatever follows; it is a comment up to ``>``."""
        return self.parse_bogus_comment(i)


def parse(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    if builder.rawdata.startswith("<!"):
        builder.rawdata = ""  # an open comment goes on to the end
    builder.close()
    return builder.root


def subtree_hashes(root: Element) -> dict[int, int]:
    """A 64-bit hash of the tags and text below each element with text, by ``id``."""
    hashes: dict[int, int] = {}
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [c for c in element.children if isinstance(c, Element) and c.tag not in UNREAD]
    for element in reversed(order):
        parts, text = [element.tag], False
        for child in element.children:
            if isinstance(child, str):
                words = SPACE.sub(" ", child).strip()
                parts.append(words)
                text = text or bool(words)
            elif id(child) in hashes:
                parts.append(str(hashes[id(child)]))
                text = True
        if text:
            digest = blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
            hashes[id(element)] = int.from_bytes(digest, "little", signed=True)
    return hashes


def text_sizes(root: Element, links: bool = False) -> dict[int, int]:
    """Characters of text below each element, by ``id``; text of links only with ``links``."""
    sizes: dict[int, int] = {}
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [
            c for c in element.children
            if isinstance(c, Element) and not (c.tag in UNREAD or c.tag in ASIDE or c.hidden or c.tag == "a" and not links)
        ]
    for element in reversed(order):
        sizes[id(element)] = sum(
            len(SPACE.sub("", c)) if isinstance(c, str) else sizes.get(id(c), 0) for c in element.children
        )
    return sizes if sizes[id(root)] or links else text_sizes(root, True)


def has_article(element: Element) -> bool:
    """Whether an article or its heading is inside, other than a comment marked up as one."""
    todo = [element]
    while todo:
        for child in todo.pop().children:
            if isinstance(child, Element) and not child.remark:
                if child.tag in ("article", "main", "h1"):
                    return True
                todo.append(child)
    return False


def article_text(root: Element, templates: set[int]) -> str:
    """The blocks of text left without templates and marked elements, one per line.

    A marked element that holds most of the page's text is a layout around the article, and
    only what is marked inside it goes; adverts and comments stay only around an article. A recurring element inside a line, such as a word in bold, is part of its sentence.
    """
    hashes = subtree_hashes(root) if templates else {}
    blocks, line, sizes = [], [], {}

    def is_layout(element: Element) -> bool:
        if element.remark:
            return element.tag in ("html", "body", "main") or has_article(element)
        if element.tag in LAYOUT:
            return True
        if not sizes:
            sizes.update(text_sizes(root))
        return 2 * sizes.get(id(element), 0) > sizes[id(root)]

    def end_block() -> None:
        words = SPACE.sub(" ", "".join(line)).strip()
        if words:
            blocks.append(words)
        line.clear()

    todo: list[Element | str | None] = [root]
    while todo:
        node = todo.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif node.tag in UNREAD or node.tag in ASIDE or node.hidden or (
            node.tag not in INLINE and hashes.get(id(node)) in templates
        ) or (node.marked and not is_layout(node)):
            if node.tag not in INLINE:
                end_block()
        elif node.tag in INLINE:
            todo += reversed(node.children)
        else:
            end_block()
            todo += [None, *reversed(node.children)]
    end_block()
    return "\n".join(blocks)


def site_templates(pages: DataFrame, share: float = SHARE, least: int = PAGES) -> DataFrame:
    """The hashes of recurring subtrees for each section with any: host, section, templates.

    ``pages`` has host, section and html. A section also has its host's templates. Either has
    at most 1 / ``share`` times as many as a page has elements, whatever its number of pages.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column(2):
                root = parse(html.as_py())
                below = subtree_hashes(root)
                found.append((below.get(id(root)), sorted(set(below.values()))))
            page, below = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(page, pa.int64()), pa.array(below, pa.list_(pa.int64()))],
                names=["host", "section", "page", "hashes"],
            )

    # The null beside the hashes counts the pages; the empty section is the whole host.
    each = F.explode(F.array_append("hashes", F.lit(None).cast("long"))).alias("hash")
    hashed = pages.select("host", "section", "html").mapInArrow(
        hashes, "host string, section string, page long, hashes array<long>"
    )
    distinct = hashed.groupBy("host", "page").agg(
        F.any_value("hashes").alias("hashes"), F.collect_set("section").alias("sections")
    )
    section = F.explode(F.array_union(F.array(F.lit("")), "sections")).alias("section")
    counts = saved(
        distinct.select("host", section, "hashes").select("host", "section", each).groupBy("host", "section", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least),
        "subtree-counts",
    )
    sizes = counts.where("hash is null").select("host", "section", F.col("n").alias("pages"))
    common = counts.where("hash is not null").join(sizes, ["host", "section"]).where(F.col("n") > share * F.col("pages"))
    own = saved(common.groupBy("host", "section").agg(F.collect_list("hash").alias("templates")), "site-templates")
    whole = own.where("section = ''").select("host", F.col("templates").alias("whole"))
    none = F.array().cast("array<long>")
    both = F.array_union(F.coalesce("whole", none), F.coalesce("templates", none))
    sections = pages.select("host", "section").distinct().join(whole, "host", "left").join(own, ["host", "section"], "left")
    return saved(sections.select("host", "section", both.alias("templates")).where("size(templates) > 0"), "section-templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to every row of ``pages``, which has url and html.

    Null or empty html gives an empty text. Rows may repeat; broken markup is mended.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("_html", "_templates")}
            texts = [
                article_text(parse(html.as_py()), set(templates.as_py() or ()))
                for html, templates in zip(batch.column("_html"), batch.column("_templates"))
            ]
            columns |= {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    html = text_or_empty("html")
    host, path = host_and_path("url")
    section = F.regexp_extract(path, "^/+([^/]+)/", 1)
    rows = pages.withColumns({"_host": host, "_section": section, "_html": html}).drop("html", "text", "n_chars")
    templates = site_templates(rows.selectExpr("_host as host", "_section as section", "_html as html"))
    templates = templates.selectExpr("host as _host", "section as _section", "templates as _templates")
    marked = rows.join(templates, ["_host", "_section"], "left").drop("_host", "_section")
    kept = [f for f in marked.schema.fields if f.name not in ("_html", "_templates")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string", "n_chars long"])
    return marked.mapInArrow(extract, schema)


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_corpus(spark, base_dir, "pages").select("page_id", "url", "html"))
