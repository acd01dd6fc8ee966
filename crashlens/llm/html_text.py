"""Main text of web pages by composite text density.

Parts that a page marks as something else (menus, footers, adverts, comments)
are left out first.  A form, or an element that only its name marks so, stays if
it is around the page's text.  For every other DOM node, the characters per
tag are adjusted by how many of them are link text.  Content sits where many
dense nodes stand together: the node with the largest sum of its children's
densities is the centre, marked as an article or not; between nodes that come
close to each other, the mark decides.  What stands beside the centre is
content too, such as titles and sections of short paragraphs, unless it is
mostly links.  Outside of marked articles, blocks that hold nothing but links
are taken for menus, unless they stand under a heading or between paragraphs, and an article beside the centre whose heading links to
another page is a teaser, unless it is as dense as the least dense node on the
way from the centre up to the body.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import slices, text_column

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never content.
DROPPED = frozenset(
    "head title script style noscript template iframe object svg math canvas nav footer aside "
    "button select option textarea label dialog menu audio video map".split()
)
BLOCKS = frozenset(
    "html body address article blockquote center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr li main ol p pre section summary table caption tbody td tfoot th thead tr ul".split()
)
#: An opening tag that ends these open elements, if no element of the second set lies between.
CLOSES = {
    **{tag: (frozenset(["p"]), frozenset(["button", "table"])) for tag in BLOCKS - {"html", "body", "tbody", "td", "tfoot", "th", "thead", "tr", "caption"}},
    "li": (frozenset(["li", "p"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd", "p"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd", "p"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th", "p"]), frozenset(["table"])),
    "td": (frozenset(["td", "th", "p"]), frozenset(["table", "tr"])),
    "th": (frozenset(["td", "th", "p"]), frozenset(["table", "tr"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
#: Words in the id, class or role of an element that is probably not content.
ASIDE = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisements?|advertising|banners?|sponsor(?:ed|s)?|promos?|promotions?|sidebars?|side|aside|"
    r"menus?|nav|navbar|navigation|breadcrumbs?|footers?|topbar|masthead|cookies?|consent|gdpr|notices?|alerts?|popups?|modal|overlay|"
    r"newsletter|subscribe|subscription|signup|login|search|comments?|commentlist|disqus|respond|replies|reply|share|sharing|social|related|"
    r"recommended|widgets?|pagination|pager|toolbar|complementary|contentinfo|hidden|skip|legal)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: What else the id of such an element may hold.  Other ids are often made from a heading, such as related-work.
PLACES = re.compile(r"[\W\d_]|main|left|right|top|bottom|box|wrap(?:per)?|container|content|area|block|section|list|inner|outer|form|bar", re.IGNORECASE)
#: Those of them for what readers write, which is often longer than the text that it is about.
READERS = re.compile("comment|disqus|respond|repl", re.IGNORECASE)
#: How sure it is that an element is not content: by its tag or name, or as readers' comments.
DOUBTED, READERS_OWN = 1, 2
#: Beside a page's only article, a doubted element must have so many times the text of the rest to stay.
FAR_MORE = 10
#: Names that say what else a page has, such as has-sidebar on its content.
STATES = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S+", re.IGNORECASE)
MARKED = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Nodes with this share of the largest sum of densities come close to it.
CLOSE = 0.9
#: With this part of the largest element's text, another one is of its kind.
FAIR = 0.25
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Node:
    """An element with its text pieces and child elements in page order."""

    __slots__ = ("tag", "parent", "parts", "marked", "doubt", "own", "plain", "holds", "titled", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, doubt: int = 0):
        self.tag, self.parent, self.parts, self.doubt = tag, parent, [], doubt
        self.marked = tag in MARKED or (parent is not None and parent.marked)


class Page(HTMLParser):
    """A forgiving tree of the page, without what is never content."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("body", None)
        self.skipped: list[str] = []  # open elements from a dropped one on
        self.feed(html)
        if self.rawdata.startswith("<"):  # a tag or comment that the end of the page cuts off
            self.rawdata = ""
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        ended, bounds = CLOSES.get(tag, (frozenset(), frozenset()))
        node = self.node
        while ended and node.parent and node.tag not in bounds:
            if node.tag in ended:
                self.node = node.parent
            node = node.parent
        if tag in VOID:
            self.node.parts.append(Node(tag, self.node))
        elif self._aside(tag, dict(attrs)):
            self.skipped = [tag]
            self.node.parts.append(Node("hr", self.node))  # what stands around it stays apart
        else:
            child = Node(tag, self.node, self._doubt(tag, dict(attrs)))
            self.node.parts.append(child)
            self.node = child

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # only void elements end themselves in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag) :]
                return
            if tag not in ("article", "main", "section", "div", "body", "html"):
                return
            if not self._open(tag):
                return
            self.skipped = []  # an ancestor ends, and with it what was left open
        found = self._open(tag)
        if found:
            self.node = found.parent

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.node.parts.append(data)

    def _open(self, tag: str) -> Node | None:
        node = self.node
        while node and node.tag != tag:
            node = node.parent
        return node if node and node.parent else None

    def _aside(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true" or UNSEEN.search(attrs.get("style") or ""):
            return True
        if tag == "header":  # an article's own header holds its title
            return not (self._open("article") or self._open("main"))
        return False

    def _doubt(self, tag: str, attrs: dict[str, str | None]) -> int:
        """Whether the tag or a name says that the element is not content."""
        if tag in HEADINGS:
            return 0
        own = CAMEL.sub("-", attrs.get("id") or "")
        if PLACES.sub("", ASIDE.sub("", ASIDE.sub("", own))):
            own = ""
        names = " ".join([own, attrs.get("class") or "", attrs.get("role") or ""])
        if tag in MARKED:
            return READERS_OWN if re.search("comment", names, re.IGNORECASE) else 0
        found = ASIDE.findall(CAMEL.sub("-", STATES.sub("", names))) if names.strip() else []
        if any(READERS.match(name) for name in found):
            return READERS_OWN
        return DOUBTED if tag == "form" or found else 0


def _nodes(root: Node) -> list[Node]:
    """All elements, parents before children."""
    out = [root]
    for node in out:
        out += [part for part in node.parts if isinstance(part, Node)]
    return out


def _settle(root: Node) -> None:
    """Takes doubtful elements out, but for those around the text of the page.

    An element of blocks or lines with more text than the page has outside of
    such elements is in no doubt; of several, this goes for those with a fair
    part of what the largest has.  It takes far more text beside a page's only
    article, which may be short.  An element with less that holds an article
    stays in doubt until densities are known.  Readers' comments go however long
    they are; an element named for them is the page's text only if the page's
    heading or an article is in it.  What these elements hold is settled in the
    same way.
    """
    nodes = _nodes(root)
    if not any(node.doubt for node in nodes):
        return
    for node in reversed(nodes):
        children = [p for p in node.parts if isinstance(p, Node)]
        node.own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        node.plain = 0 if node.tag == "a" else node.own + sum(c.plain for c in children)
        node.holds = any(c.holds or (c.tag in MARKED and c.plain and not c.doubt) for c in children)
        node.titled = any(c.titled or c.tag == "h1" for c in children)
    article = sum(n.tag in MARKED and not n.parent.marked and not n.doubt and n.plain > 0 for n in nodes[1:]) == 1
    outside, level = 0, [root]
    while level:
        doubtful = []
        while level:
            node = level.pop()
            outside += node.own
            for part in node.parts:
                if isinstance(part, Node) and part.tag != "a":
                    (doubtful if part.doubt else level).append(part)
        fair = FAIR * max((node.plain for node in doubtful), default=0)
        for node in doubtful:
            least = outside * (FAR_MORE if article and not node.marked else 1)
            lines = any(isinstance(p, Node) and (p.tag in BLOCKS or p.tag == "br") for p in node.parts)
            if node.doubt == READERS_OWN:
                around = node.titled and not node.marked
            else:
                around = lines and node.plain > least and node.plain >= fair
            if around:
                node.doubt = 0
            elif not node.holds:
                node.tag, node.parts = "hr", []  # what stands around it stays apart
                continue
            level.append(node)


def _measure(nodes: list[Node]) -> None:
    """Fills in the densities, and for each node the sum of its children's."""
    for node in reversed(nodes):
        children = [p for p in node.parts if isinstance(p, Node)]
        node.chars = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str)) + sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
    body = nodes[0]
    links = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        plain = node.chars - node.link_chars
        base = math.log(node.chars / max(plain, 1) * node.link_chars + links * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * (max(node.tags, 1) / max(node.link_tags, 1))
        node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1)) / base
        # Text of its own counts as a child without tags would.
        own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        node.total = own + sum(p.density for p in node.parts if isinstance(p, Node)) if node.tags else node.density


def _centre(nodes: list[Node]) -> Node:
    """The innermost node that comes close to the largest sum, a marked one if there is any."""
    top = max(n.total for n in nodes)
    near = [n for n in reversed(nodes) if n.total >= CLOSE * top]
    return next((n for n in near if n.marked), near[0])


def _links_away(article: Node) -> bool:
    """Whether a heading of the article is nothing but a link."""
    stack = [(article, False)]
    while stack:
        node, linked = stack.pop()
        linked = linked or node.tag == "a"
        if node.tag in HEADINGS and node.chars and (linked or node.link_chars == node.chars):
            return True
        stack += [(p, linked) for p in node.parts if isinstance(p, Node)]
    return False


def _beside(node: Node) -> list[bool]:
    """Which parts of a node around the centre are content too: blocks, and runs
    of text between blocks, that are not mostly links."""
    runs: list[list[Node | str]] = [[]]
    for part in node.parts:
        if isinstance(part, Node) and part.tag in BLOCKS:
            runs += [[part], []]
        else:
            runs[-1].append(part)
    kept: list[bool] = []
    for run in runs:
        chars = sum(p.chars if isinstance(p, Node) else len("".join(p.split())) for p in run)
        kept += [chars > 2 * sum(p.link_chars for p in run if isinstance(p, Node))] * len(run)
    return kept


def _within_text(links: Node) -> bool:
    """Whether links belong to the text around them, as a list of references
    does: they stand under a heading of a section, or between paragraphs."""
    around, last = [False, False], None
    after = False
    for part in links.parent.parts:
        if part is links:
            if isinstance(last, Node) and last.tag in HEADINGS - {"h1"} and last.chars > last.link_chars:
                return True
            after = True
        elif isinstance(part, str):
            around[after] = around[after] or bool(part.strip())
            last = part if part.strip() else last
        else:
            around[after] = around[after] or (part.tag not in HEADINGS and part.chars > 2 * part.link_chars)
            last = part
    return all(around)


def main_text(html: str | None) -> str:
    """The content blocks of a page in page order, one a line."""
    root = Page(html or "").root
    _settle(root)
    nodes = _nodes(root)
    _measure(nodes)
    node = centre = _centre(nodes)
    threshold, around = centre.density, set()
    while node := node.parent:
        threshold = min(threshold, node.density)
        around.add(id(node))
    several = sum(n.tag == "article" for n in nodes) > 1  # a page's only article is no teaser
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool, bool]] = [(root, False, False)]
    while stack:
        part, kept, central = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            if kept:
                blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        else:
            central = central or part is centre
            if id(part) in around:
                inner = [True] * len(part.parts) if part.marked else _beside(part)
            else:
                other = not part.marked and part.tag in BLOCKS and part.link_tags > 1 and part.link_chars == part.chars and not _within_text(part)
                if not central and part.density < threshold:
                    teaser = part.tag == "article" and several and part.chars < FAIR * centre.chars and _links_away(part)
                    other = other or teaser or part.doubt > 0
                inner = [(kept or part is centre) and not other] * len(part.parts)
            edge = [(None, False, False)] if part.tag in BLOCKS else []
            stack += [*edge, *((p, k, central) for p, k in zip(reversed(part.parts), reversed(inner))), *edge]
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The pages with ``text`` in place of the HTML column, and ``n_chars``,
    its code points.

    Null or empty HTML, and pages without content, give an empty text.  Tags
    that are never closed, or cut off by the end of the page, are mended as
    browsers do.  Other columns are carried along, but for those named
    ``text`` or ``n_chars``, which are replaced.
    """
    others = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    pages = pages.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{html_column}`").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pa.array([main_text(html) for html in text_column(batch, "text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return pages.mapInArrow(extract, pages.schema).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages.select("page_id", "url", "html"))
