"""Main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from areastats.llm.words import map_batches, slices

#: Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup up to their end tag.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
#: Elements that begin and end a block of text, and so also end an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never belong to the main text.
ASIDE = frozenset("nav header footer aside form button select menu dialog head svg canvas object audio video".split()) | RAW
#: Elements an opening tag closes when they are still open, up to the nearest of the second group.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
#: Elements that hold text rather than other blocks.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
#: Names that mark an element as page furniture, as its class, id or role.
FURNITURE = re.compile(
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|"
    r"related|replies|respond|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)", re.I)
#: Containers that are the whole of the page's main text by definition.
WHOLE = frozenset(("article", "main"))

_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_REST_OF_TAG = re.compile(r"((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_SPACE = re.compile(r"\s+")


class Node:
    """An element: its texts and elements in order, and the sums over all text in it."""

    __slots__ = ("tag", "parent", "parts", "furniture", "block", "chars", "linked", "points")

    def __init__(self, tag: str, parent: Node | None, furniture: bool):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.parts: list[Node | str] = []
        #: The innermost block that the element is or lies in.
        self.block: Node = self if parent is None or tag in BLOCKS else parent.block
        self.chars = self.linked = 0
        self.points = 0.0


def _names_furniture(tag: str, value: str) -> bool:
    """Whether one of the names in a class, id or role is that of page furniture.

    Containers are often named by several words (``site-header``), so one of them
    is enough there. In the name of a paragraph or of inline text it may stand for
    what the text is about (``share-price``), so there the whole name counts.
    """
    container = tag in BLOCKS and tag not in TEXT_BLOCKS
    return any(FURNITURE.fullmatch(word) for name in value.split() for word in (re.split("[_-]", name) if container else (name,)))


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    if tag in ("body", "html") or not attributes:
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role"):
            if tag not in WHOLE and _names_furniture(tag, value):
                return True
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        elif name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


class _Tree:
    """The element tree of a page as it grows, with how many elements of each tag are open."""

    def __init__(self):
        self.top = self.node = Node("", None, False)
        self.open = Counter()

    def close(self, tags: frozenset[str] | set[str], within: frozenset[str] | set[str] = frozenset()) -> None:
        """End the innermost open element of some ``tags`` and all in it, unless one of ``within`` lies between."""
        if not any(self.open[t] for t in tags):
            return
        holder = self.node
        while holder is not self.top and holder.tag not in tags and holder.tag not in within:
            holder = holder.parent
        if holder.tag in tags:
            while self.node is not holder.parent:
                self.open[self.node.tag] -= 1
                self.node = self.node.parent

    def begin(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and self.node.block.tag == "p":
            # An open paragraph, with the inline elements in it, ends where a block begins.
            self.close({"p"})
        if tag in CLOSES:
            self.close(*CLOSES[tag])
        child = Node(tag, self.node, _is_furniture(tag, attributes))
        self.node.parts.append(child)
        if tag not in VOID and tag not in RAW and not attributes.endswith("/"):
            self.open[tag] += 1
            self.node = child


def parse(page: str) -> Node:
    """Element tree of a page; end tags that are left out or do not match are tolerated, and so are tags without an end."""
    tree = _Tree()
    at = for_text = 0
    while (found := _MARKUP.search(page, at)) is not None:
        attributes = ""
        if found[1]:
            end = page.find("-->", found.end())
            end = len(page) if end < 0 else end + 3
        elif found[3] and (rest := _REST_OF_TAG.match(page, found.end())):
            end, attributes = rest.end(), rest[1]
        else:
            # A declaration, or a tag with an odd quote.
            end = page.find(">", found.end()) + 1
            if not end:
                break
            attributes = page[found.end():end - 1]
        if found.start() > for_text:
            tree.node.parts.append(html.unescape(page[for_text:found.start()]))
        at = for_text = end
        if not found[3]:
            continue
        tag = found[3].lower()
        if found[2]:
            tree.close({tag})
            continue
        tree.begin(tag, attributes)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = for_text = end.end() if end else len(page)
    tree.node.parts.append(html.unescape(page[for_text:]))
    return tree.top


def score(top: Node) -> list[Node]:
    """Give each container points for the paragraphs in it; returns the containers in page order.

    A block with text of its own earns one point, one for each comma and up to
    three for its length. Its parent gets them whole, its grandparent half, and
    ancestors above ever less. The share of a container's text that lies in
    links is taken off its points.
    """
    order, todo = [], [top]
    while todo:
        node = todo.pop()
        order.append(node)
        todo += [c for c in reversed(node.parts) if not isinstance(c, str) and not c.furniture]
    for node in reversed(order):
        own = "".join(c if isinstance(c, str) else "" for c in node.parts)
        node.chars += len(own) - own.count(" ")
        if node.tag == "a":
            node.linked = node.chars
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    for node in order:
        text = "".join(c if isinstance(c, str) else "" for c in node.parts).strip()
        if not text or node.tag == "a":
            continue
        points, share = 1 + text.count(",") + min(len(text) / 100, 3), 1.0
        holder = node.block.parent or node.block
        while holder is not None and share > 0.01:
            holder.points += points * share
            holder, share = holder.parent, share / 2
    for node in order:
        node.points *= 1 - node.linked / max(node.chars, 1)
    return order


def blocks(nodes: list[Node]) -> list[str]:
    """Texts of the blocks in some elements, in page order, each with single spaces."""
    found, now = [], []

    def close():
        text = _SPACE.sub(" ", "".join(now)).strip()
        if text:
            found.append(text)
        now.clear()

    todo: list[Node | str | None] = list(reversed(nodes))
    while todo:
        part = todo.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            now.append(part)
        elif part.tag == "br":
            now.append(" ")
        elif not part.furniture:
            if part.tag in BLOCKS:
                close()
                todo.append(None)
            todo += reversed(part.parts)
    close()
    return found


def _runs(parts: list[Node | str]) -> list[list[Node | str]]:
    """Blocks one by one, and what stands between them (bare text and inline elements) together."""
    runs, inline = [], False
    for part in parts:
        block = not isinstance(part, str) and part.tag in BLOCKS
        if inline and not block:
            runs[-1].append(part)
        else:
            runs.append([part])
        inline = not block
    return runs


def _belongs(run: list[Node | str]) -> bool:
    """Whether a run beside the best container is text of its own: a heading, or less than a fourth of it in links."""
    elements = [c for c in run if not isinstance(c, str) and not c.furniture]
    if any(re.fullmatch("h[1-6]", c.tag) for c in elements):
        return True
    chars = sum(c.chars for c in elements) + sum(len(c.strip()) for c in run if isinstance(c, str))
    return sum(c.linked for c in elements) < chars / 4


def main_text(page: str) -> str:
    """Text of the best container and of all that stands around it, furniture and lists of links left out, joined by single spaces."""
    top = parse(page)
    order = score(top)
    best = max(order, key=lambda n: n.points)
    if best.points <= 0:
        return " ".join(blocks([top])) if top.linked < top.chars else ""
    holder = best
    while holder is not None and holder.tag not in WHOLE:
        holder = holder.parent
    if holder is not None:
        best = holder
    # An article may be spread over containers of any depth, so each level up to the body is looked at.
    while best.parent is not None and best.tag != "body":
        best.parent.parts = [c for run in _runs(best.parent.parts) if best in run or _belongs(run) for c in run]
        best = best.parent
    return " ".join(blocks([best]))


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page as column ``text`` in place of its markup ``page``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out; all blocks of the article stay, whole and in
    page order. Null or empty pages and pages without text give an empty text.
    Other columns stay as they are (one already named ``text`` is replaced);
    repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (page, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, page):
            texts = [main_text(p) if p else "" for p in batch.column(page).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, text])

    return map_batches(pages.select(*kept, page), run, pages.select(*kept).schema.add(text, "string"))


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, with its length in characters."""
    from pyspark.sql import functions as F

    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
