"""Extract the main text of web pages with a style tree of each site.

All pages of a host are merged into one tree of elements. An element of it is as
important as its pages differ there: in the order of its child elements, and in
its texts. A menu or a notice that every page repeats has no entropy, and its
branch is removed from the pages. What an element's name says comes first: an
``article`` stays, a ``nav`` or an element of class ``cookie-banner`` goes, on
sites with few pages too.

The tree is counted by Spark, an element at a time, so no task holds a site.
Pages with the same elements share their verdicts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.llm.common import read_table, slices
from weatherline.session import stored

LEAST_IMPORTANCE = 0.2
FADE = 0.9      # weight of an element's parts; it falls with each further order of children

# Elements that begin and end a block of text. All others are markup within one.
BLOCKS = frozenset("""
    html head body address article aside blockquote button center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup iframe li main menu nav noscript object ol option p pre search
    section select summary svg table tbody td template tfoot th thead title tr ul""".split())
# Elements that never hold the text of an article.
NOT_TEXT = frozenset("""
    aside button dialog dir footer form head header iframe menu nav noscript object option search select svg template
    title""".split())
# Words in the names of elements that surround an article.
SURROUNDINGS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices
    pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup
    skip social sponsor sponsored subscribe subscription toolbar widget
    alert alertdialog complementary contentinfo""".split())
READERS = frozenset("comment comments disqus replies reply respond".split())
# What an element's start closes, as far as the element that holds them.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "td": ("td", "th"), "th": ("td", "th"),
          "tr": ("tr", "td", "th"), **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead", "tbody", "tfoot", "tr", "td", "th"))}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<names>(?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>
                        |<[!?/][^>]*>?|<[a-zA-Z][^<>]*\Z""", re.S | re.X)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HOST = re.compile(r"^[^/?#]*//([^/?#]*)")


@dataclass
class Element:
    """Elements of a page with the same place in the site's tree: siblings of one name are one."""

    path: int
    parent: Element | None
    stays: bool | None                  # what its name, or that of an element around it, says
    children: dict[str, Element] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)
    place: int = -1


def judged(tag: str, names: str, parent: Element) -> bool | None:
    """Whether an element's own name, or else its parent's, makes it part of an article."""
    words = [{w.lower() for w in _WORD.findall(name)} for given in _NAME.findall(names) for name in given.strip("\"'").split()]
    if tag in ("article", "main", "body", "html"):
        if tag != "body" and any(w & READERS for w in words):
            return False
        return True if tag in ("article", "main") else parent.stays
    if {"main"} in words:
        return True
    around = {"header"} if parent.stays else set()  # an article's own header has its title
    if tag in NOT_TEXT - around or any(w & (SURROUNDINGS - around) and not w & {"with", "has", "no"} for w in words):
        return False
    return parent.stays


def parse(page: str, host: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """(elements, blocks of text with their element) of a page, however badly it is written."""
    root = Element(xxhash.xxh64_intdigest(host.encode()), None, None)
    elements, blocks, pieces = [root], [], []
    opened: list[tuple[str, Element]] = [("", root)]

    def finish() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((opened[-1][1], text))
        pieces.clear()

    def close(tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        for i in range(len(opened) - 1, 0, -1):
            if opened[i][0] in until:
                return
            if opened[i][0] in tags:
                del opened[i:]
                return

    at = 0
    while token := _TOKEN.search(page, at):
        pieces.append(page[at:token.start()])
        at, tag = token.end(), (token["tag"] or "").lower()
        if tag in ("script", "style", "textarea") and not token["end"]:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif tag == "br" or tag == "hr":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        finish()
        if token["end"]:
            close((tag,))
            continue
        if opened[-1][0] == "p":
            opened.pop()
        if tag in CLOSES:
            close(CLOSES[tag], ("ul", "ol", "menu", "dl", "select", "table"))
        parent = opened[-1][1]
        label = f"{tag} {' '.join(re.sub('[0-9]+', '', n) for n in _NAME.findall(token['names']))}" if token["names"] else tag
        if parent.order[-1:] != [label]:
            parent.order.append(label)
        if label not in parent.children:
            path = xxhash.xxh64_intdigest(label.encode(), parent.path)
            parent.children[label] = Element(path, parent, judged(tag, token["names"], parent))
            elements.append(parent.children[label])
        opened.append((tag, parent.children[label]))
    pieces.append(page[at:])
    finish()
    for place, element in enumerate(elements):
        element.place = place
    return elements, blocks


def host_of(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _signed(values: list[int]) -> pa.Array:
    return pa.array(values, pa.uint64()).view(pa.int64())


def _template(elements: list[Element]) -> int:
    """A key that pages of a host share if they have the same elements in the same order."""
    return xxhash.xxh64_intdigest(b"".join(e.path.to_bytes(8, "little") for e in elements))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for rows, pages in slices(batches, "html"):
        hosts = map(host_of, rows.column("url").to_pylist())
        yield rows, [parse(page.decode(), host) for page, host in zip(pages, hosts)]


def _skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page without its texts: its elements, with hashes of the order of their children and of their texts."""
    for _, pages in _parsed(batches):
        sizes, found, texts = [0], [], []
        for elements, blocks in pages:
            own: dict[int, set[int]] = {}
            for element, text in blocks:
                own.setdefault(element.place, set()).add(xxhash.xxh64_intdigest(text.encode()))
            for e in elements:
                found.append((e.path, e.parent.place if e.parent else -1, e.stays, xxhash.xxh64_intdigest(" ".join(e.order).encode())))
                texts.append(list(own.get(e.place, ())))
            sizes.append(len(found))
        paths, parents, stays, orders = zip(*found) if found else ((),) * 4
        counts = [0]
        for hashes in texts:
            counts.append(counts[-1] + len(hashes))
        hashes = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), _signed([h for t in texts for h in t]))
        elements = pa.StructArray.from_arrays([_signed(paths), pa.array(parents, pa.int32()), pa.array(stays, pa.bool_()), _signed(orders), hashes],
                                              ["path", "parent", "stays", "order", "texts"])
        yield pa.RecordBatch.from_arrays([_signed([_template(e) for e, _ in pages]),
                                          pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), elements)], ["template", "elements"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks of text, with the places of their elements in the page's template."""
    kind = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string())]))
    for rows, pages in _parsed(batches):
        blocks = [[{"place": element.place, "text": text} for element, text in blocks] for _, blocks in pages]
        yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), _signed([_template(e) for e, _ in pages]),
                                          pa.array(blocks, kind)], ["page_id", "url", "template", "blocks"])


def site_trees(skeletons: DataFrame) -> DataFrame:
    """(path, presentation, content, orders): how much the pages of a site differ in each element of its tree.

    Both are entropies to the base of the number of pages with the element: 0 if
    all are alike there, 1 if no two are. ``content`` is null without texts;
    ``orders`` counts the different orders of children.
    """
    elements = skeletons.select(F.explode("elements").alias("e"))
    log = F.log("count")
    orders = (elements.groupBy("e.path", "e.order").count().groupBy("path")
              .agg(F.sum("count").alias("pages"), F.count("*").alias("orders"), F.sum(F.col("count") * log).alias("alike")))
    texts = (elements.select("e.path", F.explode("e.texts").alias("text")).groupBy("path", "text").count()
             .groupBy("path").agg(F.avg(log).alias("repeated")))

    def entropy(alike):
        return F.when(F.col("pages") == 1, 1.0).otherwise(1 - alike / F.log("pages"))

    return orders.join(texts, "path", "left").select(
        "path", entropy(F.col("alike") / F.col("pages")).alias("presentation"),
        F.when(F.col("repeated").isNotNull(), entropy(F.col("repeated"))).alias("content"), "orders")


def verdicts(parents: list[int], stays: list[bool | None], presentation: list[float], content: list[float | None],
             orders: list[int]) -> list[int]:
    """What happens to the texts of each element of a template: 2 they stay, 1 they are common, 0 its name rules them out.

    Parents come before their children. An element is as important as the order
    of its children and its parts together; it is common if nothing in its branch
    is important.
    """
    parts: list[list[float]] = [[] if c is None else [c] for c in content]
    inner = set(parents)
    best = [0.0] * len(parents)
    for i in range(len(parents) - 1, -1, -1):
        share = FADE ** orders[i] if i in inner else 1.0
        importance = (1 - share) * presentation[i] + share * (sum(parts[i]) / len(parts[i]) if parts[i] else 0.0)
        best[i] = max(best[i], importance)
        if parents[i] >= 0:
            parts[parents[i]].append(importance)
            best[parents[i]] = max(best[parents[i]], best[i])
    return [1 + (best[i] >= LEAST_IMPORTANCE) if stay is None else 2 * stay for i, stay in enumerate(stays)]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for elements in batch.column("elements").to_pylist():
            elements.sort(key=lambda e: e["place"])
            found.append(verdicts(*([e[name] for e in elements] for name in ("parent", "stays", "presentation", "content", "orders"))))
        yield pa.RecordBatch.from_arrays([batch.column("template"), pa.array(found, pa.list_(pa.int32()))], ["template", "verdicts"])


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the article of each page, its blocks joined by line ends.

    ``pages``: page_id, url, html; other columns are ignored. Null and empty
    pages have an empty text. Repeated rows give a row each, and count as pages
    of their site. Pages without a host form a site. If all of a page's texts are
    common on its site, those that no name rules out stay.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    skeletons = stored(rows.select("url", "html").mapInArrow(
        _skeletons, "template BIGINT, elements ARRAY<STRUCT<path: BIGINT, parent: INT, stays: BOOLEAN, order: BIGINT, texts: ARRAY<BIGINT>>>"),
        "page-skeletons")
    trees = stored(site_trees(skeletons), "site-trees")
    shapes = skeletons.groupBy("template").agg(F.first(F.transform("elements", lambda e: F.struct(e.path, e.parent, e.stays))).alias("elements"))
    # An element occurs once in a template, so no template has more rows than a page has elements.
    judged_shapes = stored(shapes.select("template", F.posexplode("elements").alias("place", "e")).select("template", "place", "e.*")
                           .join(trees, "path").groupBy("template")
                           .agg(F.collect_list(F.struct("place", "parent", "stays", "presentation", "content", "orders")).alias("elements"))
                           .mapInArrow(_judge, "template BIGINT, verdicts ARRAY<INT>"), "page-templates")
    texts = rows.mapInArrow(_texts, "page_id BIGINT, url STRING, template BIGINT, blocks ARRAY<STRUCT<place: INT, text: STRING>>")

    def verdict(block: Column) -> Column:
        return F.get("verdicts", block.place)

    best = F.greatest(F.array_max(F.transform("blocks", verdict)), F.lit(1))
    text = F.array_join(F.transform(F.filter("blocks", lambda b: verdict(b) == best), lambda b: b.text), "\n")
    return (texts.join(judged_shapes, "template").select("page_id", "url", text.alias("text"))
            .select("*", F.length("text").cast("bigint").alias("n_chars")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every landed page."""
    return main_texts(read_table(spark, folder, "pages"))
