"""Main text of web pages by wrapper induction.

The pages of a host come from a few layouts.  Their DOM trees are aligned at
what they have in common and merged into one template per host: nodes whose text
stays the same from page to page belong to the layout, varying ones are slots
for content.  Slots that are menus, adverts, forms and the like by their tag
or class are no content either.

The template finds where the article is.  What stands inside it is kept whole,
also if it recurs from page to page, as the headings of recipes do.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.text import written
from portolan.llm.urls import url_parts
from portolan.operators.joins import small_side
from portolan.sources.tables import read_source

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without any text of the page, whatever they hold.
SILENT = frozenset(
    "annotation annotation-xml audio button canvas head iframe noscript object select script style svg template textarea"
    " title video".split()
)
RAW = frozenset("script style textarea title".split())
ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Words in class, id and role that mark what stands beside the article, if a
# name ends in one: "top-menu" is a menu, but "share-price" is a price.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright disqus footer form header login masthead menu modal nav navbar navigation newsletter notice"
    " notification pager pagination popup promo promotion recommended related replies reply respond search share"
    " sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words that may follow them without a meaning of their own, as in "share-buttons".
PLAIN_WORDS = frozenset(
    "area author bar block body bottom box btn button buttons center container content count desktop first group holder"
    " icon icons image info inner item items label left link links list main media meta mobile module outer panel post"
    " posts primary right row secondary section slot stories text thread title top unit warning wrap wrapper zone".split()
)
REGIONS = ("article", "main")
CORE_SHARE = 0.9  # outside article elements, the article is the smallest block with this share of the varying text
CARD_SHARE = 0.2  # article elements with less than this share of the largest region's text are cards for other pages
CLOSES_ITSELF = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}

# A text is part of the layout if its slot is in so many pages of different
# titles, at least, and in this share of the host's.
MIN_PAGES = 3
MIN_SHARE = 0.5
MIN_LEAD = 0.6  # of votes for a slot's most frequent text over votes against it
# While pages are merged, slots of few pages so far are forgotten now and then,
# so templates don't grow with the number of pages.  A slot loses that share
# of its pages at most, which leaves those on most pages far above the rest.
FORGET_EVERY, FORGET_BELOW = 32, 0.1
HOST_LIMIT = 20_000  # templates that are broadcast at most
SALTS = 64

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*>""", re.DOTALL
)
MAX_DEPTH = 200
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """A block element: ``kids`` are nodes and texts in page order."""

    __slots__ = ("tag", "aside", "kids", "linked")

    def __init__(self, tag: str, aside: bool) -> None:
        self.tag, self.aside, self.kids, self.linked = tag, aside, [], 0


@lru_cache(maxsize=4096)
def _beside(tag: str, attributes: str) -> bool:
    """Whether an element stands beside the article, by its tag, class, id and role."""
    if tag in ASIDE_TAGS:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).split()
    return any(map(_names_aside, names)) or bool(_HIDDEN.search(attributes))


def _names_aside(name: str) -> bool:
    """Whether a class, id or role is a word for what stands beside the article: its last word with a meaning counts."""
    found = [w.lower() for w in _WORD.findall(name) if len(w) > 1]
    while found and found[-1] in PLAIN_WORDS:
        found.pop()
    return bool(found) and found[-1] in ASIDE_WORDS and found[-2:-1] not in (["has"], ["with"], ["no"])


def _reopened(stack: list[tuple[str, Node, bool]]) -> tuple[Node, bool]:
    """The block and silence of the innermost open element, after another one closed.

    Below ``MAX_DEPTH`` open elements blocks stand beside each other, so text
    after an inner block goes on in a new one, which keeps the page's order.
    """
    tag, block, silent = stack[-1]
    if len(stack) > MAX_DEPTH and not silent:
        block = Node(block.tag, block.aside)
        stack[MAX_DEPTH - 1][1].kids.append(block)
        stack[-1] = (tag, block, silent)
    return block, silent


def parse(page: str) -> Node:
    """The block elements of a page with their texts; inline markup is dissolved.

    Like browsers, it nests elements up to a depth only, here ``MAX_DEPTH``.
    """
    root = Node("html", False)
    # Open elements: tag, its block (None for inline ones) and whether it is silent.
    stack: list[tuple[str, Node, bool]] = [("html", root, False)]
    block, silent, links, at = root, False, 0, 0
    while True:
        m = _MARKUP.search(page, at)
        if not silent:
            text = page[at : m.start()] if m else page[at:]
            if text:
                block.kids.append(text)
                if links:
                    block.linked += len(text)
        if not m:
            return root
        at = m.end()
        tag = m[2]
        if not tag:
            continue
        tag = tag.lower()
        if m[1]:
            links -= tag == "a" and links > 0
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    block, silent = _reopened(stack)
                    break
            continue
        if tag == "br":
            if not silent:
                block.kids.append(" ")
            continue
        if tag in VOID and tag != "hr":
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            stack.append((tag, block, True))
            silent = True
            continue
        links += tag == "a"
        if tag in BLOCKS:
            scope = CLOSES_ITSELF.get(tag, ())
            for k in range(len(stack) - 1, 0, -1):
                open_tag = stack[k][0]
                if open_tag == "p" or (scope and open_tag == tag):
                    del stack[k:]
                    block, silent = _reopened(stack)
                    break
                if open_tag in scope or (open_tag in BLOCKS and not scope):
                    break
            if tag == "hr":
                continue
            deep = len(stack) >= MAX_DEPTH
            node = Node(tag, _beside(tag, m[3]) or (deep and block.aside))
            if not silent:
                (stack[MAX_DEPTH - 1][1] if deep else block).kids.append(node)
            block = node
            stack.append((tag, block, silent))
        elif tag == "code" and not silent:
            stack.append((tag, block, silent))
        elif (
            tag in SILENT
            or (silent and tag == stack[-1][0])
            or (m[3] and _beside(tag, m[3]) and not any(t in ("code", "pre") for t, _, _ in stack))
        ):
            silent = True
            stack.append((tag, block, True))


def _has_region(node: Node) -> bool:
    return any(isinstance(k, Node) and ((k.tag in REGIONS and not k.aside) or _has_region(k)) for k in node.kids)


def tree(node: Node) -> list:
    """``[tag, kids]`` of what may be content; a kid is a tree or a text ``(tag, text, linked)``.

    What stands beside the article is left out unless the article is inside.
    """
    kids: list = []
    run: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            kids.append((node.tag, text, 2 * node.linked > len(text)))
        run.clear()

    for kid in node.kids:
        if isinstance(kid, str):
            run.append(kid)
            continue
        close()
        in_article = node.tag in REGIONS and kid.tag == "header"
        if (kid.aside or kid.tag == "header") and not in_article and not _has_region(kid):
            continue
        below = tree(kid)
        if len(below[1]) == 1 and isinstance(below[1][0], tuple) and kid.tag not in REGIONS:
            kids.append(below[1][0])
        elif below[1]:
            kids.append(below)
    close()
    return [node.tag, kids]


def skeleton(page: list) -> list:
    """A page's tree as a template of one page: texts become ``[tag, hash, votes, pages]``."""
    return [page[0], [[k[0], zlib.crc32(k[1].encode()), 1, 1] if isinstance(k, tuple) else skeleton(k) for k in page[1]]]


def page_template(page: str) -> list:
    """The template of one page: a leaf that counts pages and the page's skeleton."""
    return ["pages", [["count", 0, 1, 1], skeleton(tree(parse(page)))]]


def _first_text(node: list) -> tuple:
    """What a text or block is recognised by on another page: its tag and its first text."""
    tag, leaf = node[0], node
    while len(leaf) != 4 and leaf[1]:
        leaf = leaf[1][0]
    return tag, len(node), leaf[1] if len(leaf) == 4 else None


def aligned(ones: list, twos: list) -> list[tuple[int | None, int | None]]:
    """An alignment of two lists of siblings, in order and in almost linear time; None where one has no partner.

    Equal texts at the start are partners, and so is the longest series of
    texts and blocks that are recognised once in both lists.  Between two of
    them, nodes of one kind are partners in their order.
    """
    first, shorter = 0, min(len(ones), len(twos))
    while first < shorter and len(ones[first]) == 4 and ones[first][:2] == twos[first][:2]:
        first += 1
    pairs: list[tuple[int | None, int | None]] = [(k, k) for k in range(first)]
    kinds = [[(k[0], len(k)) for k in kids] for kids in (ones, twos)]
    places: list[dict[tuple, list[int]]] = [{}, {}]
    for found, own in zip(places, kinds):
        for k, kind in enumerate(own):
            found.setdefault(kind, []).append(k)

    def ahead(side: int, kind: tuple, at: int, stop: int) -> int:
        """How far the next node of a kind is; beyond the end if there is none."""
        found = places[side].get(kind, [])
        k = bisect_left(found, at)
        return min(found[k] if k < len(found) else stop, stop) - at

    i = j = first
    for stop, end in [*_anchors(ones, twos, first), (len(ones), len(twos))]:
        while i < stop and j < end:
            skip_i, skip_j = ahead(0, kinds[1][j], i, stop), ahead(1, kinds[0][i], j, end)
            if i + skip_i == stop and j + skip_j == end:
                skip_i = skip_j = 1
            elif j + skip_j == end or (i + skip_i < stop and skip_i < skip_j):
                skip_j = 0
            else:
                skip_i = 0
            pairs += [(k, None) for k in range(i, i + skip_i)] + [(None, k) for k in range(j, j + skip_j)]
            i, j = i + skip_i, j + skip_j
            if not (skip_i and skip_j):
                pairs.append((i, j))
                i, j = i + 1, j + 1
        pairs += [(k, None) for k in range(i, stop)] + [(None, k) for k in range(j, end)]
        if stop < len(ones) and end < len(twos):
            pairs.append((stop, end))
        i, j = stop + 1, end + 1
    return pairs


def _anchors(ones: list, twos: list, first: int) -> list[tuple[int, int]]:
    """The longest series of nodes from ``first`` on that are recognised once in both lists."""
    keys = [[_first_text(k) for k in kids[first:]] for kids in (ones, twos)]
    counts = [Counter(own) for own in keys]
    places = {key: j for j, key in enumerate(keys[1], first)}
    ends: list[int] = []  # the least place in twos at which a series of each length ends
    series: list[tuple] = []  # the last pair of that series, linked to the pair before it
    for i, key in enumerate(keys[0], first):
        if key[2] is not None and counts[0][key] == 1 == counts[1][key]:
            at = bisect_left(ends, places[key])
            ends[at : at + 1] = [places[key]]
            series[at : at + 1] = [(i, places[key], series[at - 1] if at else None)]
    anchors, link = [], series[-1] if series else None
    while link:
        anchors.append(link[:2])
        link = link[2]
    return anchors[::-1]


def merged(one: list, two: list) -> list:
    """Two templates as one: votes of equal texts add up, those of different texts cancel out."""
    if len(one) == 4:
        ahead, behind = (one, two) if one[2] >= two[2] else (two, one)
        votes = one[2] + two[2] if one[1] == two[1] else ahead[2] - behind[2]
        return [one[0], ahead[1], votes, one[3] + two[3]]
    kids = []
    for i, j in aligned(one[1], two[1]):
        kids.append(two[1][j] if i is None else one[1][i] if j is None else merged(one[1][i], two[1][j]))
    return [one[0], kids]


def frequent(template: list, least: float) -> list:
    """A template without the texts whose slot is in fewer than ``least`` pages, and without empty nodes."""
    kids = [k if len(k) == 4 else frequent(k, least) for k in template[1]]
    return [template[0], [k for k in kids if (k[3] >= least if len(k) == 4 else k[1])]]


def layout(template: list) -> list:
    """What of a host's template can be layout: texts in slots of enough pages, most of them equal."""
    count = template[1][0]
    enough = max(MIN_PAGES, MIN_SHARE * count[3])

    def fixed(node: list) -> list:
        kids = [k if len(k) == 4 else fixed(k) for k in node[1]]
        return [node[0], [k for k in kids if (k[3] >= enough and k[2] >= MIN_LEAD * k[3] if len(k) == 4 else k[1])]]

    return ["pages", [count, *fixed(["pages", template[1][1:]])[1]]]


class Text(NamedTuple):
    """A text of a page: whether it is mostly links, whether it is layout, and its region."""

    tag: str
    text: str
    linked: bool
    fixed: bool
    region: int


def _texts(page: list, template: list | None, region: int, regions: list[str], texts: list[Text], spans: list[range]) -> None:
    """Add the texts below a node to ``texts`` in page order, and to ``spans`` which texts each block holds."""
    start = len(texts)
    own = skeleton(page)[1] if template else []
    partner = dict(p for p in aligned(own, template[1]) if None not in p) if template else {}
    for i, kid in enumerate(page[1]):
        match = template[1][partner[i]] if i in partner else None
        if isinstance(kid, tuple):
            texts.append(Text(*kid, match is not None and match[1] == own[i][1], region))
        else:
            inner = region
            if kid[0] in REGIONS and (regions[region] != "article"):
                regions.append(kid[0])
                inner = len(regions) - 1
            _texts(kid, match, inner, regions, texts, spans)
    spans.append(range(start, len(texts)))


def _chosen(texts: list[Text], regions: list[str]) -> set[int]:
    """The regions that make up the article, by their shares of the text that varies and is no link.

    Article elements win if they hold at least half of it.  One that holds
    most of their text stands without small cards beside it; otherwise all
    belong together.  If ``main`` or the body wins, articles that are no cards
    belong to it.
    """
    sizes = [0] * len(regions)
    for _, text, linked, fixed, region in texts:
        sizes[region] += 0 if linked or fixed else len(text)
    if not any(sizes):
        for _, text, _, _, region in texts:
            sizes[region] += len(text)
    articles = [k for k, tag in enumerate(regions) if tag == "article"]
    mains = [k for k, tag in enumerate(regions) if tag == "main"]
    in_articles, in_mains = (sum(sizes[k] for k in found) for found in (articles, mains))
    if in_articles and 2 * in_articles >= sum(sizes):
        chosen, others = set(), articles
        if 2 * max(sizes[k] for k in articles) < in_articles:
            return set(articles)
    elif in_mains and in_mains >= sizes[0]:
        chosen, others = set(mains), articles
    else:
        chosen, others = {0}, articles + mains
    largest = max(sizes[k] for k in chosen or others)
    return chosen | {k for k in others if sizes[k] >= CARD_SHARE * largest}


def main_text(page: str, template: list | None) -> str:
    """The article of a page, one line per block; ``template`` is the :func:`layout` of its host.

    It is the text of the regions that hold most of what varies: ``article``
    elements, which are kept whole, ``main`` or the body.  In those two, the
    smallest block with nearly all varying text is kept from its first to its
    last varying text.  Around it layout texts and lists of links go, unless
    nothing else is there.
    """
    regions, texts, spans = ["body"], [], []
    _texts(tree(parse(page)), template[1][1] if template and len(template[1]) > 1 else None, 0, regions, texts, spans)
    chosen = _chosen(texts, regions)
    varying = [0 if t.linked or t.fixed or t.region not in chosen else len(t.text) for t in texts]
    total = list(accumulate(varying, initial=0))
    core = min((s for s in spans if total[s.stop] - total[s.start] >= CORE_SHARE * total[-1]), key=len)
    places = [k for k in core if varying[k]] or [len(texts)]

    def kept(k: int, t: Text) -> bool:
        if regions[t.region] == "article":
            return True
        if places[0] <= k <= places[-1]:
            return not (t.linked and t.fixed)
        return not t.fixed and (not t.linked or t.region > 0 or (t.tag == "p" and places[0] < k < core.stop))

    own = [(k, t) for k, t in enumerate(texts) if t.region in chosen]
    return "\n".join(t.text for k, t in own if kept(k, t)) or "\n".join(t.text for _, t in own if t.region or not t.linked)


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial template for each host in a partition."""
    found: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            own = page_template(page)
            found[host] = merged(found[host], own) if host in found else own
            count = found[host][1][0][3]
            if count % FORGET_EVERY == 0:
                found[host] = frequent(found[host], FORGET_BELOW * count)
        if len(found) > HOST_LIMIT:
            yield _template_rows(found)
            found = {}
    yield _template_rows(found)


def _template_rows(found: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(found), pa.string()), pa.array([json.dumps(t) for t in found.values()], pa.string())],
        names=["host", "template"],
    )


def _merge_group(group: pa.Table) -> pa.Table:
    total = None
    for template in group.column("template").to_pylist():
        own = json.loads(template)
        total = own if total is None else merged(total, own)
        total = frequent(total, FORGET_BELOW * total[1][0][3])
    return pa.table({"host": group.column("host").slice(0, 1), "template": pa.array([json.dumps(total)], pa.string())})


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template`` (JSON) from ``page_id``, ``host`` and ``html``.

    All pages count, but pages of one host and title as one: copies of an
    article must not pass for layout.  Templates are merged per partition,
    then per host in two steps, so no task sees a whole host.
    """
    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title", 1)
    titles = pages.select("page_id", "host", F.xxhash64(F.when(title != "", title).otherwise(F.col("html"))).alias("title"))
    titles = written(titles, "pages-titles")
    first = written(
        titles.groupBy("host", "title").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last"),
        "pages-first",
    )
    copies = written(
        titles.join(small_side(first), ["host", "title"]).where("page_id > first").select("page_id"), "pages-copies"
    )
    partial = (
        pages.join(small_side(copies), "page_id", "left_anti")
        .select("host", "html")
        .mapInArrow(_induce, "host string, template string")
        .withColumn("salt", F.pmod(F.xxhash64("template"), F.lit(SALTS)))
    )
    partial = written(partial, "pages-partial")
    salted = partial.groupBy("host", "salt").applyInArrow(_merge_group, "host string, template string")
    return written(salted.groupBy("host").applyInArrow(_merge_group, "host string, template string"), "pages-templates")


@lru_cache(maxsize=256)
def _template(text: str) -> list:
    return layout(json.loads(text))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page or "", _template(template) if template else None)
            for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for each row of ``pages``.

    NULL and empty pages have an empty text.  Pages without a host in their
    URL share a template.
    """
    hosted = pages.select(F.col("page_id").cast("long"), "url", "html", url_parts(F.col("url"))["host"].alias("host"))
    templates = host_templates(hosted.where(F.length("html") > 0).select("page_id", "host", "html"))
    return (
        hosted.join(small_side(templates, HOST_LIMIT), "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(_extract, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extract_text(read_source(spark, root, "pages", ["page_id", "url", "html"]))
