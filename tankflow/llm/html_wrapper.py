"""Main text of web pages by wrappers learnt from all pages of a host.

A page is reduced to its layout: the tree of its lists, tables and quotes with
the texts in each.  Class names, ids and elements that only group others do not
count, as they differ from page to page.  The layouts of a host are aligned by
simple tree matching into one wrapper that knows, for each node, in how many
pages it holds which text.  What an aligned node has in most pages belongs to
the template; all else is content.  Menus, headers, footers, sidebars, notices,
adverts, forms and reader comments are left out by element and label.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.llm.blocks import text_blocks
from tankflow.llm.stages import settle

#: A comment, a tag with its attributes, other markup, or text.  What has no end runs to the end of the page.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?>=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)|([^<]++|<)",
    re.S,
)
#: Elements whose content is no markup, by the start of their end tag.
RAW = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style noscript iframe textarea title".split()
}
#: Elements whose content is not part of the text around them.
HIDDEN = frozenset("template select svg math button".split())
_STATE = re.compile(r"(?:has|with|without|no|is)[-_]")
_HEADING = re.compile(r"h[1-6]")
_LABEL = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that flow inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, of parts that are not the article.
ASIDE = frozenset("nav footer aside form head dialog menu".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright"
    " disclaimer footer form header menu nav navbar navigation newsletter notice notices popup promo promoted related"
    " replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Elements whose labels describe the page or the article as a whole.
FRAME = frozenset("html body main article".split())
#: Words that tell the header of an article from that of the site.
OWN_WORDS = frozenset("article content entry post story".split())
#: Labels of articles that are comments or lead to other pages.
OTHER_ARTICLES = frozenset("comment comments reply replies teaser related promo promoted sponsored ad advert".split())
#: Elements in an article whose id names a topic, not a part of the page.
TOPICS = frozenset("section p ul ol dl table figure blockquote".split())
#: Elements that are nodes of a layout, and how deep they count.
NODES = frozenset("ul ol dl table blockquote figure details".split())
MOST_LEVELS = 8
#: Pages of a host for each of its partial wrappers.
PART_PAGES = 1000
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
#: Most words of a label inside an article, such as "Share this", and the mark of its key.
LABEL_WORDS = 4
LABEL = "label "
#: First words of labels that ask readers to do something.
ACTIONS = frozenset("comment email follow like login print reply save share subscribe tweet".split())
_SENTENCE = re.compile(r"[.!?:;…。！？\d]")


@dataclass(eq=False, slots=True)
class Element:
    """An open block element; the flags of its ancestors hold for it too once settled."""

    tag: str
    above: Element | None
    aside: bool
    labelled: bool
    article: bool
    heading: bool
    #: The layout nodes around it, itself included, outermost first.
    path: tuple[Element, ...] = ()
    #: The article or main elements found in it.
    holds: set[str] = field(default_factory=set)
    doubtful: bool = False

    def settle(self) -> None:
        """Decide what a label means, now that all that the element holds is known."""
        above = self.above
        if self.labelled and "main" not in self.holds:
            self.doubtful = bool(self.holds)
            self.aside = self.aside or not self.holds
        if above:
            self.aside, self.doubtful = self.aside or above.aside, self.doubtful or above.doubtful


@dataclass(slots=True)
class Block:
    """A run of text and the layout nodes around it, outermost first.

    ``aside`` marks text of menus, adverts and the like.  ``doubtful`` text lies
    in an element that is labelled so but holds an article: it may be a list of
    comments or teasers as well as the frame of the page.
    """

    path: tuple[Element, ...]
    text: str
    heading: bool
    aside: bool = False
    doubtful: bool = False
    article: bool = False


def _marks_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether class, id or role call the element something other than the article."""
    if "=" not in attributes or _HEADING.fullmatch(tag) or tag in FRAME - {"article"}:
        return False
    words = set()
    for name, *values in _LABEL.findall(attributes):
        found = {word for label in "".join(values).lower().split() if not _STATE.match(label) for word in re.split(r"[^a-z]+", label)}
        if in_article and tag in TOPICS and name.lower() == "id":
            found &= OTHER_ARTICLES
        words |= found
    if tag == "article":
        return not OTHER_ARTICLES.isdisjoint(words)
    if "header" in words and (in_article or not OWN_WORDS.isdisjoint(words)):
        words.remove("header")
    return not ASIDE_WORDS.isdisjoint(words)


def read_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space joined."""
    html = html or ""
    found: list[tuple[Element | None, Block]] = []
    elements: list[Element] = []
    open_: list[Element] = []
    count: Counter[str] = Counter()  # open elements by tag
    hidden: list[str] = []  # open tags from a hidden element inwards
    text: list[str] = []
    place = 0

    def flush() -> None:
        joined = _SPACE.sub(" ", unescape("".join(text))).strip(" ")
        text.clear()
        if joined:
            one = open_[-1] if open_ else None
            found.append((one, Block(one.path if one else (), joined, bool(one and one.heading))))

    def close() -> str:
        tag = open_.pop().tag
        count[tag] -= 1
        return tag

    while match := _TOKEN.match(html, place):
        place = match.end()
        closing, tag, attributes, plain = match.groups()
        if plain is not None:
            if not hidden:
                text.append(plain)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if not closing and tag in RAW:
            end = RAW[tag].search(html, place)
            place = end.start() if end else len(html)
            continue
        if hidden:
            if closing and tag in hidden:
                while hidden.pop() != tag:
                    pass
                continue
            if not closing and tag not in VOID and not attributes.endswith("/"):
                hidden.append(tag)
            if not closing or not count[tag]:
                continue
            hidden.clear()  # the element around it ends, and so does the hidden one
        elif tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                hidden.append(tag)
            continue
        if tag in INLINE or tag in RAW:
            continue
        flush()
        if closing:
            while count[tag] and close() != tag:
                pass
        elif tag not in VOID:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_ and open_[-1].tag == tag:
                close()
            above = open_[-1] if open_ else None
            inside = above is not None and above.article
            aside = tag in ASIDE or (tag == "header" and not inside)
            heading = bool(_HEADING.fullmatch(tag)) or (above is not None and above.heading)
            one = Element(tag, above, aside, _marks_aside(tag, attributes, inside), inside or tag in ("article", "main"), heading)
            one.path = above.path if above else ()
            if tag in NODES and len(one.path) < MOST_LEVELS:
                one.path += (one,)
            elements.append(one)
            open_.append(one)
            count[tag] += 1
    flush()
    for one in reversed(elements):
        if one.above:
            one.above.holds |= one.holds | ({one.tag} & {"article", "main"})
    for one in elements:
        one.settle()
    for one, block in found:
        if one:
            block.aside, block.doubtful, block.article = one.aside, one.doubtful, one.article
    return [block for _, block in found]


def content_blocks(html: str | None) -> list[Block]:
    """The blocks of a page that are no aside, and only those in its article or main element if it has one.

    An article that is short beside the other text is a teaser, and left out.

    Doubtful blocks count if the page has no other article and they hold more
    text than the rest: then they are the page, not an addition to it.
    """
    shown = [one for one in read_blocks(html) if not one.aside]
    clear = [one for one in shown if not one.doubtful]
    inside = [one for one in clear if one.article]
    outside = [one for one in clear if not one.article]
    if inside:
        sizes = [sum(len(one.text) for one in part) for part in (inside, outside)]
        return outside if sizes[1] > 2 * sizes[0] else inside
    length = sum(len(one.text) for one in clear)
    return shown if sum(len(one.text) for one in shown) > 2 * length else clear


def template_key(block: Block) -> str | None:
    """What the block is counted by as a part of the template; None if it is none on any account.

    Passages and headlines of an article belong to it however many pages share
    them.  Only a label such as "Share this" may be template there.
    """
    digest = xxhash.xxh64_hexdigest(block.text)
    if not block.article:
        return digest
    words = block.text.lower().split()
    label = len(words) <= LABEL_WORDS and words[0] in ACTIONS and not _SENTENCE.search(block.text)
    return LABEL + digest if label and not block.heading else None


@dataclass
class Layout:
    """A node of a page's or wrapper's tree: pages that have each of its texts, and its child nodes in order."""

    name: str = ""
    texts: dict[str, int] = field(default_factory=dict)
    children: list[Layout] = field(default_factory=list)

    @classmethod
    def of(cls, blocks: list[Block]) -> tuple[Layout, list[tuple[Layout, str | None]]]:
        """The layout of a page, and the node and key of each of its blocks."""
        root, nodes, places = cls(), {}, []
        for block in blocks:
            node = root
            for element in block.path:
                if element not in nodes:
                    nodes[element] = cls(element.tag)
                    node.children.append(nodes[element])
                node = nodes[element]
            key = template_key(block)
            if key:
                node.texts[key] = 1
            places.append((node, key))
        return root, places

    @classmethod
    def load(cls, data: list) -> Layout:
        name, texts, children = data
        return cls(name, texts, [cls.load(child) for child in children])

    def dump(self) -> list:
        return [self.name, self.texts, [child.dump() for child in self.children]]

    def all_texts(self) -> set[str]:
        return set(self.texts).union(*(child.all_texts() for child in self.children))

    def only(self, wanted: Callable[[str, int], bool]) -> Layout:
        """The tree with the wanted texts, without nodes that have none."""
        children = [child.only(wanted) for child in self.children]
        texts = {key: n for key, n in self.texts.items() if wanted(key, n)}
        return Layout(self.name, texts, [child for child in children if child.texts or child.children])


def match_trees(a: Layout, b: Layout) -> tuple[int, list[tuple[Layout, Layout]]]:
    """Simple tree matching: the most nodes and texts that pair up in order, and the pairs of children.

    Children left over are paired by name, so that nodes which moved stay one node.
    """
    if a.name != b.name:
        return 0, []
    n, m = len(a.children), len(b.children)
    best = [[0] * (m + 1) for _ in range(n + 1)]
    size = [[match_trees(x, y)[0] for y in b.children] for x in a.children]
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + size[i - 1][j - 1])
    pairs, left, free, i, j = [], {}, [], n, m
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            left.setdefault(a.children[i].name, []).append(a.children[i])
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            free.append(b.children[j])
        else:
            i, j = i - 1, j - 1
            pairs.append((a.children[i], b.children[j]))
    pairs.reverse()
    for child in reversed(free):
        if left.get(child.name):
            pairs.append((left[child.name].pop(), child))
    return best[n][m] + 1 + len(a.texts.keys() & b.texts.keys()), pairs


def merge(wrapper: Layout, page: Layout) -> None:
    """Align page with wrapper, add up the texts of matched nodes and take in the other nodes."""
    for key, n in page.texts.items():
        wrapper.texts[key] = wrapper.texts.get(key, 0) + n
    _, pairs = match_trees(wrapper, page)
    matched = {id(b) for _, b in pairs}
    for a, b in pairs:
        merge(a, b)
    wrapper.children += [child for child in page.children if id(child) not in matched]


def aligned_nodes(wrapper: Layout, page: Layout) -> Iterator[tuple[int, Layout]]:
    """The identity of each node of page that the wrapper has, and the wrapper's node."""
    yield id(page), wrapper
    for a, b in match_trees(wrapper, page)[1]:
        yield from aligned_nodes(a, b)


def _merge_all(layouts: Iterable[str]) -> Layout:
    wrapper = Layout()
    for layout in sorted(layouts):
        merge(wrapper, Layout.load(json.loads(layout)))
    return wrapper


def learn_wrappers(pages: DataFrame, *, least_pages: int = 10, template_share: float = 0.5) -> DataFrame:
    """host and wrapper of each host of pages (host, html) that has a template.

    The wrapper is a layout as JSON with the texts that an aligned node holds in
    over template_share of the host's pages, and labels inside articles that all
    pages have.  Pages with the same content count once; a host of fewer than
    least_pages such pages has no template.
    """

    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            rows = []
            for host, html in zip(block.column("host").to_pylist(), block.column("html").to_pylist()):
                blocks = content_blocks(html)
                content = xxhash.xxh64_intdigest("\x1f".join(one.text for one in blocks)) - (1 << 63)
                layout = Layout.of(blocks)[0].only(lambda key, n: True)
                rows.append((host, content, json.dumps(layout.dump()), sorted(layout.all_texts())))
            kinds = (pa.string(), pa.int64(), pa.string(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["host", "content", "layout", "texts"]
            )

    seen = pages.mapInArrow(layouts, "host string, content long, layout string, texts array<string>")
    unlike = seen.groupBy("host", "content").agg(F.min(F.struct("layout", "texts")).alias("page"))
    unlike = settle(unlike.select("host", "page.*"), "layouts")
    counts = unlike.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages")).where(F.col("n_pages") >= least_pages)
    texts = unlike.select("host", F.explode("texts").alias("text")).groupBy("host", "text").agg(F.count(F.lit(1)).alias("n"))
    often = texts.where(F.col("n") >= template_share * least_pages).join(counts, "host")
    often = often.where(F.col("n") > template_share * F.col("n_pages"))
    often = often.groupBy("host", "n_pages").agg(F.collect_list("text").alias("often"))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = []
            for layout, often in zip(batch.column("layout").to_pylist(), batch.column("often").to_pylist()):
                wanted = set(often)
                short.append(json.dumps(Layout.load(json.loads(layout)).only(lambda key, n: key in wanted).dump()))
            columns = [batch.column("host"), batch.column("n_pages"), pa.array(short, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "n_pages", "layout"])

    def times(layout: str, count: int) -> str:
        def scaled(node: Layout) -> Layout:
            return Layout(node.name, {key: n * count for key, n in node.texts.items()}, [*map(scaled, node.children)])

        return json.dumps(scaled(Layout.load(json.loads(layout))).dump())

    def align_part(key, table):
        layouts = map(times, table.column("layout").to_pylist(), table.column("n").to_pylist())
        wrapper = json.dumps(_merge_all(layouts).dump())
        return pa.table({"host": [key[0].as_py()], "n_pages": [key[1].as_py()], "layout": [wrapper]})

    def align_host(key, table):
        total = key[1].as_py()

        def constant(text: str, n: int) -> bool:
            return n == total if text.startswith(LABEL) else n > template_share * total

        wrapper = _merge_all(table.column("layout").to_pylist()).only(constant)
        return pa.table({"host": [key[0].as_py()], "wrapper": [json.dumps(wrapper.dump())]})

    schema = "host string, n_pages long, layout string"
    short = unlike.select("host", "layout").join(often, "host").mapInArrow(shorten, schema)
    short = short.groupBy("host", "n_pages", "layout").agg(F.count(F.lit(1)).alias("n"))
    part = F.expr(f"pmod(xxhash64(layout), 1 + n_pages div {PART_PAGES})").alias("part")
    parts = short.groupBy("host", "n_pages", part).applyInArrow(align_part, schema)
    return settle(parts.groupBy("host", "n_pages").applyInArrow(align_host, "host string, wrapper string"), "wrappers")


def extract_main_text(pages: DataFrame, *, keep: list[str] | None = None, template_share: float = 0.5) -> DataFrame:
    """pages (url, html) with the main text of each page.

    Blocks that are no aside and not in the template of the host are joined by
    single spaces in page order.  If the page has an article or main element,
    only blocks in it count.  A null or empty page, or one without content, has
    an empty text.  Pages without a host in their URL count as one host.
    """
    keep = pages.columns if keep is None else keep
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit("")).alias("host")
    wrappers = learn_wrappers(pages.select(host, "html"), template_share=template_share)
    kept = [c for c in keep if c not in ("text", "html")]
    row = F.struct(*(F.col(f"`{c}`") for c in kept), F.lit("").alias("text")).alias("row")  # names in it cannot clash
    joined = pages.select(row, "html", host).join(wrappers, "host", "left").select("row", "html", "wrapper")
    schema = joined.select("row.*").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            texts = [main_text(*page) for page in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist())]
            columns = [row.field(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*kept, "text"])

    return joined.mapInArrow(run, schema)


def main_text(html: str | None, wrapper: str | None) -> str:
    """Text of the blocks of a page that are content under its host's wrapper."""
    blocks = content_blocks(html)
    if not wrapper:
        return " ".join(one.text for one in blocks)
    layout, places = Layout.of(blocks)
    nodes = dict(aligned_nodes(Layout.load(json.loads(wrapper)), layout))
    constant = [id(node) in nodes and key in nodes[id(node)].texts for node, key in places]
    return " ".join(one.text for one, left_out in zip(blocks, constant) if not left_out)
