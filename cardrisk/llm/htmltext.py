"""The main text of web pages, found with a style tree for each site.

Pages of one site share a layout.  Merging their element trees shows which
branches carry it: a branch that looks the same on every page and whose texts
come back from page to page is part of the layout, while articles differ in
both.  For each branch of a host's merged tree, two entropies measure this: that
of its presentation (the sequences of child elements) and that of its content
(the pages on which each text appears).  Branches of low importance are removed
from every page of the host.

What HTML itself or a common class name says about an element is known before
any statistics.  The tree also judges the branches inside an article; as they are
likely to be text, only those of very low importance go.  The fewer pages a site
has, the more alike they must be before anything is removed.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import map_texts, named, saved

#: Elements that never hold article text.
NO_TEXT = frozenset("head script style template noscript svg math iframe object canvas audio video select textarea button form nav footer aside dialog menu".split())
#: Elements that hold the article by definition.
ARTICLE = frozenset(["article", "main"])
#: Elements that no name turns into a part around an article.
NEVER_AROUND = ARTICLE | {"html", "body"}
#: Words in class, id or role that name parts around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus feedback footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo related search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that such names are put together with: ``site-footer`` is a footer, but ``related-work`` is not a list of links.
WITH_AROUND = frozenset(
    "area articles bar block bottom box button buttons column container content form global group icons inner item items left links list main mobile "
    "overlay page panel posts primary reader readers right row secondary section site slot stories thread top unit user users wrap wrapper".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line; all others begin a new block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CLOSES_P = re.compile(r"(?:address|article|aside|blockquote|div|dl|fieldset|footer|form|h[1-6]|header|hr|main|menu|nav|ol|p|pre|section|table|ul)$")
_RAW = re.compile(r"(?:script|style|textarea|title|iframe|noscript|template)$")
# A quote only begins a value right after an equals sign; elsewhere it is a character like any other.
_VALUE = r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]*)"""
_TAG = re.compile(rf"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|{_VALUE})*+)(?:>|$)""", re.S)
_ATTRIBUTE = re.compile(rf"""([^\s=>/"']+)\s*({_VALUE})""")

GAMMA = 0.9
LEAST_IMPORTANCE = 0.5
#: The same for branches inside an article.
LEAST_IN_ARTICLE = 0.25
#: Any branch counts as important on this many pages besides those of the site, so a few pages alone prove little.
PRIOR_PAGES = 2


def _names(attributes: str) -> list[str]:
    """All names in class, id and role, in lower case."""
    values = (value[1:].strip().strip("\"'") for name, value in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role"))
    return [name for value in values for name in value.lower().split()]


def names_layout(name: str) -> bool:
    """Whether a whole class name, id or role says that an element stands around the article."""
    parts = {p for p in re.split(r"[^a-z]+", name) if p}
    return bool(parts & AROUND) and parts <= AROUND | WITH_AROUND


class _Element:
    __slots__ = ("tag", "path", "parent", "beside", "role", "children", "article", "form", "size")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names = _names(attributes) if attributes else []
        label = tag + "".join("." + n for n in sorted({part for n in names for part in n.split("/")}) if n and not n.isdigit())
        self.tag, self.parent, self.children, self.role, self.size = tag, parent, [], "", 0
        self.path = f"{parent.path}/{label}" if parent else label
        # The outermost article, or else the main part, and the form that the element's text belongs to.
        self.article, self.form = (parent.article, parent.form) if parent else (None, None)
        nested = self.article is not None and self.article.tag == "article"
        if tag in ARTICLE and not nested:
            self.article = self
        if tag == "form":
            self.form = self
        # An article inside another one can be a comment on it.
        named = tag not in NEVER_AROUND or tag == "article" and nested
        self.beside = tag in NO_TEXT or named and any(map(names_layout, names))


def _set_roles(elements: list[_Element]) -> None:
    """Tell articles from what stands around them, for all elements in page order.

    Whatever its name, an element around the page's longest article is only a
    container, and so are others of the same path, and a form with most of the
    page's text.
    """
    longest = max((e for e in elements if e.article is e), key=lambda e: e.size, default=None)
    containers = set()
    while longest:
        containers.add(longest.path)
        longest = longest.parent
    for e in elements[1:]:
        inside = e.parent.role
        beside = e.beside and not (e.tag == "form" and 2 * e.size > elements[0].size)
        if inside == "around" or (beside or e.tag == "header" and inside != "article") and e.path not in containers:
            e.role = "around"
        else:
            e.role = "article" if e.tag in ARTICLE else inside


def read_page(page: str | None) -> tuple[list[tuple[str, str, str]], dict[str, str]]:
    """Blocks of text as (path, role, text) in page order, and the child elements of every path.

    Tolerates what browsers do: unclosed and wrongly nested elements, missing
    quotes, and pages that end anywhere.
    """
    page = page or ""
    root = _Element("", "", None)
    stack, elements, blocks, shapes, text = [root], [root], [], {}, []

    def end_block():
        words = "".join(text).split()
        text.clear()
        if words:
            last, words = stack[-1], " ".join(words)
            blocks.append((last, words))
            if not _RAW.match(last.tag):
                for whole in (root, last.article, last.form):
                    if whole:
                        whole.size += len(words)

    def close(depth: int):
        end_block()
        for element in stack[depth:]:
            shapes[element.path] = f"{shapes.get(element.path, '')}({' '.join(element.children)})"
        del stack[depth:]

    at = 0
    while found := _TAG.search(page, at):
        if found.start() > at:
            text.append(html.unescape(page[at : found.start()]))
        at = found.end()
        end, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if end:
            if tag not in _INLINE:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                close(depth) if depth else end_block()
            continue
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        if _RAW.match(tag):
            closing = re.compile(f"</{tag}", re.I).search(page, at)
            at = closing.start() if closing else len(page)
        if tag == "body":
            close(next((i for i in range(1, len(stack)) if stack[i].tag == "head"), len(stack)))
        elif _CLOSES_P.match(tag):
            close(next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "p"), len(stack)))
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option") and stack[-1].tag == tag:
            close(len(stack) - 1)
        end_block()
        stack[-1].children.append(tag)
        if tag not in _VOID:
            stack.append(_Element(tag, attributes, stack[-1]))
            elements.append(stack[-1])
    text.append(html.unescape(page[at:]))
    close(1)
    end_block()
    _set_roles(elements)
    return [(element.path, element.role, words) for element, words in blocks], shapes


def _prefixes(path: str, inside: bool = False) -> list[str]:
    """All branches that a path lies on, or only those inside its innermost article."""
    parts = path.split("/")
    top = max((n for n, part in enumerate(parts, 1) if part.split(".")[0] in ARTICLE), default=1) if inside else 1
    return ["/".join(parts[:n]) for n in range(top + 1, len(parts) + 1)]


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """``host`` and ``branches``: the paths to remove from pages of that host, from ``pages(host, html)``.

    Pages of a host with the same text count once, so an article doesn't look
    like layout because the site has many copies of it.
    """

    def work(hosts, pages):
        digests, seen = [], []
        crc = lambda text: zlib.crc32(text.encode("utf-8", "surrogatepass"))
        for page in pages:
            blocks, shapes = read_page(page)
            blocks = [(path, text) for path, role, text in blocks if role != "around"]
            digests.append(hashlib.sha256("\n".join(text for _, text in blocks).encode("utf-8", "surrogatepass")).digest()[:16])
            found = {(path, "text", value) for p, text in blocks for value in [crc(text)] for path in _prefixes(p)}
            seen.append([("", "page", 0), *((path, "shape", crc(shape)) for path, shape in shapes.items()), *sorted(found)])
        return hosts, digests, seen

    part = pa.struct([("path", pa.string()), ("kind", pa.string()), ("value", pa.int64())])
    schema = pa.schema([("host", pa.string()), ("digest", pa.binary()), ("seen", pa.list_(part))])
    distinct = map_texts(pages, work, schema).groupBy("host", "digest").agg(F.min("seen").alias("seen"))
    seen = distinct.select("host", F.inline("seen")).groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    seen = saved(seen, "style-tree")
    total = seen.where("kind = 'page'").select("host", F.col("n").alias("pages")).where("pages > 1")
    shapes = seen.where("kind = 'shape'").groupBy("host", "path").agg(F.sum("n").alias("m"), F.count("*").alias("styles"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    # Entropy of shares n/m to the base m: 0 if all pages look the same, 1 if no two do.
    shapes = shapes.where("m > 1").select("host", "path", "styles", (1 - F.col("nlogn") / (F.col("m") * F.log("m"))).alias("presentation"))
    texts = seen.where("kind = 'text'").groupBy("host", "path").agg(F.avg(F.log("n")).alias("spread"))
    texts = texts.join(total, "host").select("host", "path", "pages", (1 - F.col("spread") / F.log("pages")).alias("content"))
    own = F.pow(F.lit(GAMMA), F.col("styles"))
    measured = (1 - own) * F.col("presentation") + own * F.col("content")
    importance = (measured * F.col("pages") + PRIOR_PAGES) / (F.col("pages") + PRIOR_PAGES)
    least = F.when(F.col("path").rlike(f"/({'|'.join(sorted(ARTICLE))})([.][^/]*)?/"), LEAST_IN_ARTICLE).otherwise(LEAST_IMPORTANCE)
    low = texts.join(shapes, ["host", "path"]).where(importance < least)
    return low.groupBy("host").agg(F.collect_set("path").alias("branches"))


def main_text(page: str | None, branches: frozenset[str] = frozenset()) -> str:
    """The page's article, one block per line, without the given branches.  A page that marks no article gives all that no rule removes."""
    blocks, _ = read_page(page)
    wanted = "article" if any(role == "article" for _, role, _ in blocks) else ""
    return "\n".join(text for path, role, text in blocks if role == wanted and not (branches and branches.intersection(_prefixes(path, role == "article"))))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; an empty text for null, empty and article-free pages.

    Character references are decoded, white space inside a block becomes one
    space, and blocks stand in page order, one per line.  Pages without a usable
    address form a site of their own.
    """
    host = F.lower(F.regexp_extract(F.coalesce(named(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    rows = pages.select(host.alias("host"), named(html_col).alias("html"), named(id_col).cast("long").alias("page_id"), named(url_col).alias("url"))
    branches = saved(unimportant_branches(rows.select("host", "html")), "branches")
    joined = rows.join(branches, "host", "left").select("page_id", "html", "url", "branches")

    def work(ids, pages, urls, branches):
        return ids, urls, [main_text(page, frozenset(low or ())) for page, low in zip(pages, branches)]

    return map_texts(joined, work, pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]))
