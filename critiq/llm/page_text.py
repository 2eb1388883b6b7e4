"""The main text of web pages, by templates deduced from pages of the same host."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.llm.tables import with_results
from critiq.session import stored

#: A comment, or a tag with its attributes. Quotes matter only right after ``=``; elsewhere they are ordinary characters.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.S
)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
#: Elements whose end tag may be missing; they never hold the page's layout.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "option", "html", "body", "head"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
PLACES = (
    r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|post|list|area|bar|box|body|block|section|"
    r"inner|outer|wrap|wrapper|container|links?|buttons?|icons?|items?|posts|form|[0-9]+)"
)
#: Classes, ids and roles that mark an element as page furniture. The whole name must say so: "site-footer" does, while
#: "no-sidebar" and "social-sciences" do not.
FURNITURE_NAME = re.compile(
    rf"(?:{PLACES}[_-]+)*(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|pagination|popup|promo|promotions?|related|replies|share|sharing|sidebar|"
    rf"social|sponsor(?:s|ed)?|subscribe|widget|complementary|contentinfo)(?:[_-]+{PLACES})*", re.I,
)
INSIDE = re.compile(r"/(?:article|main)[.\[]")
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A piece of text without line breaks. ``path`` names the layout elements around it.

    ``named`` is the length of the path of the innermost one that is furniture by its own name. ``aside`` tells
    whether the block is furniture by names alone, going by the page's first article or main element.
    """

    path: str
    text: str
    named: int
    aside: bool


def page_blocks(html: str | None) -> list[Block]:
    """A page's text blocks in order. A block ends at every tag that is not inline.

    Elements in a path carry their classes without numbers, and their place among siblings of the same name, so that a
    path stands for one element of a page. Elements around the first article or main element are never furniture.
    """
    html = html or ""
    blocks: list[tuple[str, str, tuple[int, ...], int]] = []
    # Per open element: its name, its path, the furniture around it, the same by path length, and its children so far.
    stack: list[tuple[str, str, tuple[int, ...], int, Counter]] = [("", "", (), 0, Counter())]
    framed: set[str] = set()
    around: set[int] = set()
    parts: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, marks, named, _ = stack[-1]
            blocks.append((path, text, marks, named))

    while tag := MARKUP.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close_block()
        if tag[1]:
            if any(name == open_[0] for open_ in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and name not in LOOSE and name not in INLINE and not tag[3].endswith("/"):
            names = " ".join(next(filter(None, m.groups()[1:]), "") for m in NAMES.finditer(tag[3])).split()
            _, above, marks, named, children = stack[-1]
            label = name + "".join(f".{word}" for word in names if not re.search(r"[\d/]", word))
            children[label] += 1
            path = f"{above}/{label}[{children[label]}]"
            furniture = name in FURNITURE or any(map(FURNITURE_NAME.fullmatch, names))
            if name in ("article", "main") and not furniture and name not in framed:
                framed.add(name)
                around.update(marks)
            stack.append((
                name, path, (*marks, at) if furniture else marks, len(path) if furniture else named, Counter()))
    parts.append(html[at:])
    close_block()
    article = any(INSIDE.search(path) for path, _, marks, _ in blocks if around.issuperset(marks))
    return [
        Block(path, text, named, not around.issuperset(marks) or (article and not INSIDE.search(path)))
        for path, text, marks, named in blocks
    ]


def page_slots(blocks: list[Block]) -> list[tuple[str, int, int, int]]:
    """``(path, blocks, words, text)`` of every element with text in it: what stands right in it, not further down.

    ``text`` is a checksum of those blocks.
    """
    slots: dict[str, list[int]] = {}
    for block in blocks:
        path = block.path
        while path and path not in slots:
            slots[path] = [0, 0, 0]
            path = path[: path.rfind("/")]
        if block.path:
            own = slots[block.path]
            own[:] = own[0] + 1, own[1] + block.text.count(" ") + 1, crc32(block.text.encode(), own[2])
    return [(path, *found) for path, found in slots.items()]


def host_templates(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """What the pages of each host have in common: ``(_host, _region, _fixed)``.

    A page's tokens are its elements. Each has an occurrence vector, which says on which pages of the host it occurs. Tokens
    with equal vectors form a class; one of two tokens or more that spans half of the pages is valid, and valid classes nest
    along their elements' paths into the host's template. Vectors are compared by a sum with one random weight per page, so
    that they add up in any order and are never gathered.

    What the template leaves open are slots for text. Those with more blocks on some pages than on others hold the articles:
    ``_region`` is the innermost element of the template around nine tenths of their words (or of all words, if no slot is
    like that). ``_fixed`` lists elements of the template with the same text everywhere. Hosts with fewer than
    ``least_pages`` pages, and those whose pages are all alike, have no template.
    """
    slots = pages.select("_host", F.xxhash64("page_id", "url").cast("decimal(38,0)").alias("weight"), F.inline("_slots"))
    host, same_vector = Window.partitionBy("_host"), Window.partitionBy("_host", "vector")
    sizes = pages.groupBy("_host").agg(F.count(F.lit(1)).alias("of")).where(F.col("of") >= least_pages)
    tokens = slots.groupBy("_host", "path").agg(
        F.sum("weight").alias("vector"), F.count(F.lit(1)).alias("pages"), F.sum("words").alias("words"),
        (F.min("blocks") < F.max("blocks")).alias("grows"), (F.min("text") == F.max("text")).alias("same"),
    ).join(sizes, "_host").withColumns({
        "valid": (F.col("pages") * 2 >= F.col("of")) & (F.count(F.lit(1)).over(same_vector) >= 2),
        "any_grows": F.max("grows").over(host),
    }).withColumn("open_words", F.when(F.col("grows") | ~F.col("any_grows"), F.col("words")).otherwise(0))
    upwards = F.expr("transform(sequence(2, size(split(path, '/'))), n -> substring_index(path, '/', n))")
    held = tokens.where("open_words > 0").select("_host", "open_words", F.explode(upwards).alias("path")).groupBy(
        "_host", "path").agg(F.sum("open_words").alias("held"))
    judged = tokens.join(held, ["_host", "path"], "left").withColumn("all_words", F.sum("open_words").over(host))
    around = F.col("valid") & (F.col("held") * 10 >= F.col("all_words") * 9) & ~F.col("path").rlike(r"/h[1-6][^/]*$")
    return judged.groupBy("_host").agg(
        F.max_by(F.when(around, F.col("path")), F.when(around, F.length("path"))).alias("_region"),
        F.collect_list(F.when(F.col("valid") & F.col("same") & (F.col("words") > 0), F.col("path"))).alias("_fixed"),
        F.min("same").alias("alike"),
    ).where("NOT alike").drop("alike")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``key``, ``url``, ``text`` and ``n_chars``.

    Takes the blocks that fill the open slots of the host's template: those in its article region, and a main heading just
    outside, without text that is the same on all pages. Within the region, elements that are page furniture by their
    names are left out, such as forms and comments. Pages of hosts without a template, or without text in its region, go by
    names alone. Blocks are joined by an empty line, with single spaces and decoded character references. A page without
    any has an empty text; so has one whose ``html`` is NULL. Pages without a valid URL count as one host.
    """

    def start():
        def split(sources):
            found = [page_blocks(source) for source in sources]
            return found, [page_slots(page) for page in found]

        return split

    source = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("_html"))
    kinds = (
        "_blocks array<struct<path:string,text:string,named:int,aside:boolean>>, "
        "_slots array<struct<path:string,blocks:bigint,words:bigint,text:bigint>>"
    )
    blocks = stored(
        with_results(source, "_html", kinds, start).drop("_html")
        .withColumn("_host", F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))),
        "page-blocks",
    )
    templates = stored(host_templates(blocks), "page-templates")
    region = F.col("_region")
    inside = lambda b: F.startswith(F.concat(b["path"], F.lit("/")), F.concat(region, F.lit("/")))
    heading = lambda b: b["path"].rlike(r"/h1[^/]*$") & F.startswith(region, F.regexp_replace(b["path"], r"h1[^/]*$", ""))
    judged = blocks.drop("_slots").join(templates, "_host", "left").withColumn(
        "_deduced", F.coalesce(F.exists("_blocks", inside), F.lit(False)))
    fixed = lambda b: F.coalesce(F.array_contains("_fixed", b["path"]), F.lit(False))
    by_template = lambda b: (inside(b) & (b["named"] <= F.length(region))) | heading(b)
    taken = F.filter("_blocks", lambda b: F.when(F.col("_deduced"), by_template(b)).otherwise(~b["aside"]) & ~fixed(b))
    text = F.array_join(F.transform(taken, lambda b: b["text"]), "\n\n")
    return judged.select(F.col("page_id").alias(key), F.col("url").alias(url), text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
