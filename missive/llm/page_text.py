"""Main text of web pages, without what the pages of a host repeat.

The template of a host is deduced from its pages: blocks of text with the same occurrence vector, that is
on exactly the same pages, form an equivalence class. Classes on most pages of the host make up its template.
On a page, a class is valid if its blocks stand in their usual order and it does not cross a larger one, so that
classes are nested; what valid classes leave open are the slots, whose text is extracted.

Text below elements named as menus, notices, adverts and the like never counts, and where a page marks its
article, only that does. An element that holds the main text itself may have any name. Within a marked article,
only elements with a name of their own can belong to the template: plain paragraphs that many articles share,
such as a licence, are part of them. Lists of links are text like any other.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.common import map_rows, settle

SALTS = 32
LEAST_PAGES = 5

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|[\"'=])*+)(>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
#: Names that tell what a page has or lacks around the text, as in "with-sidebar".
LAYOUT = re.compile(r"(?<!\S)(?:no|has|with|without)[-_]\S+")
#: Elements whose content is never text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "button", "object", "math"}
#: Those that end where they begin if written like <svg/>, and those that a page may leave open.
EMPTY, OPEN = {"svg", "math"}, {"svg", "math", "noscript", "template", "select", "button", "object"}
#: Elements around the main text.
BESIDE = {"nav", "footer", "aside", "dialog", "menu", "head"}
#: Elements within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in class, id or role that name something other than the article.
BOILERPLATE = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "reply", "respond", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "commentlist",
    "commentform", "responses", "replies"}
#: Those of them that also end names of other things, as in "market-share", and what may stand before them.
LAST_WORDS, OWNERS = {"share", "responses", "replies", "reply", "related"}, {"article", "entry", "page", "post", "reader", "site", "user"}


def names_boilerplate(name: str, in_article: bool) -> bool:
    """Whether a class, id or role names something other than the article, which may have a header."""
    words = [word for word in re.split(r"[^a-z]+", name) if word and not (in_article and word == "header")]
    return any(word in BOILERPLATE and (word not in LAST_WORDS or {*words[:i]} <= OWNERS | BOILERPLATE)
               for i, word in enumerate(words))


class Element:
    """``apart``: hidden, or below an element that never holds the main text. ``mark``: the nearest
    element, this one or one above, whose name says that it stands beside the text. ``part``: in an
    element with a name of its own within the article."""

    __slots__ = ("name", "above", "main", "apart", "mark", "part")

    def __init__(self, name: str, attributes: str, above: "Element | None"):
        given = {key.lower(): "".join(value) for key, *value in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = " ".join(given.get(key, "") for key in ("class", "id", "role")).lower()
        names = LAYOUT.sub("", names).split()
        self.name, self.above = name, above
        self.main = name in ("article", "main") or bool(above and above.main)
        whole = name in ("html", "body")
        hidden = given.get("hidden", "false").lower() != "false" or bool(
            re.search(r"display\s*:\s*none", given.get("style", ""), re.I))
        self.apart = bool(above and above.apart) or name in BESIDE or (name == "header" and not self.main) or (
            hidden and not whole)
        # An article has a header of its own, with its title.
        named = name == "form" or any(names_boilerplate(given_name, self.main) for given_name in names)
        self.part = bool(above and above.main and (above.part or (names and name not in INLINE)))
        self.mark = self if named and not whole and name != "main" else above.mark if above else None


def read_page(page: str) -> Iterator[tuple[Element, str | None]]:
    """(element, None) for every start tag and (element, text) for every text below one."""
    stack: list[Element] = []
    at, root = 0, Element("", "", None)
    while at < len(page):
        tag = TOKEN.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            yield (stack[-1] if stack else root), text
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or not tag[4]:
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                closed = stack[depth]
                del stack[depth:]
                if name not in INLINE:
                    yield closed, None
            continue
        if name in RAW:
            if not (name in EMPTY and tag[3].endswith("/")):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else at if name in OPEN else len(page)
            continue
        if name not in INLINE and name not in VOID:
            while stack and (stack[-1].name in INLINE or stack[-1].name == "p" or name == stack[-1].name == "li"):
                stack.pop()
        element = Element(name, tag[3], stack[-1] if stack else root)
        if name not in VOID:
            stack.append(element)
        if name not in INLINE:
            yield element, None


def wrappers(pieces: list[tuple[Element, str | None]]) -> set[Element | None]:
    """The elements that hold the main text although their names say otherwise, and None.

    Those are the ones around <main>. Where no article stands free, also the ones around the
    longest text, if all that stands free is shorter.
    """
    found: set[Element | None] = {None}

    def free(element: Element) -> None:
        mark = element.mark
        while mark not in found:
            found.add(mark)
            mark = mark.above.mark

    for element, _ in pieces:
        if element.name == "main" and not element.apart:
            free(element)
    sizes: dict[Element | None, int] = {None: 0}
    for element, text in pieces:
        if text and not element.apart and (size := len(text.strip())):
            if element.mark in found and element.main:
                return found
            mark = None if element.mark in found else element.mark
            sizes[mark] = sizes.get(mark, 0) + size
    longest = max(sizes, key=sizes.get)
    if longest:
        free(longest)
    return found


def text_blocks(page: str) -> tuple[list[str], list[int | None], bool]:
    """The blocks of text in page order, with white space made single spaces; a token for each that can
    belong to a template; and whether they are a marked article. Elements within a line do not end a block.

    Tokens are hashes of a block's text and of how many times it came before on the page.
    """
    marked, other = [[]], [[]]
    pieces = list(read_page(page))
    around = wrappers(pieces)
    for element, text in pieces:
        if text is None:
            marked.append([])
            other.append([])
        elif not element.apart and element.mark in around:
            (marked if element.main else other)[-1].append((html.unescape(text), element.part))
    article, rest = ([(text, any(part for _, part in block)) for block in blocks
                      if (text := " ".join("".join(piece for piece, _ in block).split()))] for blocks in (marked, other))
    earlier: Counter[str] = Counter()
    tokens = []
    for text, part in article or rest:
        tokens.append(token_hash(text, earlier[text]) if part or not article else None)
        earlier[text] += 1
    return [text for text, _ in article or rest], tokens, bool(article)


def token_hash(text: str, earlier: int) -> int:
    return int.from_bytes(blake2b(f"{earlier} {text}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def find_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the equivalence classes on more than half of a host's pages, the most frequent
    first. A class is an array of tokens in their usual order.

    An occurrence vector is kept as two sums of hashes of the pages that it names. Pages count as
    tokens too (null), as the vector of a block on all pages is that of the pages themselves.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int | None], list[int]] = {}
            for host, page, first, second in zip(*batch.to_pydict().values()):
                _, tokens, _ = text_blocks(page)
                for place, token in [(-1, None), *((i, token) for i, token in enumerate(tokens) if token is not None)]:
                    sums = found.setdefault((host, token), [0, 0, 0, 0])
                    sums[:] = sums[0] + 1, sums[1] + first, sums[2] + second, sums[3] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array([host for host, _ in found], pa.string()), pa.array([token for _, token in found], pa.int64()),
                 *(pa.array([sums[i] for sums in found.values()], pa.int64()) for i in range(4))],
                names=["host", "token", "pages", "first", "second", "places"])

    in_vector = [F.xxhash64("page_id", F.lit(n)).bitwiseAND(F.lit((1 << 31) - 1)).alias(f"vector_{n}") for n in (1, 2)]
    sums = [F.sum(name).alias(name) for name in ("pages", "first", "second", "places")]
    counts = settle(pages.select("host", "html", *in_vector)
                    .mapInArrow(count, "host string, token long, pages long, first long, second long, places long")
                    .groupBy("host", "token").agg(*sums).where(2 * F.col("pages") > LEAST_PAGES), "tokens")
    hosts = (counts.where(F.col("token").isNull() & (F.col("pages") >= LEAST_PAGES))
             .select("host", F.col("pages").alias("host_pages")))
    classes = (counts.where("token is not null").join(hosts, "host").where(2 * F.col("pages") > F.col("host_pages"))
               .groupBy("host", "pages", "first", "second")
               .agg(F.sort_array(F.collect_list(F.struct("places", "token")))["token"].alias("tokens")))
    return (classes.groupBy("host")
            .agg(F.sort_array(F.collect_list(F.struct("pages", F.size("tokens"), "tokens")), asc=False)["tokens"]
                 .alias("template")))


def in_one_slot(places: list[int], around: list[int]) -> bool:
    """Whether no place of ``around`` stands between the others."""
    return bisect(around, places[0]) == bisect(around, places[-1])


def template_places(tokens: list[int | None], template: list[list[int]]) -> set[int]:
    """The places of the blocks that belong to valid classes."""
    place_of = {token: place for place, token in enumerate(tokens) if token is not None}
    valid: list[list[int]] = []
    for members in template:
        places = [place_of[token] for token in members if token in place_of]
        if (len(places) == len(members) and places == sorted(places)
                and all(in_one_slot(places, other) or in_one_slot(other, places) for other in valid)):
            valid.append(places)
    return {place for places in valid for place in places}


def main_text(page: str, template: list[list[int]]) -> str:
    """The text in the slots of the template. Pages that have no text there are all template, so it is
    theirs; so is what makes up most of a marked article, as near copies of it may fill a host."""
    blocks, tokens, is_article = text_blocks(page)
    cut = template_places(tokens, template)
    own = [text for place, text in enumerate(blocks) if place not in cut]
    if not own or (is_article and 2 * sum(map(len, own)) < sum(map(len, blocks))):
        own = blocks
    return " ".join(own)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    A page without html or article gives an empty text. Hosts with few pages, and pages without an
    address, have no template; their content is told by the names of elements alone. Every row stays.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    known = pages.select("page_id", "url", "html", host.alias("host"))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(SALTS))
    templates = find_templates(known.where("html is not null and host != ''")).withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    joined = known.withColumn("salt", salt).join(templates, ["host", "salt"], "left")

    def make():
        def work(rows: dict) -> dict:
            texts = [main_text(page or "", template or []) for page, template in zip(rows["html"], rows["template"])]
            return {"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": list(map(len, texts))}

        return work

    return map_rows(joined.select("page_id", "url", "html", "template"), make,
                    "page_id long, url string, text string, n_chars long")
