"""The main text of web pages, found by the template that the pages of a host share.

The markup tags and text blocks of a page are its tokens, each told apart by the elements it stands
in. Tokens that occur equally often on every page of a host form an equivalence class. Classes with
enough support make up the host's template: its texts are the host's and not the page's, and its
tags frame the slots that differ from page to page. A page's text is that of its ``article`` or ``main``
elements. Where it has none, the text comes from the slot that holds most of what the host's pages
say, whatever its tags and classes are called. Parts that are no article by their tag or by the
name of their class, such as menus, adverts and comments, are left out of either.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import saved, text_or_empty

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|title|iframe|select|button)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never belong to an article.
ASIDE = frozenset("nav footer aside form menu dialog head".split())
#: What class names, ids and roles call such parts. The last word counts, as in "main-nav", after words for their shape, as in "ad-slot".
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus "
    "footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo related respond share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
SHAPES = frozenset(
    "area articles bar block body bottom box button buttons container content form group icons inner item items left links list main outer panel posts right row section "
    "signup slot thread top unit wrap wrapper".split()
)
HEADERS = frozenset(("header", "site-header", "page-header", "main-header", "top-header", "global-header"))
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CONTENT = frozenset(("article", "main"))
HEADING = re.compile(r">h[1-6](?=[.>]|\Z)")
TITLE = re.compile(r">h1(?=[.>]|\Z)")
LINK = re.compile(r">a(?=[.>]|\Z)")


@lru_cache(1 << 16)
def names_aside(name: str) -> bool:
    """Whether a class name, id or role is one of a part that is no article."""
    words = [w.lower() for w in WORDS.findall(name)]
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return bool(words) and words[-1] in ASIDE_NAMES and words[0] not in ("has", "with", "no")


def blocks(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(path, text, in an article, in a part to leave out) of each tag and each block of text, in page order.

    A tag has no text. The path names the open elements with their classes, the tag itself last.
    """
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # element, path, in an article, left out
    words: list[str] = []

    def flush() -> Iterator[tuple[str, str, bool, bool]]:
        if text := " ".join("".join(words).split()):
            _, path, inside, aside = owner
            yield path, text, inside, aside
        words.clear()

    at, owner = 0, stack[0]
    for m in [*MARKUP.finditer(html), None]:
        if piece := html[at : m.start() if m else len(html)]:
            if not words or not "".join(words).strip():
                owner = stack[-1]
            words.append(unescape(piece))
        if m is None:
            break
        at, name = m.end(), (m["name"] or "").lower()
        if not name:
            continue
        if name in ("br", "hr", "td", "th"):
            words.append(" ")
        if m["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if name in BLOCKS or depth and any(e[0] in BLOCKS for e in stack[depth:]):
                yield from flush()
            if depth:
                yield f"{stack[depth][1]}/", "", stack[depth][2], stack[depth][3]
                del stack[depth:]
            continue
        if name in BLOCKS:
            yield from flush()
            if stack[-1][0] == "p" or name in ("li", "dt", "dd") and stack[-1][0] == name:
                stack.pop()
        _, path, inside, aside = stack[-1]
        marks = [w for found in NAMES.findall(m["rest"]) for w in "".join(found).split()]
        inside |= name in CONTENT
        aside |= name in ASIDE or not inside and (name == "header" or not HEADERS.isdisjoint(marks))
        aside |= name not in (*CONTENT, "html", "body") and any(map(names_aside, marks))
        path = f"{path}>{'.'.join([name, *marks])}"
        yield path, "", inside, aside
        if name not in VOID and not m["rest"].endswith("/"):
            stack.append((name, path, inside, aside))
    yield from flush()


def token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "replace")) - (1 << 63)


def within(path: str, element: str) -> bool:
    return path == element or path.startswith(f"{element}>")


def said_in(found: list[tuple[str, str, bool, bool]]) -> dict[str, tuple[int, int]]:
    """(words, blocks) of the text in each element of a page, by path, without links and parts to leave out.

    ``found`` holds the page's ``blocks``. An element ends where the next block stands outside it.
    """
    out: dict[str, tuple[int, int]] = {}
    opened: list[tuple[str, int, int]] = []
    words = texts = 0
    for path, text, _, aside in [*found, ("", "", False, False)]:
        while opened and not within(path, opened[-1][0]):
            element, words_before, texts_before = opened.pop()
            out[element] = words - words_before, texts - texts_before
        if not text and not path.endswith("/"):
            opened.append((path, words, texts))
        elif text and not aside and not LINK.search(path):
            words, texts = words + text.count(" ") + 1, texts + 1
    return out | {"": (words, texts)}


def main_text(html: str, template: frozenset[int] = frozenset(), slot: int | None = None) -> str:
    """The blocks of a page's article, a line each: those of its article elements, of the host's slot, or of the whole page.

    Texts of the template, given by their tokens, and parts that are not the article's are left out.
    ``slot`` is the token of the tag that opens the slot. A page's first-level headings belong to its article wherever they stand.
    """
    found = list(blocks(html))
    texts = [(path, text, inside) for path, text, inside, aside in found if text and not aside and token(path, text) not in template]
    if articles := [text for _, text, inside in texts if inside]:
        return "\n".join(articles)
    frame = None if slot is None else next((path for path, text, _, _ in found if not text and token(path, "") == slot), None)
    return "\n".join(text for path, text, _ in texts if frame is None or within(path, frame) or TITLE.search(path))


def templates(pages: DataFrame, share: float = 0.9, least_pages: int = 20, most: float = 0.8) -> DataFrame:
    """(host, template, slot): the text tokens of each host's template and the tag of its article's slot, from (host, html) of all its pages.

    Pages of a host that are the same but for their tags count as one: what copies share is not the
    host's. Headings in an article are the article's, also where every article has them.

    A token's occurrence vector is how often it stands on each page; its digest is combined page by
    page, so a host with very many pages is summed up before it is shuffled. Tokens of a host with
    equal vectors are a class. A class belongs to the template if it has at least two tokens and
    stands on ``share`` of the host's pages and on ``least_pages``; its tokens are then as few as
    those of an average page. Only texts that such a class frames with tags are the host's own.

    A tag that stands once on each page frames a slot. The article's is the smallest and innermost one with ``most`` of the
    words that the host's pages say outside links, and with two blocks of text a page. Hosts with fewer than
    ``least_pages`` different pages have no template.
    """

    pages = pages.select("host", F.xxhash64(F.regexp_replace("html", "<[^>]*>", "")).alias("page"), "html")
    copied = saved(pages.groupBy("host", "page").agg(F.count("*").alias("copies")).where("copies > 1").select("host", "page", F.lit(True).alias("copied")), "copied-pages")
    pages = pages.join(copied, ["host", "page"], "left").select("page", F.coalesce("copied", F.lit(False)).alias("copied"), "host", "html")

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for page, copied, host, html in rows.itertuples(index=False):
                found = list(blocks(html))
                said = said_in(found)
                counts = Counter((path, text) for path, text, inside, _ in found if not (text and inside and HEADING.search(path)))
                out.append((host, 0, False, page, copied, 1, *said[""], 0))
                for (path, text), n in counts.items():
                    out.append((host, token(path, text), bool(text), page, copied, n, *(said.get(path, (0, 0)) if n == 1 and not text else (0, 0)), path.count(">")))
            yield pd.DataFrame(out, columns=["host", "token", "is_text", "page", "copied", "n", "words", "blocks", "depth"])

    found = pages.mapInPandas(tokens, "host string, token long, is_text boolean, page long, copied boolean, n long, words long, blocks long, depth int")
    # Pages without copies are summed up at once, the others after one of each is left.
    mark, single = F.xxhash64("page", "n"), F.col("copy").isNull()
    found = found.groupBy("host", "token", "is_text", F.when(F.col("copied"), F.col("page")).alias("copy")).agg(
        F.count("*").alias("rows"), F.bit_xor(mark).alias("all"), F.max(mark).alias("one"), F.max("n").alias("most"), F.max("depth").alias("depth"),
        *(F.when(F.max("copied"), F.max(c)).otherwise(F.sum(c)).alias(c) for c in ("words", "blocks")))
    vectors = found.groupBy("host", "token", "is_text").agg(F.sum(F.when(single, F.col("rows")).otherwise(1)).alias("pages"), 
        F.bit_xor(F.when(single, F.col("all")).otherwise(F.col("one"))).alias("vector"), F.max("most").alias("most"), F.max("depth").alias("depth"), F.sum("words").alias("words"), F.sum("blocks").alias("blocks"))
    vectors = vectors.where(F.col("pages") >= least_pages)
    total = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"), F.col("words").alias("all_words"))
    classes = vectors.join(total, "host").where(F.col("pages") >= share * F.col("all_pages"))
    # So many tokens are on most of a host's pages that one page has as many: the lists stay short.
    frames = ~F.col("is_text") & (F.col("token") != 0) & (F.col("most") == 1) & (F.col("blocks") >= 2 * F.col("pages")) & (F.col("words") >= most * F.col("all_words"))
    nested = classes.groupBy("host", "vector").agg(
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"), F.count_if(~F.col("is_text")).alias("tags"), F.min(F.when(frames, F.struct("words", -F.col("depth"), "token"))).alias("slot"))
    own = F.when(F.col("tags") > 0, F.col("texts")).otherwise(F.array().cast("array<bigint>"))
    return nested.groupBy("host").agg(F.flatten(F.collect_list(own)).alias("template"), F.min("slot").alias("slot")).select("host", "template", "slot.token").withColumnRenamed("token", "slot")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    ``text`` has a line for each block of the page's article, with white space made single and
    character references decoded; it is empty for null and empty pages and for those without an
    article's text. Pages whose url is null or names no host share a template. Repeated rows and
    rows without an id are kept; other columns play no part.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text_or_empty(html_col).alias("html"))
    rows = rows.withColumn("host", F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)))
    found = saved(templates(rows.select("host", "html")), "templates")

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            template = (frozenset() if t is None else frozenset(t.tolist()) for t in batch["template"])
            slots = (None if pd.isna(s) else int(s) for s in batch["slot"])
            texts = [main_text(html, known, slot) for html, known, slot in zip(batch["html"], template, slots, strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url {rows.schema['url'].dataType.simpleString()}, text string, n_chars long"
    return rows.join(found, "host", "left").select("page_id", "url", "html", "template", F.col("slot").cast("string").alias("slot")).mapInPandas(work, schema)
