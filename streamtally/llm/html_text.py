"""Main text of web pages, with the site's template deduced from its other pages.

Each page becomes tokens: its containers with the containers around them, and its
text blocks with theirs. Tokens of a site that occur on the same pages equally often
have the same occurrence vector and form an equivalence class. A class with several
containers on enough pages is the site's template. Smaller classes nest in its slots:
parts that only some pages have, known by a container of their own or by one whose
whole text recurs. The text blocks in all these classes are fixed text. What remains
in the slots is the page's own text, of which the article's slots are taken: the parts
marked as an article that hold such text, or all slots if there are none.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import small_side

# Pages of different text that a class of tokens must occur on, and the least number of containers of a site's template.
LEAST_PAGES, LEAST_CONTAINERS = 10, 3
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe|button)\b.*?(?:</\1\s*>|\Z)"
    # Quotes enclose a value only after "="; elsewhere in a tag they are plain characters.
    r"|<[a-zA-Z/!?](?:[^=>]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+>|<[a-zA-Z/!?][^>]*(?:>|\Z)", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][\w-]*)")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset("body nav header footer aside form article main section div ul ol dl table head dialog".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figure figcaption hr".split())
# Containers, and words in a container's class or id, that hold no article text.
SIDE_PARTS = frozenset("head nav footer aside form dialog".split())
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert "
    "sidebar menu nav navigation navbar breadcrumb breadcrumbs share social related comment comments respond footer "
    "popup modal newsletter subscribe login search toolbar widget disclaimer".split())
# Inside an article many of these words can name a subject; only containers named by nothing but the following are no text of it.
INNER_SIDE_NAMES = SIDE_NAMES - frozenset("alert alerts login menu navigation notice notices search social toolbar".split())


def page_tokens(page: str | None) -> tuple[list[tuple[str, slice]], list[tuple[str, str, bool, int]]]:
    """A page's containers as (path, their blocks), and its blocks as (path, text, in a side part, article's number or 0)."""
    containers: list[tuple[str, slice]] = []
    blocks: list[tuple[str, str, bool, int]] = []
    open_parts: list[tuple[str, str, bool, int, int]] = [("", "", False, 0, 0)]

    def close_parts(depth: int) -> None:
        containers.extend((path, slice(first, len(blocks))) for _, path, _, _, first in open_parts[depth:])
        del open_parts[depth:]

    text: list[str] = []

    def close_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            _, path, side, main, _ = open_parts[-1]
            blocks.append((path, words, side, main))

    at, page = 0, page or ""
    for found in MARKUP.finditer(page):
        text.append(page[at:found.start()])
        at = found.end()
        tag = None if found[1] else TAG.match(found[0])
        if not tag:
            continue
        name = tag[2].lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        close_block()
        if name not in CONTAINERS:
            continue
        if tag[1]:
            depth = next((i for i in range(len(open_parts) - 1, 0, -1) if open_parts[i][0] == name), None)
            if depth:
                close_parts(depth)
            continue
        named = " ".join(sorted(x for m in NAMES.findall(found[0]) for x in re.split(r"[\s_-]+", "".join(m).lower())))
        _, path, side, main, _ = open_parts[-1]
        path = f"{path}/{name}.{named}" if named else f"{path}/{name}"
        words = set(named.split())
        named_so = bool(words) and words <= INNER_SIDE_NAMES if main else not SIDE_NAMES.isdisjoint(words)
        side = side or name in SIDE_PARTS or (name == "header" and not main) or (
            name not in ("body", "article", "main") and named_so)
        marked = name in ("article", "main") or named == "main"
        open_parts.append((name, path, side, main or (len(blocks) + 1 if marked else 0), len(blocks)))
    text.append(page[at:])
    close_block()
    close_parts(1)
    return containers, blocks


def token(path: str, text: str = "") -> int:
    """Signed 64-bit name of a container or text block at a place of the page."""
    return xxhash.xxh64_intdigest(f"{path}\0{text}") - (1 << 63)


def main_text(page: str | None, fixed: frozenset[int]) -> str:
    """The page's own article text, its blocks parted by an empty line."""
    blocks = [b for b in page_tokens(page)[1] if not b[2]]
    own = [b for b in blocks if token(b[0], b[1]) not in fixed]
    # A marked part with nothing but template text is no slot. Where that holds for all of them, the article is a copy.
    slots = {b[3] for b in own if b[3]} or {b[3] for b in blocks if b[3]}
    article = [b for b in blocks if b[3] in slots] if slots else own
    return "\n\n".join(b[1] for b in article)


def fixed_text(pages: DataFrame) -> DataFrame:
    """(host, fixed): tokens of the text blocks in each host's template, from rows (host, html).

    Pages of a host with the same text outside side parts count as one: copies of an
    article do not make it part of the template.
    """

    @F.pandas_udf("content bigint, tokens array<struct<token:bigint,n:int,kind:string>>")
    def occurrences(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents, found = [], []
            for page in batch:
                containers, blocks = page_tokens(page)
                parts = Counter(token(path) for path, _ in containers)
                wholes = Counter(token(path, "\n".join(["", *(b[1] for b in blocks[held])])) for path, held in containers
                                 if any(not b[2] for b in blocks[held]))
                own = [(path, text) for path, text, side, _ in blocks if not side]
                texts = Counter(token(path, text) for path, text in own)
                contents.append(token("", "\n".join(text for _, text in own)))
                found.append([{"token": t, "n": n, "kind": kind}
                              for group, kind in ((parts, "part"), (wholes, "whole"), (texts, "text"))
                              for t, n in group.items()])
            yield pd.DataFrame({"content": contents, "tokens": found})

    contents = pages.select("host", occurrences("html").alias("o")).groupBy("host", "o.content").agg(
        F.min("o.tokens").alias("tokens"))
    tokens = contents.select("host", "content", F.explode("tokens").alias("o")).select("host", "content", "o.*")
    # The vector of a token's counts over the pages, folded into one number.
    vectors = tokens.groupBy("host", "token", "kind").agg(
        F.bit_xor(F.xxhash64("content", "n")).alias("vector"), F.count("*").alias("pages"))
    often = vectors.where(F.col("pages") >= LEAST_PAGES)
    classes = often.groupBy("host", "vector", "pages").agg(
        F.count_if(F.col("kind") == "part").alias("containers"), F.count_if(F.col("kind") != "text").alias("marks"),
        F.collect_list(F.when(F.col("kind") == "text", F.col("token"))).alias("texts"))
    return classes.where("marks > 0").groupBy("host").agg(
        F.max("containers").alias("most"), F.flatten(F.collect_list("texts")).alias("fixed")
    ).where(F.col("most") >= LEAST_CONTAINERS).select("host", "fixed")


def extract_main_text(df: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) for every page: the article without menus, notices, adverts and other side parts.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined in page order by an empty line. Containers marked as an article
    are taken whole unless the site's fixed text is all they hold. If none is marked, all text
    outside side parts and outside the site's fixed text is taken. Null and empty pages have an empty text. Pages without a readable host share
    one site; sites with few pages have no fixed text. Repeated rows stay; other columns
    are ignored; an empty table gives an empty one.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(f"`{url}`"), F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    pages = df.select(F.col(f"`{key}`").alias("page"), F.col(f"`{url}`").alias("url"), F.col(f"`{page}`").alias("html"),
                      host.alias("host"))
    templates = small_side(fixed_text(pages))

    @F.pandas_udf("string")
    def own_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for content, fixed in batches:
            yield pd.Series([main_text(p, frozenset() if f is None else frozenset(f)) for p, f in zip(content, fixed)],
                            dtype=object)

    return pages.join(templates, "host", "left").select(
        F.col("page").alias(key), F.col("url").alias(url), own_text("html", "fixed").alias("text"))
