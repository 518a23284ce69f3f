"""Main text of web pages: markup rules out parts by their meaning, host suffix arrays find the rest.

Pages of a host share menus, notices and adverts that no markup names. The token streams of its
pages are put one after another and their suffixes sorted; neighbours in that order which agree in
``LENGTH`` tokens are the same passage. A passage on enough different pages belongs to the host,
not to the page: its tokens are removed and the unique runs stay.

A large host's pages are sorted in groups of some megabytes. A passage on a given share of all its
pages has that share in one group at least, so the groups name every passage that may belong to the
host; these are then counted over all of its pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.byte_text import FACTOR, distinct
from ridgeline.llm.decontamination import suffix_array
from ridgeline.session import materialize, read_table

#: Tokens that a passage has at least.
LENGTH = 8
#: Characters of HTML, and pages, that a group of a larger host has at least, about.
GROUP_CHARS, GROUP_PAGES = 4 << 20, 40
#: A passage is the host's own if so many pages have it, and such a share of all different ones. Articles
#: quote and copy each other, so inside a marked article that takes far more.
UNMARKED, MARKED = (2, 0.1), (10, 0.9)
NONE = np.zeros(0, np.int64)

#: A tag with its quoted attributes, a comment, or an element whose content isn't text, up to its end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?|<[!?][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text belongs to the page whatever they are called: headings, and words within a line.
TEXT = INLINE - {"a", "span"} | {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out, with those that end them by starting.
OPEN_ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option", "optgroup"}}
#: Elements that hold them, and end them with their own end.
LISTS = frozenset("ul ol menu dl table select".split())
TABLE_PARTS = frozenset("tr thead tbody tfoot".split())
#: Elements that aren't main text.
ASIDE = frozenset("nav header footer aside form button select menu dialog svg".split())
#: Words in a class, id or role that say so of any element.
ASIDE_WORDS = (
    "ad|ads|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|login|masthead|menu|modal|nav|navbar|"
    "navigation|newsletter|notice|popup|promo|promotion|related|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget"
)
#: One of these words as a part of a name, such as in site-footer, but not in has-sidebar.
ASIDE_NAME = re.compile(rf"(?<![\w-])(?!(?:has|is|no|with)[-_])(?:[a-z0-9]+[-_]+)*?(?:{ASIDE_WORDS})(?![a-z0-9])", re.IGNORECASE)
ASIDE_ARTICLE = re.compile(rf"(?<![\w-])(?:{ASIDE_WORDS})(?![\w-])", re.IGNORECASE)
#: An id often names the subject of a section, so it only counts if it is such a word as a whole.
ASIDE_ID = re.compile(rf"(?:{ASIDE_WORDS})\Z", re.IGNORECASE)
#: Elements that mark the main text, and how closely.
ARTICLE = {"": 0, "main": 1, "article": 2}


def blocks_of(html: str) -> tuple[list[list[str]], bool]:
    """The page's blocks as lists of tokens, and whether they are those of a marked article.

    An element that is ruled out ends with its own end tag, or with the page; list items and table
    cells also with the next one or their list. A header inside an article stays, for it holds the
    headline. If a page marks a main part and articles, those with more text count.
    """
    blocks: list[tuple[int, str]] = []
    line: list[str] = []
    #: The element that rules text out or marks the article, with the number of open ones of its name inside.
    out, depth, article, nested = "", 0, "", 0
    #: Lists and tables open inside the element that is ruled out.
    lists = 0

    def end_block() -> None:
        if line:
            blocks.append((ARTICLE[article], "".join(line)))
            line.clear()

    at = 0
    for match in MARKUP.finditer(html):
        if not out and match.start() > at:
            line.append(html[at : match.start()])
        at = match.end()
        closing, name = match[2], (match[3] or "").lower()
        if not name or name in VOID:
            if name == "br" and not out:
                line.append(" ")
            elif name == "hr":
                end_block()
            continue
        if out == "p" and name not in INLINE:  # any other block ends a paragraph
            out = ""
            if closing and name == "p":
                continue
        if out in OPEN_ENDED:
            if lists == 0 and (closing and name != out and name in LISTS | TABLE_PARTS or not closing and name in OPEN_ENDED[out]):
                out = ""
            elif name in LISTS:
                lists += -1 if closing else 1
        if out:
            if name == out:
                depth += -1 if closing else 1
                out = out if depth else ""
            continue
        if name not in INLINE:
            end_block()
        if closing:
            if name == article:
                nested -= 1
                article = article if nested else ""
            continue
        names = NAMED.findall(match[4]) if match[4] and name not in ("html", "body") and name not in TEXT else []
        named = " ".join(value.strip("\"'") for kind, value in names if kind.lower() != "id" or ASIDE_ID.match(value.strip("\"'")))
        beside = name in ASIDE or bool(named) and (ASIDE_ARTICLE if name in ARTICLE else ASIDE_NAME).search(named)
        if beside and not (article and "header" in (name, named.lower())):
            if not match[4].endswith("/"):
                out, depth, lists = name, 1, 0
        elif name == article:
            nested += 1
        elif ARTICLE.get(name, 0) > ARTICLE[article]:
            article, nested = name, 1
    if not out and at < len(html):
        line.append(html[at:])
    end_block()
    amount = [sum(len(text) for level, text in blocks if level == marked) for marked in ARTICLE.values()]
    closest = max((level for level, _ in blocks if level), key=lambda level: (amount[level], level), default=0)
    tokens = [(unescape(text) if "&" in text else text).split() for level, text in blocks if level == closest]
    return [block for block in tokens if block], closest > 0


def token_hashes(tokens: list[str]) -> np.ndarray:
    """A 64-bit number per token, the same in every task."""
    return np.array([int.from_bytes(blake2b(t.encode(), digest_size=8).digest()) for t in tokens], np.uint64)


def passage_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number per passage of ``length`` tokens, from the hashes of all tokens."""
    found = np.zeros(len(starts), np.uint64)
    for k in range(length):
        found = found * np.uint64(FACTOR) + hashes[starts + k]
    return found.view(np.int64)


def shared_passages(pages: list[list[str]], marked: np.ndarray, least: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number of pages of each passage that an unmarked page shares with ``least[0]`` pages, or a marked one with ``least[1]``."""
    sizes = np.array([len(page) for page in pages], np.int64)
    number: dict[str, int] = {}
    tokens = np.fromiter((number.setdefault(t, len(number) + 1) for page in pages for t in page), np.int64, int(sizes.sum()))
    page_of = np.repeat(np.arange(len(pages)), sizes)
    if not len(tokens):
        return NONE, NONE
    place = np.arange(len(tokens)) + page_of
    sequence = np.zeros(len(tokens) + len(pages) + length, np.int64)  # a 0 ends each page
    sequence[place] = tokens
    back = np.zeros(len(sequence), np.int64)
    back[place] = np.arange(len(tokens))
    array = suffix_array(sequence, length)
    array = array[page_of[np.minimum(back[array] + length - 1, len(tokens) - 1)] == page_of[back[array]]]
    array = array[back[array] + length <= len(tokens)]
    if not len(array):
        return NONE, NONE
    differs = np.ones(len(array), bool)
    differs[1:] = np.logical_or.reduce([sequence[array[1:] + k] != sequence[array[:-1] + k] for k in range(length)])
    passage = np.cumsum(differs) - 1
    page = page_of[back[array]]
    on = distinct(passage * len(pages) + page) // len(pages)
    on = np.bincount(on, minlength=passage[-1] + 1)[passage]
    chosen = np.flatnonzero(on >= least[marked[page].astype(int)])
    if not len(chosen):
        return NONE, NONE
    chosen = chosen[np.unique(passage[chosen], return_index=True)[1]]
    return passage_hashes(token_hashes(list(number))[tokens - 1], back[array[chosen]], length), on[chosen]


def passage_starts(tokens: list[str], passages: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the given passages start in a page, and which these are."""
    hashes = passage_hashes(token_hashes(tokens), np.arange(max(0, len(tokens) - length + 1)), length)
    starts = np.flatnonzero(np.isin(hashes, passages))
    return starts, hashes[starts]


def texts_of_host(pages: list[str | None], passages: np.ndarray = NONE, constant: np.ndarray = NONE, length: int = LENGTH) -> list[str]:
    """The main texts of some pages of one host, without its own passages; from marked articles only ``constant`` ones go."""
    texts = []
    for html in pages:
        blocks, marked = blocks_of(html or "")
        own = constant if marked else passages
        if len(own):
            tokens = [t for block in blocks for t in block]
            covered = np.zeros(len(tokens), bool)
            starts, _ = passage_starts(tokens, own, length)
            for k in range(length):
                covered[starts + k] = True
            kept, start = [], 0
            for block in blocks:
                kept.append([t for t, gone in zip(block, covered[start : start + len(block)]) if not gone])
                start += len(block)
            blocks = [block for block in kept if block]
        texts.append("\n".join(map(" ".join, blocks)))
    return texts


def host(url):
    """After the first :// up to /, ?, # or the end, in lower case; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1), F.lit("")))


def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Host, text and whether it is a marked article, of each different page of a task."""
    seen = set()
    for batch in batches:
        rows = []
        for name, html in zip(*(column.to_pylist() for column in batch.columns)):
            blocks, marked = blocks_of(html or "")
            content = "\n".join(map(" ".join, blocks))
            key = blake2b(f"{name}\n{marked}\n{content}".encode(), digest_size=16).digest()
            if key not in seen:
                seen.add(key)
                rows.append((name, content, marked))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["host", "content", "marked"])


def host_passages(pages: DataFrame, length: int = LENGTH) -> DataFrame:
    """The passages of each host that has some, from ``pages`` (host, html): all of them, and those that marked articles lose too.

    Pages with the same text count once. A host in one group has its counts from there. Of a larger
    one, the groups name the passages on a large enough share of their pages, with a row of their
    number of pages; a second pass over that host's pages counts the named ones.
    """
    html = F.xxhash64("html").alias("page"), F.length("html").alias("chars")
    groups = F.least(F.ceil(F.sum("chars") / GROUP_CHARS), F.ceil(F.count("page") / GROUP_PAGES))
    # one row per some megabytes of pages at most
    large = pages.select("host", *html).distinct().groupBy("host").agg(groups.alias("groups")).filter("groups > 1")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        name, groups = key[0].as_py(), key[1].as_py()
        different: dict[str, bool] = {}
        for content, marked in zip(table["content"].to_pylist(), table["marked"].to_pylist()):
            different[content] = marked and different.get(content, True)
        n = len(different)
        least = np.array([max(few, share * n) for few, share in (UNMARKED, MARKED)] if groups == 1 else [UNMARKED[1] * n] * 2)
        found, on = shared_passages([content.split() for content in different], np.array([*different.values()], bool), least, length)
        columns = [pa.array(found), pa.array(on, pa.int64())]
        if groups > 1:
            columns = [pa.concat_arrays([column, pa.nulls(1, pa.int64())]) for column in columns]
        rows = len(columns[0])
        return pa.table([pa.array([name] * rows, pa.string()), pa.array([groups > 1] * rows, pa.bool_()), *columns, pa.array([n] * rows, pa.int64())], ["host", "large", "passage", "on", "n"])

    texts = pages.select("host", "html").mapInArrow(contents, "host string, content string, marked boolean")
    texts = texts.join(F.broadcast(large), "host", "left").withColumn("groups", F.coalesce("groups", F.lit(1).cast("bigint")))
    group = F.pmod(F.xxhash64("content"), F.col("groups")).alias("group")
    found = materialize(
        texts.groupBy("host", "groups", group).applyInArrow(compare, "host string, large boolean, passage bigint, on bigint, n bigint"), "passages"
    )

    @F.arrow_udf("struct<content: string, passages: array<bigint>>")
    def named_passages(html: pa.Array, named: pa.Array) -> pa.Array:
        rows = []
        for page, passages in zip(html, named):
            blocks, _ = blocks_of(page.as_py() or "")
            _, on = passage_starts([t for block in blocks for t in block], passages.values.to_numpy(), length)
            rows.append({"content": "\n".join(map(" ".join, blocks)), "passages": distinct(on)})
        return pa.array(rows, pa.struct({"content": pa.string(), "passages": pa.list_(pa.int64())}))

    named = found.filter("large AND passage IS NOT NULL").groupBy("host").agg(F.collect_set("passage").alias("named"))
    on = pages.select("host", "html").join(materialize(named, "passages"), "host").select("host", named_passages("html", "named").alias("page"))
    on = on.select("host", F.xxhash64("page.content").alias("content"), "page.passages").distinct()
    on = on.select("host", F.explode("passages").alias("passage")).groupBy("host", "passage").agg(F.count(F.lit(1)).alias("on"))
    sizes = found.filter("large AND passage IS NULL").groupBy("host").agg(F.sum("n").alias("n"))
    counted = found.filter("NOT large").select("host", "passage", "on", "n").unionByName(on.join(sizes, "host"))

    def enough(least: tuple[int, float]):
        return F.col("on") >= F.greatest(F.lit(float(least[0])), least[1] * F.col("n"))

    passages = counted.filter(enough(UNMARKED)).groupBy("host")
    return passages.agg(F.collect_list("passage").alias("passages"), F.collect_list(F.when(enough(MARKED), F.col("passage"))).alias("constant"))


def with_main_text(pages: DataFrame, output: str, url: str = "url", html: str = "html", length: int = LENGTH) -> DataFrame:
    """``pages`` with the main text of each in the new column ``output``: its blocks, a line each.

    Null and empty pages have an empty text. Pages without a URL or host are compared with each
    other, and repeated rows each get their text.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array, passages: pa.Array, constant: pa.Array) -> pa.Array:
        own = ([NONE if x.values is None else x.values.to_numpy() for x in column] for column in (passages, constant))
        return pa.array([texts_of_host([page.as_py()], *lists, length)[0] for page, *lists in zip(html, *own)], pa.string())

    by, own = ("_".join([name, *pages.columns]) for name in ("host", "own"))
    passages = host_passages(pages.select(host(F.col(url)).alias("host"), F.col(html).alias("html")), length)
    # stored, so that Spark knows its size and needn't move the pages to a small table
    passages = materialize(passages, "passages").select(F.col("host").alias(by), F.struct("passages", "constant").alias(own))
    joined = pages.withColumn(by, host(F.col(url))).join(passages, by, "left")
    return joined.select(*pages.columns, extract(F.col(html), F.col(own)["passages"], F.col(own)["constant"]).alias(output))


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its URL, main text and number of characters."""
    pages = with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), "text")
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
