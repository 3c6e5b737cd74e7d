"""Main text of web pages, by markup and page differencing.

A page is cut into blocks of text. Markup that declares menus, notices, adverts and the
like removes their blocks, and an ``article`` or ``main`` element declares the rest. Every
page is then compared with pages of near URL paths on its host: blocks are aligned by a
longest common subsequence, and what pages share is the site's, not the article's. Where
no element declares an article, one neighbour is enough to tell; a block inside a declared
article is the site's only if all of the nearest pages have it too.
"""

from __future__ import annotations

import html
import math
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import materialize

# A tag ends before the next one begins, so that unended tags don't make reading slow.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[/!?a-z][^<>]*>", re.IGNORECASE | re.DOTALL)

# Elements inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
# Elements that never hold an article.
APART = set("aside button dialog fieldset footer form head menu nav select".split())
# Elements whose end may be left out before another block begins.
OPEN_ENDED = set("dd dt li p td th tr".split())
# Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Words of class, id and role names of what is not the article.
_WORDS = (
    r"(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|"
    r"replies|search|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])")
LABELS = re.compile(r"(?:^|[\s_-])" + _WORDS, re.IGNORECASE)
# A name that begins so tells what the element is, not what it has or lies beside.
OWN_LABELS = re.compile(r"(?:^|\s)" + _WORDS, re.IGNORECASE)
# A range of pages compared in one task holds about the first number, or more when
# there would be more ranges than shuffle partitions, up to about the second.
RANGE_PAGES = 1000
MOST_RANGE_PAGES = 20000
# So many of the nearest pages must share a block for it to leave a declared article.
WITNESSES = 8
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


def blocks(page: str) -> tuple[bool, list[str]]:
    """Whether the page declares its article, and the article's blocks of text (or,
    where it does not, all blocks that no markup rules out).

    Comments and teasers can be articles too, so an article inside a ruled-out element,
    or ruled out by its own names, is left out, unless that leaves a page without text."""
    tokens = list(_TOKEN.finditer(page))
    declared, lines = _read_blocks(page, tokens, True)
    return (declared, lines) if lines else _read_blocks(page, tokens, False)


def _labelled(labels: re.Pattern, attributes: str) -> bool:
    return any(labels.search(found.strip("\"'")) for found in _NAMES.findall(attributes))


def _read_blocks(page: str, tokens: list[re.Match], strict: bool) -> tuple[bool, list[str]]:
    """``blocks``, with articles ruled out only if ``strict``."""
    # Where an element's end may be missing, an article can begin before it.
    unended: dict[str, int] = {}
    for token in tokens:
        if token["name"]:
            name = token["name"].lower()
            unended[name] = unended.get(name, 0) + (-1 if token["end"] else 1)
    inside, anywhere = [], []
    line: list[str] = []
    skipped, whole, depth, articles, at = "", False, 0, 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            (inside if articles else anywhere).append(text)

    declared = False
    for token in tokens:
        if not skipped:
            line.append(page[at:token.start()])
        at = token.end()
        name, ends = (token["name"] or "").lower(), bool(token["end"])
        if not name or name in VOID - {"br", "hr"}:
            continue
        if skipped:
            # The element's own end, or the start of what it cannot hold, ends it.
            if name == skipped:
                depth += -1 if ends else whole or name not in OPEN_ENDED
            if depth == 0 or (not ends and (name == "main" or (name == "article" and not whole) or (
                    skipped in OPEN_ENDED and not whole and name not in INLINE and name not in VOID))):
                skipped, depth = "", 0
            if skipped or ends:
                continue
        if name not in INLINE:
            close()
        labelled = not ends and name not in ("html", "body", "main") and (strict or name != "article") and _labelled(
            OWN_LABELS if name == "article" else LABELS, token["attributes"])
        if name in ("article", "main") and not labelled:
            articles = max(0, articles + (-1 if ends else 1))
            declared = True
        elif not ends and (name in APART or (name == "header" and not articles) or labelled):
            skipped, depth = name, 1
            whole = strict and unended[name] == 0 and name not in ("dt", "p") and (
                name in APART or _labelled(OWN_LABELS, token["attributes"]))
    if not skipped:
        line.append(page[at:])
    close()
    return declared, inside if declared else anywhere


def unshared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without a longest common subsequence with ``other``."""
    return [lines[k] for k in unshared_places(lines, other)]


def unshared_places(lines: list, other: list) -> list[int]:
    """Places of ``lines`` outside a longest common subsequence with ``other``.

    Row i keeps, as bits, where in ``other`` the subsequence of the first i lines
    gets longer (a zero bit), so a row costs a few operations on long integers. Few
    rows are kept, and those between two of them are made again on the way back.
    """
    where: dict = {}
    for k, text in enumerate(other):
        where[text] = where.get(text, 0) | 1 << k
    full = (1 << len(other)) - 1

    def stretch(row: int, first: int, last: int) -> Iterator[int]:
        for k in range(first, min(last, len(lines))):
            hit = row & where.get(lines[k], 0)
            row = ((row + hit) | (row - hit)) & full
            yield row

    step = math.isqrt(len(lines)) + 1
    marks = [full]
    for first in range(0, len(lines), step):
        *_, row = stretch(marks[-1], first, first + step)
        marks.append(row)
    held: dict[int, int] = {0: full}

    def longest(i: int, j: int) -> int:
        if i not in held:
            first = i // step * step
            held.clear()
            held[first] = marks[i // step]
            held.update(enumerate(stretch(held[first], first, first + step), first + 1))
        return j - (held[i] & ((1 << j) - 1)).bit_count()

    kept, i, j = [], len(lines), len(other)
    while i:
        if longest(i - 1, j) == longest(i, j):
            kept.append(i - 1)
            i -= 1
        elif longest(i, j - 1) == longest(i, j):
            j -= 1
        else:
            i, j = i - 1, j - 1
    return kept[::-1]


def main_text(pages: DataFrame) -> DataFrame:
    """Columns ``page_id``, ``url``, ``text`` and ``n_chars`` for every row of
    ``pages`` (``page_id``, ``url``, ``html``; others are ignored).

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by one space in page order. A null html is empty; a page
    without text has an empty one. Pages without url are not compared. Repeated rows
    stay; a page is never compared with an equal copy of itself. An empty table stays
    empty, and pages may have any length.
    """
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, part.num_rows, 256):
                rows = part.slice(first, 256)
                found = [blocks(page or "") for page in rows.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([f[0] for f in found], pa.bool_()),
                     pa.array([f[1] for f in found], pa.list_(pa.string()))],
                    names=["page_id", "url", "declared", "lines"])

    read_pages = materialize(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        read, "page_id long, url string, declared boolean, lines array<string>"), "blocks")
    address = F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 2)
    text = F.array_join("lines", " ")
    marked = read_pages.withColumns({"host": F.lower(address), "lines_key": F.xxhash64("lines")})
    shared = shared_lines(marked.where("host is not null and size(lines) > 0").select("host", path.alias("path"), "declared", "lines_key", "lines"))
    own = F.when(F.col("shared").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda _, k: ~F.get("shared", k)))
    return marked.join(shared, ["host", "lines_key"], "left").withColumn("lines", own).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def shared_lines(pages: DataFrame) -> DataFrame:
    """For each host and ``lines_key``, which of the ``lines`` (``shared``, one truth
    value each) are the site's. Pages without such lines are left out.

    Pages with equal lines count as one, so neighbours always differ. They are compared
    by fingerprints of their lines, in ranges of host and path that keep a large host
    spread out; each range also gets the last pages before it and the first ones after.
    """
    order = ["host", "path", "lines_key"]
    prints = pages.select("host", "path", "declared", "lines_key", F.transform("lines", lambda line: F.xxhash64(line)).alias("prints"))
    distinct = prints.groupBy("host", "lines_key").agg(
        F.min(F.struct("path", "prints")).alias("one"), F.max("declared").alias("declared")).select(
        "host", "one.path", "declared", "lines_key", "one.prints")
    count = pages.count()
    wanted = min(1 + count // RANGE_PAGES, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = materialize(distinct.repartitionByRange(max(wanted, 1 + count // MOST_RANGE_PAGES), *order).withColumn("range", F.spark_partition_id()), "ranges")
    line = Window.partitionBy("range")
    ends = ranges.withColumns({"place": F.row_number().over(line.orderBy(*order)), "pages": F.count("*").over(line)}).where(
        (F.col("place") <= WITNESSES) | (F.col("place") > F.col("pages") - WITNESSES))
    # A few pages of each range, whatever the number of pages.
    found = [r.asDict() for r in ends.select("range", *order, "prints").orderBy("range", *order).collect()]
    numbers = [r["range"] for r in found]
    before = {n: found[:bisect_left(numbers, n)][-WITNESSES:] for n in set(numbers)}
    after = {n: found[bisect_right(numbers, n):][:WITNESSES] for n in set(numbers)}

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.select([*order, "declared", "prints"]).sort_by([(c, "ascending") for c in order]).to_pylist()
        first = before[key[0].as_py()]
        line = [*first, *rows, *after[key[0].as_py()]]
        out = []
        for k, page in enumerate(rows, len(first)):
            shared = site_lines(page, line[max(0, k - WITNESSES):k], line[k + 1:k + 1 + WITNESSES])
            if any(shared):
                out.append((page["host"], page["lines_key"], shared))
        return pa.table({"host": pa.array([r[0] for r in out], pa.string()), "lines_key": pa.array([r[1] for r in out], pa.int64()),
                         "shared": pa.array([r[2] for r in out], pa.list_(pa.bool_()))})

    return materialize(ranges.groupBy("range").applyInArrow(compare, "host string, lines_key long, shared array<boolean>"), "shared")


def site_lines(page: dict, before: list[dict], after: list[dict]) -> list[bool]:
    """Which lines of ``page`` are the site's, by the pages next to it in order of paths.

    A page that declares no article is compared with the neighbour whose path agrees
    longest with its own. Lines of a declared article must be in all of the ``WITNESSES``
    nearest pages. If that is most of the article, they are versions of it and it stays whole.
    """
    before, after = ([other for other in side if other["host"] == page["host"]] for side in (before[::-1], after))
    if page["declared"]:
        near = [other for pair in zip_longest(before, after) for other in pair if other][:WITNESSES]
        if len(near) < WITNESSES:
            return []
    else:
        near = sorted([*before[:1], *after[:1]], key=lambda other: -len(os.path.commonprefix([page["path"], other["path"]])))[:1]
    shared = set(range(len(page["prints"]))) if near else set()
    for other in near:
        if shared:
            shared.difference_update(unshared_places(page["prints"], other["prints"]))
    if page["declared"] and 2 * len(shared) > len(page["prints"]):
        return []
    return [k in shared for k in range(len(page["prints"]))]
