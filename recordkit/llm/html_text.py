"""Main text of web pages by differencing neighbouring pages of a site.

Pages of one host whose URLs are close usually come from one template. Each page is
compared with its nearest neighbour by URL path: their text lines are aligned by longest
common subsequence, and the lines that both share are the template's. Markup guards the
result on both sides: lines in an article or main element stay even when a neighbour
repeats them, and menus, forms, adverts and the like go even when their text varies.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.arrow_text import slices
from recordkit.llm.url_filter import host_of, path_of
from recordkit.sources.tables import materialize

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg(?!(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>)|iframe|textarea|"
    r"select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav aside footer head button menu dialog".split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumb|breadcrumbs|comment|comments|"
    r"complementary|consent|contentinfo|cookie|cookies|disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"popup|promo|related|search|share|sharing|sidebar|signup|skip|social|sponsor|sponsored|subscribe|toolbar)"
    r"(?:$|[\s_-])|(?:^|\s)widget(?:$|[\s_-])", re.I)
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])comments?(?:$|[\s_-])", re.I)
# Names like "has-sidebar" or "comments-open" tell what a page has, not what the element is.
_STATES = re.compile(r"(?:^|(?<=[\s_-]))(?:(?:has|no|with|without)[_-]\S+|comments?[_-](?:open|closed)(?!\S))", re.I)
_IN_HEAD = frozenset("script style noscript template title".split())
_ARTICLE_NAMES = re.compile(r"(?:^|\s)(?:main|article|articleBody|article-body|post-body|entry-content|post-content|article-content)(?:$|\s)")

FURNITURE, PLAIN, ARTICLE = 0, 1, 2
# Text in a form that isn't in an article: some sites wrap whole pages in one.
FORM = -1 << 20


def _kind(tag: str, attributes: str, within: int, wrappers: int) -> tuple[int, int]:
    """The kind of text in an element that opens within text of another kind, and in how many
    elements it lies that only their names make furniture (-1: it is furniture for certain).

    An article in such wrappers has their number below zero as its kind.
    """
    if wrappers < 0 or tag in _FURNITURE:
        return FURNITURE, -1
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
    if names:
        names = _STATES.sub("", names)
    if tag in ("article", "main") or names and _ARTICLE_NAMES.search(names):
        # A reader's comment is often an article of its own.
        if _COMMENT_NAMES.search(names):
            return FURNITURE, -1
        return (ARTICLE, 0) if tag == "main" or not wrappers else (-wrappers, wrappers)
    if tag == "form":
        return (FORM, 0) if within in (PLAIN, FORM) else (FURNITURE, -1)
    if within == FURNITURE:
        return FURNITURE, wrappers + bool(_FURNITURE_NAMES.search(names))
    if tag == "header" and within in (PLAIN, FORM):
        return FURNITURE, -1
    if names and tag not in ("body", "html") and _FURNITURE_NAMES.search(names):
        return FURNITURE, -1 if _COMMENT_NAMES.search(names) else wrappers + 1
    return within, wrappers


def _settled(lines: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Lines of forms become plain text or furniture, those of articles in wrappers article or
    furniture.

    A form with more text than there is outside of forms holds the page. If a page has no
    other article, and more text in the outermost of those in wrappers than plain text, their
    wrapper is the page's layout and not a sidebar or the like.
    """
    if any(kind == FORM for _, kind in lines):
        inside, outside = (sum(len(x) for x, kind in lines if kind == k) for k in (FORM, PLAIN))
        lines = [(x, kind if kind != FORM else PLAIN if inside > outside else FURNITURE) for x, kind in lines]
    outermost = max((kind for _, kind in lines if kind < 0), default=0)
    if not outermost:
        return lines
    size = {k: sum(len(x) for x, kind in lines if kind == k) for k in (outermost, PLAIN, ARTICLE)}
    layout = not size[ARTICLE] and size[outermost] > size[PLAIN]
    return [(x, kind if kind >= 0 else ARTICLE if layout and kind == outermost else FURNITURE) for x, kind in lines]


def text_lines(page: str) -> list[tuple[str, int]]:
    """(line, kind) for every block of text: references decoded, white space inside a
    block turned into one space. The kind tells furniture, plain and article text apart."""
    lines: list[tuple[str, int]] = []
    open_elements: list[tuple[str, int, int]] = []
    kind, wrappers, parts = PLAIN, 0, []
    aside = False  # within a paragraph that is a notice or the like

    def end_block() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((line, FURNITURE if aside else kind))
        parts.clear()

    for token in _TOKEN.finditer(page):
        tag = token[3]
        if open_elements and open_elements[-1][0] == "head" and not token[2]:
            # The end tag of a head may be left out: what can't be in it ends it.
            inside = (token[1] or tag or "").lower()
            text = not inside and (token[0][0] != "<" or token[0] == "<") and token[0].strip()
            if text or inside and inside not in _IN_HEAD and inside not in ("base", "link", "meta"):
                end_block()
                open_elements.pop()
                kind, wrappers = open_elements[-1][1:] if open_elements else (PLAIN, 0)
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                parts.append(text)
            elif token[1]:
                parts.append(" ")
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            end_block()
            # The end tag of a paragraph may be left out, so any other block ends it.
            aside = tag == "p" and not token[2] and "=" in token[4] and _kind(tag, token[4], kind, wrappers)[0] == FURNITURE
        elif tag in ("br", "td", "th", "img", "option"):
            parts.append(" ")
        if token[2]:
            if tag == "p" or not any(name == tag for name, *_ in open_elements):
                continue
            while open_elements.pop()[0] != tag:
                pass
            new, wrappers = open_elements[-1][1:] if open_elements else (PLAIN, 0)
        elif tag in _VOID or tag == "p" or token[4].endswith("/"):
            continue
        else:
            new, wrappers = _kind(tag, token[4], kind, wrappers)
            open_elements.append((tag, new, wrappers))
        if new != kind:
            end_block()
            kind = new
    end_block()
    return _settled(lines)


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    One bit per line of ``b`` and one whole-number operation per line of ``a``. Lines that only
    one of them has are left out first.
    """
    common = set(a).intersection(b)
    kept = [i for i, line in enumerate(a) if line in common]
    a, b = [a[i] for i in kept], [line for line in b if line in common]
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    state, states = full, [full]
    for line in a:
        match = state & places.get(line, 0)
        state = ((state + match) | (state - match)) & full
        states.append(state)
    found, j = set(), len(b)
    for i in range(len(a) - 1, -1, -1):
        # A zero bit at j means that the subsequence grows with line j of b.
        while j and states[i + 1] >> (j - 1) & 1:
            j -= 1
        if j and states[i] >> (j - 1) & 1:
            found.add(kept[i])
            j -= 1
    return found


def main_text(lines: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """The page's lines without furniture and without what it shares with its neighbour.

    Article lines are kept, and if there are any, text outside of them is not. A
    neighbour that would take most of the text away is a copy, not a template.
    """
    if neighbour is not None:
        shared = shared_lines([x for x, _ in lines], [x for x, _ in neighbour])
        left = [(x, kind) for i, (x, kind) in enumerate(lines) if kind == ARTICLE or i not in shared]
        size = sum(len(x) for x, kind in lines if kind)
        if 2 * sum(len(x) for x, kind in left if kind) >= size:
            lines = left
    best = max((kind for _, kind in lines), default=FURNITURE)
    return "\n".join(x for x, kind in lines if kind == best and kind != FURNITURE)


PARSED = "part int, id bigint, url string, host string, path string, lines array<string>, kinds array<tinyint>, own boolean"

# Place of a page in the order of hosts and paths.
Key = tuple[str, str, bool, int]


def _key(host: str, path: str, page_id: int | None) -> Key:
    return host, path, page_id is not None, page_id or 0


def _ranges(pages: DataFrame) -> tuple[list[Key], list[Key]]:
    """First and last page of each range that the pages' hosts and paths are dealt into, two
    keys for each task. Only hosts, paths and ids are shuffled for this."""
    # A fixed number: few ranges would do for the keys, but not for the pages.
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(pages.select("host", "path", "id").repartitionByRange(n, "host", "path", "id").withColumn(
        "part", F.spark_partition_id()), "page_ranges")
    place = F.struct("host", "path", "id")
    ends = dealt.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last")).orderBy("part").collect()
    return [_key(*r["first"]) for r in ends], [_key(*r["last"]) for r in ends]


def _parse(firsts: list[Key], lasts: list[Key]):
    """Lines of every page, with its range. The first and the last page of a range also go to
    the range before and after, as neighbours of the pages there."""
    names = [field.split()[0] for field in PARSED.split(", ")]
    types = [pa.int32(), pa.int64(), *[pa.string()] * 3, pa.list_(pa.string()), pa.list_(pa.int8()), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("html")):
                found = []
                for page_id, url, host, path, page in zip(*(c.to_pylist() for c in batch.slice(a, b - a).columns)):
                    lines, kinds = list(zip(*text_lines(page or ""))) or [(), ()]
                    key = _key(host, path, page_id)
                    part = bisect_right(firsts, key) - 1
                    row = page_id, url, host, path, lines, kinds
                    found.append((part, *row, True))
                    if key == firsts[part] and part:
                        found.append((part - 1, *row, False))
                    if key == lasts[part] and part + 1 < len(firsts):
                        found.append((part + 1, *row, False))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
    return run


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come sorted by range, host and path. A page's neighbour is the one before it, or
    for the first of a host the one after it."""
    def texts() -> Iterator[tuple[int, str, str]]:
        parts = (batch.slice(i, 256) for batch in batches for i in range(0, batch.num_rows, 256))
        pages = (((part, host), own, page_id, url, list(zip(lines, kinds))) for columns in parts
                 for part, page_id, url, host, _, lines, kinds, own in zip(*(c.to_pylist() for c in columns.columns)))
        before, page = None, next(pages, None)
        while page is not None:
            after = next(pages, None)
            site, own, page_id, url, lines = page
            if own:
                near = next((p[-1] for p in (before, after) if p is not None and p[0] == site), None)
                yield page_id, url, main_text(lines, near)
            before, page = page, after

    found, size = [], 0
    for row in chain(texts(), [None]):
        if row is not None:
            found.append(row)
            size += len(row[2])
        if found and (row is None or size > 4_000_000 or len(found) == 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.string()))], ["id", "url", "text"])
            found, size = [], 0


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """[id_col, url_col, text] for every row of ``pages``: the main text, one line per
    block; empty if there is none.

    A NULL or empty page has no text. Pages without a usable URL are neighbours of each
    other; repeated rows are each returned, and a copy never removes the text of another.
    Hosts of any size are split over tasks by path, and how they are split doesn't change a
    text. Other columns are not read.
    """
    source = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"),
                          host_of(url_col).alias("host"), path_of(url_col).alias("path"),
                          F.col(html_col).cast("string").alias("html"))
    firsts, lasts = _ranges(source)
    parsed = source.mapInArrow(_parse(firsts, lasts), PARSED)
    near = parsed.repartitionById(max(1, len(firsts)), F.col("part")).sortWithinPartitions("part", "host", "path", "id")
    return near.mapInArrow(_extract, "id bigint, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
