"""Vector search and web page operators. All vectors, pages and hosts are made up for the tests."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordkit.llm.exact_search import top_k
from recordkit.llm.html_text import extract_text, main_text, shared_lines, text_lines
from recordkit.llm.url_filter import judge_urls, reputations
from recordkit.llm.warc import index_archives, read_records, with_revisits, write_archives


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("recordkit.llm.exact_search.VECTOR_BLOCK", 100)
    monkeypatch.setattr("recordkit.llm.exact_search.QUERY_VALUES", 40)
    rng = np.random.default_rng(4)
    values = np.round(rng.normal(size=(400, 6)) * (rng.random((400, 6)) < 0.5), 1)  # sparse, with many ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    odd = [(1000, None, 0), (1020, [1.0, None], 0), (1040, [float("nan")] * 6, 0), (1060, [float("inf")] * 6, 0), (1080, [], 0), (None, [1.0], 0)]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>, score int")
    whole = np.floor(64 * np.vstack([values, np.zeros(6)])).astype(int)
    ids = [*range(400), 1080]  # the last is the empty vector
    want = set()
    for q in range(0, 401, 20):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -score)) if j != q][:20]
        want |= {(ids[q], k + 1, ids[j], int(score[j])) for k, j in enumerate(best)}
    got = top_k(table, F.col("vec_id") % 20 == 0, "vec_id", "embedding").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert top_k(table.limit(0), F.col("vec_id") % 20 == 0, "vec_id", "embedding").count() == 0


def test_empty_vectors_score_zero(spark):
    table = spark.createDataFrame([(0, []), (1, [1.0]), (2, [-1.0]), (20, [1.0]), (40, None)], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_k(table, F.col("vec_id") % 20 == 0, "vec_id", "embedding").collect())
    assert got == [(0, 1, 1, 0), (0, 2, 2, 0), (0, 3, 20, 0), (20, 1, 1, 4096), (20, 2, 0, 0), (20, 3, 2, -4096)]


def test_archives_round_trip(spark, tmp_path):
    rows = [(5, "http://a/1", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, "http://a/2", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (3, None, None),
            (9, "http://a/\r\nX: 1", ""), (4, "u", "x" * 3_000_000), (7, "u" * 20_000, "short")]
    folder = str(tmp_path / "archives")
    records = with_revisits(spark.createDataFrame(rows, "id long, url string, payload string").repartition(3))
    write_archives(records, folder, "2026-01-01T00:00:00Z")
    index = index_archives(spark, folder)
    got = {r["record_id"]: r for r in read_records(index).collect()}
    assert len(got) == len(rows)
    kinds = {2: "response", 5: "revisit", 3: "response", 9: "revisit", 4: "response", 7: "response"}
    for i, _, payload in rows:
        body, record = (payload or "").encode(), got[f"<urn:page:{i}>"]
        assert record["record_type"] == kinds[i] and record["payload_bytes"] == len(body)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert record["payload"] == ("" if kinds[i] == "revisit" else payload or "")
    assert got["<urn:page:5>"]["refers_to"] == "<urn:page:2>"
    chosen = index.where("record_id = '<urn:page:4>'")
    assert [len(r["payload"]) for r in read_records(chosen).collect()] == [3_000_000]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found, rest = shared_lines(a, b), iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_main_text_of_marked_and_unmarked_pages(spark):
    article = ("<html><head><title>T</title><script>if (a<b) {}</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>"
               "<article><header><h1>Big &amp; small</h1></header><p>One<br>two\n three<p>a < b <b>bo</b>ld<aside>See also</aside>"
               "<form><p>Name</p></form></article><div class='comments'><article>Nice!</article></div><footer>(c)</footer>")
    plain = "<div><p>Welcome to our site</p></div><div><p>Text {0} of its own, long enough to count {0}</p></div><p>All rights reserved</p>"
    copy = "<p>A page with this text only, twice</p>"
    rows = [(1, "http://a/x/1", article), (2, "http://a/x/2", article), (3, "http://b/1", plain.format("one")), (4, "http://b/2", plain.format("two")),
            (5, "http://c/1", copy), (6, "http://c/2", copy), (7, None, None), (8, "no url", ""), (9, "http://d/", "<nav>menu</nav>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    whole = "Big & small\nOne two three\na < b bold"
    assert got == {1: whole, 2: whole, 3: "Text one of its own, long enough to count one", 4: "Text two of its own, long enough to count two",
                   5: "A page with this text only, twice", 6: "A page with this text only, twice", 7: "", 8: "", 9: ""}


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><nav>Menu</nav><article><p>Text</article>",
    "<head><link rel=icon href=x><p>Text",
    "<head><title>T</title>Text",
    "<div class='layout has-sidebar'><article>Text</article><div class=sidebar><article>Teaser</article></div></div>",
    "<div class='page no-sidebar'><p>Text</p></div>",
    "<div class='sidebar-right'><div class=inner><article><header>Text</header><div class=share>Send</div></article></div>"
    "<div class=sidebar><article>Teaser</article></div></div>",
    "<div class='page menu'><main>Text</main><div>Links</div></div>",
    "<p>Text</p><div class=related><article>New</article></div>",
    "<p>Text</p><div class=comments><article>A comment longer than the text</article></div>",
    "<article><svg class='icon' aria-label='a>b' />Text<svg><path d='x'/></svg></article>",
])
def test_valid_pages_keep_their_text(page):
    assert main_text(text_lines(page), None) == "Text"


def test_rules_and_reputation(spark):
    outcomes = spark.createDataFrame(
        [(h, int(i < bad)) for h, n, bad in (("bad.x.com", 60, 57), ("good.x.com", 200, 4), ("few.y.com", 1, 1), ("more.y.com", 100, 3)) for i in range(n)],
        "host string, bad int")
    known = {r["host"]: r for r in reputations(outcomes).collect()}
    assert known["bad.x.com"]["bound"] > 0.7 and known["few.y.com"]["rate"] < 1 and known["few.y.com"]["bound"] < 0.5
    urls = ["http://BAD.x.com/p?q", "http://good.x.com/", "http://few.y.com", "ftp://a.Example.net/en/1", "http://example.net/de/#x", "http://xexample.net?a/b",
            "nothing", None, "http://example.com/de", "http://example.com/de/"]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = [tuple(r)[1:5] for r in judge_urls(pages, outcomes, "page_id", "url", rules).orderBy("page_id").collect()]
    assert got == [
        ("bad.x.com", "/p", None, "block"), ("good.x.com", "/", None, "allow"), ("few.y.com", "", None, "allow"),
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("xexample.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("example.com", "/de", None, "allow"), ("example.com", "/de/", "example.com/de/", "block")]
    assert judge_urls(pages, outcomes.limit(0), "page_id", "url", rules).where("verdict = 'allow'").count() == 8


@pytest.mark.parametrize("page,text", [
    ("<body><form id=f><div><h1>Head</h1>Body text</div><nav>Menu</nav><input></form><footer>Foot</footer>", "Head\nBody text"),
    ("<body><form><header>Site</header><article><p>Text</article></form>", "Text"),
    ("<body><div>Long enough text</div><form><label>Name</label><input></form>", "Long enough text"),
    ("<body><article><p>Text<form>Sign up</form><p>more</article>", "Text\nmore"),
    ("<body><div class='elementor-element elementor-widget'><p>Text</div><div class='widget widget_recent'>Recent</div>", "Text"),
    ("<article><p>One<p class='notice'>We use <b>cookies</b><p>Two<p class=notice>x</p>Three</article>", "One\nTwo\nThree"),
])
def test_ordinary_pages_keep_their_text(page, text):
    """Pages made up for the test."""
    assert main_text(text_lines(page), None) == text


@pytest.mark.parametrize("partitions", [1, 4, 12, 40])
def test_texts_do_not_depend_on_partitions(spark, partitions):
    """Pages made up for the test, with a greeting that all pages of a site share."""
    rows = [(i, f"http://h{i // 12}.org/p/{i:03}", f"<div>Welcome, reader</div><div>Text number {i} of the site</div>") for i in range(25)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    # The last page is alone on its site.
    alone = "Welcome, reader\nText number 24 of the site"
    assert got == {i: f"Text number {i} of the site" for i in range(24)} | {24: alone}
