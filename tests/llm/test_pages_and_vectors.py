"""Page texts, address rules and nearest vectors on small rows made up here."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeel.llm.extract import extract_pages, main_text
from streamkeel.llm.url_rules import judge_urls
from streamkeel.llm.vectors import nearest_vectors

FRAME = ("<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
         "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy this now, it is cheap.</div>"
         "{}<div id='comments'><p>First! I did not read this at all but have a lot to say.</p></div>"
         "<form><label>Mail</label></form><footer>&copy; site</footer></body></html>")


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Head</h1><p>One  <b>bo</b>ld &amp; &lt;x&gt;\n two.</p><p>Three</article>", "Head One bold & <x> two. Three"),
    ("<article><h1>A</h1><p><b>not closed<br><p>next<p>last</article>", "A not closed next last"),
    ("<div><h1>A</h1><p>Some longer words here.</p><ul><li>x<li>y</ul></div>", "A Some longer words here. x y"),
    ("<article></article>", ""),
])
def test_article_text(body, text):
    assert main_text(FRAME.format(body)) == text


@pytest.mark.parametrize("before, after", [
    ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='layout has-sidebar'><main>", "</main></div>"),
    ("<form id='page'><div>", "</div></form>"), ("<div class='share-page'><form><article>", "</article></form></div>"),
    ("<article><div class='post no-comments'>", "</div></article>"),
])
def test_marked_wrappers_keep_the_article(before, after):
    article = "<h1>Head</h1><p>" + "Some longer words here. " * 9 + "</p>"
    marked = "<div class='ad'>Buy this.</div><aside><p>Read that as well.</p></aside>"
    assert main_text(FRAME.format(before + article + marked + after)) == "Head" + " Some longer words here." * 9


@pytest.mark.parametrize("comments", [
    "<article class='comment'>{}</article>", "<ol class='commentlist'><li>{}</li></ol>", "<div class='comments'>{}</div>",
    "<section id='comments-area'><article>{}</article></section>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_reader_comments_are_left_out(article, comments):
    said = "<p>" + "I have a lot to say about this. " * 30 + "</p>"
    text = "<h1>Head</h1><p>" + "Some longer words here. " * 9 + "</p>"
    assert main_text(FRAME.format(article.format(text) + comments.format(said))) == "Head" + " Some longer words here." * 9


def test_parts_of_an_article_right_under_the_body():
    words = "Some longer words stand here. " * 9
    page = "<h1>Head</h1><div><p>{0}</p><p>{0}</p></div>".format(words)
    assert main_text(FRAME.format(page)) == "Head " + (words * 2).strip()
    page = "<section><h2>One</h2><p>{0}</p></section><section><h2>Two</h2><p>{0}</p></section><div>Short note</div>".format(words)
    assert main_text(FRAME.format(page)) == f"One {words}Two {words}".strip()


@pytest.mark.parametrize("tag", ["font", "blockquote", "p", "li", "div"])
def test_time_grows_in_line_with_unclosed_tags(tag):
    started = time.process_time()
    assert main_text(f"<{tag}>x</b></table> " * 60_000).count("x") == 60_000
    assert time.process_time() - started < 20


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "just words"), (4, "u", "<p>" * 3000 + "deep")],
                                  "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_pages(pages).collect()} == {1: "", 2: "", 3: "just words", 4: "deep"}
    assert extract_pages(pages.limit(0)).count() == 0


def test_longest_rule_wins(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/#top": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"), "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "x://É.com/A\n#": ("É.com", "/A\n", "com/", "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert {r["verdict"] for r in judge_urls(pages, [], "block").collect()} == {"block"}


def test_most_nearest_vectors_are_found(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 32)).round(3)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3020, [0.0] * 32), (3040, [float("nan")] * 32), (3060, [None] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]))
    assert sorted(got) == list(range(0, 3000, 20))
    found = 0
    for query, ids in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        found += len(set(ids) & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert found >= 0.9 * 10 * len(got)
    assert got[0] == list(range(100, 110))
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0, 10).count() == 0


@pytest.mark.parametrize("spread", [0.3, 1.0])
def test_recall_with_lengths_that_vary(spark, spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(8_000, 64)) * np.exp(spread * rng.normal(size=(8_000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(table, F.col("vec_id") % 200 == 0, 20).collect()}
    wanted = set()
    for query in range(0, 8_000, 200):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        wanted |= {(query, int(i)) for i in np.argsort(-scores)[:20]}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)
