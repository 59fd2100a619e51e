"""Pages, vectors and tool calls on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import json

import numpy as np
from pyspark.sql import functions as F

from cadence.llm.html_text import extract_main_text, text_runs
from cadence.llm.tool_calls import link_tool_calls
from cadence.llm.vector_search import top_inner_products
from cadence.llm.warc import all_captures, build_index, find_captures, read_payloads, write_archives


def test_archives_round_trip_through_the_index(spark, tmp_root):
    pages = [(3, "https://www.b.example/x?q=1", "same"), (1, "https://a.example/", "same"), (2, None, None),
             (4, "https://a.example/", "line\r\n\r\nWARC/1.1\r\n\r\né"), (5, "http://[broken", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(df, f"{tmp_root}/a", file_pages=2)
    build_index(spark, f"{tmp_root}/a", f"{tmp_root}/i")
    rows = {r.page_id: r for r in read_payloads(all_captures(spark, f"{tmp_root}/i")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 2)}
    for i, url, html in pages:
        assert rows[i].url == url
        assert rows[i].digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert rows[i].record_type == "revisit" or bytes(rows[i].payload) == (html or "").encode()
    found = find_captures(spark, f"{tmp_root}/i", ["https://a.example/"]).collect()
    assert sorted(r.page_id for r in found) == [1, 4]
    assert find_captures(spark, f"{tmp_root}/i", ["https://none.example/"]).count() == 0


def test_one_capture_is_read_from_an_archive_too_large_to_load(spark, tmp_root):
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{tmp_root}/a")
    build_index(spark, f"{tmp_root}/a", f"{tmp_root}/i")
    for name in os.listdir(f"{tmp_root}/a"):
        if name.endswith(".txt"):
            os.truncate(f"{tmp_root}/a/{name}", 3 << 30)  # a hole at the end, which takes no space
    captures = find_captures(spark, f"{tmp_root}/i", ["https://a.example/7"])
    assert [bytes(r.payload) for r in read_payloads(captures).collect()] == [b"page 7"]


def test_a_table_without_pages_makes_empty_archives(spark, tmp_root):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_root}/a")
    build_index(spark, f"{tmp_root}/a", f"{tmp_root}/i")
    assert read_payloads(all_captures(spark, f"{tmp_root}/i")).count() == 0


def test_template_menus_and_comments_are_left_out(spark):
    def page(body):
        return f"<html><body><div class=top>Our site</div>{body}<div class=end>Imprint</div></body></html>"

    pages = [(i, f"http://one.example/{i}", page(f"<div class=body><p>Text {i} &amp; more<p>Second  {i}</div>")) for i in range(4)]
    article = """<header>Site</header><nav>Menu</nav><article><h1>Title</h1><p>One<br>two &lt;b&gt;</p><script>var a = "</p>";</script>
        <div class="comments">Nice</div><aside>Also</aside><form>Mail</form></article><!-- no --><footer>End</footer>"""
    pages += [(10, "http://two.example/", page(article)), (11, None, None), (12, "x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert texts == {**{i: f"Text {i} & more\nSecond {i}" for i in range(4)}, 10: "Title\nOne two <b>", 11: "", 12: ""}


def test_an_article_survives_the_marks_of_what_wraps_it():
    def text(html):
        return [t for _, t, role in text_runs(html) if role]

    story = "<h1>Title</h1><p>A long story.</p>"
    aside = "<div class=comments><p>Nice</p></div><div class='sidebar'><article>Card</article></div>"
    for page in (f"<body class='single has-sidebar'><article>{story}</article>{aside}</body>",
                 f"<body><div class=no-comments><article>{story}{aside}</article></div></body>",
                 f"<article class='post ad-free'>{story}</article>{aside}", f"<form><div>{story}</div></form>",
                 f"<form id=page><main>{story}</main>{aside}<form>Mail</form></form>",
                 f"<div>{story}</div><div class=comments><article>{'A long comment. ' * 9}</article></div>",
                 f"<div class=banner><h1>Site</h1></div><div>{story.replace('h1', 'h2')}</div>"):
        assert text(page) == ["Title", "A long story."], page
    assert text("<form><p>A story.</p></form>") == ["A story."]
    assert text("<div class=menu>Home</div>") == []


def test_an_article_keeps_what_it_names_like_a_menu():
    own = """<h2 id="related-work">Related work</h2><h2 id="binary-search">Binary search</h2><section id="search"><p>How to search</p></section>
        <p class="social-history">Social history</p><div class="newsletter-history">Letters</div><h3 class="comments">On comments</h3>"""
    other = """<div class="related-posts">Read on</div><div id="comments">Nice</div><ul class="comment-list"><li>Great</ul>
        <div class="post share-buttons">Share</div><section id="respond">Reply</section><div class="ad">Buy</div>"""
    kept = [text for _, text, role in text_runs(f"<article>{own}{other}</article>") if role]
    assert kept == ["Related work", "Binary search", "How to search", "Social history", "Letters", "On comments"]


def test_menus_go_by_deduction_alone(spark):
    """Made-up pages of one site whose menus have no telling tag or name."""
    def page(i):
        return (f"<body><div class=x1><div>Start</div><div>All news</div></div><div class=x2><div>Title {i}</div><div>Text {i} of the page</div></div>"
                "<div class=x3><div>Imprint</div><div>Contact</div></div></body>")

    df = spark.createDataFrame([(i, f"http://one.example/{i}", page(i)) for i in range(40)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(df).collect()} == {i: f"Title {i}\nText {i} of the page" for i in range(40)}


def test_copies_of_a_page_are_no_template(spark):
    def page(i, menu):
        return f"<body><ul class=menu><li>{menu}</ul><div id=post-{i}><h2>Title {i}</h2><p>Text {i}</div><div class=end>Imprint</div></body>"

    pages = [(n, f"http://one.example/?from={n}", page(1, n)) for n in range(4)]  # one page with other menus
    pages += [(10 + n, f"http://two.example/{n}", page(n % 3, n)) for n in range(9)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert texts == {**{n: "Title 1\nText 1\nImprint" for n in range(4)}, **{10 + n: f"Title {n % 3}\nText {n % 3}" for n in range(9)}}


def test_the_part_with_most_text_counts(spark):
    story, card = "<p>A long story about something.</p><p>It goes on.</p>", "<article>Card</article>"
    pages = [f"<main>{story}</main>{card}", f"<div>{story}</div><main>Short</main>", f"<main>Intro<article>{story}</article></main><div>Other</div>",
             f"<main>{story}{card}</main>"]
    df = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    text = "A long story about something.\nIt goes on."
    assert {r.page_id: r.text for r in extract_main_text(df).collect()} == {0: text, 1: f"{text}\nShort", 2: text, 3: f"{text}\nCard"}


def test_notices_that_a_site_repeats_in_its_articles_are_left_out(spark):
    pages = [(i, f"http://one.example/{i}", f"<article><h1>Title {i}</h1><p>Text {i}</p><div>All rights reserved</div></article>") for i in range(3)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(df).collect()} == {i: f"Title {i}\nText {i}" for i in range(3)}


def test_nearest_vectors_equal_a_full_scan(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 40)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    expected = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:10]
        expected |= {(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in top_inner_products(df, F.col("vec_id") % 20 == 0, parts=3).collect()} == expected
    assert top_inner_products(df.where("vec_id < 4"), F.col("vec_id") == 0).count() == 3


def test_rows_of_one_item_take_one_rank(spark):
    rows = [(0, [1.0] * 20), (0, [1.0] * 20), *[(1, [9.0] * 20)] * 12, (1, [2.0] * 20), *[(i, [1.0 / i] * 20) for i in range(2, 9)]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    got = top_inner_products(df, F.col("vec_id") == 0, k=4, scale=840, parts=2).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 20 * 9 * 840 ** 2), *[(i, i, 20 * 840 ** 2 // i) for i in (2, 3, 4)]]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [(1, "a", 5, "add", '{"y": 2, "x": "$result:b"}'), (1, "b", 7, "add", '{"x": 1, "y": "2"}'), (1, "c", 8, "add", '{"x": 1, "z": 2}'),
             (1, "d", 9, "none", "[1"), (1, "e", 1, "add", '{"x": "$result:f", "y": 1}'), (1, "f", 1, "add", '{"x": "$result:e", "y": 1}'), (None, None, 1, None, None)]
    df = spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, i, "ok") for i in "abdefg"], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in link_tool_calls(df, results, tools).collect()}
    assert {i: (r.step, r.problems) for i, r in rows.items()} == {
        "a": (1, []), "b": (0, ["wrong type of y"]), "c": (0, ["missing y", "no result", "unknown z"]), "d": (0, ["arguments are no object", "unknown tool"]),
        "e": (None, ["cycle of references"]), "f": (None, ["cycle of references"]), "g": (None, ["no call"]), None: (None, ["no identifier"])}
    assert rows["a"].message == '{"arguments":{"x":"$result:b","y":2},"id":"a","name":"add","result":"ok"}'
    assert json.loads(rows["g"].message) == {"id": "g", "result": "ok"}
