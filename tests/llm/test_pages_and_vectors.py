"""Page and vector operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import time

import numpy as np
import pytest

from linetally.llm import hnsw, html, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style></head><body>
<header>Site</header><nav><ul><li>Menu</ul></nav><script>var t="</p>";</script><!-- <p>no</p> -->
<article class="post"><header><h1>A &amp; B</h1></header><p>First <b>bo</b>ld<br>line &lt;3
<div class="ad">Buy</div><p>Second&nbsp;line</article><div id="comments">Me too</div><footer>&copy; Us</footer>"""


def test_structure_leaves_the_article():
    assert html.text_lines(PAGE) == (["A & B", "First bold", "line <3", "Second line"], True)
    assert html.text_lines(None) == ([], False)
    assert html.text_lines("<p>open <b>and <i>bare text") == (["open and bare text"], False)


def test_ordinary_markup_keeps_its_article():
    text = lambda html: " ".join(html_lines(html)[0])
    html_lines = html.text_lines
    assert text('<body class="home has-sidebar"><article class="post no-comments"><p>A<p>B</article>') == "A B"
    assert text('<body><form id="comments"><div class="widget">x<article><p>A</p></article></div></form>') == "A"
    assert text('<div><p class="notice">x<p>A</div><div>B</div>') == "A B"
    assert text('<ul><li class="share">x<li>A</ul><p>B <span class="ad">x <span>y</span> z</span> C') == "A B C"
    assert text('<ul><li><div class="share">x</ul><p>A') == "A"
    assert text('<article>A<article class="comment">x</article>B</article><aside><article>y</article></aside>') == "A B"
    assert text("<head><title>t</title><body><p title='a > b'>A < 3 <b>B") == "A < 3 B"
    assert text("<p>A<!-- x > y") == "A"


@pytest.mark.parametrize("part", ["<a ", "<a", "<!x ", "<p class='", '<div x="', "<b>", "<div><li>", "</p>", "<span class=ad>", "<p>&amp;", "<"])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    start = time.process_time()
    html.text_lines(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_shared_lines_are_those_of_a_longest_common_subsequence():
    random = np.random.default_rng(5)
    for _ in range(300):
        a, b = (["xyzuv"[i] for i in random.integers(0, 5, random.integers(0, 12))] for _ in range(2))
        length = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1, j + 1] = length[i, j] + 1 if x == y else max(length[i, j + 1], length[i + 1, j])
        left = html.without_shared(a, b)
        assert len(left) == len(a) - length[-1, -1]


def test_unmarked_pages_lose_the_lines_that_their_neighbour_has(spark):
    page = "<div>Our shop</div><p>{}</p><div>Call us</div>"
    rows = [(n, f"http://h.example/a/{n}", page.format(f"Text {n}")) for n in range(4)]
    rows += [(9, "http://other.example/x", page.format("Alone")), (10, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert got[9] == "Our shop Alone Call us" and got[10] == ""
    assert all(f"Text {n}" in got[n] for n in range(4)) and "Text 1" == got[1]


def test_every_page_of_a_large_partition_has_a_row(spark):
    pages = spark.range(2500).coalesce(1).selectExpr("id as page_id", "concat('http://a.org/', id) as url",
                                                     "concat('<article>page ', id, '</article>') as html")
    assert {(r.page_id, r.text) for r in html.extract_text(pages).collect()} == {(n, f"page {n}") for n in range(2500)}


def test_archives_give_back_pages_across_segments(spark, scratch):
    long = "größer\r\n\r\nWARC/1.1\r\n" * 20_000
    payloads = ["<p>a</p>", "<p>a</p>", None, "", long, long, "<p>ü</p>", long + "."]
    pages = spark.createDataFrame([(n, None if n == 3 else f"http://h/{n} x", p) for n, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    path = os.path.join(scratch, "archives")
    warc.write_archives(pages, path)
    got = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    data = [(p or "").encode() for p in payloads]
    for n, payload in enumerate(data):
        last = max(m for m, other in enumerate(data) if other == payload)
        assert got[n].payload_bytes == len(payload)
        assert got[n].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[n].record_type, got[n].refers_to) == (("response", None) if n == last else ("revisit", last))
        assert n != last or bytes(got[n].payload) == payload


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hnsw, "SHARD_ROWS", 700)             # several shards for one label
    random = np.random.default_rng(3)
    centres = random.normal(size=(150, 16))
    vectors = centres[random.integers(0, 150, 2000)] + random.normal(scale=0.12, size=(2000, 16))
    vectors[500:700] = vectors[500]
    rows = [(n, [float(x) for x in v], n % 10 and 1) for n, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, rows[1][1], None), (5003, [math.nan] * 16, 1), (5004, [None] * 16, 1)]
    got = {r.vec_id: r for r in hnsw.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([row[2] for row in rows[:2000]])
    linked = (unit @ unit.T >= hnsw.SIMILARITY) & (label[:, None] == label)
    found, wanted = sum(got[n].n_links for n in range(2000)), linked.sum() - 2000
    assert 0.98 * wanted <= found <= wanted
    component = np.arange(2000)
    while (nearer := np.where(linked, component, 9999).min(1)).tolist() != component.tolist():
        component = nearer
    assert np.mean([got[n].component_id == component[n] for n in range(2000)]) > 0.98
    assert all((got[n].n_links, got[n].component_id) == (0, n) for n in range(5000, 5005))
