"""Chat, vector and page operators on small rows made up for the tests."""

import math
import time

from pyspark.sql import functions as F

from ledgerloom.llm.chat_rotation import rotate_perspectives
from ledgerloom.llm.nearest_vectors import nearest_vectors
from ledgerloom.llm.page_text import extract_page_text, read_page


def test_each_participant_gets_a_view(spark):
    # an invented dialogue
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", None), (1, 3, "Ann", "Bye"), (None, None, None, "?")]
    schema = "conv_id long, turn long, role string, text string"
    got = {(r.conv_id, r.assistant, r.part): r for r in rotate_perspectives(spark.createDataFrame(turns, schema), 3).collect()}
    assert set(got) == {(1, "Ann", 0), (1, "Ann", 1), (1, "Bob", 0), (1, "Bob", 1), (None, "unknown", 0)}
    ann = got[1, "Ann", 0]
    assert ann.text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user:Bob|>\n<|end|>\n"
    assert [ann.text[s.start : s.start + s.length] for s in ann.spans] == ["Hi<|end|>"]
    assert got[1, "Bob", 1].text == "<|user:Ann|>\nBye<|end|>\n" and not got[1, "Bob", 1].spans
    assert rotate_perspectives(spark.createDataFrame([], schema)).count() == 0


def test_vector_search_equals_brute_force(spark):
    rows = [(i, [math.sin(i * k + k) * (1 + i % 7) for k in range(1, 9)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]  # ties
    odd = [(900, None), (950, [None] * 8), (1000, [float("nan")] * 8), (1050, [float("inf")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = set()
    for q in range(0, 320, 50):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect()} == expected
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_vector_search_with_a_repeated_query_id(spark):
    rows = [(0, [9.0, 0.0])] * 10 + [(i, [1.0 / i, 1.0]) for i in range(1, 7)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_pages_of_a_host_share_a_path(spark):
    # invented pages; the second has more text in its notes than in its article
    page = (
        "<body><nav><a href=/>Home</a></nav><div class='top-{0}'><p>{2}</p></div><div class='story'><h1>T &amp; {0}</h1>"
        "<p>{1}<br>x <b>y</b><script>var a='</p>'</script><p>z</div><div id=comments><p>no {1}</p></div><footer>f</footer>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i, "long text " * 20, "note")) for i in range(5)]
    rows += [(5, "http://a.example/5", page.format(5, "short", "note " * 50)), (6, None, None), (7, "http://b.example", "plain")]
    got = {r.page_id: r for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[5].text == "T & 5\n\nshort x y\n\nz" and got[5].n_chars == len(got[5].text)
    assert got[0].text.startswith("T & 0\n\nlong text long") and "no long" not in got[0].text
    assert got[6].text == "" and got[7].text == "plain"


def _texts(spark, pages):
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(pages)]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_wrappers_of_a_page_are_not_beside_its_article(spark):
    # invented pages
    story = f"<nav>n</nav><h1>T</h1><p>{'long text ' * 20}</p>"
    pages = [
        f"<body class='has-sidebar sidebar'>{story}",
        f"<body><div class='content no-comments'>{story}</div>",
        f"<body><div id='page-header-fixed'>{story}</div>",
        f"<body><form action=/>{story}</form>",
        f"<html><head><meta charset=utf-8><title>t</title><body>{story}",
        f"<head><title>t</title>{story}",
    ]
    text = "T\n\n" + ("long text " * 20).strip()
    assert _texts(spark, pages) == [text] * len(pages)


def test_deeply_nested_pages_take_no_longer_than_flat_ones(spark):
    # invented pages with thousands of unclosed elements
    deep = ["<div>x" * 20_000, "<div class=a><p>x</b></section>" * 20_000, "<div>" * 20_000 + "end"]
    began = time.perf_counter()
    pages = [read_page(html) for html in deep]
    assert [len(p.article) for p in pages] == [20_000, 20_000, 1] and time.perf_counter() - began < 10
    assert _texts(spark, deep) == ["\n\n".join("x" * 20_000)] * 2 + ["end"]


def test_article_parts_outside_its_largest_container_stay(spark):
    # invented pages
    long, short = ("long text " * 40).strip(), "short text"
    pages = [
        f"<body><nav>n</nav><article><h1>T</h1><div class='entry'><p>{long}</p></div></article><footer>f</footer>",
        f"<body><nav>n</nav><main><div class=a><p>{long}</p></div><div class=b><p>{short}</p></div></main>",
        f"<body><article><div class=a><p>{long}</p></div></article><div class=comments><p>{long} {long}</p></div>",
    ]
    assert _texts(spark, pages) == [f"T\n\n{long}", f"{long}\n\n{short}", long]
