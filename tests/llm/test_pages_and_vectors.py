"""Page and vector operators on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import tracemalloc

import numpy as np
import pytest

from farebox.llm import neighbours
from farebox.llm.html_blocks import page_blocks
from farebox.llm.main_text import extract_main_text
from farebox.llm.neighbours import nearest
from farebox.llm.warc import archive_pages

PAGE = (
    "<html><head><title>T</title><script>var a='</p><p>';</script></head><body><nav><a href=/>Home</a></nav>"
    "<div class='cookie-notice'>We use cookies</div>{}<aside>More</aside><form>Mail<input></form>"
    "<section class=comments><article>Nice!</article></section><footer>&copy; us</footer>"
)


def test_only_the_article_is_extracted(spark):
    article = "<article><h1>Head &amp; tail {0}</h1><p>One\n <b>two</b> {0}<p>a &lt; b<br>c</article>"
    plain = "<div class=content><p>Plain text of page {0}, long enough</p></div>"
    rows = [(i, f"http://a.example/{i}", PAGE.format(article.format(i))) for i in range(6)]
    rows += [(6, "http://b.example/", PAGE.format(plain.format(6))), (7, None, None), (8, "x", ""), (8, "x", "")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Head & tail {i}\n\nOne two {i}\n\na < b c" for i in range(6)] + [
        "Plain text of page 6, long enough", "", "", ""
    ]
    assert all(r.n_chars == len(r.text) for r in found)


@pytest.mark.parametrize("wrapper", ["<form action=/>{}</form>", "<div class='page has-sidebar'>{}</div>", "<form><div class=with-menu>{}</div></form>"])
def test_an_article_counts_within_a_wrapper_of_the_page(wrapper):
    page = wrapper.format(
        "<nav>Home</nav><article><p>Own text<form>Mail</form></article><div class=sidebar><article>Teaser</article></div>"
        "<div class=comments><article>Nice!</article></div>Note"
    ) + "<form>Search</form>"
    assert [b.text for b in page_blocks(page) if not b.surrounds] == ["Own text", "Note"]


def test_captions_formulas_and_labels_of_drawings_are_text():
    page = (
        "<article><p>So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding=tex>x=2</annotation></semantics></math> holds."
        "<figure><svg><title>Icon</title><desc>Drawn</desc><text>Left</text><text>Right</text></svg><figcaption>A caption</figcaption></figure>End</article>"
    )
    assert [b.text for b in page_blocks(page) if not b.surrounds] == ["So x=2 holds.", "Left Right", "A caption", "End"]


def test_text_beside_the_main_container_goes_only_if_the_host_repeats_it(spark):
    page = "<div class=top><p>Call us</p></div><div class=intro><p>Intro {0}</p></div><div class=text><p>Long text of page {0}</p><p>The end</p></div>"
    articles = "<article class=large><p>Long text of page {0}</article><article class=small><p>Small {0}</article>"
    rows = [(i, f"http://{host}.example/", html.format(i)) for host, html in (("a", page), ("b", articles)) for i in range(6)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id", "url").collect()
    assert [r.text for r in found] == [
        text for i in range(6) for text in (f"Intro {i}\n\nLong text of page {i}\n\nThe end", f"Long text of page {i}\n\nSmall {i}")
    ]


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "u", "é" * 600), (2, None, "é" * 600), (3, "u\r\nx", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 600)]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path)).orderBy("page_id").collect()
    assert [(r.page_id, r.payload_bytes, r.payload_digest) for r in found] == [
        (i, len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest()) for i, _, html in rows
    ]
    assert [(r.record_type, r.refers_to) for r in found] == [
        ("revisit", 6), ("revisit", 6), ("response", None), ("response", None), ("response", None), ("response", None)
    ]


def test_neighbours_equal_those_of_all_pairs_where_one_part_holds_all(spark):
    values = np.random.default_rng(1).normal(size=(120, 8)).round(1)
    values[50:60] = values[50]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).toPandas().sort_values(["query_id", "rank"])
    for query in range(0, 120, 20):
        scores = (values * values[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != query][:5]
        assert found[found["query_id"] == query]["vec_id"].tolist() == best
    assert set(found["query_id"]) == set(range(0, 120, 20))


def test_most_neighbours_are_found_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 150)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    random = np.random.default_rng(3)
    values = random.normal(size=(12, 8)).repeat(250, axis=0) + random.normal(size=(3000, 8)) / 2
    vectors = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = values @ values[query]
        scores[query] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.argsort(-scores)[:10]))
        assert np.allclose(own["score"], scores[own["vec_id"]])
    assert len(found) == 1500 and hits >= 1350


ARTICLE = (
    "<nav>Home</nav><article><h1>Title {0}</h1><div class=section-header><p>Part {0}</p></div><div class=related><p>Kin of {0}</p></div>"
    "<div class='login-howto'><p>Log in {0}</p></div><div id=search-results-discussion><p>Found {0}</p></div>"
    "<div class='share-box'><p>Tell your friends</p></div><div class=ad>Buy {0}</div><p>As always</p></article>"
)


def test_within_an_article_the_template_decides_on_unsure_elements(spark):
    rows = [(i, f"http://a.example/{i}", ARTICLE.format(i)) for i in range(6)] + [(6, "http://b.example/", ARTICLE.format(6))]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    own = "Title {0}|Part {0}|Kin of {0}|Log in {0}|Found {0}|"
    # Six pages show that a host repeats its sharing box; one page can't.
    wanted = [own.format(i) + "As always" for i in range(6)] + [own.format(6) + "Tell your friends|As always"]
    assert [r.text.split("\n\n") for r in found] == [text.split("|") for text in wanted]


@pytest.mark.parametrize("piece", ["<div>", "<form>", "<div class=menu>", "<canvas>", "<p><select>", "<div></ul>"])
def test_elements_that_never_close_take_little_memory_and_time(piece):
    tracemalloc.start()
    blocks = page_blocks("<article>Before" + piece * 30_000 + "deep</article>")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert blocks[0].text.startswith("Before") and peak < 100 << 20
