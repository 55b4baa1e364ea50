"""Main text of web pages: stored articles, held-out examples, exact marginals, odd markup."""

from __future__ import annotations

import re
from html import unescape
from itertools import product
from math import exp

import pytest

from saleslake.llm import main_text
from saleslake.llm.html_examples import labelled_pages


LONG = " ".join(["A made-up sentence that goes on for a while, with commas and more words."] * 6)


@pytest.fixture(scope="module")
def model():
    return main_text.train(labelled_pages())


def test_articles_of_stored_pages(spark, sf):
    """In the test pages, whose markup is regular, the article element holds the main text."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    rows = main_text.page_texts(spark, sf).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article.replace("<br>", " ")))
        want = "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))
        assert (r.text, r.n_chars) == (want, len(want))


def test_held_out_examples(model):
    right = total = 0
    for html in labelled_pages(200, seed=99):
        page = main_text.parse(html)
        p, _ = model.marginals(page)
        right += sum((p[i] >= 0.5) == (page.marks[i] == "1") for i in page.texts)
        total += len(page.texts)
    assert right >= 0.98 * total


def test_marginals_equal_enumeration():
    """Sums over all labellings of a small tree."""
    page = main_text.parse("<div>a<p>b<b>c</b></p></div><p>d")
    model = main_text.MainTextModel({"<div": 0.4, "<p": -0.3, "#text": 0.2, "<b": 1.1}, [[0.3, -1.0], [-0.2, 0.7]])
    n = len(page.parents)
    one = [sum(model.weights.get(f, 0.0) for f in found) for found in page.features]
    weights = {
        x: exp(sum(one[i] * x[i] for i in range(n)) + sum(model.edges[x[page.parents[i]]][x[i]] for i in range(1, n)))
        for x in product((0, 1), repeat=n)
    }
    want = [sum(w for x, w in weights.items() if x[i]) / sum(weights.values()) for i in range(n)]
    assert model.marginals(page)[0] == pytest.approx(want)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>Hello <i>wor</i>ld</p><p>a&nbsp;&amp;\n\n b", "Hello world\na & b"),
        ("<article><p>x</p><script>var t = '</p>';</script><!-- <p>no</p> --><p>y<br>z</article>", "x\ny z"),
        ("<body><nav><a href='>'>Home</a></nav><article><p>Text.</p></article><div class='cookie-notice'>OK?</div></body>", "Text."),
        ("<article><p>" + "long " * 100_000 + "</p></article>", ("long " * 100_000).strip()),
        ("<article>" + "<div>" * 4 + "deep", "deep"),
        (f"<body><div id=top>Menu</div><div><p>{LONG}</p></div></body>", LONG),
        (f"<body><ul><li><a href=a>Home</a></li><li><a href=b>News</a></li><li><a href=c>Us</a></li></ul><div><h1>Head</h1><p>{LONG}</p></div>", f"Head\n{LONG}"),
        (f"<main><h1>H</h1><p>{LONG}</p><aside><p>Also read</p></aside><p>end</p></main>", f"H\n{LONG}\nend"),
        (
            "<body><nav><a>Home</a></nav><article><header><h1>T</h1></header><p>One short paragraph.</p><footer>By Ann</footer>"
            "<section class=comments><p>Great!</p></section></article></body>",
            "One short paragraph.",
        ),
    ],
)
def test_odd_markup(model, html, text):
    assert model.extract(html) == text


def test_deep_nesting_ends(model):
    assert model.extract("<div>" * 30_000 + "deep" + "</div>" * 30_000) in ("", "deep")


def test_odd_rows(spark, model):
    rows = [(1, None, "<article><p>a</p></article>"), (1, None, "<article><p>a</p></article>"), (None, "u", None)]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, url string, html string, text int")
    assert sorted(r.text for r in main_text.extract(pages, model).collect()) == ["", "a", "a"]
    assert main_text.extract(pages.limit(0), model).collect() == []
