"""Main text of made-up pages, and the minimum cut against all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from larder.llm import main_text as mt

STORY = "The first paragraph is long enough to be taken for running text, since it goes on and on for a while."
ADVERT = "Buy our shoes now, since this is the best offer that you have ever seen in your whole life, really."

PAGES = {
    "marked elements": (
        f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
        <script>var t="</p><p>no";</script><!-- <p>no</p> --><article><header><h1>A &amp; B</h1></header><p>{STORY}<p>Short
        &nbsp; one</p><aside>{ADVERT}</aside><p>End</p></article><aside>{ADVERT}</aside><footer>&copy; Example</footer></body></html>""",
        f"A & B\n{STORY}\nShort one\nEnd"),
    "names only": (
        f"""<body class="has-sidebar"><div id="page-header-fixed"><div id="menu"><a href=1>Home</a> <a href=2>News</a></div>
        <div class="cookie-consent">We use cookies to improve this site. {ADVERT}</div><div id="content"><h1>Title</h1><p>{STORY}</p>
        <ul><li>One</li><li>Two</li><li>Three</li></ul><p>{STORY}</p></div><div id="comments"><p>I liked it. {STORY}</p></div>
        <div>Copyright 2020 Example</div></div>""",
        f"Title\n{STORY}\nOne\nTwo\nThree\n{STORY}"),
    "a form around the page": (
        f"<form><div class=search><input name=q><button>Go</button></div><article><p>{STORY}</p><p>End</p></article></form>", f"{STORY}\nEnd"),
    "comments inside the article": (
        f"<article><p>{STORY}</p><section id=comments><article class=comment><p>{STORY}</p></article></section></article>", STORY),
    "menu only": ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
    "no markup": ("  plain\n words ", "plain words"),
    "unclosed comment": (f"<p>{STORY}</p><!-- <p>no", STORY),
    "empty": ("", ""), "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, text = PAGES[name]
    assert mt.page_text(page) == text


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(13)
    for _ in range(150):
        n = rng.randint(1, 9)
        costs = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 4)) for a, b in itertools.combinations(range(n), 2) if b == a + 1 or rng.random() < 0.2]

        def price(kept):
            return sum(-c if c < 0 else 0 for c, k in zip(costs, kept) if k) + sum(c for c, k in zip(costs, kept) if c > 0 and not k) \
                + sum(p for a, b, p in edges if kept[a] != kept[b])
        assert price(mt.source_side(costs, edges)) == min(map(price, itertools.product((False, True), repeat=n)))


def test_very_long_and_deep_pages():
    page = "<body>" + f"<p>{STORY}</p><div class=ad>x</div>" * 5000 + "<div>" * 20_000 + "y"
    assert mt.page_text(page).split("\n")[:5000] == [STORY] * 5000


def test_every_page_has_a_row(spark):
    rows = [(1, "u", PAGES["marked elements"][0], "x"), (1, "u", PAGES["marked elements"][0], "x"), (2, None, None, "x"), (3, "v", "", None)]
    got = mt.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).orderBy("page_id").collect()
    text = PAGES["marked elements"][1]
    assert [tuple(r) for r in got] == [(1, "u", text, len(text)), (1, "u", text, len(text)), (2, None, "", 0), (3, "v", "", 0)]
