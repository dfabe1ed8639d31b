"""Main text of hand-written pages in layouts that the composed training pages do not copy, and exact decoding.

The articles and site names are made up for the tests."""

from itertools import product

import numpy as np
import pytest

from ticketlens.llm import html_text

TITLE = "River floods fields"
FIRST = (
    "The river rose again in the night, and by morning the lower fields were under water. Farmers moved their cattle to "
    "the hill, as they do every year. Nobody was hurt."
)
SECOND = (
    "Officials said on Monday that the new dam, which cost nine million, had held. It will be inspected next week, when "
    "the level has fallen."
)
TEXT = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
PAGES = {
    "no names": f"<div>{MENU}</div><div>{TEXT}</div><div>&copy; 2024 Daily</div>",
    "generated names": f'<div class="css-1x">{MENU}</div><div class="css-9z8y">{TEXT}</div><footer>&copy; 2024 Daily</footer>',
    "wiki": f'<div id="mw-navigation">{MENU}</div><div class="mw-parser-output">{TEXT}</div><div id="footer">Privacy policy</div>',
    "misleading wrapper": f'<div class="has-sidebar no-header"><nav>{MENU}</nav><article>{TEXT}</article><aside>{MENU}</aside></div>',
    "title in a header": f'<header><a href="/">Daily</a></header><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><p>{SECOND}</p></article>',
    "table": f'<table><tr><td><a href="/">Home</a><br><a href="/n">News</a><br><a href="/s">Sport</a></td><td>{TEXT}</td></tr></table>',
    "text alone": TEXT,
    "layout names": f'<div class="sidebar-layout"><div class="menu">{MENU}</div><div class="content">{TEXT}</div></div>',
    "sections": (
        f"<nav>{MENU}</nav><main><section><h1>{TITLE}</h1><p>{FIRST}</p></section><section><p>{SECOND}</p></section></main>"
        '<div class="newsletter"><form><label>Email</label><button>Join</button></form></div>'
    ),
    "comments": f'<div class="x1">{TEXT}</div><div id="comments"><div class="comment"><p>Great story, I was there too.</p></div></div>',
    "cookie banner": f'<div class="cookie-banner"><p>We use cookies to improve this site. Accept?</p><button>OK</button></div><div><div>{TEXT}</div></div>',
    "named parts": (
        '<div id="page"><div id="header"><h2><a href="/">Daily</a></h2></div>'
        f'<div id="main">{TEXT}</div><div id="footer"><p>All rights reserved.</p></div></div>'
    ),
    "deep": f'<div><div class="nav-bar"><div>{MENU}</div></div><div><div><div class="k3j9"><div>{TEXT}</div></div></div></div></div>',
    "promotion inside": f'<article><h1>{TITLE}</h1><p>{FIRST}</p><div class="promo">Subscribe now!</div><p>{SECOND}</p></article><footer>Imprint</footer>',
    "role names": f'<div role="navigation">{MENU}</div><div role="main">{TEXT}</div><div role="contentinfo" class="footer">Contact us</div>',
}


@pytest.fixture(scope="module")
def model():
    return html_text.default_model()


@pytest.mark.parametrize("shape", PAGES)
def test_page_shapes(model, shape):
    html = f"<html><head><title>{TITLE}</title></head><body>{PAGES[shape]}</body></html>"
    assert html_text.main_text(html, model) == f"{TITLE}\n\n{FIRST}\n\n{SECOND}"


def test_decoding_equals_trying_all_labellings():
    rng = np.random.default_rng(5)
    for _ in range(200):
        model = html_text.Model(rng.normal(size=(6, 2)), rng.normal(size=(2, 2)))
        features = [list(rng.integers(0, 6, rng.integers(1, 4))) for _ in range(rng.integers(0, 8))]

        def worth(labels):
            pairs = sum(model.transition[a, b] for a, b in zip(labels, labels[1:]))
            return pairs + sum(model.emission[numbers, label].sum() for numbers, label in zip(features, labels))

        best = max(product((0, 1), repeat=len(features)), key=worth)
        assert tuple(model.decode(features)) == best


def test_empty_table_and_very_long_page(spark, model):
    pages = spark.createDataFrame([(1, f"<div>{'<p>' + FIRST + '</p>'}</div>" * 3000, "x")], "page_id long, html string, text string")
    assert html_text.extract_text(pages, model=model).first().text == "\n\n".join([FIRST] * 3000)
    assert html_text.extract_text(pages.limit(0), model=model).count() == 0
