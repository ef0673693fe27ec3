"""Categories of catalog root pages: one small made-up page for each layout."""

from __future__ import annotations

import pytest

from shelfline.operators.layouts import category_links
from shelfline.sources.html_nodes import with_nodes

PAGES = {
    "price_table": (
        '<a href="/price/1"><b>x</b><span>ПВХ Листы</span></a><a href="/price/2">no span</a>'
        '<a href="/price/3"><span>old name</span></a><a href="/news"><span>news</span></a>',
        [("Пвх листы", "/price/1"), ("", "/price/2"), ("New name", "/price/3")],
    ),
    "spec_page": (
        '<div class="box"><a href="/out">out</a></div><div id="catalog"><div class="box"><a href="/a"> A </a><a href="/b">B</a></div>'
        '<div class="box"><a href="/c"><img></a></div><div class="box wide"><a>D</a></div></div>',
        [("A", "/a"), ("D", "/start")],
    ),
    "variant_page": (
        '<a class="uk-button" href="/a">one\n  two</a><div class="uk-button big"><a href="/b"></a><a href="/c">three</a></div>'
        '<a href="/d">four</a>',
        [("one two", "/a"), ("three", "/b")],
    ),
    "script_stock": (
        '<a class="block_main_left_menu__link" href="a" title=" A ">x</a><a class="block_main_left_menu__link" href="">y</a>'
        '<a class="block_main_left_menu__link" href="/b">z</a>',
        [("A", "/a"), ("", "/b")],
    ),
    "offer_feed": (
        '<a class="card-header" href="/a"><b> A </b></a><a class="card-header" href="/n">Новинки</a>'
        '<a class="card-header" href="/s"> Распродажа</a><a class="card-header" href="/e"></a>',
        [(" A ", "/a"), (" Распродажа", "/s"), (None, "/e")],
    ),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(n, layout, "r", layout, "https://x.example/start", page) for n, (layout, (page, _)) in enumerate(PAGES.items())]
    pages = spark.createDataFrame(
        rows, "capture_id bigint, source string, run_id string, layout string, final_url string, body string"
    )
    mapping = spark.createDataFrame([("price_table", "old name", "new NAME")], "source string, name string, mapped_name string")
    return category_links(with_nodes(pages), mapping).orderBy("capture_id", "pos").collect()


@pytest.mark.parametrize("layout", PAGES)
def test_names_and_urls(found, layout):
    own = [r for r in found if r["source"] == layout]
    assert [(r["category"], r["url"]) for r in own] == [(name, "https://x.example" + path) for name, path in PAGES[layout][1]]
    assert [r["pos"] for r in own] == list(range(len(own)))
