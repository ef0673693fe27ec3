"""Next-page chains and category paths of small made-up shops."""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfline.operators import listings as L

HOST = "https://shop.example"
CAPTURE = (
    "capture_id bigint, source string, run_id string, url string, final_url string, fetched_at timestamp_ntz, status int, body string"
)


def card_page(products=(), following=None, below=(), crumb=None):
    """A specification-card listing, or a category page with links to listings below it."""
    crumbs = f'<div class="breadcrumbs"><a>Home</a><a>{crumb}</a></div>' if crumb else ""
    menu = "".join(f'<li class="dropdown"><a href="{href}">x</a></li>' for href in below)
    boxes = "".join(f'<div class="box"><a href="{href}">p</a></div>' for href in products)
    paginator = f'<div class="paginator"><a href="/first">1</a><a class="next" href="{following}">2</a></div>' if following is not None else ""
    return f'{crumbs}<div class="filter_b filter_b_catalog">{menu}</div><div class="content">{boxes}</div>{paginator}<div class="box"><a href="/advert">a</a></div>'


def colour_page(following):
    active = '<ul><li class="uk-active"><a>1</a></li>' + (f'<li><a href="{following}">2</a></li>' if following else "") + "</ul>"
    return f'<div class="sz-cards-bottom sz-cards-bottom-new"></div>{active}'


def facts(spark, pages, layout):
    """``pages``: (path, body) or (path, body, minute, status) of one run."""
    rows = []
    for number, (path, body, *rest) in enumerate(pages):
        minute, status = rest or (5, 200)
        rows.append((number, layout, "r", HOST + path, HOST + path, datetime(2026, 9, 1, 0, minute), status, body))
    sources = spark.createDataFrame([("spec_page", "spec_page"), ("variant_page", "variant_page")], "source string, layout string")
    return L.listing_facts(L.first_pages(spark.createDataFrame(rows, CAPTURE), sources, layout), layout)


def test_card_listings_end_for_four_reasons(spark):
    pages = [
        ("/a1?b=2&a=1", card_page(["/p"], "/a2#top")),
        ("/a2", card_page(["/p"], "/a3")),
        ("/a3", card_page([], "/a4")),
        ("/a4", card_page(["/p"], "")),
        ("/l1", card_page(["/p"], "/l2")),
        ("/l2", card_page(["/p"], "/l1")),
        ("/m", card_page(["/p"], "/gone")),
        ("/gone", card_page(["/p"]), 1, 404),
        ("/m2", card_page(["/p"], "/plain")),
        ("/plain", "no markup at all"),
        ("/a4", card_page(["/p"], "/l1"), 7, 200),
        ("/none", None),
    ]
    found = {r.url_key.removeprefix(HOST): (r.length, r.last_key.removeprefix(HOST), r.ended) for r in L.next_page_chains(facts(spark, pages, "spec_page")).collect()}
    assert found == {
        "/a1?a=1&b=2": (3, "/a3", "no_products"),
        "/a2": (2, "/a3", "no_products"),
        "/a3": (1, "/a3", "no_products"),
        "/a4": (1, "/a4", "no_next"),
        "/l1": (2, "/l2", "loop"),
        "/l2": (2, "/l1", "loop"),
        "/m": (1, "/m", "missing"),
        "/m2": (1, "/m2", "missing"),
    }


def test_colour_listings_go_on_without_products(spark):
    pages = [("/1", colour_page("/2")), ("/2", colour_page("/3")), ("/3", colour_page("/2")), ("/4", colour_page(None))]
    found = L.next_page_chains(facts(spark, pages, "variant_page")).collect()
    assert {r.url_key[-1]: (r.length, r.last_key[-1], r.ended) for r in found} == {
        "1": (3, "3", "loop"), "2": (2, "3", "loop"), "3": (2, "2", "loop"), "4": (1, "4", "no_next")
    }


@pytest.fixture
def categories(spark):
    rows = [("Sheets", "/sheets"), ("New", "/list"), ("Sheets", "/sheets"), ("", "/bare"), ("Lost", "/nowhere")]
    return spark.createDataFrame([("spec_page", "r", name, HOST + path) for name, path in rows], "source string, run_id string, category string, url string")


def test_products_stand_under_every_category_that_leads_to_them(spark, categories):
    pages = [
        ("/sheets", card_page(["/hidden"], below=["/list", "/other"])),
        ("/list", card_page(["/p1", "/p2", "/p1#again"], "/list?page=2", crumb=" Glass ")),
        ("/list?page=2", card_page(["/p3"], "/list", crumb="Glass")),
        ("/other", card_page([], "/beyond", crumb="Empty")),
        ("/beyond", card_page(["/p9"])),
        ("/bare", card_page(["/p4"]) + "<title>Wood - shop</title>"),
    ]
    found = L.category_products(facts(spark, pages, "spec_page"), categories).collect()
    expected = {(f"{name} > Glass", path) for name in ("Sheets", "New") for path in ("/p1", "/p2", "/p3")} | {("Wood", "/p4")}
    assert len(found) == len(expected) and {(r.category, r.url_key.removeprefix(HOST)) for r in found} == expected


def test_no_pages_give_no_rows(spark, categories):
    empty = facts(spark, [("/x", "", 1, 500)], "spec_page")
    assert L.next_page_chains(empty).count() == 0 and L.category_products(empty, categories).count() == 0
