"""Catalog page context on small built tables: category paths, mapped names, skipped categories."""

from __future__ import annotations

import datetime as dt
import tempfile

from shelfline.plans import links as links_plan
from shelfline.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def test_catalog_context(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(spark, root, "sources", [
        ("spec", "spec_page", "spec.example", None, "https://spec.example/catalog/", "spec.example", 2, False),
        ("list", "price_table", "list.example", None, "https://list.example/price/", "list.example", 3, False),
        ("feed", "offer_feed", "feed.example", None, "https://feed.example/catalog/", "feed.example", 3, False),
    ])
    _write(spark, root, "category_mapping", [("list", "стенды", "инструменты, КРЕПЁЖ")])
    _write(spark, root, "listing_pages", [])
    links = [
        (1, "spec", "r", "https://spec.example/catalog/", 0, "/c1/", "category", " Профили "),
        (2, "spec", "r", "https://spec.example/c1/", 0, "s1/", "subcategory", "Sub"),
        (3, "spec", "r", "https://spec.example/c1/s1/", 0, "p1/", "product", "P"),
        (4, "list", "r", "https://list.example/price/", 0, "/price/a/", "category", "стенды"),
        (5, "list", "r", "https://list.example/price/a/", 0, "/item/1/", "product", "I"),
        (6, "feed", "r", "https://feed.example/catalog/", 0, "/new/", "category", "Новинки"),
        (7, "feed", "r", "https://feed.example/new/", 0, "/new/9/", "product", "N"),
    ]
    _write(spark, root, "links", links)
    listing_html = '<html><div class="breadcrumbs"><a>Каталог</a><a> Уголки </a></div></html>'
    html = "<html><h1>x</h1></html>"
    captures = [
        (10, "spec", "r", "https://spec.example/c1/s1/", "https://spec.example/c1/s1/", T0, 1, 200, None, "text/html", listing_html, False),
        (11, "spec", "r", "https://spec.example/c1/s1/p1/", "https://spec.example/c1/s1/p1/", T0, 1, 200, None, "text/html", html, False),
        (12, "list", "r", "https://list.example/item/1/", "https://list.example/item/1/", T0, 1, 200, None, "text/html", html, False),
        (13, "feed", "r", "https://feed.example/new/9/", "https://feed.example/new/9/", T0, 1, 200, None, "text/html", html, False),
    ]
    _write(spark, root, "captures", captures)

    got = {r["capture_id"]: r["category"] for r in links_plan.catalog_context(spark, root).collect()}
    assert got[11] == "Профили > Уголки"
    assert got[12] == "Инструменты, крепёж"
    assert got[13] == ""
    plain = {r["capture_id"]: r["category"] for r in links_plan.attach_context(spark, root).collect()}
    assert plain[11] == "Sub" and plain[12] == "стенды" and plain[13] == "Новинки"
    for context in (links_plan.attach_context, links_plan.catalog_context):
        whole = {r for r in context(spark, root).collect() if r["capture_id"] in (10, 11)}
        assert whole and set(context(spark, root, "spec_page").collect()) == whole
