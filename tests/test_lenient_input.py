"""Broken pages and JSON texts, made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfline.functions import jsonvals, text
from shelfline.sources.html_nodes import parse_html, with_nodes


def tree(html):
    return [(node["parent_pos"], node["tag"] or node["text"]) for node in parse_html(html)[1:]]


@pytest.mark.parametrize(
    ("html", "nodes"),
    [
        ("<![ foo", []),
        ("a<![bad[ x ]>b", [(0, "a"), (0, "b")]),
        ("5 < 6", [(0, "5 < 6")]),
        ("Foo</b>Bar", [(0, "FooBar")]),
        ("a<!-- x -->b", [(0, "a"), (0, "b")]),
        ("<p>text <a hre", [(0, "p"), (1, "text ")]),
        ("<table><tr><td><b>1<td>2", [(0, "table"), (1, "tr"), (2, "td"), (3, "b"), (4, "1"), (2, "td"), (6, "2")]),
        ("<div><table><td>a</div><td>b", [(0, "div"), (1, "table"), (2, "td"), (3, "a"), (2, "td"), (5, "b")]),
        ("<ul><li>a<ul><li>b</ul><li>c", [(0, "ul"), (1, "li"), (2, "a"), (2, "ul"), (4, "li"), (5, "b"), (1, "li"), (7, "c")]),
        ("<script>if (a<b) x", [(0, "script"), (1, "if (a<b) x")]),
    ],
)
def test_page_trees(html, nodes):
    assert tree(html) == nodes


def test_no_page_raises(spark):
    chance = random.Random(1)
    parts = ["<", ">", "![", "]", "-", "--", "a", "/", "td", '"', "&", "#", "script", "!", "?", " ", "=", "<p", "</p>", "<![", "<!--"]
    pages = ["".join(chance.choices(parts, k=12)) for _ in range(3000)]
    assert with_nodes(spark.createDataFrame([(page,) for page in pages], "body string")).count() == 3000


def test_nothing_may_follow_a_json_value(spark):
    rows = [('{"a":1}', True), ("null", True), (" [1]\n", True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False), ('{"a":1},2', False), ("1],[2", False), ("", False), (None, False)]
    found = spark.createDataFrame(rows, "t string, valid boolean").select("valid", jsonvals.parse_json(F.col("t")).isNotNull().alias("read")).collect()
    assert all(row.valid == row.read for row in found)


def test_odd_digits_make_a_number_unreadable(spark):
    rows = spark.createDataFrame([("①00",), ("5² 7",), ("100",)], "t string")
    assert [row[0] for row in rows.select(text.price_status(F.col("t"))).collect()] == ["unreadable", "unreadable", "ok"]
