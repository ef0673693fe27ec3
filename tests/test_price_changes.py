"""Prices from one crawl to the next: every status, a gap, and a crawl without items."""

from __future__ import annotations

from shelfline.operators.prices import price_changes

ITEMS = "source string, run_id string, product_code string, name string, stocks array<struct<stock:string,quantity:bigint,price:double>>"


def test_every_status(spark):
    def item(run, name, *prices):
        return ("s", run, "c", name, [("w", 1, price) for price in prices])

    items = [
        item("1", "up", 3.0, 2.0, 0.0), item("2", "up", 2.5), item("2", "up", 9.0),
        item("1", "down", 2.0), item("2", "down", 1.0),
        item("1", "same", 2.0), item("2", "same", 2.0, None),
        item("1", "blank", 2.0), item("2", "blank", 0.0),
        item("1", "back"), item("4", "back", 1.0),
    ]
    runs = spark.createDataFrame([("s", run) for run in "4213"], "source string, run_id string")
    found = price_changes(spark.createDataFrame(items, ITEMS), runs).drop("source", "product_code").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            ("2", "up", 2.0, 2.5, "up"), ("2", "down", 2.0, 1.0, "down"), ("2", "same", 2.0, 2.0, "same"), ("2", "blank", 2.0, None, "unknown"),
            ("2", "back", None, None, "gone"), ("4", "back", None, 1.0, "new"),
            ("3", "up", 2.5, None, "gone"), ("3", "down", 1.0, None, "gone"), ("3", "same", 2.0, None, "gone"), ("3", "blank", None, None, "gone"),
        ],
        key=str,
    )
