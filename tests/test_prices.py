"""Supplier comparison: same products whatever their spelling, latest run with a price, ties by name."""

from __future__ import annotations

from shelfline.operators.prices import supplier_price_comparison

LINES = "source string, run_id string, name string, unit string, currency string, price double"


def test_latest_price_of_each_supplier(spark):
    rows = [
        ("a", "1", "Синий  Йод", "шт", None, 5.0),
        ("a", "2", "синий Йод ", "Шт", None, 9.0),
        ("a", "2", "синий Йод", "шт", None, 7.0),
        ("a", "3", "синий йод", "шт", None, 0.0),
        ("b", "1", "СИНИЙ ИОД".replace("И", "Й", 3).replace("СЙНЙ", "СИНИ"), "шт", None, 7.0),
        ("c", "1", "синий йод", "кг", None, 1.0),
        ("b", "1", " ", "шт", "RUB", 1.0),
        ("c", "1", "", "шт", "RUB", 2.0),
    ]
    got = [tuple(r) for r in supplier_price_comparison(spark.createDataFrame(rows, LINES)).collect()]
    assert got == [("синий йод", "шт", None, 2, 7.0, "a", 7.0, "a")]


def test_no_lines(spark):
    assert supplier_price_comparison(spark.createDataFrame([], LINES)).count() == 0
