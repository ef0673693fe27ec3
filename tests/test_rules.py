"""Column rules against hand-worked edge cases (prices, quantities, text, script ids)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.functions import text as T


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,expected",
    [(" a \n b\t", "a b"), (None, ""), ("　x  y ", "x y")],
)
def test_clean_text(spark, value, expected):
    assert _one(spark, T.clean_text, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("1 234,50 ₽", 1234.5),
        ("1 200 руб.", 1200.0),
        ("1 234,50 руб.", 0.0),
        ("350 руб./м2", 350.2),
        ("350 руб/м²", 0.0),
        ("100-200", 100200.0),
        ("от 500, ЗВОНИТЕ", 0.0),
        (None, 0.0),
        ("", 0.0),
        ("   ", 0.0),
    ],
)
def test_extract_price(spark, value, expected):
    assert _one(spark, T.extract_price, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        ("", "empty"),
        ("По запросу", "on_request"),
        ("руб.", "no_digits"),
        ("1 234,50 руб.", "unreadable"),
        ("1 250,50", "ok"),
    ],
)
def test_price_status(spark, value, expected):
    assert _one(spark, T.price_status, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("более 1 000 шт.", 1000), ("12.5", 125), ("-3", 3), ("5 м²", 0), ("нет", 0), (None, 0)],
)
def test_extract_quantity(spark, value, expected):
    assert _one(spark, T.extract_quantity, value) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("-12,5", -12.5), ("1 200", 0.0), ("1d", 0.0), (" 7 ", 7.0), ("1e3", 1000.0), ("inf", 0.0)],
)
def test_coerce_price_text(spark, value, expected):
    assert _one(spark, T.coerce_price_text, value) == expected


def test_capitalize_first(spark):
    assert _one(spark, T.capitalize_first, "ПВХ Листы") == "Пвх листы"
    assert _one(spark, T.capitalize_first, "") == ""
