"""Field coverage and price index per run, on built items."""

from __future__ import annotations

import pytest

from shelfline.operators.coverage import field_coverage
from shelfline.operators.prices import supplier_price_index

RAW = "source string, run_id string, item string"
ITEMS = "source string, run_id string, name string, stocks array<struct<price:double>>, unit string, currency string"


def test_every_run_has_a_row_for_each_field_of_its_source(spark):
    rows = [
        ("a", "1", '{"name": "x", "price": 0}'),
        ("a", "1", '{"name": " ", "pr\\u0069ce": "5"}'),
        ("a", "2", '{"name": "", "odd.key": [1]}'),
        ("a", "2", "{}"),
        ("a", "3", "[1]"),
        ("a", "3", '{"name": '),
        ("b", "2", '{"Name": {"x": 1}, "name": null}'),
        ("c", "1", None),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in field_coverage(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {
        ("a", "1", "name"): (2, 2, 1.0, None),
        ("a", "1", "price"): (2, 1, 0.5, None),
        ("a", "1", "odd.key"): (2, 0, 0.0, None),
        ("a", "2", "name"): (2, 0, 0.0, 1.0),
        ("a", "2", "price"): (2, 0, 0.0, 0.5),
        ("a", "2", "odd.key"): (2, 1, 0.5, 0.0),
        ("b", "2", "Name"): (1, 1, 1.0, None),
        ("b", "2", "name"): (1, 0, 0.0, None),
    }


def test_index_follows_products_priced_in_both_runs(spark):
    rows = [
        ("a", "1", "Синий йод", [(2.0,), (0.0,), (9.0,)], "шт", None),
        ("a", "1", "мел", [(4.0,)], "шт", "RUB"),
        ("a", "2", "синий  Йод", [(8.0,)], "Шт", None),
        ("a", "2", "мел", [(4.0,)], "шт", "RUB"),
        ("a", "2", "мел", [(5.0,)], "шт", "RUB"),
        ("a", "2", "мел", [(1.0,)], "кг", "RUB"),
        ("a", "3", "мел", [(0.0,)], "шт", "RUB"),
        ("a", "4", "мел", [], "шт", "RUB"),
        ("a", "5", " ", [(3.0,)], "шт", "RUB"),
        ("b", "2", "мел", None, "шт", "RUB"),
    ]
    got = {(r.source, r.run_id): (r.matched, r.change, r.price_index) for r in supplier_price_index(spark.createDataFrame(rows, ITEMS)).collect()}
    assert got.pop(("a", "2")) == (2, pytest.approx(2.0), pytest.approx(200.0))
    assert {key: (n, change, round(index, 6)) for key, (n, change, index) in got.items()} == {
        ("a", "1"): (0, None, 100.0),
        ("a", "3"): (0, None, 200.0),
        ("a", "4"): (0, None, 200.0),
        ("a", "5"): (0, None, 200.0),
        ("b", "2"): (0, None, 100.0),
    }


@pytest.mark.parametrize(("job", "schema"), [(field_coverage, RAW), (supplier_price_index, ITEMS)])
def test_no_items(spark, job, schema):
    assert job(spark.createDataFrame([], schema)).count() == 0
