"""Validation of raw items: hand-worked cases and a brute-force comparison on whole tables."""

from __future__ import annotations

import json

import item_model
import pytest

from shelfline.operators.validate import RAW_LINEAGE, check_items, stock_lines
from shelfline.sources.tables import read_raw_items

BASE = {"product_code": "c", "name": "n"}

CASES = [
    ({"product_code": 0, "name": "", "price": 1}, "missing_product_code", None),
    ({"name": "  ", "price": 1}, None, {"name": "", "stocks": [("Основной", 0, 1.0)]}),
    ({"stocks": [{"stock": "A", "price": None}]}, "missing_price", None),
    (
        {"stocks": [{"price": 0}, {"stock": None, "quantity": "2.7"}]},
        None,
        {"stocks": [("Основной", 0, 0.0), (None, 2, 0.0)]},
    ),
    ({"price": 5, "stocks": []}, None, {"stocks": []}),
    (
        {"price": "9,5"},
        None,
        {"stocks": [("Основной", 0, 9.5)], "unit": ["шт"], "currency": "RUB", "category": ""},
    ),
    ({"price": 5, "city": " Тула ", "stock": "7"}, None, {"stocks": [(" Тула ", 7, 5.0)]}),
    ({"price": 5, "stock": "2.7"}, None, {"stocks": [("Основной", 0, 5.0)]}),
    ({"price": 5, "stock": 2.7}, None, {"stocks": [("Основной", 2, 5.0)]}),
    (
        {"price": 5, "currency": None, "unit": [" м ", "кг"]},
        None,
        {"currency": None, "unit": [" м ", "кг"], "unit_is_list": True},
    ),
    ({"price": 1, "unit": " рул "}, None, {"unit": ["рул"], "unit_is_list": False}),
    ({"price": 1, "unit": 0}, None, {"unit": ["шт"]}),
    ({"price": 1, "stocks": [{"quantity": 1e30, "price": "1 200"}]}, None, {"stocks": [("Основной", 0, 0.0)]}),
    ({"price": 1, "stocks": [{"quantity": " 1e3 ", "price": "-12,5"}]}, None, {"stocks": [("Основной", 1000, -12.5)]}),
]


def _check(spark, texts):
    rows = [(i, "src", "run", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "item_seq bigint, source string, run_id string, item string")
    return {r["item_seq"]: r for r in check_items(df).collect()}


def test_hand_worked_cases(spark):
    texts = [json.dumps({**BASE, **inp}, ensure_ascii=False) for inp, _, _ in CASES]
    got = _check(spark, texts)
    for i, (inp, reason, fields) in enumerate(CASES):
        row = got[i]
        assert row["reason"] == reason, inp
        for k, v in (fields or {}).items():
            value = row[k]
            if k == "stocks":
                value = [tuple(s) for s in value]
            if k == "unit":
                value = list(value)
            assert value == v, (inp, k)


def test_junk_reasons(spark):
    # Made-up malformed records: invalid, duplicate keys, NaN, non-objects, empty text.
    texts = ['{"a": 1', '{"a":1,"a":2}', '{"p": NaN}', "[1, 2, 3]", "null", "", '"x"']
    got = _check(spark, texts)
    assert [got[i]["reason"] for i in range(len(texts))] == [
        "invalid_json",
        "invalid_json",
        "invalid_json",
        "not_object",
        "not_object",
        "invalid_json",
        "not_object",
    ]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_brute_force(spark, data_root, scale):
    raw = read_raw_items(spark, f"{data_root}/{scale}")
    rows = check_items(raw.select(*RAW_LINEAGE, "item")).collect()
    assert len(rows) == raw.count()
    for r in rows:
        reason, rec = item_model.normalize(r["item"])
        assert reason == r["reason"], r["item"]
        if rec:
            got = {k: r[k] for k in rec}
            got["stocks"] = [tuple(x) for x in got["stocks"]]
            got["unit"] = list(got["unit"])
            assert got == rec, r["item"]


def test_accepted_plus_rejected_is_input(spark, data_root):
    raw = read_raw_items(spark, f"{data_root}/odd")
    checked = check_items(raw.select(*RAW_LINEAGE, "item"))
    n_ok = checked.filter("reason is null").count()
    n_bad = checked.filter("reason is not null").count()
    assert n_ok + n_bad == raw.select("item_seq").distinct().count()


def test_stock_lines_keep_repeats(spark):
    text = json.dumps({**BASE, "stocks": [{"stock": "A", "price": 1}, {"stock": "A", "price": 2}, {"stock": "B"}]})
    df = spark.createDataFrame([(1, "s", "r", text)], "item_seq bigint, source string, run_id string, item string")
    checked = check_items(df).filter("reason is null")
    lines = stock_lines(checked, RAW_LINEAGE).orderBy("pos").collect()
    assert [(r["pos"], r["stock"], r["price"]) for r in lines] == [(0, "A", 1.0), (1, "A", 2.0), (2, "B", 0.0)]
