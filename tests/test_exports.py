"""Exports hold exactly the accepted items: per source, run and format, and line by line."""

from __future__ import annotations

import json

from shelfline.plans import items


def test_run_outputs_count_accepted_items(spark, data_root):
    root = f"{data_root}/sf0.01"
    accepted = {
        (r["source"], r["run_id"]): r["count"]
        for r in items.validate_raw_items(spark, root).groupBy("source", "run_id").count().collect()
    }
    written = items.write_run_outputs(spark, root).collect()
    assert {r["format"] for r in written} == {"csv", "json"}
    for fmt in ("csv", "json"):
        got = {(r["source"], r["run_id"]): r["rows"] for r in written if r["format"] == fmt}
        assert got == accepted


def test_json_line_key_order_nulls_and_unit_shape(spark):
    from shelfline.sinks.exports import json_line

    catalog = spark.createDataFrame(
        [
            ("", "A1", "Плёнка", [], ["шт"], False, "RUB", None, None, None, None, ""),
            ("c", "B2", "x", [("Москва", 3, 1.5)], ["За пог.м", "За кг"], True, None, "1 кг", None, None, None, None),
        ],
        "category string, product_code string, name string, "
        "stocks array<struct<stock:string,quantity:bigint,price:double>>, unit array<string>, "
        "unit_is_list boolean, currency string, weight string, length string, width string, "
        "height string, url string",
    )
    keys = ["category", "product_code", "name", "stocks", "unit", "currency", "weight", "length", "width", "height", "url"]
    lines = [r[0] for r in catalog.select(json_line(False)).collect()]
    first, second = (json.loads(t) for t in lines)
    assert list(first) == keys and list(second) == keys
    assert first["unit"] == "шт" and second["unit"] == ["За пог.м", "За кг"]
    assert first["stocks"] == [] and first["weight"] is None and second["currency"] is None
    assert "Плёнка" in lines[0]
    compact = json.loads(catalog.select(json_line(True)).first()[0])
    assert list(compact) == ["category", "product_code", "name", "stocks", "unit", "currency", "url"]
