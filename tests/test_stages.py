"""Item stages: their order, and sources that reorder or skip one."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.operators.custom import Stage, apply_stages


def test_order_overrides_and_missing_source(spark):
    rows = [("a", "x"), ("b", "x"), ("c", "x"), (None, "x"), ("a", "drop"), ("b", "drop")]
    items = spark.createDataFrame(rows, "source string, name string")

    def add(letter):
        return lambda df: df.withColumn("name", F.concat("name", F.lit(letter)))

    stages = [
        Stage("second", 20, add("2"), overrides={"b": 5}),
        Stage("first", 10, add("1"), overrides={"c": None}),
        Stage("filter", 1, lambda df: df.filter("name <> 'drop'"), overrides={"b": None, "z": 3}),
        Stage("tie", 20, add("3")),
    ]
    found = sorted((r["source"] or "", r["name"]) for r in apply_stages(items, stages).collect())
    assert found == [("", "x123"), ("a", "x123"), ("b", "drop213"), ("b", "x213"), ("c", "x23")]
    assert apply_stages(items, []).count() == len(rows)
