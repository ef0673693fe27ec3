"""Product characteristics and offer ids on small made-up pages and offers."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfline.operators import properties as P
from shelfline.operators.api import id_key
from shelfline.sources.html_nodes import with_nodes

TABLE = (
    "<table><tr><td><strong> Weight\n net </strong></td><td><b>x</b></td><td> 5  kg </td></tr>"
    "<tr><td>plain</td><td>no label</td></tr><tr><td><strong>Colour</strong></td></tr></table>"
)
BLOCKS = (
    '<div class="sz-text-large">Width</div><span>-</span><div>1 m<br>2 m</div>'
    '<div class="sz-text-large">Height</div><div></div><div class="sz-text-large big">No</div>'
)


def pairs(spark, body, column):
    page = spark.createDataFrame([(1, "s", "r", body)], "capture_id bigint, source string, run_id string, body string")
    rows = P.properties_of(with_nodes(page), column, F.lit(0)).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(len(rows)))
    return [(r["name"], r["value"]) for r in rows]


def test_label_table(spark):
    assert pairs(spark, TABLE, P.table_properties()) == [("Weight net", "5 kg"), ("Colour", "")]
    assert pairs(spark, "<p>none</p>", P.table_properties()) == []


def test_blocks_pair_by_position(spark):
    assert pairs(spark, BLOCKS, P.block_properties()) == [("Width", "1 m"), ("Height", "2 m")]
    assert pairs(spark, "<p>none</p>", P.block_properties()) == []


def test_offer_properties_and_id_keys(spark):
    texts = [
        '{"id": 7, "properties": [{"name": " a  b ", "value": 2}, {"name": null}, {"name": "a b", "value": "x"}]}',
        '{"id": 7.0}', '{"id": "7"}', '{"id": null}', "{}", '{"id": 7.5}', '{"id": 100000000000000000000}',
    ]
    offers = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, body string").withColumn("v", F.parse_json("body"))
    rows = offers.select(id_key(F.col("v")).alias("key"), P.offer_properties(F.col("v")).alias("pairs")).orderBy("n").collect()
    assert [r["key"] for r in rows] == ["7", "7.0", '"7"', "null", "", "7.5", "100000000000000000000"]
    assert [tuple(p) for p in rows[0]["pairs"]] == [("a b", "2"), ("", ""), ("a b", "x")]
    assert rows[1]["pairs"] is None
