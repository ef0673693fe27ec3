"""Product characteristics as (name, value) pairs: label tables, paired blocks and API offers.

A pair is kept as the supplier shows it: names may repeat, and a name without a value has ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import html as H
from shelfline.functions import jsonvals as J
from shelfline.functions.text import clean_text

PAIRS = "array<struct<name:string,value:string>>"


def _nodes() -> Column:
    return F.col("nodes")


def _pair(name: Column, value: Column) -> Column:
    return F.struct(clean_text(name).alias("name"), clean_text(value).alias("value"))


def table_properties() -> Column:
    """Pairs of table cells: one with a ``strong`` label, and the first text in the cells after it."""

    def one(cell: Column) -> Column:
        label = H.first(H.children(_nodes(), cell, H.tag_is("strong")))
        after = F.filter(H.next_element_siblings(_nodes(), cell), lambda e: e["tag"] == "td")
        return _pair(H.text(_nodes(), label), H.first(H.texts_of_all(_nodes(), after)))

    labels = H.elements(_nodes(), H.tag_is("strong"))
    cells = H.elements(_nodes(), H.both(H.tag_is("td"), lambda n: F.exists(labels, lambda s: s["parent_pos"] == n["pos"])))
    return F.transform(cells, one)


def block_texts() -> tuple[Column, Column]:
    """Texts of all label blocks, and those of the ``div`` after each one."""
    labels = H.elements(_nodes(), H.class_is("sz-text-large"))
    values = F.transform(
        labels,
        lambda k: F.coalesce(
            H.texts(_nodes(), H.first(F.filter(H.next_element_siblings(_nodes(), k), lambda s: s["tag"] == "div"))),
            F.array().cast("array<string>"),
        ),
    )
    return H.texts_of_all(_nodes(), labels), F.flatten(values)


def block_properties() -> Column:
    """Pairs of block texts by position, as many as both sides have."""
    names, values = block_texts()
    pairs = F.slice(F.arrays_zip(names.alias("name"), values.alias("value")), F.lit(1), F.least(F.size(names), F.size(values)))
    return F.transform(pairs, lambda p: _pair(p["name"], p["value"]))


def offer_properties(offer: Column) -> Column:
    """Pairs of an API offer's ``properties``."""

    def shown(p: Column, path: str) -> Column:
        v = F.try_variant_get(p, path, "variant")
        return F.when(J.is_string(v), J.as_string(v)).when(~F.is_variant_null(v), F.to_json(v))

    return F.transform(
        F.try_variant_get(offer, "$.properties", "array<variant>"), lambda p: _pair(shown(p, "$.name"), shown(p, "$.value"))
    )


def properties_of(items: DataFrame, pairs: Column, item_pos: Column) -> DataFrame:
    """One row per pair of ``items`` (capture_id, source, run_id), numbered from 0 within each item."""
    rows = items.select(
        "capture_id", item_pos.cast("int").alias("item_pos"), "source", "run_id", F.posexplode(pairs.cast(PAIRS)).alias("pos", "_p")
    )
    return rows.select(
        "capture_id", "item_pos", F.col("pos").cast("int").alias("pos"), "source", "run_id", F.col("_p.name").alias("name"), F.col("_p.value").alias("value")
    )
