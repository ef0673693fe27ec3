"""Validation of raw item records into the fixed eleven-field catalog record.

A raw record is JSON text in one of two shapes (nested with a ``stocks`` list, or flat with
``stock`` / ``city``), plus junk.  :func:`check_items` decides in one narrow pass, with no
shuffle and no Python, whether a record is accepted and what it normalizes to, or which rule
it breaks first.  Accepted and rejected rows are two filters of the same result, so together
they always cover the input exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import jsonvals as J
from shelfline.functions.once import once
from shelfline.functions.text import strip_ws

MAIN_STOCK = "Основной"  # default warehouse name: "main"
PIECE = "шт"  # default unit: "piece"

STOCK_TYPE = "ARRAY<STRUCT<stock: STRING, quantity: BIGINT, price: DOUBLE>>"

# Rejection reasons, in the order the rules are tried.
REASONS = ["invalid_json", "not_object", "missing_product_code", "missing_name", "missing_price"]

CATALOG_FIELDS = [
    "category",
    "product_code",
    "name",
    "stocks",
    "unit",
    "unit_is_list",
    "currency",
    "weight",
    "length",
    "width",
    "height",
    "url",
]

# Text of every top-level scalar field, read once; numbers keep the spelling Python's str() gives.
_TEXT_KEYS = [
    "category",
    "product_code",
    "name",
    "currency",
    "url",
    "weight",
    "length",
    "width",
    "height",
    "city",
    "unit",
]
_TEXT_SCHEMA = ", ".join(f"`{k}` STRING" for k in _TEXT_KEYS)

_STRING_DEFAULTS = {
    "category": "",
    "product_code": "",
    "name": "",
    "currency": "RUB",
    "url": "",
    "weight": None,
    "length": None,
    "width": None,
    "height": None,
}

_VARIANT_KEYS = list(_STRING_DEFAULTS) + ["price", "stocks", "stock", "city", "unit"]


def stock_entry(stock: Column, quantity: Column, price: Column) -> Column:
    return F.struct(
        stock.cast("string").alias("stock"),
        quantity.cast("bigint").alias("quantity"),
        price.cast("double").alias("price"),
    )


def _stock_from_element(e: Column) -> Column:
    """One entry of a ``stocks`` list: warehouse name trimmed, quantity truncated, price read."""

    def entry(values: Column) -> Column:
        name = values["stock"]
        stock = (
            F.when(name.isNull(), F.lit(MAIN_STOCK))
            .when(F.is_variant_null(name), F.lit(None).cast("string"))
            .otherwise(strip_ws(J.as_string(name)))
        )
        return stock_entry(stock, J.to_quantity(values["quantity"]), J.to_price(values["price"]))

    return once(J.fields(e, ["stock", "quantity", "price"]), entry)


def _fields(item: Column, v: Column, text: Column) -> Column:
    """What the rules read of a record: its top-level values as VARIANTs, and their text."""
    return F.struct(
        (v.isNotNull() & item.rlike(r"^[ \t\n\r]*\{")).alias("is_obj"),
        v.isNull().alias("invalid"),
        text.alias("text"),
        J.as_array(J.field(v, "stocks")).alias("stocks_list"),
        J.fields(v, _VARIANT_KEYS).alias("values"),
    )


def _outcome(fields: Column) -> Column:
    """``reason`` and the catalog fields of one record."""
    f = {k: fields["values"][k] for k in _VARIANT_KEYS}
    t = {k: fields["text"][k] for k in _TEXT_KEYS}

    stocks_list = fields["stocks_list"]
    priced_entry = F.coalesce(
        F.exists(stocks_list, lambda e: J.is_present(F.try_variant_get(e, "$.price", "variant"))),
        F.lit(False),
    )
    has_price = J.is_present(f["price"]) | priced_entry

    reason = (
        F.when(fields["invalid"], F.lit("invalid_json"))
        .when(~fields["is_obj"], F.lit("not_object"))
        .when(J.is_falsy(f["product_code"]), F.lit("missing_product_code"))
        .when(J.is_falsy(f["name"]), F.lit("missing_name"))
        .when(~has_price, F.lit("missing_price"))
    )

    top_price = J.to_price(f["price"])
    city = f["city"]
    flat_name = (
        F.when(city.isNull(), F.lit(MAIN_STOCK))
        .when(F.is_variant_null(city), F.lit(None).cast("string"))
        .otherwise(t["city"])
    )
    flat_entry = stock_entry(flat_name, J.to_quantity_strict_text(f["stock"]), top_price)
    stocks = (
        F.when(stocks_list.isNotNull(), F.transform(stocks_list, _stock_from_element))
        .when(f["stock"].isNotNull() | city.isNotNull(), F.array(flat_entry))
        .when(J.is_present(f["price"]), F.array(stock_entry(F.lit(MAIN_STOCK), F.lit(0), top_price)))
        .otherwise(F.array().cast(STOCK_TYPE))
    ).cast(STOCK_TYPE)

    unit_v = f["unit"]
    unit_is_list = ~J.is_falsy(unit_v) & J.is_array(unit_v)
    unit = (
        F.when(J.is_falsy(unit_v), F.array(F.lit(PIECE)))
        .when(J.is_array(unit_v), F.transform(J.as_array(unit_v), J.as_string))
        .otherwise(F.array(J.text_or_default(unit_v, t["unit"], PIECE)))
    )

    found = {k: J.text_or_default(f[k], t[k], d) for k, d in _STRING_DEFAULTS.items()}
    found |= {"stocks": stocks, "unit": unit, "unit_is_list": unit_is_list}
    return F.struct(reason.alias("reason"), *[found[k].alias(k) for k in CATALOG_FIELDS])


def check_items(raw: DataFrame) -> DataFrame:
    """Validate and normalize every row of ``raw`` (columns ``item`` plus any lineage columns).

    Adds ``reason`` (null when accepted) and the catalog fields. Lineage columns pass through.
    """
    item = F.col("item")
    parsed = F.struct(J.parse_json(item).alias("value"), F.from_json(item, _TEXT_SCHEMA).alias("text"))
    outcome = once(parsed, lambda p: once(_fields(item, p["value"], p["text"]), _outcome))
    # As a list of one, the outcome is a row by now when it is filtered: a filter on a plain column
    # would run all the rules a second time.
    return raw.select(*raw.columns, F.inline(F.array(outcome)))


def accepted(checked: DataFrame, lineage: list[str]) -> DataFrame:
    """Catalog rows: the lineage columns, then the catalog fields."""
    return checked.filter(F.col("reason").isNull()).select(*lineage, *CATALOG_FIELDS)


def rejected(checked: DataFrame, lineage: list[str], stage: str = "validate") -> DataFrame:
    """Reject rows: lineage, the stage, the first failing rule and the unchanged payload."""
    return checked.filter(F.col("reason").isNotNull()).select(
        *lineage,
        F.lit(stage).alias("stage"),
        F.col("reason"),
        F.col("item").alias("payload"),
    )


RAW_LINEAGE = ["item_seq", "source", "run_id"]


def validate_raw_items(raw: DataFrame) -> DataFrame:
    """Accepted raw items as catalog rows with ``item_seq``, ``source`` and ``run_id``."""
    checked = check_items(raw.select(*RAW_LINEAGE, "item"))
    return accepted(checked, RAW_LINEAGE)


def raw_item_rejects(raw: DataFrame) -> DataFrame:
    """Refused raw items with the first rule each breaks."""
    checked = check_items(raw.select(*RAW_LINEAGE, "item"))
    return rejected(checked, RAW_LINEAGE)


def stock_lines(catalog: DataFrame, keys: list[str]) -> DataFrame:
    """One row per stock entry of each catalog row, ``pos`` from 0; entries are never merged."""
    return catalog.select(
        *keys,
        "category",
        "product_code",
        "name",
        F.array_join("unit", "; ").alias("unit"),
        "currency",
        F.posexplode("stocks").alias("pos", "entry"),
    ).select(
        *keys[:1],
        F.col("pos").cast("int").alias("pos"),
        *keys[1:],
        "category",
        "product_code",
        "name",
        "unit",
        "currency",
        F.col("entry.stock").alias("stock"),
        F.col("entry.quantity").alias("quantity"),
        F.col("entry.price").alias("price"),
    )
