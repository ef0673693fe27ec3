"""The JSON catalog API layout: category tree, product lists, offer lists and their items.

Bodies are parsed once into VARIANT; record lists are unnested with ``posexplode`` and every
per-offer rule (price for a unit, stock entries per unit, dimension pivot) is a higher-order
function over the offer's own arrays, so nothing leaves the JVM and nothing is shuffled until
the first-seen deduplications, which are algebraic ``min`` aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import jsonvals as J
from shelfline.functions import urls as U
from shelfline.functions.text import number_text_to_double
from shelfline.operators.captures import distinct_captures, usable
from shelfline.operators.links import sources_of_layout
from shelfline.operators.validate import PIECE, stock_entry

RUN = ["source", "run_id"]

CATEGORY_LIST_PATH = "/api/category/list/"
CATEGORY_PATH = "/api/category"
PRODUCT_LIST_PATH = "/api/product/category"
OFFER_LIST_PATH = "/api/product-offer/list"

MOSCOW = "Москва"  # stock entries of the Moscow warehouse, per unit
ALL_STORES = "Все склады"  # stock entries over all warehouses, per unit
OUT_OF_STOCK = "Нет в наличии"  # the single entry of an offer without any rests

# Endpoint marker in the URL -> where its record list sits in the body.
RECORD_PATHS = [
    ("/api/category/list/", "$.data"),
    ("/api/category?", "$.data.subCategories"),
    ("/api/product/category?", "$.data"),
    ("/api/product-offer/list?", "$.data.offers.data"),
    ("/get_offers?", "$"),
]


def parsed_bodies(captures: DataFrame, distinct: Callable[[DataFrame], DataFrame] = distinct_captures) -> DataFrame:
    """Distinct 2xx captures with ``_v``, the body as VARIANT (null when not valid JSON)."""
    return usable(captures, distinct=distinct).withColumn("_v", J.parse_json(F.col("body")))


def api_captures(
    captures: DataFrame,
    sources: DataFrame,
    layout: str = "catalog_api",
    distinct: Callable[[DataFrame], DataFrame] = distinct_captures,
) -> DataFrame:
    """Usable captures of the API layout whose body is valid JSON without duplicate keys.

    ``distinct`` drops stored repeats; a stream whose later step ignores repeats passes them on.
    """
    df = captures.join(sources_of_layout(sources, layout), "source", "left_semi")
    return (
        parsed_bodies(df, distinct)
        .filter(F.col("_v").isNotNull())
        .withColumn("_path", U.split_url(F.col("url"))["path"])
    )


def fstring(x: Column) -> Column:
    """A JSON value as Python's f-string shows it: absent '', null 'None', text as is."""
    return (
        F.when(x.isNull(), F.lit(""))
        .when(F.is_variant_null(x), F.lit("None"))
        .when(J.is_string(x), J.as_string(x))
        .when(J.is_boolean(x), F.initcap(J.as_string(x)))
        .otherwise(F.to_json(x))
    )


def json_records(captures: DataFrame) -> DataFrame:
    """Every element of the record list each JSON response's endpoint implies, or an error row."""
    src = distinct_captures(captures).filter(
        F.col("status").between(200, 299)
        & F.coalesce(F.lower(F.col("content_type")).startswith("application/json"), F.lit(False))
    )
    path = F.lit(None).cast("string")
    for marker, p in reversed(RECORD_PATHS):
        path = F.when(F.col("url").contains(marker), F.lit(p)).otherwise(path)
    v = J.parse_json(F.col("body"))
    records = F.lit(None).cast("array<variant>")
    for _, p in reversed(RECORD_PATHS):
        records = F.when(F.col("path") == p, F.try_variant_get(v, p, "array<variant>")).otherwise(records)
    base = src.select("capture_id", "source", "run_id", "body", path.alias("path"))
    base = base.select("*", v.isNull().alias("is_error"), records.alias("_recs"))
    errors = base.filter("is_error").select(
        "capture_id",
        "source",
        "run_id",
        "path",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("record"),
        F.lit(True).alias("is_error"),
    )
    rows = base.filter(~F.col("is_error")).select(
        "capture_id", "source", "run_id", "path", F.posexplode("_recs").alias("pos", "_r")
    )
    rows = rows.select(
        "capture_id",
        "source",
        "run_id",
        "path",
        F.col("pos").cast("int").alias("pos"),
        F.to_json(F.col("_r")).alias("record"),
        F.lit(False).alias("is_error"),
    )
    return rows.unionByName(errors)


def flatten_categories(api: DataFrame) -> DataFrame:
    """One labelled row per second-level category with a slug, from the category-list responses."""
    lists = api.filter(F.col("_path") == CATEGORY_LIST_PATH).select(
        "capture_id",
        "source",
        "run_id",
        "fetched_at",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.data", "array<variant>")).alias("cat_pos", "_c"),
    )
    subs = lists.select(
        "*",
        F.posexplode(F.try_variant_get(F.col("_c"), "$.subCategory", "array<variant>")).alias(
            "sub_pos", "_s"
        ),
    )
    slug = F.try_variant_get(F.col("_s"), "$.slug", "variant")
    label = F.concat(
        fstring(F.try_variant_get(F.col("_c"), "$.title", "variant")),
        F.lit(" - "),
        fstring(F.try_variant_get(F.col("_s"), "$.title", "variant")),
    )
    return subs.select(
        "capture_id",
        "source",
        "run_id",
        "fetched_at",
        F.col("cat_pos").cast("int").alias("cat_pos"),
        F.col("sub_pos").cast("int").alias("sub_pos"),
        fstring(slug).alias("slug"),
        label.alias("label"),
        J.is_present(slug).alias("_has_slug"),
    ).filter(F.col("_has_slug") & (F.col("slug") != "")).drop("_has_slug")


def query_param(url: Column, name: str) -> Column:
    """Raw value of the first ``name=`` query parameter, or null."""
    q = U.split_url(url)["query"]
    found = F.regexp_extract(F.concat(F.lit("&"), q), f"&{name}=([^&]*)", 1)
    return F.when(F.concat(F.lit("&"), q).rlike(f"&{name}="), found)


def category_children(api: DataFrame) -> DataFrame:
    """Per category response: the slug it is about, its entry count and its child slugs."""
    cats = api.filter(F.col("_path") == CATEGORY_PATH).select(
        *RUN,
        query_param(F.col("url"), "slug").alias("slug"),
        F.try_variant_get(F.col("_v"), "$.data.subCategories", "array<variant>").alias("_kids"),
    ).filter(F.col("slug").isNotNull())
    return cats


def offers(api: DataFrame) -> DataFrame:
    """Every element of every offer-list response, with its position and the response's URL."""
    return api.filter(F.col("_path") == OFFER_LIST_PATH).select(
        "capture_id",
        *RUN,
        "url",
        "fetched_at",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.data.offers.data", "array<variant>")).alias(
            "pos", "offer"
        ),
    ).withColumn("pos", F.col("pos").cast("int"))


def id_key(offer: Column) -> Column:
    """Offer id as its JSON text ('' when absent): 7, 7.0, "7" and null are four different keys."""
    i = F.try_variant_get(offer, "$.id", "variant")
    text = F.to_json(i)
    # VARIANT writes 7.0 as 7, but keeps it as a decimal; so it does with whole numbers too long for a bigint.
    fraction = F.schema_of_variant(i).startswith("DECIMAL") & text.try_cast("bigint").isNotNull() & ~text.contains(".")
    return F.when(i.isNull(), F.lit("")).when(fraction, F.concat(text, F.lit(".0"))).otherwise(text)


def dedup_offers(offer_rows: DataFrame) -> DataFrame:
    """First occurrence of every offer id per run by (fetched_at, capture_id, pos)."""
    first = offer_rows.groupBy(*RUN, id_key(F.col("offer")).alias("id_key")).agg(
        F.min(F.struct("fetched_at", "capture_id", "pos")).alias("_f")
    )
    return first.select(*RUN, "id_key", F.col("_f.capture_id").alias("capture_id"), F.col("_f.pos").alias("pos"))


def _price_value(p: Column) -> Column:
    """A price entry's price: a number, or numeric ASCII text; anything else 0.0."""
    x = F.try_variant_get(p, "$.price", "variant")
    d = (
        F.when(J.is_string(x), number_text_to_double(J.as_string(x)))
        .when(J.is_number(x), F.try_variant_get(x, "$", "double"))
    )
    return F.coalesce(F.when(F.abs(d) < F.lit(float("inf")), d), F.lit(0.0))


def price_for_unit(offer: Column, unit: Column, default_unit: str | None = None) -> Column:
    """Price of the first entry with that unit, else of the first entry, else 0.0.

    ``unit`` is a VARIANT (SQL NULL when absent, replaced by ``default_unit`` if given).  An
    entry with an absent or null unit matches only a null unit.
    """
    prices = F.coalesce(
        F.try_variant_get(offer, "$.prices", "array<variant>"), F.array().cast("array<variant>")
    )
    if default_unit is not None:
        want_json = F.when(unit.isNull(), F.to_json(F.lit(default_unit).cast("variant"))).otherwise(
            F.to_json(unit)
        )
        want_null = J.is_json_null(unit)
    else:
        want_json = F.to_json(unit)
        want_null = unit.isNull() | J.is_json_null(unit)

    def matches(p: Column) -> Column:
        pu = F.try_variant_get(p, "$.unit", "variant")
        no_unit = pu.isNull() | F.is_variant_null(pu)
        return F.when(want_null, no_unit).otherwise(~no_unit & (F.to_json(pu) == want_json))

    chosen = F.coalesce(F.try_element_at(F.filter(prices, matches), F.lit(1)), F.try_element_at(prices, F.lit(1)))
    return F.when(chosen.isNull(), F.lit(0.0)).otherwise(_price_value(chosen))


def main_unit(offer: Column) -> Column:
    u = F.try_variant_get(offer, "$.unit", "variant")
    return F.when(u.isNull(), F.lit(PIECE)).when(F.is_variant_null(u), F.lit(None).cast("string")).otherwise(fstring(u))


def unit_stocks(offer: Column) -> Column:
    """Moscow rests per unit, then all-store rests per unit, each at its unit's price."""
    empty = F.array().cast("array<variant>")

    def entries(key: str, label: str) -> Column:
        rests = F.coalesce(F.try_variant_get(offer, f"$.{key}", "array<variant>"), empty)

        def one(e: Column) -> Column:
            title = F.try_variant_get(e, "$.title", "variant")
            unit = F.when(title.isNull(), F.lit("").cast("variant")).otherwise(title)
            return stock_entry(
                F.concat(F.lit(f"{label} ("), fstring(title), F.lit(")")),
                J.to_quantity(F.try_variant_get(e, "$.amount", "variant")),
                price_for_unit(offer, unit),
            )

        return F.transform(rests, one)

    found = F.concat(entries("restsAvailable", MOSCOW), entries("restsAllStore", ALL_STORES))
    none = F.array(
        stock_entry(
            F.lit(OUT_OF_STOCK),
            F.lit(0),
            price_for_unit(offer, F.try_variant_get(offer, "$.unit", "variant"), PIECE),
        )
    )
    return F.when(F.size(found) == 0, none).otherwise(found)


def offer_dimensions(offer: Column) -> dict[str, Column]:
    """Weight, width and length from the ordered properties; a later match overwrites."""
    props = F.coalesce(
        F.try_variant_get(offer, "$.properties", "array<variant>"), F.array().cast("array<variant>")
    )

    def name(p: Column) -> Column:
        n = F.try_variant_get(p, "$.name", "variant")
        return F.lower(F.when(n.isNull(), F.lit("")).otherwise(J.as_string(n)))

    def value_of(p: Column) -> Column:
        v = F.try_variant_get(p, "$.value", "variant")
        return (
            F.when(v.isNull(), F.lit(""))
            .when(F.is_variant_null(v), F.lit(None).cast("string"))
            .when(J.is_string(v), J.as_string(v))
            .otherwise(fstring(v))
        )

    def last(pred) -> Column:
        hit = F.try_element_at(F.filter(props, pred), F.lit(-1))
        return F.when(hit.isNotNull(), value_of(hit))

    weight = last(lambda p: F.coalesce(name(p).contains("вес"), F.lit(False)))
    width = last(lambda p: F.coalesce(~name(p).contains("вес") & name(p).contains("ширина"), F.lit(False)))
    length = last(
        lambda p: F.coalesce(
            ~name(p).contains("вес") & ~name(p).contains("ширина") & name(p).contains("длина"), F.lit(False)
        )
    )
    return {"weight": weight, "width": width, "length": length, "height": F.lit(None).cast("string")}


def offer_item_json(offer: Column, category: Column, host: Column) -> Column:
    """The raw item an offer yields, as JSON text, ready for the shared validation."""
    oid = fstring(F.try_variant_get(offer, "$.id", "variant"))
    title = F.try_variant_get(offer, "$.title", "variant")
    unit = F.try_variant_get(offer, "$.unit", "variant")
    dims = offer_dimensions(offer)
    item = F.struct(
        category.alias("category"),
        F.concat(fstring(F.try_variant_get(offer, "$.id_1s", "variant")), F.lit("/"), oid).alias("product_code"),
        F.when(title.isNull(), F.lit("").cast("variant")).otherwise(title).alias("name"),
        unit_stocks(offer).alias("stocks"),
        F.when(unit.isNull(), F.lit(PIECE).cast("variant")).otherwise(unit).alias("unit"),
        F.lit("RUB").alias("currency"),
        dims["weight"].alias("weight"),
        dims["length"].alias("length"),
        dims["width"].alias("width"),
        dims["height"].alias("height"),
        F.concat(F.lit("https://"), host, F.lit("/offer/"), oid).alias("url"),
    )
    return F.to_json(item, {"ignoreNullFields": "false"})
