"""Jobs of the JSON catalog API layout: records, category walk, products, offers and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import jsonvals as J
from shelfline.operators import api as A
from shelfline.operators import graph
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.validate import accepted, check_items, rejected
from shelfline.session import fresh_dir
from shelfline.sinks.tables import stage, write_partitioned
from shelfline.sources.tables import read_sources, read_table

RUN = ["source", "run_id"]
LAYOUT = "catalog_api"


def _api(spark: SparkSession, root: str) -> DataFrame:
    return A.api_captures(read_table(spark, root, "captures"), read_sources(spark, root), LAYOUT)


def json_records(spark: SparkSession, root: str) -> DataFrame:
    """The record list of every captured JSON response, one row per element, or an error row."""
    return A.json_records(read_table(spark, root, "captures"))


def flatten_categories(spark: SparkSession, root: str) -> DataFrame:
    """One labelled row per second-level API category that has a slug."""
    return A.flatten_categories(_api(spark, root)).drop("fetched_at")


def _leaves(api: DataFrame) -> DataFrame:
    roots = A.flatten_categories(api).select(
        *RUN,
        F.col("slug").alias("node"),
        F.struct("fetched_at", "capture_id", "cat_pos", "sub_pos").alias("rank"),
        "label",
    )
    kids = A.category_children(api)
    edges = kids.select(*RUN, F.col("slug").alias("src"), F.explode("_kids").alias("_k")).select(
        *RUN,
        "src",
        F.try_variant_get(F.col("_k"), "$.slug", "variant").alias("_s"),
    ).filter(J.is_present(F.col("_s"))).select(*RUN, "src", A.fstring(F.col("_s")).alias("dst")).filter(
        F.col("dst") != ""
    )
    covered = kids.groupBy(*RUN, F.col("slug").alias("node")).agg(
        F.max(F.coalesce(F.size("_kids"), F.lit(0))).alias("_entries")
    )
    reached = graph.spread_from_roots(roots, edges)
    return (
        reached.join(covered, [*RUN, "node"])
        .filter(F.col("_entries") <= 0)
        .select(*RUN, F.col("node").alias("slug"), "label", F.col("depth").cast("int").alias("depth"))
    )


def category_leaves(spark: SparkSession, root: str) -> DataFrame:
    """Leaf categories reached from the labelled second-level categories, with root label and depth."""
    return _leaves(_api(spark, root))


def product_occurrences(api: DataFrame, leaves: DataFrame) -> DataFrame:
    """Each product of the first list page of each leaf category, with its label and place."""
    leaves = leaves.select(*RUN, F.col("slug").alias("_leaf"), F.col("label").alias("_leaf_label"))
    lists = api.filter(
        (F.col("_path") == A.PRODUCT_LIST_PATH) & (A.query_param(F.col("url"), "page") == "1")
    ).select(*RUN, "capture_id", "fetched_at", "_v", A.query_param(F.col("url"), "slug").alias("_leaf"))
    rows = lists.join(leaves, [*RUN, "_leaf"]).select(
        *RUN,
        "capture_id",
        "fetched_at",
        "_leaf_label",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.data", "array<variant>")).alias("pos", "_p"),
    )
    slug = F.try_variant_get(F.col("_p"), "$.slug", "variant")
    return rows.select(
        *RUN,
        "capture_id",
        "fetched_at",
        "pos",
        A.fstring(slug).alias("slug"),
        J.is_present(slug).alias("_ok"),
        F.concat(
            F.col("_leaf_label"), F.lit(" --- "), A.fstring(F.try_variant_get(F.col("_p"), "$.title", "variant"))
        ).alias("label"),
    ).filter(F.col("_ok") & (F.col("slug") != "")).drop("_ok")


def _product_slugs(api: DataFrame, sources: DataFrame) -> DataFrame:
    rows = product_occurrences(api, _leaves(api))
    first = rows.groupBy(*RUN, "slug").agg(F.min(F.struct("fetched_at", "capture_id", "pos", "label")).alias("_f"))
    hosts = broadcast_if_small(sources.select("source", "api_host"))
    return first.join(hosts, "source", "left").select(
        *RUN,
        "slug",
        F.col("_f.label").alias("label"),
        F.concat(
            F.lit("https://"),
            F.col("api_host"),
            F.lit(A.OFFER_LIST_PATH + "?slug="),
            F.col("slug"),
            F.lit("&page=1&isAvailable=false"),
        ).alias("offers_url"),
        F.col("_f.capture_id").alias("capture_id"),
    )


def product_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Each product of the leaf categories once per run, with its label and offers URL."""
    return _product_slugs(_api(spark, root), read_sources(spark, root))


def dedup_offers(spark: SparkSession, root: str) -> DataFrame:
    """First occurrence of every offer id per run across all captured offer lists."""
    return A.dedup_offers(A.offers(_api(spark, root)))


def price_for_unit(spark: SparkSession, root: str) -> DataFrame:
    """Each API offer's price for its main unit, falling back to its first price."""
    o = F.col("offer")
    return A.offers(_api(spark, root)).select(
        "capture_id",
        "pos",
        A.main_unit(o).alias("main_unit"),
        A.price_for_unit(o, F.try_variant_get(o, "$.unit", "variant"), "шт").alias("price"),
    )


def unit_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Each API offer's stock entries per unit, or its single out-of-stock entry."""
    rows = A.offers(_api(spark, root)).select(
        "capture_id", "pos", F.posexplode(A.unit_stocks(F.col("offer"))).alias("entry_pos", "_e")
    )
    return rows.select(
        "capture_id",
        "pos",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("_e.stock").alias("stock"),
        F.col("_e.quantity").alias("quantity"),
        F.col("_e.price").alias("price"),
    )


def offer_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Weight, width and length of each API offer from its ordered properties."""
    dims = A.offer_dimensions(F.col("offer"))
    return A.offers(_api(spark, root)).select(
        "capture_id", "pos", *[dims[k].alias(k) for k in ("weight", "width", "length", "height")]
    )


def api_item_records(api: DataFrame, sources: DataFrame) -> DataFrame:
    """Raw items of first-seen offers reached through the category walk, as JSON text."""
    offer_rows = A.offers(api)
    first = offer_rows.groupBy(*RUN, A.id_key(F.col("offer")).alias("id_key")).agg(
        F.min(F.struct("fetched_at", "capture_id", "pos", "url", F.to_json("offer").alias("offer"))).alias("_f")
    ).select(*RUN, "_f.*")
    slugs = _product_slugs(api, sources).select(*RUN, F.col("offers_url").alias("url"), F.col("label").alias("_cat"))
    hosts = broadcast_if_small(sources.select("source", "host"))
    reached = (
        first.join(slugs, [*RUN, "url"])
        .join(hosts, "source", "left")
        .withColumn("_offer", F.parse_json(F.col("offer")))
    )
    offer = F.col("_offer")
    return reached.select(
        "capture_id",
        "pos",
        *RUN,
        A.offer_item_json(offer, F.col("_cat"), F.col("host")).alias("item"),
    )


def catalog_api_items(spark: SparkSession, root: str) -> DataFrame:
    """Validated catalog rows of first-seen API offers; refused offers go to the rejects table."""
    sources = read_sources(spark, root)
    out = fresh_dir(spark, "catalog_api_items")
    records = stage(api_item_records(_api(spark, root), sources), f"{out}/raw_records")
    checked = check_items(records)
    lineage = ["capture_id", "pos", *RUN]
    write_partitioned(rejected(checked, lineage), f"{out}/rejects")
    return accepted(checked, lineage).drop("unit_is_list")
