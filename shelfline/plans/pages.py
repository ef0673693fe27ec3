"""Jobs of the HTML layouts: field readers, items per layout, catalogs with exports, one catalog.

Each layout job reads only its own source's pages, parses them to node arrays once, extracts
raw item records, stages them as a table and validates them with the shared rules.  The page
context (role and category of the link that led to a page) comes from the link graph job and
is joined on ``capture_id``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import api as A
from shelfline.operators import layouts as Y
from shelfline.operators import prices
from shelfline.operators import properties as P
from shelfline.operators.links import sources_of_layout
from shelfline.operators.validate import CATALOG_FIELDS, accepted, check_items, rejected
from shelfline.plans import api as api_plan
from shelfline.plans import links as links_plan
from shelfline.session import fresh_dir
from shelfline.sinks import exports
from shelfline.sinks.tables import read_partitioned, stage, write_partitioned
from shelfline.sources.tables import read_sources, read_table

RUN = ["source", "run_id"]
LINEAGE = ["capture_id", "pos", *RUN]
ITEM_COLUMNS = ["category", "product_code", "name", "stocks", "unit", "currency", "url"]


def _pages(spark: SparkSession, root: str, layout: str) -> DataFrame:
    return Y.html_pages(read_table(spark, root, "captures"), read_sources(spark, root), layout)


def _context(spark: SparkSession, root: str, layout: str) -> DataFrame:
    return links_plan.attach_context(spark, root, layout).select("capture_id", "category")


def _with_context(df: DataFrame, context: DataFrame) -> DataFrame:
    return df.join(context, "capture_id", "left")


def _validated(spark: SparkSession, records: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Stage raw records, validate them, write the rejects; return (checked, output folder)."""
    out = fresh_dir(spark, name)
    checked = check_items(stage(records, f"{out}/raw_records"))
    write_partitioned(rejected(checked, LINEAGE), f"{out}/rejects")
    return checked, out


# --- offer_feed ---------------------------------------------------------------------------


def script_ids(spark: SparkSession, root: str) -> DataFrame:
    """API id, offer id and product flag of every offer-feed page."""
    return Y.script_ids(_pages(spark, root, "offer_feed")).select(
        "capture_id", "run_id", "url", "api_id", "offer_id", "is_product"
    )


def _joined_offers(spark: SparkSession, root: str, table: str = "captures") -> DataFrame:
    captures = read_table(spark, root, table)
    sources = read_sources(spark, root)
    ids = Y.script_ids(Y.html_pages(captures, sources, "offer_feed")).drop("nodes")
    return Y.join_offers(ids, Y.offer_lists(captures, sources), sources)


def join_offers(spark: SparkSession, root: str) -> DataFrame:
    """Product pages matched to their offer list; pages without a usable list go to rejects."""
    joined = _joined_offers(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = fresh_dir(spark, "join_offers")
        misses = joined.filter(~F.col("ok")).select(
            "capture_id",
            *RUN,
            F.col("url"),
            F.lit("join_offers").alias("stage"),
            F.lit("no_offers").alias("reason"),
            F.col("api_id").alias("payload"),
        )
        write_partitioned(misses, f"{out}/rejects")
        matched = stage(
            joined.filter("ok").select("capture_id", "run_id", "api_id", "offers_capture_id"),
            f"{out}/matched",
        )
    finally:
        joined.unpersist()
    return matched


def merge_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Stock entries of every offer-feed variant: local warehouses, then the others not local."""
    variants = Y.offer_variants(read_table(spark, root, "captures"), read_sources(spark, root))
    return Y.merged_warehouses(variants)


def offer_feed_records(spark: SparkSession, root: str, context: DataFrame, table: str = "captures") -> DataFrame:
    captures = read_table(spark, root, table)
    sources = read_sources(spark, root)
    matched = _with_context(_joined_offers(spark, root, table).filter("ok"), context)
    recs = Y.offer_feed_records(matched, Y.offer_variants(captures, sources))
    return recs.withColumnRenamed("variant_pos", "pos")


def offer_feed_items(spark: SparkSession, root: str) -> DataFrame:
    """One validated catalog item per variant of each matched offer-feed product page."""
    checked, _ = _validated(spark, offer_feed_records(spark, root, _context(spark, root, "offer_feed")), "offer_feed_items")
    return accepted(checked, LINEAGE).select(
        "capture_id", F.col("pos").alias("variant_pos"), "run_id", *ITEM_COLUMNS
    )


def offer_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rises and falls in price, new and vanished variants of the offer-feed site from crawl to crawl."""
    # Prices need no categories, so no page has a context.
    no_context = spark.createDataFrame([], "capture_id bigint, category string")
    checked, _ = _validated(spark, offer_feed_records(spark, root, no_context, "crawl_pages"), "offer_price_changes")
    crawl = read_table(spark, root, "crawl_pages").select(*RUN).distinct()
    runs = crawl.join(sources_of_layout(read_sources(spark, root), "offer_feed"), "source", "left_semi")
    return prices.price_changes(accepted(checked, LINEAGE), runs).drop("source")


# --- price_table --------------------------------------------------------------------------


def price_table_records(spark: SparkSession, root: str, context: DataFrame) -> DataFrame:
    rows = _with_context(Y.price_table_rows(_pages(spark, root, "price_table")), context)
    return Y.price_table_records(rows).withColumnRenamed("row_pos", "pos")


def price_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """One validated item per qualifying row of each captured price-list table."""
    checked, _ = _validated(spark, price_table_records(spark, root, _context(spark, root, "price_table")), "price_table_rows")
    return accepted(checked, LINEAGE).select("capture_id", F.col("pos").alias("row_pos"), "run_id", *ITEM_COLUMNS)


# --- script_stock -------------------------------------------------------------------------


def _script_fields(spark: SparkSession, root: str) -> DataFrame:
    return Y.script_stock_fields(_pages(spark, root, "script_stock"))


def script_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse and availability pairs read from each script-stock page's stock script."""
    fields = _script_fields(spark, root).filter("has_script")
    rows = fields.select("capture_id", F.posexplode(Y.script_stocks(F.col("script"))).alias("entry_pos", "_p"))
    return rows.select(
        "capture_id", F.col("entry_pos").cast("int").alias("entry_pos"), F.col("_p.stock").alias("stock"), F.col("_p.quantity").alias("quantity")
    )


def price_and_currency(spark: SparkSession, root: str) -> DataFrame:
    """Price text of each script-stock page split into a price and a currency."""
    fields = _script_fields(spark, root)
    price, currency = Y.price_and_currency(F.col("price_text"))
    return fields.select("capture_id", "price_text", price.alias("price"), currency.alias("currency"))


def script_stock_records(spark: SparkSession, root: str, context: DataFrame) -> DataFrame:
    return Y.script_stock_records(_with_context(_script_fields(spark, root), context))


def script_stock_items(spark: SparkSession, root: str) -> DataFrame:
    """One validated seven-field item per script-stock page, the page price on every warehouse."""
    checked, _ = _validated(spark, script_stock_records(spark, root, _context(spark, root, "script_stock")), "script_stock_items")
    return accepted(checked, LINEAGE).select("capture_id", *RUN, *ITEM_COLUMNS)


# --- spec_page ----------------------------------------------------------------------------


def _spec_fields(spark: SparkSession, root: str) -> DataFrame:
    return Y.spec_page_fields(_pages(spark, root, "spec_page"))


def spec_page_offer(spark: SparkSession, root: str) -> DataFrame:
    """Two-part price, warehouse and quantity of each specification card."""
    return _spec_fields(spark, root).filter("has_card").select("capture_id", "rub", "kop", "price", "stock", "quantity")


def spec_page_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Weight, length, width and height of each specification-card page."""
    return _spec_fields(spark, root).select("capture_id", "weight", "length", "width", "height")


def spec_page_records(spark: SparkSession, root: str, context: DataFrame) -> DataFrame:
    return Y.spec_page_records(_with_context(_spec_fields(spark, root), context))


def spec_page_items(spark: SparkSession, root: str) -> DataFrame:
    """One validated item per specification card: code, two-part price, dimensions, one warehouse."""
    checked, _ = _validated(spark, spec_page_records(spark, root, _context(spark, root, "spec_page")), "spec_page_items")
    return accepted(checked, LINEAGE).select(
        "capture_id", *RUN, *ITEM_COLUMNS[:6], "weight", "length", "width", "height", "url"
    )


def page_category(spark: SparkSession, root: str) -> DataFrame:
    """Category of each specification-site page from breadcrumb, heading, title or URL."""
    return Y.page_category(_pages(spark, root, "spec_page"))


# --- variant_page -------------------------------------------------------------------------


def _tiers(spark: SparkSession, root: str) -> DataFrame:
    return Y.tier_prices(Y.variant_page_fields(_pages(spark, root, "variant_page")))


def tier_prices(spark: SparkSession, root: str) -> DataFrame:
    """Main price, unit labels and tier stock entries of each colour page."""
    return _tiers(spark, root).select("capture_id", *RUN, "price_text", "price", "on_request", "unit", "unit_is_list", "stocks")


def variant_links(spark: SparkSession, root: str) -> DataFrame:
    """Links from colour pages that gave an item to their other colours."""
    return Y.variant_links(_tiers(spark, root))


def variant_page_records(spark: SparkSession, root: str, context: DataFrame) -> DataFrame:
    return Y.variant_page_records(_with_context(_tiers(spark, root), context))


def variant_page_items(spark: SparkSession, root: str) -> DataFrame:
    """One validated item per colour page: colour-qualified name, width, units, tier entries."""
    checked, _ = _validated(spark, variant_page_records(spark, root, _context(spark, root, "variant_page")), "variant_page_items")
    return accepted(checked, LINEAGE).select("capture_id", *RUN, *ITEM_COLUMNS[:5], "unit_is_list", "currency", "width", "url")


# --- catalogs -----------------------------------------------------------------------------

LAYOUT_RECORDS = {
    "price_table": price_table_records,
    "spec_page": spec_page_records,
    "variant_page": variant_page_records,
    "script_stock": script_stock_records,
    "offer_feed": offer_feed_records,
}


def layout_records(spark: SparkSession, root: str, layout: str, context: DataFrame | None) -> DataFrame:
    """Raw item records of one layout (lineage: capture_id, pos, source, run_id)."""
    if layout == "catalog_api":
        api = api_plan._api(spark, root)
        return api_plan.api_item_records(api, read_sources(spark, root))
    return LAYOUT_RECORDS[layout](spark, root, context)


def _staged_context(spark: SparkSession, root: str, out: str, layout: str | None) -> DataFrame:
    """Catalog page context (mapped category names, paged listings), staged once for all layouts."""
    context = links_plan.catalog_context(spark, root, layout).select("capture_id", "category")
    return stage(context, f"{out}/context")


def build_layouts(spark: SparkSession, root: str, layouts: list[str], name: str) -> DataFrame:
    """Every requested layout through one validation; catalog and rejects partitioned by source and run.

    Returns the catalog as written.  The page context is computed once and staged for all layouts.
    """
    out = fresh_dir(spark, name)
    # API items get their category from the API's own category tree.
    context = None if layouts == ["catalog_api"] else _staged_context(spark, root, out, layouts[0] if len(layouts) == 1 else None)
    records = None
    for layout in layouts:
        r = layout_records(spark, root, layout, context).select(*LINEAGE, "item")
        records = r if records is None else records.unionByName(r)
    checked = check_items(stage(records, f"{out}/raw_records")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitioned(accepted(checked, LINEAGE), f"{out}/catalog")
        write_partitioned(rejected(checked, LINEAGE), f"{out}/rejects")
    finally:
        checked.unpersist()
    schema = (
        "capture_id BIGINT, pos INT, category STRING, product_code STRING, name STRING, "
        "stocks ARRAY<STRUCT<stock: STRING, quantity: BIGINT, price: DOUBLE>>, unit ARRAY<STRING>, "
        "unit_is_list BOOLEAN, currency STRING, weight STRING, length STRING, width STRING, height STRING, "
        "url STRING, source STRING, run_id STRING"
    )
    catalog = read_partitioned(spark, f"{out}/catalog", schema, [*LINEAGE, *CATALOG_FIELDS])
    exports.write_run(spark, catalog, read_sources(spark, root), f"{out}/exports")
    return catalog


ALL_LAYOUTS = ["price_table", "spec_page", "variant_page", "script_stock", "offer_feed", "catalog_api"]


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All six layouts through one validation into one catalog (and rejects), with exports."""
    return build_layouts(spark, root, ALL_LAYOUTS, "build_catalog")


def price_table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The price-list site's validated catalog, exported per run."""
    return build_layouts(spark, root, ["price_table"], "price_table_catalog")


def spec_page_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The specification-card site's validated catalog, exported per run."""
    return build_layouts(spark, root, ["spec_page"], "spec_page_catalog")


def variant_page_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The colour-variant site's validated catalog, exported per run."""
    return build_layouts(spark, root, ["variant_page"], "variant_page_catalog")


def script_stock_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The script-stock site's validated seven-column catalog, exported per run."""
    return build_layouts(spark, root, ["script_stock"], "script_stock_catalog")


def offer_feed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The offer-feed site's validated catalog, one item per variant, exported per run."""
    return build_layouts(spark, root, ["offer_feed"], "offer_feed_catalog")


def catalog_api_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The API site's validated catalog, exported per run."""
    return build_layouts(spark, root, ["catalog_api"], "catalog_api_catalog")


def product_properties(spark: SparkSession, root: str) -> DataFrame:
    """Every name and value of the suppliers' product characteristics, from pages and API offers, in one table."""
    offers = A.offers(A.api_captures(read_table(spark, root, "captures"), read_sources(spark, root)))
    first = F.lit(0)
    return (
        P.properties_of(_pages(spark, root, "spec_page"), P.table_properties(), first)
        .unionByName(P.properties_of(_pages(spark, root, "variant_page"), P.block_properties(), first))
        .unionByName(P.properties_of(offers.withColumnRenamed("pos", "offer_pos"), P.offer_properties(F.col("offer")), F.col("offer_pos")))
    )
