"""Jobs of the extension points: user field rules, a rule-described layout, ordered stages, page links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import html as H
from shelfline.functions.text import clean_text
from shelfline.operators import custom as C
from shelfline.operators import layouts as Y
from shelfline.operators.captures import distinct_pages, usable
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.validate import RAW_LINEAGE, accepted
from shelfline.plans import items as items_plan
from shelfline.plans import links as links_plan
from shelfline.plans import pages as pages_plan
from shelfline.session import fresh_dir
from shelfline.sinks.tables import stage
from shelfline.sources.html_nodes import with_nodes
from shelfline.sources.tables import read_sources, read_table

# A general-purpose rule set: what any product or listing page shows.
PAGE_RULES = [
    C.FieldRule("title", H.tag_is("title")),
    C.FieldRule("headings", H.tag_is("h1"), all=True),
    C.FieldRule("link_hrefs", H.tag_is("a"), attr="href", all=True),
    C.FieldRule("scripts", H.tag_is("script"), all=True),
]

# A new layout described only by rules: the script-stock card read through the generic path.
CARD_RULES = C.LayoutRules(
    code=C.FieldRule(
        "code",
        H.both(H.tag_is("span"), H.nth_child(2)),
        scope=H.both(H.tag_is("div"), H.has_class("product_detail_info_block__article")),
    ),
    name=C.FieldRule("name", H.both(H.tag_is("h1"), H.has_class("product_detail_title"))),
    price=C.FieldRule("price", H.both(H.tag_is("span"), H.has_class("product_card__block__new_price_product"))),
    unit=C.FieldRule("unit", H.both(H.tag_is("span"), H.has_class("product_card__block_buy_measure"))),
)


def _html_pages(spark: SparkSession, root: str) -> DataFrame:
    layouts = broadcast_if_small(read_sources(spark, root).select("source", "layout"))
    pages = usable(read_table(spark, root, "captures"), content_prefix="text/html", distinct=distinct_pages)
    pages = pages.join(layouts, "source").select("capture_id", "source", "run_id", "layout", "final_url", "body")
    return with_nodes(pages)


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, headings, link targets and scripts of every captured HTML page, by user rules."""
    return C.extract_fields(_html_pages(spark, root), PAGE_RULES, ["capture_id", "source", "run_id"])


def custom_layout_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of a layout described only by field rules, validated like the built-in layouts."""
    pages = Y.html_pages(read_table(spark, root, "captures"), read_sources(spark, root), "script_stock")
    records = C.custom_layout_records(pages, CARD_RULES)
    checked, _ = pages_plan._validated(spark, records, "custom_layout_items")
    return accepted(checked, pages_plan.LINEAGE)


def _drop_unpriced(df: DataFrame) -> DataFrame:
    return df.filter(F.exists("stocks", lambda s: s["price"] > 0))


def _tidy_names(df: DataFrame) -> DataFrame:
    return df.withColumn("name", clean_text(F.col("name")))


def _upper_currency(df: DataFrame) -> DataFrame:
    return df.withColumn("currency", F.upper(F.col("currency")))


def item_stages(compact_sources: list[str]) -> list[C.Stage]:
    """Default stages before export: tidy names, drop items with no positive price, upper-case currency.

    Compact-export sources keep unpriced items (their stock comes from scripts without prices).
    """
    return [
        C.Stage("tidy_names", 100, _tidy_names),
        C.Stage("drop_unpriced", 200, _drop_unpriced, overrides={s: None for s in compact_sources}),
        C.Stage("upper_currency", 300, _upper_currency),
    ]


def apply_stages(spark: SparkSession, root: str) -> DataFrame:
    """The validated catalog after the default item stages, with per-source overrides."""
    compact = [
        r["source"]
        for r in read_sources(spark, root).filter("compact_export").select("source").collect()
    ]
    # Written once, as every order of stages reads it.
    catalog = stage(items_plan.catalog_items(spark, root), f"{fresh_dir(spark, 'apply_stages')}/catalog")
    return C.apply_stages(catalog, item_stages(compact)).select(*RAW_LINEAGE, *[c for c in catalog.columns if c not in RAW_LINEAGE])


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Category, subcategory, product, next-page and colour links of every captured HTML page.

    A category or subcategory link names its own category, any other has that of its page, which is
    empty if no link led there.
    """
    found = Y.page_links(_html_pages(spark, root))
    context = links_plan.attach_context(spark, root).select("capture_id", F.col("category").alias("_page"))
    named = F.when(F.col("role").isin("category", "subcategory"), clean_text(F.col("anchor"))).otherwise(F.col("_page"))
    return found.join(context, "capture_id", "left").withColumn("category", F.coalesce(named, F.lit(""))).drop("_page")


def category_links(spark: SparkSession, root: str) -> DataFrame:
    """Category names and URLs from each site's captured catalog root pages."""
    layouts = broadcast_if_small(read_sources(spark, root).select("source", "layout"))
    starts = usable(read_table(spark, root, "crawl_pages").filter("is_start"), distinct=distinct_pages)
    pages = starts.join(layouts, "source").select("capture_id", "source", "run_id", "layout", "final_url", "body")
    return Y.category_links(with_nodes(pages), read_table(spark, root, "category_mapping"))
