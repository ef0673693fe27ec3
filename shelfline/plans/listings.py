"""Jobs over connected crawls: chains of next pages, and the category paths of products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import layouts as Y
from shelfline.operators import listings as L
from shelfline.operators.captures import distinct_pages, usable
from shelfline.operators.links import sources_of_layout
from shelfline.session import fresh_dir
from shelfline.sinks.tables import stage
from shelfline.sources.html_nodes import with_nodes
from shelfline.sources.tables import read_sources, read_table


def _facts(spark: SparkSession, root: str, layouts: list[str]) -> DataFrame:
    """What the pages of these layouts say as listings, written once: parsing is the costly part."""
    crawl, sources = read_table(spark, root, "crawl_pages"), read_sources(spark, root)
    found = [L.listing_facts(L.first_pages(crawl, sources, layout), layout) for layout in layouts]
    return stage(reduce(DataFrame.unionByName, found), fresh_dir(spark, "listing-facts"))


def next_page_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every product listing's chain of next pages: how long it is, where it ends and why."""
    return L.next_page_chains(_facts(spark, root, ["spec_page", "variant_page"]))


def category_products(spark: SparkSession, root: str) -> DataFrame:
    """The category paths under which the specification-card site lists each product."""
    sources = read_sources(spark, root)
    starts = read_table(spark, root, "crawl_pages").filter("is_start").join(sources_of_layout(sources, "spec_page"), "source", "left_semi")
    pages = with_nodes(usable(starts, distinct=distinct_pages).select("capture_id", *L.RUN, F.lit("spec_page").alias("layout"), "final_url", "body"))
    categories = Y.category_links(pages, read_table(spark, root, "category_mapping"))
    return L.category_products(_facts(spark, root, ["spec_page"]), categories).select("run_id", "category", "url_key")
