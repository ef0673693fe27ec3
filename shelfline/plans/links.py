"""Jobs over links and listings: resolution, host filter, request dedup, graph walks, paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import urls as U
from shelfline.functions.text import strip_ws
from shelfline.operators import graph, layouts as Y, links as L, paging
from shelfline.operators.captures import usable
from shelfline.operators.joins import broadcast_if_small
from shelfline.session import fresh_dir
from shelfline.sinks.tables import stage
from shelfline.sources.tables import read_sources, read_table

RUN = ["source", "run_id"]


def _links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "links")


def _of_layout(spark: SparkSession, root: str, rows: DataFrame, layout: str | None) -> DataFrame:
    """The rows of one layout's sources; all of them without a layout."""
    if layout is None:
        return rows
    return rows.join(L.sources_of_layout(read_sources(spark, root), layout), "source", "left_semi")


def followed_links(spark: SparkSession, root: str, layout: str | None = None) -> DataFrame:
    """Allowed links with their keys and the key of the page they were found on."""
    allowed = L.allowed_links(_of_layout(spark, root, _links(spark, root), layout), read_sources(spark, root))
    return allowed.withColumn("from_key", U.url_key(strip_ws(F.col("from_url"))))


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link's href resolved against its page, with a canonical request key."""
    return L.resolve_links(_links(spark, root)).select("link_id", "source", "run_id", "url", "url_key")


def filter_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Every link marked allowed or not by its source's domain."""
    resolved = L.resolve_links(_links(spark, root))
    return L.filter_hosts(resolved, read_sources(spark, root)).select(
        "link_id", "url", "host", "allowed"
    )


def dedup_urls(spark: SparkSession, root: str) -> DataFrame:
    """One followed link per canonical URL and run, with the number of links sharing it."""
    allowed = L.allowed_links(_links(spark, root), read_sources(spark, root))
    return L.dedup_urls(allowed).select(*RUN, "url_key", "link_id", "n")


def missing_captures(spark: SparkSession, root: str) -> DataFrame:
    """Followed URL keys of a run without any stored response in that run."""
    allowed = L.allowed_links(_links(spark, root), read_sources(spark, root))
    return L.missing_captures(L.dedup_urls(allowed), read_table(spark, root, "captures"))


def reachable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every URL key reachable from each run's start page, with its fewest-link depth."""
    sources = read_sources(spark, root)
    links = _links(spark, root)
    starts = (
        links.select(*RUN)
        .distinct()
        .join(broadcast_if_small(sources.select("source", "start_url")), "source")
        .select(*RUN, U.url_key(U.resolve_url(F.col("start_url"), F.col("start_url"))).alias("node"))
    )
    edges = followed_links(spark, root).select(
        *RUN, F.col("from_key").alias("src"), F.col("url_key").alias("dst")
    )
    walked = graph.breadth_first(starts, edges)
    return walked.select(*RUN, F.col("node").alias("url_key"), F.col("depth").cast("int").alias("depth"))


def _page_context(spark: SparkSession, root: str, cats: DataFrame) -> DataFrame:
    pages = usable(read_table(spark, root, "captures")).select(
        "capture_id", *RUN, U.url_key(U.resolve_url(F.col("url"), F.col("url"))).alias("node")
    )
    return pages.join(cats, [*RUN, "node"]).select(
        "capture_id", "link_id", "role", F.col("label").alias("category")
    )


def attach_context(spark: SparkSession, root: str, layout: str | None = None) -> DataFrame:
    """Each successful page with the role and category of the first link that led to it.

    Categories never pass from one source to another, so a job on one ``layout`` asks for its pages only.
    """
    return _page_context(spark, root, graph.page_categories(followed_links(spark, root, layout)))


def paged_products(spark: SparkSession, root: str, layout: str | None = None) -> DataFrame:
    """Product pages kept by the paging cut-off, keyed, with their listing's key and a rank.

    The rank orders appearances by listing, page and position, so a product on several
    listings takes the category of its first one.
    """
    kept = paging.pagination_cutoff(_of_layout(spark, root, read_table(spark, root, "listing_pages"), layout))
    listing = strip_ws(F.col("listing"))
    return kept.select(
        *RUN,
        U.url_key(U.resolve_url(listing, F.col("link"))).alias("node"),
        U.url_key(U.resolve_url(listing, listing)).alias("parent"),
        F.struct("listing", "page_no", "pos").alias("rank"),
    ).filter(F.col("node").isNotNull())


def catalog_context(spark: SparkSession, root: str, layout: str | None = None) -> DataFrame:
    """Page context for building catalogs, of all layouts or one.

    As :func:`attach_context`, except that price-list category names go through the mapping
    table and its casing rule, offer-feed category links that are never followed (new
    arrivals, sale) pass on no category, and product pages found only on browser-paged
    listings inherit the category of the listing they were first seen on.
    """
    mapped = map_categories(spark, root).select("link_id", F.col("category").alias("label"))
    followed = followed_links(spark, root, layout)
    offer_feed = L.sources_of_layout(read_sources(spark, root), "offer_feed").withColumn("_feed", F.lit(True))
    excluded = (
        F.coalesce(F.col("_feed"), F.lit(False))
        & (F.col("role") == "category")
        & F.coalesce(F.col("anchor").isin(L.EXCLUDED_CATEGORIES), F.lit(False))
    )
    followed = followed.join(offer_feed, "source", "left").filter(~excluded).drop("_feed")
    # Spec-page subcategory links pass the root category through instead of naming their own.
    spec = L.sources_of_layout(read_sources(spark, root), "spec_page").withColumn("_spec", F.lit(True))
    followed = (
        followed.join(spec, "source", "left")
        .withColumn(
            "role",
            F.when(
                F.coalesce(F.col("_spec"), F.lit(False)) & (F.col("role") == "subcategory"), F.lit("listing")
            ).otherwise(F.col("role")),
        )
        .drop("_spec")
    )
    # Both the walk and the listings read them: written once, so that no URL is resolved twice.
    columns = ["link_id", *RUN, "url_key", "role", "anchor", "from_key"]
    followed = stage(followed.select(*columns), fresh_dir(spark, "followed-links"))
    cats = graph.page_categories(followed, relabel=mapped, paged=paged_products(spark, root, layout))
    # A spec-page product is labelled '<root category> > <category of the listing it was found on>'.
    listing = F.col("_listing_category")
    path = F.concat_ws(" > ", F.nullif(F.col("label"), F.lit("")), F.nullif(listing, F.lit("")))
    linked = (F.col("role") == "product") & F.col("from_key").isNotNull()
    products = (
        cats.filter(linked)
        .withColumnRenamed("from_key", "_from")
        .join(spec_listing_categories(spark, root, followed), [*RUN, "_from"], "left")
        .withColumn("label", F.when(listing.isNotNull(), path).otherwise(F.col("label")))
        .drop("_from", "_listing_category")
    )
    others = cats.filter(~F.coalesce(linked, F.lit(False))).drop("from_key")
    return _page_context(spark, root, products.unionByName(others))


def spec_listing_categories(spark: SparkSession, root: str, followed: DataFrame) -> DataFrame:
    """Own category (breadcrumb, heading, title or URL) of each spec-page listing, first capture first.

    Only pages that hold a followed product link are listings, so captures are narrowed to their
    keys before the HTML parse; product pages are left for the layout's own extraction.
    """
    sources = read_sources(spark, root)
    captures = read_table(spark, root, "captures")
    listing_keys = (
        followed.filter(F.col("role") == "product")
        .select(*RUN, F.col("from_key").alias("_from"))
        .distinct()
    )
    keyed = captures.withColumn("_from", U.url_key(U.resolve_url(F.col("url"), F.col("url"))))
    listings = keyed.join(listing_keys, [*RUN, "_from"], "left_semi").drop("_from")
    own = Y.page_category(Y.html_pages(listings, sources, "spec_page")).select("capture_id", "category")
    keys = usable(captures).select(
        "capture_id", *RUN, "fetched_at", U.url_key(U.resolve_url(F.col("url"), F.col("url"))).alias("_from")
    )
    return (
        keys.join(own, "capture_id")
        .groupBy(*RUN, "_from")
        .agg(F.min(F.struct("fetched_at", "capture_id", "category")).alias("_c"))
        .select(*RUN, "_from", F.col("_c.category").alias("_listing_category"))
    )


def map_categories(spark: SparkSession, root: str) -> DataFrame:
    """Price-list category links renamed through the mapping table, case normalized."""
    return L.map_categories(
        _links(spark, root), read_sources(spark, root), read_table(spark, root, "category_mapping")
    )


def exclude_categories(spark: SparkSession, root: str) -> DataFrame:
    """Offer-feed category links without the new-arrivals and sale categories."""
    return L.exclude_categories(_links(spark, root), read_sources(spark, root))


def pagination_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Product links of browser-paged listings, cut at the first empty, failed or repeating page."""
    return paging.pagination_cutoff(read_table(spark, root, "listing_pages"))
