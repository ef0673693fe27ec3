"""Product listings of crawled sites: what a listing page links to, how its next pages continue it, and
under which categories its products stand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import html as H
from shelfline.functions import urls as U
from shelfline.operators import layouts as Y
from shelfline.operators.captures import distinct_pages, is_ok
from shelfline.operators.chains import follow_chains, spread_along
from shelfline.operators.links import sources_of_layout
from shelfline.session import fresh_dir
from shelfline.sinks.tables import stage
from shelfline.sources.html_nodes import with_nodes

RUN = ["source", "run_id"]
LISTING = "is_listing boolean, stops boolean, next_href string, product_hrefs array<string>, listing_hrefs array<string>, category string"


def first_pages(captures: DataFrame, sources: DataFrame, layout: str) -> DataFrame:
    """The first successful page of each URL key and run of one layout, with its nodes.

    Pages are chosen by their narrow columns, so that only those to be read are shuffled and parsed.
    """
    ok = captures.join(sources_of_layout(sources, layout), "source", "left_semi").filter(is_ok(F.col("status")))
    keyed = ok.select("capture_id", *RUN, "fetched_at", U.url_key(U.resolve_url(F.col("url"), F.col("url"))).alias("url_key"))
    first = keyed.filter("url_key is not null").groupBy(*RUN, "url_key").agg(F.min(F.struct("fetched_at", "capture_id"))["capture_id"].alias("capture_id"))
    pages = distinct_pages(ok.select("capture_id", "final_url", "body")).join(first, "capture_id")
    return with_nodes(pages.select(*RUN, "url_key", "capture_id", "final_url", "body"))


def _hrefs(links: Column) -> Column:
    return F.transform(links, lambda e: H.attr(e, "href"))


def listing_facts(pages: DataFrame, layout: str) -> DataFrame:
    """What a page says as a listing: keys, ``final_url`` and the columns of ``LISTING``.

    ``stops`` marks a specification-card listing without products, whose next page isn't followed.
    ``listing_hrefs`` are links of a category page to the listings below it.
    """
    nodes, link = F.col("nodes"), H.both(H.tag_is("a"), H.has_attr("href"))
    none = F.array().cast("array<string>")
    if layout == "spec_page":
        contents = H.elements(nodes, H.both(H.tag_is("div"), H.has_class("content")))
        boxes = H.within_any(nodes, contents, H.both(H.tag_is("div"), H.has_class("box")))
        products = _hrefs(H.within_any(nodes, boxes, link))
        paginator = H.elements(nodes, H.both(H.tag_is("div"), H.has_class("paginator")))
        filters = H.elements(nodes, H.both(H.tag_is("div"), H.has_class("filter_b"), H.has_class("filter_b_catalog")))
        below = H.within_any(nodes, H.within_any(nodes, filters, H.both(H.tag_is("li"), H.has_class("dropdown"))), link)
        following = H.first(_hrefs(H.within_any(nodes, paginator, H.both(link, H.has_class("next")))))
        found = (F.size(contents) > 0, F.size(products) == 0, following, products, _hrefs(below), Y.own_category())
    elif layout == "variant_page":
        lists = H.elements(nodes, H.class_is("sz-cards-bottom sz-cards-bottom-new"))
        following = H.attr(Y.next_after_active(nodes), "href")
        found = (F.size(lists) > 0, F.lit(False), following, _hrefs(H.within_any(nodes, lists, link)), none, F.lit(""))
    else:
        raise ValueError(f"no listing rules for layout {layout!r}")
    names = [part.split()[0] for part in LISTING.split(", ")]
    return pages.select(*RUN, "url_key", "final_url", *[value.alias(name) for name, value in zip(names, found, strict=True)])


def _key_of(href: Column) -> Column:
    return U.url_key(U.resolve_url(F.col("final_url"), href))


def _next_listings(facts: DataFrame) -> DataFrame:
    """Listings as chain nodes: keys, ``node``, ``next``, and ``ended``, why there is no next one."""
    filled = F.coalesce(F.col("next_href") != "", F.lit(False))
    listings = facts.filter("is_listing").select(*RUN, F.col("url_key").alias("node"), "stops", filled.alias("named"), F.when(filled, _key_of(F.col("next_href"))).alias("to"))
    known = listings.select(*RUN, F.col("node").alias("to"), F.lit(True).alias("known"))
    leads = ~F.col("stops") & F.col("named")
    # Only listings that name a next page are joined: the others would share a null key.
    joined = listings.filter(leads).join(known, [*RUN, "to"], "left").select(
        *RUN, "node", F.when(F.col("known"), F.col("to")).alias("next"), F.when(F.col("known").isNull(), F.lit("missing")).alias("ended")
    )
    closed = listings.filter(~leads).select(
        *RUN, "node", F.lit(None).cast("string").alias("next"), F.when(F.col("stops"), "no_products").otherwise("no_next").alias("ended")
    )
    return joined.unionByName(closed)


def next_page_chains(facts: DataFrame) -> DataFrame:
    """Every listing's chain of next pages: keys, ``url_key``, ``length``, ``last_key``, ``ended``.

    ``ended`` is no_products (a specification-card listing without any), no_next, missing (the next
    page is no listing of that run) or loop (it is in the chain already).
    """
    # Read in many rounds, so written once: resolving its URLs is most of the work.
    listings = stage(_next_listings(facts), fresh_dir(facts.sparkSession, "next-listings"))
    reasons = listings.filter("ended is not null").select(*RUN, F.col("node").alias("last"), "ended")
    chains = follow_chains(listings)
    columns = [*RUN, F.col("node").alias("url_key"), "length", F.col("last").alias("last_key")]
    open_ended = chains.filter("not looped").join(reasons, [*RUN, "last"]).select(*columns, "ended")
    return open_ended.unionByName(chains.filter("looped").select(*columns, F.lit("loop").alias("ended")))


def category_products(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """The products of specification-card listings under each category path that leads to them.

    ``categories``: keys + ``category``, ``url``, the links of the catalog's root pages.  A category page
    names the listings below it, or is one itself.  A listing with products hands its categories on to
    its next page.  Returns distinct keys, ``category`` (root category > listing's own) and ``url_key``.
    """
    roots = categories.select(*RUN, U.url_key(F.col("url")).alias("url_key"), F.col("category").alias("label")).filter("url_key is not null").distinct()
    # A page without links to listings leads to itself.
    reached = facts.join(roots, [*RUN, "url_key"]).select(
        *RUN, "url_key", "final_url", "label", F.explode_outer("listing_hrefs").alias("href")
    )
    starts = reached.select(*RUN, F.when(F.col("href").isNull(), F.col("url_key")).otherwise(_key_of(F.col("href"))).alias("node"), "label")
    following = facts.filter((~F.col("stops")) & (F.col("next_href") != "")).select(
        *RUN, F.col("url_key").alias("node"), _key_of(F.col("next_href")).alias("next")
    )
    listed = spread_along(starts.filter("node is not null"), following).withColumnRenamed("node", "url_key")
    products = facts.select(*RUN, "url_key", "final_url", F.col("category").alias("own"), F.explode("product_hrefs").alias("href"))
    path = F.concat_ws(" > ", F.nullif(F.col("label"), F.lit("")), F.nullif(F.col("own"), F.lit("")))
    keyed = products.select(*RUN, "url_key", "own", _key_of(F.col("href")).alias("product")).filter("product is not null").distinct()
    return keyed.join(listed, [*RUN, "url_key"]).select(*RUN, path.alias("category"), F.col("product").alias("url_key")).distinct()
