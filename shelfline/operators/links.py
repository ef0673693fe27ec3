"""Operators over links found on pages: resolution, host filter, request dedup, category links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import urls as U
from shelfline.functions.once import once
from shelfline.functions.text import capitalize_first, strip_ws
from shelfline.operators.joins import broadcast_if_small

# Category names the offer-feed layout never follows: "new arrivals" and "sale" (exact match).
EXCLUDED_CATEGORIES = ["Новинки", "Распродажа"]

RUN = ["source", "run_id"]


def sources_of_layout(sources: DataFrame, layout: str) -> DataFrame:
    """Source names of one layout, ready for a (checked) broadcast semi-join."""
    return broadcast_if_small(sources.filter(F.col("layout") == layout).select("source"))


def resolve_links(links: DataFrame) -> DataFrame:
    """Each link's href resolved against its page into an absolute ``url`` and a ``url_key``.

    Adds ``_url_parts`` (the split of ``url``) for later host checks.  The three come out of a list of
    one, so that filters and joins on them read finished values instead of resolving the URL again.
    """

    def found(url: Column) -> Column:
        return once(
            U.url_parts(url),
            lambda parts: F.struct(url.alias("url"), U.url_key(url, parts).alias("url_key"), parts.alias("_url_parts")),
        )

    resolved = once(U.resolve_url(F.col("from_url"), F.col("href")), found)
    return links.select(*links.columns, F.inline(F.array(resolved)))


def filter_hosts(resolved: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``host`` and ``allowed``: http(s) links inside the source's domain or its subdomains."""
    domains = broadcast_if_small(sources.select("source", "allowed_domain"))
    parts = F.col("_url_parts")
    return (
        resolved.join(domains, "source", "left")
        .withColumn("host", U.host(F.col("url"), parts))
        .withColumn(
            "allowed",
            # One expression over the joined domain: a plain conjunction would let the optimizer
            # push a copy of the whole URL resolution below the join for the ``is_web`` half.
            F.coalesce(
                F.when(
                    U.in_domain(F.col("host"), F.col("allowed_domain")), U.is_web(F.col("url"), parts)
                ),
                F.lit(False),
            ),
        )
        .drop("allowed_domain")
    )


def allowed_links(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Links that would be followed: resolved, with a key, and inside the allowed domain.

    ``allowed`` implies an http(s) URL and so a non-null ``url_key``; filtering on ``allowed``
    alone keeps the optimizer from pushing a copy of the whole resolution below the join.
    """
    return filter_hosts(resolve_links(links), sources).filter(F.col("allowed"))


def dedup_urls(allowed: DataFrame) -> DataFrame:
    """One followed link per canonical URL and run: the smallest link id and how many share it."""
    return allowed.groupBy(*RUN, "url_key").agg(
        F.min("link_id").alias("link_id"), F.count(F.lit(1)).alias("n")
    )


def capture_keys(captures: DataFrame) -> DataFrame:
    """Distinct (source, run, url_key) of attempts that got any response."""
    return (
        captures.filter(F.col("status").isNotNull())
        .select(*RUN, U.url_key(U.resolve_url(F.col("url"), F.col("url"))).alias("url_key"))
        .filter(F.col("url_key").isNotNull())
        .distinct()
    )


def missing_captures(deduped: DataFrame, captures: DataFrame) -> DataFrame:
    """Followed URL keys of a run that have no stored response in that run."""
    return deduped.join(capture_keys(captures), [*RUN, "url_key"], "left_anti").select(
        *RUN, "url_key", F.col("n").alias("links")
    )


def _followable_categories(links: DataFrame, sources: DataFrame, layout: str) -> DataFrame:
    return links.join(sources_of_layout(sources, layout), "source", "left_semi").filter(
        (F.col("role") == "category") & F.col("href").isNotNull() & (F.col("href") != "")
    )


def exclude_categories(links: DataFrame, sources: DataFrame, layout: str = "offer_feed") -> DataFrame:
    """Category links of the layout, minus the excluded names (exact, untrimmed; null kept)."""
    cats = _followable_categories(links, sources, layout)
    drop = F.coalesce(F.col("anchor").isin(EXCLUDED_CATEGORIES), F.lit(False))
    return cats.filter(~drop).select("link_id", "run_id", "anchor", "href")


def rename_categories(named: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``category``: ``_name`` renamed by its source's mapping, first letter upper, the rest lower."""
    lookup = broadcast_if_small(
        mapping.select("source", F.col("name").alias("_name"), "mapped_name").dropDuplicates(["source", "_name"])
    )
    name = F.coalesce(F.col("mapped_name"), F.col("_name"))
    return named.join(lookup, ["source", "_name"], "left").withColumn("category", capitalize_first(name)).drop("mapped_name")


def map_categories(
    links: DataFrame, sources: DataFrame, mapping: DataFrame, layout: str = "price_table"
) -> DataFrame:
    """Category links renamed through the mapping table, then first letter upper, the rest lower."""
    cats = _followable_categories(links, sources, layout).withColumn(
        "_name", F.coalesce(F.col("anchor"), F.lit(""))
    )
    return rename_categories(cats, mapping).select("link_id", "anchor", "category")
