"""Run reports: rejects per reason, price-text quality, item URLs and per-run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import jsonvals as J
from shelfline.functions.text import coerce_price_text, extract_price, price_status
from shelfline.operators.captures import distinct_captures, is_ok
from shelfline.operators.joins import broadcast_if_small


def rejects_report(checked: DataFrame) -> DataFrame:
    """Rejected items per source, run and reason, with their share of the run's items.

    ``checked`` is the output of validation (one row per distinct item).  One aggregation gives
    every (run, reason) count, accepted included; the run totals come from a window over that
    small aggregate, so the item table is shuffled once.
    """
    counts = checked.groupBy("source", "run_id", "reason").agg(F.count(F.lit(1)).alias("n"))
    run = Window.partitionBy("source", "run_id")
    return (
        counts.withColumn("_total", F.sum("n").over(run))
        .filter(F.col("reason").isNotNull())
        .select(
            "source",
            "run_id",
            "reason",
            "n",
            (F.col("n") / F.col("_total")).cast("double").alias("share"),
        )
    )


def price_quality(raw: DataFrame) -> DataFrame:
    """Both price rules side by side with a status that tells missing, on-request and unreadable apart."""
    v = J.parse_json(F.col("item"))
    price = J.field(v, "price")
    with_price = raw.select(
        "item_seq",
        "source",
        F.when(
            F.col("item").rlike(r"^[ \t\n\r]*\{") & J.is_string(price), J.as_string(price)
        ).alias("price_text"),
    ).filter(F.col("price_text").isNotNull())
    t = F.col("price_text")
    return with_price.select(
        "item_seq",
        "source",
        "price_text",
        extract_price(t).alias("extract_price"),
        coerce_price_text(t).alias("coerce_price"),
        price_status(t).alias("status"),
    )


def absolute_item_urls(catalog: DataFrame, sources: DataFrame) -> DataFrame:
    """Each catalog row's URL made absolute under its source's allowed domain."""
    domains = broadcast_if_small(sources.select("source", "allowed_domain"))
    url = F.col("url")
    abs_url = (
        F.when(url.isNull() | (url == ""), F.lit(None).cast("string"))
        .when(url.startswith("http"), url)
        .when(url.startswith("/"), F.concat(F.lit("https://"), F.col("allowed_domain"), url))
        .otherwise(F.concat(F.lit("https://"), F.col("allowed_domain"), F.lit("/"), url))
    )
    return catalog.join(domains, "source", "left").select("item_seq", "url", abs_url.alias("abs_url"))


def run_summary(captures: DataFrame, links: DataFrame, checked: DataFrame) -> DataFrame:
    """Per source and run: time span and counts of captures, links, items, accepted, stock entries, rejects.

    Each input is aggregated on its own (partial aggregation map-side), and the three small
    per-run results are joined; the large tables are never joined to each other.
    """
    key = ["source", "run_id"]
    cap = (
        distinct_captures(captures.select("capture_id", "source", "run_id", "fetched_at", "status"))
        .groupBy(*key)
        .agg(
            F.min("fetched_at").alias("started"),
            F.max("fetched_at").alias("ended"),
            F.count(F.lit(1)).alias("captures"),
            F.count_if(is_ok(F.col("status"))).alias("ok_captures"),
        )
    )
    lnk = links.groupBy(*key).agg(F.count(F.lit(1)).alias("links"))
    accepted = F.col("reason").isNull()
    itm = checked.groupBy(*key).agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.sum(F.when(accepted, F.size("stocks")).otherwise(0)).cast("bigint").alias("stock_entries"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        cap.join(lnk, key, "full_outer")
        .join(itm, key, "full_outer")
        .select(
            *key,
            "started",
            "ended",
            F.expr("timestampdiff(SECOND, started, ended)").cast("bigint").alias("duration_s"),
            F.coalesce("captures", zero).alias("captures"),
            F.coalesce("ok_captures", zero).alias("ok_captures"),
            F.coalesce("links", zero).alias("links"),
            F.coalesce("items", zero).alias("items"),
            F.coalesce("accepted", zero).alias("accepted"),
            F.coalesce("rejected", zero).alias("rejected"),
            F.coalesce("stock_entries", zero).alias("stock_entries"),
        )
    )
