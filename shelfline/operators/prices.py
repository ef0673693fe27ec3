"""Comparing what suppliers ask for the same product."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.functions.text import clean_text
from shelfline.operators.joins import broadcast_if_small
from shelfline.session import fresh_dir
from shelfline.sinks.tables import stage

PRODUCT = ["product", "unit", "currency"]


def composed(c: Column) -> Column:
    """The text in composed Unicode form (NFC), which Spark has no function for."""

    def normalized(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return F.pandas_udf(normalized, StringType())(c)


def same_text(c: Column) -> Column:
    """The text without differences of case, spacing and Unicode composition."""
    return clean_text(F.lower(composed(c)))


def supplier_price_comparison(lines: DataFrame) -> DataFrame:
    """The cheapest and the dearest supplier of each product that at least two suppliers price.

    ``lines``: source, run_id, name, unit, currency, price, one per stock entry.  A supplier's price
    is its lowest one above 0 in its latest run that has any.  Ties go to the first name.
    """
    priced = lines.filter(F.col("price") > 0)
    per_run = priced.groupBy("source", "run_id", "name", "unit", "currency").agg(F.min("price").alias("price"))
    named = per_run.withColumns({"product": same_text(F.col("name")), "unit": same_text(F.col("unit"))})
    per_run = named.filter(F.col("product") != "").groupBy(*PRODUCT, "source", "run_id").agg(F.min("price").alias("price"))
    latest = per_run.groupBy(*PRODUCT, "source").agg(F.max_by("price", "run_id").alias("price"))
    return (
        latest.groupBy(*PRODUCT)
        .agg(
            F.count("*").alias("sources"),
            F.min(F.struct("price", "source")).alias("low"),
            F.min(F.struct((-F.col("price")).alias("below"), "source")).alias("high"),
        )
        .filter("sources >= 2")
        .select(
            *PRODUCT,
            "sources",
            F.col("low.price").alias("low_price"),
            F.col("low.source").alias("low_source"),
            (-F.col("high.below")).alias("high_price"),
            F.col("high.source").alias("high_source"),
        )
    )


def price_changes(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Each variant's price in a run beside that in the source's run before it.

    ``items``: source, run_id, product_code, name, stocks.  ``runs``: source, run_id, one row per run, in
    order of ``run_id``; the first has none to compare with.  A variant is a product_code and name, and its
    price the lowest above 0 of all its stocks in the run.  ``status`` is new or gone if only one of the two
    runs has the variant, unknown if a price is missing, else up, down or same.
    """
    stock = F.explode_outer(F.transform("stocks", lambda s: F.when(s["price"] > 0, s["price"])))
    variant = ["product_code", "name"]
    priced = items.select("source", "run_id", *variant, stock.alias("price")).groupBy("source", "run_id", *variant).agg(F.min("price").alias("price"))
    before = F.lag("run_id").over(Window.partitionBy("source").orderBy("run_id"))
    pairs = runs.withColumn("_before", before).filter("_before is not null")
    # A run's variants stand once under the run itself, once under the next.
    new = priced.join(F.broadcast(pairs.drop("_before")), ["source", "run_id"]).withColumn("_new", F.lit(True))
    old = priced.withColumnRenamed("run_id", "_before").join(F.broadcast(pairs), ["source", "_before"]).drop("_before").withColumn("_new", F.lit(False))
    both = new.unionByName(old).groupBy("source", "run_id", *variant).agg(
        F.max(F.when(~F.col("_new"), F.col("price"))).alias("old_price"),
        F.max(F.when(F.col("_new"), F.col("price"))).alias("new_price"),
        F.bool_and("_new").alias("_only_new"),
        F.bool_or("_new").alias("_in_new"),
    )
    status = (
        F.when(F.col("_only_new"), "new")
        .when(~F.col("_in_new"), "gone")
        .when(F.col("old_price").isNull() | F.col("new_price").isNull(), "unknown")
        .when(F.col("new_price") > F.col("old_price"), "up")
        .when(F.col("new_price") < F.col("old_price"), "down")
        .otherwise("same")
    )
    return both.select("source", "run_id", *variant, "old_price", "new_price", status.alias("status"))


def supplier_price_index(items: DataFrame) -> DataFrame:
    """How far each supplier's prices have moved from run to run, 100 in its first run.

    ``items``: source, run_id, name, stocks, unit (text), currency.  A product's price in a run is its lowest
    stock price above 0.  ``change`` is the geometric mean of new to old price over the ``matched`` products,
    those priced both in the run and in the source's run before it.  Without any it is null, and the index stays.
    """
    lowest = F.array_min(F.filter(F.transform("stocks", lambda s: s["price"]), lambda price: price > 0))
    spelled = items.groupBy("source", "run_id", "name", "unit", "currency").agg(F.min(lowest).alias("price"))
    # Both the runs and the prices come from it: written once, so that the items are validated once.
    spelled = stage(spelled, fresh_dir(items.sparkSession, "run-prices"))
    by_run = Window.partitionBy("source").orderBy("run_id")
    runs = spelled.select("source", "run_id").distinct().withColumn("_next", F.lead("run_id").over(by_run))
    named = spelled.filter("price is not null").withColumns(
        {"product": same_text(F.col("name")), "unit": same_text(F.col("unit"))}
    )
    priced = named.filter(F.col("product") != "").groupBy("source", "run_id", *PRODUCT).agg(F.min("price").alias("price"))
    # A run's prices stand once under the run itself, once under the next.
    own = F.struct("run_id", F.lit(True).alias("new"))
    following = F.struct(F.col("_next").alias("run_id"), F.lit(False).alias("new"))
    both = priced.join(broadcast_if_small(runs), ["source", "run_id"]).select(
        "source", *PRODUCT, "price", F.explode(F.array(own, following)).alias("_at")
    )
    pairs = both.filter("_at.run_id is not null").groupBy("source", F.col("_at.run_id").alias("run_id"), *PRODUCT).agg(
        F.max(F.when(F.col("_at.new"), F.col("price"))).alias("new"), F.max(F.when(~F.col("_at.new"), F.col("price"))).alias("old")
    )
    moved = pairs.filter("new is not null and old is not null").groupBy("source", "run_id").agg(
        F.count("*").alias("matched"), F.avg(F.log("new") - F.log("old")).alias("_step")
    )
    return runs.join(moved, ["source", "run_id"], "left").select(
        "source",
        "run_id",
        F.coalesce("matched", F.lit(0)).alias("matched"),
        F.exp("_step").alias("change"),
        (100 * F.exp(F.coalesce(F.sum("_step").over(by_run), F.lit(0.0)))).alias("price_index"),
    )
