"""How completely the raw items of each crawl fill their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import jsonvals as J


def field_coverage(items: DataFrame) -> DataFrame:
    """Per source, run and field: how many items carry a value, and the share in the run before.

    ``items``: source, run_id, item (JSON text), one row per item.  Items that aren't JSON objects are
    left out.  A source's fields are all keys found in any of its runs, and each run has a row for each
    of them.  An absent, null, empty, false or zero value doesn't count as filled.
    """
    parsed = items.select("source", "run_id", "item", J.parse_json(F.col("item")).alias("_v"))
    objects = parsed.filter(F.col("_v").isNotNull() & F.col("item").rlike(r"^[ \t\n\r]*\{")).drop("item")
    # One row per key; an empty object keeps a row without a key, so every item has exactly one first row.
    keys = objects.lateralJoin(items.sparkSession.tvf.variant_explode_outer(F.col("_v").outer()))
    counted = keys.groupBy("source", "run_id", F.col("key").alias("field")).agg(
        F.count_if(~J.is_falsy(F.col("value"))).alias("filled"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("first"),
    )
    runs = counted.groupBy("source", "run_id").agg(F.sum("first").alias("items"))
    fields = counted.filter(F.col("field").isNotNull()).select("source", "field").distinct()
    before = Window.partitionBy("source", "field").orderBy("run_id")
    return (
        runs.join(fields, "source")
        .join(counted.drop("first"), ["source", "run_id", "field"], "left")
        .withColumn("filled", F.coalesce("filled", F.lit(0)))
        .withColumn("share", F.col("filled") / F.col("items"))
        .select("source", "run_id", "field", "items", "filled", "share", F.lag("share").over(before).alias("previous_share"))
    )
