"""Number the rows of a table in one overall order, without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import staged


def in_order(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` dealt to tasks by ranges of ``order`` and written, with the range of each row in ``part``."""
    return staged(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add ``name``: each row's place from 1 in ``order``, which should leave no ties between unlike rows.

    Rows are counted within ranges of the order; only one number for each range is added up.
    """
    parts = in_order(df, *order)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn(name, own).join(F.broadcast(starts), "part").withColumn(name, F.col(name) + F.col("before")).drop("part", "before")
