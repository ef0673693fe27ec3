"""Writing tables partitioned by source and run, and reading them back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, keys: tuple[str, ...] = ("source", "run_id")) -> None:
    """Write ``df`` as Parquet partitioned by ``keys``, replacing only the partitions it holds.

    The rows are rebalanced by ``keys`` first.  Without it every task writes one small file into
    every run it holds rows of (tasks x runs files); with it adaptive execution sizes the write
    tasks by bytes, splitting a run that holds a third of all rows over many tasks and merging
    small runs, so files stay near the advisory partition size.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """Read a partitioned table back with an explicit schema (partition columns as strings)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared output folder and continue from the written table.

    Used between extraction and validation: the extracted raw records become a real table, so the
    validation plan starts from files (no lineage to recompute after an executor loss, and no
    large extraction expression inlined into every validation rule).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
