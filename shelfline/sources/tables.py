"""Readers for the engine's input tables, always with an explicit schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sources": (
        "source STRING, layout STRING, host STRING, api_host STRING, start_url STRING, "
        "allowed_domain STRING, max_retries INT, compact_export BOOLEAN"
    ),
    "category_mapping": "source STRING, name STRING, mapped_name STRING",
    "captures": (
        "capture_id BIGINT, source STRING, run_id STRING, url STRING, final_url STRING, "
        "fetched_at TIMESTAMP_NTZ, attempt INT, status INT, error STRING, content_type STRING, "
        "body STRING, is_start BOOLEAN"
    ),
    "raw_items": (
        "item_seq BIGINT, source STRING, run_id STRING, capture_id BIGINT, "
        "emitted_at TIMESTAMP_NTZ, item STRING"
    ),
    "links": (
        "link_id BIGINT, source STRING, run_id STRING, from_url STRING, pos INT, href STRING, "
        "role STRING, anchor STRING"
    ),
    "listing_pages": (
        "source STRING, run_id STRING, listing STRING, page_no INT, failed BOOLEAN, "
        "links ARRAY<STRING>"
    ),
}


# Fetch attempts of crawls whose pages link to each other.
SCHEMAS["crawl_pages"] = SCHEMAS["captures"]

# Tables whose rows grow with the crawl; the two lookup tables are always read as they are.
GROWING = {"captures", "crawl_pages", "raw_items", "links", "listing_pages"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan has fewer splits than cores.

    A small table stored as one Parquet row group is read by one task, which then also does
    all of the parsing downstream.  A large table already has many more splits than cores, so
    it is returned unchanged and no shuffle is added.  Round-robin repartitioning sorts
    before distributing, so a retried task sees the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as ``<root>/<name>.parquet`` with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return spread(df) if name in GROWING else df


def read_sources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sources")


def read_raw_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw item records, one row per distinct ``item_seq`` (stored repeats are exact copies)."""
    return read_table(spark, root, "raw_items").dropDuplicates(["item_seq"])
