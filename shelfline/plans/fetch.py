"""Jobs over fetch attempts: flagged loading, error counts and per-URL outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import captures as C
from shelfline.session import fresh_dir
from shelfline.sinks.tables import read_partitioned, write_partitioned
from shelfline.sources.tables import read_sources, read_table


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured responses, one row per attempt, flagged as ok, start page and body kind."""
    return C.read_captures(read_table(spark, root, "captures"), read_sources(spark, root))


def fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts per source and run by kind and detail."""
    return C.fetch_errors(read_table(spark, root, "captures"))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each requested URL classed by its last attempt as ok, retryable, exhausted or failed."""
    return C.fetch_outcomes(read_table(spark, root, "captures"), read_sources(spark, root))


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Crawled pages that can't be read, written to a rejects table partitioned by source and run."""
    out = fresh_dir(spark, "page_rejects")
    write_partitioned(C.page_rejects(read_table(spark, root, "crawl_pages")), out)
    schema = "capture_id BIGINT, url STRING, stage STRING, reason STRING, source STRING, run_id STRING"
    return read_partitioned(spark, out, schema, ["capture_id", "source", "run_id", "url", "stage", "reason"])
