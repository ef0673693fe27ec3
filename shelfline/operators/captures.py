"""Operators over fetch attempts: load with flags, failure counts and per-URL outcomes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.jsonvals import parse_json
from shelfline.functions.text import WS
from shelfline.operators.joins import broadcast_if_small

# HTTP statuses worth another attempt; a transport error (null status) is retryable too.
RETRYABLE_STATUSES = [408, 429, 500, 502, 503, 504, 522, 524]


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per ``capture_id``; stored repeats of an attempt are exact copies."""
    return captures.dropDuplicates(["capture_id"])


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per ``capture_id``, hash-partitioned by it into the session's shuffle partitions.

    Parsing costs CPU per page rather than per byte, so the partition count is fixed here
    instead of being left to adaptive coalescing, which would merge a few megabytes of HTML
    into a handful of tasks.  The deduplication reuses this partitioning: one shuffle in all.
    """
    spark = pages.sparkSession
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:
        parts = spark.sparkContext.defaultParallelism
    return pages.repartition(parts, "capture_id").dropDuplicates(["capture_id"])


def is_ok(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def usable(
    captures: DataFrame,
    source: str | None = None,
    content_prefix: str | None = None,
    distinct: Callable[[DataFrame], DataFrame] = distinct_captures,
) -> DataFrame:
    """Distinct 2xx captures, optionally of one source and one content type prefix."""
    df = captures
    if source is not None:
        df = df.filter(F.col("source") == source)
    df = df.filter(F.col("status").between(200, 299))
    if content_prefix is not None:
        df = df.filter(F.lower(F.col("content_type")).startswith(content_prefix))
    return distinct(df)


def read_captures(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Each attempt once, with ``ok``, ``at_start_url`` and the kind of body it carries."""
    starts = broadcast_if_small(sources.select("source", F.col("start_url").alias("_start")))
    ct = F.lower(F.col("content_type"))
    ok = is_ok(F.col("status"))
    body_kind = (
        F.when(ok & F.coalesce(ct.startswith("application/json"), F.lit(False)), F.lit("json"))
        .when(ok & F.coalesce(ct.startswith("text/html"), F.lit(False)), F.lit("html"))
        .when(F.col("body").isNull(), F.lit("none"))
        .otherwise(F.lit("other"))
    )
    return (
        distinct_captures(captures)
        .join(starts, "source", "left")
        .select(
            "capture_id",
            "source",
            "run_id",
            "url",
            "final_url",
            "fetched_at",
            "attempt",
            "status",
            ok.alias("ok"),
            F.coalesce(F.col("url") == F.col("_start"), F.lit(False)).alias("at_start_url"),
            body_kind.alias("body_kind"),
        )
    )


def unreadable_reason(body: Column, content_type: Column) -> Column:
    """Why a page can't be read: empty_body, invalid_json or no_html; null for a readable page.

    JSON must be exactly one value.  Any other page needs one start tag outside comments and
    declarations; broken markup around it does no harm.
    """
    is_json = F.coalesce(F.lower(content_type).startswith("application/json"), F.lit(False))
    markup = F.regexp_replace(body, r"(?s)<!--.*?-->|<![^>]*>", "")
    return (
        F.when(~F.coalesce(body.rlike(WS.replace("[", "[^", 1)), F.lit(False)), F.lit("empty_body"))
        .when(is_json & parse_json(body).isNull(), F.lit("invalid_json"))
        .when(~is_json & ~markup.rlike("<[A-Za-z][^>]*>"), F.lit("no_html"))
    )


def page_rejects(captures: DataFrame) -> DataFrame:
    """Distinct 2xx pages that can't be read, with final URL, stage and reason."""
    pages = captures.filter(is_ok(F.col("status"))).select(
        "capture_id",
        "source",
        "run_id",
        F.col("final_url").alias("url"),
        F.lit("parse").alias("stage"),
        unreadable_reason(F.col("body"), F.col("content_type")).alias("reason"),
    )
    return distinct_captures(pages.filter(F.col("reason").isNotNull()))


def fetch_errors(captures: DataFrame) -> DataFrame:
    """Failed attempts per source and run by kind (blocked, http_error, exception) and detail."""
    status = F.col("status")
    kind = (
        F.when(status.isNull(), F.lit("exception"))
        .when(status == 403, F.lit("blocked"))
        .when(status >= 400, F.lit("http_error"))
    )
    detail = F.when(status.isNull(), F.coalesce(F.col("error"), F.lit(""))).otherwise(
        status.cast("string")
    )
    return (
        distinct_captures(captures.select("capture_id", "source", "run_id", "status", "error"))
        .select("source", "run_id", kind.alias("kind"), detail.alias("detail"))
        .filter(F.col("kind").isNotNull())
        .groupBy("source", "run_id", "kind", "detail")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fetch_outcomes(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Each requested URL of a run classed by its last attempt: ok, retryable, exhausted or failed.

    The last attempt is a ``max`` over a struct, an algebraic aggregate, so even a URL fetched
    thousands of times is combined map-side before the shuffle.
    """
    last = F.max(F.struct("attempt", "fetched_at", "capture_id", "status"))
    per_url = (
        distinct_captures(
            captures.select("capture_id", "source", "run_id", "url", "attempt", "fetched_at", "status")
        )
        .groupBy("source", "run_id", "url")
        .agg(F.count(F.lit(1)).alias("attempts"), last.alias("_last"))
    )
    limits = broadcast_if_small(sources.select("source", "max_retries"))
    status = F.col("_last.status")
    retryable = status.isNull() | status.isin(RETRYABLE_STATUSES)
    outcome = (
        F.when(is_ok(status), F.lit("ok"))
        .when(retryable & (F.col("_last.attempt") <= F.col("max_retries")), F.lit("retryable"))
        .when(retryable, F.lit("exhausted"))
        .otherwise(F.lit("failed"))
    )
    return per_url.join(limits, "source", "left").select(
        "source",
        "run_id",
        "url",
        "attempts",
        status.alias("last_status"),
        outcome.alias("outcome"),
    )
