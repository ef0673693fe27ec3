"""Jobs over raw item records: validation, rejects, flattened stock lines, exports and reports.

Each job takes the Spark session and the folder that holds the input tables and returns a
DataFrame.  Jobs that also produce tables (catalog, rejects, exports) write them under the
session's output folder (see :mod:`shelfline.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import coverage, prices, reports
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.validate import (
    CATALOG_FIELDS,
    RAW_LINEAGE,
    accepted,
    check_items,
    rejected,
    stock_lines,
)
from shelfline.session import fresh_dir
from shelfline.sinks import exports
from shelfline.sinks.tables import read_partitioned, write_partitioned
from shelfline.sources.tables import read_raw_items, read_sources, read_table

CATALOG_SCHEMA = (
    "item_seq BIGINT, category STRING, product_code STRING, name STRING, "
    "stocks ARRAY<STRUCT<stock: STRING, quantity: BIGINT, price: DOUBLE>>, unit ARRAY<STRING>, "
    "unit_is_list BOOLEAN, currency STRING, weight STRING, length STRING, width STRING, "
    "height STRING, url STRING, source STRING, run_id STRING"
)
REJECTS_SCHEMA = (
    "item_seq BIGINT, stage STRING, reason STRING, payload STRING, source STRING, run_id STRING"
)
REJECT_COLUMNS = ["item_seq", "source", "run_id", "stage", "reason", "payload"]


def checked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw item with its validation outcome (``reason`` null when accepted)."""
    raw = read_raw_items(spark, root)
    return check_items(raw.select(*RAW_LINEAGE, "item"))


def catalog_items(spark: SparkSession, root: str) -> DataFrame:
    """Accepted raw items as catalog rows with lineage."""
    return accepted(checked_items(spark, root), RAW_LINEAGE)


def validate_raw_items(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw items; write the catalog and the rejects partitioned by source and run.

    Validation runs once: its result is persisted while the two tables are written from it.
    Returns the catalog as written.
    """
    checked = checked_items(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    out = fresh_dir(spark, "validate_raw_items")
    try:
        write_partitioned(accepted(checked, RAW_LINEAGE), f"{out}/catalog")
        write_partitioned(rejected(checked, RAW_LINEAGE), f"{out}/rejects")
    finally:
        checked.unpersist()
    return read_partitioned(
        spark, f"{out}/catalog", CATALOG_SCHEMA, [*RAW_LINEAGE, *CATALOG_FIELDS]
    )


def raw_item_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Refused raw items with the first rule each breaks, written partitioned by source and run."""
    out = fresh_dir(spark, "raw_item_rejects")
    write_partitioned(rejected(checked_items(spark, root), RAW_LINEAGE), out)
    return read_partitioned(spark, out, REJECTS_SCHEMA, REJECT_COLUMNS)


def catalog_stock_lines(spark: SparkSession, root: str) -> DataFrame:
    """The flattened catalog: one row per warehouse entry of each accepted item."""
    return stock_lines(catalog_items(spark, root), RAW_LINEAGE)


def rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected items per source, run and reason, with their share of the run's items."""
    return reports.rejects_report(checked_items(spark, root).select("source", "run_id", "reason"))


def price_quality(spark: SparkSession, root: str) -> DataFrame:
    """Price texts of raw items with both price readings and a status that explains a 0.0."""
    return reports.price_quality(read_raw_items(spark, root))


def absolute_item_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted item's URL made absolute under its source's domain."""
    return reports.absolute_item_urls(catalog_items(spark, root), read_sources(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source and run: time span and counts of captures, links, items, accepted, entries, rejects."""
    return reports.run_summary(
        read_table(spark, root, "captures"),
        read_table(spark, root, "links"),
        checked_items(spark, root).select("source", "run_id", "reason", "stocks"),
    )


def _catalog_of_kind(spark: SparkSession, root: str, compact: bool) -> DataFrame:
    flags = broadcast_if_small(
        read_sources(spark, root).filter(F.col("compact_export") == F.lit(compact)).select("source")
    )
    return catalog_items(spark, root).join(flags, "source", "left_semi")


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Full-export sources' catalog as semicolon CSV, one folder per source and run; lines read back."""
    out = fresh_dir(spark, "export_csv")
    exports.write_csv(_catalog_of_kind(spark, root, False), out, compact=False)
    return exports.read_csv(spark, out, compact=False)


def export_csv_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact-export sources' catalog as seven-column CSV; lines read back."""
    out = fresh_dir(spark, "export_csv_compact")
    exports.write_csv(_catalog_of_kind(spark, root, True), out, compact=True)
    return exports.read_csv(spark, out, compact=True)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Full-export sources' catalog as JSON Lines with eleven ordered keys; lines parsed back."""
    out = fresh_dir(spark, "export_json")
    exports.write_json(_catalog_of_kind(spark, root, False), out, compact=False)
    return exports.read_json(spark, out, compact=False)


def export_json_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact-export sources' catalog as JSON Lines with seven keys; lines parsed back."""
    out = fresh_dir(spark, "export_json_compact")
    exports.write_json(_catalog_of_kind(spark, root, True), out, compact=True)
    return exports.read_json(spark, out, compact=True)


def write_run_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every source's exports per run in CSV and JSON; one row per folder with its line count."""
    out = fresh_dir(spark, "write_run_outputs")
    return exports.write_run(spark, catalog_items(spark, root), read_sources(spark, root), out)


def supplier_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The cheapest and the dearest supplier per product name, unit and currency, at last known prices."""
    return prices.supplier_price_comparison(catalog_stock_lines(spark, root))


def supplier_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier's price level per run, from the products priced both in it and in the run before."""
    return prices.supplier_price_index(catalog_items(spark, root).withColumn("unit", F.array_join("unit", "; ")))


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of items with a value, per source, run and field, beside the run before."""
    return coverage.field_coverage(read_raw_items(spark, root))
