"""Catalog exports: semicolon CSV and JSON Lines, full (eleven fields) or compact (seven).

Every export is written with ``partitionBy('source', 'run_id')``, so each run of each source
gets its own folder, and with dynamic partition overwrite, so rewriting some runs never touches
the folders of others.  Spark's commit protocol stages files and moves whole partitions at job
commit, so a failed job leaves no half-written folder behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.validate import MAIN_STOCK

FULL_COLUMNS = [
    "category",
    "product_code",
    "name",
    "stocks",
    "unit",
    "currency",
    "weight",
    "length",
    "width",
    "height",
    "url",
]
COMPACT_COLUMNS = ["category", "product_code", "name", "stocks", "unit", "currency", "url"]
RUN_KEYS = ["source", "run_id"]

_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}
_JSON_OPTIONS = {"ignoreNullFields": "false"}
_STOCKS_SCHEMA = "array<struct<stock:string,quantity:bigint,price:double>>"


def columns_for(compact: bool) -> list[str]:
    return COMPACT_COLUMNS if compact else FULL_COLUMNS


def stocks_cell(stocks: Column, compact: bool) -> Column:
    """Stocks as JSON text; the full export shows an empty list as one zero main-warehouse entry."""
    text = F.to_json(stocks, _JSON_OPTIONS)
    if compact:
        return text
    placeholder = F.lit(f'[{{"stock":"{MAIN_STOCK}","quantity":0,"price":0.0}}]')
    return F.when(F.size(stocks) == 0, placeholder).otherwise(text)


def csv_rows(catalog: DataFrame, compact: bool, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """The CSV cells of each catalog row (strings only), with the partition keys last."""
    cells = []
    for c in columns_for(compact):
        if c == "stocks":
            cells.append(stocks_cell(F.col("stocks"), compact).alias("stocks"))
        elif c == "unit":
            cells.append(F.array_join("unit", "; ").alias("unit"))
        else:
            cells.append(F.col(c))
    return catalog.select(*cells, *RUN_KEYS, *extra_keys)


def json_line(compact: bool) -> Column:
    """One JSON object per item, keys in export order, nulls written, ``unit`` a string or a list."""
    unit = F.when(F.col("unit_is_list"), F.col("unit").cast("variant")).otherwise(
        F.col("unit")[0].cast("variant")
    )
    fields = [unit.alias("unit") if c == "unit" else F.col(c) for c in columns_for(compact)]
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def write_csv(catalog: DataFrame, path: str, compact: bool = False, extra_keys: tuple[str, ...] = ()) -> None:
    """Write the catalog as semicolon CSV, one folder per source and run, a header in every file.

    Rows are rebalanced by the folder keys first, so files are sized by bytes rather than one
    per task and folder (see :func:`shelfline.sinks.tables.write_partitioned`).

    ``extra_keys`` adds deeper partition levels (a stream adds its batch id, so that replaying a
    batch replaces exactly the folders that batch wrote).
    """
    (
        csv_rows(catalog, compact, extra_keys)
        .hint("rebalance", *RUN_KEYS, *extra_keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .partitionBy(*RUN_KEYS, *extra_keys)
        .csv(path)
    )


def write_json(catalog: DataFrame, path: str, compact: bool = False, extra_keys: tuple[str, ...] = ()) -> None:
    """Write the catalog as JSON Lines (UTF-8, LF), one folder per source and run."""
    (
        catalog.select(json_line(compact).alias("value"), *RUN_KEYS, *extra_keys)
        .hint("rebalance", *RUN_KEYS, *extra_keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(*RUN_KEYS, *extra_keys)
        .text(path)
    )


def read_csv(spark: SparkSession, path: str, compact: bool = False) -> DataFrame:
    """Data lines of a CSV export read back as strings (an empty cell as ''), with run keys."""
    cols = columns_for(compact)
    schema = ", ".join(f"`{c}` STRING" for c in cols + RUN_KEYS)
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("basePath", path)
        .csv(path)
    )
    return df.select(*RUN_KEYS, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])


def read_json(spark: SparkSession, path: str, compact: bool = False) -> DataFrame:
    """Lines of a JSON export parsed back; ``unit_json`` is the unit re-serialized as JSON text."""
    lines = spark.read.schema("value STRING, source STRING, run_id STRING").option(
        "basePath", path
    ).text(path)
    v = F.parse_json(F.col("value"))
    out = []
    for c in columns_for(compact):
        if c == "stocks":
            out.append(F.variant_get(v, "$.stocks", _STOCKS_SCHEMA).alias("stocks"))
        elif c == "unit":
            out.append(F.to_json(F.variant_get(v, "$.unit", "variant")).alias("unit_json"))
        else:
            out.append(F.variant_get(v, f"$.{c}", "string").alias(c))
    return lines.select(*RUN_KEYS, *out)


def count_lines(df: DataFrame, fmt: str) -> DataFrame:
    return df.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("rows")).select(
        *RUN_KEYS, F.lit(fmt).alias("format"), "rows"
    )


def write_run(
    spark: SparkSession,
    catalog: DataFrame,
    sources: DataFrame,
    root: str,
    formats: tuple[str, ...] = ("csv", "json"),
    runs: DataFrame | None = None,
) -> DataFrame:
    """Export each source's catalog per run, in every format, full or compact by source.

    ``runs`` (columns ``source``, ``run_id``) limits the runs written; other runs' folders under
    ``root`` stay as they are, and every run written replaces its folder.  Returns one row per
    folder written with the number of data lines in it.
    """
    flags = sources.select("source", "compact_export")
    items = catalog.join(broadcast_if_small(flags), "source", "inner")
    if runs is not None:
        items = items.join(runs.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_semi")
    for fmt in formats:
        if fmt not in ("csv", "json"):
            raise ValueError(f"unknown export format {fmt!r}")
    items = items.persist()
    keys = items.select(*RUN_KEYS).distinct().persist()
    try:
        keys.count()
        for fmt in formats:
            path = f"{root.rstrip('/')}/{fmt}"
            for compact in (False, True):
                part = items.filter(F.col("compact_export") == F.lit(compact))
                if fmt == "csv":
                    write_csv(part, path, compact)
                else:
                    write_json(part, path, compact)
    finally:
        items.unpersist()
    counts = []
    for fmt in formats:
        path = f"{root.rstrip('/')}/{fmt}"
        if fmt == "csv":
            lines = read_csv(spark, path, compact=True).select(*RUN_KEYS)
        else:
            lines = spark.read.schema("value STRING, source STRING, run_id STRING").option(
                "basePath", path
            ).text(path)
        counts.append(count_lines(lines, fmt).join(broadcast_if_small(keys), RUN_KEYS, "left_semi"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
