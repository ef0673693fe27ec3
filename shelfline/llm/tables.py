"""Reading and staging of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import fresh_dir


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that every executor reaches, whichever executors are lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(documents: DataFrame) -> DataFrame:
    """(key, row): each row whole, beside a key made of its doc_id and text.

    Rows stay apart from any column added later, whatever their columns are called.  Only repeats of
    the same id and text share a key.
    """
    return documents.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
