"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all rows that the one before it kept, and returns a
table that is written before the next stage reads it.  All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.line_dedup import deduplicate_lines
from shelfline.llm.mixing import repeat_to_targets
from shelfline.llm.ngram_join import one_per_component
from shelfline.llm.packing import pack_documents
from shelfline.llm.quality import keep_good
from shelfline.llm.queries import tokenizer_file
from shelfline.llm.tables import read_corpus_table, staged


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, doesn't reject."""
    return keep_good(docs, read_corpus_table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document, or line, has; gone if that leaves nothing."""
    left = deduplicate_lines(docs).where(F.expr("lines_dropped = 0") | F.col("text").rlike(r"\S"))
    length = {"n_chars": F.length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    return left.withColumns(length).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_component(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in as many copies as the target weights of their sources ask for."""
    return repeat_to_targets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 1024."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", quality),
    ("line_dedup", lines),
    ("near_duplicates", near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the places of the packed documents."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
