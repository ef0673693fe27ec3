"""The corpus jobs over a folder of tables, one function of (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    byte_pairs,
    fingerprints,
    html_text,
    importance,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    near_vectors,
    ngram_join,
    packing,
)
from shelfline.llm import quality as quality_model
from shelfline.llm.tables import read_corpus_table

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return html_text.extract_text(read_corpus_table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    return license_scan.scan_licenses(read_corpus_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    found = language_id.document_languages(read_corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(read_corpus_table(spark, folder, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_sources(read_corpus_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.fingerprint_documents(read_corpus_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return near_vectors.near_duplicates(read_corpus_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    found = ngram_join.near_duplicate_documents(read_corpus_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    documents = read_corpus_table(spark, folder, "documents")
    return line_dedup.deduplicate_lines(documents.select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    documents, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    return quality_model.document_quality(documents, labels)


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    documents, benchmark = (read_corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    return importance.draw_like_target(documents, benchmark)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids, and of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, ranks), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
