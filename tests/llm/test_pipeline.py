"""The stages of the corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.staged(stage(spark, docs, folder), f"test-{name}")
        assert 0 < out.count() and (name == "packing" or out.columns == documents.columns)
        if name in ("quality", "line_dedup", "near_duplicates"):
            assert out.count() <= docs.count()
        docs = out
