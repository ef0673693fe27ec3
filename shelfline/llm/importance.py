"""Draw the documents that look most like a target text collection, by importance resampling.

Texts become bags of hashed word runs.  A bucket's gain is the logarithm of its share among the target
texts over its share among the documents, and a document's weight is the sum of its buckets' gains.
With random noise of the right kind added to the weights, the highest scores are a sample drawn without
replacement in proportion to the weights' exponentials.

Words come from a pre-tokenizer that needs no training: a split by a pattern, which gives each word
with its offsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from shelfline.llm.places import numbered
from shelfline.llm.tables import staged

# ASCII letters and digits and all other non-ASCII characters; what stands between words is removed.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 1


def _runs(text: str, spans: list[tuple[int, int]], longest: int) -> Iterator[str]:
    """Every run of one to ``longest`` consecutive words, joined by one blank."""
    words = [text[start:end] for start, end in spans]
    yield from words
    for size in range(2, longest + 1):
        for first in range(len(words) - size + 1):
            yield " ".join(words[first : first + size])


def hashed_runs(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``texts`` (text and any other columns) with n_words and the bucket of every word run, in place of text.

    A-Z count as lower case.  A null text has no words.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
        bucket = lru_cache(1 << 18)(lambda run: crc32(run.encode()) % buckets)
        for batch in batches:
            sizes, found = [], []
            for value in batch.column("text"):
                text = (value.as_py() or "").encode().lower().decode()
                spans = [span for _, span in words.pre_tokenize_str(text)]
                sizes.append(len(spans))
                found.append(np.fromiter(map(bucket, _runs(text, spans, longest)), np.int32))
            kept = [name for name in batch.schema.names if name != "text"]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = pa.array(np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), flat)],
                [*kept, "n_words", "buckets"],
            )

    kept = texts.drop("text")
    schema = kept.withColumns({"n_words": F.lit(0).cast("bigint"), "buckets": F.array().cast("array<int>")}).schema
    return texts.select("text", *kept.columns).mapInArrow(split, schema)


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its smoothed share in ``target`` over that in ``documents``."""

    def histogram(hashed: DataFrame) -> np.ndarray:
        counts = np.zeros(buckets, np.int64)
        rows = hashed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toArrow()
        counts[rows.column("bucket").to_numpy()] = rows.column("count").to_numpy()
        return counts

    own, wanted = histogram(documents).tolist(), histogram(target).tolist()
    all_own, all_wanted = sum(own) + buckets, sum(wanted) + buckets
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted))) for s, t in zip(own, wanted, strict=True)], np.int64
    )


def summed_gains(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``hashed`` with n_features and weight, the sum of its buckets' gains, in place of the buckets."""
    shared = hashed.sparkSession.sparkContext.broadcast(gains)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("buckets")
            ends = column.offsets.to_numpy().astype(np.int64) - column.offsets[0].as_py()
            sums = np.concatenate([[0], np.cumsum(shared.value[column.flatten().to_numpy()])]).astype(np.int64)
            kept = [name for name in batch.schema.names if name != "buckets"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))], [*kept, "n_features", "weight"]
            )

    kept = hashed.drop("buckets")
    zero = F.lit(0).cast("bigint")
    return hashed.mapInArrow(add, kept.withColumns({"n_features": zero, "weight": zero}).schema)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the seed and the id: the same in every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the ``documents`` (doc_id, text) with at least ``least_words`` words, in the likeness of ``target`` (text).

    Returns one row per row of ``documents``: doc_id, n_words, n_features, weight, score, rank (from 1
    in order of score, equal scores by doc_id; null if not drawn).  Null and empty texts have no
    features and weight 0.  Repeated rows take part each for itself.  Without documents the result is
    empty; without target texts all gains come from the documents alone.  Other columns are ignored.
    """
    hashed = staged(hashed_runs(documents.select(F.col("doc_id").cast("bigint"), "text")), "importance-buckets")
    gains = bucket_gains(hashed, hashed_runs(target.select("text")))
    scored = staged(summed_gains(hashed, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    placed = numbered(scored.where(long_enough), "rank", F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint").alias("rank")
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return placed.select(*columns, rank).union(scored.where(~long_enough).select(*columns, F.lit(None).cast("bigint")))
