"""Document quality by hierarchical empirical Bayes.

A classifier gives each document evidence from its own text.  A document also belongs to a site and to
a section of it, and those have their own share of good documents.  Each share is estimated from all
of the site's documents and drawn toward the share of the level above, the more so the fewer documents
there are; how strongly, is estimated from how much the sites differ.  The section's share then takes
the place of the overall one as the document's prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import keyed, staged
from shelfline.llm.text_arrays import lower_ascii, span_hashes, spans, text_slices, utf8_column
from shelfline.operators.joins import broadcast_if_small

# The classifier is fitted on at most this many labelled documents, chosen by a hash of their id.
SAMPLE = 20_000
# A word marks abuse if it is in this share of the sample's toxic documents and nearly only there.
MARKED_SHARE, MARKED_PURITY = 0.01, 0.98
MARKS_MOST = 10_000
# A document is rejected if it is good with less than this probability.
KEEP_FROM = 0.5
# Keys up to this many rows (16 bytes each) are sent to all tasks, more are joined by a shuffle.
KEYS_MOST = 1_000_000
_EDGE = 1e-6


class Classifier(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    marks: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.center) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(expand(x) @ self.weights, -30, 30)))


def expand(x: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(x), 1)), x, x * x])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length and row of each run of letters (A-Z in lower case, any non-ASCII character)."""
    data = lower_ascii(data)
    starts, ends, rows = spans(((data >= 97) & (data <= 122)) | (data >= 128), offsets)
    return span_hashes(data, starts, ends), ends - starts, rows


def text_features(column: pa.Array, marks: np.ndarray) -> np.ndarray:
    """One row of features per text: shares of kinds of characters, words and their variety, marked words."""
    out = []
    for low, high, data, offsets in text_slices(*utf8_column(column)):
        n = high - low
        size = np.maximum(np.diff(offsets), 1)
        row = np.repeat(np.arange(n), np.diff(offsets))
        folded = data | 32
        letter = ((folded >= 97) & (folded <= 122)) | (data >= 128)
        upper = (data >= 65) & (data <= 90)
        digit = (data >= 48) & (data <= 57)
        blank = (data <= 32)
        stop = (data == 46) | (data == 44)
        share = [np.bincount(row[kind], minlength=n) / size for kind in (upper, digit, ~(letter | digit | blank | stop), stop, data == 10)]
        hashes, lengths, rows = word_hashes(data, offsets)
        words = np.maximum(np.bincount(rows, minlength=n), 1)
        cuts = np.searchsorted(rows, np.arange(n + 1))
        kinds = np.array([len(np.unique(hashes[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)])
        # Variety expected of a text grows slower than its length.
        variety = np.log1p(kinds) / np.log1p(words)
        marked = np.bincount(rows[np.isin(hashes, marks)], minlength=n) > 0
        out.append(np.stack([*share, np.bincount(rows, lengths, minlength=n) / words, variety, np.log1p(words), marked], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 9))


def fit(features: np.ndarray, good: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps: center, scale and weights."""
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = expand(np.clip((features - center) / scale, -8, 8))
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return center, scale, weights


def _sample_rows(marks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column("text"), marks)
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(list(features), pa.list_(pa.float64()))], ["good", "features"])

    return run


def _toxic_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for low, _, data, offsets in text_slices(*utf8_column(batch.column("text"))):
            hashes, _, rows = word_hashes(data, offsets)
            pairs = np.unique(np.stack([hashes, rows.astype(np.uint64)]), axis=1) if len(rows) else np.zeros((2, 0), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[0].view(np.int64)), pa.array(toxic[low + pairs[1].astype(np.int64)])], ["word", "toxic"]
            )


def train(documents: DataFrame, labels: DataFrame) -> Classifier | None:
    """Learn good documents (quality 1 and not toxic) from ``labels`` (doc_id, quality, toxic).

    None if the labelled sample lacks one of the two kinds: there is then nothing to tell apart.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).cast("bigint").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )
    sample = staged(
        documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
        .select("text", "toxic", (F.expr("quality = 1 AND toxic = 0").cast("double")).alias("good")),
        "quality-sample",
    )
    toxic = sample.agg(F.sum("toxic")).first()[0] or 0
    words = sample.select("text", "toxic").mapInArrow(_toxic_words, "word bigint, toxic bigint")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    marked = counts.where((F.col("toxic") >= max(5, MARKED_SHARE * toxic)) & (F.col("toxic") >= MARKED_PURITY * F.col("n")))
    marks = marked.orderBy(F.desc("toxic"), "word").limit(MARKS_MOST).select("word").toArrow().column("word").to_numpy().view(np.uint64)
    rows = sample.select("text", "good").mapInArrow(_sample_rows(marks), "good double, features array<double>").toArrow()
    good = rows.column("good").to_numpy()
    if not 0 < good.sum() < len(good):
        return None
    return Classifier(*fit(np.stack(rows.column("features").to_numpy()), good), marks)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def shrunk_shares(scores: DataFrame, levels: Sequence[str]) -> DataFrame:
    """For every group of the last level its share of good documents, shrunk level by level.

    ``scores`` has evidence and the level columns.  With n documents of mean m, and a share p above,
    the group's share is (n*m + k*p) / (n + k).  The strength k compares the groups' spread around p
    with the spread that their documents alone would cause.  A row per group is all that is joined.
    """
    spread = F.sum(F.col("evidence") * F.col("evidence")).alias("squares")
    groups = staged(
        scores.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("evidence").alias("total"), spread), "quality-groups"
    )
    overall = F.sum("total") / F.sum("n")
    above = groups.agg(F.least(F.greatest(overall, F.lit(_EDGE)), F.lit(1 - _EDGE)).alias("share"))
    for depth in range(1, len(levels) + 1):
        own = [F.col(name) for name in levels[:depth]]
        at = groups.groupBy(*own).agg(*(F.sum(name).alias(name) for name in ("n", "total", "squares")))
        if depth == 1:
            at = at.withColumn("share", F.lit(above.first()[0]))
        else:
            matched = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in levels[: depth - 1]]
            at = at.alias("a").join(above.alias("b"), matched).select("a.*", "b.share")
        noise = F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("n")) / F.greatest(F.sum("n") - F.count("*"), F.lit(1))
        off = F.col("total") / F.col("n") - F.col("share")
        between = F.sum(F.col("n") * off * off) / F.sum("n")
        mean_size = F.sum("n") / F.count("*")
        figures = at.agg(noise.alias("noise"), (between - noise / mean_size).alias("between")).first()
        noise, between = figures["noise"] or 0.0, figures["between"] or 0.0
        strength = min(max(noise / between, 1.0), 1e6) if between > 0 else 1e6
        share = (F.col("total") + strength * F.col("share")) / (F.col("n") + strength)
        above = at.select(*own, F.least(F.greatest(share, F.lit(_EDGE)), F.lit(1 - _EDGE)).alias("share"))
    return staged(above, "quality-shares")


def document_quality(documents: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), also: Sequence[str] = ()) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text, the level columns).

    ``levels`` name a site and its sections from the outside in; null is a group like any other.
    Returns doc_id, the level columns, evidence (from the text alone), prior (the section's share of
    good documents), quality (both together, from 0 to 1), kept, and the columns in ``also``.  A text
    that is null or without letters has no evidence for it (0) and is rejected.  Without labels of
    both kinds the classifier is silent, and all other documents are kept.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))
    names = ["doc_id", *levels, *also]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classifier = model.value
            features = text_features(batch.column("text"), classifier.marks if classifier else np.zeros(0, np.uint64))
            evidence = classifier.probability(features) if classifier else np.ones(len(features))
            evidence = np.where(features[:, 5] > 0, np.clip(evidence, _EDGE, 1 - _EDGE), 0.0)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(evidence)], [*names, "evidence"])

    rows = documents.select(*names, "text")
    schema = rows.drop("text").withColumn("evidence", F.lit(0.0)).schema
    scores = staged(rows.mapInArrow(score, schema), "quality-scores")
    shares = shrunk_shares(scores, levels)
    everyone = scores.agg(F.avg("evidence")).first()[0]
    usual = min(max(everyone if everyone is not None else 0.5, _EDGE), 1 - _EDGE)
    same = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in levels]
    odds = _logit(F.col("evidence")) + _logit(F.col("prior")) - float(np.log(usual / (1 - usual)))
    quality = F.when(F.col("evidence") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return (
        scores.alias("a").join(broadcast_if_small(shares).alias("b"), same)
        .select("a.*", F.col("b.share").alias("prior"))
        .select("doc_id", *levels, "evidence", "prior", quality.alias("quality"), (quality >= KEEP_FROM).alias("kept"), *also)
    )


def keep_good(documents: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang")) -> DataFrame:
    """``documents`` (doc_id, text, the level columns and any others) without those of low quality."""
    rows = keyed(documents)
    texts = rows.select("key", *(F.col("row")[name].alias(name) for name in ("doc_id", "text", *levels)))
    rejected = document_quality(texts, labels, levels, also=["key"]).where("NOT kept").select("key").distinct()
    return rows.join(broadcast_if_small(rejected, KEYS_MOST), "key", "left_anti").select("row.*")
