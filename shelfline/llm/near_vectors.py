"""Near-duplicate vectors by iterative quantisation (ITQ) and multi-index Hamming tables.

A rotation learned on a bounded sample turns vectors into balanced binary codes whose bits agree
almost as often as the vectors do.  Each table looks at other bits of the code; vectors that agree in
all bits of some table are compared by their original values, so no link below the threshold is kept.

The bits of a table grow with the logarithm of the number of vectors, which keeps its buckets small.
The number of tables follows from how often vectors at the threshold share a bucket, measured on
pairs made from the sample, which differ in the directions in which the sample varies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.llm.components import connected_components
from shelfline.llm.groups import in_tasks, linked_items
from shelfline.llm.tables import staged

# Vectors that the rotations are learned from, and the vectors wanted in a bucket on average.
SAMPLE = 20_000
BUCKET = 512
RECALL = 0.995


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A projection (dimensions x bits) whose signs are balanced codes, by ITQ from a random start."""
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    directions = directions[:, ::-1][:, :64]
    projected = vectors @ directions
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((directions.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return directions @ rotation


class HammingTables:
    """For each table a projection whose signs give the bucket."""

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, recall: float = RECALL) -> None:
        bits = min(max(round(math.log2(max(rows, 1) / BUCKET)), 4), sample.shape[1], 30)
        chance = np.random.default_rng(11)
        # Vectors differ most where they vary most, and codes see only those directions.  A little even
        # noise is left for samples that vary in too few of them.
        spread, directions = np.linalg.eigh(sample.T @ sample / len(sample))
        noise = chance.standard_normal(sample.shape) * np.sqrt(np.maximum(spread, 0) + 1e-6) @ directions.T
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.linalg.norm(noise, axis=1, keepdims=True)
        near = threshold * sample + math.sqrt(1 - threshold**2) * noise
        missed, self.tables = np.ones(len(sample)), []
        # Pairs at the threshold itself are the hardest ones, so real pairs are found more often.
        while missed.mean() > 1 - recall:
            projection = learn_rotation(sample, len(self.tables))
            order = chance.permutation(projection.shape[1])
            for low in range(0, len(order) - bits + 1, bits):
                table = projection[:, order[low : low + bits]]
                self.tables.append(table)
                missed *= ((sample @ table >= 0) != (near @ table >= 0)).any(axis=1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        weights = [1 << np.arange(table.shape[1]) for table in self.tables]
        return np.stack([(vectors @ t >= 0) @ w for t, w in zip(self.tables, weights, strict=True)], axis=1)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors of ``vectors`` (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns one row per distinct (vec_id, embedding): vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links), kept (whether it is the vector's own id).
    Vectors that are null, zero, of an unusual length, or hold null or non-finite values link with
    nothing.  Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).distinct()
    value = F.col("embedding")
    square = F.aggregate(value, F.lit(0.0), lambda total, x: total + x * x)
    valid = F.coalesce((square > 0) & (square < math.inf) & ~F.isnan(square), F.lit(False))
    rows = staged(rows.withColumn("valid", valid), "vector-rows")
    usual = rows.where("valid").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = rows.where(F.col("valid") & (F.size("embedding") == (usual["n"] if usual else 0)) & F.col("vec_id").isNotNull())
    classes = staged(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes"
    )
    sample = classes.select("embedding").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow().column("embedding")
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not len(sample):
        return alone.withColumn("kept", F.lit(True))
    tables = rows.sparkSession.sparkContext.broadcast(HammingTables(_unit(sample), classes.count(), threshold))

    def encode(batches):
        for batch in batches:
            codes = tables.value.buckets(_unit(batch.column("embedding"))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(codes), pa.list_(pa.int32()))], [*batch.schema.names, "codes"]
            )

    schema = T.StructType([*classes.schema.fields, T.StructField("codes", T.ArrayType(T.IntegerType()))])
    coded = staged(classes.mapInArrow(encode, schema), "vector-codes")
    placed = coded.select("id", F.posexplode("codes").alias("table", "bucket")).select(
        F.expr("shiftleft(bigint(table), 32) + bucket").alias("hub"), "id", F.lit(usual["n"]).cast("bigint").alias("weight")
    )

    def compare(group: pa.Table) -> np.ndarray:
        units = _unit(group.column("embedding"))
        linked = units @ units.T >= threshold
        codes = np.stack(group.column("codes").to_numpy())
        for earlier in range(group.column("hub")[0].as_py() >> 32):
            linked &= codes[:, earlier][:, None] != codes[:, earlier][None, :]
        return linked

    links = staged(linked_items(in_tasks(placed).join(coded, "id"), compare, "copies"), "vector-links")
    roots = connected_components(links.select(F.col("id").alias("node"), "near"))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("others"))
    found = (
        classes.join(counts, "id", "left")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "embedding",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    linked = usable.join(found, "embedding").select("vec_id", "n_links", "component_id")
    rest = rows.exceptAll(usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
