"""Reading tables: small single-split inputs are spread over the cores, large ones are left alone."""

from __future__ import annotations

import tempfile

from shelfline.sources.tables import spread


def test_spread_only_when_fewer_splits_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(0, 1000, numPartitions=1).write.parquet(f"{root}/one")
    spark.range(0, 1000, numPartitions=cores * 2).write.parquet(f"{root}/many")

    one = spark.read.parquet(f"{root}/one")
    spread_one = spread(one)
    assert spread_one.rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread_one.collect()) == list(range(1000))

    many = spark.read.parquet(f"{root}/many")
    assert spread(many) is many
