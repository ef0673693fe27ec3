"""Session-level helpers: the shared work folder and sensible defaults.

Jobs that write intermediate tables or checkpoint an iterative plan need a folder every
executor can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; this
module only reads it.  Tests and local runs set it themselves before calling a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or an error that says how to set one."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running this job"
        )
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``spark.shelfline.output.dir`` or the checkpoint folder."""
    root = spark.conf.get("spark.shelfline.output.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/shelfline-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the output root for one run of one job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
