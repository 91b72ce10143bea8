"""Locations for intermediate tables that cut lineage in iterative jobs.

Intermediate tables go under the shared folder the session names in
``spark.checkpoint.dir``, so they survive the loss of an executor and any executor can
read them. Each call returns a fresh subfolder; nothing here deletes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "iterative jobs write their intermediate tables there"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one intermediate table of this run."""
    return f"{checkpoint_root(spark)}/shelfcast/{uuid.uuid4().hex}/{name}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint folder and return the read-back table.

    Used where a result feeds both a check and a write, so it is computed only once and
    its lineage is cut before the write starts.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
