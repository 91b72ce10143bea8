"""Bounded samples of labelled rows, for models that are fitted on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, most: int, *within: str) -> DataFrame:
    """At most ``most`` different ids in ``doc_id``, for each value of the columns ``within``.

    The ids fall into ``most`` buckets by a hash, and each bucket gives one. The sample
    is the same for the same rows, and no group of rows is gathered to draw it.
    """
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(most)).alias("bucket")
    return rows.groupBy(*within, bucket).agg(F.min("doc_id").alias("doc_id")).drop("bucket")
