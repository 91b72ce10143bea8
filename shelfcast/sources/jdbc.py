"""Replace-all write of a DataFrame into a relational table over JDBC.

This is the classic replace-all report sink: every earlier row is removed and the new
rows are inserted in batches. Spark's JDBC writer does it with ``truncate`` (the table and
its grants are kept) and ``batchsize``. The caller names the mode on purpose: replacing
a whole shared report table is destructive. The rows are computed and written to the
checkpoint folder first, so a run that fails while computing leaves the table as it was.
Truncate-and-insert is not atomic; prefer ``shelfcast.sources.catalog`` where readers
must never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.scratch import materialize


def replace_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Write ``df`` to ``table`` at ``url``; ``mode`` must be ``"replace_all"``."""
    if mode != "replace_all":
        raise ValueError("the JDBC report sink only supports mode='replace_all'")
    (
        materialize(df, "jdbc-rows").write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .save()
    )
