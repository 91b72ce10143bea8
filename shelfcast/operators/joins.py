"""Size-checked broadcast for the small side of a join whose large side may be skewed.

When one key holds a large share of the large side (one product can hold a third of all
sales rows), a shuffle join sends all of that key's rows to one task. Broadcasting the
small side avoids the shuffle of the large side altogether, but only if the small side
really is small. ``small_side`` counts its rows, within the scan tasks: at or under
the bound it is marked for broadcast, above it the join stays a shuffle join and Spark's
adaptive execution splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    ``rows`` passes a row count the caller already has, saving the count.
    """
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
