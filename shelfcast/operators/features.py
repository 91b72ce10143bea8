"""Training examples of the per-series regression: anchors, trailing features, labels, scaling.

A series is one (product_id, pt) pair routed to the regression. Every series gets 30
training anchors ``T-H-i`` (i = 0..29) and a prediction anchor ``T``. For anchor ``b``:

=========  ==================  ===============
position   feature             interval
=========  ==================  ===============
0          min_1d              [b-1, b)
1, 2, 3    min/max/sum_7d      [b-7, b)
4, 5, 6    min/max/sum_14d     [b-14, b)
7, 8, 9    min/max/sum_30d     [b-30, b)
label      sum                 [b, b+H)
=========  ==================  ===============

An empty interval gives 0.0. Anchors are unioned with the per-day partial statistics of
their series and every statistic is a day-range window frame over that union, so a
series is processed in one sorted pass with no per-anchor join. The frames combine
per-day minima, maxima and sums, which is exact: rows of one day are never pre-summed
into a single value. Several horizons can be built at once; ``horizon`` is then part of
the series key, and the sales scan and aggregation are shared.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_number
from shelfcast.operators.activity import daily_sales, dated_sales
from shelfcast.operators.joins import small_side

SAMPLES = 30
FEATURE_NAMES = [
    "min_1d",
    "min_7d",
    "max_7d",
    "sum_7d",
    "min_14d",
    "max_14d",
    "sum_14d",
    "min_30d",
    "max_30d",
    "sum_30d",
]
# (days before the anchor, statistic) of each feature position, in FEATURE_NAMES order.
FEATURE_SPANS = [
    (1, "min"),
    (7, "min"), (7, "max"), (7, "sum"),
    (14, "min"), (14, "max"), (14, "sum"),
    (30, "min"), (30, "max"), (30, "sum"),
]
LOOKBACK_DAYS = 30
SERIES_KEYS = ["product_id", "pt"]
POINT_KEYS = ["product_id", "pt", "horizon"]


def history_begin(as_of: dt.date, horizon: int, samples: int = SAMPLES) -> dt.date:
    """First day that can affect any feature or label: ``T - H - (samples - 1) - 30``."""
    return as_of - dt.timedelta(days=horizon + samples - 1 + LOOKBACK_DAYS)


def regression_series(routed: DataFrame) -> DataFrame:
    """Distinct (product_id, pt) of the catalog rows routed to the regression."""
    return (
        routed.filter(F.col("result_type") == 1)
        .select(F.col("id").alias("product_id"), "pt")
        .distinct()
    )


def series_history(sales: DataFrame, series: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """Sales rows of each series (pt matching exactly) in ``[T-H-59, T)``, NULL count as 0."""
    rows = dated_sales(sales, history_begin(as_of, horizon), as_of)
    return rows.join(small_side(series), SERIES_KEYS, "left_semi").select(
        "product_id", "pt", "sale_date", F.coalesce(F.col("count"), F.lit(0.0)).alias("count")
    )


def series_daily(daily: DataFrame, series: DataFrame) -> DataFrame:
    """The per-day partial statistics of the regression series only."""
    return daily.join(series, SERIES_KEYS, "left_semi").select(
        "product_id", "pt", "sale_date", "day_min", "day_max", "day_sum"
    )


def range_stats(sales: DataFrame, series: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """min, max and sum of each series' sales over ``[begin, end)``; 0.0 when nothing falls in."""
    stats = (
        daily_sales(sales, begin, end)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("day_min").alias("min_count"),
            F.max("day_max").alias("max_count"),
            F.sum("day_sum").alias("sum_count"),
        )
    )
    return series.join(stats, SERIES_KEYS, "left").select(
        *SERIES_KEYS,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["min_count", "max_count", "sum_count"]],
    )


def _horizon_array(horizons: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(h)) for h in horizons])


def training_anchors(
    series: DataFrame, as_of: dt.date, horizons: Sequence[int], samples: int = SAMPLES
) -> DataFrame:
    """Per series and horizon: points 0..samples-1 at ``T-H-i`` and the prediction point at ``T``."""
    point = F.col("point_index")
    return (
        series.select(*SERIES_KEYS, F.explode(_horizon_array(horizons)).alias("horizon"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(samples))).alias("point_index"))
        .select(
            *POINT_KEYS,
            point.cast("int").alias("point_index"),
            F.when(point == samples, F.lit(as_of))
            .otherwise(F.date_sub(F.lit(as_of), F.col("horizon") + point))
            .alias("anchor_date"),
            (point == samples).alias("is_prediction"),
        )
    )


def series_points(
    daily: DataFrame,
    series: DataFrame,
    as_of: dt.date,
    horizons: Sequence[int],
    samples: int = SAMPLES,
) -> DataFrame:
    """Raw features and labels at every anchor of every series and horizon.

    Columns: product_id, pt, horizon, point_index, anchor_date, features (10 doubles),
    label (NULL at the prediction point).
    """
    horizons = [int(h) for h in horizons]
    days = series_daily(daily, series).filter(F.col("sale_date") < F.lit(as_of))
    per_horizon = days.select(
        "*", F.explode(_horizon_array(horizons)).alias("horizon")
    ).filter(F.col("sale_date") >= F.date_sub(F.lit(as_of), F.col("horizon") + samples - 1 + LOOKBACK_DAYS))
    facts = per_horizon.select(
        *POINT_KEYS,
        day_number(F.col("sale_date")).alias("day"),
        "day_min",
        "day_max",
        "day_sum",
        F.lit(None).cast("int").alias("point_index"),
        F.lit(None).cast("date").alias("anchor_date"),
    )
    anchors = training_anchors(series, as_of, horizons, samples).select(
        *POINT_KEYS,
        day_number(F.col("anchor_date")).alias("day"),
        F.lit(None).cast("double").alias("day_min"),
        F.lit(None).cast("double").alias("day_max"),
        F.lit(None).cast("double").alias("day_sum"),
        "point_index",
        "anchor_date",
    )
    ordered = Window.partitionBy(*POINT_KEYS).orderBy("day")
    source = {"min": "day_min", "max": "day_max", "sum": "day_sum"}
    agg = {"min": F.min, "max": F.max, "sum": F.sum}
    features = [
        F.coalesce(agg[stat](source[stat]).over(ordered.rangeBetween(-span, -1)), F.lit(0.0))
        for span, stat in FEATURE_SPANS
    ]
    label = None
    for h in horizons:
        forward = F.coalesce(F.sum("day_sum").over(ordered.rangeBetween(0, h - 1)), F.lit(0.0))
        label = (F.when(F.col("horizon") == h, forward) if label is None
                 else label.when(F.col("horizon") == h, forward))
    label = F.when(F.col("point_index") == samples, F.lit(None).cast("double")).otherwise(label)
    return (
        facts.unionByName(anchors)
        .select(
            *POINT_KEYS,
            "point_index",
            "anchor_date",
            F.array(*features).alias("features"),
            label.alias("label"),
        )
        .filter(F.col("point_index").isNotNull())
    )


def scale_features(points: DataFrame) -> DataFrame:
    """Min-max scale each feature within its series over all points, prediction included.

    A feature that is constant over the series becomes 1.0. Adds ``scaled``; keeps
    ``features`` (raw) and ``label`` (unscaled).
    """
    whole = Window.partitionBy(*POINT_KEYS)
    scaled = []
    for j in range(len(FEATURE_NAMES)):
        x = F.col("features")[j]
        lo = F.min(x).over(whole)
        hi = F.max(x).over(whole)
        scaled.append(F.when(hi == lo, F.lit(1.0)).otherwise((x - lo) / (hi - lo)))
    return points.withColumn("scaled", F.array(*scaled))


def feature_audit(scaled_points: DataFrame) -> DataFrame:
    """One row per point and feature position: name, raw value, scaled value and label."""
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES])
    return scaled_points.select(
        "product_id",
        "pt",
        "point_index",
        "label",
        F.posexplode(F.arrays_zip(F.col("features").alias("raw"), F.col("scaled").alias("scaled"))),
    ).select(
        "product_id",
        "pt",
        "point_index",
        F.col("pos").cast("int").alias("position"),
        F.get(names, F.col("pos")).alias("feature_name"),
        F.col("col.raw").alias("raw"),
        F.col("col.scaled").alias("scaled"),
        "label",
    )


def pack_examples(scaled_points: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """One row per series and horizon holding its training matrix and prediction point.

    ``x_train`` is the ``samples x 10`` scaled matrix flattened row by row in anchor
    order, ``y_train`` the labels, ``x_pred`` the scaled prediction point. Each group has
    exactly ``samples + 1`` points by construction, so the collected arrays are bounded.
    """
    points = F.sort_array(
        F.collect_list(F.struct("point_index", F.col("scaled").alias("x"), "label"))
    )
    packed = scaled_points.groupBy(*POINT_KEYS).agg(points.alias("points"))
    train = F.slice(F.col("points"), 1, samples)
    return packed.select(
        *POINT_KEYS,
        F.flatten(F.transform(train, lambda p: p["x"])).alias("x_train"),
        F.transform(train, lambda p: p["label"]).alias("y_train"),
        F.get(F.col("points"), samples)["x"].alias("x_pred"),
    )
