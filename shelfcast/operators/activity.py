"""Sales activity, routing and the recent-sales baseline.

The sales table is the large input, and a single product may hold a large share of its
rows. Every operator here therefore works from ``daily_sales``: one scan, filtered on
the stored day text so the Parquet reader can skip row groups, and reduced to one row
per (product, pt, day) with a partial aggregate before anything is shuffled. Per-day
min, max, sum and row counts combine exactly into any multi-day window, so nothing
downstream needs the raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_range, stored_day_range
from shelfcast.operators.joins import small_side

ACTIVITY_DAYS = 30
RECENT_DAYS = 14
DEFAULT_MIN_ACTIVE = 20


def valid_products(products: DataFrame) -> DataFrame:
    """Catalog rows with a usable SKU: neither NULL nor the empty string (no trimming)."""
    return products.filter(F.col("pro_sku").isNotNull() & (F.col("pro_sku") != ""))


def dated_sales(sales: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """Sales rows whose parsed day lies in ``[begin, end)``; the text prefilter comes first.

    Spark parses the text again wherever the day is mentioned, so both ends of the range are
    tested at once, by the day's distance from the middle. A row without a day fails the test.
    """
    days = (end - begin).days
    since = F.datediff("sale_date", F.lit(begin))
    return sales.filter(stored_day_range(F.col("create_date"), begin, end)).filter(F.abs(2 * since - (days - 1)) < days)


def recent_positive_sales(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Positive sales rows of ``[T-30, T)``, any pt, flagged ``in_14d`` for ``[T-14, T)``."""
    begin = as_of - dt.timedelta(days=ACTIVITY_DAYS)
    recent = as_of - dt.timedelta(days=RECENT_DAYS)
    return (
        dated_sales(sales, begin, as_of)
        .filter(F.col("count") > 0)
        .select(
            "product_id",
            "pt",
            "sale_date",
            "count",
            (F.col("sale_date") >= F.lit(recent)).alias("in_14d"),
        )
    )


def daily_sales(sales: DataFrame, begin: dt.date, end: dt.date) -> DataFrame:
    """One row per (product_id, pt, sale_date) in ``[begin, end)`` with partial statistics.

    ``pos_rows`` and ``pos_sum`` cover rows with ``count > 0`` (routing and baseline);
    ``day_min``, ``day_max`` and ``day_sum`` cover every row with NULL read as 0
    (regression features and labels). Rows are counted, not days: two rows on one day
    stay two values of ``day_min``/``day_max``.
    """
    qty = F.coalesce(F.col("count"), F.lit(0.0))
    positive = F.col("count") > 0
    return (
        dated_sales(sales, begin, end)
        .groupBy("product_id", "pt", "sale_date")
        .agg(
            F.count(F.when(positive, True)).alias("pos_rows"),
            F.sum(F.when(positive, F.col("count"))).alias("pos_sum"),
            F.min(qty).alias("day_min"),
            F.max(qty).alias("day_max"),
            F.sum(qty).alias("day_sum"),
        )
    )


def activity_totals(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product id (pt ignored): positive rows in 30 days and positive sales in 14 days."""
    begin = as_of - dt.timedelta(days=ACTIVITY_DAYS)
    recent = as_of - dt.timedelta(days=RECENT_DAYS)
    return (
        daily.filter(day_range(F.col("sale_date"), begin, as_of) & (F.col("pos_rows") > 0))
        .groupBy("product_id")
        .agg(
            F.sum("pos_rows").alias("active_rows"),
            F.sum(F.when(F.col("sale_date") >= F.lit(recent), F.col("pos_sum"))).alias("sales_14d"),
        )
    )


def product_activity(valid: DataFrame, daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Each valid catalog row with ``active_rows`` and ``sales_14d`` (0 when it sold nothing).

    Totals are computed once per product id and joined back, so a catalog row listed
    twice gives two rows, not doubled totals.
    """
    totals = activity_totals(daily, as_of)
    joined = valid.join(totals, valid["id"] == totals["product_id"], "left")
    return joined.select(
        valid["id"],
        valid["pro_sku"],
        valid["pt"],
        F.coalesce(totals["active_rows"], F.lit(0)).cast("bigint").alias("active_rows"),
        F.coalesce(totals["sales_14d"], F.lit(0.0)).alias("sales_14d"),
    )


def route_products(activity: DataFrame, min_active: int = DEFAULT_MIN_ACTIVE) -> DataFrame:
    """Add ``result_type``: 1 (regression) at ``active_rows >= min_active``, else 0 (baseline)."""
    return activity.withColumn(
        "result_type", F.when(F.col("active_rows") >= min_active, 1).otherwise(0).cast("int")
    )


def baseline_forecast(routed: DataFrame, avg_coefficient: float) -> DataFrame:
    """Baseline rows: ``prediction = sales_14d * avg_coefficient``, independent of the horizon."""
    return routed.filter(F.col("result_type") == 0).select(
        "id",
        "pro_sku",
        "pt",
        "sales_14d",
        (F.col("sales_14d") * F.lit(float(avg_coefficient))).alias("prediction"),
    )


def sales_input_audit(sales: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales rows the forecast ignores or reads only partly, with the first reason that applies.

    Reasons in order: bad_date, unknown_product, null_count, non_positive,
    not_before_as_of, pt_mismatch. Rows with none are not returned. Every sales row is
    matched with its catalog entry, so the catalog side is broadcast when its size allows
    and the (possibly skewed) sales rows are not shuffled.
    """
    catalog = small_side(products.groupBy("id").agg(F.collect_set("pt").alias("catalog_pts")))
    joined = sales.join(catalog, sales["product_id"] == catalog["id"], "left")
    reason = (
        F.when(F.col("sale_date").isNull(), "bad_date")
        .when(catalog["id"].isNull(), "unknown_product")
        .when(F.col("count").isNull(), "null_count")
        .when(F.col("count") <= 0, "non_positive")
        .when(F.col("sale_date") >= F.lit(as_of), "not_before_as_of")
        .when(~F.array_contains(F.col("catalog_pts"), sales["pt"]), "pt_mismatch")
    )
    return (
        joined.select(
            sales["product_id"],
            "count",
            "create_date",
            sales["pt"],
            "update_time",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
