"""Turns raw sales statistics into a table that the forecast can read in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_sale_day
from shelfcast.functions.numbers import is_finite
from shelfcast.sources.catalog import replace_table
from shelfcast.sources.tables import SALES_SCHEMA, read_sales

SLASHED_DAY = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def any_sale_day(text: Column) -> Column:
    """The day of a stored sales day, also in the form ``yyyy/MM/dd``; NULL for other texts."""
    slashed = F.when(text.rlike(SLASHED_DAY), F.translate(text, "/", "-").try_cast("date"))
    return F.coalesce(parse_sale_day(text), slashed)


def judged_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with their ``day`` and the ``reason`` to reject them, NULL for good rows."""
    day, count = F.col("day"), F.col("count")
    reason = F.when(day.isNull(), "bad_date").when(count.isNotNull() & ~is_finite(count), "bad_count")
    stored = sales.select(*SALES_SCHEMA.fieldNames(), any_sale_day(F.col("create_date")).alias("day"))
    return stored.withColumn("reason", reason)


def clean_sales(judged: DataFrame) -> DataFrame:
    """The good rows with their day in one form; rows that are then equal are kept once."""
    day = F.concat(F.col("day").cast("string"), F.lit(" 00:00:00"))
    good = judged.filter(F.col("reason").isNull()).withColumn("create_date", day)
    return good.select(*SALES_SCHEMA.fieldNames()).distinct()


def sales_cleaning_job(spark: SparkSession, sales_source, clean_table: str, reject_table: str) -> DataFrame:
    """Replace ``clean_table`` by the clean sales and ``reject_table`` by the rejected rows.

    Both are catalog tables, created if missing. Rejected rows stay as stored, with their
    reason. Running the job again leaves the same tables. Returns the clean table.
    """
    judged = judged_sales(read_sales(spark, sales_source))
    replace_table(judged.filter(F.col("reason").isNotNull()).drop("day"), reject_table)
    replace_table(clean_sales(judged), clean_table)
    return spark.table(clean_table)
