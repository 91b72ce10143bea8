"""Properties that hold whatever the layout of the input."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from fixtures import AS_OF, forecast_products, forecast_sales
from pyspark.sql import functions as F

from shelfcast import entrypoints
from shelfcast.functions import round2_exact
from shelfcast.operators.bom import BomDefect
from shelfcast.plans.forecast import ForecastParams, sales_forecast
from shelfcast.sources.tables import read_sales


def _forecast_rows(spark, sales):
    rows = sales_forecast(forecast_products(spark), read_sales(spark, sales), ForecastParams(as_of=AS_OF)).collect()
    return sorted((r["product_id"], r["pt"], r["result_type"], round(r["prediction"], 9)) for r in rows)


def test_forecast_ignores_partitioning_and_row_order(spark):
    sales = forecast_sales(spark)
    base = _forecast_rows(spark, sales)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = sales.withColumn("r", F.rand(11)).orderBy("r").drop("r").repartition(5)
        assert _forecast_rows(spark, shuffled) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_rounding_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(5)
    values = [rng.uniform(-1e6, 1e6) for _ in range(20000)]
    values += [k / 8 for k in range(-400, 400)] + [k / 1000 for k in range(-3000, 3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2_exact(F.col("x"))).collect()]
    for v, g in zip(values, got):
        want = float(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert g == (want if want != 0 else 0.0), v


@pytest.mark.parametrize("name", ["product_activity", "forecast_routing", "sales_input_audit"])
def test_dirty_tables_keep_row_counts(spark, data_root, name):
    tables = f"{data_root}/odd"
    valid = entrypoints.valid_products(spark, tables).count()
    result = getattr(entrypoints, name)(spark, tables)
    if name != "sales_input_audit":
        assert result.count() == valid
    else:
        assert result.filter(F.col("reason").isNull()).count() == 0


def test_reachable_defects_in_dirty_tables_stop_the_explosion(spark, data_root):
    with pytest.raises(BomDefect):
        entrypoints.bom_explosion(spark, f"{data_root}/odd")


def test_small_side_is_broadcast_only_under_the_bound(spark):
    from shelfcast.operators.joins import small_side

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    plan_small = big.join(small_side(small, max_rows=10), "k")._jdf.queryExecution().analyzed().toString()
    plan_big = big.join(small_side(small, max_rows=9), "k")._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan_small.lower() and "broadcast" not in plan_big.lower()
