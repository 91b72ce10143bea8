import datetime as dt

import pytest
from fixtures import AS_OF, forecast_products, forecast_sales
from pyspark.sql import functions as F

from shelfcast.operators import activity
from shelfcast.plans.forecast import ForecastParams, forecast_daily, routed_products
from shelfcast.sources.tables import SchemaMismatch, read_products, read_sales


@pytest.fixture
def routed(spark):
    sales = read_sales(spark, forecast_sales(spark))
    params = ForecastParams(as_of=AS_OF)
    return routed_products(forecast_products(spark), forecast_daily(sales, params), params)


def test_activity_routing_and_baseline(routed):
    rows = {r["id"]: r for r in routed.collect()}
    assert sorted(rows) == [1, 2, 3, 6]
    assert (rows[1]["active_rows"], rows[1]["sales_14d"], rows[1]["result_type"]) == (30, 105.0, 1)
    assert (rows[2]["active_rows"], rows[2]["sales_14d"], rows[2]["result_type"]) == (19, 14.0, 0)
    assert (rows[3]["active_rows"], rows[3]["sales_14d"], rows[3]["result_type"]) == (20, 40.0, 1)
    assert (rows[6]["active_rows"], rows[6]["sales_14d"], rows[6]["result_type"]) == (0, 0.0, 0)
    baseline = {r["id"]: r["prediction"] for r in activity.baseline_forecast(routed, 0.5).collect()}
    assert baseline == {2: 7.0, 6: 0.0}


def test_repeated_catalog_rows_repeat_without_doubling(spark):
    products = forecast_products(spark).unionByName(forecast_products(spark).filter("id = 2"))
    sales = read_sales(spark, forecast_sales(spark))
    params = ForecastParams(as_of=AS_OF)
    rows = routed_products(products, forecast_daily(sales, params), params).filter("id = 2").collect()
    assert [(r["active_rows"], r["sales_14d"]) for r in rows] == [(19, 14.0), (19, 14.0)]


def test_input_audit_reasons_in_order(spark):
    extra = [(2, 1.0, "2024/03/20", 0), (99, 1.0, "2024-03-20 00:00:00", 0), (2, 1.0, "2024-03-23 00:00:00", 0),
             (2, 1.0, "2024-03-20 00:00:00", 1)]
    sales = read_sales(spark, forecast_sales(spark, extra))
    audit = activity.sales_input_audit(sales, forecast_products(spark), AS_OF)
    reasons = audit.groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {
        "bad_date": 1, "unknown_product": 1, "null_count": 1, "non_positive": 2,
        "not_before_as_of": 2, "pt_mismatch": 21,
    }


def test_schema_is_checked_on_read(spark):
    bad = spark.createDataFrame([(1, "A", "0")], "id bigint, pro_sku string, pt string")
    with pytest.raises(SchemaMismatch, match="pt is string"):
        read_products(spark, bad)
    with pytest.raises(SchemaMismatch, match="missing column pro_sku"):
        read_products(spark, bad.drop("pro_sku"))


def test_recent_rows_exclude_run_day_and_nulls(spark):
    sales = read_sales(spark, forecast_sales(spark))
    recent = activity.recent_positive_sales(sales, AS_OF)
    product2 = recent.filter(F.col("product_id") == 2).collect()
    assert len(product2) == 19 and all(r["count"] == 1.0 for r in product2)
    assert recent.filter(F.col("sale_date") >= AS_OF).count() == 0


def test_the_stored_day_is_parsed_once_to_select_rows(spark, capsys):
    rows = spark.range(12).selectExpr(
        "id AS product_id", "1.0D AS count", "cast(date_add(DATE'2024-02-26', cast(id AS int)) AS string) AS create_date",
        "0 AS pt", "timestamp'2024-04-01 00:00:00' AS update_time",
    )
    chosen = activity.dated_sales(read_sales(spark, rows), dt.date(2024, 2, 28), dt.date(2024, 3, 2))
    assert sorted(str(r.sale_date) for r in chosen.collect()) == ["2024-02-28", "2024-02-29", "2024-03-01"]
    chosen.select("product_id").explain()
    assert capsys.readouterr().out.count("RLIKE") == 1
