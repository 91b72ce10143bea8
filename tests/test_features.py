import pytest
from fixtures import AS_OF, forecast_products, forecast_sales
from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.plans.forecast import ForecastParams, forecast_daily, regression_points, routed_products
from shelfcast.sources.tables import read_sales


@pytest.fixture(scope="module")
def points(spark):
    sales = read_sales(spark, forecast_sales(spark))
    params = ForecastParams(as_of=AS_OF)
    daily = forecast_daily(sales, params)
    routed = routed_products(forecast_products(spark), daily, params)
    return {(r["product_id"], r["point_index"]): r for r in regression_points(daily, routed, params).collect()}


def test_anchor_layout(points):
    assert sorted({k[0] for k in points}) == [1, 3]
    assert len(points) == 62
    assert points[(1, 0)]["anchor_date"].isoformat() == "2024-03-09"
    assert points[(1, 29)]["anchor_date"].isoformat() == "2024-02-09"
    assert points[(1, 30)]["anchor_date"] == AS_OF


def test_trailing_features_and_labels(points):
    assert points[(1, 0)]["features"] == [15, 15, 21, 126, 15, 28, 301, 15, 44, 885]
    assert points[(1, 0)]["label"] == 105
    assert points[(1, 29)]["features"] == [44, 44, 50, 329, 44, 57, 707, 44, 73, 1755]
    assert points[(1, 29)]["label"] == 511
    assert points[(1, 30)]["features"] == [1, 1, 7, 28, 1, 14, 105, 1, 30, 465]
    assert points[(1, 30)]["label"] is None


def test_scaling(points):
    assert points[(1, 0)]["scaled"] == pytest.approx([14 / 43] * 10)
    assert points[(1, 29)]["scaled"] == [1.0] * 10
    assert points[(1, 30)]["scaled"] == [0.0] * 10
    for i in range(31):
        assert points[(3, i)]["features"] == [0.0] * 10
        assert points[(3, i)]["scaled"] == [1.0] * 10
    assert all(points[(3, i)]["label"] == 0.0 for i in range(30))


def test_rows_of_one_day_are_not_presummed(spark):
    rows = [(7, 3.0, "2024-03-22 00:00:00", 0), (7, 5.0, "2024-03-22 00:00:00", 0), (7, None, "2024-03-21", 0)]
    sales = read_sales(spark, forecast_sales(spark, rows))
    daily = forecast_daily(sales, ForecastParams(as_of=AS_OF))
    series = spark.createDataFrame([(7, 0)], "product_id bigint, pt int")
    pts = features.series_points(daily, series, AS_OF, [14]).filter("point_index = 30").first()
    assert pts["features"][:4] == [3.0, 0.0, 5.0, 8.0]


def test_sales_outside_the_history_window_have_no_effect(spark):
    params = ForecastParams(as_of=AS_OF)
    far = [(1, 1000.0, "2023-12-01 00:00:00", 0), (1, 1000.0, "2024-03-23 00:00:00", 0),
           (1, 1000.0, "2024-04-01 00:00:00", 0)]
    base = read_sales(spark, forecast_sales(spark))
    more = read_sales(spark, forecast_sales(spark, far))
    products = forecast_products(spark)

    def collect(sales):
        daily = forecast_daily(sales, params)
        routed = routed_products(products, daily, params)
        return sorted(
            (r["product_id"], r["point_index"], tuple(r["scaled"]), r["label"])
            for r in regression_points(daily, routed, params).collect()
        )

    assert collect(base) == collect(more)


def test_feature_audit_positions(spark, points):
    sales = read_sales(spark, forecast_sales(spark))
    params = ForecastParams(as_of=AS_OF)
    daily = forecast_daily(sales, params)
    routed = routed_products(forecast_products(spark), daily, params)
    audit = features.feature_audit(regression_points(daily, routed, params))
    row = audit.filter((F.col("product_id") == 1) & (F.col("point_index") == 0) & (F.col("position") == 9)).first()
    assert (row["feature_name"], row["raw"], row["label"]) == ("sum_30d", 885.0, 105.0)
    assert row["scaled"] == pytest.approx(14 / 43)
    assert audit.count() == 620
