"""Forecast reports over the small fixture, with expected rows worked out by hand.

Product 1 sold k units k days before the run date; product 2 one unit on 19 days; product
3 only under other values of pt, so its regression sees no sales; product 6 nothing.
"""

import datetime as dt

import pytest
from fixtures import AS_OF, day_text, forecast_products, forecast_sales

from shelfcast.operators import features
from shelfcast.plans import forecast
from shelfcast.sources.tables import read_sales

PARAMS = forecast.ForecastParams(as_of=AS_OF)
#: The regression forecast of product 1, as the report test has it.
FIRST = 42.777


@pytest.fixture(scope="module")
def inputs(spark):
    return forecast_products(spark), read_sales(spark, forecast_sales(spark))


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame([(1, 0), (3, 0)], "product_id bigint, pt int")


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_range_stats_reach_back_before_the_usual_history(spark, series):
    sales = read_sales(spark, forecast_sales(spark, [(1, 500.0, day_text(90), 0)]))

    def stats(days):
        rows = features.range_stats(sales, series, AS_OF - dt.timedelta(days=days), AS_OF)
        return sorted(tuple(r) for r in rows.collect())

    assert stats(30) == [(1, 0, 1.0, 30.0, 465.0), (3, 0, 0.0, 0.0, 0.0)]
    assert stats(100) == [(1, 0, 1.0, 500.0, 3201.0), (3, 0, 0.0, 0.0, 0.0)]


def test_series_history(inputs, series):
    rows = features.series_history(inputs[1], series, AS_OF, 14).collect()
    assert sorted(r["count"] for r in rows) == [float(k) for k in range(1, 74)]
    assert {(r["product_id"], r["pt"]) for r in rows} == {(1, 0)}


def test_backtest_and_its_accuracy(spark, inputs):
    rows = _by(forecast.forecast_backtest(*inputs, PARAMS), "product_id")
    assert {k[0]: (r["result_type"], r["actual"]) for k, r in rows.items()} == {
        1: (1, 105.0), 2: (0, 14.0), 3: (0, 0.0), 6: (0, 0.0)
    }
    assert (rows[(2,)]["prediction"], rows[(2,)]["error"]) == (2.5, -11.5)
    assert rows[(1,)]["error"] == pytest.approx(rows[(1,)]["prediction"] - 105)

    backtest = spark.createDataFrame(
        [(0, 0, 2.5, 14.0, -11.5), (0, 0, 3.0, 2.0, 1.0), (0, 1, 1.0, 0.0, 1.0)],
        "pt int, result_type int, prediction double, actual double, error double",
    )
    accuracy = _by(forecast.forecast_accuracy_by_route(backtest), "pt", "result_type")
    assert tuple(accuracy[(0, 0)]) == (0, 0, 2, 16.0, 5.5, 6.25, -5.25, 0.78125)
    assert tuple(accuracy[(0, 1)]) == (0, 1, 1, 0.0, 1.0, 1.0, 1.0, None)


def test_several_horizons(inputs):
    rows = _by(forecast.forecast_multi_horizon(*inputs, PARAMS, [7, 14]), "product_id", "horizon")
    assert set(rows) == {(p, h) for p in (1, 2, 3, 6) for h in (7, 14)}
    assert rows[(2, 7)]["prediction"] == rows[(2, 14)]["prediction"] == 7.0
    assert rows[(1, 14)]["prediction"] == pytest.approx(FIRST, abs=1e-3)
    assert rows[(1, 7)]["prediction"] < rows[(1, 14)]["prediction"]


def test_step_sweep_and_diverging_steps(inputs):
    rows = _by(forecast.regression_step_sweep(*inputs, PARAMS, [0.1, 1e6]), "product_id", "step_size")
    assert set(rows) == {(p, s) for p in (1, 3) for s in (0.1, 1e6)}
    assert rows[(1, 0.1)]["prediction"] == pytest.approx(FIRST, abs=1e-3)
    assert rows[(1, 0.1)]["mse"] == pytest.approx(1515.10677592)
    diverging = forecast.sales_forecast(*inputs, PARAMS.replace(step_size=1e6))
    found = forecast.non_finite_forecasts(diverging).collect()
    assert {(r["product_id"], r["result_type"]) for r in found} <= {(1, 1), (3, 1)} and found


def test_regression_beside_baseline(inputs):
    rows = _by(forecast.regression_vs_baseline(*inputs, PARAMS), "product_id")
    assert set(rows) == {(1,), (3,)}
    first, third = rows[(1,)], rows[(3,)]
    assert (first["active_rows"], first["sales_14d"], first["baseline_prediction"]) == (30, 105.0, 52.5)
    assert first["difference"] == pytest.approx(FIRST - 52.5, abs=1e-3)
    assert (third["active_rows"], third["sales_14d"], third["baseline_prediction"]) == (20, 40.0, 20.0)


def test_summary_and_material_demand(spark):
    rows = spark.createDataFrame(
        [(1, 0, 1, 2.0), (2, 0, 1, -3.0), (2, 0, 1, -3.0), (3, 0, 0, 4.0)],
        "product_id bigint, pt int, result_type int, prediction double",
    )
    summary = {tuple(r) for r in forecast.forecast_route_summary(rows).collect()}
    assert summary == {(0, 1, 3, -4.0, 2), (0, 0, 1, 4.0, 0)}
    explosion = spark.createDataFrame(
        [("1", "x", 10.0), ("2", "x", 1.0), ("3", "y", 0.5), ("9", "y", 7.0)],
        "product_id string, composition_id string, composition_num double",
    )
    demand = {tuple(r) for r in forecast.material_demand_forecast(rows, explosion).collect()}
    assert demand == {("x", 0, 17.0), ("y", 0, 2.0)}
