import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from fixtures import AS_OF, forecast_products, forecast_sales

from shelfcast.operators.regression import _fit_batches, gradient_descent
from shelfcast.plans.forecast import ForecastParams, sales_forecast
from shelfcast.sources.tables import read_sales


def test_two_point_schedule():
    x = np.array([[[0.0], [1.0]]])
    y = np.array([[2.0, 4.0]])
    theta, used = gradient_descent(x, y, np.array([0.5]), 1, 0.001)
    assert theta[0] == pytest.approx([0.75, 2.0])
    theta, used = gradient_descent(x, y, np.array([0.5]), 2, 0.001)
    assert theta[0] == pytest.approx([0.9709708691, 2.2209708691], abs=1e-10)
    assert used[0] == 2


def test_batched_fit_equals_one_by_one():
    rng = np.random.default_rng(7)
    x = rng.random((5, 30, 10))
    y = rng.random((5, 30)) * 100
    steps = np.array([0.01, 0.1, 1.0, 0.1, 0.5])
    together, used = gradient_descent(x, y, steps, 100, 0.001)
    for b in range(5):
        alone, n = gradient_descent(x[b:b + 1], y[b:b + 1], steps[b:b + 1], 100, 0.001)
        assert np.array_equal(alone[0], together[b]) and n[0] == used[b]


def test_zero_tolerance_runs_every_step():
    x = np.zeros((1, 30, 10))
    y = np.zeros((1, 30))
    _, used = gradient_descent(x, y, np.array([0.1]), 40, 0.0)
    assert used[0] == 40


def test_training_memory_does_not_grow_with_the_batch():
    def peak(series):
        rng = np.random.default_rng(5)
        x, y = pa.array(list(rng.random((series, 300)))), pa.array(list(rng.random((series, 30))))
        batch = pa.RecordBatch.from_arrays([x, y], ["x_train", "y_train"])
        tracemalloc.start()
        models = sum(len(part.column("models").flatten()) for part in _fit_batches(iter([batch]), [0.1, 1.0], 3, 0.001))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert models == 2 * series
        return most

    assert peak(6000) < 1.2 * peak(1000)


@pytest.fixture(scope="module")
def forecast(spark):
    sales = read_sales(spark, forecast_sales(spark))
    rows = sales_forecast(forecast_products(spark), sales, ForecastParams(as_of=AS_OF)).collect()
    return {r["product_id"]: r for r in rows}


def test_hand_fixture_models(forecast):
    one = forecast[1]
    assert one["result_type"] == 1 and one["iterations"] == 100
    assert one["weights"] == pytest.approx([41.4370523888] * 10, abs=1e-9)
    assert one["intercept"] == pytest.approx(42.7770914775, abs=1e-9)
    assert one["prediction"] == pytest.approx(42.7770914775, abs=1e-9)
    assert one["mse"] == pytest.approx(1515.1067759209, abs=1e-8)
    three = forecast[3]
    assert three["weights"] == pytest.approx([-0.0910776066] * 10, abs=1e-9)
    assert three["intercept"] == pytest.approx(0.9089223934, abs=1e-9)
    assert three["prediction"] == pytest.approx(-0.0018536730, abs=1e-9)
    assert three["mse"] == pytest.approx(0.0000034361, abs=1e-9)


def test_iterations_used(spark):
    from shelfcast.plans.forecast import forecast_daily, regression_results, routed_products

    params = ForecastParams(as_of=AS_OF)
    daily = forecast_daily(read_sales(spark, forecast_sales(spark)), params)
    routed = routed_products(forecast_products(spark), daily, params)
    used = {r["product_id"]: r["iterations_used"] for r in regression_results(daily, routed, params).collect()}
    assert used == {1: 57, 3: 5}


def test_baseline_records(forecast):
    assert (forecast[2]["result_type"], forecast[2]["prediction"], forecast[2]["sales"]) == (0, 7.0, 14.0)
    assert forecast[2]["avg_coefficient"] == 0.5 and forecast[2]["weights"] is None
    assert forecast[6]["prediction"] == 0.0
    assert sorted(forecast) == [1, 2, 3, 6]


def test_parameters_are_checked_first():
    for bad in [dict(horizon=0), dict(iterations=0), dict(step_size=0.0), dict(step_size=-1.0)]:
        with pytest.raises(ValueError):
            ForecastParams(**bad).validated()


def test_matches_mllib_on_a_few_series(spark):
    from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

    rng = np.random.default_rng(3)
    for _ in range(2):
        x = rng.random((30, 10))
        y = rng.random(30) * 50
        model = LinearRegressionWithSGD.train(
            spark.sparkContext.parallelize([LabeledPoint(float(a), b.tolist()) for a, b in zip(y, x)], 1),
            iterations=100, step=0.1, miniBatchFraction=1.0, intercept=True, convergenceTol=0.001,
            initialWeights=np.zeros(10),
        )
        theta, _ = gradient_descent(x[None], y[None], np.array([0.1]), 100, 0.001)
        assert theta[0, :10] == pytest.approx(np.array(model.weights), abs=1e-9)


def test_run_date_may_be_text():
    import datetime as dt

    assert ForecastParams(as_of="2024-03-23").as_of == dt.date(2024, 3, 23)
