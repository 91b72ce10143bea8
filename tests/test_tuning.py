"""The tuning job against separate backtests, one for each run date and argument."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from fixtures import AS_OF, forecast_products, forecast_sales

from shelfcast.plans import forecast, tuning
from shelfcast.sources.tables import read_sales

PARAMS = forecast.ForecastParams(as_of=AS_OF, horizon=7)


def test_errors_match_separate_backtests(spark):
    products, sales = forecast_products(spark), read_sales(spark, forecast_sales(spark))
    products = products.union(products.limit(1))
    steps, coefficients = [0.1, 1.0], [0.5, 1.0]
    pooled = defaultdict(list)
    for turn in range(2):
        for step, coefficient in zip(steps, coefficients, strict=True):
            run = PARAMS.replace(as_of=AS_OF - dt.timedelta(days=7 * turn), step_size=step, avg_coefficient=coefficient)
            for r in forecast.forecast_backtest(products, sales, run).collect():
                pooled[(r.result_type, step if r.result_type else coefficient)].append(abs(r.error))
    rows = tuning.forecast_tuning_job(products, sales, PARAMS, steps, coefficients, replays=2).collect()
    found = {(r.result_type, r.argument): r for r in rows}
    assert len(rows) == len(found) and found.keys() == pooled.keys()
    for key, errors in pooled.items():
        assert found[key].forecasts == len(errors)
        assert found[key].mean_abs_error == pytest.approx(math.fsum(errors) / len(errors))
    for kind in (0, 1):
        least = min((r for r in rows if r.result_type == kind), key=lambda r: (r.mean_abs_error, r.argument))
        assert [r.argument for r in rows if r.result_type == kind and r.chosen] == [least.argument]


def test_diverging_fits_are_never_chosen(spark):
    products, sales = forecast_products(spark), read_sales(spark, forecast_sales(spark))
    rows = tuning.forecast_tuning_job(products, sales, PARAMS.replace(iterations=400, tol=0.0), [1e6], [0.5], replays=1).collect()
    assert [(r.result_type, r.chosen) for r in rows if r.result_type == 1] == [(1, False)]
    with pytest.raises(ValueError, match="replay"):
        tuning.forecast_tuning_job(products, sales, PARAMS, replays=0)
