"""The sales forecast, from catalog and sales to forecast records and report rows.

Every valid catalog product gets a forecast for the next ``H`` days. Frequent sellers
(at least ``min_active`` positive sales rows in the last 30 days) get their own linear
regression on trailing-window features; the rest get their positive sales of the last
14 days times a coefficient. All products are processed together: the number of Spark
jobs does not depend on how many products there are.

The plan scans the sales table once for the whole run. ``daily_sales`` reduces it to one
row per (product, pt, day) before the first shuffle; activity, routing, the regression
features and the labels are all derived from that aggregate.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import as_date, day_range
from shelfcast.functions.numbers import array_text, double_text, is_finite, round2_exact
from shelfcast.operators.activity import (
    baseline_forecast,
    daily_sales,
    product_activity,
    route_products,
    valid_products,
)
from shelfcast.operators.features import (
    SAMPLES,
    history_begin,
    pack_examples,
    regression_series,
    scale_features,
    series_points,
)
from shelfcast.operators.regression import fit_models, score
from shelfcast.scratch import materialize

DEFAULT_AS_OF = dt.date(2024, 3, 23)


@dataclasses.dataclass(frozen=True)
class ForecastParams:
    """Run parameters of a forecast."""

    as_of: dt.date = DEFAULT_AS_OF
    horizon: int = 14
    avg_coefficient: float = 0.5
    step_size: float = 0.1
    iterations: int = 100
    tol: float = 0.001
    min_active: int = 20

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_date(self.as_of))

    def validated(self) -> "ForecastParams":
        if int(self.horizon) < 1:
            raise ValueError(f"horizon must be at least 1 day, got {self.horizon}")
        if int(self.iterations) < 1:
            raise ValueError(f"iterations must be at least 1, got {self.iterations}")
        if not float(self.step_size) > 0:
            raise ValueError(f"step size must be positive, got {self.step_size}")
        return self

    def replace(self, **changes) -> "ForecastParams":
        return dataclasses.replace(self, **changes)


class NonFiniteForecast(ValueError):
    """A forecast is NaN or infinite; the report must not be written."""


def forecast_daily(sales: DataFrame, params: ForecastParams, horizons: Sequence[int] | None = None) -> DataFrame:
    """The per-day aggregate covering every day the run can read."""
    longest = max(horizons or [params.horizon])
    return daily_sales(sales, history_begin(params.as_of, longest), params.as_of)


def routed_products(products: DataFrame, daily: DataFrame, params: ForecastParams) -> DataFrame:
    """Valid catalog rows with their activity and route (``result_type``)."""
    activity = product_activity(valid_products(products), daily, params.as_of)
    return route_products(activity, params.min_active)


def prepare_run(
    products: DataFrame, daily: DataFrame, params: ForecastParams
) -> tuple[DataFrame, DataFrame]:
    """Write the per-day aggregate and the routed catalog once, for every later branch.

    Both feed several branches of the plan (activity, series keys, features, labels,
    baseline). Column pruning makes those branches differ, so Spark would otherwise scan
    and aggregate the sales table once per branch. Both tables are far smaller than the
    sales table: one row per (product, pt, day) and one per catalog row.
    """
    daily = materialize(daily, "sales-daily")
    routed = materialize(routed_products(products, daily, params), "routed-products")
    return daily, routed


def regression_points(
    daily: DataFrame, routed: DataFrame, params: ForecastParams, horizons: Sequence[int] | None = None
) -> DataFrame:
    """Raw and scaled features with labels of every regression series and horizon."""
    series = regression_series(routed)
    points = series_points(daily, series, params.as_of, horizons or [params.horizon])
    return scale_features(points)


def regression_results(
    daily: DataFrame,
    routed: DataFrame,
    params: ForecastParams,
    horizons: Sequence[int] | None = None,
    steps: Sequence[float] | None = None,
) -> DataFrame:
    """Fitted and scored models: one row per series, horizon and step size.

    Columns include product_id, pt, horizon, step_size, weights, intercept,
    iterations_used, prediction and mse.
    """
    packed = pack_examples(regression_points(daily, routed, params, horizons), SAMPLES)
    models = fit_models(packed, steps or [params.step_size], params.iterations, params.tol)
    return score(models)


def forecast_records(routed: DataFrame, regression: DataFrame, params: ForecastParams) -> DataFrame:
    """One forecast record per routed catalog row: regression and baseline, unioned."""
    reg_rows = routed.filter(F.col("result_type") == 1)
    joined = reg_rows.join(
        regression,
        (reg_rows["id"] == regression["product_id"]) & (reg_rows["pt"] == regression["pt"]),
        "inner",
    )
    regression_part = joined.select(
        reg_rows["id"].alias("product_id"),
        reg_rows["pt"],
        reg_rows["pro_sku"].alias("sku"),
        reg_rows["result_type"],
        regression["prediction"],
        F.lit(int(params.horizon)).alias("predict_days"),
        regression["step_size"],
        F.lit(int(params.iterations)).alias("iterations"),
        regression["mse"],
        regression["intercept"],
        regression["weights"],
    )
    baseline_part = baseline_forecast(routed, params.avg_coefficient).select(
        F.col("id").alias("product_id"),
        "pt",
        F.col("pro_sku").alias("sku"),
        F.lit(0).alias("result_type"),
        "prediction",
        F.lit(int(params.horizon)).alias("predict_days"),
        F.lit(float(params.avg_coefficient)).alias("avg_coefficient"),
        F.col("sales_14d").alias("sales"),
    )
    return regression_part.unionByName(baseline_part, allowMissingColumns=True).select(
        "product_id",
        "pt",
        "sku",
        "result_type",
        "prediction",
        "predict_days",
        "step_size",
        "iterations",
        "mse",
        "intercept",
        "weights",
        "avg_coefficient",
        "sales",
    )


def sales_forecast(products: DataFrame, sales: DataFrame, params: ForecastParams) -> DataFrame:
    """Forecast records for every valid catalog row (repeated catalog rows repeat)."""
    params = params.validated()
    daily, routed = prepare_run(products, forecast_daily(sales, params), params)
    return forecast_records(routed, regression_results(daily, routed, params), params)


def non_finite_forecasts(forecast: DataFrame) -> DataFrame:
    """Forecast rows whose prediction is NaN or infinite."""
    return forecast.filter(~is_finite(F.col("prediction"))).select(
        "product_id", "pt", "result_type", "prediction"
    )


def check_finite(forecast: DataFrame) -> None:
    """Raise ``NonFiniteForecast`` naming sample rows if any prediction is not finite."""
    bad = non_finite_forecasts(forecast).limit(5).collect()
    if bad:
        sample = ", ".join(f"({r['product_id']}, {r['pt']}): {r['prediction']}" for r in bad)
        raise NonFiniteForecast(f"forecasts are not finite numbers: {sample}")


def forecast_report(
    forecast: DataFrame, task_id: str, begin_date: str, finish_date: str
) -> DataFrame:
    """Render forecast records into the nine-column report rows.

    Labels are step size, iterations and forecast days (regression) or forecast days and
    coefficient (baseline); the remark holds MSE, intercept and weights, or the sales of
    the last two weeks. Colons are full-width, as the report's readers expect.
    """
    regression = F.col("result_type") == 1
    params_text = F.when(
        regression,
        F.concat(
            F.lit("步长："), double_text(F.col("step_size")),
            F.lit("<br/>迭代次数："), F.col("iterations").cast("string"),
            F.lit("<br/>预测天数："), F.col("predict_days").cast("string"),
        ),
    ).otherwise(
        F.concat(
            F.lit("预测天数："), F.col("predict_days").cast("string"),
            F.lit("<br/>系数："), double_text(F.col("avg_coefficient")),
        )
    )
    remark = F.when(
        regression,
        F.concat(
            F.lit("平均方差："), double_text(F.col("mse")),
            F.lit("<br/>截距："), double_text(F.col("intercept")),
            F.lit("<br/>权重："), array_text(F.col("weights")),
        ),
    ).otherwise(F.concat(F.lit("近两周销量："), double_text(F.col("sales"))))
    return forecast.select(
        params_text.alias("params"),
        F.when(
            ~is_finite(F.col("prediction")),
            F.raise_error(F.concat(F.lit("the forecast is not a finite number for SKU "), F.col("sku"))).cast("double"),
        ).otherwise(round2_exact(F.col("prediction"))).alias("result"),
        F.lit(task_id).alias("shell_task_id"),
        F.lit(finish_date).alias("finish_date"),
        remark.alias("remark"),
        F.lit(begin_date).alias("begin_date"),
        "sku",
        "result_type",
        "pt",
    )


def forecast_route_summary(forecast: DataFrame) -> DataFrame:
    """Per pt and route: products, total forecast and number of negative forecasts."""
    return forecast.groupBy("pt", "result_type").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("prediction").alias("total_prediction"),
        F.count(F.when(F.col("prediction") < 0, True)).alias("negative_predictions"),
    )


def regression_vs_baseline(products: DataFrame, sales: DataFrame, params: ForecastParams) -> DataFrame:
    """Each regression series' forecast beside the baseline it would otherwise get."""
    params = params.validated()
    daily, routed = prepare_run(products, forecast_daily(sales, params), params)
    results = regression_results(daily, routed, params)
    activity = (
        routed.filter(F.col("result_type") == 1)
        .select(F.col("id").alias("product_id"), "pt", "active_rows", "sales_14d")
        .dropDuplicates(["product_id", "pt"])
    )
    baseline = F.col("sales_14d") * F.lit(float(params.avg_coefficient))
    return results.join(activity, ["product_id", "pt"]).select(
        "product_id",
        "pt",
        "active_rows",
        "sales_14d",
        F.col("prediction").alias("regression_prediction"),
        baseline.alias("baseline_prediction"),
        (F.col("prediction") - baseline).alias("difference"),
    )


def forecast_multi_horizon(
    products: DataFrame, sales: DataFrame, params: ForecastParams, horizons: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Forecasts of every distinct valid series for several horizons in one plan."""
    horizons = [int(h) for h in horizons]
    for h in horizons:
        params.replace(horizon=h).validated()
    params = params.validated()
    daily, routed = prepare_run(products, forecast_daily(sales, params, horizons), params)
    regression = regression_results(daily, routed, params, horizons).select(
        "product_id", "pt", "horizon", F.lit(1).alias("result_type"), "prediction"
    )
    baseline = (
        baseline_forecast(routed, params.avg_coefficient)
        .select(F.col("id").alias("product_id"), "pt", "prediction")
        .dropDuplicates(["product_id", "pt"])
        .select(
            "product_id",
            "pt",
            F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"),
            F.lit(0).alias("result_type"),
            "prediction",
        )
    )
    return regression.unionByName(baseline)


def regression_step_sweep(
    products: DataFrame, sales: DataFrame, params: ForecastParams, steps: Sequence[float] = (0.01, 0.1, 1.0)
) -> DataFrame:
    """Every regression series trained with each step size: forecast, error, steps used."""
    steps = [float(s) for s in steps]
    for s in steps:
        params.replace(step_size=s).validated()
    params = params.validated()
    daily, routed = prepare_run(products, forecast_daily(sales, params), params)
    return regression_results(daily, routed, params, steps=steps).select(
        "product_id", "pt", "step_size", "prediction", "mse", "iterations_used"
    )


def forecast_backtest(products: DataFrame, sales: DataFrame, params: ForecastParams) -> DataFrame:
    """Forecast as of ``C = as_of - H`` and compare with the sales of ``[C, C + H)``.

    One scan covers both the replayed forecast's history and the outcome window.
    """
    params = params.validated()
    cutoff = params.as_of - dt.timedelta(days=params.horizon)
    replay = params.replace(as_of=cutoff)
    outcome_end = cutoff + dt.timedelta(days=params.horizon)
    daily = materialize(daily_sales(sales, history_begin(cutoff, params.horizon), outcome_end), "sales-daily")
    history = daily.filter(F.col("sale_date") < F.lit(cutoff))
    routed = materialize(routed_products(products, history, replay), "routed-products")
    forecast = forecast_records(routed, regression_results(history, routed, replay), replay)
    series = forecast.select("product_id", "pt", "result_type", "prediction").dropDuplicates(
        ["product_id", "pt"]
    )
    actual = (
        daily.filter(day_range(F.col("sale_date"), cutoff, outcome_end))
        .groupBy("product_id", "pt")
        .agg(F.sum("day_sum").alias("actual"))
    )
    joined = series.join(actual, ["product_id", "pt"], "left")
    actual_value = F.coalesce(F.col("actual"), F.lit(0.0))
    return joined.select(
        "product_id",
        "pt",
        "result_type",
        "prediction",
        actual_value.alias("actual"),
        (F.col("prediction") - actual_value).alias("error"),
    )


def forecast_accuracy_by_route(backtest: DataFrame) -> DataFrame:
    """Backtest accuracy per pt and route.

    ``series`` counts the replayed series; ``mean_abs_error`` and ``mean_error`` (bias:
    positive means over-forecast) average over them; ``weighted_abs_error`` is the sum of
    absolute errors over the sum of absolute actual sales (NULL when nothing sold).
    """
    abs_error = F.abs(F.col("error"))
    total_actual = F.sum(F.abs(F.col("actual")))
    return backtest.groupBy("pt", "result_type").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("actual").alias("total_actual"),
        F.sum("prediction").alias("total_prediction"),
        F.avg(abs_error).alias("mean_abs_error"),
        F.avg("error").alias("mean_error"),
        F.when(total_actual > 0, F.sum(abs_error) / total_actual).alias("weighted_abs_error"),
    )


def material_demand_forecast(forecast: DataFrame, explosion: DataFrame) -> DataFrame:
    """Forecast demand per leaf material and pt: sum of prediction x units per product."""
    series = forecast.select("product_id", "pt", "prediction").dropDuplicates(["product_id", "pt"])
    keyed = series.select(F.col("product_id").cast("string").alias("root_id"), "pt", "prediction")
    joined = keyed.join(explosion, keyed["root_id"] == explosion["product_id"])
    return joined.groupBy("composition_id", "pt").agg(
        F.sum(F.col("prediction") * F.col("composition_num")).alias("demand")
    )
