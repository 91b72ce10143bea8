"""Ready-made runs over a folder of Parquet tables, one function per report or job step.

Each function takes a Spark session and ``tables``, the folder that holds
``product.parquet``, ``sales_statistic.parquet``, ``product_composition.parquet`` and
``composition.parquet`` (and ``material_stock.parquet``), and returns a DataFrame computed with the default run
parameters (run date 2024-03-23, horizon 14, coefficient 0.5, step 0.1, 100 iterations,
tolerance 0.001, 20 active rows). Use the operator and plan modules directly for other
parameters or sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import activity, bom, bom_check, features
from shelfcast.plans import forecast, materials, stock, tuning
from shelfcast.scratch import materialize
from shelfcast.sources import tables as src

DEFAULTS = forecast.ForecastParams()


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return src.read_products(spark, f"{tables}/product.parquet")


def _sales(spark: SparkSession, tables: str) -> DataFrame:
    return src.read_sales(spark, f"{tables}/sales_statistic.parquet")


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return src.read_bom_edges(spark, f"{tables}/product_composition.parquet")


def _stored_composition(spark: SparkSession, tables: str) -> DataFrame:
    return src.read_composition_rows(spark, f"{tables}/composition.parquet")


# Sources


def scan_products(spark: SparkSession, tables: str) -> DataFrame:
    """The product catalog as the jobs receive it: (id, pro_sku, pt), rows as stored."""
    return _products(spark, tables)


def scan_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows as stored plus the parsed sales day ``sale_date``."""
    return _sales(spark, tables).select(
        "product_id", "count", "create_date", "sale_date", "pt", "update_time"
    )


def scan_bom_edges(spark: SparkSession, tables: str) -> DataFrame:
    """BOM edges as stored text and quantities."""
    return _edges(spark, tables)


def sales_input_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows the forecast skips or reads only partly, with the first reason."""
    return activity.sales_input_audit(_sales(spark, tables), _products(spark, tables), DEFAULTS.as_of)


# Activity, routing, baseline


def valid_products(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog rows with a usable SKU."""
    return activity.valid_products(_products(spark, tables))


def recent_positive_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Positive sales rows of the 30 days before the run date, flagged for the last 14."""
    return activity.recent_positive_sales(_sales(spark, tables), DEFAULTS.as_of)


def _routed(spark: SparkSession, tables: str) -> DataFrame:
    begin = DEFAULTS.as_of - dt.timedelta(days=activity.ACTIVITY_DAYS)
    daily = activity.daily_sales(_sales(spark, tables), begin, DEFAULTS.as_of)
    return forecast.routed_products(_products(spark, tables), daily, DEFAULTS)


def product_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Valid catalog rows with positive rows in 30 days and positive sales in 14 days."""
    return _routed(spark, tables).select("id", "pro_sku", "pt", "active_rows", "sales_14d")


def forecast_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Valid catalog rows routed to the regression (1) or the baseline (0)."""
    return _routed(spark, tables).select("id", "pro_sku", "pt", "active_rows", "result_type")


def baseline_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Slow sellers' forecast: positive sales of the last 14 days times the coefficient."""
    return activity.baseline_forecast(_routed(spark, tables), DEFAULTS.avg_coefficient)


# Regression features


def _series(spark: SparkSession, tables: str) -> DataFrame:
    return materialize(features.regression_series(_routed(spark, tables)), "regression-series")


def series_history(spark: SparkSession, tables: str) -> DataFrame:
    """Sales rows that the regression features of frequent sellers can depend on."""
    return features.series_history(
        _sales(spark, tables), _series(spark, tables), DEFAULTS.as_of, DEFAULTS.horizon
    )


def range_stats(spark: SparkSession, tables: str) -> DataFrame:
    """min, max and sum of each regression series over the 30 days before the run date."""
    begin = DEFAULTS.as_of - dt.timedelta(days=30)
    return features.range_stats(_sales(spark, tables), _series(spark, tables), begin, DEFAULTS.as_of)


def training_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """The 30 training dates and the prediction date of every regression series."""
    anchors = features.training_anchors(_series(spark, tables), DEFAULTS.as_of, [DEFAULTS.horizon])
    return anchors.drop("horizon")


def _prepared(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    daily = forecast.forecast_daily(_sales(spark, tables), DEFAULTS)
    return forecast.prepare_run(_products(spark, tables), daily, DEFAULTS)


def _points(spark: SparkSession, tables: str) -> DataFrame:
    daily, routed = _prepared(spark, tables)
    return forecast.regression_points(daily, routed, DEFAULTS)


def rolling_features(spark: SparkSession, tables: str) -> DataFrame:
    """The ten trailing-window features at every anchor of every regression series."""
    return _points(spark, tables).select("product_id", "pt", "point_index", "anchor_date", "features")


def forward_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each anchor's label: sales over the horizon from the anchor (NULL at the prediction point)."""
    return _points(spark, tables).select("product_id", "pt", "point_index", "label")


def scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Per-series min-max scaled features with unscaled labels: the training examples."""
    return _points(spark, tables).select(
        "product_id", "pt", "point_index", F.col("scaled").alias("features"), "label"
    )


def feature_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every feature value before and after scaling, one row per feature."""
    return features.feature_audit(_points(spark, tables))


# Models and forecasts


def _results(spark: SparkSession, tables: str) -> DataFrame:
    daily, routed = _prepared(spark, tables)
    return forecast.regression_results(daily, routed, DEFAULTS)


def regression_models(spark: SparkSession, tables: str) -> DataFrame:
    """One fitted linear model per regression series."""
    return _results(spark, tables).select("product_id", "pt", "weights", "intercept", "iterations_used")


def regression_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Each regression series' forecast from its own model."""
    return _results(spark, tables).select("product_id", "pt", "prediction")


def regression_mse(spark: SparkSession, tables: str) -> DataFrame:
    """Each regression model's in-sample mean squared error."""
    return _results(spark, tables).select("product_id", "pt", "mse")


def sales_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast records of every valid catalog row."""
    return forecast.sales_forecast(_products(spark, tables), _sales(spark, tables), DEFAULTS)


RUN_TASK_ID = "shelfcast-run"
RUN_BEGIN = "2024-03-23 02:00:00"
RUN_FINISH = "2024-03-23 02:00:00"


def forecast_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report rows of the forecast, rendered with a fixed task id and run stamps."""
    return forecast.forecast_report(sales_forecast(spark, tables), RUN_TASK_ID, RUN_BEGIN, RUN_FINISH)


def forecast_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """The forecast replayed one horizon earlier next to the sales that followed."""
    return forecast.forecast_backtest(_products(spark, tables), _sales(spark, tables), DEFAULTS)


def forecast_tuning_job(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of past forecasts by step size and by coefficient, with the best of each."""
    return tuning.forecast_tuning_job(_products(spark, tables), _sales(spark, tables), DEFAULTS)


def forecast_accuracy_by_route(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest errors per pt and route: does the regression beat the baseline?"""
    return forecast.forecast_accuracy_by_route(forecast_backtest(spark, tables))


def forecast_multi_horizon(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts of every valid series for 7, 14 and 30 days."""
    return forecast.forecast_multi_horizon(_products(spark, tables), _sales(spark, tables), DEFAULTS)


def regression_step_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Every regression series trained with step sizes 0.01, 0.1 and 1.0."""
    return forecast.regression_step_sweep(_products(spark, tables), _sales(spark, tables), DEFAULTS)


def forecast_route_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Products, total and negative forecasts per pt and route."""
    return forecast.forecast_route_summary(sales_forecast(spark, tables))


def regression_vs_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Regression forecasts beside the baseline of the same products."""
    return forecast.regression_vs_baseline(_products(spark, tables), _sales(spark, tables), DEFAULTS)


def forecast_value_check(spark: SparkSession, tables: str) -> DataFrame:
    """Forecasts that are not finite numbers (empty when the report may be written)."""
    return forecast.non_finite_forecasts(sales_forecast(spark, tables))


# Bill of materials


def bom_edge_check(spark: SparkSession, tables: str) -> DataFrame:
    """Defective BOM edge groups and whether the catalog reaches them."""
    return bom_check.bom_edge_check(_products(spark, tables), _edges(spark, tables))


def bom_edges(spark: SparkSession, tables: str) -> DataFrame:
    """The edges the explosion follows."""
    return bom.bom_edges(_edges(spark, tables))


def bom_roots(spark: SparkSession, tables: str) -> DataFrame:
    """Every catalog product as a root holding one unit of itself."""
    return bom.bom_roots(_products(spark, tables))


def bom_expand_level(spark: SparkSession, tables: str, k: int = 1) -> DataFrame:
    """Every root expanded to depth ``k`` (default 1) with summed path quantities."""
    levels = bom.bom_levels(_products(spark, tables), _edges(spark, tables), stop_at=k)
    return levels.filter(F.col("depth") == k).select("product_id", "node_id", "depth", "quantity")


def bom_leaves(spark: SparkSession, tables: str) -> DataFrame:
    """Leaves each root reaches at every depth, with their quantities."""
    levels = bom.bom_levels(_products(spark, tables), _edges(spark, tables))
    return levels.where("is_leaf").select(
        "product_id", F.col("node_id").alias("composition_id"), "depth", "quantity"
    )


def bom_explosion(spark: SparkSession, tables: str) -> DataFrame:
    """Units of each leaf material per unit of each catalog product."""
    return bom.bom_explosion(_products(spark, tables), _edges(spark, tables))


def bom_where_used(spark: SparkSession, tables: str) -> DataFrame:
    """Per leaf material: how many products need it and the units for one of each."""
    return bom.bom_where_used(bom_explosion(spark, tables))


def bom_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: deepest level, distinct leaves and number of root-to-leaf paths."""
    return bom.bom_depth(_products(spark, tables), _edges(spark, tables))


def bom_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Every root-to-leaf path with the quantity it contributes."""
    return bom.bom_paths(_products(spark, tables), _edges(spark, tables))


def bom_indented(spark: SparkSession, tables: str) -> DataFrame:
    """Every node each product reaches, by depth, with cumulative quantity and a leaf flag."""
    levels = bom.bom_levels(_products(spark, tables), _edges(spark, tables))
    return levels.select("product_id", "node_id", "depth", "quantity", "is_leaf")


def composition_change_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stored slice 0 of the composition table against a fresh explosion."""
    return materials.composition_change_report(
        _products(spark, tables), _edges(spark, tables), _stored_composition(spark, tables)
    )


def material_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast demand per leaf material and pt over the horizon."""
    products = _products(spark, tables)
    fc = forecast.sales_forecast(products, _sales(spark, tables), DEFAULTS)
    return forecast.material_demand_forecast(fc, bom.bom_explosion(products, _edges(spark, tables)))


def material_shortfall(spark: SparkSession, tables: str) -> DataFrame:
    """Materials whose forecast demand exceeds the stock on hand."""
    products = _products(spark, tables)
    fc = materialize(forecast.sales_forecast(products, _sales(spark, tables), DEFAULTS), "forecast")
    forecast.check_finite(fc)
    demand = forecast.material_demand_forecast(fc, bom.bom_explosion(products, _edges(spark, tables)))
    return stock.material_shortfall(demand, src.read_stock(spark, f"{tables}/material_stock.parquet"))


def buildable_units(spark: SparkSession, tables: str) -> DataFrame:
    """Units of each catalog product that the materials on hand are enough for."""
    on_hand = src.read_stock(spark, f"{tables}/material_stock.parquet")
    return stock.buildable_units(_products(spark, tables), bom_explosion(spark, tables), on_hand)
