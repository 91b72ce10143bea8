"""Chooses step size and coefficient of the forecast by replaying past runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_range
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.activity import daily_sales, valid_products
from shelfcast.operators.features import history_begin
from shelfcast.plans.forecast import ForecastParams, regression_results, routed_products
from shelfcast.scratch import materialize


def _replay_key(identifier: Column) -> Column:
    return F.struct(identifier.alias("id"), F.col("replay"))


def replayed_errors(
    products: DataFrame, sales: DataFrame, params: ForecastParams, steps: Sequence[float], coefficients: Sequence[float], replays: int
) -> DataFrame:
    """Errors of past forecasts: (product_id, replay, pt, result_type, argument, error).

    Replay ``k`` forecasts as of ``as_of - (k + 1) * horizon`` and is compared with the sales
    of the horizon that followed. In each replay a product is a series of its own, whose
    days are moved forward so that all replays have the same run date. One plan so covers
    all of them, with one scan of the sales.
    """
    horizon = int(params.horizon)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(replays - 1))).alias("replay")
    cutoff = params.as_of - dt.timedelta(days=horizon)
    first = history_begin(cutoff, horizon)
    run = params.replace(as_of=cutoff)

    days = materialize(daily_sales(sales, first - dt.timedelta(days=(replays - 1) * horizon), params.as_of), "sales-daily")
    moved = days.select("*", numbers).withColumn("sale_date", F.date_add("sale_date", F.col("replay") * horizon))
    moved = moved.where(day_range(F.col("sale_date"), first, params.as_of)).withColumn("product_id", _replay_key(F.col("product_id"))).drop("replay")
    history = moved.where(F.col("sale_date") < F.lit(cutoff))
    catalog = valid_products(products).select("id", "pro_sku", "pt").distinct().select("*", numbers).withColumn("id", _replay_key(F.col("id")))
    routed = materialize(routed_products(catalog, history, run), "routed-products")

    fitted = regression_results(history, routed, run, steps=steps).select(
        "product_id", "pt", F.lit(1).alias("result_type"), F.col("step_size").alias("argument"), "prediction"
    )
    recent = routed.where("result_type = 0").select(F.col("id").alias("product_id"), "pt", "sales_14d").distinct()
    argument = F.explode(F.array(*[F.lit(float(x)) for x in coefficients])).alias("argument")
    baseline = recent.select("*", argument).select(
        "product_id", "pt", F.lit(0).alias("result_type"), "argument", (F.col("sales_14d") * F.col("argument")).alias("prediction")
    )
    actual = moved.where(F.col("sale_date") >= F.lit(cutoff)).groupBy("product_id", "pt").agg(F.sum("day_sum").alias("actual"))
    return fitted.unionByName(baseline).join(actual, ["product_id", "pt"], "left").select(
        F.col("product_id.id").alias("product_id"), "product_id.replay", "pt", "result_type", "argument",
        (F.col("prediction") - F.coalesce("actual", F.lit(0.0))).alias("error"),
    )


def forecast_tuning_job(
    products: DataFrame, sales: DataFrame, params: ForecastParams, steps: Sequence[float] = (0.01, 0.1, 1.0),
    coefficients: Sequence[float] = (0.25, 0.5, 0.75, 1.0), replays: int = 6,
) -> DataFrame:
    """Mean absolute error of past forecasts for each step size and each coefficient.

    One row per ``result_type`` and ``argument``: type 1 with the step sizes, over the
    series that were due a regression, and type 0 with the coefficients, over the others.
    ``forecasts`` counts the forecasts of all ``replays``. ``chosen`` marks the value with the
    least error of its type, the smaller one of equals; a value whose error is not a finite
    number is never chosen.
    """
    steps, coefficients = sorted({float(x) for x in steps}), sorted({float(x) for x in coefficients})
    if int(replays) < 1 or not steps or not coefficients:
        raise ValueError("tuning needs at least one replay, one step size and one coefficient")
    for step in steps:
        params.replace(step_size=step).validated()
    errors = replayed_errors(products, sales, params.validated(), steps, coefficients, int(replays))
    scored = materialize(
        errors.groupBy("result_type", "argument").agg(F.count("*").alias("forecasts"), F.avg(F.abs("error")).alias("mean_abs_error")), "tuning"
    )
    finite = is_finite(F.col("mean_abs_error"))
    order = Window.partitionBy("result_type").orderBy(finite.desc(), "mean_abs_error", "argument")
    return scored.withColumn("chosen", finite & (F.row_number().over(order) == 1))
