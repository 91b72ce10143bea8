"""Net requirements against a plain recursion over hand-built bills of materials."""

import random
from functools import cache

import pytest
from fixtures import AS_OF, bom_edges, bom_products, forecast_sales

from shelfcast.operators.bom import BomCycle, BomDefect, bom_explosion
from shelfcast.plans.forecast import ForecastParams, material_demand_forecast
from shelfcast.plans.requirements import net_requirements, net_requirements_job
from shelfcast.sources.tables import BOM_EDGE_SCHEMA, STOCK_SCHEMA

FORECAST = "product_id long, pt int, prediction double"


def plain_plan(series, edges, stock):
    """Every node a series reaches in its ``pt``, netted after all its parents."""
    follow = [(p, c, n) for p, c, n in edges if p is not None and p != c]
    held = {}
    for node, pt, units in stock:
        held[str(node), pt] = held.get((str(node), pt), 0.0) + (units or 0.0)
    reached = set()
    waiting = [(str(i), pt) for i, pt, _ in series]
    while waiting:
        node, pt = waiting.pop()
        if (node, pt) not in reached:
            reached.add((node, pt))
            waiting += [(c, pt) for p, c, _ in follow if p == node]
    own = {(str(i), pt): x for i, pt, x in series}

    @cache
    def plan(node, pt):
        gross = own.get((node, pt), 0.0) + sum(plan(p, pt)[2] * n for p, c, n in follow if c == node and (p, pt) in reached)
        on_hand = held.get((node, pt), 0.0)
        return gross, on_hand, max(gross - on_hand, 0.0)

    parents = {p for p, _, _ in follow}
    return {(node, pt): (*plan(node, pt), node in parents) for node, pt in reached}


def planned(spark, series, edges, stock, ids):
    rows = net_requirements(
        spark.createDataFrame(series, FORECAST), bom_products(spark, ids),
        spark.createDataFrame(edges, BOM_EDGE_SCHEMA), spark.createDataFrame(stock, STOCK_SCHEMA),
    ).collect()
    found = {(r.node_id, r.pt): (r.gross, r.on_hand, r.net, r.make) for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same_plan(found, expected):
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=1e-9), key


def test_odd_rows(spark):
    series = [(1, 0, 10.0), (1, 0, 10.0), (2, 0, -3.0), (2, 1, 4.0), (5, 1, 0.0)]
    edges = [("1", "2", 2.0), ("1", "4", 1.0), ("2", "4", 3.0), ("2", "4", 3.0), ("2", "007", 1.0), ("2", "2", 9.0), (None, "4", 1.0), ("8", "9", None)]
    stock = [(2, 0, 5.0), (2, 0, None), (4, 0, -1.0), (7, 0, 100.0), (4, 1, 1000.0), (9, 0, 1.0)]
    found = planned(spark, series, edges, stock, [1, 2, 5])
    assert found["2", 0] == (17.0, 5.0, 12.0, True)
    assert found["4", 0] == (82.0, -1.0, 83.0, False)
    assert found["007", 0] == (12.0, 0.0, 12.0, False)
    assert found["4", 1] == (24.0, 1000.0, 0.0, False)
    assert_same_plan(found, plain_plan(series, edges, stock))


def test_random_bills_of_materials(spark):
    rng = random.Random(3)
    edges = [(str(a), str(rng.randint(a + 4, 40)), float(rng.randint(0, 4))) for a in range(1, 30) for _ in range(rng.randint(0, 3))]
    series = [(i, pt, float(rng.randint(-2, 9))) for i in range(1, 20, 3) for pt in (0, 1)]
    stock = [(i, rng.randint(0, 1), float(rng.randint(-2, 30))) for i in range(1, 41)]
    assert_same_plan(planned(spark, series, edges, stock, range(1, 20)), plain_plan(series, edges, stock))


def test_without_stock_leaves_need_the_material_demand(spark):
    forecast = spark.createDataFrame([(1, 0, 2.5), (2, 0, 3.0), (7, 1, 1.0)], FORECAST)
    products, edges = bom_products(spark), bom_edges(spark)
    demand = material_demand_forecast(forecast, bom_explosion(products, edges)).collect()
    plan = net_requirements(forecast, products, edges, spark.createDataFrame([], STOCK_SCHEMA))
    leaves = {(r.node_id, r.pt): r.net for r in plan.where("not make").collect()}
    assert leaves == pytest.approx({(r.composition_id, r.pt): r.demand for r in demand})


def test_no_rows_without_series(spark):
    assert planned(spark, [], [("1", "2", 2.0)], [], [1]) == {}
    assert planned(spark, [], [], [], []) == {}


def test_job_publishes_and_a_failed_run_changes_nothing(spark, database):
    table = f"{database}.net_requirements"
    stock = spark.createDataFrame([(4, 0, 30.0)], STOCK_SCHEMA)

    def run(edges):
        return net_requirements_job(spark, bom_products(spark, [2]), forecast_sales(spark), edges, stock, table, ForecastParams(as_of=AS_OF))

    for _ in range(2):
        rows = {tuple(r) for r in run(bom_edges(spark)).collect()}
        assert rows == {("2", 0, 7.0, 0.0, 7.0, True), ("4", 0, 35.0, 30.0, 5.0, False)}
    with pytest.raises(BomDefect):
        run(bom_edges(spark, [("4", "5", None)]))
    with pytest.raises(BomCycle):
        run(bom_edges(spark, [("4", "2", 1.0)]))
    assert {tuple(r) for r in spark.table(table).collect()} == rows
