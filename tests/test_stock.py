import pytest
from fixtures import bom_products

from shelfcast.plans import stock
from shelfcast.plans.materials import NonIntegerId
from shelfcast.sources.tables import STOCK_SCHEMA

STOCK = [(4, 0, 10.0), (4, 0, None), (4, 0, -1.0), (4, 1, 99.0), (9, 0, -3.0), (5, 0, 2.5)]


def test_shortfall_by_material_and_pt(spark):
    rows = [("4", 0, 8.0), ("004", 0, 2.0), ("4", 1, 99.0), ("9", 0, 1.0), ("8", 0, 0.5), ("5", 0, 1.0)]
    demand = spark.createDataFrame(rows, "composition_id string, pt int, demand double")
    got = stock.material_shortfall(demand, spark.createDataFrame(STOCK, STOCK_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(4, 0, 10.0, 9.0, 1.0), (9, 0, 1.0, -3.0, 4.0), (8, 0, 0.5, 0.0, 0.5)}
    with pytest.raises(NonIntegerId):
        stock.material_shortfall(demand.selectExpr("'4x' composition_id", "pt", "demand"), spark.createDataFrame(STOCK, STOCK_SCHEMA))


def test_buildable_units_and_their_limit(spark):
    explosion = spark.createDataFrame(
        [("1", "4", 1.0), ("1", "004", 2.0), ("1", "5", 0.5), ("2", "4", 1.0), ("2", "9", 1.0), ("5", "5", 1.0), ("7", "4", 0.0)],
        "product_id string, composition_id string, composition_num double",
    )
    products = bom_products(spark, [1, 2, 5, 5, 7])
    got = stock.buildable_units(products, explosion, spark.createDataFrame(STOCK, STOCK_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 3.0, 4), (2, 0, 0.0, 9), (5, 0, 2.5, 5), (7, 0, None, None)]
