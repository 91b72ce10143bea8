"""The release of sound bills of materials beside broken ones."""

from fixtures import bom_products

from shelfcast.plans.materials import material_requirements_job
from shelfcast.plans.release import bom_release_job
from shelfcast.sources.tables import BOM_EDGE_SCHEMA, COMPOSITION_SCHEMA

SOUND = [("1", "20", 2.0), ("20", "30", 3.0), ("20", "030", 1.0), ("2", "2", 1.0), (None, "1", 1.0)]
BROKEN = [
    ("3", "21", 1.0), ("21", None, 1.0),
    ("4", "22", None), ("22", "30", 1.0),
    ("5", "23", 1.0), ("23", "24", 1.0), ("24", "23", 1.0), ("24", "30", 1.0),
    ("6", "bolt", 1.0),
    ("7", "22", 1.0), ("7", "4", None), ("7", "5", 1.0), ("7", "99999999999999999999", 1.0),
    ("8", "nut", 1.0), ("nut", "30", 4.0),
]
EARLIER = [(1, 9, 9.0, 0), (3, 9, 1.0, 0), (3, 9, 1.0, 0), (4, 30, 0.5, 0), (77, 9, 1.0, 0), (1, 9, 5.0, 1), (1, 9, 5.0, 1)]


def test_broken_products_keep_their_rows(spark, database):
    table = f"{database}.composition"
    spark.createDataFrame(EARLIER, COMPOSITION_SCHEMA).write.partitionBy("pt").saveAsTable(table)
    products = bom_products(spark, [1, 1, 2, 3, 4, 5, 6, 7, 8])
    edges = spark.createDataFrame(SOUND + BROKEN, BOM_EDGE_SCHEMA)
    for _ in range(2):
        result = {r[0]: tuple(r[1:]) for r in bom_release_job(spark, products, edges, table).collect()}
        assert result == {
            1: (False, False, False, False, 4, 16.0),
            2: (False, False, False, False, 1, 1.0),
            3: (True, False, False, False, 2, 2.0),
            4: (False, True, False, False, 1, 0.5),
            5: (False, False, True, False, 0, 0.0),
            6: (False, False, False, True, 0, 0.0),
            7: (False, True, True, True, 0, 0.0),
            8: (False, False, False, False, 1, 4.0),
        }
        stored = sorted(tuple(r) for r in spark.table(table).collect())
        assert stored == sorted(
            [(1, 30, 6.0, 0), (1, 30, 2.0, 0)] * 2 + [(2, 2, 1.0, 0), (8, 30, 4.0, 0)] + [r for r in EARLIER if r[0] in (3, 4) or r[3] == 1]
        )


def test_without_defects_it_writes_what_the_requirements_run_writes(spark, database):
    products, edges = bom_products(spark, [1, 2]), spark.createDataFrame(SOUND, BOM_EDGE_SCHEMA)
    assert bom_release_job(spark, products, edges, f"{database}.released").count() == 2
    plain = material_requirements_job(spark, products, edges, f"{database}.plain").collect()
    assert sorted(spark.table(f"{database}.released").collect()) == sorted(plain)
