import random

import pytest
from fixtures import bom_edges, bom_products
from pyspark.sql import functions as F

from shelfcast.operators import bom, bom_check
from shelfcast.sources.tables import BOM_EDGE_SCHEMA

EXPECTED = {("1", "4"): 31.0, ("1", "9"): 3.0, ("2", "4"): 5.0, ("5", "5"): 1.0, ("6", "6"): 1.0, ("7", "4"): 0.0}


def _explode(products, edges):
    return {(r[0], r[1]): r[2] for r in bom.bom_explosion(products, edges).collect()}


def test_hand_fixture_explosion(spark):
    assert _explode(bom_products(spark), bom_edges(spark)) == EXPECTED


def test_cycle_fails_naming_nodes(spark):
    with pytest.raises(bom.BomCycle, match=r"edges on a cycle \(parent, child\): .*'4', '1'"):
        bom.bom_explosion(bom_products(spark), bom_edges(spark, [("4", "1", 1.0)]))


def test_reachable_null_child_or_quantity_fails(spark):
    with pytest.raises(bom.BomDefect, match="NULL child or quantity"):
        bom.bom_explosion(bom_products(spark), bom_edges(spark, [("1", None, 1.0)]))
    with pytest.raises(bom.BomDefect):
        bom.bom_explosion(bom_products(spark), bom_edges(spark, [("3", "11", None)]))


def test_unreachable_defects_are_ignored(spark):
    extra = [("8", None, 1.0), ("8", "12", None)]
    assert _explode(bom_products(spark), bom_edges(spark, extra)) == EXPECTED


def test_ids_match_as_exact_text(spark):
    got = _explode(bom_products(spark, [7]), bom_edges(spark, [("7", "004", 2.0)]))
    assert got == {("7", "4"): 0.0, ("7", "004"): 2.0}


def test_splitting_an_edge_changes_nothing(spark):
    edges = [e for e in bom_edges(spark).collect() if tuple(e) != ("1", "3", 3.0)]
    split = spark.createDataFrame(edges + [("1", "3", 1.0), ("1", "3", 2.0)], BOM_EDGE_SCHEMA)
    assert _explode(bom_products(spark), split) == EXPECTED


def test_depth_paths_and_where_used(spark):
    products, edges = bom_products(spark), bom_edges(spark)
    depth = {r["product_id"]: (r["max_depth"], r["leaf_count"], r["path_count"])
             for r in bom.bom_depth(products, edges).collect()}
    assert depth == {"1": (2, 2, 4), "2": (1, 1, 1), "5": (0, 1, 1), "6": (0, 1, 1), "7": (1, 1, 1)}
    paths = sorted((r["product_id"], tuple(r["path"]), r["composition_num"])
                   for r in bom.bom_paths(products, edges).collect())
    assert paths == [
        ("1", ("1", "2", "4"), 10.0), ("1", ("1", "3", "4"), 21.0), ("1", ("1", "3", "9"), 1.5),
        ("1", ("1", "3", "9"), 1.5), ("2", ("2", "4"), 5.0), ("5", ("5",), 1.0), ("6", ("6",), 1.0),
        ("7", ("7", "4"), 0.0),
    ]
    used = {r[0]: (r[1], r[2]) for r in bom.bom_where_used(bom.bom_explosion(products, edges)).collect()}
    assert used == {"4": (3, 36.0), "9": (1, 3.0), "5": (1, 1.0), "6": (1, 1.0)}


def test_levels_and_indented_rows(spark):
    products, edges = bom_products(spark), bom_edges(spark)
    levels = bom.bom_levels(products, edges)
    indented = {(r["product_id"], r["node_id"], r["depth"]): (r["quantity"], r["is_leaf"])
                for r in levels.collect()}
    assert indented[("1", "2", 1)] == (2.0, False)
    assert indented[("1", "3", 1)] == (3.0, False)
    assert indented[("1", "4", 2)] == (31.0, True)
    assert indented[("1", "9", 2)] == (3.0, True)
    assert indented[("1", "1", 0)] == (1.0, False)
    one_level = bom.bom_levels(products, edges, stop_at=1).filter(F.col("depth") == 1)
    assert one_level.count() == 4


def test_repeated_catalog_rows_give_one_root(spark):
    products = bom_products(spark).unionByName(bom_products(spark, [5]))
    assert bom.bom_roots(products).count() == 5
    assert _explode(products, bom_edges(spark)) == EXPECTED


def test_edge_check_finds_cycles_and_defects(spark):
    edges = bom_edges(spark, [
        ("4", "10", 1.0), ("10", "11", 1.0), ("11", "10", 1.0),
        ("11", "12", 1.0), ("12", "13", 1.0), ("13", "12", 1.0),
        ("8", None, 1.0), ("1", "13", None),
    ])
    rows = {(r["product_id"], r["composition_id"], r["problem"]): (r["occurrences"], r["reachable"])
            for r in bom_check.bom_edge_check(bom_products(spark), edges).collect()}
    cycles = sorted((p, c) for p, c, problem in rows if problem == "cycle")
    assert cycles == [("10", "11"), ("11", "10"), ("12", "13"), ("13", "12")]
    assert rows[("3", "9", "repeated")] == (2, True)
    assert rows[("2", "2", "self_edge")] == (1, True)
    assert rows[("8", None, "null_child")] == (1, False)
    assert rows[("1", "13", "null_quantity")] == (1, True)
    assert rows[(None, "4", "null_parent")] == (1, False)
    assert rows[("10", "11", "cycle")] == (1, True)


def test_acyclic_graph_has_no_cycle_edges(spark):
    assert bom_check.cycle_edges(bom_edges(spark)).count() == 0


def _edge_table(spark, rows):
    return spark.createDataFrame(rows, BOM_EDGE_SCHEMA)


def _on_cycles(pairs):
    """Edges between different nodes that reach each other, by search from every node."""
    ahead = {}
    for a, b in pairs:
        ahead.setdefault(a, set()).add(b)
    reached = {}
    for start in ahead:
        seen, todo = set(), [start]
        while todo:
            for b in ahead.get(todo.pop(), ()):
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        reached[start] = seen
    return {(a, b) for a, b in pairs if a != b and a in reached.get(b, ())}


def test_cycle_edges_match_a_search_from_every_node(spark):
    rng = random.Random(7)
    pairs = {(f"{g}-{rng.randrange(12)}", f"{g}-{rng.randrange(12)}") for g in range(12) for _ in range(g + 8)}
    pairs |= {(f"x{i}", f"x{i + 1}") for i in range(40)} | {("x40", "0-0"), ("x41", "x41")}
    found = bom_check.cycle_edges(_edge_table(spark, [(a, b, 1.0) for a, b in sorted(pairs)])).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _on_cycles(pairs)


def test_a_long_ring_and_a_long_chain(spark):
    ring = [(f"r{i}", f"r{(i + 1) % 10_000}", 1.0) for i in range(10_000)]
    chain = [(f"c{i}", f"c{i + 1}", 1.0) for i in range(150)]
    found = bom_check.cycle_edges(_edge_table(spark, [*ring, *chain, ("c150", "r0", 1.0)]))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a, b, _ in ring)


def test_a_walk_that_looks_for_cycles_goes_on_without_them(spark, monkeypatch):
    monkeypatch.setattr(bom, "FIRST_CYCLE_CHECK", 8)
    chain = _edge_table(spark, [(str(i), str(i + 1), 1.0) for i in range(1, 20)])
    assert _explode(bom_products(spark, [1]), chain) == {("1", "20"): 1.0}


def test_deep_chain_is_walked_to_its_end(spark):
    chain = _edge_table(spark, [(str(i), str(i + 1), 1.0) for i in range(1, 31)])
    assert _explode(bom_products(spark, [1]), chain) == {("1", "31"): 1.0}


def test_many_repeated_edges_do_not_overflow(spark):
    edges = _edge_table(spark, [(str(i), str(i + 1), 1.0) for i in range(1, 8) for _ in range(1000)])
    assert _explode(bom_products(spark, [1]), edges) == {("1", "8"): 1e21}


def test_paths_fail_on_a_cycle_of_repeated_edges(spark):
    edges = _edge_table(spark, [("1", "2", 1.0), ("2", "1", 1.0)] * 5)
    with pytest.raises(bom.BomCycle, match="'2', '1'"):
        bom.bom_paths(bom_products(spark, [1]), edges)


def test_one_level_fails_only_on_paths_that_reach_it(spark):
    edges = _edge_table(spark, [("1", "2", 2.0), ("2", "1", 3.0), ("1", "9", None), ("1", None, 1.0)])

    def level(k):
        rows = bom.bom_levels(bom_products(spark, [1]), edges, stop_at=k).where(F.col("depth") == k).collect()
        return {(r["node_id"], r["quantity"]) for r in rows}

    assert level(2) == {("1", 6.0)}
    assert level(4) == {("1", 36.0)}
    with pytest.raises(bom.BomDefect):
        level(1)
    with pytest.raises(bom.BomDefect):
        level(3)
