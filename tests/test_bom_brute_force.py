"""The explosion against a plain recursive walk over random small graphs."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcast.operators import bom
from shelfcast.sources.tables import BOM_EDGE_SCHEMA, PRODUCT_SCHEMA

NODES = [str(i) for i in range(1, 9)]


def _walk(edges, catalog):
    children = defaultdict(list)
    for parent, child, num in edges:
        if parent != child:
            children[parent].append((child, num))
    totals = defaultdict(float)

    def visit(root, node, qty):
        if not children[node]:
            totals[(root, node)] += qty
            return
        for child, num in children[node]:
            visit(root, child, qty * num)

    for root in {str(i) for i in catalog}:
        visit(root, root, 1.0)
    return dict(totals)


edge = st.tuples(st.integers(1, 8), st.integers(1, 8), st.integers(-2, 6)).map(
    lambda t: (str(min(t[0], t[1])), str(max(t[0], t[1])), t[2] / 2)
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(edge, max_size=14), catalog=st.lists(st.integers(1, 8), min_size=1, max_size=6))
def test_explosion_equals_recursive_walk(spark, edges, catalog):
    products = spark.createDataFrame([(i, f"S{i}", 0) for i in catalog], PRODUCT_SCHEMA)
    frame = spark.createDataFrame(edges, BOM_EDGE_SCHEMA)
    got = {(r[0], r[1]): r[2] for r in bom.bom_explosion(products, frame).collect()}
    want = _walk(edges, catalog)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert abs(got[key] - value) <= 1e-9 * max(1.0, abs(value)), key
