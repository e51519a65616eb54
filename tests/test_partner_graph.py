"""Partner-linked groups agree with a union-find over the same links."""

from firmlake.operators.partner_graph import connected_components
from firmlake.plans import jobs
from tests.compare import duckdb_rows
from tests.conftest import data_root


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_components_of_a_small_graph(spark):
    # a chain, a triangle, a single edge and a long path given out of order
    edges = [("5", "3"), ("3", "9"), ("9", "1"), ("a", "b"), ("b", "c"), ("c", "a"),
             ("x", "y"), ("p8", "p7"), ("p1", "p2"), ("p3", "p2"), ("p5", "p4"), ("p4", "p3"),
             ("p6", "p5"), ("p7", "p6")]
    df = spark.createDataFrame(edges, "x string, y string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    expected = {k: v[0] for k, v in _union_find(edges).items()}
    assert got == expected


def test_partner_linked_groups_match_union_find(spark):
    source = f"{data_root()}/sf0.01"
    sql = open("firmlake/operators/companies_sharing_partners.sql", encoding="utf-8").read()
    _, pairs = duckdb_rows(source, sql)
    expected = _union_find([(a, b) for a, b, _ in pairs])
    got = {r["company_id"]: (r["group_id"], r["group_size"]) for r in jobs.partner_linked_groups(spark, source).collect()}
    assert got == expected
