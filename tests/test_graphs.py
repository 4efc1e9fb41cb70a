import pytest

from reviewlake.jobs import graphs as J
from reviewlake.jobs.common import STORED_CTES
from reviewlake.operators import graph as G
from tests.oracle import assert_same, duckdb_frame


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_of_a_built_graph(spark):
    edges = [(1, 2), (2, 3), (3, 3), (10, 11), (12, 11), (20, 21), (21, 22), (22, 23),
             (23, 24), (24, 25), (25, 26), (26, 20), (1, 2)]
    vertices = sorted({x for e in edges for x in e} | {40, 41})
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame([(x,) for x in vertices], "v bigint")
    got = {r["v"]: (r["component"], r["size"]) for r in
           G.component_sizes(G.connected_components(v, G.undirected_edges(e))).collect()}
    assert got == union_find(vertices, edges)


def test_chains_with_cycles_and_self_loops(spark):
    succ = {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: None, 7: 6, 8: 8, 9: 8}
    nodes = spark.createDataFrame([("o", v, s) for v, s in succ.items()],
                                  "_org string, v bigint, succ bigint")
    got = {r["v"]: (r["root"], r["depth"]) for r in G.resolve_chains(nodes, ["_org"]).collect()}
    assert got == {1: (None, 3), 2: (None, 3), 3: (None, 3), 4: (None, 4), 5: (None, 5),
                   6: (6, 0), 7: (6, 1), 8: (None, 1), 9: (None, 2)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_team_roots_match_recursive_sql(spark, roots, scale):
    assert_same(J.team_hierarchy_roots(spark, roots[scale]), roots[scale],
                J.TEAM_HIERARCHY_ROOTS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_collaboration_matches_union_find(spark, roots, scale):
    sql = "WITH " + STORED_CTES + """
    SELECT p."user".id AS a, x.uid AS b FROM stored_pulls p JOIN (
      SELECT _org, _repo, _pull_number, "user".id AS uid FROM stored_reviews
      UNION ALL SELECT _org, _repo, _pull_number, "user".id FROM stored_comments) x
    ON x._org = p._org AND x._repo = p._repo AND x._pull_number = p.number
    WHERE p."user".id IS NOT NULL AND x.uid IS NOT NULL"""
    edges = [tuple(map(int, r)) for r in duckdb_frame(roots[scale], sql).itertuples(index=False)]
    users = duckdb_frame(roots[scale], "WITH " + STORED_CTES + " SELECT DISTINCT user_id FROM events")
    vertices = [int(u) for u in users["user_id"]]
    got = {r["user_id"]: (r["component"], r["size"])
           for r in J.collaboration_components(spark, roots[scale]).collect()}
    assert got == union_find(vertices, edges)


def test_long_chain_with_scattered_ids_is_one_component(spark):
    """1, 1000, 999, ..., 2: each vertex's smallest neighbour says little about
    the rest of the chain."""
    order = [1, *range(1000, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    vertices = spark.createDataFrame([(v,) for v in [*order, 2000]], "v long")
    got = {r["v"]: r["component"] for r in G.connected_components(vertices, edges).collect()}
    assert got == {**dict.fromkeys(order, 1), 2000: 2000}
