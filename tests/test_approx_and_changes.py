"""Queries without an exact SQL statement: approximate results checked
against exact values within their stated error, and crawl-to-crawl changes
checked against a brute-force comparison."""

import math
import os

import duckdb
import pytest

from reviewlake.jobs import activity as A
from reviewlake.jobs import quality as Q
from reviewlake.jobs.common import STORED_CTES
from tests.oracle import TABLES, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_latency_percentiles_within_rank_error(spark, roots, scale):
    waits = duckdb_frame(roots[scale], A.TIME_TO_FIRST_REVIEW_SQL)
    waits = waits[waits["hours"].notna()]
    exact = {k: sorted(g["hours"].tolist()) for k, g in waits.groupby(["_org", "_repo"])}
    got = A.review_latency_percentiles(spark, roots[scale]).collect()
    assert {(r["_org"], r["_repo"]) for r in got} == set(exact)
    for r in got:
        values = exact[(r["_org"], r["_repo"])]
        n = len(values)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_distinct_contributors_within_error(spark, roots, scale):
    sql = "WITH " + STORED_CTES + """
    SELECT _org, date_trunc('month', timezone('UTC', event_at))::DATE AS month,
           count(DISTINCT user_id) AS n FROM events WHERE event_at IS NOT NULL GROUP BY ALL"""
    exact = {(r[0], str(r[1])[:10]): r[2]
             for r in duckdb_frame(roots[scale], sql).itertuples(index=False)}
    got = {(r["_org"], str(r["month"])): r["contributors"]
           for r in A.approx_distinct_contributors(spark, roots[scale]).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.02 * n


# Fields each kind keeps after cleaning, as DuckDB expressions.
KEPT = {
    "member": "id, login, gravatar_id, type, site_admin, url",
    "review": ("id, CASE WHEN \"user\" IS NULL THEN NULL ELSE struct_pack(id := \"user\".id, "
               "login := \"user\".login, site_admin := \"user\".site_admin, url := \"user\".url) "
               "END AS u, state, body, submitted_at, html_url, pull_request_url"),
    "comment": ("id, pull_request_review_id, CASE WHEN \"user\" IS NULL THEN NULL ELSE "
                "struct_pack(id := \"user\".id, login := \"user\".login) END AS u, body, path, "
                "created_at, url"),
}
SOURCE = {"member": "stored_members", "review": "stored_reviews", "comment": "stored_comments"}


def _stored_of_run(root, run, kind):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}') WHERE _run = {run}")
    rows = con.execute("WITH " + STORED_CTES + f" SELECT _org, {KEPT[kind]} FROM {SOURCE[kind]}"
                       ).fetchall()
    return {(r[0], r[1]): r[1:] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_entity_changes_match_brute_force(spark, roots, scale):
    got = {(r["kind"], r["status"]): r["ids"]
           for r in Q.entity_changes_between_runs(spark, roots[scale]).collect()}
    for kind in KEPT:
        old, new = _stored_of_run(roots[scale], 1, kind), _stored_of_run(roots[scale], 2, kind)
        want = {"added": len(new.keys() - old.keys()),
                "removed_or_unseen": len(old.keys() - new.keys()),
                "changed": sum(1 for k in old.keys() & new.keys() if old[k] != new[k]),
                "same": sum(1 for k in old.keys() & new.keys() if old[k] == new[k])}
        for status, n in want.items():
            assert got.get((kind, status), 0) == n, (kind, status)


def test_row_digest_tells_apart_what_equality_does(spark):
    """Digests are equal exactly when the rows are: a null moved to another
    field, a nested null moved, a microsecond, or an empty string against a
    null all count as changes; identical rows with nulls are equal."""
    import datetime as dt

    from reviewlake.operators.quality import row_digest

    t = dt.datetime(2024, 5, 1, 12, 0, 0, 1)
    schema = "k int, a string, b string, u struct<x:string,y:string>, at timestamp"
    rows = [
        (1, None, "x", ("p", None), t),
        (2, "x", None, ("p", None), t),               # null moved to the other field
        (3, None, "x", (None, "p"), t),               # nested null moved
        (4, None, "x", ("p", None), t + dt.timedelta(microseconds=1)),
        (5, "", "x", ("p", None), t),                 # empty string, not null
        (6, None, "x", ("p", None), t),               # same as row 1
        (7, None, "x", None, t),                      # null object
    ]
    df = spark.createDataFrame(rows, schema)
    digests = {r["k"]: r["d"] for r in
               df.select("k", row_digest(["a", "b", "u", "at"]).alias("d")).collect()}
    assert digests[1] == digests[6]
    others = [digests[k] for k in (1, 2, 3, 4, 5, 7)]
    assert len(set(others)) == len(others)
