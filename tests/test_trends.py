import math

import pytest
from pyspark.sql import functions as F

from reviewlake.jobs import trends as J
from reviewlake.jobs.common import stored
from reviewlake.operators.suggest import reviewer_ranking
from tests.oracle import assert_same, duckdb_frame

CASES = [(J.open_pull_backlog, J.OPEN_PULL_BACKLOG_SQL), (J.contributor_retention, J.CONTRIBUTOR_RETENTION_SQL),
         (J.repository_bus_factor, J.REPOSITORY_BUS_FACTOR_SQL), (J.pull_lifecycle, J.PULL_LIFECYCLE_SQL),
         (J.dashboard_events, J.DASHBOARD_EVENTS_SQL)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, roots, job, sql, scale):
    assert_same(job(spark, roots[scale]), roots[scale], sql)


def test_response_percentiles_are_near_the_exact_rank(spark, roots):
    want = duckdb_frame(roots["sf0.01"], J.REVIEWER_RESPONSES_SQL).set_index("user_id")["hours"]
    rows = J.reviewer_response_percentiles(spark, roots["sf0.01"]).collect()
    assert {r.user_id for r in rows} == set(want.index)
    for r in rows:
        hours, n = want[r.user_id], len(want[r.user_id])
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            rank, off = math.ceil(q * n), max(1, n // 100)
            assert hours[max(1, rank - off) - 1] - 1e-9 <= value <= hours[min(n, rank + off) - 1] + 1e-9


def test_suggested_reviewers(spark, roots):
    """Reviews of the last PRs are held out: the ranking names their reviewers
    at least as often as each repository's most active ones."""
    s = stored(spark, roots["sf0.01"])
    pulls, reviews = s.pulls.cache(), s.reviews.cache()
    cut = pulls.select(F.percentile_approx(F.unix_micros("created_at"), 0.8)).collect()[0][0]
    late = pulls.where(F.unix_micros("created_at") > cut)
    key = ["_org", "_repo", "_pull_number"]
    keys = late.select("_org", "_repo", F.col("number").alias("_pull_number"), F.col("user.id").alias("author_id"))
    past = reviews.join(keys, key, "left_anti")
    truth = (reviews.join(keys, key).select(*key, "author_id", F.col("user.id").alias("reviewer_id"))
             .where("reviewer_id <> author_id").distinct())
    ranking = reviewer_ranking(pulls, past)
    hits = truth.join(ranking, ["_org", "_repo", "author_id", "reviewer_id"]).count()
    active = (past.where("user.id is not null").groupBy("_org", "_repo", F.col("user.id").alias("reviewer_id")).count()
              .selectExpr("*", "row_number() over (partition by _org, _repo order by count desc, reviewer_id) as r")
              .where("r <= 3"))
    assert hits >= truth.join(active, ["_org", "_repo", "reviewer_id"]).count() > 0
    suggested = J.suggest_reviewers(spark, roots["sf0.01"]).collect()
    assert suggested and all(r.rank in (1, 2, 3) and 0 <= r.score <= 1 for r in suggested)
