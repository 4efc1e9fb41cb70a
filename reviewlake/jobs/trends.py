"""Reports on how PRs, repositories and contributors develop, and the event
table that charts are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs.common import STORED_CTES, stored
from reviewlake.operators import suggest as S
from reviewlake.operators import trends as T
from reviewlake.session import new_output_dir


def open_pull_backlog(spark: SparkSession, root: str) -> DataFrame:
    """PRs opened, ended and left open per repository and month."""
    return T.open_pull_backlog(stored(spark, root).pulls)


OPEN_PULL_BACKLOG_SQL = "WITH " + STORED_CTES + """,
p AS (SELECT _org, _repo, created_at AS a, coalesce(merged_at, closed_at) AS b FROM stored_pulls
      WHERE state <> 'closed' OR coalesce(merged_at, closed_at) IS NOT NULL),
c AS (SELECT _org, _repo, date_trunc('month', a)::DATE AS month, 1 AS o, 0 AS e FROM p
      UNION ALL SELECT _org, _repo, date_trunc('month', b)::DATE, 0, 1 FROM p WHERE b IS NOT NULL),
m AS (SELECT _org, _repo, unnest(generate_series(min(month), (SELECT max(month) FROM c), INTERVAL 1 MONTH))::DATE AS month
      FROM c GROUP BY _org, _repo)
SELECT m._org, m._repo, m.month,
       coalesce(sum(o) FILTER (WHERE c.month = m.month), 0)::BIGINT AS opened,
       coalesce(sum(e) FILTER (WHERE c.month = m.month), 0)::BIGINT AS ended, sum(o - e)::BIGINT AS backlog
FROM m JOIN c ON c._org = m._org AND c._repo = m._repo AND c.month <= m.month GROUP BY ALL"""


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many contributors of each starting month are active later."""
    s = stored(spark, root)
    return T.contributor_retention(s.pulls, s.reviews, s.comments)


CONTRIBUTOR_RETENTION_SQL = "WITH " + STORED_CTES + """,
a AS (SELECT DISTINCT user_id, date_trunc('month', event_at)::DATE AS month FROM events WHERE event_at IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
n AS (SELECT cohort, count(*) AS contributors FROM f GROUP BY cohort)
SELECT cohort, datediff('month', cohort, month)::INT AS months_since, contributors, count(*) AS active,
       count(*) / contributors AS share
FROM a JOIN f USING (user_id) JOIN n USING (cohort) GROUP BY cohort, month, contributors"""


def repository_bus_factor(spark: SparkSession, root: str) -> DataFrame:
    """The fewest authors who opened half of each repository's PRs."""
    return T.repository_bus_factor(stored(spark, root).pulls)


REPOSITORY_BUS_FACTOR_SQL = "WITH " + STORED_CTES + """,
a AS (SELECT _org, _repo, "user".id AS u, count(*) AS n FROM stored_pulls WHERE "user".id IS NOT NULL GROUP BY ALL),
r AS (SELECT _org, _repo, n, sum(n) OVER (PARTITION BY _org, _repo) AS pulls,
             sum(n) OVER (PARTITION BY _org, _repo ORDER BY n DESC, u) - n AS before FROM a)
SELECT _org, _repo, max(pulls)::BIGINT AS pulls, count(*) AS authors,
       count(*) FILTER (WHERE 2 * before < pulls) AS bus_factor FROM r GROUP BY ALL"""


def pull_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """How long each stored PR waited for review, approval and its end."""
    s = stored(spark, root)
    return T.pull_lifecycle(s.pulls, s.reviews, s.comments)


PULL_LIFECYCLE_SQL = "WITH " + STORED_CTES + """,
r AS (SELECT _org, _repo, _pull_number AS number, count(*) AS reviews, min(submitted_at) AS a,
             min(submitted_at) FILTER (WHERE state = 'APPROVED') AS b FROM stored_reviews GROUP BY ALL),
c AS (SELECT _org, _repo, _pull_number AS number, count(*) AS comments FROM stored_comments GROUP BY ALL)
SELECT _org, _repo, number, (epoch_us(a) - epoch_us(created_at)) / 3.6e9 AS hours_to_review,
       (epoch_us(b) - epoch_us(created_at)) / 3.6e9 AS hours_to_approval,
       (epoch_us(coalesce(merged_at, closed_at)) - epoch_us(created_at)) / 3.6e9 AS hours_to_end,
       coalesce(reviews, 0) AS reviews, coalesce(comments, 0) AS comments
FROM stored_pulls LEFT JOIN r USING (_org, _repo, number) LEFT JOIN c USING (_org, _repo, number)"""


def reviewer_response_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How fast each reviewer gives a first review."""
    s = stored(spark, root)
    return T.reviewer_response_percentiles(s.pulls, s.reviews)


# All values of each reviewer, in order, to check percentiles against.
REVIEWER_RESPONSES_SQL = "WITH " + STORED_CTES + """,
w AS (SELECT r."user".id AS user_id, min(epoch_us(submitted_at)) - any_value(epoch_us(p.created_at)) AS us
      FROM stored_reviews r JOIN stored_pulls p ON p._org = r._org AND p._repo = r._repo AND p.number = r._pull_number
      WHERE r."user".id IS NOT NULL AND submitted_at IS NOT NULL GROUP BY r._org, r._repo, r._pull_number, r."user".id)
SELECT user_id, list(us / 3.6e9 ORDER BY us) AS hours FROM w GROUP BY user_id"""


def dashboard_events(spark: SparkSession, root: str) -> DataFrame:
    """Writes who acted on which PR and when, for the charting tool."""
    s, out = stored(spark, root), new_output_dir(spark, "events")
    T.dashboard_events(s.pulls, s.reviews, s.comments).write.parquet(out)
    return spark.read.parquet(out)


DASHBOARD_EVENTS_SQL = "WITH " + STORED_CTES + """,
e AS (SELECT 'pull' AS kind, _org, id, _repo, number, "user".id AS user_id, created_at AS event_time FROM stored_pulls
      UNION ALL SELECT 'review', _org, id, _repo, _pull_number, "user".id, submitted_at FROM stored_reviews
      UNION ALL SELECT 'comment', _org, id, _repo, _pull_number, "user".id, created_at FROM stored_comments),
l AS (SELECT user_id, max(login) AS login FROM events GROUP BY user_id),
a AS (SELECT _org, _repo, number, "user".id AS author_id FROM stored_pulls)
SELECT kind, _org, id, _repo, number, user_id, login, author_id, event_time
FROM e LEFT JOIN l USING (user_id) LEFT JOIN a USING (_org, _repo, number)"""


def suggest_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Three likely reviewers for every open PR that nobody has reviewed."""
    s = stored(spark, root)
    return S.suggest_reviewers(s.pulls, s.reviews)
