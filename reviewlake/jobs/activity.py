"""Per-contributor, per-repository and per-organization activity reports over
the stored PRs, reviews and review comments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs.common import STORED_CTES, landed, stored, stored_with_detail
from reviewlake.operators import activity as A
from reviewlake.operators.scope import scoped_teams


def contributor_activity(spark: SparkSession, root: str) -> DataFrame:
    """PRs, reviews and review comments per contributor side by side, with a
    total: the question the dashboards answer."""
    s = stored(spark, root)
    return A.contributor_activity(s.pulls, s.reviews, s.comments)


CONTRIBUTOR_ACTIVITY_SQL = "WITH " + STORED_CTES + """
SELECT user_id, max(login) AS login,
       count(*) FILTER (WHERE kind = 'pulls')::BIGINT AS pulls,
       count(*) FILTER (WHERE kind = 'reviews')::BIGINT AS reviews,
       count(*) FILTER (WHERE kind = 'comments')::BIGINT AS comments,
       count(*)::BIGINT AS total
FROM events GROUP BY user_id"""


def pulls_per_contributor(spark: SparkSession, root: str) -> DataFrame:
    """Stored PRs per author."""
    return A.pulls_per_contributor(stored(spark, root).pulls)


def reviews_per_contributor(spark: SparkSession, root: str) -> DataFrame:
    """Stored reviews per reviewer."""
    return A.reviews_per_contributor(stored(spark, root).reviews)


def comments_per_contributor(spark: SparkSession, root: str) -> DataFrame:
    """Stored review comments per commenter."""
    return A.comments_per_contributor(stored(spark, root).comments)


def _per_kind_sql(kind: str) -> str:
    return "WITH " + STORED_CTES + f"""
SELECT user_id, max(login) AS login, count(*)::BIGINT AS {kind}
FROM events WHERE kind = '{kind}' GROUP BY user_id"""


PULLS_PER_CONTRIBUTOR_SQL = _per_kind_sql("pulls")
REVIEWS_PER_CONTRIBUTOR_SQL = _per_kind_sql("reviews")
COMMENTS_PER_CONTRIBUTOR_SQL = _per_kind_sql("comments")


def contributor_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per contributor and UTC calendar month: PRs opened, reviews submitted
    and review comments made."""
    s = stored(spark, root)
    return A.contributor_activity_by_month(s.pulls, s.reviews, s.comments)


CONTRIBUTOR_ACTIVITY_BY_MONTH_SQL = "WITH " + STORED_CTES + """
SELECT user_id, date_trunc('month', timezone('UTC', event_at))::DATE AS month,
       count(*) FILTER (WHERE kind = 'pulls')::BIGINT AS pulls,
       count(*) FILTER (WHERE kind = 'reviews')::BIGINT AS reviews,
       count(*) FILTER (WHERE kind = 'comments')::BIGINT AS comments,
       count(*)::BIGINT AS total
FROM events WHERE event_at IS NOT NULL GROUP BY ALL"""


def top_contributors_per_org(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active contributors of each organization."""
    s = stored(spark, root)
    return A.top_contributors_per_org(s.pulls, s.reviews, s.comments, k=10)


TOP_CONTRIBUTORS_PER_ORG_SQL = "WITH " + STORED_CTES + """,
totals AS (SELECT _org, user_id, count(*)::BIGINT AS total FROM events GROUP BY ALL)
SELECT _org, rank::INTEGER AS rank, user_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY _org ORDER BY total DESC, user_id) AS rank
  FROM totals) WHERE rank <= 10"""


def repository_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per stored repository: stored PRs, reviews, comments and distinct
    contributors."""
    s = stored(spark, root)
    return A.repository_activity(s.repositories, s.pulls, s.reviews, s.comments)


REPOSITORY_ACTIVITY_SQL = "WITH " + STORED_CTES + """,
items AS (
  SELECT 'pulls' AS kind, _org, _repo, "user".id AS user_id FROM stored_pulls
  UNION ALL SELECT 'reviews', _org, _repo, "user".id FROM stored_reviews
  UNION ALL SELECT 'comments', _org, _repo, "user".id FROM stored_comments),
per_repo AS (
  SELECT _org, _repo, count(*) FILTER (WHERE kind = 'pulls') AS pulls,
         count(*) FILTER (WHERE kind = 'reviews') AS reviews,
         count(*) FILTER (WHERE kind = 'comments') AS comments,
         count(DISTINCT user_id) AS contributors
  FROM items GROUP BY ALL)
SELECT r._org, r.id AS repo_id, r.name AS _repo,
       coalesce(p.pulls, 0)::BIGINT AS pulls, coalesce(p.reviews, 0)::BIGINT AS reviews,
       coalesce(p.comments, 0)::BIGINT AS comments,
       coalesce(p.contributors, 0)::BIGINT AS contributors
FROM stored_repos r LEFT JOIN per_repo p ON p._org = r._org AND p._repo = r.name"""


def comments_per_review(spark: SparkSession, root: str) -> DataFrame:
    """Each stored review with the number of stored comments attached to it."""
    s = stored(spark, root)
    return A.comments_per_review(s.reviews, s.comments)


COMMENTS_PER_REVIEW_SQL = "WITH " + STORED_CTES + """
SELECT r._org, r.id AS review_id, r.state,
       (SELECT count(*) FROM stored_comments c
        WHERE c._org = r._org AND c.pull_request_review_id = r.id)::BIGINT AS comments
FROM stored_reviews r"""


def time_to_first_review(spark: SparkSession, root: str) -> DataFrame:
    """How long each stored PR waited for its first submitted review."""
    s = stored(spark, root)
    return A.time_to_first_review(s.pulls, s.reviews)


FIRST_REVIEW_CTE = """,
first_review AS (
  SELECT _org, _repo, _pull_number, min(submitted_at) AS first_review_at
  FROM stored_reviews WHERE submitted_at IS NOT NULL GROUP BY ALL),
waits AS (
  SELECT p._org, p._repo, p.number, p.created_at, f.first_review_at,
         (epoch_us(f.first_review_at) - epoch_us(p.created_at)) / 3600000000.0 AS hours
  FROM stored_pulls p LEFT JOIN first_review f
    ON f._org = p._org AND f._repo = p._repo AND f._pull_number = p.number)"""

TIME_TO_FIRST_REVIEW_SQL = "WITH " + STORED_CTES + FIRST_REVIEW_CTE + """
SELECT _org, _repo, number, created_at, first_review_at, hours::DOUBLE AS hours FROM waits"""


def review_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to first review per
    repository."""
    s = stored(spark, root)
    return A.review_latency_percentiles(s.pulls, s.reviews)


def approx_distinct_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct contributors per organization and month."""
    s = stored(spark, root)
    return A.approx_distinct_contributors(s.pulls, s.reviews, s.comments)


def pull_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: open, closed-unmerged... and merged stored PRs."""
    return A.pull_merge_rate(stored(spark, root).pulls)


PULL_MERGE_RATE_SQL = "WITH " + STORED_CTES + """,
agg AS (
  SELECT _org, _repo, count(*) FILTER (WHERE state = 'open')::BIGINT AS open,
         count(*) FILTER (WHERE state = 'closed')::BIGINT AS closed,
         count(*) FILTER (WHERE state = 'closed' AND merged_at IS NOT NULL)::BIGINT AS merged
  FROM stored_pulls GROUP BY ALL)
SELECT *, CASE WHEN closed > 0 THEN merged / closed END::DOUBLE AS merge_rate FROM agg"""


def review_state_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Stored reviews per repository and review state."""
    return A.review_state_breakdown(stored(spark, root).reviews)


REVIEW_STATE_BREAKDOWN_SQL = "WITH " + STORED_CTES + """
SELECT _org, _repo, state, count(*)::BIGINT AS reviews FROM stored_reviews GROUP BY ALL"""


def reviewer_author_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Review counts per (PR author, reviewer) pair."""
    s = stored(spark, root)
    return A.reviewer_author_pairs(s.pulls, s.reviews)


REVIEWER_AUTHOR_PAIRS_SQL = "WITH " + STORED_CTES + """
SELECT p."user".id AS author_id, r."user".id AS reviewer_id, count(*)::BIGINT AS reviews,
       count(DISTINCT (p._org, p.id))::BIGINT AS pulls
FROM stored_reviews r JOIN stored_pulls p
  ON p._org = r._org AND p._repo = r._repo AND p.number = r._pull_number
WHERE p."user".id IS NOT NULL AND r."user".id IS NOT NULL AND p."user".id <> r."user".id
GROUP BY ALL"""


def comment_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The five files with the most review comments in each repository."""
    return A.comment_hotspots(stored(spark, root).comments, k=5)


COMMENT_HOTSPOTS_SQL = "WITH " + STORED_CTES + """,
counts AS (SELECT _org, _repo, path, count(*)::BIGINT AS comments
           FROM stored_comments WHERE path IS NOT NULL GROUP BY ALL)
SELECT _org, _repo, rank::INTEGER AS rank, path, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY _org, _repo
                               ORDER BY comments DESC, path COLLATE "C") AS rank
  FROM counts) WHERE rank <= 5"""

# The end of the second crawl: the default reference time for PR ages.
DEFAULT_AS_OF = dt.datetime(2025, 2, 3, 0, 0, 0, tzinfo=dt.timezone.utc)


def stale_open_pulls(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open stored PRs that nobody has reviewed yet, with their age in days."""
    s = stored(spark, root)
    return A.stale_open_pulls(s.pulls, s.reviews, as_of)


STALE_OPEN_PULLS_SQL = "WITH " + STORED_CTES + """
SELECT p._org, p._repo, p.number, p."user".id AS author_id,
       floor((epoch_us(TIMESTAMPTZ '2025-02-03 00:00:00+00') - epoch_us(p.created_at))
             / 86400000000)::BIGINT AS days_open
FROM stored_pulls p
WHERE p.state = 'open' AND NOT EXISTS (
  SELECT 1 FROM stored_reviews r WHERE r._org = p._org AND r._repo = p._repo
  AND r._pull_number = p.number AND r.submitted_at IS NOT NULL)"""


def pull_size_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Stored PRs per repository by size of change (lines added + deleted)."""
    _, pulls = stored_with_detail(spark, root)
    return A.pull_size_buckets(pulls)


PULL_SIZE_BUCKETS_SQL = "WITH " + STORED_CTES + """,
sized AS (
  SELECT p._org, p._repo, d._pull_number IS NOT NULL AS has_detail,
         d.additions + d.deletions AS size
  FROM stored_pulls p LEFT JOIN stored_details d
    ON d._org = p._org AND d._run = p._run AND d._repo = p._repo AND d._pull_number = p.number)
SELECT _org, _repo,
       CASE WHEN NOT has_detail OR size IS NULL THEN 'unknown' WHEN size < 10 THEN 'XS'
            WHEN size < 100 THEN 'S' WHEN size < 500 THEN 'M' WHEN size < 1000 THEN 'L'
            ELSE 'XL' END AS bucket,
       count(*)::BIGINT AS pulls
FROM sized GROUP BY ALL"""


def lines_changed_per_contributor(spark: SparkSession, root: str) -> DataFrame:
    """Lines added and deleted per PR author, from the stored details."""
    _, pulls = stored_with_detail(spark, root)
    return A.lines_changed_per_contributor(pulls)


LINES_CHANGED_PER_CONTRIBUTOR_SQL = "WITH " + STORED_CTES + """
SELECT p."user".id AS user_id, count(*)::BIGINT AS pulls,
       coalesce(sum(d.additions), 0)::BIGINT AS additions,
       coalesce(sum(d.deletions), 0)::BIGINT AS deletions,
       coalesce(sum(d.changed_files), 0)::BIGINT AS changed_files,
       count(*) FILTER (WHERE d.merged)::BIGINT AS merged
FROM stored_pulls p JOIN stored_details d
  ON d._org = p._org AND d._run = p._run AND d._repo = p._repo AND d._pull_number = p.number
WHERE p."user".id IS NOT NULL GROUP BY ALL"""


def inactive_members(spark: SparkSession, root: str) -> DataFrame:
    """Stored members with no PR, review or comment in their organization."""
    s = stored(spark, root)
    return A.inactive_members(s.members, s.pulls, s.reviews, s.comments)


INACTIVE_MEMBERS_SQL = "WITH " + STORED_CTES + """
SELECT m._org, m.id AS user_id, m.login FROM stored_members m
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e._org = m._org AND e.user_id = m.id)"""


def outside_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Activity by accounts that are not stored members of the organization."""
    s = stored(spark, root)
    return A.outside_contributors(s.members, s.pulls, s.reviews, s.comments)


OUTSIDE_CONTRIBUTORS_SQL = "WITH " + STORED_CTES + """
SELECT _org, user_id,
       count(*) FILTER (WHERE kind = 'pulls')::BIGINT AS pulls,
       count(*) FILTER (WHERE kind = 'reviews')::BIGINT AS reviews,
       count(*) FILTER (WHERE kind = 'comments')::BIGINT AS comments,
       count(*)::BIGINT AS total
FROM events e
WHERE NOT EXISTS (SELECT 1 FROM stored_members m WHERE m._org = e._org AND m.id = e.user_id)
GROUP BY ALL"""


def orphan_review_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored review comments that point at a review that is not stored."""
    s = stored(spark, root)
    return A.orphan_review_links(s.reviews, s.comments)


ORPHAN_REVIEW_LINKS_SQL = "WITH " + STORED_CTES + """
SELECT c._org, c.id AS comment_id, c.pull_request_review_id FROM stored_comments c
WHERE c.pull_request_review_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM stored_reviews r WHERE r._org = c._org AND r.id = c.pull_request_review_id)"""


def review_rounds_per_pull(spark: SparkSession, root: str) -> DataFrame:
    """Per stored PR: how many changes were requested before its first
    approval, and when that approval came."""
    s = stored(spark, root)
    return A.review_rounds_per_pull(s.pulls, s.reviews)


REVIEW_ROUNDS_PER_PULL_SQL = "WITH " + STORED_CTES + """,
submitted AS (
  SELECT _org, _repo, _pull_number, state, submitted_at FROM stored_reviews
  WHERE submitted_at IS NOT NULL),
approval AS (
  SELECT _org, _repo, _pull_number, min(submitted_at) AS first_approved_at
  FROM submitted WHERE state = 'APPROVED' GROUP BY ALL),
rounds AS (
  SELECT s._org, s._repo, s._pull_number,
         count(*) FILTER (WHERE s.state = 'CHANGES_REQUESTED' AND
           (a.first_approved_at IS NULL OR s.submitted_at < a.first_approved_at)) AS rounds
  FROM submitted s LEFT JOIN approval a
    ON a._org = s._org AND a._repo = s._repo AND a._pull_number = s._pull_number
  GROUP BY ALL)
SELECT p._org, p._repo, p.number, coalesce(r.rounds, 0)::BIGINT AS rounds, a.first_approved_at
FROM stored_pulls p
LEFT JOIN rounds r ON r._org = p._org AND r._repo = p._repo AND r._pull_number = p.number
LEFT JOIN approval a ON a._org = p._org AND a._repo = p._repo AND a._pull_number = p.number"""


def reviewer_load_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer and UTC month: reviews submitted and the distinct PRs and
    repositories they covered, to spot overloaded reviewers."""
    return A.reviewer_load_by_month(stored(spark, root).reviews)


REVIEWER_LOAD_BY_MONTH_SQL = "WITH " + STORED_CTES + """
SELECT "user".id AS user_id, date_trunc('month', timezone('UTC', submitted_at))::DATE AS month,
       count(*)::BIGINT AS reviews,
       count(DISTINCT (_org, _repo, _pull_number))::BIGINT AS pulls,
       count(DISTINCT (_org, _repo))::BIGINT AS repos
FROM stored_reviews
WHERE "user".id IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY ALL"""


def team_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per team and permission: the in-scope repositories the team can access
    and the stored PRs, reviews and comments on them."""
    land = landed(spark, root)
    s = stored(spark, root)
    teams = scoped_teams(land.repositories, land.teams)
    return A.team_activity(A.team_access(teams), s.pulls, s.reviews, s.comments)


TEAM_ACTIVITY_SQL = "WITH " + STORED_CTES + """,
scoped_teams AS (
  SELECT t._org, t._run, t.id AS team_id, t._repo, max(t.permission) AS permission
  FROM team_list t
  WHERE EXISTS (SELECT 1 FROM scope_repos r
                WHERE r._org = t._org AND r._run = t._run AND r._repo = t._repo)
  GROUP BY ALL),
access AS (
  SELECT _org, team_id, _repo, permission FROM scoped_teams
  QUALIFY row_number() OVER (PARTITION BY _org, team_id, _repo ORDER BY _run DESC) = 1),
items AS (
  SELECT 'pulls' AS kind, _org, _repo FROM stored_pulls
  UNION ALL SELECT 'reviews', _org, _repo FROM stored_reviews
  UNION ALL SELECT 'comments', _org, _repo FROM stored_comments)
SELECT a._org, a.team_id, a.permission, count(DISTINCT a._repo)::BIGINT AS repos,
       count(i.kind) FILTER (WHERE i.kind = 'pulls')::BIGINT AS pulls,
       count(i.kind) FILTER (WHERE i.kind = 'reviews')::BIGINT AS reviews,
       count(i.kind) FILTER (WHERE i.kind = 'comments')::BIGINT AS comments
FROM access a LEFT JOIN items i ON i._org = a._org AND i._repo = a._repo
GROUP BY ALL"""
