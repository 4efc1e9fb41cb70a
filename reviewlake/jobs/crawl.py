"""Jobs over one crawl at a time: scans in crawl order, scope filters and
joins, and the tallies a crawl reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.common import SCOPE_CTES, landed
from reviewlake.operators import scope as S
from reviewlake.operators import tallies as T
from reviewlake.operators.latest import keep_first
from reviewlake.sources.landed import read_landed
from reviewlake.sources.scan import LIST_KEYS, flatten_pages as _flatten

# ---------------------------------------------------------------- scans


def _scan(spark: SparkSession, root: str, table: str, columns,
          seq_last: bool = False) -> DataFrame:
    items = read_landed(spark, root, table)
    keys = LIST_KEYS[table]
    narrow = items.select(*keys, "_page", "_pos", "id", *[c for c in columns if c not in keys])
    order = [*columns, "seq"] if seq_last else ["seq", *columns]
    return _flatten(narrow, keys).select(*keys, "_page", "_pos", "id", *order)


def _scan_sql(table: str, columns, seq_last: bool = False) -> str:
    keys = ", ".join(LIST_KEYS[table])
    extra = "".join(f", {c}" for c in columns)
    seq = f"row_number() OVER (PARTITION BY {keys} ORDER BY _page, _pos, id) AS seq"
    if seq_last:
        return f"SELECT {keys}, _page, _pos, id{extra}, {seq} FROM {table}"
    return f"SELECT {keys}, _page, _pos, id, {seq}{extra} FROM {table}"


def flatten_pages(spark: SparkSession, root: str) -> DataFrame:
    """Paged PR list responses as items that keep their page and position,
    numbered in the order the crawler saw them."""
    return _scan(spark, root, "pull_list", ["number"], seq_last=True)


FLATTEN_PAGES_SQL = _scan_sql("pull_list", ["number"], seq_last=True)


def scan_members(spark: SparkSession, root: str) -> DataFrame:
    """Landed organization member responses of every crawl, in crawl order."""
    return _scan(spark, root, "member_list", ["login"])


SCAN_MEMBERS_SQL = _scan_sql("member_list", ["login"])


def scan_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Landed repository responses of every crawl, public and private."""
    return _scan(spark, root, "repository_list", ["name", "private", "updated_at"])


SCAN_REPOSITORIES_SQL = _scan_sql("repository_list", ["name", "private", "updated_at"])


def scan_teams(spark: SparkSession, root: str) -> DataFrame:
    """Landed repository team responses, once per repository they were listed
    under."""
    return _scan(spark, root, "team_list", ["permission"])


SCAN_TEAMS_SQL = _scan_sql("team_list", ["permission"])


def scan_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Landed PR list responses of every crawl, every state."""
    return _scan(spark, root, "pull_list", ["number", "state"])


SCAN_PULLS_SQL = _scan_sql("pull_list", ["number", "state"])


def scan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Landed review list responses of every crawl, pending reviews included."""
    return _scan(spark, root, "review_list", ["state"])


SCAN_REVIEWS_SQL = _scan_sql("review_list", ["state"])


def scan_comments(spark: SparkSession, root: str) -> DataFrame:
    """Landed review comment list responses of every crawl."""
    return _scan(spark, root, "comment_list", ["pull_request_review_id"])


SCAN_COMMENTS_SQL = _scan_sql("comment_list", ["pull_request_review_id"])

DETAIL_COLUMNS = ["_org", "_run", "_repo", "_pull_number", "id", "number", "title", "merged",
                  "additions", "deletions", "changed_files"]


def scan_pull_details(spark: SparkSession, root: str) -> DataFrame:
    """Landed single-PR responses, one per request, with their request keys."""
    return read_landed(spark, root, "pull_detail").select(*DETAIL_COLUMNS)


SCAN_PULL_DETAILS_SQL = f"SELECT {', '.join(DETAIL_COLUMNS)} FROM pull_detail"

# ---------------------------------------------------------------- filters


def largest_org(df: DataFrame) -> str:
    """The organization with the most rows (ties: first by name); a one-row
    aggregate used as a default parameter."""
    row = (df.groupBy("_org").count().orderBy(F.col("count").desc(), F.col("_org"))
           .limit(1).collect())
    return row[0]["_org"] if row else ""


def filter_org(spark: SparkSession, root: str, org: str | None = None) -> DataFrame:
    """PR list rows of one organization (default: the largest one)."""
    pulls = read_landed(spark, root, "pull_list")
    org = org if org is not None else largest_org(pulls)
    return S.filter_org(pulls, org).select("_org", "_run", "_repo", "id", "number")


FILTER_ORG_SQL = """
SELECT _org, _run, _repo, id, number FROM pull_list
WHERE _org = (SELECT _org FROM pull_list GROUP BY _org ORDER BY count(*) DESC, _org LIMIT 1)"""


def filter_private(spark: SparkSession, root: str) -> DataFrame:
    """The private repositories of each crawl, the crawl's scope."""
    repos = read_landed(spark, root, "repository_list")
    return (S.filter_private(repos).groupBy("_org", "_run", "id")
            .agg(F.max("name").alias("name")))


FILTER_PRIVATE_SQL = """
SELECT _org, _run, id, max(name) AS name FROM repository_list WHERE private GROUP BY ALL"""


def filter_pull_state(spark: SparkSession, root: str, state: str = "all") -> DataFrame:
    """PRs of each crawl in one state (``all`` by default, as the crawl asks)."""
    pulls = read_landed(spark, root, "pull_list")
    chosen = S.filter_pull_state(pulls, state).select("_org", "_run", "_repo", "id", "number",
                                                      "state", "_page", "_pos")
    return keep_first(chosen, ["_org", "_run", "id"], ["_page", "_pos"]).drop("_page", "_pos")


FILTER_PULL_STATE_SQL = """
SELECT _org, _run, _repo, id, number, state FROM pull_list
QUALIFY row_number() OVER (PARTITION BY _org, _run, id ORDER BY _page, _pos) = 1"""


def order_repositories(spark: SparkSession, root: str) -> DataFrame:
    """In-scope repositories of each crawl numbered most recently updated first."""
    return S.order_repositories(read_landed(spark, root, "repository_list")).select(
        "_org", "_run", "id", "name", "updated_at", "repo_seq")


ORDER_REPOSITORIES_CTE = """
repo_order AS (
  SELECT _org, _run, id, name, updated_at,
         row_number() OVER (PARTITION BY _org, _run
                            ORDER BY updated_at DESC NULLS LAST, id) AS repo_seq
  FROM (SELECT _org, _run, id, max(name) AS name, max(updated_at) AS updated_at
        FROM repository_list WHERE private GROUP BY ALL))"""

ORDER_REPOSITORIES_SQL = "WITH " + ORDER_REPOSITORIES_CTE + " SELECT * FROM repo_order"

# ---------------------------------------------------------------- scope joins


def repo_pulls(spark: SparkSession, root: str) -> DataFrame:
    """The PRs of in-scope repositories, once each, with their repository."""
    land = landed(spark, root)
    return S.repo_pulls(land.repositories, land.pulls).select(
        "_org", "_run", "_repo", "number", "id", "state")


REPO_PULLS_SQL = "WITH " + SCOPE_CTES + """
SELECT _org, _run, _repo, number, id, state FROM scope_pulls
QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, number ORDER BY _page, _pos) = 1"""


def repo_teams(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope repository paired with the teams that can access it."""
    land = landed(spark, root)
    return S.repo_teams(land.repositories, land.teams).select(
        "_org", "_run", "_repo", "team_id", "permission", "repo_seq")


REPO_TEAMS_SQL = "WITH " + ORDER_REPOSITORIES_CTE + """
SELECT t._org, t._run, t._repo, t.id AS team_id, max(t.permission) AS permission,
       max(o.repo_seq) AS repo_seq
FROM team_list t JOIN repo_order o ON o._org = t._org AND o._run = t._run AND o.name = t._repo
GROUP BY ALL"""


def attach_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope PR with its own detail response, or nulls without one."""
    land = landed(spark, root)
    pulls = S.repo_pulls(land.repositories, land.pulls)
    joined = S.attach_detail(pulls, land.details, name="detail",
                             fields=["additions", "deletions", "changed_files", "merged"])
    return joined.select(
        "_org", "_run", "_repo", "number", "id", F.col("title").alias("list_title"),
        F.col("detail").isNotNull().alias("has_detail"),
        F.col("detail.additions").alias("additions"), F.col("detail.deletions").alias("deletions"),
        F.col("detail.changed_files").alias("changed_files"), F.col("detail.merged").alias("merged"))


ATTACH_DETAIL_SQL = "WITH " + SCOPE_CTES + """,
prs AS (SELECT * FROM scope_pulls
        QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, number ORDER BY _page, _pos) = 1),
det AS (SELECT * FROM pull_detail
        QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, _pull_number
                                   ORDER BY _landed_at) = 1)
SELECT p._org, p._run, p._repo, p.number, p.id, p.title AS list_title,
       d._pull_number IS NOT NULL AS has_detail, d.additions, d.deletions, d.changed_files,
       d.merged
FROM prs p LEFT JOIN det d
  ON d._org = p._org AND d._run = p._run AND d._repo = p._repo AND d._pull_number = p.number"""


def _children(spark, root, table):
    land = landed(spark, root)
    scoped = S.scoped_children(land.repositories, land.pulls, land.table(table))
    return keep_first(scoped, ["_org", "_run", "id"], ["_page", "_pos"])


def pull_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of in-scope PRs only, one row per review and crawl."""
    return _children(spark, root, "review_list").select(
        "_org", "_run", "_repo", "_pull_number", "id", "state", F.col("user.id").alias("user_id"))


PULL_REVIEWS_SQL = "WITH " + SCOPE_CTES + """
SELECT _org, _run, _repo, _pull_number, id, state, "user".id AS user_id FROM scope_reviews
QUALIFY row_number() OVER (PARTITION BY _org, _run, id ORDER BY _page, _pos) = 1"""


def pull_comments(spark: SparkSession, root: str) -> DataFrame:
    """Review comments of in-scope PRs only, with or without a review."""
    return _children(spark, root, "comment_list").select(
        "_org", "_run", "_repo", "_pull_number", "id", "pull_request_review_id",
        F.col("user.id").alias("user_id"))


PULL_COMMENTS_SQL = "WITH " + SCOPE_CTES + """
SELECT _org, _run, _repo, _pull_number, id, pull_request_review_id, "user".id AS user_id
FROM scope_comments
QUALIFY row_number() OVER (PARTITION BY _org, _run, id ORDER BY _page, _pos) = 1"""


def latest_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The copy of each team a store keyed by id keeps after one crawl: the one
    written last, from the least recently updated repository."""
    land = landed(spark, root)
    teams = S.scoped_teams(land.repositories, land.teams)
    kept = keep_first(teams, ["_org", "_run", "id"], [*S.last_written_team(), "_page", "_pos"])
    return kept.select("_org", "_run", F.col("id").alias("team_id"), "name", "permission",
                       "_repo")


LATEST_BY_ID_SQL = "WITH " + ORDER_REPOSITORIES_CTE + """
SELECT t._org, t._run, t.id AS team_id, t.name, t.permission, t._repo
FROM team_list t JOIN repo_order o ON o._org = t._org AND o._run = t._run AND o.name = t._repo
QUALIFY row_number() OVER (PARTITION BY t._org, t._run, t.id
                           ORDER BY o.repo_seq DESC, t._page, t._pos) = 1"""

# ---------------------------------------------------------------- tallies


def member_count(spark: SparkSession, root: str) -> DataFrame:
    """Members of each organization in each crawl."""
    return T.member_count(read_landed(spark, root, "member_list"))


MEMBER_COUNT_SQL = """
SELECT _org, _run, count(DISTINCT id)::BIGINT AS members FROM member_list GROUP BY ALL"""


def repo_count(spark: SparkSession, root: str) -> DataFrame:
    """In-scope private repositories of each organization in each crawl."""
    return T.repo_count(read_landed(spark, root, "repository_list"))


REPO_COUNT_SQL = """
SELECT _org, _run, count(DISTINCT id) FILTER (WHERE private)::BIGINT AS repos
FROM repository_list GROUP BY ALL"""


def teams_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Teams with access to each in-scope repository, zeros included."""
    land = landed(spark, root)
    return T.teams_per_repo(land.repositories, land.teams)


TEAMS_PER_REPO_SQL = "WITH " + SCOPE_CTES + """
SELECT r._org, r._run, r._repo,
       (SELECT count(DISTINCT t.id) FROM team_list t
        WHERE t._org = r._org AND t._run = r._run AND t._repo = r._repo)::BIGINT AS teams
FROM scope_repos r"""


def pull_count(spark: SparkSession, root: str) -> DataFrame:
    """In-scope PRs of each organization in each crawl."""
    land = landed(spark, root)
    return T.pull_count(land.repositories, land.pulls)


PULL_COUNT_SQL = "WITH " + SCOPE_CTES + """
SELECT c._org, c._run,
       (SELECT count(DISTINCT p.id) FROM scope_pulls p
        WHERE p._org = c._org AND p._run = c._run)::BIGINT AS pulls
FROM (SELECT DISTINCT _org, _run FROM scope_repos) c"""


def review_count(spark: SparkSession, root: str) -> DataFrame:
    """True total of in-scope reviews of each organization in each crawl."""
    land = landed(spark, root)
    return T.review_count(land.repositories, land.pulls, land.reviews)


REVIEW_COUNT_SQL = "WITH " + SCOPE_CTES + """
SELECT c._org, c._run,
       (SELECT count(DISTINCT v.id) FROM scope_reviews v
        WHERE v._org = c._org AND v._run = c._run)::BIGINT AS reviews
FROM (SELECT DISTINCT _org, _run FROM scope_repos) c"""


def reviews_per_pull(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of each in-scope PR that has any."""
    land = landed(spark, root)
    return T.reviews_per_pull(land.repositories, land.pulls, land.reviews)


REVIEWS_PER_PULL_SQL = "WITH " + SCOPE_CTES + """
SELECT _org, _run, _repo, _pull_number AS number, count(DISTINCT id)::BIGINT AS reviews
FROM scope_reviews GROUP BY ALL"""


def running_pull_tally(spark: SparkSession, root: str) -> DataFrame:
    """PRs per in-scope repository and their running total in crawl order."""
    land = landed(spark, root)
    return T.running_pull_tally(land.repositories, land.pulls)


RUNNING_PULL_TALLY_SQL = "WITH " + SCOPE_CTES + "," + ORDER_REPOSITORIES_CTE + """,
counts AS (SELECT _org, _run, _repo, count(DISTINCT id) AS pulls FROM scope_pulls GROUP BY ALL)
SELECT c._org, c._run, o.repo_seq, c._repo, c.pulls::BIGINT AS pulls,
       sum(c.pulls) OVER (PARTITION BY c._org, c._run ORDER BY o.repo_seq)::BIGINT AS running
FROM counts c JOIN repo_order o ON o._org = c._org AND o._run = c._run AND o.name = c._repo"""


def running_comment_tally(spark: SparkSession, root: str) -> DataFrame:
    """Review comments per in-scope PR and a running total over the crawl."""
    land = landed(spark, root)
    return T.running_comment_tally(land.repositories, land.pulls, land.comments)


RUNNING_COMMENT_TALLY_SQL = "WITH " + SCOPE_CTES + "," + ORDER_REPOSITORIES_CTE + """,
firsts AS (SELECT _org, _run, _repo, number, min(struct_pack(pg := _page, ps := _pos, pid := id)) AS fp
           FROM scope_pulls GROUP BY ALL),
counts AS (SELECT _org, _run, _repo, _pull_number AS number, count(DISTINCT id) AS comments
           FROM scope_comments GROUP BY ALL)
SELECT c._org, c._run, c._repo, c.number, c.comments::BIGINT AS comments,
       sum(c.comments) OVER (PARTITION BY c._org, c._run
                             ORDER BY o.repo_seq, f.fp.pg, f.fp.ps, f.fp.pid
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running
FROM counts c
JOIN firsts f ON f._org = c._org AND f._run = c._run AND f._repo = c._repo AND f.number = c.number
JOIN repo_order o ON o._org = c._org AND o._run = c._run AND o.name = c._repo"""


def team_access_summary(spark: SparkSession, root: str) -> DataFrame:
    """For each team, how many in-scope repositories it can access at each
    permission level, per crawl."""
    land = landed(spark, root)
    return T.team_access_summary(land.repositories, land.teams)


TEAM_ACCESS_SUMMARY_SQL = "WITH " + SCOPE_CTES + """
SELECT _org, _run, team_id, permission, count(*)::BIGINT AS repos FROM (
  SELECT DISTINCT t._org, t._run, t.id AS team_id, t.permission, t._repo FROM team_list t
  JOIN scope_repos r ON r._org = t._org AND r._run = t._run AND r._repo = t._repo)
GROUP BY ALL"""
