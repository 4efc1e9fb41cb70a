"""Data-quality reports on landed responses, before and after scoping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.common import SCOPE_CTES, STORED_CTES, landed
from reviewlake.operators import quality as Q
from reviewlake.plans.stored import stored_entities
from reviewlake.sources.landed import Landed

ALL_TABLES = ("member_list", "repository_list", "team_list", "pull_list", "pull_detail",
              "review_list", "comment_list")


def _tables(land: Landed, names=ALL_TABLES) -> dict[str, DataFrame]:
    return {n: land.table(n) for n in names}


def duplicate_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that are exact copies of another row, per table and crawl."""
    return Q.duplicate_rows(_tables(landed(spark, root)))


def _union_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in ALL_TABLES)


DUPLICATE_LANDED_ROWS_SQL = _union_sql(
    "SELECT '{t}' AS \"table\", _org, _run, sum(c)::BIGINT AS rows, "
    "(sum(c) - count(*))::BIGINT AS extra_copies "
    "FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY _org, _run")


def late_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Responses saved more than a day after their crawl began."""
    return Q.late_rows(_tables(landed(spark, root)))


LATE_LANDED_ROWS_SQL = "WITH stamps AS (" + _union_sql(
    "SELECT '{t}' AS \"table\", _org, _run, _landed_at FROM {t}") + """),
starts AS (SELECT _org, _run, min(_landed_at) AS s FROM stamps GROUP BY ALL)
SELECT "table", x._org, x._run, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(_landed_at) - epoch_us(s) > 24 * 3600000000)::BIGINT AS late,
       (max(epoch_us(_landed_at) - epoch_us(s)) / 3600000000.0)::DOUBLE AS max_delay_hours
FROM stamps x JOIN starts USING (_org, _run) GROUP BY ALL"""


def out_of_scope_children(spark: SparkSession, root: str) -> DataFrame:
    """Landed children of repositories or PRs outside the crawl's scope."""
    land = landed(spark, root)
    return Q.out_of_scope(land.repositories, land.pulls,
                          _tables(land, ("pull_detail", "review_list", "comment_list")),
                          _tables(land, ("team_list", "pull_list")))


OUT_OF_SCOPE_CHILDREN_SQL = "WITH " + SCOPE_CTES + """,
outside AS (
  SELECT 'team_list' AS "table", _org, _run, id FROM team_list t WHERE NOT EXISTS (
    SELECT 1 FROM scope_repos r WHERE r._org = t._org AND r._run = t._run AND r._repo = t._repo)
  UNION ALL
  SELECT 'pull_list', _org, _run, id FROM pull_list t WHERE NOT EXISTS (
    SELECT 1 FROM scope_repos r WHERE r._org = t._org AND r._run = t._run AND r._repo = t._repo)
""" + "".join(f"""  UNION ALL
  SELECT '{t}', _org, _run, id FROM {t} c WHERE NOT EXISTS (
    SELECT 1 FROM pull_keys k WHERE k._org = c._org AND k._run = c._run AND k._repo = c._repo
    AND k._pull_number = c._pull_number)
""" for t in ("pull_detail", "review_list", "comment_list")) + """)
SELECT "table", _org, _run, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS ids
FROM outside GROUP BY ALL"""


def missing_pull_details(spark: SparkSession, root: str) -> DataFrame:
    """In-scope PRs whose detail response was never landed."""
    land = landed(spark, root)
    return Q.missing_details(land.repositories, land.pulls, land.details)


MISSING_PULL_DETAILS_SQL = "WITH " + SCOPE_CTES + """
SELECT DISTINCT _org, _run, _repo, number, id FROM scope_pulls p WHERE NOT EXISTS (
  SELECT 1 FROM pull_detail d WHERE d._org = p._org AND d._run = p._run AND d._repo = p._repo
  AND d._pull_number = p.number)"""


def detail_list_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """In-scope PRs whose detail disagrees with the list entry on title or state."""
    land = landed(spark, root)
    return Q.detail_disagreement(land.repositories, land.pulls, land.details)


DETAIL_LIST_DISAGREEMENT_SQL = "WITH " + SCOPE_CTES + """,
prs AS (SELECT * FROM scope_pulls
        QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, number ORDER BY _page, _pos) = 1),
det AS (SELECT * FROM pull_detail
        QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, _pull_number
                                   ORDER BY _landed_at) = 1)
SELECT p._org, p._run, p._repo, p.number, p.title AS list_title, d.title AS detail_title,
       p.state AS list_state, d.state AS detail_state
FROM prs p JOIN det d
  ON d._org = p._org AND d._run = p._run AND d._repo = p._repo AND d._pull_number = p.number
WHERE p.title IS DISTINCT FROM d.title OR p.state IS DISTINCT FROM d.state"""


def page_shift_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """PRs listed at more than one page position in one crawl."""
    return Q.page_shifts(landed(spark, root).pulls)


PAGE_SHIFT_DUPLICATES_SQL = """
SELECT _org, _run, _repo, id, count(DISTINCT (_page, _pos))::BIGINT AS positions,
       min(_page) AS first_page, max(_page) AS last_page
FROM pull_list GROUP BY ALL HAVING count(DISTINCT (_page, _pos)) >= 2"""


def login_renames(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that appear under more than one login, in any crawl."""
    land = landed(spark, root)
    pairs = land.members.select(F.col("id").alias("user_id"), "login")
    for df in (land.pulls, land.reviews, land.comments):
        pairs = pairs.unionByName(df.select(F.col("user.id").alias("user_id"),
                                            F.col("user.login").alias("login")))
    return Q.login_renames(pairs)


LOGIN_RENAMES_SQL = """
WITH pairs AS (
  SELECT id AS user_id, login FROM member_list
  UNION ALL SELECT "user".id, "user".login FROM pull_list
  UNION ALL SELECT "user".id, "user".login FROM review_list
  UNION ALL SELECT "user".id, "user".login FROM comment_list)
SELECT user_id, list_sort(list(DISTINCT login)) AS logins, count(DISTINCT login)::INTEGER AS n
FROM pairs WHERE user_id IS NOT NULL AND login IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT login) >= 2"""


def membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Members who joined or left an organization between consecutive crawls."""
    return Q.membership_changes(landed(spark, root).members)


MEMBERSHIP_CHANGES_SQL = """
WITH ids AS (SELECT DISTINCT _org, _run, id FROM member_list),
runs AS (SELECT DISTINCT _org, _run FROM ids),
pairs AS (SELECT r._org, r._run FROM runs r JOIN runs p ON p._org = r._org AND p._run = r._run - 1)
SELECT p._org, p._run, i.id AS user_id, 'joined' AS change
FROM pairs p JOIN ids i ON i._org = p._org AND i._run = p._run
WHERE NOT EXISTS (SELECT 1 FROM ids o WHERE o._org = p._org AND o._run = p._run - 1 AND o.id = i.id)
UNION ALL
SELECT p._org, p._run, i.id, 'left'
FROM pairs p JOIN ids i ON i._org = p._org AND i._run = p._run - 1
WHERE NOT EXISTS (SELECT 1 FROM ids o WHERE o._org = p._org AND o._run = p._run AND o.id = i.id)"""


def _stored_run(spark: SparkSession, root: str, run: int) -> dict[str, DataFrame]:
    return dict(stored_entities(Landed.read(spark, root, runs=[run])).items())


def entity_changes_between_runs(spark: SparkSession, root: str, older: int = 1,
                                newer: int = 2) -> DataFrame:
    """What the newer crawl added, changed or left untouched, per entity kind,
    comparing the stored copies each crawl alone would produce.  PRs are
    compared as they were listed, without their detail responses."""
    return Q.entity_changes(_stored_run(spark, root, older), _stored_run(spark, root, newer))


