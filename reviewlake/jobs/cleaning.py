"""Cleaning jobs: each entity's denylist applied to landed rows, and the
generic pruning operators on real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import prune as P
from reviewlake.jobs.common import SCOPE_CTES, landed
from reviewlake.operators import clean as C
from reviewlake.operators import scope as S
from reviewlake.plans.stored import with_detail
from reviewlake.schemas import CONTEXT_COLUMNS
from reviewlake.sources.landed import read_landed


def _person_sql(col: str, fields) -> str:
    inner = ", ".join(f"{f} := {col}.{f}" for f in fields)
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE struct_pack({inner}) END"


def clean_members(spark: SparkSession, root: str) -> DataFrame:
    """Member rows without the fields the store must not keep."""
    cleaned = C.clean_members(read_landed(spark, root, "member_list"))
    return cleaned.select("_org", "_run", "id", "login", "gravatar_id", "type", "site_admin", "url")


CLEAN_MEMBERS_SQL = """
SELECT _org, _run, id, login, gravatar_id, type, site_admin, url FROM member_list"""


def clean_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team rows without node_id and top-level URL fields."""
    cleaned = C.clean_teams(read_landed(spark, root, "team_list"))
    return cleaned.select("_org", "_run", "_repo", "id", "name", "permission", "url", "parent")


CLEAN_TEAMS_SQL = """
SELECT _org, _run, _repo, id, name, permission, url, parent FROM team_list"""


def clean_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Repository rows without counters, node ids and URL fields, and with a
    reduced owner."""
    cleaned = C.clean_repositories(read_landed(spark, root, "repository_list"))
    return cleaned.select("_org", "_run", "id", "name", "full_name", "private", "url", "owner",
                          "license", "forks", "open_issues", "updated_at")


CLEAN_REPOSITORIES_SQL = f"""
SELECT _org, _run, id, name, full_name, private, url,
       {_person_sql('owner', ['id', 'login', 'type', 'site_admin'])} AS owner,
       license, forks, open_issues, updated_at
FROM repository_list"""


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows without node_id and _links, and with a reduced reviewer."""
    cleaned = C.clean_reviews(read_landed(spark, root, "review_list"))
    return cleaned.select("_org", "_run", "_repo", "_pull_number", "id", "user", "state", "body",
                          "submitted_at", "html_url", "pull_request_url")


CLEAN_REVIEWS_SQL = f"""
SELECT _org, _run, _repo, _pull_number, id,
       {_person_sql('"user"', ['id', 'login', 'site_admin', 'url'])} AS "user",
       state, body, submitted_at, html_url, pull_request_url
FROM review_list"""


def clean_comments(spark: SparkSession, root: str) -> DataFrame:
    """Review comment rows without diff positions, links and reactions, and
    with only the commenter's id and login."""
    cleaned = C.clean_comments(read_landed(spark, root, "comment_list"))
    return cleaned.select("_org", "_run", "_repo", "_pull_number", "id", "pull_request_review_id",
                          "user", "body", "path", "created_at", "url")


CLEAN_COMMENTS_SQL = f"""
SELECT _org, _run, _repo, _pull_number, id, pull_request_review_id,
       {_person_sql('"user"', ['id', 'login'])} AS "user", body, path, created_at, url
FROM comment_list"""

# Paths deleted by the drop_paths job: a sample of nested and missing ones.
DROP_PATHS_EXAMPLE = ("_links", "user.node_id", "user.gravatar_id", "milestone.id")


def drop_paths(spark: SparkSession, root: str) -> DataFrame:
    """Review rows with named fields deleted at any depth; missing parents
    are ignored."""
    pruned = P.drop_paths(read_landed(spark, root, "review_list"), DROP_PATHS_EXAMPLE)
    return pruned.select("_org", "_run", "id", "state", "user")


DROP_PATHS_SQL = f"""
SELECT _org, _run, id, state,
       {_person_sql('"user"', ['id', 'login', 'type', 'site_admin', 'url', 'html_url',
                               'avatar_url'])} AS "user"
FROM review_list"""


def drop_matching(spark: SparkSession, root: str) -> DataFrame:
    """Team rows with every top-level field containing ``_url`` deleted."""
    pruned = P.drop_matching(read_landed(spark, root, "team_list"), None, P.URL_PATTERN)
    return pruned.select("_org", "_run", "_repo", "id", "name", "permission", "node_id", "url",
                         "parent")


DROP_MATCHING_SQL = """
SELECT _org, _run, _repo, id, name, permission, node_id, url, parent FROM team_list"""


def prune_elements(spark: SparkSession, root: str) -> DataFrame:
    """PR rows whose requested reviewers lose node ids, types and URLs."""
    pruned = P.prune_elements(read_landed(spark, root, "pull_list"), "requested_reviewers",
                              names=C.PULL_PERSON, pattern=P.URL_PATTERN)
    return pruned.select("_org", "_run", "_repo", "id", "requested_reviewers")


_PERSON_FIELDS = ["id", "login", "site_admin", "url"]
PRUNE_ELEMENTS_SQL = f"""
SELECT _org, _run, _repo, id,
       list_transform(requested_reviewers, lambda x: {_person_sql('x', _PERSON_FIELDS)})
         AS requested_reviewers
FROM pull_list"""


def clean_pull_people(spark: SparkSession, root: str) -> DataFrame:
    """PR rows with the author, assignee, assignees and requested reviewers
    cleaned, and top-level links removed."""
    cleaned = C.clean_pull_people(read_landed(spark, root, "pull_list"))
    return cleaned.select("_org", "_run", "_repo", "id", "url", "user", "assignee", "assignees",
                          "requested_reviewers")


CLEAN_PULL_PEOPLE_SQL = f"""
SELECT _org, _run, _repo, id, url,
       {_person_sql('"user"', _PERSON_FIELDS)} AS "user",
       {_person_sql('assignee', _PERSON_FIELDS)} AS assignee,
       list_transform(assignees, lambda x: {_person_sql('x', _PERSON_FIELDS)}) AS assignees,
       list_transform(requested_reviewers, lambda x: {_person_sql('x', _PERSON_FIELDS)})
         AS requested_reviewers
FROM pull_list"""


def clean_pull_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each in-scope PR with its detail nested as ``diff``, holding only what
    the list entry lacks, with the merger's URL fields removed."""
    land = landed(spark, root)
    pulls = S.repo_pulls(land.repositories, land.pulls)
    names = [c for c in land.pulls.columns if c not in CONTEXT_COLUMNS]
    nested = with_detail(pulls, land.details, pull_names=names)
    return nested.select("_org", "_run", "_repo", "number", "diff")


_MERGER_FIELDS = ["id", "login", "node_id", "gravatar_id", "type", "site_admin", "url"]
CLEAN_PULL_DIFF_SQL = "WITH " + SCOPE_CTES + f""",
prs AS (SELECT * FROM scope_pulls
        QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, number ORDER BY _page, _pos) = 1),
det AS (SELECT * FROM pull_detail
        QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, _pull_number
                                   ORDER BY _landed_at) = 1)
SELECT p._org, p._run, p._repo, p.number,
       CASE WHEN d._pull_number IS NULL THEN NULL ELSE struct_pack(
         merged := d.merged, merged_by := {_person_sql('d.merged_by', _MERGER_FIELDS)},
         additions := d.additions, deletions := d.deletions,
         changed_files := d.changed_files) END AS diff
FROM prs p LEFT JOIN det d
  ON d._org = p._org AND d._run = p._run AND d._repo = p._repo AND d._pull_number = p.number"""
