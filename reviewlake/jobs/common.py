"""Shared inputs of the jobs, and the SQL that states the stored entities
for checking jobs against an independent engine."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reviewlake.plans.stored import Entities, stored_entities, stored_pulls_with_detail
from reviewlake.sources.landed import Landed


def landed(spark: SparkSession, root: str, runs=None) -> Landed:
    return Landed.read(spark, root, runs=runs)


def stored(spark: SparkSession, root: str) -> Entities:
    """Stored entities for reports.  Reports read only fields that cleaning
    keeps, so they skip the cleaning expressions, and PR, review and comment
    authors carry just their id and login."""
    return stored_entities(landed(spark, root), clean=False, people=("id", "login"))


def stored_with_detail(spark: SparkSession, root: str):
    land = landed(spark, root)
    s = stored_entities(land, clean=False, people=("id", "login"))
    return s, stored_pulls_with_detail(land, s)


# Common table expressions over the landed tables (as views named after the
# tables) for the in-scope rows and the stored copy of each entity: the
# highest run's in-scope copy per (_org, id), first listed within a run.
SCOPE_CTES = """
scope_repos AS (
  SELECT DISTINCT _org, _run, name AS _repo FROM repository_list WHERE private),
scope_pulls AS (
  SELECT p.* FROM pull_list p
  WHERE EXISTS (SELECT 1 FROM scope_repos r
                WHERE r._org = p._org AND r._run = p._run AND r._repo = p._repo)),
pull_keys AS (
  SELECT DISTINCT _org, _run, _repo, number AS _pull_number FROM scope_pulls),
scope_reviews AS (
  SELECT c.* FROM review_list c
  WHERE EXISTS (SELECT 1 FROM pull_keys k WHERE k._org = c._org AND k._run = c._run
                AND k._repo = c._repo AND k._pull_number = c._pull_number)),
scope_comments AS (
  SELECT c.* FROM comment_list c
  WHERE EXISTS (SELECT 1 FROM pull_keys k WHERE k._org = c._org AND k._run = c._run
                AND k._repo = c._repo AND k._pull_number = c._pull_number)),
scope_details AS (
  SELECT c.* FROM pull_detail c
  WHERE EXISTS (SELECT 1 FROM pull_keys k WHERE k._org = c._org AND k._run = c._run
                AND k._repo = c._repo AND k._pull_number = c._pull_number))"""

STORED_CTES = SCOPE_CTES + """,
stored_members AS (
  SELECT * FROM member_list
  QUALIFY row_number() OVER (PARTITION BY _org, id ORDER BY _run DESC, _page, _pos) = 1),
stored_repos AS (
  SELECT * FROM repository_list WHERE private
  QUALIFY row_number() OVER (PARTITION BY _org, id ORDER BY _run DESC, _page, _pos) = 1),
stored_pulls AS (
  SELECT * FROM scope_pulls
  QUALIFY row_number() OVER (PARTITION BY _org, id ORDER BY _run DESC, _page, _pos) = 1),
stored_reviews AS (
  SELECT * FROM scope_reviews
  QUALIFY row_number() OVER (PARTITION BY _org, id ORDER BY _run DESC, _page, _pos) = 1),
stored_comments AS (
  SELECT * FROM scope_comments
  QUALIFY row_number() OVER (PARTITION BY _org, id ORDER BY _run DESC, _page, _pos) = 1),
stored_details AS (
  SELECT d.* FROM scope_details d
  QUALIFY row_number() OVER (PARTITION BY _org, _run, _repo, _pull_number
                             ORDER BY _landed_at) = 1),
events AS (
  SELECT 'pulls' AS kind, _org, _repo, "user".id AS user_id, "user".login AS login,
         created_at AS event_at FROM stored_pulls WHERE "user".id IS NOT NULL
  UNION ALL
  SELECT 'reviews', _org, _repo, "user".id, "user".login, submitted_at
  FROM stored_reviews WHERE "user".id IS NOT NULL
  UNION ALL
  SELECT 'comments', _org, _repo, "user".id, "user".login, created_at
  FROM stored_comments WHERE "user".id IS NOT NULL)"""
