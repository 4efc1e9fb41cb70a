"""Crawl tallies: counts per organization and run, per repository and per
PR, and running totals in crawl order.

Items are counted once per id, so a page saved twice or a PR listed again
on a shifted page does not count twice.  Running totals follow the order in
which a crawl visits repositories (``repo_seq``) and, inside a repository,
the PR's first listing position; they never reset within a crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.scope import (PULL_KEYS, REPO_KEYS, RUN_KEYS, order_repositories,
                                        scope_repo_names, scoped_children, scoped_pulls)
from reviewlake.operators.sequence import running_sum


# Neighbours in crawl order that one task sums.
REPOSITORIES_PER_SLICE = 1000


def member_count(members: DataFrame) -> DataFrame:
    """Distinct members per organization and crawl."""
    return members.groupBy(*RUN_KEYS).agg(F.count_distinct("id").alias("members"))


def repo_count(repos: DataFrame) -> DataFrame:
    """Distinct private repositories per organization and crawl (0 if none)."""
    private_id = F.when(F.col("private"), F.col("id"))
    return repos.groupBy(*RUN_KEYS).agg(F.count_distinct(private_id).alias("repos"))


def teams_per_repo(repos: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct teams per in-scope repository, repositories without teams
    included with 0."""
    counts = teams.groupBy(*REPO_KEYS).agg(F.count_distinct("id").alias("teams"))
    return (scope_repo_names(repos).join(counts, REPO_KEYS, "left")
            .select(*REPO_KEYS, F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams")))


def _per_crawl(repos: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Distinct item ids per crawl that has in-scope repositories (0 if none)."""
    crawls = scope_repo_names(repos).select(*RUN_KEYS).distinct()
    counts = items.groupBy(*RUN_KEYS).agg(F.count_distinct("id").alias(name))
    return (crawls.join(counts, RUN_KEYS, "left")
            .select(*RUN_KEYS, F.coalesce(name, F.lit(0)).cast("bigint").alias(name)))


def pull_count(repos: DataFrame, pulls: DataFrame) -> DataFrame:
    """Distinct in-scope PRs per organization and crawl, every state."""
    return _per_crawl(repos, scoped_pulls(repos, pulls), "pulls")


def review_count(repos: DataFrame, pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct in-scope reviews per organization and crawl, over all PRs."""
    return _per_crawl(repos, scoped_children(repos, pulls, reviews), "reviews")


def reviews_per_pull(repos: DataFrame, pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct reviews of each in-scope PR that has any."""
    scoped = scoped_children(repos, pulls, reviews)
    return (scoped.groupBy(*PULL_KEYS).agg(F.count_distinct("id").alias("reviews"))
            .withColumnRenamed("_pull_number", "number"))


def _repo_order(repos: DataFrame) -> DataFrame:
    return order_repositories(repos).select(*RUN_KEYS, F.col("name").alias("_repo"), "repo_seq")


def running_pull_tally(repos: DataFrame, pulls: DataFrame) -> DataFrame:
    """PRs per in-scope repository and their running total in crawl order;
    repositories without PRs are omitted but keep their place."""
    counts = (scoped_pulls(repos, pulls).groupBy(*REPO_KEYS)
              .agg(F.count_distinct("id").alias("pulls")))
    ordered = counts.join(_repo_order(repos), REPO_KEYS, "inner")
    out = running_sum(ordered, RUN_KEYS, F.floor(F.col("repo_seq") / REPOSITORIES_PER_SLICE), ["repo_seq"],
                      "pulls")
    return out.select(*RUN_KEYS, "repo_seq", "_repo", "pulls", "running")


def running_comment_tally(repos: DataFrame, pulls: DataFrame, comments: DataFrame) -> DataFrame:
    """Review comments per in-scope PR and a running total over the whole
    crawl, in crawl order: repository, then the PR's first listing position,
    then PR id.  PRs without comments are omitted."""
    first_seen = (scoped_pulls(repos, pulls)
                  .groupBy(*REPO_KEYS, F.col("number").alias("_pull_number"))
                  .agg(F.min(F.struct("_page", "_pos", "id")).alias("first")))
    counts = (scoped_children(repos, pulls, comments).groupBy(*PULL_KEYS)
              .agg(F.count_distinct("id").alias("comments")))
    ordered = (counts.join(first_seen, PULL_KEYS, "inner")
               .join(_repo_order(repos), REPO_KEYS, "inner")
               .select(*PULL_KEYS, "comments", "repo_seq",
                       F.col("first._page").alias("first_page"),
                       F.col("first._pos").alias("first_pos"), F.col("first.id").alias("pull_id")))
    out = running_sum(ordered, RUN_KEYS, F.struct("repo_seq", "first_page"),
                      ["first_pos", "pull_id"], "comments")
    return out.select(*RUN_KEYS, "_repo", F.col("_pull_number").alias("number"), "comments",
                      "running")


def team_access_summary(repos: DataFrame, teams: DataFrame) -> DataFrame:
    """Per crawl, team and permission: the number of in-scope repositories
    the team is listed under with that permission (repeated rows once)."""
    pairs = (teams.join(scope_repo_names(repos), REPO_KEYS, "left_semi")
             .select(*RUN_KEYS, F.col("id").alias("team_id"), "permission", "_repo")
             .distinct())
    return pairs.groupBy(*RUN_KEYS, "team_id", "permission").agg(
        F.count(F.lit(1)).alias("repos"))
