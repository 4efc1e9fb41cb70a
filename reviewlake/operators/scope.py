"""Scope a crawl: one organization, its private repositories, and the teams,
PRs, details, reviews and comments found under them.

A crawl only lists children of the private repositories it visited, so a
child is in scope when its parent key (repository name, or repository name
plus PR number) names an in-scope parent of the same organization and run.
Children landed for public repositories, or for PRs that were never listed,
are ignored.  All scoping is done with semi joins on the parent keys, which
Spark can broadcast when the parent side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.sequence import sequence_number

RUN_KEYS = ["_org", "_run"]
REPO_KEYS = ["_org", "_run", "_repo"]
PULL_KEYS = ["_org", "_run", "_repo", "_pull_number"]


def filter_org(df: DataFrame, org: str) -> DataFrame:
    """Rows of one organization, compared exactly."""
    return df.where(F.col("_org") == F.lit(org))


def filter_private(repos: DataFrame) -> DataFrame:
    """Private repositories only; a null ``private`` is not private."""
    return repos.where(F.col("private"))


def filter_pull_state(pulls: DataFrame, state: str = "all") -> DataFrame:
    """PRs in ``state`` (``open``/``closed``); ``all`` keeps every state."""
    if state == "all":
        return pulls
    return pulls.where(F.col("state") == F.lit(state))


def scope_repo_names(repos: DataFrame) -> DataFrame:
    """Distinct (_org, _run, _repo) of the in-scope repositories."""
    return (filter_private(repos)
            .select("_org", "_run", F.col("name").alias("_repo"))
            .distinct())


def order_repositories(repos: DataFrame) -> DataFrame:
    """One row per in-scope repository with ``repo_seq``: the 1-based rank by
    ``updated_at`` descending (nulls last), then ``id`` ascending, per crawl.

    This is the order in which a crawl visits repositories, and so the order
    of later writes and running tallies."""
    distinct = (filter_private(repos)
                .groupBy("_org", "_run", "id")
                .agg(F.max("name").alias("name"), F.max("updated_at").alias("updated_at")))
    # The latest day first; an unknown update comes last.
    day = F.coalesce(-F.floor(F.unix_seconds("updated_at") / 86_400), F.lit(2**62))
    return sequence_number(distinct, RUN_KEYS, day,
                           [F.col("updated_at").desc_nulls_last(), F.col("id").asc()],
                           out="repo_seq")


def scoped_pulls(repos: DataFrame, pulls: DataFrame) -> DataFrame:
    """Every landed PR row whose repository is in scope (copies included)."""
    return pulls.join(scope_repo_names(repos), REPO_KEYS, "left_semi")


def scoped_pull_keys(repos: DataFrame, pulls: DataFrame) -> DataFrame:
    """Distinct (_org, _run, _repo, _pull_number) of in-scope PRs."""
    return (scoped_pulls(repos, pulls)
            .select(*REPO_KEYS, F.col("number").alias("_pull_number"))
            .distinct())


def scoped_children(repos: DataFrame, pulls: DataFrame, children: DataFrame) -> DataFrame:
    """Rows of a PR's children (details, reviews, comments) whose PR is in
    scope, matched on repository and PR number within the same crawl."""
    return children.join(scoped_pull_keys(repos, pulls), PULL_KEYS, "left_semi")


def scoped_teams(repos: DataFrame, teams: DataFrame, with_seq: bool = False) -> DataFrame:
    """Team rows listed under in-scope repositories (copies included), with
    the repository's id and ``updated_at`` as ``repo_id`` and
    ``repo_updated_at``; ``with_seq`` also adds its ``repo_seq``.

    Within a crawl, the copy of a team written last comes from the
    repository visited last: order by ``repo_updated_at`` ascending (nulls
    first), then ``repo_id`` descending, and the first row is that copy."""
    if with_seq:
        info = order_repositories(repos).select(
            *RUN_KEYS, F.col("name").alias("_repo"), F.col("id").alias("repo_id"),
            F.col("updated_at").alias("repo_updated_at"), "repo_seq")
    else:
        info = (filter_private(repos).groupBy(*RUN_KEYS, F.col("name").alias("_repo"))
                .agg(F.max("id").alias("repo_id"),
                     F.max("updated_at").alias("repo_updated_at")))
    return teams.join(info, REPO_KEYS, "inner")


def last_written_team() -> list:
    """Sort keys putting the team copy a crawl writes last first (see
    ``scoped_teams``)."""
    return [F.col("repo_updated_at").asc_nulls_first(), F.col("repo_id").desc()]


def repo_pulls(repos: DataFrame, pulls: DataFrame) -> DataFrame:
    """One row per in-scope PR (_org, _run, _repo, number): a PR listed twice,
    as an exact copy or on a shifted page, is kept at its first position."""
    from reviewlake.operators.latest import keep_first
    scoped = scoped_pulls(repos, pulls)
    return keep_first(scoped, [*REPO_KEYS, "number"], ["_page", "_pos"])


def repo_teams(repos: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per (in-scope repository, team) pair with the team's
    permission on it and the repository's ``repo_seq``."""
    scoped = scoped_teams(repos, teams, with_seq=True)
    return (scoped.groupBy(*REPO_KEYS, F.col("id").alias("team_id"))
            .agg(F.max("permission").alias("permission"), F.max("repo_seq").alias("repo_seq")))


def detail_per_pull(details: DataFrame) -> DataFrame:
    """One detail row per request key (landed copies are equal)."""
    from reviewlake.operators.latest import keep_first
    return keep_first(details, PULL_KEYS, ["_landed_at"])


def attach_detail(pulls: DataFrame, details: DataFrame, name: str = "diff",
                  fields: list[str] | None = None) -> DataFrame:
    """Left join each PR row to its own detail, nested as the struct ``name``
    (null when no detail was landed).  The struct holds ``fields`` of the
    detail (default: all entity fields), built before the join so a missing
    detail stays a null struct."""
    entity = fields or [c for c in details.columns if not c.startswith("_")]
    nested = detail_per_pull(details).select(
        *PULL_KEYS, F.struct(*[F.col(f"`{c}`") for c in entity]).alias(name))
    keyed = pulls.withColumn("_pull_number", F.col("number"))
    return keyed.join(nested, PULL_KEYS, "left")


def pull_reviews(repos: DataFrame, pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows of in-scope PRs (copies included)."""
    return scoped_children(repos, pulls, reviews)


def pull_comments(repos: DataFrame, pulls: DataFrame, comments: DataFrame) -> DataFrame:
    """Review comment rows of in-scope PRs, whether or not they belong to a
    review (copies included)."""
    return scoped_children(repos, pulls, comments)
