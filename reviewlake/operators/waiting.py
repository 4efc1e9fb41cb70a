"""What waits to be done: PRs that wait for a person, and requests that a
stopped crawl has not sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.latest import keep_first
from reviewlake.operators.scope import PULL_KEYS, REPO_KEYS, scope_repo_names, scoped_pull_keys
from reviewlake.sources.landed import Landed

VERDICTS = ("APPROVED", "CHANGES_REQUESTED", "DISMISSED")
PULL = ["_org", "_repo", "number"]


def review_work_list(pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """The open PRs that wait for each person, with the ``reason``: ``review``
    for requested reviewers; for authors ``rework`` while a reviewer's last
    verdict asks for changes, otherwise ``merge`` once one approves."""
    waiting = pulls.where(F.col("state") == "open")
    asked = waiting.select(F.explode(F.array_distinct("requested_reviewers.id")).alias("user_id"), *PULL,
                           F.lit("review").alias("reason"), "created_at")
    given = (reviews.where(F.col("state").isin(*VERDICTS) & F.col("submitted_at").isNotNull() & F.col("user.id").isNotNull())
             .select("_org", "_repo", F.col("_pull_number").alias("number"), F.col("user.id").alias("reviewer"), "state",
                     "submitted_at", "id")
             .join(waiting.select(*PULL), PULL, "left_semi"))
    last = keep_first(given, [*PULL, "reviewer"], [F.desc("submitted_at"), F.desc("id")])
    verdict = last.groupBy(*PULL).agg(
        F.when(F.bool_or(F.col("state") == "CHANGES_REQUESTED"), "rework")
        .when(F.bool_or(F.col("state") == "APPROVED"), "merge").alias("reason"))
    own = waiting.select(F.col("user.id").alias("user_id"), *PULL, "created_at").join(verdict, PULL)
    return asked.unionByName(own).where(F.col("user_id").isNotNull() & F.col("reason").isNotNull()).select(
        "user_id", *PULL, "reason", "created_at")


def missing_requests(land: Landed, run: int | None = None) -> DataFrame:
    """The requests of crawl ``run`` (default: each organization's last one) of
    which no row has landed: ``teams`` and ``pulls`` of private repositories,
    and ``detail``, ``reviews`` and ``comments`` of the PRs listed there.  An
    empty response leaves no row, so its request is listed again."""
    if run is None:
        last = land.repositories.groupBy("_org").agg(F.max("_run").alias("_run"))
        repos = land.repositories.join(last, ["_org", "_run"], "left_semi")
    else:
        repos = land.repositories.where(F.col("_run") == run)
    names, numbers = scope_repo_names(repos), scoped_pull_keys(repos, land.pulls)
    out = None
    for request, wanted, landed, keys in (
            ("teams", names, land.teams, REPO_KEYS), ("pulls", names, land.pulls, REPO_KEYS),
            ("detail", numbers, land.details, PULL_KEYS), ("reviews", numbers, land.reviews, PULL_KEYS),
            ("comments", numbers, land.comments, PULL_KEYS)):
        number = F.col("_pull_number") if keys is PULL_KEYS else F.lit(None).cast("long").alias("_pull_number")
        missing = wanted.join(landed.select(*keys), keys, "left_anti").select(
            "_org", "_run", F.lit(request).alias("request"), "_repo", number)
        out = missing if out is None else out.unionByName(missing)
    return out
