"""Reviewers for PRs that wait for one, learned from past reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUTHOR = ["_org", "_repo", "author_id"]
# So many reviews of an author's PRs weigh as much as the whole repository's.
PRIOR = 5.0


def reviewer_ranking(pulls: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` likeliest reviewers of each author's PRs in each repository:
    ``_org``, ``_repo``, ``author_id``, ``rank``, ``reviewer_id``, ``score``.

    The likelihood is a reviewer's share of the reviewed PRs of this author,
    drawn towards the reviewer's share of the repository while there are few of
    them.  Authors don't review themselves; ties go to the smaller id."""
    of_author = pulls.select("_org", "_repo", F.col("number").alias("_pull_number"), F.col("user.id").alias("author_id"))
    pairs = (reviews.where(F.col("user.id").isNotNull()).join(of_author, ["_org", "_repo", "_pull_number"])
             .select("_org", "_repo", "_pull_number", "author_id", F.col("user.id").alias("reviewer_id")).distinct()
             .where(F.col("author_id").isNull() | (F.col("author_id") != F.col("reviewer_id")))
             .groupBy(*AUTHOR, "reviewer_id").agg(F.count(F.lit(1)).alias("n")))
    repo = pairs.groupBy("_org", "_repo", "reviewer_id").agg(F.sum("n").alias("in_repo"))
    total = repo.groupBy("_org", "_repo").agg(F.sum("in_repo").alias("repo_total"))
    share = repo.join(total, ["_org", "_repo"]).select(
        "_org", "_repo", "reviewer_id", (F.col("in_repo") / F.col("repo_total")).alias("repo_share"))
    known = pairs.where(F.col("author_id").isNotNull())
    # Whoever never reviewed this author ranks by the repository alone: its first
    # k + 1 are enough, one of whom may be the author.  Reviewers of this author
    # among them are scored with their own reviews, and can only rise.
    first = Window.partitionBy("_org", "_repo").orderBy(F.desc("repo_share"), "reviewer_id")
    common = (share.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
              .groupBy("_org", "_repo").agg(F.collect_list("reviewer_id").alias("common")))
    authors = of_author.where(F.col("author_id").isNotNull()).select(*AUTHOR).distinct()
    candidates = (authors.join(common, ["_org", "_repo"]).select(*AUTHOR, F.explode("common").alias("reviewer_id"))
                  .unionByName(known.select(*AUTHOR, "reviewer_id")).distinct()
                  .where(F.col("author_id") != F.col("reviewer_id")))
    seen = known.groupBy(*AUTHOR).agg(F.sum("n").alias("author_total"))
    score = ((F.coalesce("n", F.lit(0)) + PRIOR * F.col("repo_share")) / (F.coalesce("author_total", F.lit(0)) + PRIOR))
    scored = (candidates.join(known, [*AUTHOR, "reviewer_id"], "left").join(seen, AUTHOR, "left")
              .join(share, ["_org", "_repo", "reviewer_id"]).select(*AUTHOR, "reviewer_id", score.alias("score")))
    best = Window.partitionBy(*AUTHOR).orderBy(F.desc("score"), "reviewer_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(*AUTHOR, "rank", "reviewer_id", "score"))


def suggest_reviewers(pulls: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` reviewers for every open PR without a review: ``_org``,
    ``_repo``, ``number``, ``rank``, ``reviewer_id``, ``score``.  PRs of deleted
    accounts and of repositories without reviews get none."""
    waiting = (pulls.where(F.col("state") == "open").select("_org", "_repo", "number", F.col("user.id").alias("author_id"))
               .join(reviews.select("_org", "_repo", F.col("_pull_number").alias("number")), ["_org", "_repo", "number"],
                     "left_anti"))
    return waiting.join(reviewer_ranking(pulls, reviews, k), AUTHOR).select(
        "_org", "_repo", "number", "rank", "reviewer_id", "score")
