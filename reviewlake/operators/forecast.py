"""How likely open PRs are to end soon, learned from how earlier PRs went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PULL = ["_org", "_repo", "number"]
# Earlier moments to learn from, each one horizon before the next.
SNAPSHOTS = 12
# A group of PRs counts as much as the wider group from so many of them on.
PRIOR = 20.0
# From the widest group of like PRs to the narrowest.
LEVELS = [[], ["age"], ["age", "approved", "quiet"]]


def _doublings(since: Column, until: Column) -> Column:
    """Days between two times, in steps that double."""
    return F.floor(F.log2((F.unix_seconds(until) - F.unix_seconds(since)) / 86_400 + 1)).cast("int")


def _open_at(pulls: DataFrame, reviews: DataFrame, comments: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Every PR at each of ``moments`` it was open at, with what was known then:
    its age, the time without a review or comment, whether it was approved."""
    end = F.coalesce("merged_at", "closed_at")
    at = F.explode(F.array(*(F.lit(m) for m in moments))).alias("at")
    there = (pulls.where((F.col("state") != "closed") | end.isNotNull()).select(*PULL, "created_at", end.alias("end"), at)
             .where((F.col("created_at") < F.col("at")) & (F.col("end").isNull() | (F.col("end") >= F.col("at")))))
    acts = (reviews.select("_org", "_repo", F.col("_pull_number").alias("number"), F.col("submitted_at").alias("time"),
                           (F.col("state") == "APPROVED").alias("approval"))
            .unionByName(comments.select("_org", "_repo", F.col("_pull_number").alias("number"),
                                         F.col("created_at").alias("time"), F.lit(False).alias("approval"))))
    before = (acts.select("*", at).where(F.col("time") < F.col("at")).groupBy(*PULL, "at")
              .agg(F.max("time").alias("last"), F.bool_or("approval").alias("approval")))
    last = F.greatest("created_at", "last")
    return there.join(before, [*PULL, "at"], "left").select(
        *PULL, "at", "end", _doublings(F.col("created_at"), F.col("at")).alias("age"),
        _doublings(last, F.col("at")).alias("quiet"), F.coalesce("approval", F.lit(False)).alias("approved"))


def predict_pull_end(pulls: DataFrame, reviews: DataFrame, comments: DataFrame, now: dt.datetime,
                     days: int = 28) -> DataFrame:
    """For every PR open at ``now`` the probability ``p`` that it ends less than
    ``days`` days later.  It is the share that did among PRs like it at earlier
    moments, drawn towards wider groups while there are few.  Nothing from
    ``now`` on has a part in it; without any earlier PR, ``p`` is one half."""
    horizon = dt.timedelta(days=days)
    past = _open_at(pulls, reviews, comments, [now - horizon * i for i in range(1, SNAPSHOTS + 1)])
    ended = F.coalesce(F.unix_micros("end") < F.unix_micros("at") + days * 86_400_000_000, F.lit(False)).cast("double")
    # A few hundred groups, whatever the number of PRs.
    groups = past.groupBy(*LEVELS[-1]).agg(F.sum(ended).alias("ended"), F.count(F.lit(1)).alias("n"))
    told, p = _open_at(pulls, reviews, comments, [now]), F.lit(0.5)
    for i, level in enumerate(LEVELS):
        rates = groups.groupBy(*level).agg(F.sum("ended").alias(f"ended{i}"), F.sum("n").alias(f"n{i}"))
        told = told.join(F.broadcast(rates), level, "left") if level else told.join(F.broadcast(rates))
        weight = PRIOR if level else 1.0
        p = (F.coalesce(f"ended{i}", F.lit(0.0)) + weight * p) / (F.coalesce(f"n{i}", F.lit(0)) + weight)
    return told.select(*PULL, p.alias("p"))
