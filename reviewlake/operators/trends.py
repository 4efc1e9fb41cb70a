"""How PRs, repositories and contributors develop over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.dates import utc_month
from reviewlake.operators.activity import MICROS_PER_HOUR, contributor_activity, events

PULL = ["_org", "_repo", "number"]


def _hours(start: str, end: str | Column) -> Column:
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def _of_pull(items: DataFrame) -> DataFrame:
    return items.withColumnRenamed("_pull_number", "number")


def open_pull_backlog(pulls: DataFrame) -> DataFrame:
    """PRs opened, ended and left open per repository and UTC month, without
    gaps up to the last month of any repository.  A PR ends when it is merged,
    or else closed; closed ones without either time are left out."""
    ends = F.coalesce("merged_at", "closed_at")
    known = pulls.where((F.col("state") != "closed") | ends.isNotNull())
    changes = (known.select("_org", "_repo", F.explode(F.array(
                   F.struct(utc_month("created_at").alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
                   F.struct(utc_month(ends).alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("ended")))).alias("c"))
               .select("_org", "_repo", "c.*").where(F.col("month").isNotNull())
               .groupBy("_org", "_repo", "month").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended")))
    last = changes.agg(F.max("month")).collect()[0][0]
    months = (changes.groupBy("_org", "_repo").agg(F.min("month").alias("first"))
              .select("_org", "_repo", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
                      .alias("month")))
    so_far = Window.partitionBy("_org", "_repo").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(changes, ["_org", "_repo", "month"], "left").fillna(0, ["opened", "ended"])
            .withColumn("backlog", F.sum(F.col("opened") - F.col("ended")).over(so_far)))


def contributor_retention(pulls: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Of the contributors whose first event fell in one month, how many had an
    event in that month and in each later one."""
    acts = events(pulls, reviews, comments, times=True).where(F.col("at").isNotNull())
    # A contributor has at most one entry for each month of the calendar.
    active = (acts.groupBy("user_id").agg(F.collect_set(utc_month("at")).alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    since = (F.months_between("month", "cohort")).cast("int")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("contributors", size)
            .select("cohort", "months_since", "contributors", "active", (F.col("active") / F.col("contributors")).alias("share")))


def repository_bus_factor(pulls: DataFrame) -> DataFrame:
    """The fewest authors who together opened at least half of a repository's
    PRs.  Authors with equally many PRs are counted together, so a repository
    with millions of authors is still a short list."""
    per_author = (pulls.where(F.col("user.id").isNotNull()).groupBy("_org", "_repo", F.col("user.id").alias("author"))
                  .agg(F.count(F.lit(1)).alias("n")))
    equal = per_author.groupBy("_org", "_repo", "n").agg(F.count(F.lit(1)).alias("authors"))
    before = Window.partitionBy("_org", "_repo").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_org", "_repo")
    held = F.col("n") * F.col("authors")
    ranked = equal.select("_org", "_repo", "n", "authors", F.sum(held).over(whole).alias("pulls"),
                          F.coalesce(F.sum(held).over(before), F.lit(0)).alias("more"),
                          F.coalesce(F.sum("authors").over(before), F.lit(0)).alias("ahead"))
    missing = F.col("pulls") - 2 * F.col("more")  # twice the PRs still needed
    needed = F.when(missing > 0, F.col("ahead") + F.ceil(missing / (2 * F.col("n"))))
    return ranked.groupBy("_org", "_repo").agg(F.max("pulls").alias("pulls"), F.sum("authors").alias("authors"),
                                               F.min(F.when(needed <= F.col("ahead") + F.col("authors"), needed))
                                               .alias("bus_factor"))


def pull_lifecycle(pulls: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Hours from each PR's opening to its first review, approval and end, and
    its number of reviews and comments."""
    reviewed = _of_pull(reviews).groupBy(*PULL).agg(
        F.min("submitted_at").alias("first"), F.count(F.lit(1)).alias("reviews"),
        F.min(F.when(F.col("state") == "APPROVED", F.col("submitted_at"))).alias("approved"))
    commented = _of_pull(comments).groupBy(*PULL).agg(F.count(F.lit(1)).alias("comments"))
    return (pulls.select(*PULL, "created_at", F.coalesce("merged_at", "closed_at").alias("end"))
            .join(reviewed, PULL, "left").join(commented, PULL, "left")
            .select(*PULL, _hours("created_at", "first").alias("hours_to_review"),
                    _hours("created_at", "approved").alias("hours_to_approval"), _hours("created_at", "end").alias("hours_to_end"),
                    F.coalesce("reviews", F.lit(0)).alias("reviews"), F.coalesce("comments", F.lit(0)).alias("comments")))


def reviewer_response_percentiles(pulls: DataFrame, reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of the hours from a PR's opening to each
    reviewer's first review of it, with ranks off by at most ``1 / accuracy``."""
    first = (_of_pull(reviews).where(F.col("user.id").isNotNull() & F.col("submitted_at").isNotNull())
             .groupBy(*PULL, F.col("user.id").alias("user_id")).agg(F.min("submitted_at").alias("first")))
    waits = first.join(pulls.select(*PULL, "created_at"), PULL).select("user_id", _hours("created_at", "first").alias("h"))
    return waits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("h", [0.5, 0.9], accuracy).alias("p")).select(
        "user_id", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def dashboard_events(pulls: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per stored PR, review and comment: who acted, on whose PR, when."""
    parts = []
    for kind, items, number, at in (("pull", pulls, "number", "created_at"), ("review", reviews, "_pull_number", "submitted_at"),
                                    ("comment", comments, "_pull_number", "created_at")):
        parts.append(items.select(F.lit(kind).alias("kind"), "_org", "id", "_repo", F.col(number).alias("number"),
                                  F.col("user.id").alias("user_id"), F.col(at).alias("event_time")))
    items = parts[0].unionByName(parts[1]).unionByName(parts[2])
    names = contributor_activity(pulls, reviews, comments).select("user_id", "login")
    authors = pulls.select(*PULL, F.col("user.id").alias("author_id"))
    return (items.join(authors, PULL, "left").join(names, "user_id", "left")
            .select("kind", "_org", "id", "_repo", "number", "user_id", "login", "author_id", "event_time"))
