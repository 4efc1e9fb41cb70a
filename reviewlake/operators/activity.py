"""Activity metrics over stored PRs, reviews and review comments.

A contributor is a ``user.id`` of a PR author, reviewer or commenter, member
or not; rows without a user id are skipped.  A contributor's label is the
greatest login (binary order) seen on counted rows, so a rename does not
split one account in two.  Every aggregation here is a hash aggregation
with map-side partial results, so a contributor who wrote a third of all
rows still sends one partial row per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.dates import utc_month

KINDS = ("pulls", "reviews", "comments")
MICROS_PER_HOUR = 3_600_000_000.0


def _uid() -> Column:
    return F.col("user.id")


def events(pulls: DataFrame, reviews: DataFrame, comments: DataFrame, *extra: str,
           times: bool = False) -> DataFrame:
    """One row per stored item with a user id: kind, user_id, login, and the
    ``extra`` columns; with ``times`` also ``at``, the item's event time (PR
    created, review submitted, comment created)."""
    parts = []
    for kind, df, at in (("pulls", pulls, "created_at"), ("reviews", reviews, "submitted_at"),
                         ("comments", comments, "created_at")):
        cols = [F.lit(kind).alias("kind"), _uid().alias("user_id"),
                F.col("user.login").alias("login"), *[F.col(c) for c in extra]]
        if times:
            cols.append(F.col(at).alias("at"))
        parts.append(df.where(_uid().isNotNull()).select(*cols))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _kind_counts() -> list[Column]:
    return [F.count_if(F.col("kind") == k).alias(k) for k in KINDS]


def _total() -> Column:
    return (F.col("pulls") + F.col("reviews") + F.col("comments")).alias("total")


def per_contributor(items: DataFrame, name: str) -> DataFrame:
    """user_id, login, and the number of ``items`` as ``name``."""
    per_login = (items.where(_uid().isNotNull())
                 .groupBy(_uid().alias("user_id"), F.col("user.login").alias("login"))
                 .agg(F.count(F.lit(1)).alias(name)))
    return label_and_sum(per_login, ["user_id"], [name]).select("user_id", "login", name)


def pulls_per_contributor(pulls: DataFrame) -> DataFrame:
    return per_contributor(pulls, "pulls")


def reviews_per_contributor(reviews: DataFrame) -> DataFrame:
    return per_contributor(reviews, "reviews")


def comments_per_contributor(comments: DataFrame) -> DataFrame:
    return per_contributor(comments, "comments")


def label_and_sum(counts: DataFrame, keys, names) -> DataFrame:
    """Second level of a two-level count: ``counts`` holds partial counts per
    (keys, login); keep the greatest login per key and sum the counts.

    Counting per (keys, login) first is a hash aggregation; the greatest
    login needs a sort-based aggregation, which then only sees one row per
    distinct (key, login) pair instead of every item."""
    return (counts.groupBy(*keys)
            .agg(F.max("login").alias("login"),
                 *[F.sum(n).cast("bigint").alias(n) for n in names]))


def contributor_activity(pulls: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """PRs, reviews and review comments per contributor, with their total."""
    acts = events(pulls, reviews, comments)
    per_login = acts.groupBy("user_id", "login").agg(*_kind_counts())
    return (label_and_sum(per_login, ["user_id"], KINDS)
            .select("user_id", "login", "pulls", "reviews", "comments", _total()))


def contributor_activity_by_month(pulls, reviews, comments) -> DataFrame:
    """The same counts per contributor and calendar month (UTC) of the event;
    reviews never submitted (pending) have no month and are skipped."""
    acts = events(pulls, reviews, comments, times=True).where(F.col("at").isNotNull())
    return (acts.groupBy("user_id", utc_month("at").alias("month"))
            .agg(*_kind_counts())
            .select("user_id", "month", "pulls", "reviews", "comments", _total()))


def top_contributors_per_org(pulls, reviews, comments, k: int = 10) -> DataFrame:
    """The ``k`` most active contributors of each organization by total items,
    ties to the smaller user id.  The rank filter becomes a partial top-k
    before the shuffle, so each map task sends at most ``k`` rows per org."""
    totals = (events(pulls, reviews, comments, "_org")
              .groupBy("_org", "user_id").agg(F.count(F.lit(1)).alias("total")))
    w = Window.partitionBy("_org").orderBy(F.col("total").desc(), F.col("user_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("_org", F.col("rank").cast("int").alias("rank"), "user_id", "total"))


def repository_activity(repositories, pulls, reviews, comments) -> DataFrame:
    """Per stored repository: its stored PRs, reviews and comments, and the
    distinct contributors among them."""
    parts = []
    for kind, df in (("pulls", pulls), ("reviews", reviews), ("comments", comments)):
        parts.append(df.select("_org", "_repo", F.lit(kind).alias("kind"),
                               _uid().alias("user_id")))
    items = parts[0].unionByName(parts[1]).unionByName(parts[2])
    per_repo = (items.groupBy("_org", "_repo")
                .agg(*_kind_counts(), F.count_distinct("user_id").alias("contributors")))
    repos = repositories.select("_org", F.col("id").alias("repo_id"), F.col("name").alias("_repo"))
    out = repos.join(per_repo, ["_org", "_repo"], "left")
    return out.select("_org", "repo_id", "_repo",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in (*KINDS, "contributors")])


def comments_per_review(reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Each stored review with the number of stored comments pointing at it."""
    counts = (comments.where(F.col("pull_request_review_id").isNotNull())
              .groupBy("_org", F.col("pull_request_review_id").alias("review_id"))
              .agg(F.count(F.lit(1)).alias("comments")))
    base = reviews.select("_org", F.col("id").alias("review_id"), "state")
    return (base.join(counts, ["_org", "review_id"], "left")
            .withColumn("comments", F.coalesce("comments", F.lit(0)).cast("bigint")))


def first_review_times(reviews: DataFrame) -> DataFrame:
    """Earliest submitted review per PR key (_org, _repo, _pull_number)."""
    return (reviews.where(F.col("submitted_at").isNotNull())
            .groupBy("_org", "_repo", "_pull_number")
            .agg(F.min("submitted_at").alias("first_review_at")))


def time_to_first_review(pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per stored PR: when its first review was submitted and how many hours
    after the PR was opened (negative values kept; null without a review)."""
    first = first_review_times(reviews)
    joined = (pulls.select("_org", "_repo", F.col("number").alias("_pull_number"), "created_at")
              .join(first, ["_org", "_repo", "_pull_number"], "left"))
    hours = ((F.unix_micros("first_review_at") - F.unix_micros("created_at")) / MICROS_PER_HOUR)
    return joined.select("_org", "_repo", F.col("_pull_number").alias("number"), "created_at",
                         "first_review_at", hours.cast("double").alias("hours"))


def review_latency_percentiles(pulls: DataFrame, reviews: DataFrame,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours to first review per
    repository (rank error about n / ``accuracy``), with the exact count."""
    hours = time_to_first_review(pulls, reviews).where(F.col("hours").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (hours.groupBy("_org", "_repo")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("_org", "_repo", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_contributors(pulls, reviews, comments, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct contributors per organization and month, from
    mergeable HLL sketches (exact while a sketch is still in its small-set
    mode; about 0.4% standard error beyond with the default size)."""
    acts = (events(pulls, reviews, comments, "_org", times=True)
            .where(F.col("at").isNotNull())
            .withColumn("month", utc_month("at")))
    return (acts.groupBy("_org", "month")
            .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
            .select("_org", "month",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("contributors")))


def pull_merge_rate(pulls: DataFrame) -> DataFrame:
    """Per repository: open, closed and merged PRs and merged / closed."""
    closed = F.col("state") == "closed"
    agg = (pulls.groupBy("_org", "_repo")
           .agg(F.count_if(F.col("state") == "open").alias("open"),
                F.count_if(closed).alias("closed"),
                F.count_if(closed & F.col("merged_at").isNotNull()).alias("merged")))
    rate = F.when(F.col("closed") > 0, F.col("merged") / F.col("closed"))
    return agg.withColumn("merge_rate", rate.cast("double"))


def review_state_breakdown(reviews: DataFrame) -> DataFrame:
    """Stored reviews per repository and state (state kept as landed)."""
    return reviews.groupBy("_org", "_repo", "state").agg(F.count(F.lit(1)).alias("reviews"))


def reviewer_author_pairs(pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review counts per (PR author, reviewer) pair of different accounts,
    with the number of distinct PRs reviewed."""
    authors = pulls.select("_org", "_repo", F.col("number").alias("_pull_number"),
                           F.col("id").alias("pull_id"), _uid().alias("author_id"))
    revs = reviews.select("_org", "_repo", "_pull_number", _uid().alias("reviewer_id"))
    pairs = (revs.join(authors, ["_org", "_repo", "_pull_number"], "inner")
             .where(F.col("author_id").isNotNull() & F.col("reviewer_id").isNotNull()
                    & (F.col("author_id") != F.col("reviewer_id"))))
    return (pairs.groupBy("author_id", "reviewer_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("_org", "pull_id").alias("pulls")))


def comment_hotspots(comments: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` paths with the most stored comments per repository (ties by
    path in binary order)."""
    counts = (comments.where(F.col("path").isNotNull())
              .groupBy("_org", "_repo", "path").agg(F.count(F.lit(1)).alias("comments")))
    w = Window.partitionBy("_org", "_repo").orderBy(F.col("comments").desc(), F.col("path").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("_org", "_repo", F.col("rank").cast("int").alias("rank"), "path", "comments"))


def stale_open_pulls(pulls: DataFrame, reviews: DataFrame, as_of) -> DataFrame:
    """Open stored PRs without any submitted stored review, with whole days
    open as of ``as_of`` (a timestamp literal or column)."""
    reviewed = (reviews.where(F.col("submitted_at").isNotNull())
                .select("_org", "_repo", "_pull_number"))
    open_pulls = (pulls.where(F.col("state") == "open")
                  .select("_org", "_repo", F.col("number").alias("_pull_number"),
                          _uid().alias("author_id"), "created_at"))
    stale = open_pulls.join(reviewed, ["_org", "_repo", "_pull_number"], "left_anti")
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    micros_per_day = 86_400_000_000
    days = F.floor((F.unix_micros(as_of_col) - F.unix_micros("created_at")) / micros_per_day)
    return stale.select("_org", "_repo", F.col("_pull_number").alias("number"), "author_id",
                        days.cast("bigint").alias("days_open"))


# Upper bounds (exclusive) of additions + deletions for each PR size bucket.
SIZE_BUCKETS = (("XS", 10), ("S", 100), ("M", 500), ("L", 1000))


def pull_size_buckets(pulls_with_detail: DataFrame) -> DataFrame:
    """Stored PRs per repository and size bucket of their stored detail."""
    size = F.col("diff.additions") + F.col("diff.deletions")
    bucket = F.when(F.col("diff").isNull() | size.isNull(), F.lit("unknown"))
    for name, bound in SIZE_BUCKETS:
        bucket = bucket.when(size < bound, F.lit(name))
    bucket = bucket.otherwise(F.lit("XL"))
    return (pulls_with_detail.groupBy("_org", "_repo", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("pulls")))


def lines_changed_per_contributor(pulls_with_detail: DataFrame) -> DataFrame:
    """Per PR author: PRs with a stored detail and the detail's line and file
    counts summed, and how many of those were merged."""
    with_detail = pulls_with_detail.where(_uid().isNotNull() & F.col("diff").isNotNull())

    def total(field):
        return F.coalesce(F.sum(f"diff.{field}"), F.lit(0)).cast("bigint").alias(field)

    return (with_detail.groupBy(_uid().alias("user_id"))
            .agg(F.count(F.lit(1)).alias("pulls"), total("additions"), total("deletions"),
                 total("changed_files"), F.count_if(F.col("diff.merged")).alias("merged")))


def inactive_members(members: DataFrame, pulls, reviews, comments) -> DataFrame:
    """Stored members with no stored PR, review or comment in their org."""
    active = events(pulls, reviews, comments, "_org").select("_org", "user_id").distinct()
    return (members.select("_org", F.col("id").alias("user_id"), "login")
            .join(active, ["_org", "user_id"], "left_anti"))


def outside_contributors(members: DataFrame, pulls, reviews, comments) -> DataFrame:
    """Activity of accounts that are not stored members of the org they
    worked in, per (org, account)."""
    acts = events(pulls, reviews, comments, "_org")
    member_ids = members.select("_org", F.col("id").alias("user_id"))
    outside = acts.join(member_ids, ["_org", "user_id"], "left_anti")
    return (outside.groupBy("_org", "user_id").agg(*_kind_counts())
            .select("_org", "user_id", *KINDS, _total()))


def orphan_review_links(reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Stored comments pointing at a review id that is not stored in the org."""
    linked = comments.where(F.col("pull_request_review_id").isNotNull()).select(
        "_org", F.col("id").alias("comment_id"), "pull_request_review_id")
    known = reviews.select("_org", F.col("id").alias("pull_request_review_id"))
    return linked.join(known, ["_org", "pull_request_review_id"], "left_anti").select(
        "_org", "comment_id", "pull_request_review_id")


def review_rounds_per_pull(pulls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per stored PR: ``rounds``, the submitted CHANGES_REQUESTED reviews
    before its first APPROVED review (all of them when it has none), and
    ``first_approved_at``.  Reviews are grouped by their PR once; the first
    approval is a window minimum over that same partitioning, so the count
    needs no second shuffle of the reviews."""
    key = ["_org", "_repo", "_pull_number"]
    submitted = reviews.where(F.col("submitted_at").isNotNull()).select(
        *key, "state", "submitted_at")
    per_pull = Window.partitionBy(*key)
    approved_at = F.when(F.col("state") == "APPROVED", F.col("submitted_at"))
    marked = submitted.withColumn("first_approved_at", F.min(approved_at).over(per_pull))
    before = (F.col("state") == "CHANGES_REQUESTED") & (
        F.col("first_approved_at").isNull() | (F.col("submitted_at") < F.col("first_approved_at")))
    rounds = (marked.groupBy(*key)
              .agg(F.count_if(before).alias("rounds"),
                   F.min("first_approved_at").alias("first_approved_at")))
    base = pulls.select("_org", "_repo", F.col("number").alias("_pull_number"))
    return (base.join(rounds, key, "left")
            .select("_org", "_repo", F.col("_pull_number").alias("number"),
                    F.coalesce("rounds", F.lit(0)).cast("bigint").alias("rounds"),
                    "first_approved_at"))


def reviewer_load_by_month(reviews: DataFrame) -> DataFrame:
    """Per reviewer and UTC month of submission: reviews submitted, distinct
    PRs and distinct repositories reviewed.  Pending reviews (no submission
    time) and reviews without a user id are skipped.  Distinct counts are
    planned as a first aggregation on (reviewer, month, PR), which spreads a
    reviewer with a large share of all reviews over many tasks."""
    rows = (reviews.where(_uid().isNotNull() & F.col("submitted_at").isNotNull())
            .select(_uid().alias("user_id"),
                    utc_month("submitted_at").alias("month"),
                    "_org", "_repo", "_pull_number"))
    return (rows.groupBy("user_id", "month")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("_org", "_repo", "_pull_number").alias("pulls"),
                 F.count_distinct("_org", "_repo").alias("repos")))


def team_access(teams: DataFrame) -> DataFrame:
    """(_org, team_id, _repo, permission): the repositories each team can
    access, from in-scope team listings, each pair as of the highest crawl
    that listed it (copies within one crawl agree)."""
    latest = Window.partitionBy("_org", "team_id", "_repo").orderBy(F.col("_run").desc())
    pairs = (teams.groupBy("_org", "_run", F.col("id").alias("team_id"), "_repo")
             .agg(F.max("permission").alias("permission")))
    return (pairs.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1)
            .select("_org", "team_id", "_repo", "permission"))


def team_activity(access: DataFrame, pulls, reviews, comments) -> DataFrame:
    """Per (org, team, permission): the repositories the team can access at
    that permission and the stored PRs, reviews and comments on them.

    Items are first counted per repository, so the join that fans each
    repository out to its teams carries one row per repository, never one
    per item."""
    parts = [df.select("_org", "_repo", F.lit(kind).alias("kind"))
             for kind, df in (("pulls", pulls), ("reviews", reviews), ("comments", comments))]
    per_repo = (parts[0].unionByName(parts[1]).unionByName(parts[2])
                .groupBy("_org", "_repo").agg(*_kind_counts()))
    joined = access.join(per_repo, ["_org", "_repo"], "left")
    return (joined.groupBy("_org", "team_id", "permission")
            .agg(F.count(F.lit(1)).alias("repos"),
                 *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k) for k in KINDS]))
