"""Hand-written cases for review rounds, reviewer load and team activity."""

import datetime as dt

from reviewlake.operators import activity as A

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


PULLS = "_org string, _repo string, number bigint"
REVIEWS = ("_org string, _repo string, _pull_number bigint, state string, "
           "submitted_at timestamp, user struct<id:bigint,login:string>")


def test_rounds_count_requests_before_first_approval(spark):
    pulls = spark.createDataFrame(
        [("o", "r", 1), ("o", "r", 2), ("o", "r", 3), ("o", "s", 1), ("p", "r", 1)], PULLS)
    reviews = spark.createDataFrame([
        # PR r#1: two requests, an approval, then a request after it and a
        # second approval; a request at the very instant of the first
        # approval is not before it.
        ("o", "r", 1, "CHANGES_REQUESTED", at(1), (10, "a")),
        ("o", "r", 1, "COMMENTED", at(2), (11, "b")),
        ("o", "r", 1, "CHANGES_REQUESTED", at(3), None),
        ("o", "r", 1, "APPROVED", at(5), (10, "a")),
        ("o", "r", 1, "CHANGES_REQUESTED", at(5), (12, "c")),
        ("o", "r", 1, "CHANGES_REQUESTED", at(7), (10, "a")),
        ("o", "r", 1, "APPROVED", at(9), (11, "b")),
        # PR r#2: never approved; a pending request has no time and is skipped.
        ("o", "r", 2, "CHANGES_REQUESTED", at(1), (10, "a")),
        ("o", "r", 2, "CHANGES_REQUESTED", None, (10, "a")),
        ("o", "r", 2, "DISMISSED", at(2), (10, "a")),
        # Same number in another repository and another org: kept apart.
        ("o", "s", 1, "APPROVED", at(0), (10, "a")),
        ("p", "r", 1, "CHANGES_REQUESTED", at(4), (10, "a")),
        ("p", "r", 1, "APPROVED", at(6), (10, "a")),
        # Lower-case state is not the approval state.
        ("p", "r", 1, "approved", at(5), (10, "a")),
    ], REVIEWS)
    got = {(r["_org"], r["_repo"], r["number"]): (r["rounds"], r["first_approved_at"])
           for r in A.review_rounds_per_pull(pulls, reviews).collect()}
    assert got == {
        ("o", "r", 1): (2, at(5)),
        ("o", "r", 2): (1, None),
        ("o", "r", 3): (0, None),
        ("o", "s", 1): (0, at(0)),
        ("p", "r", 1): (1, at(6)),
    }


def test_reviewer_load_counts_distinct_pulls_and_repos(spark):
    reviews = spark.createDataFrame([
        ("o", "r", 1, "APPROVED", dt.datetime(2024, 1, 31, 23, 59), (10, "a")),
        ("o", "r", 1, "COMMENTED", dt.datetime(2024, 1, 2), (10, "a")),
        ("o", "r", 2, "COMMENTED", dt.datetime(2024, 1, 3), (10, "a")),
        ("p", "r", 1, "COMMENTED", dt.datetime(2024, 1, 3), (10, "a")),
        ("o", "s", 1, "COMMENTED", dt.datetime(2024, 2, 1), (10, "a")),
        ("o", "s", 1, "PENDING", None, (10, "a")),
        ("o", "s", 1, "COMMENTED", dt.datetime(2024, 2, 1), None),
        ("o", "s", 1, "COMMENTED", dt.datetime(2024, 2, 1), (None, "ghost")),
    ], REVIEWS)
    got = sorted(tuple(r) for r in A.reviewer_load_by_month(reviews).collect())
    assert got == [(10, dt.date(2024, 1, 1), 4, 3, 2), (10, dt.date(2024, 2, 1), 1, 1, 1)]


def test_team_activity_uses_latest_listing_and_counts_per_repository(spark):
    teams = spark.createDataFrame([
        # Team 7 had push on r in crawl 1 and admin in crawl 2; pull on s in
        # crawl 1 only (kept: a later crawl that misses a pair keeps it).
        ("o", 1, 7, "r", "push"), ("o", 2, 7, "r", "admin"), ("o", 2, 7, "r", "admin"),
        ("o", 1, 7, "s", "pull"),
        # Team 8 can pull r and an empty repository e.
        ("o", 1, 8, "r", "pull"), ("o", 1, 8, "e", "pull"),
        # Same team id in another org is another team.
        ("p", 1, 7, "r", "pull"),
    ], "_org string, _run bigint, id bigint, _repo string, permission string")
    items = "_org string, _repo string"
    pulls = spark.createDataFrame([("o", "r"), ("o", "r"), ("o", "s"), ("p", "r")], items)
    reviews = spark.createDataFrame([("o", "r")] * 3 + [("p", "x")], items)
    comments = spark.createDataFrame([("o", "s")] * 5, items)
    got = sorted(tuple(r) for r in A.team_activity(A.team_access(teams), pulls, reviews,
                                                    comments).collect())
    assert got == [
        ("o", 7, "admin", 1, 2, 3, 0),
        ("o", 7, "pull", 1, 1, 0, 5),
        ("o", 8, "pull", 2, 2, 3, 0),
        ("p", 7, "pull", 1, 1, 0, 0),
    ]


def brute_force_rounds(pulls, reviews):
    """Review rounds by direct definition, one PR at a time."""
    out = {}
    for org, repo, number in pulls:
        mine = [(s, t) for o, r, n, s, t, _ in reviews
                if (o, r, n) == (org, repo, number) and t is not None]
        approvals = [t for s, t in mine if s == "APPROVED"]
        first = min(approvals) if approvals else None
        rounds = sum(1 for s, t in mine
                     if s == "CHANGES_REQUESTED" and (first is None or t < first))
        out[(org, repo, number)] = (rounds, first)
    return out


STATES = ["APPROVED", "CHANGES_REQUESTED", "COMMENTED", "DISMISSED", "PENDING"]


def review_rows():
    from hypothesis import strategies as st
    hour = st.one_of(st.none(), st.integers(0, 6).map(at))
    return st.lists(st.tuples(st.sampled_from(["o", "p"]), st.sampled_from(["r", "s"]),
                              st.integers(1, 3), st.sampled_from(STATES), hour,
                              st.none()), max_size=25)


def test_rounds_match_brute_force_on_random_reviews(spark):
    from hypothesis import given, settings

    pulls = [(o, r, n) for o in ("o", "p") for r in ("r", "s") for n in (1, 2, 3)]
    pulls_df = spark.createDataFrame(pulls, PULLS)

    @settings(max_examples=15, deadline=None)
    @given(review_rows())
    def check(reviews):
        df = spark.createDataFrame(reviews, REVIEWS)
        got = {(r["_org"], r["_repo"], r["number"]): (r["rounds"], r["first_approved_at"])
               for r in A.review_rounds_per_pull(pulls_df, df).collect()}
        assert got == brute_force_rounds(pulls, reviews)

    check()
