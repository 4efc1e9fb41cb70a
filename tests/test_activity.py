import pytest

from reviewlake.jobs import activity as J
from tests.oracle import assert_same

CASES = [
    (J.contributor_activity, J.CONTRIBUTOR_ACTIVITY_SQL),
    (J.pulls_per_contributor, J.PULLS_PER_CONTRIBUTOR_SQL),
    (J.reviews_per_contributor, J.REVIEWS_PER_CONTRIBUTOR_SQL),
    (J.comments_per_contributor, J.COMMENTS_PER_CONTRIBUTOR_SQL),
    (J.contributor_activity_by_month, J.CONTRIBUTOR_ACTIVITY_BY_MONTH_SQL),
    (J.top_contributors_per_org, J.TOP_CONTRIBUTORS_PER_ORG_SQL),
    (J.repository_activity, J.REPOSITORY_ACTIVITY_SQL),
    (J.comments_per_review, J.COMMENTS_PER_REVIEW_SQL),
    (J.time_to_first_review, J.TIME_TO_FIRST_REVIEW_SQL),
    (J.pull_merge_rate, J.PULL_MERGE_RATE_SQL),
    (J.review_state_breakdown, J.REVIEW_STATE_BREAKDOWN_SQL),
    (J.reviewer_author_pairs, J.REVIEWER_AUTHOR_PAIRS_SQL),
    (J.comment_hotspots, J.COMMENT_HOTSPOTS_SQL),
    (J.stale_open_pulls, J.STALE_OPEN_PULLS_SQL),
    (J.pull_size_buckets, J.PULL_SIZE_BUCKETS_SQL),
    (J.lines_changed_per_contributor, J.LINES_CHANGED_PER_CONTRIBUTOR_SQL),
    (J.inactive_members, J.INACTIVE_MEMBERS_SQL),
    (J.outside_contributors, J.OUTSIDE_CONTRIBUTORS_SQL),
    (J.orphan_review_links, J.ORPHAN_REVIEW_LINKS_SQL),
    (J.review_rounds_per_pull, J.REVIEW_ROUNDS_PER_PULL_SQL),
    (J.reviewer_load_by_month, J.REVIEWER_LOAD_BY_MONTH_SQL),
    (J.team_activity, J.TEAM_ACTIVITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, roots, job, sql, scale):
    assert_same(job(spark, roots[scale]), roots[scale], sql)


TIME_ZONE_CASES = [
    (J.contributor_activity_by_month, J.CONTRIBUTOR_ACTIVITY_BY_MONTH_SQL),
    (J.reviewer_load_by_month, J.REVIEWER_LOAD_BY_MONTH_SQL),
    (J.stale_open_pulls, J.STALE_OPEN_PULLS_SQL),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("job,sql", TIME_ZONE_CASES, ids=[c[0].__name__ for c in TIME_ZONE_CASES])
def test_calendar_results_are_utc_in_any_session_zone(spark, roots, job, sql, zone):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, zone)
    try:
        df = job(spark, roots["odd"])
        assert_same(df, roots["odd"], sql)
    finally:
        spark.conf.set(key, before)
