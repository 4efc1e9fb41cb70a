import pytest

from reviewlake.jobs import crawl as J
from tests.oracle import assert_same

NAMES = ["flatten_pages", "scan_members", "scan_repositories", "scan_teams", "scan_pulls",
         "scan_reviews", "scan_comments", "scan_pull_details", "filter_org", "filter_private",
         "filter_pull_state", "order_repositories", "repo_pulls", "repo_teams", "attach_detail",
         "pull_reviews", "pull_comments", "latest_by_id", "member_count", "repo_count",
         "teams_per_repo", "pull_count", "review_count", "reviews_per_pull",
         "running_pull_tally", "running_comment_tally", "team_access_summary"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, roots, name, scale):
    job = getattr(J, name)
    sql = getattr(J, name.upper() + "_SQL")
    assert_same(job(spark, roots[scale]), roots[scale], sql)
