import pytest

from reviewlake.jobs import cleaning as J
from tests.oracle import assert_same

NAMES = ["clean_members", "clean_teams", "clean_repositories", "clean_reviews", "clean_comments",
         "drop_paths", "drop_matching", "prune_elements", "clean_pull_people", "clean_pull_diff"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, roots, name, scale):
    job = getattr(J, name)
    sql = getattr(J, name.upper() + "_SQL")
    assert_same(job(spark, roots[scale]), roots[scale], sql)
