import pytest

from reviewlake.jobs import store as J
from tests.oracle import assert_same

NAMES = ["ingest_upsert_runs", "ingest_full_refresh", "ingest_restart_after_stop",
         "write_tables", "member_ingest", "upsert_by_id", "contributor_dashboard",
         "validate_landed_rows"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, roots, name, scale):
    job = getattr(J, name)
    sql = getattr(J, name.upper() + "_SQL")
    assert_same(job(spark, roots[scale]), roots[scale], sql)
