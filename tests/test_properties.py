"""Properties: upserting is idempotent and keeps whole rows, cleaning is
idempotent on real tables, and partitioning does not change results."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.jobs import activity
from reviewlake.operators import clean as C
from reviewlake.operators.latest import upsert_by_id
from reviewlake.sources.landed import read_landed

rows = st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.integers(1, 8),
                          st.one_of(st.none(), st.text(max_size=3))), max_size=12)


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_upsert_replaces_adds_keeps_and_is_idempotent(spark, old, new):
    old = list({(o, i): (o, i, t) for o, i, t in old}.values())
    existing = spark.createDataFrame(old, "_org string, id bigint, title string")
    incoming = spark.createDataFrame(new, "_org string, id bigint, title string")
    once = upsert_by_id(existing, incoming)
    twice = upsert_by_id(once, incoming)
    got = sorted(once.collect())
    assert got == sorted(twice.collect())
    keys = {(o, i) for o, i, _ in new}
    by_key = {(r["_org"], r["id"]): r["title"] for r in got}
    assert len(by_key) == len(got)
    for o, i, t in old:
        if (o, i) not in keys:
            assert by_key[(o, i)] == t
    for o, i, t in new:
        assert (o, i) in by_key
        assert by_key[(o, i)] in {tt for oo, ii, tt in new if (oo, ii) == (o, i)}


def test_cleaning_real_tables_is_idempotent(spark, roots):
    for table, cleaner in (("pull_list", C.clean_pull_people), ("comment_list", C.clean_comments),
                           ("repository_list", C.clean_repositories)):
        df = read_landed(spark, roots["odd"], table)
        once = cleaner(df)
        twice = cleaner(once)
        assert once.schema == twice.schema
        assert once.exceptAll(twice).count() == 0


def test_partitioning_does_not_change_results(spark, roots):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(activity.contributor_activity(spark, roots["odd"]).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
