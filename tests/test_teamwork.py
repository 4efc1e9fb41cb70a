import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from reviewlake.jobs import teamwork as J
from reviewlake.jobs.common import stored
from reviewlake.operators.owners import code_owners
from reviewlake.operators.pseudonyms import without_mentions
from tests.oracle import assert_same

CASES = [(J.review_work_list, J.REVIEW_WORK_LIST_SQL), (J.resume_stopped_crawl, J.RESUME_STOPPED_CRAWL_SQL),
         (J.code_owners, J.CODE_OWNERS_SQL),
         (lambda spark, root: J.search_discussions(spark, root).select("phrase", "rank", "score"), J.SEARCH_SCORES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["review_work_list", "resume_stopped_crawl", "code_owners", "search"])
def test_matches_sql(spark, roots, job, sql):
    assert_same(job(spark, roots["odd"]), roots["odd"], sql)


def test_folders_of_unusual_paths(spark):
    rows = [("o", "r", path, (user, kind)) for path, user, kind in [
        ("/x/y", 2, None), ("a//b", 1, "User"), ("a//b", 1, "User"), ("a/c", 3, "User"), ("a/c", 3, "User"), ("a/c", 3, "User"),
        ("top", 1, "User"), ("a/c", 4, "Bot"), (None, 1, "User"), ("a/c", None, None)]]
    comments = spark.createDataFrame(rows, "_org string, _repo string, path string, user struct<id: long, type: string>")
    got = {r.folder: (r.owner_id, r.comments, r.total) for r in code_owners(comments).collect()}
    # One and three have three comments each in the root.
    assert got == {"": (1, 3, 7), "a": (3, 3, 5), "a/": (1, 2, 2), "/x": (2, 1, 1)}


def test_mentions(spark):
    """The texts and logins are made up for the test."""
    texts = {1: "@Ann, see @ann-b and @annb", 2: "mail x@ann.org @", 3: "@ci[bot] @ci", 4: None, 5: "no one", 6: "@@ANN\n@annä @ann_"}
    want = {1: "@someone, see @someone and @annb", 2: "mail x@someone.org @", 3: "@someone @someone", 4: None, 5: "no one",
            6: "@@someone\n@annä @ann_"}
    df = spark.createDataFrame([("pull", "o", i, t) for i, t in texts.items()], "kind string, _org string, id long, text string")
    logins = spark.createDataFrame([("ann",), ("ANN-B",), ("ci",), ("ci[bot]",), ("",), (None,)], "login string")
    assert {r.id: r.text for r in without_mentions(df, logins).collect()} == want
    assert {r.id: r.text for r in without_mentions(df, logins.limit(0)).collect()} == texts


def test_pseudonyms(spark, roots):
    # The secret is made up for the test.
    secret = "made up"
    s = stored(spark, roots["odd"])
    rows = J.pseudonymous_export(spark, roots["odd"], secret).where("kind = 'review'").collect()
    ids = {(r._org, r.id): r.user_id for r in s.reviews.select("_org", "id", F.col("user.id").alias("user_id")).collect()}
    assert len(rows) == len(ids)
    for r in rows:
        user = ids[r._org, r.id]
        assert r.person == (None if user is None else hmac.new(secret.encode(), str(user).encode(), hashlib.sha256).hexdigest())


def test_predictions_beat_any_single_value(spark, roots):
    s = stored(spark, roots["sf0.01"])
    told = J.predict_pull_end(spark, roots["sf0.01"])
    ends = s.pulls.select("_org", "_repo", "number", F.coalesce("merged_at", "closed_at").alias("end"))
    y = F.coalesce((F.col("end") < F.lit("2024-12-29 00:00:00").cast("timestamp")), F.lit(False)).cast("double")
    rows = told.join(ends, ["_org", "_repo", "number"]).select("p", y.alias("y")).collect()
    rate = sum(r.y for r in rows) / len(rows)
    error, single = (sum(e) / len(rows) for e in ([(r.p - r.y) ** 2 for r in rows], [(rate - r.y) ** 2 for r in rows]))
    assert 0 < rate and all(0 <= r.p <= 1 for r in rows)
    assert error < single, (error, single, len(rows))
