"""Jobs for people who work on the code: what waits for them, who knows which
folder, what was said, and what they can share."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.common import STORED_CTES, landed, stored
from reviewlake.operators import forecast, owners, pseudonyms, search, waiting
from reviewlake.plans.stored import stored_entities
from reviewlake.session import new_output_dir

PHRASES = ("ren tol", "Café данные", "größe")


def review_work_list(spark: SparkSession, root: str) -> DataFrame:
    """For every person, the open PRs to review, rework or merge."""
    s = stored(spark, root)
    return waiting.review_work_list(s.pulls, s.reviews)


REVIEW_WORK_LIST_SQL = "WITH " + STORED_CTES + """,
p AS (SELECT * FROM stored_pulls WHERE state = 'open'),
v AS (SELECT _org, _repo, _pull_number AS number, state FROM stored_reviews
      WHERE state IN ('APPROVED', 'CHANGES_REQUESTED', 'DISMISSED') AND submitted_at IS NOT NULL AND "user".id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY _org, _repo, _pull_number, "user".id ORDER BY submitted_at DESC, id DESC) = 1),
w AS (SELECT _org, _repo, number, CASE WHEN bool_or(state = 'CHANGES_REQUESTED') THEN 'rework'
             WHEN bool_or(state = 'APPROVED') THEN 'merge' END AS reason FROM v GROUP BY ALL),
a AS (SELECT DISTINCT _org, _repo, number, created_at, unnest(requested_reviewers).id AS user_id FROM p)
SELECT user_id, _org, _repo, number, 'review' AS reason, created_at FROM a WHERE user_id IS NOT NULL
UNION ALL SELECT "user".id, _org, _repo, number, reason, created_at FROM p JOIN w USING (_org, _repo, number)
WHERE reason IS NOT NULL AND "user".id IS NOT NULL"""


def resume_stopped_crawl(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Writes the list of requests that a stopped crawl still has to send."""
    out = new_output_dir(spark, "missing-requests")
    waiting.missing_requests(landed(spark, root), run).write.parquet(out)
    return spark.read.parquet(out)


RESUME_STOPPED_CRAWL_SQL = """
WITH r AS (SELECT DISTINCT _org, _run, name AS _repo FROM repository_list l
           WHERE private AND _run = (SELECT max(_run) FROM repository_list m WHERE m._org = l._org)),
p AS (SELECT DISTINCT _org, _run, _repo, number AS _pull_number FROM pull_list JOIN r USING (_org, _run, _repo))
SELECT _org, _run, 'teams' AS request, _repo, NULL::BIGINT AS _pull_number FROM r ANTI JOIN team_list USING (_org, _run, _repo)
UNION ALL SELECT _org, _run, 'pulls', _repo, NULL FROM r ANTI JOIN pull_list USING (_org, _run, _repo)
UNION ALL SELECT _org, _run, 'detail', _repo, _pull_number FROM p ANTI JOIN pull_detail USING (_org, _run, _repo, _pull_number)
UNION ALL SELECT _org, _run, 'reviews', _repo, _pull_number FROM p ANTI JOIN review_list USING (_org, _run, _repo, _pull_number)
UNION ALL SELECT _org, _run, 'comments', _repo, _pull_number FROM p ANTI JOIN comment_list USING (_org, _run, _repo, _pull_number)"""


def code_owners(spark: SparkSession, root: str) -> DataFrame:
    """Who comments most on the code in each folder."""
    return owners.code_owners(stored_entities(landed(spark, root), clean=False, people=("id", "type")).comments)


CODE_OWNERS_SQL = "WITH " + STORED_CTES + """,
f AS (SELECT _org, _repo, "user".id AS owner_id, unnest(list_distinct(
        [''] || [path[1:i - 1] FOR i IN range(1, length(path) + 1) IF path[i:i] = '/'])) AS folder
      FROM stored_comments WHERE path IS NOT NULL AND "user".id IS NOT NULL AND "user".type IS DISTINCT FROM 'Bot'),
n AS (SELECT _org, _repo, folder, owner_id, count(*) AS comments FROM f GROUP BY ALL),
o AS (SELECT *, sum(comments) OVER (PARTITION BY _org, _repo, folder)::BIGINT AS total FROM n
      QUALIFY row_number() OVER (PARTITION BY _org, _repo, folder ORDER BY comments DESC, owner_id) = 1)
SELECT o.* FROM o JOIN o p ON p._org = o._org AND p._repo = o._repo AND p.folder = regexp_replace(o.folder, '/?[^/]*$', '')
WHERE o.folder = '' OR o.owner_id <> p.owner_id"""


def search_discussions(spark: SparkSession, root: str, phrases=PHRASES, k: int = 10) -> DataFrame:
    """Writes a search index of all discussions and looks ``phrases`` up in it."""
    s, index = stored(spark, root), new_output_dir(spark, "search-index")
    search.write_index(search.discussion_texts(s.pulls, s.reviews, s.comments), index)
    return search.search(spark, index, list(phrases), k)


# Ranks and scores only: texts with equal scores come in any order.
SEARCH_SCORES_SQL = "WITH " + STORED_CTES + r""",
t AS (SELECT 'pull' AS kind, _org, id, title AS text FROM stored_pulls
      UNION ALL SELECT 'review', _org, id, body FROM stored_reviews UNION ALL SELECT 'comment', _org, id, body FROM stored_comments),
w AS (SELECT kind, _org, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS terms FROM t WHERE text IS NOT NULL),
d AS (SELECT *, len(terms) AS l FROM w WHERE len(terms) > 0),
q AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{M}\p{Nd}]+')) AS term
      FROM (VALUES ('ren tol'), ('Café данные'), ('größe')) v(phrase)),
o AS (SELECT kind, _org, id, l, term, count(*) AS f FROM (SELECT kind, _org, id, l, unnest(terms) AS term FROM d) GROUP BY ALL),
n AS (SELECT term, count(*) AS n FROM o GROUP BY term),
z AS (SELECT count(*) AS big, avg(l) AS a FROM d),
s AS (SELECT phrase, kind, _org, id, sum(ln(1 + (big - n + 0.5) / (n + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
      FROM q JOIN o USING (term) JOIN n USING (term), z GROUP BY ALL)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC)::INT AS rank, score FROM s QUALIFY rank <= 10"""


def pseudonymous_export(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Writes who did what and what they wrote, without naming anyone.  Exports
    with the same ``secret`` use the same pseudonyms; by default it is new."""
    secret, out = secret or secrets.token_hex(32), new_output_dir(spark, "pseudonymous")
    s, land = stored(spark, root), landed(spark, root)
    texts = search.discussion_texts(s.pulls, s.reviews, s.comments)
    people = [df.select(F.lit(kind).alias("kind"), "_org", "id", pseudonyms.pseudonym(F.col("user.id"), secret).alias("person"))
              for kind, df in (("pull", s.pulls), ("review", s.reviews), ("comment", s.comments))]
    logins = [df.select(F.col("user.login").alias("login")) for df in (land.pulls, land.reviews, land.comments)]
    plain = pseudonyms.without_mentions(texts, logins[0].unionByName(logins[1]).unionByName(logins[2]))
    (people[0].unionByName(people[1]).unionByName(people[2]).join(plain, search.TEXT)
     .select("kind", "_org", "id", "person", "text").write.parquet(out))
    return spark.read.parquet(out)


def predict_pull_end(spark: SparkSession, root: str,
                     now: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """How likely each PR open at ``now`` is to be merged or closed within 28 days."""
    s = stored(spark, root)
    return forecast.predict_pull_end(s.pulls, s.reviews, s.comments, now)
