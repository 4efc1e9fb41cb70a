"""Jobs that build, publish and read the stored entity tables.

Each job writes into a new folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what it published, read back from
the written files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.common import STORED_CTES, stored
from reviewlake.operators import quality as Q
from reviewlake.operators.activity import contributor_activity as activity_counts
from reviewlake.operators.clean import clean_members
from reviewlake.operators.latest import keep_first, upsert_by_id as upsert
from reviewlake.plans import ingest as I
from reviewlake.plans.store import Store, write_tables as write_six
from reviewlake.plans.stored import Entities, stored_index
from reviewlake.session import new_output_dir
from reviewlake.sources.landed import Landed, read_landed

# In SQL: the stored team copy, written last within a run (least recently
# updated repository, ties to the larger repository id), highest run first.
STORED_TEAMS_CTE = """,
repo_order AS (
  SELECT _org, _run, id, name,
         row_number() OVER (PARTITION BY _org, _run
                            ORDER BY updated_at DESC NULLS LAST, id) AS repo_seq
  FROM (SELECT _org, _run, id, max(name) AS name, max(updated_at) AS updated_at
        FROM repository_list WHERE private GROUP BY ALL)),
stored_teams AS (
  SELECT t.* FROM team_list t
  JOIN repo_order o ON o._org = t._org AND o._run = t._run AND o.name = t._repo
  QUALIFY row_number() OVER (PARTITION BY t._org, t.id
                             ORDER BY t._run DESC, o.repo_seq DESC, t._page, t._pos) = 1)"""

_INDEX_SELECT = """
SELECT 'member' AS entity, _org, id{run}, NULL::VARCHAR AS _repo FROM stored_members
UNION ALL SELECT 'repository', _org, id{run}, NULL::VARCHAR FROM stored_repos
UNION ALL SELECT 'team', _org, id{run}, _repo FROM stored_teams
UNION ALL SELECT 'pull', _org, id{run}, _repo FROM stored_pulls
UNION ALL SELECT 'review', _org, id{run}, _repo FROM stored_reviews
UNION ALL SELECT 'comment', _org, id{run}, _repo FROM stored_comments"""


def ingest_upsert_runs(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed crawl in run order into the six stored tables and
    list the stored entities with the run of their copy.

    Runs not yet applied are merged in one pass and published as one version
    (the highest run wins per id, so this equals applying them one by one);
    ``ingest_restart_after_stop`` exercises the one-version-per-run path."""
    store = I.ingest(spark, root, new_output_dir(spark, "store"))
    return stored_index(store.read())


INGEST_UPSERT_RUNS_SQL = "WITH " + STORED_CTES + STORED_TEAMS_CTE + _INDEX_SELECT.format(
    run=", _run")


def ingest_full_refresh(spark: SparkSession, root: str, run: int | None = None) -> DataFrame:
    """Rebuild the six stored tables from one crawl alone (default: the
    highest) and list the stored entities."""
    tables = I.full_refresh(spark, root, run)
    out = new_output_dir(spark, "refresh")
    write_six(tables, out, spark)
    return stored_index(read_tables(spark, out)).drop("_run")


def _only_run_sql() -> str:
    """The stored-entity SQL applied to the highest run only."""
    views = ("member_list", "repository_list", "team_list", "pull_list", "pull_detail",
             "review_list", "comment_list")
    only = ",\n".join(
        f"{v}_r AS (SELECT * FROM {v} WHERE _run = (SELECT max(_run) FROM repository_list))"
        for v in views)
    body = STORED_CTES + STORED_TEAMS_CTE + _INDEX_SELECT.format(run="")
    for v in views:
        body = body.replace(f"FROM {v} ", f"FROM {v}_r ").replace(f"FROM {v}\n", f"FROM {v}_r\n")
    return "WITH " + only + "," + body


INGEST_FULL_REFRESH_SQL = _only_run_sql()


def read_tables(spark: SparkSession, folder: str) -> Entities:
    """The six tables written by ``write_tables`` under ``folder``."""
    from reviewlake.plans.stored import ENTITY_TABLES
    return Entities(**{t: spark.read.parquet(f"{folder.rstrip('/')}/{t}")
                       for t in ENTITY_TABLES.values()})


class StopRequested(RuntimeError):
    """Raised by a progress hook to stop an ingest part way."""


def ingest_restart_after_stop(spark: SparkSession, root: str, stop_after: int = 4) -> DataFrame:
    """Ingest that is stopped after ``stop_after`` steps, started again until
    it completes, and run once more after finishing; the published tables
    equal those of an uninterrupted ingest."""
    out = new_output_dir(spark, "store")
    steps = {"n": 0}

    def stop_once(label):
        steps["n"] += 1
        if steps["n"] == stop_after:
            raise StopRequested(label)

    try:
        I.ingest(spark, root, out, on_step=stop_once, version_per_run=True)
    except StopRequested:
        pass
    I.ingest(spark, root, out, version_per_run=True)
    store = I.ingest(spark, root, out, version_per_run=True)
    return stored_index(store.read())


INGEST_RESTART_AFTER_STOP_SQL = INGEST_UPSERT_RUNS_SQL


def write_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the six stored entities to their own folders under a new output
    folder and report the rows of each."""
    land = I.validated(Landed.read(spark, root))
    stored = I.stage_run(land)
    return write_six(stored, new_output_dir(spark, "tables"), spark)


WRITE_TABLES_SQL = "WITH " + STORED_CTES + STORED_TEAMS_CTE + """
SELECT entity, count(*)::BIGINT AS rows FROM (""" + _INDEX_SELECT.format(run="") + """)
GROUP BY entity"""


def _largest(df: DataFrame, key: str) -> str:
    row = df.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key)).limit(1).collect()
    return row[0][key]


def member_ingest(spark: SparkSession, root: str, org: str | None = None,
                  run: int | None = None) -> DataFrame:
    """Land, clean and upsert one organization's members of one crawl into a
    stored member table (defaults: the largest organization, its latest
    crawl)."""
    members = read_landed(spark, root, "member_list")
    org = _largest(members, "_org") if org is None else org
    if run is None:
        run = members.where(F.col("_org") == org).agg(F.max("_run")).collect()[0][0]
    batch = clean_members(members.where((F.col("_org") == org) & (F.col("_run") == run)))
    batch = keep_first(batch, ["_org", "id"], ["_page", "_pos"])
    out = new_output_dir(spark, "members")
    existing = spark.createDataFrame([], batch.schema)
    upsert(existing, batch).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("id", "login", "gravatar_id", "type", "site_admin",
                                          "url")


MEMBER_INGEST_SQL = """
WITH org AS (SELECT _org FROM member_list GROUP BY _org ORDER BY count(*) DESC, _org LIMIT 1),
run AS (SELECT max(_run) AS r FROM member_list WHERE _org = (SELECT _org FROM org))
SELECT DISTINCT id, login, gravatar_id, type, site_admin, url FROM member_list
WHERE _org = (SELECT _org FROM org) AND _run = (SELECT r FROM run)"""


def upsert_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Merge the second crawl's PR list into the first's by id and write the
    merged table to a new folder."""
    pulls = read_landed(spark, root, "pull_list")
    existing = keep_first(pulls.where(F.col("_run") == 1), ["_org", "id"], ["_page", "_pos"])
    incoming = pulls.where(F.col("_run") == 2)
    merged = upsert(existing, incoming, incoming_order=["_page", "_pos"])
    out = new_output_dir(spark, "upsert")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("_org", "id", "_run", "title", "state")


UPSERT_BY_ID_SQL = """
WITH e AS (SELECT DISTINCT _org, id, _run, title, state FROM pull_list WHERE _run = 1),
i AS (SELECT DISTINCT _org, id, _run, title, state FROM pull_list WHERE _run = 2)
SELECT * FROM i
UNION ALL
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM i WHERE i._org = e._org AND i.id = e.id)"""


def contributor_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Publish per-contributor activity counts for the charting tool: count
    the stored PRs, reviews and comments and write the activity table."""
    tables = stored(spark, root)
    out = new_output_dir(spark, "dashboard")
    activity_counts(tables.pulls, tables.reviews, tables.comments).write.parquet(out)
    return spark.read.parquet(out)


CONTRIBUTOR_DASHBOARD_SQL = "WITH " + STORED_CTES + """
SELECT user_id, max(login) AS login,
       count(*) FILTER (WHERE kind = 'pulls')::BIGINT AS pulls,
       count(*) FILTER (WHERE kind = 'reviews')::BIGINT AS reviews,
       count(*) FILTER (WHERE kind = 'comments')::BIGINT AS comments,
       count(*)::BIGINT AS total
FROM events GROUP BY user_id"""


def validate_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that cannot be placed, with the reason, written to a
    quarantine folder; ingest keeps them out of every stored table."""
    land = Landed.read(spark, root)
    bad = Q.bad_rows({t: land.table(t) for t in Landed.TABLES.values()})
    out = new_output_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _validation_sql() -> str:
    parts = []
    for t in Landed.TABLES.values():
        checks = [("null_id", "id IS NULL"), ("null_context", "_org IS NULL OR _run IS NULL")]
        if t in Q.TABLES_WITH_REPO:
            checks.append(("null_repo", "_repo IS NULL"))
        if t in Q.TABLES_WITH_PULL:
            checks.append(("null_pull_number", "_pull_number IS NULL"))
        if t == "pull_detail":
            checks.append(("number_mismatch", "number IS DISTINCT FROM _pull_number"))
        for reason, cond in checks:
            parts.append(f"SELECT '{t}' AS \"table\", _org, _run, id, '{reason}' AS reason "
                         f"FROM {t} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_LANDED_ROWS_SQL = _validation_sql()


def export_documents(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """The cleaned stored entities as (index, id, body) JSON documents,
    written as JSON Lines per collection under a new folder and read back."""
    from reviewlake.plans.export import export_all, write_documents
    land = I.validated(Landed.read(spark, root))
    docs = export_all(I.stage_run(land), prefix)
    out = new_output_dir(spark, "documents")
    write_documents(docs, out)
    back = spark.read.schema("value string").text(out)
    return back.select(F.from_json("value", "index string, id bigint, body string").alias("d")
                       ).select("d.*")
