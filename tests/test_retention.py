import os

import pytest
from pyspark.sql import functions as F

from reviewlake.jobs import retention as J
from reviewlake.jobs.store import INGEST_UPSERT_RUNS_SQL, read_tables
from reviewlake.operators.erase import erase_accounts
from reviewlake.plans.ingest import stage_run, validated
from reviewlake.plans.stored import ENTITY_KINDS, Entities, stored_index
from reviewlake.plans.versions import VersionedStore, apply_crawls
from reviewlake.sources.landed import Landed, restrict
from tests.oracle import duckdb_frame


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions(spark, roots, tmp_path, scale):
    store = apply_crawls(spark, roots[scale], str(tmp_path))
    first = _files(tmp_path / "parts")
    want = duckdb_frame(roots[scale], INGEST_UPSERT_RUNS_SQL)
    last = {(r.entity, r._org, r.id) for r in stored_index(store.read(store.versions()[-1])).collect()}
    assert last == set(zip(want["entity"], want["_org"], want["id"]))
    # What a version counts is what it holds.
    for version in store.versions():
        counts = store.commits().where(F.col("version") == version).groupBy("entity").agg(F.sum("stored")).collect()
        assert {k: n for k, n in counts} == {k: store.read_table(k, version).count() for k in ENTITY_KINDS}
    # The last crawl again, under a new number, adds and changes nothing.
    land = validated(Landed.read(spark, roots[scale]))
    run, again = store.versions()[-1], store.versions()[-1] + 1
    store.apply(stage_run(land.map(lambda _, df: restrict(df, runs=[run]))), again)
    assert store.commits().where(F.col("version") == again).agg(F.sum("added"), F.sum("changed")).collect()[0] == (0, 0)
    assert {k: v for k, v in _files(tmp_path / "parts").items() if k in first} == first


def test_other_organizations_are_left_alone(spark, tmp_path):
    """Members are made up for the test."""
    def tables(*members):
        none = spark.createDataFrame([], "_org string, id bigint, _run bigint")
        rows = spark.createDataFrame(members, "_org string, id bigint, _run bigint, login string")
        return Entities(rows, none, none, none, none, none)

    store = VersionedStore(spark, str(tmp_path), parts=4)
    store.apply(tables(*((org, i, 1, "x") for org in ("a", "b") for i in range(40))), 1)
    store.apply(tables(("a", 3, 2, "y"), ("a", 4, 2, "x"), ("a", 99, 2, None), ("b", 5, 2, "x")), 2)
    changed = {(r._org, r.added, r.changed) for r in store.commits().where("version = 2 and held = 2").collect()}
    assert {org for org, _, _ in changed} == {"a"} and sum(a for _, a, _ in changed) == sum(c for _, _, c in changed) == 1
    assert store.read_table("member", 1).where("login = 'x'").count() == 80
    assert {r.login for r in store.read_table("member", 2).where("_org = 'a' and id in (3, 99)").collect()} == {"y", None}
    assert store.read_table("member", 2).count() == 81


def test_a_crawl_is_put_together_once(spark, tmp_path):
    """Members are made up for the test."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    none = spark.createDataFrame([], "_org string, id bigint, _run bigint")
    rows = spark.createDataFrame([("a", i, 1, "x") for i in range(40)], "_org string, id bigint, _run bigint, login string")
    store = VersionedStore(spark, str(tmp_path), parts=4)
    store.apply(Entities(rows, none, none, none, none, none), 1)
    later = rows.withColumn("login", F.lit("y")).mapInArrow(counted, rows.schema)
    store.apply(Entities(later, none, none, none, none, none), 2)
    assert read.value == 40
    assert {r.login for r in store.read_table("member", 2).collect()} == {"y"}


def test_erased_accounts(spark, roots, tmp_path, monkeypatch):
    monkeypatch.setattr(J, "new_output_dir", lambda _, label: str(tmp_path / label))
    removed = J.erase_accounts(spark, roots["sf0.01"])
    rows = duckdb_frame(roots["sf0.01"], """SELECT id FROM member_list GROUP BY id
        HAVING max(_run) < (SELECT max(_run) FROM member_list)""")
    gone = set(rows["id"])
    assert gone and {r.id for r in removed.where("entity = 'member'").collect()} == gone
    assert {r.entity for r in removed.collect()} > {"pull", "review", "comment"}
    left = read_tables(spark, str(tmp_path / "erased"))
    text = left.pulls.select(F.to_json(F.struct("user", "assignee", "assignees", "requested_reviewers", "diff")).alias("j"))
    assert not any(f'"id":{i},' in r.j for r in text.collect() for i in list(gone)[:50])
    ids = spark.createDataFrame([(int(i),) for i in gone], "account bigint")
    assert erase_accounts(left, ids)[1].count() == 0


def test_erasing_keeps_everything_else(spark):
    """Accounts are made up for the test."""
    none = spark.createDataFrame([], "_org string, id bigint, owner struct<id:bigint>, user struct<id:bigint>")
    pulls = spark.createDataFrame(
        [("o", 1, (1,), None, [(1,), None, (2,)], [], ("l", "ref", (7,), (1,)), ((2,), 5)),
         ("o", 2, (2,), (2,), None, [(2,)], ("l", "ref", None, None), None)],
        "_org string, id bigint, user struct<id:bigint>, assignee struct<id:bigint>, assignees array<struct<id:bigint>>, "
        "requested_reviewers array<struct<id:bigint>>, head struct<label:string,ref:string,repo:struct<id:bigint>,"
        "user:struct<id:bigint>>, diff struct<merged_by:struct<id:bigint>,additions:int>")
    left, removed = erase_accounts(Entities(none, none, none, pulls, none, none),
                                   spark.createDataFrame([(1,), (1,), (None,)], "account bigint"))
    assert [tuple(r) for r in removed.collect()] == [("pull", "o", 1, 3)]
    rows = {r.id: r for r in left.pulls.collect()}
    assert rows[2] == {r.id: r for r in pulls.collect()}[2]
    one = rows[1].asDict(recursive=True)
    assert (one["user"], one["assignees"], one["diff"]) == (None, [None, None, {"id": 2}], {"merged_by": {"id": 2}, "additions": 5})
    assert one["head"] == {"label": None, "ref": "ref", "repo": None, "user": None}
