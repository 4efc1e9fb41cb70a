"""Documents that keep their own keys; all responses are made up for the test."""

import json
import random

import pytest
from pyspark.sql import functions as F

from reviewlake.functions.documents import DOCUMENT, document_json, prune_document
from reviewlake.functions.prune import Rule, apply_rule
from reviewlake.plans.documents import ingest_responses
from reviewlake.sources.responses import read_responses, unreadable_responses


def _save(path, table, *responses):
    folder = path / table
    folder.mkdir(parents=True)
    (folder / "part.json").write_text("\n".join(json.dumps(
        {**context, "body": body if isinstance(body, str) else json.dumps(body)}) for context, body in responses))


@pytest.fixture
def responses(tmp_path):
    one, two = {"_org": "o", "_run": 1, "_page": 1}, {"_org": "o", "_run": 2, "_page": 1}
    pull = {"_repo": "r"}
    _save(tmp_path, "member_list", (one, [{"id": 1, "login": "a", "node_id": "x", "note": None}, {"id": 2, "my_url": 1}]),
          (two, [{"id": 1, "extra": {"deep_url": [1.5, None]}}]), (two, "not json"), (two, []), (two, [5, None, {"id": None}]))
    _save(tmp_path, "repository_list", (one, [
        {"id": 5, "name": "r", "private": True, "updated_at": "2025-01-01T00:00:00Z", "owner": {"id": 9, "url": "u"}},
        {"id": 6, "name": "open", "private": False, "owner": None}]))
    _save(tmp_path, "team_list", (one | pull, [{"id": 7, "parent": {"node_id": "kept"}}]))
    _save(tmp_path, "pull_list", (one | pull, [
        {"id": 10, "number": 1, "title": "é\n\"q\"", "user": {"id": 1, "type": "User"}, "head": {"sha": "s", "repo": None},
         "assignees": [{"id": 2, "node_id": "n"}, None]},
        {"id": 11, "number": 2, "state": "open"}, {"id": 12, "number": 3}]))
    _save(tmp_path, "pull_detail", *((one | pull | {"_pull_number": n}, {
        "id": 9 + n, "number": n, "title": "t", "state": "open", "merged_by": {"id": 3, "html_url": "h", "node_id": "m"}})
        for n in (1, 2)))
    _save(tmp_path, "review_list", (one | pull | {"_pull_number": 1}, [{"id": 20, "_links": {}, "html_url": "kept"}]),
          (one | pull | {"_pull_number": 99}, [{"id": 21}]))
    _save(tmp_path, "comment_list", (one | pull | {"_pull_number": 2}, [{"id": 12345678901234567, "line": 3, "body": ""}]))
    return str(tmp_path)


def test_documents_keep_their_own_keys(spark, responses, tmp_path):
    found = {(r.collection, r.id): json.loads(r.body)
             for r in ingest_responses(spark, responses, str(tmp_path / "out")).collect()}
    merged_by = {"id": 3, "node_id": "m"}
    assert found == {
        ("member", 1): {"id": 1, "extra": {"deep_url": [1.5, None]}}, ("member", 2): {"id": 2},
        ("repository", 5): {"id": 5, "name": "r", "private": True, "updated_at": "2025-01-01T00:00:00Z", "owner": {"id": 9}},
        ("team", 7): {"id": 7, "parent": {"node_id": "kept"}},
        ("pull", 10): {"id": 10, "number": 1, "title": "é\n\"q\"", "user": {"id": 1}, "head": {"repo": None},
                       "assignees": [{"id": 2}, None], "diff": {"state": "open", "merged_by": merged_by}},
        ("pull", 11): {"id": 11, "number": 2, "state": "open", "diff": {"title": "t", "merged_by": merged_by}},
        ("pull", 12): {"id": 12, "number": 3},
        ("review", 20): {"id": 20, "html_url": "kept"}, ("comment", 12345678901234567): {"id": 12345678901234567, "body": ""}}
    assert unreadable_responses(read_responses(spark, responses, "member_list")).count() == 1


def test_documents_and_typed_records_are_pruned_alike(spark):
    rng = random.Random(2)
    names = ["id", "a", "b_url", "x"]
    rows = [(i, {n: rng.choice([None, n * 2]) for n in names[1:]} if rng.random() < 0.8 else None,
             [rng.choice([None, {n: rng.choice([None, "v"]) for n in names[1:]}]) for _ in range(rng.randint(0, 3))])
            for i in range(60)]
    inner = "struct<a:string,b_url:string,x:string>"
    typed = spark.createDataFrame(rows, f"id int, one {inner}, many array<{inner}>")
    for _ in range(8):
        def rule():
            return Rule(tuple(rng.sample(["a", "x", "none"], rng.randint(0, 2))), rng.choice([None, "_url"]))
        both = Rule(("gone",), None, {"one": rule(), "many": rule(), "missing": rule()})
        options = {"ignoreNullFields": "false"}
        left = apply_rule(typed, both)
        want = left.select("id", F.to_json(F.struct(*left.columns), options).alias("j"))
        text = F.to_json(F.struct(*typed.columns), options)
        doc = F.variant_get(F.parse_json(text), "$", DOCUMENT)
        got = typed.select("id", document_json(prune_document(doc, both)).alias("j"))
        typed_form = {r.id: json.loads(r.j) for r in want.collect()}
        for r in got.collect():
            own = json.loads(r.j)
            # A typed object without fields can't exist, so it leaves with its column.
            assert {k: v for k, v in own.items() if k in typed_form[r.id]} == typed_form[r.id]
