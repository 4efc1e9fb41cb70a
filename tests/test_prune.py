"""Hand-written cleaning cases: input documents and the documents expected
after cleaning, worked out from the cleaning rules."""

import json

from reviewlake.functions import prune as P
from reviewlake.operators import clean as C


def frame(spark, ddl, *docs):
    rdd = spark.sparkContext.parallelize([json.dumps(d) for d in docs])
    return spark.read.schema(ddl).json(rdd)


def docs(df):
    return [json.loads(s) for s in df.toJSON().collect()]


def test_member_sweep_is_case_sensitive_and_unanchored(spark):
    df = frame(spark, "id bigint, node_id string, url string, html_url string, a_urls bigint, "
                      "A_URL bigint, type string",
               {"id": 1, "node_id": "n", "url": "u", "html_url": "h", "a_urls": 1, "A_URL": 2,
                "type": "User"})
    assert docs(C.clean_members(df)) == [{"id": 1, "url": "u", "A_URL": 2, "type": "User"}]


def test_team_sweep_does_not_descend(spark):
    df = frame(spark, "id bigint, html_url string, parent struct<node_id:string,html_url:string>",
               {"id": 1, "html_url": "h", "parent": {"node_id": "n", "html_url": "p"}})
    assert docs(C.clean_teams(df)) == [{"id": 1, "parent": {"node_id": "n", "html_url": "p"}}]


def test_repository_owner(spark):
    df = frame(spark, "id bigint, fork boolean, forks bigint, url string, "
                      "owner struct<id:bigint,url:string,type:string>",
               {"id": 1, "fork": True, "forks": 2, "url": "u",
                "owner": {"id": 2, "url": "o", "type": "Organization"}})
    assert docs(C.clean_repositories(df)) == [
        {"id": 1, "forks": 2, "url": "u", "owner": {"id": 2, "type": "Organization"}}]


def test_review_keeps_top_level_urls(spark):
    df = frame(spark, "id bigint, _links struct<self:struct<href:string>>, html_url string, "
                      "user struct<id:bigint,url:string,html_url:string,type:string>",
               {"id": 1, "_links": {}, "html_url": "h",
                "user": {"id": 2, "url": "u", "html_url": "x", "type": "User"}})
    assert docs(C.clean_reviews(df)) == [{"id": 1, "html_url": "h", "user": {"id": 2, "url": "u"}}]


def test_comment(spark):
    df = frame(spark, "id bigint, html_url string, other_url string, line bigint, "
                      "user struct<id:bigint,url:string,site_admin:boolean>",
               {"id": 1, "html_url": "h", "other_url": "o", "line": 3,
                "user": {"id": 2, "url": "u", "site_admin": False}})
    assert docs(C.clean_comments(df)) == [{"id": 1, "other_url": "o", "user": {"id": 2}}]


def test_refs_and_null_objects(spark):
    df = frame(spark, "id bigint, assignee struct<id:bigint,type:string>, "
                      "head struct<sha:string,repo:struct<id:bigint,node_id:string>>, "
                      "base struct<sha:string,repo:struct<id:bigint>>",
               {"id": 1, "assignee": None, "head": {"sha": "a", "repo": None},
                "base": {"sha": "b", "repo": {"id": 3}}})
    out = C.clean_pull_people(df)
    row = out.collect()[0]
    assert row["assignee"] is None
    assert row["head"].asDict() == {"repo": None}
    assert row["base"].asDict() == {"sha": "b"}


def test_array_elements_keep_order_length_and_nulls(spark):
    ddl = ("id bigint, assignees array<struct<id:bigint,type:string,html_url:string>>, "
           "requested_reviewers array<struct<id:bigint,type:string>>")
    df = frame(spark, ddl,
               {"id": 1, "assignees": [{"id": 2, "type": "User"}, None, {"html_url": "h"}],
                "requested_reviewers": []},
               {"id": 2, "assignees": None, "requested_reviewers": None})
    rows = {r["id"]: r for r in C.clean_pull_people(df).collect()}
    got = [None if e is None else e.asDict() for e in rows[1]["assignees"]]
    assert got == [{"id": 2}, None, {"id": None}]
    assert rows[1]["requested_reviewers"] == []
    assert rows[2]["assignees"] is None and rows[2]["requested_reviewers"] is None


def test_list_wins_over_detail_even_when_null(spark):
    df = frame(spark, "id bigint, title string, "
                      "diff struct<id:bigint,title:string,additions:bigint,node_id:string,"
                      "merged_by:struct<node_id:string,type:string,html_url:string>>",
               {"id": 1, "title": None,
                "diff": {"id": 1, "title": "new", "additions": 5, "node_id": "n",
                         "merged_by": {"node_id": "m", "type": "User", "html_url": "h"}}})
    assert docs(C.clean_pulls(df)) == [
        {"id": 1, "diff": {"additions": 5, "merged_by": {"node_id": "m", "type": "User"}}}]


def test_missing_paths_are_ignored(spark):
    df = frame(spark, "id bigint, user struct<id:bigint,node_id:string>",
               {"id": 1, "user": {"id": 2, "node_id": "x"}}, {"id": 2, "user": None})
    out = P.drop_paths(df, ["user.node_id", "milestone.id", "user.nothing.deeper", "absent"])
    assert docs(out) == [{"id": 1, "user": {"id": 2}}, {"id": 2}]


def test_cleaning_is_idempotent_and_keeps_unknown_fields(spark):
    df = frame(spark, "id bigint, node_id string, html_url string, surprise string, "
                      "user struct<id:bigint,node_id:string,extra:string,avatar_url:string>",
               {"id": 1, "node_id": "n", "html_url": "h", "surprise": "s",
                "user": {"id": 2, "node_id": "m", "extra": "e", "avatar_url": "a"}})
    once = C.clean_reviews(C.clean_members(df))
    twice = C.clean_reviews(C.clean_members(once))
    assert docs(once) == docs(twice) == [
        {"id": 1, "surprise": "s", "user": {"id": 2, "extra": "e"}}]


def test_emptied_object_is_removed(spark):
    df = frame(spark, "id bigint, user struct<node_id:string,gravatar_id:string,type:string>",
               {"id": 1, "user": {"node_id": "n", "gravatar_id": "g", "type": "User"}})
    assert docs(C.clean_reviews(df)) == [{"id": 1}]
