"""Graph reports: team hierarchies and collaboration groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.common import landed, stored
from reviewlake.operators import graph as G
from reviewlake.operators.activity import events
from reviewlake.sources.landed import read_landed


def team_parents(teams: DataFrame) -> DataFrame:
    """(_org, v, succ): each listed team and its parent when the parent is
    itself a listed team of the organization."""
    listed = teams.groupBy("_org", F.col("id").alias("v")).agg(
        F.max("parent.id").alias("parent"))
    known = listed.select("_org", F.col("v").alias("parent"), F.lit(True).alias("__known"))
    return (listed.join(known, ["_org", "parent"], "left")
            .select("_org", "v", F.when(F.col("__known"), F.col("parent")).alias("succ")))


def team_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each team's chain of parent teams resolved to its top ancestor."""
    teams = read_landed(spark, root, "team_list")
    chains = G.resolve_chains(team_parents(teams), keys=["_org"])
    return chains.select("_org", F.col("v").alias("team_id"), F.col("root").alias("root_id"),
                         F.col("depth").cast("int").alias("depth"))


TEAM_HIERARCHY_ROOTS_SQL = """
WITH RECURSIVE listed AS (
  SELECT _org, id AS v, max(parent.id) AS parent FROM team_list GROUP BY ALL),
nodes AS (
  SELECT l._org, l.v, CASE WHEN k.v IS NOT NULL THEN l.parent END AS succ
  FROM listed l LEFT JOIN listed k ON k._org = l._org AND k.v = l.parent),
walk AS (
  SELECT _org, v AS start, v AS cur, succ, 0 AS steps, [v] AS seen, false AS looped FROM nodes
  UNION ALL
  SELECT w._org, w.start, w.succ, n.succ, w.steps + 1, list_append(w.seen, w.succ),
         list_contains(w.seen, w.succ)
  FROM walk w JOIN nodes n ON n._org = w._org AND n.v = w.succ
  WHERE w.succ IS NOT NULL AND NOT w.looped)
SELECT _org, start AS team_id,
       CASE WHEN looped THEN NULL ELSE cur END AS root_id,
       (CASE WHEN looped THEN len(list_distinct(seen)) ELSE steps END)::INTEGER AS depth
FROM walk
WHERE looped OR succ IS NULL"""


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of contributors connected by reviewing or commenting on each
    other's PRs: each contributor with the smallest id of its group and the
    group's size."""
    s = stored(spark, root)
    authors = s.pulls.select("_org", "_repo", F.col("number").alias("_pull_number"),
                             F.col("user.id").alias("author"))
    touches = (s.reviews.select("_org", "_repo", "_pull_number", F.col("user.id").alias("other"))
               .unionByName(s.comments.select("_org", "_repo", "_pull_number",
                                              F.col("user.id").alias("other"))))
    links = touches.join(authors, ["_org", "_repo", "_pull_number"])
    edges = G.undirected_edges(links, "author", "other")
    vertices = events(s.pulls, s.reviews, s.comments).select(F.col("user_id").alias("v"))
    labels = G.component_sizes(G.connected_components(vertices, edges))
    return labels.select(F.col("v").alias("user_id"), "component", "size")
