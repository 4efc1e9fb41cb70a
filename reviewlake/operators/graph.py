"""Graph computations as iterated joins: connected components and
parent-chain resolution.

Both run a small number of rounds (logarithmic in the size of a component or
the length of a chain), each made of joins and aggregations.  The state of
every round is written to the session's shared folder, so lineage stays short
and a lost executor only recomputes one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import new_output_dir


def _cut(df: DataFrame, label: str = "graph") -> DataFrame:
    """Write ``df`` to the shared folder and read it back: its lineage ends
    there, and its size estimate is that of the files."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def undirected_edges(edges: DataFrame, a: str = "src", b: str = "dst", keys=()) -> DataFrame:
    """Distinct undirected edges without self loops, both directions, as
    (keys..., src, dst).  Deduplicating first means a hub that touches many
    rows contributes one edge per distinct neighbour."""
    keys = list(keys)
    pairs = (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .select(*keys, F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
             .distinct())
    return (pairs.select(*keys, F.col("lo").alias("src"), F.col("hi").alias("dst"))
            .unionByName(pairs.select(*keys, F.col("hi").alias("src"), F.col("lo").alias("dst"))))


def _large_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link every vertex's larger neighbours to the smallest of its
    neighbours and itself."""
    both = links.unionByName(links.select(*keys, F.col("hi").alias("lo"), F.col("lo").alias("hi")))
    least = both.groupBy(*keys, "lo").agg(F.min("hi").alias("least"))
    return (both.where(F.col("hi") > F.col("lo")).join(least, [*keys, "lo"])
            .select(*keys, "hi", F.least("least", "lo").alias("lo")).distinct())


def _small_star(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    least = links.groupBy(*keys, "hi").agg(F.min("lo").alias("least"))
    return (links.join(least, [*keys, "hi"]).where(F.col("lo") != F.col("least"))
            .select(*keys, F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .unionByName(least.select(*keys, "hi", F.col("least").alias("lo"))).distinct())


def component_links(edges: DataFrame, keys=()) -> DataFrame:
    """For every vertex with an edge (``src``, ``dst``) that is not the
    smallest of its connected component, that smallest vertex: columns
    ``keys``, ``v`` and ``component``.

    Large-star and small-star steps alternate until the links stop changing.
    They shorten paths of any shape, so the number of rounds grows with the
    logarithm of a component's size, and no vertex gathers a component."""
    keys = list(keys)
    links = _cut(edges.where(F.col("src") != F.col("dst"))
                 .select(*keys, F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())
    before = None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "hi", "lo").cast("decimal(20)"))).collect()[0]
        if digest == before or digest[0] == 0:
            return links.select(*keys, F.col("hi").alias("v"), F.col("lo").alias("component"))
        before = digest
        links = _cut(_small_star(_large_star(links, keys), keys))


def connected_components(vertices: DataFrame, edges: DataFrame, keys=()) -> DataFrame:
    """Label every vertex (column ``v``) with the smallest vertex id of its
    connected component (column ``component``).

    ``edges`` holds ``src`` and ``dst``, in either or both directions;
    ``keys`` partition the graph (for example by organization)."""
    keys = list(keys)
    return _cut(vertices.select(*keys, "v").distinct()
                .join(component_links(edges, keys), [*keys, "v"], "left")
                .select(*keys, "v", F.coalesce("component", "v").alias("component")))


def component_sizes(labels: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    sizes = labels.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, [*keys, "component"])


def _chase(nodes: DataFrame, keys: list[str], rounds: int) -> DataFrame:
    """Pointer doubling over (keys, v, succ): each node ends with ``p``, the
    node where following ``succ`` stops (one with a null ``succ``), ``d``, the
    number of steps, and ``done``.  Nodes whose chain does not stop within
    2**rounds steps stay not done."""
    state = nodes.select(
        *keys, "v",
        F.coalesce("succ", "v").alias("p"),
        F.when(F.col("succ").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("d"),
        F.col("succ").isNull().alias("terminal"))
    state = state.withColumn("done", F.col("terminal"))
    state = _cut(state)
    for _ in range(rounds):
        ahead = state.select(*keys, F.col("v").alias("p"), F.col("p").alias("p2"),
                             F.col("d").alias("d2"), F.col("done").alias("done2"))
        stepped = state.join(ahead, [*keys, "p"], "left")
        moving = ~F.col("done")
        state = _cut(stepped.select(
            *keys, "v",
            F.when(moving, F.col("p2")).otherwise(F.col("p")).alias("p"),
            F.when(moving, F.col("d") + F.col("d2")).otherwise(F.col("d")).alias("d"),
            "terminal",
            F.when(moving, F.col("done2")).otherwise(F.col("done")).alias("done")))
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    return state


def resolve_chains(nodes: DataFrame, keys=()) -> DataFrame:
    """For nodes (keys, v, succ) with at most one successor each, follow the
    successors from every node: ``root`` is the node where they stop and
    ``depth`` the number of steps.  When the steps would revisit a node (a
    cycle), ``root`` is null and ``depth`` is the number of distinct nodes
    visited: the steps to reach the cycle plus the cycle's length."""
    keys = list(keys)
    largest = nodes.groupBy(*keys).count().agg(F.max("count")).collect()[0][0] or 1
    rounds = max(1, math.ceil(math.log2(largest + 1)) + 1)
    chased = _chase(nodes, keys, rounds)
    resolved = chased.where(F.col("done")).select(
        *keys, "v", F.col("p").alias("root"), F.col("d").alias("depth"))
    looping = chased.where(~F.col("done"))
    if looping.limit(1).count() == 0:
        return resolved
    # After enough doublings every looping node points onto its cycle, and
    # every cycle node is such a target.
    on_cycle = looping.select(*keys, F.col("p").alias("v")).distinct()
    cycle_edges = (nodes.join(on_cycle, [*keys, "v"], "left_semi")
                   .select(*keys, F.col("v").alias("src"), F.col("succ").alias("dst")))
    cycles = component_sizes(connected_components(
        on_cycle, undirected_edges(cycle_edges, keys=keys), keys), keys)
    # Distance to the cycle: chase again with cycle nodes as stopping points.
    region = (nodes.join(looping.select(*keys, "v"), [*keys, "v"], "left_semi")
              .join(on_cycle.withColumn("__on", F.lit(True)), [*keys, "v"], "left")
              .withColumn("succ", F.when(F.col("__on"), F.lit(None)).otherwise(F.col("succ")))
              .drop("__on"))
    entry = _chase(region, keys, rounds).select(*keys, "v", F.col("p").alias("entry"),
                                                F.col("d").alias("tail"))
    sized = entry.join(cycles.select(*keys, F.col("v").alias("entry"), "size"),
                       [*keys, "entry"])
    looped = sized.select(*keys, "v", F.lit(None).cast("bigint").alias("root"),
                          (F.col("tail") + F.col("size")).cast("int").alias("depth"))
    return resolved.unionByName(looped)
