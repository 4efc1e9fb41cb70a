"""Exact top-k search by inner product with MaxScore: bounds on what each term
can add decide which vectors still compete."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
TERMS_PER_STEP = 16
# Integers up to here are exact as doubles, which multiply faster.
_EXACT = 1 << 53

RESULT = StructType([StructField(name, LongType(), False) for name in ("query_id", "vec_id", "score")])


def _dense(column: pa.Array, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and term weights of a list of (id, weights) structs; a vector with
    fewer terms is padded with zeros."""
    ids = column.field("id").to_numpy(zero_copy_only=False)
    lists = column.field("terms")
    values, ends = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    dense = np.zeros((len(ids), terms), np.int64)
    dense[np.arange(terms) < ends[:, None]] = values
    return ids, dense


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of one shard for each query, as query number,
    vector id and score; equal scores go to the smaller id and a query never
    finds its own id."""
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if exact < _EXACT else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # The most that each term can add to a score in this shard.
    most = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
    # Terms that tell vectors apart come first: they are the essential ones.
    spread = np.abs(queries).astype(float).mean(axis=0) * vectors.astype(float).std(axis=0)
    order = np.argsort(-spread, kind="stable")
    steps = [order[i:i + TERMS_PER_STEP] for i in range(0, len(order), TERMS_PER_STEP)]
    found = []
    seeds = min(len(ids), max(4 * k, 256))
    floor = queries @ vectors[:seeds].T  # a first bound on the k-th best score
    partial = queries[:, steps[0]] @ vectors[:, steps[0]].T
    rest = most[:, np.concatenate(steps[1:])].sum(axis=1) if len(steps) > 1 else np.zeros(len(queries), kind)
    for q, own in enumerate(query_ids):
        others = floor[q][ids[:seeds] != own]
        worst = np.partition(others, -k)[-k] if len(others) >= k else None
        rows, left = np.flatnonzero(ids != own), rest[q]
        scores = partial[q][rows]
        for step in steps[1:]:
            if worst is not None:  # what can't reach the k-th best any more drops out
                competing = scores + left >= worst
                rows, scores = rows[competing], scores[competing]
            scores = scores + vectors[np.ix_(rows, step)] @ queries[q, step]
            left = left - most[q, step].sum()
        best = np.lexsort((ids[rows], -scores))[:k]
        found.append((np.full(len(best), own), ids[rows[best]], scores[best].astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` (fewer if there
    are no more) with the highest inner product: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.  Equal scores go to the smaller id.

    Both frames have ``id`` (long) and ``terms`` (array of long, one weight
    per term); other columns are ignored.  A row whose id or terms are null,
    or hold a null, takes no part.  Where an id repeats, the smallest of its
    vectors counts.  Scores must fit a long.

    Vectors are dealt to shards by a hash of their id and queries to blocks.
    Each shard answers each block; the answers are merged per query."""
    def usable(df):
        return (df.where(F.col("id").isNotNull() & F.col("terms").isNotNull()
                         & ~F.exists("terms", lambda x: x.isNull()))
                .groupBy("id").agg(F.min("terms").alias("terms")))

    queries, vectors = usable(queries), usable(vectors)
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("terms")).alias("terms")).collect()[0]
    wanted = queries.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("terms")).alias("terms")).collect()[0]
    shards, blocks = -(-size.rows // SHARD_VECTORS) or 1, -(-wanted.rows // BLOCK_QUERIES) or 1
    terms = max(size.terms or 1, wanted.terms or 1)

    def packed(df, group, parts, name):
        return (df.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias(group))
                .agg(F.collect_list(F.struct("id", "terms")).alias(name)))

    asked = (packed(queries, "block", blocks, "asked")
             .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "asked"))
    tiles = packed(vectors, "shard", shards, "held").join(asked, "shard").select("held", "asked")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, held = _dense(batch.column(0)[row].values, terms)
                query_ids, wanted_ = _dense(batch.column(1)[row].values, terms)
                columns = search_shard(wanted_, query_ids, held, ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=RESULT.names)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.mapInArrow(search, RESULT).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours, by integer inner product, of every
    embedding whose id is divisible by 100."""
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet")
               .where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
               .select(F.col("vec_id").alias("id"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("terms")))
    return top_k(vectors.where(F.col("id") % 100 == 0), vectors)
