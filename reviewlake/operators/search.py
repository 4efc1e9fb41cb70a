"""Ranked full-text search over PR titles, reviews and review comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEXT = ["kind", "_org", "id"]
# Term frequency saturates at K1 + 1; B is how much long texts are marked down.
K1, B = 1.2, 0.75


def terms(text: Column) -> Column:
    """Runs of letters, marks and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def discussion_texts(pulls: DataFrame, reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Titles and bodies as ``kind``, ``_org``, ``id`` and ``text``."""
    parts = [df.select(F.lit(kind).alias("kind"), "_org", "id", F.col(text).alias("text"))
             for kind, df, text in (("pull", pulls, "title"), ("review", reviews, "body"), ("comment", comments, "body"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_index(texts: DataFrame, path: str, buckets: int = 64) -> None:
    """Writes where each term occurs, ``f`` times in a text of ``length`` terms,
    into ``buckets`` folders by a hash of the term, and the sizes that scores
    need.  Rows are spread by range, so frequent terms are split over tasks."""
    held = texts.select(*TEXT, terms(F.col("text")).alias("terms")).where(F.size("terms") > 0)
    held.agg(F.count(F.lit(1)).alias("texts"), F.avg(F.size("terms")).alias("mean_length")).write.parquet(f"{path}/sizes")
    postings = (held.select(*TEXT, F.size("terms").alias("length"), F.explode("terms").alias("term"))
                .groupBy("term", *TEXT, "length").agg(F.count(F.lit(1)).alias("f"))
                .withColumn("bucket", _bucket(buckets)))
    (postings.repartitionByRange("bucket", "term", "_org", "id").sortWithinPartitions("bucket", "term")
     .write.partitionBy("bucket").parquet(f"{path}/postings"))
    texts.sparkSession.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/layout")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")


def search(spark: SparkSession, path: str, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` texts that match each phrase best by BM25.  Only the folders
    that hold the phrases' terms are read."""
    buckets = spark.read.parquet(f"{path}/layout").first()[0]
    asked = (spark.createDataFrame([(p,) for p in phrases], "phrase string").distinct()
             .select("phrase", F.explode(F.array_distinct(terms(F.col("phrase")))).alias("term"))
             .withColumn("bucket", _bucket(buckets)))
    # As many rows as the phrases have terms.
    wanted = asked.select("term", "bucket").distinct().collect()
    postings = spark.read.schema("term string, kind string, _org string, id long, length int, f long, bucket int").parquet(
        f"{path}/postings").where(F.col("bucket").isin([r.bucket for r in wanted]) & F.col("term").isin([r.term for r in wanted]))
    n = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (F.col("texts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = (asked.drop("bucket").join(n, "term").join(F.broadcast(spark.read.parquet(f"{path}/sizes")))
                .select("phrase", "term", "mean_length", weight.alias("weight")))
    part = F.col("weight") * F.col("f") / (F.col("f") + K1 * (1 - B + B * F.col("length") / F.col("mean_length")))
    scored = postings.join(weighted, "term").groupBy("phrase", *TEXT).agg(F.sum(part).alias("score")).where("score > 0")
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), *TEXT)
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("phrase", "rank", *TEXT, "score"))
