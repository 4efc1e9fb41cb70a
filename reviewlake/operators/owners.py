"""Who knows the code in each folder, from review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDER = ["_org", "_repo", "folder"]


def code_owners(comments: DataFrame) -> DataFrame:
    """The account with the most comments in each folder and all below it (ties:
    the smaller id), for the root (an empty ``folder``) and every folder whose
    owner differs from its parent's: ``owner_id``, its ``comments`` and the
    ``total``.  Bots own nothing, and comments without a path or account don't
    count."""
    counted = comments.where(F.col("path").isNotNull() & F.col("user.id").isNotNull()
                             & ~F.col("user.type").eqNullSafe("Bot"))
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size("steps") - 1), lambda n: F.array_join(F.slice("steps", F.lit(1), n), "/"))
    # Paths repeat, so comments are counted by path before folders multiply them.
    by_path = counted.groupBy("_org", "_repo", "path", F.col("user.id").alias("owner_id")).agg(F.count(F.lit(1)).alias("n"))
    inside = by_path.withColumn("steps", steps).select(
        "_org", "_repo", "owner_id", "n", F.explode(F.array_distinct(F.concat(
            F.array(F.lit("")), F.when(F.size("steps") > 1, above).otherwise(F.array().cast("array<string>"))))).alias("folder"))
    best = F.max(F.struct("n", (-F.col("owner_id")).alias("rank"), "owner_id")).alias("best")
    owners = (inside.groupBy(*FOLDER, "owner_id").agg(F.sum("n").alias("n")).groupBy(*FOLDER)
              .agg(best, F.sum("n").alias("total"))
              .select(*FOLDER, F.col("best.owner_id").alias("owner_id"), F.col("best.n").alias("comments"), "total"))
    name = F.substring_index("folder", "/", -1)
    parent = F.left("folder", F.greatest(F.length("folder") - F.length(name) - 1, F.lit(0)))
    above_it = owners.select("_org", "_repo", F.col("folder").alias("parent"), F.col("owner_id").alias("parent_owner"))
    return (owners.withColumn("parent", parent).join(above_it, ["_org", "_repo", "parent"])
            .where((F.col("folder") == "") | (F.col("owner_id") != F.col("parent_owner")))
            .select(*FOLDER, "owner_id", "comments", "total"))
