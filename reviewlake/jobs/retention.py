"""What the stored tables keep, and for how long: one version for each crawl,
and accounts that must go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import clean as C
from reviewlake.operators.erase import departed_members, erase_accounts as erase
from reviewlake.plans.ingest import validated
from reviewlake.plans.store import write_tables
from reviewlake.plans.stored import Entities, stored_entities, stored_pulls_with_detail
from reviewlake.plans.versions import apply_crawls
from reviewlake.session import new_output_dir
from reviewlake.sources.landed import Landed


def store_versions(spark: SparkSession, root: str) -> DataFrame:
    """Applies each crawl to a store that writes only what changed, and counts
    the stored, added and changed documents of every version."""
    commits = apply_crawls(spark, root, new_output_dir(spark, "versions")).commits()
    return commits.groupBy("version", "entity", "_org").agg(
        *(F.sum(name).alias(name) for name in ("stored", "added", "changed")))


def erase_accounts(spark: SparkSession, root: str, accounts: DataFrame | None = None) -> DataFrame:
    """Writes the stored tables without ``accounts`` (default: everyone who is
    no member any more) and lists the documents that named them."""
    land = validated(Landed.read(spark, root))
    # Cleaning takes away whose branch a PR comes from, so it comes last.
    stored = stored_entities(land, clean=False)
    whole = Entities(stored.members, stored.repositories, stored.teams, stored_pulls_with_detail(land, stored),
                     stored.reviews, stored.comments)
    left, removed = erase(whole, departed_members(land.members) if accounts is None else accounts)
    cleaned = Entities(C.clean_members(left.members), C.clean_repositories(left.repositories), C.clean_teams(left.teams),
                       C.clean_pull_people(left.pulls), C.clean_reviews(left.reviews), C.clean_comments(left.comments))
    write_tables(cleaned, new_output_dir(spark, "erased"), spark)
    out = new_output_dir(spark, "erased-accounts")
    removed.write.parquet(out)
    return spark.read.parquet(out)
