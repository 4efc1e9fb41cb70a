"""A store of the six entity tables that writes only what a crawl changed.

Every table is cut into parts by organization and a hash of the id::

    parts/<entity>/v=<version>/part=<part>/   rows of the parts that changed
    commits/v=<version>/                      one row for each part of that version

A commit names, for each part, the version whose folder holds its rows.  Parts
without additions or changes keep pointing at older folders, which no later
version touches, so every version stays readable.  A version without a commit
is a leftover of a stopped run and is written anew."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.plans.ingest import landed_runs, stage_run, validated
from reviewlake.plans.stored import ENTITY_KINDS, ENTITY_TABLES, Entities
from reviewlake.schemas import CONTEXT_COLUMNS
from reviewlake.session import path_exists
from reviewlake.sources.landed import Landed, restrict

COMMIT = "entity string, _org string, part string, held bigint, stored bigint, added bigint, changed bigint"
# Parts of one organization's table; fixed for a store's lifetime.
PARTS = 16


def _part(parts: int) -> Column:
    """The part of a row: its organization and a hash of its id."""
    return F.concat(F.lit("o"), F.hex(F.xxhash64("_org")), F.lit("-"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("string"))


def content(df: DataFrame) -> Column:
    """A digest of a row's entity fields.  A null field equals a missing one,
    so a table that gains a field doesn't count as changed."""
    names = sorted(c for c in df.columns if c not in (*CONTEXT_COLUMNS, "part", "repo_seq"))
    return F.sha2(F.to_json(F.struct(*(F.col(f"`{c}`") for c in names)),
                            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.root}/parts/{ENTITY_TABLES[kind]}/v={version}"

    def commits(self) -> DataFrame:
        """Every part of every version: where it is ``held``, rows ``stored``,
        and how many of them this version ``added`` and ``changed``."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT + ", version bigint")
        return self.spark.read.schema(COMMIT + ", v bigint").json(path).withColumnRenamed("v", "version")

    def versions(self) -> list[int]:
        return sorted(r[0] for r in self.commits().select("version").distinct().collect())

    def read_table(self, kind: str, version: int) -> DataFrame | None:
        """One table as it stood after ``version``; null while it has no rows."""
        parts = self.commits().where((F.col("version") == version) & (F.col("entity") == kind))
        table = None
        for held in sorted(r[0] for r in parts.select("held").distinct().collect()):
            rows = self.spark.read.parquet(self._folder(kind, held)).join(
                F.broadcast(parts.where(F.col("held") == held).select("part")), "part", "left_semi")
            table = rows if table is None else table.unionByName(rows, allowMissingColumns=True)
        return None if table is None else table.drop("__added")

    def read(self, version: int) -> Entities:
        return Entities(**{ENTITY_TABLES[kind]: self.read_table(kind, version) for kind in ENTITY_KINDS})

    def apply(self, incoming: Entities, version: int) -> None:
        """Upserts ``incoming`` and publishes the result as ``version``, which
        must be higher than any before.  Known ids are replaced whole, unseen
        ids are kept.  A version that is published already stays as it is."""
        known = self.versions()
        if version in known:
            return
        if known and version < known[-1]:
            raise ValueError(f"version {version} is older than the store's last one, {known[-1]}")
        before = known[-1] if known else None
        parts = [self._apply_table(kind, incoming.of(kind), version, before) for kind in ENTITY_KINDS]
        record = parts[0]
        for part in parts[1:]:
            record = record.unionByName(part)
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/v={version}")

    def _apply_table(self, kind: str, incoming: DataFrame, version: int, before: int | None) -> DataFrame:
        """Writes the parts of one table that change; returns its commit."""
        incoming = incoming.withColumn("part", _part(self.parts))
        current = None if before is None else self.read_table(kind, before)
        new = incoming.withColumn("__content", content(incoming))
        if current is None:
            news = new.withColumn("__added", F.lit(True))
            written = news
        else:
            # Both are used several times, and a crawl takes long to put together.
            new = new.persist(StorageLevel.DISK_ONLY)
            # Only parts that the crawl has rows for are read.  Names of parts
            # are few: each is a folder.
            touched = current.join(F.broadcast(new.select("part").distinct()), "part", "left_semi")
            old = touched.select("part", "_org", "id", content(touched).alias("__old"))
            news = (new.join(old, ["part", "_org", "id"], "left")
                    .where(F.col("__old").isNull() | (F.col("__old") != F.col("__content")))
                    .withColumn("__added", F.col("__old").isNull()).drop("__old").persist(StorageLevel.DISK_ONLY))
            kept = (touched.join(F.broadcast(news.select("part").distinct()), "part", "left_semi")
                    .join(news.select("part", "_org", "id"), ["part", "_org", "id"], "left_anti"))
            written = news.unionByName(kept, allowMissingColumns=True)
        path = self._folder(kind, version)
        (written.drop("__content").repartition("part").write.mode("overwrite").partitionBy("part").parquet(path))
        if current is not None:
            news.unpersist()
            new.unpersist()
        empty = self.spark.createDataFrame([], COMMIT)
        rows = self.spark.read.schema(written.drop("__content").schema).parquet(path)
        changes = rows.groupBy("_org", "part").agg(
            F.count(F.lit(1)).alias("stored"), F.count_if(F.col("__added")).alias("added"),
            F.count_if(~F.col("__added")).alias("changed"))
        fresh = changes.select(F.lit(kind).alias("entity"), "_org", "part", F.lit(version).cast("long").alias("held"),
                               "stored", "added", "changed")
        if before is None:
            return empty.unionByName(fresh)
        older = (self.commits().where((F.col("version") == before) & (F.col("entity") == kind))
                 .join(fresh.select("part"), "part", "left_anti")
                 .select("entity", "_org", "part", "held", "stored", F.lit(0).cast("long").alias("added"),
                         F.lit(0).cast("long").alias("changed")))
        return fresh.unionByName(older)


def apply_crawls(spark: SparkSession, landed_root: str, store_root: str, runs=None) -> VersionedStore:
    """Applies every landed run (or ``runs``) that the store lacks, in ascending
    order, each as the version of its number."""
    store = VersionedStore(spark, store_root)
    land = validated(Landed.read(spark, landed_root))
    done = store.versions()
    for run in landed_runs(land) if runs is None else sorted(runs):
        if run not in done:
            store.apply(stage_run(land.map(lambda _, df, run=run: restrict(df, runs=[run]))), run)
    return store
