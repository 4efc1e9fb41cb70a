"""A versioned store of the six entity tables on a shared file system.

Layout under the store root::

    tables/<entity>/v=<version>/   complete table as of that version (Parquet)
    _commits/v=<version>/          one JSON row per entity: rows written

A version is published only when its commit record exists and lists all six
entities; table folders without one are leftovers of a stopped run and are
rewritten when the run is redone.  Readers always take the newest published
version, so a stopped or failed run never exposes half-written tables.
Each version is a new folder, so no plan ever overwrites a path it reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.plans.stored import ENTITY_KINDS, ENTITY_TABLES, Entities
from reviewlake.session import path_exists


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, kind: str, version: int) -> str:
        return f"{self.root}/tables/{ENTITY_TABLES[kind]}/v={version}"

    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        if not path_exists(self.spark, self.commits_path()):
            return None
        try:
            return self.spark.read.schema(
                "entity string, rows bigint, run bigint, v bigint").json(self.commits_path())
        except AnalysisException:
            return None

    def _published(self) -> list[tuple[int, int]]:
        """(version, run) for every run applied by a published version."""
        commits = self._commits()
        if commits is None:
            return []
        complete = (commits.groupBy("v").agg(F.count_distinct("entity").alias("n"))
                    .where(F.col("n") == len(ENTITY_KINDS)))
        applied = commits.join(complete, "v", "left_semi").select("v", "run").distinct()
        return sorted((int(r["v"]), int(r["run"])) for r in applied.collect())

    def published_versions(self) -> list[int]:
        return sorted({v for v, _ in self._published()})

    def applied_runs(self) -> list[int]:
        """Runs whose ingest has been published."""
        return sorted({r for _, r in self._published()})

    def latest(self) -> int | None:
        versions = self.published_versions()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> Entities | None:
        """The six tables of ``version`` (default: newest published)."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        frames = {ENTITY_TABLES[k]: self.spark.read.parquet(self.table_path(k, version))
                  for k in ENTITY_KINDS}
        return Entities(**frames)

    def write_version(self, tables: Entities, version: int, runs, on_step=None) -> None:
        """Write all six tables as ``version`` (the result of applying
        ``runs``), then publish it.  Table folders of an unpublished attempt
        are overwritten; a published version is never written again."""
        if version in self.published_versions():
            return
        counts = []
        for kind, df in tables.items():
            path = self.table_path(kind, version)
            df.write.mode("overwrite").parquet(path)
            rows = self.spark.read.parquet(path).count()
            counts += [(kind, rows, int(run)) for run in runs]
            if on_step:
                on_step(f"write {kind} v={version}")
        record = self.spark.createDataFrame(counts, "entity string, rows bigint, run bigint")
        (record.coalesce(1).write.mode("overwrite")
         .json(f"{self.commits_path()}/v={version}"))
        if on_step:
            on_step(f"publish v={version}")


def write_tables(tables: Entities, out: str, spark: SparkSession) -> DataFrame:
    """Write each entity to its own folder under the new folder ``out`` and
    return (entity, rows) as read back.  An existing ``out`` is refused and
    left untouched."""
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    counts = []
    for kind, df in tables.items():
        path = f"{out.rstrip('/')}/{ENTITY_TABLES[kind]}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((kind, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "entity string, rows bigint")
