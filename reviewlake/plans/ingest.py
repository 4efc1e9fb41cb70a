"""Ingest landed crawls into the versioned store, run by run.

Each run is scoped, cleaned and reduced to one copy per (_org, id); PRs get
the detail of the same run nested as ``diff``.  The run is then merged into
the newest published tables: an incoming copy replaces a stored one unless
the stored copy comes from a higher run, new ids are added and ids the run
lacks keep their copy.  The merged tables are published as a new version.

The job can be stopped after any step and started again: published runs are
skipped, an unpublished attempt is redone from the last published version,
and running it again after it finished changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.latest import keep_first
from reviewlake.operators.quality import good_rows
from reviewlake.plans.store import Store
from reviewlake.plans.stored import (ENTITY_KINDS, ENTITY_TABLES, Entities, stored_entities,
                                     stored_pulls_with_detail)
from reviewlake.sources.landed import Landed, restrict


def landed_runs(land: Landed) -> list[int]:
    """The crawl numbers present in the landed tables (a handful of values)."""
    runs = None
    for attr in Landed.TABLES:
        part = getattr(land, attr).select("_run")
        runs = part if runs is None else runs.unionByName(part)
    return sorted(int(r["_run"]) for r in runs.where(F.col("_run").isNotNull()).distinct().collect())


def validated(land: Landed) -> Landed:
    """Only the landed rows that can be placed (see ``quality.row_problems``)."""
    return land.map(lambda attr, df: good_rows(Landed.TABLES[attr], df))


def stage_run(land_run: Landed) -> Entities:
    """The stored copies one crawl alone produces, PRs with their detail."""
    s = stored_entities(land_run)
    pulls = stored_pulls_with_detail(land_run, s)
    return Entities(s.members, s.repositories, s.teams, pulls, s.reviews, s.comments)


def merge_by_run(existing: DataFrame, incoming: DataFrame, keys=("_org", "id")) -> DataFrame:
    """Upsert by key where a copy from a lower run never replaces one from a
    higher run; on equal runs the incoming copy wins.  Whole rows are kept,
    never merged field by field."""
    tagged = (incoming.withColumn("__src", F.lit(0))
              .unionByName(existing.withColumn("__src", F.lit(1)), allowMissingColumns=True))
    return keep_first(tagged, list(keys), [F.col("_run").desc(), "__src"]).drop("__src")


def apply_run(current: Entities | None, incoming: Entities) -> Entities:
    if current is None:
        return incoming
    return Entities(**{ENTITY_TABLES[k]: merge_by_run(current.of(k), incoming.of(k))
                       for k in ENTITY_KINDS})


def ingest(spark: SparkSession, landed_root: str, store_root: str, runs=None,
           validate: bool = True, on_step=None, version_per_run: bool = False) -> Store:
    """Apply every landed run (or ``runs``) not yet published, in ascending
    order, to the store at ``store_root``; returns the store.

    Pending runs are merged in one pass and published as one version: since
    the highest run wins per id, that equals applying them one by one, at
    the cost of one table rewrite instead of one per run.  With
    ``version_per_run`` each run gets its own version instead.
    ``on_step(label)`` is called after each table write and publication,
    which lets callers report progress."""
    store = Store(spark, store_root)
    land = Landed.read(spark, landed_root)
    if validate:
        land = validated(land)
    todo = landed_runs(land) if runs is None else sorted(runs)
    applied = set(store.applied_runs())
    pending = [r for r in todo if r not in applied]
    batches = [[r] for r in pending] if version_per_run else ([pending] if pending else [])
    for batch in batches:
        current = store.read()
        land_runs = land.map(lambda attr, df, rs=tuple(batch): restrict(df, runs=list(rs)))
        merged = apply_run(current, stage_run(land_runs))
        version = (store.latest() or 0) + 1
        store.write_version(merged, version, batch, on_step)
    return store


def full_refresh(spark: SparkSession, landed_root: str, run: int | None = None,
                 validate: bool = True) -> Entities:
    """The six stored tables rebuilt from one crawl alone (default: the
    highest), as when the store is dropped before a run."""
    land = Landed.read(spark, landed_root)
    if validate:
        land = validated(land)
    run = landed_runs(land)[-1] if run is None else run
    return stage_run(land.map(lambda attr, df: restrict(df, runs=[run])))
