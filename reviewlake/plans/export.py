"""Export stored entities as JSON documents keyed by id, one collection per
entity, for a document store or search index.

Each document is the cleaned entity without context columns, as JSON with
explicit nulls kept; the collection name is a caller-chosen prefix followed
by the entity's collection suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.latest import latest_run_copy
from reviewlake.plans.stored import ENTITY_KINDS, Entities
from reviewlake.schemas import CONTEXT_COLUMNS

# Timestamps keep microseconds, in UTC with an explicit offset.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Collection name suffix of each entity kind.
COLLECTION_SUFFIX = {"member": "member", "repository": "repository", "team": "teams",
                     "pull": "pullrequest", "review": "review", "comment": "comment"}


def export_documents(df: DataFrame, entity: str, prefix: str = "") -> DataFrame:
    """(index, id, body) of one stored entity table, one document per id: of an
    entity stored under several organizations, the copy of the latest crawl
    (then of the first organization by name)."""
    fields = [c for c in df.columns if c not in CONTEXT_COLUMNS]
    df = latest_run_copy(df, keys=["id"], then=["_org"])
    body = F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields]), JSON_OPTIONS)
    index = f"{prefix}{COLLECTION_SUFFIX[entity]}"
    return df.select(F.lit(index).alias("index"), F.col("id"), body.alias("body"))


def export_all(tables: Entities, prefix: str = "") -> DataFrame:
    out = None
    for kind in ENTITY_KINDS:
        docs = export_documents(tables.of(kind), kind, prefix)
        out = docs if out is None else out.unionByName(docs)
    return out


def write_documents(docs: DataFrame, out: str) -> None:
    """JSON Lines of {index, id, body}, one folder per collection; an
    existing folder is refused."""
    (docs.select("index", F.to_json(F.struct("index", "id", F.col("body"))).alias("value"))
     .write.mode("errorifexists").partitionBy("index").text(out))
