"""Stored entities as documents that keep their own keys.

Scope and the choice of copies are those of the typed tables
(``plans.stored``); cleaning removes keys from each document by itself, and a
PR's ``diff`` loses the keys that this very PR has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.documents import as_document, document_json, prune_document, without_keys
from reviewlake.functions.prune import URL_PATTERN, Rule
from reviewlake.operators import clean as C
from reviewlake.operators.latest import keep_first
from reviewlake.operators.scope import PULL_KEYS
from reviewlake.plans.stored import ENTITY_KINDS, stored_entities
from reviewlake.sources.landed import Landed
from reviewlake.sources.responses import landed_documents

RULES = {"member": C.member_rule, "repository": C.repository_rule, "team": C.team_rule, "pull": C.pull_rule,
         "review": C.review_rule, "comment": C.comment_rule}
DIFF_RULE = Rule(C.PULL_DIFF, URL_PATTERN, {"merged_by": Rule(C.PULL_DIFF_MERGED_BY, URL_PATTERN)})


def _with_diff(pulls: DataFrame, details: DataFrame) -> DataFrame:
    """PRs with the detail of the same run, if one landed, as the key ``diff``."""
    one = keep_first(details, PULL_KEYS, ["_pos", "id"]).select(*PULL_KEYS, F.col("doc").alias("detail"))
    own = F.map_keys("doc")
    diff = F.to_variant_object(without_keys(prune_document(as_document(F.col("detail")), DIFF_RULE), own))
    whole = F.map_concat(F.map_filter("doc", lambda key, _: key != "diff"), F.create_map(F.lit("diff"), diff))
    return (pulls.withColumn("_pull_number", F.col("number")).join(one, PULL_KEYS, "left")
            .withColumn("doc", as_document(F.col("doc")))
            .withColumn("doc", F.when(F.col("detail").isNotNull(), whole).otherwise(F.col("doc"))).drop("detail"))


def stored_documents(land: Landed) -> DataFrame:
    """Every stored document: ``collection`` (the entity's kind), ``_org``,
    ``id``, ``_run`` and ``body``, the document as JSON."""
    stored, parts = stored_entities(land, clean=False), []
    for kind in ENTITY_KINDS:
        # As a map each value has a copy of all names in its response, so rows
        # travel as they came and become maps after the last shuffle.
        rows = (_with_diff(stored.pulls, stored.details) if kind == "pull"
                else stored.of(kind).withColumn("doc", as_document(F.col("doc"))))
        doc = prune_document(F.col("doc"), RULES[kind]())
        parts.append(rows.select(F.lit(kind).alias("collection"), "_org", "id", "_run", document_json(doc).alias("body")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def ingest_responses(spark: SparkSession, responses: str, out: str) -> DataFrame:
    """Reads the saved responses of all runs, writes one collection of documents
    for each kind of entity to the new folder ``out`` and returns them."""
    stored_documents(landed_documents(spark, responses)).write.partitionBy("collection").parquet(out)
    return spark.read.parquet(out)
