"""Exported documents survive an exact round trip back to the stored rows."""

from pyspark.sql import functions as F

from reviewlake.jobs import store as J
from reviewlake.plans.export import JSON_OPTIONS
from reviewlake.plans.ingest import stage_run, validated
from reviewlake.schemas import CONTEXT_COLUMNS
from reviewlake.sources.landed import Landed


def _ids(table):
    return table.select("id").distinct().count()


def test_documents_round_trip(spark, roots):
    root = roots["odd"]
    docs = J.export_documents(spark, root, prefix="code-")
    tables = stage_run(validated(Landed.read(spark, root)))
    counts = {r["index"]: r["count"] for r in docs.groupBy("index").count().collect()}
    assert counts == {"code-member": _ids(tables.members),
                      "code-repository": _ids(tables.repositories),
                      "code-teams": _ids(tables.teams),
                      "code-pullrequest": _ids(tables.pulls),
                      "code-review": _ids(tables.reviews),
                      "code-comment": _ids(tables.comments)}
    assert docs.count() == docs.select("index", "id").distinct().count()
    reviews = tables.reviews
    fields = [c for c in reviews.columns if c not in CONTEXT_COLUMNS]
    schema = reviews.select(*fields).schema
    parsed = (docs.where(F.col("index") == "code-review")
              .select(F.from_json("body", schema, JSON_OPTIONS).alias("b")).select("b.*"))
    assert sorted(parsed.collect()) == sorted(reviews.select(*fields).collect())
    body = docs.where(F.col("index") == "code-review").first()["body"]
    assert "node_id" not in body and "_links" not in body and '"_org"' not in body
