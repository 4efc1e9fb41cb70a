"""Raw API responses as a crawler saved them.

One folder for each kind of response (``member_list``, ``pull_detail``, ...)
holds JSON Lines, one for each response: the request's context (``_org``,
``_run``, ``_repo``, ``_pull_number``, ``_page``) and ``body``, the text that came
back, an array of items or one object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.documents import as_items
from reviewlake.sources.landed import Landed

SAVED = "_org string, _run bigint, _repo string, _pull_number bigint, _page int, body string"
# What scope and order need to know of an item.
READ = {"id": "bigint", "name": "string", "private": "boolean", "number": "bigint", "updated_at": "timestamp"}


def read_responses(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(SAVED).json(f"{root.rstrip('/')}/{table}")


def response_items(responses: DataFrame) -> DataFrame:
    """The items of saved responses: context, ``_pos`` in the response, the
    fields of ``READ`` and the whole item as the variant ``doc``.  Items that
    aren't objects or have no id are left out, as are bodies that aren't JSON,
    which ``unreadable_responses`` lists."""
    body = F.try_parse_json("body")
    context = [c for c in responses.columns if c != "body"]
    return (responses.select(*context, F.posexplode(F.coalesce(as_items(body), F.array(body))).alias("_pos", "item"))
            .select(*context, "_pos", F.col("item").alias("doc"),
                    *(F.try_variant_get("item", f"$.{name}", kind).alias(name) for name, kind in READ.items()))
            .where(F.col("id").isNotNull()))


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Responses without a body or with one that isn't JSON."""
    return responses.where(F.try_parse_json("body").isNull())


def landed_documents(spark: SparkSession, root: str) -> Landed:
    """The seven tables of landed items, each item a document."""
    def loader(table: str):
        return lambda: response_items(read_responses(spark, root, table))
    return Landed(**{attr: loader(table) for attr, table in Landed.TABLES.items()})
