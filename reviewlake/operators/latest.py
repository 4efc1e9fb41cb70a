"""Keep one copy per key: the last write of a store keyed by id.

A store keyed by id keeps whatever was written last.  ``keep_first`` makes
that explicit with a row_number window over the key in descending write
order; Spark inserts a partial group limit before the shuffle, so at most
one row per key and map task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RN = "__rn"


def _orders(order):
    return [F.col(o) if isinstance(o, str) else o for o in order]


def keep_first(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the first in ``order`` (names ascend; pass sort
    expressions such as ``F.col('_run').desc()`` for other directions)."""
    w = Window.partitionBy(*keys).orderBy(*_orders(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_by_id(df: DataFrame, write_order, keys=("_org", "id")) -> DataFrame:
    """Keep the last written copy of each key.  ``write_order`` names the
    columns that order the writes, earliest first; the copy that sorts last
    is the one a store keyed by id would hold."""
    return keep_first(df, list(keys), [F.col(c).desc() for c in write_order])


def latest_run_copy(df: DataFrame, keys=("_org", "id"), then=()) -> DataFrame:
    """The copy from the highest ``_run`` of each key; ``then`` orders copies
    within one run (first wins)."""
    return keep_first(df, list(keys), [F.col("_run").desc(), *_orders(then)])


def upsert_by_id(existing: DataFrame, incoming: DataFrame, keys=("_org", "id"),
                 incoming_order=()) -> DataFrame:
    """Merge ``incoming`` into ``existing``: a known key is replaced whole by
    its incoming copy, a new key is added, an unseen key is kept.

    Incoming copies of one key are reduced to one first (``incoming_order``
    picks, first wins; by default all other columns, so the pick is
    deterministic).  A field the incoming copy lacks is null in the
    result, never filled from the old copy."""
    keys = list(keys)
    order = list(incoming_order) or [
        f.name for f in incoming.schema.fields
        if f.name not in keys and not isinstance(f.dataType, (T.MapType, T.VariantType))]
    batch = keep_first(incoming, keys, order or keys)
    kept = existing.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)
