"""Erasing accounts from the stored tables.

The accounts that each document holds are joined with those to erase, so the
list of accounts may be of any size; only documents that hold one of them are
then rewritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.plans.stored import ENTITY_KINDS, ENTITY_TABLES, Entities

# Account objects of each kind of document, and arrays of them.
ACCOUNTS = {"repository": ("owner",), "team": (), "pull": ("user", "assignee", "diff.merged_by"), "review": ("user",),
            "comment": ("user",)}
ACCOUNT_LISTS = {"pull": ("assignees", "requested_reviewers")}
KEY = ["_org", "id"]


def _has(df: DataFrame, path: str) -> bool:
    dtype: T.DataType = df.schema
    for name in path.split("."):
        if not isinstance(dtype, T.StructType) or name not in dtype.names:
            return False
        dtype = dtype[name].dataType
    return True


def _erase_documents(df: DataFrame, kind: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` without the accounts in ``ids``, and how many objects each changed
    document (``_org``, ``id``) lost."""
    single = [p for p in ACCOUNTS[kind] if _has(df, f"{p}.id")]
    lists = [p for p in ACCOUNT_LISTS.get(kind, ()) if _has(df, p)]
    # The account whose branch a PR comes from also names its label and fork.
    head = kind == "pull" and _has(df, "head.user.id")
    held = [F.array(*(F.col(f"{p}.id") for p in [*single, *(["head.user"] if head else [])]))]
    held += [F.coalesce(F.col(f"{p}.id"), F.array().cast("array<bigint>")) for p in lists]
    gone = (df.select(*KEY, F.explode(F.array_distinct(F.concat(*held))).alias("account"))
            .join(ids, "account", "left_semi").groupBy(*KEY).agg(F.collect_set("account").alias("__gone")))
    joined = df.join(gone, KEY, "left")

    def erased(account: Column) -> Column:
        return F.coalesce(F.array_contains("__gone", account), F.lit(False))

    removed = F.lit(0).cast("long")
    changes: dict[str, Column] = {}
    for path in single:
        top, *inner = path.split(".")
        hit = erased(F.col(f"{path}.id"))
        removed += hit.cast("long")
        changes[top] = F.when(hit, F.col(top).withField(inner[0], F.lit(None).cast(df.schema[top].dataType[inner[0]].dataType))
                              if inner else F.lit(None)).otherwise(F.col(top))
    for path in lists:
        removed += F.coalesce(F.size(F.filter(path, lambda x: erased(x["id"]))).cast("long"), F.lit(0))
        changes[path] = F.transform(path, lambda x: F.when(~erased(x["id"]), x))
    if head:
        hit, kind_of = erased(F.col("head.user.id")), df.schema["head"].dataType
        removed += hit.cast("long")
        blank = F.col("head")
        for name in ("label", "repo", "user"):
            if name in kind_of.names:
                blank = blank.withField(name, F.lit(None).cast(kind_of[name].dataType))
        changes["head"] = F.when(hit, blank).otherwise(F.col("head"))
    counts = joined.where(F.col("__gone").isNotNull()).select(*KEY, removed.alias("removed"))
    return joined.withColumns(changes).select(*df.columns), counts


def erase_accounts(tables: Entities, ids: DataFrame) -> tuple[Entities, DataFrame]:
    """The six tables without the accounts in ``ids`` (column ``account``), and
    what was removed: ``entity``, ``_org``, ``id``, ``removed``.

    Members with such an id leave.  Elsewhere the account becomes null; arrays
    keep their order and length.  Where a PR's branch belongs to an erased
    account (``head.user``, if the table still has it), its label and repository
    become null too."""
    ids = ids.select("account").where(F.col("account").isNotNull()).distinct()
    left, removed = {}, None
    for kind in ENTITY_KINDS:
        df = tables.of(kind)
        if kind == "member":
            account = df.withColumn("account", F.col("id"))
            left["members"] = account.join(ids, "account", "left_anti").drop("account")
            counts = account.join(ids, "account", "left_semi").select(*KEY, F.lit(1).cast("long").alias("removed"))
        elif not ACCOUNTS[kind]:
            left[ENTITY_TABLES[kind]] = df
            continue
        else:
            left[ENTITY_TABLES[kind]], counts = _erase_documents(df, kind, ids)
        counts = counts.select(F.lit(kind).alias("entity"), *KEY, "removed")
        removed = counts if removed is None else removed.unionByName(counts)
    return Entities(**left), removed


def departed_members(members: DataFrame) -> DataFrame:
    """Accounts (``account``) that were members in some crawl, but in no
    organization in the last one."""
    last = members.agg(F.max("_run")).collect()[0][0]
    return members.groupBy(F.col("id").alias("account")).agg(F.max("_run").alias("r")).where(F.col("r") < last).select("account")
