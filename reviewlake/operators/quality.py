"""Checks on landed responses: copies, late saves, out-of-scope children,
missing or disagreeing details, page shifts, unplaceable rows, renamed
accounts and membership changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.schemas import CONTEXT_COLUMNS
from reviewlake.operators.scope import (PULL_KEYS, REPO_KEYS, RUN_KEYS, detail_per_pull,
                                        repo_pulls, scope_repo_names, scoped_pull_keys)

MICROS_PER_HOUR = 3_600_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# JSON rendering used for row digests: every null written out, so values
# cannot shift between fields, and timestamps to the microsecond.
_DIGEST_JSON = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_digest(fields) -> Column:
    """SHA-256 of the named columns rendered as JSON: equal exactly when every
    field is equal (nulls equal to nulls), at any depth.  Comparing digests
    lets a join shuffle 64 characters per row instead of whole records,
    long texts included."""
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields]), _DIGEST_JSON)
    return F.sha2(doc, 256)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table and crawl: all rows, and rows that are exact copies of
    another row (nested values and nulls compared too).  Rows are grouped by
    their digest, so the shuffle carries one short value per row instead of
    the whole row with its texts."""
    parts = []
    for name, df in tables.items():
        copies = (df.groupBy(*RUN_KEYS, row_digest(df.columns).alias("__digest"))
                  .agg(F.count(F.lit(1)).alias("__copies")))
        parts.append(copies.groupBy(*RUN_KEYS).agg(
            F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("__distinct"))
            .select(F.lit(name).alias("table"), *RUN_KEYS, F.col("rows").cast("bigint"),
                    (F.col("rows") - F.col("__distinct")).cast("bigint").alias("extra_copies")))
    return _union(parts)


def late_rows(tables: dict[str, DataFrame], hours: int = 24) -> DataFrame:
    """Per landed table and crawl: rows, rows saved more than ``hours`` after
    the crawl's first save (over all tables), and the largest delay."""
    stamps = _union([df.select(F.lit(name).alias("table"), *RUN_KEYS, "_landed_at")
                     for name, df in tables.items()])
    starts = stamps.groupBy(*RUN_KEYS).agg(F.min("_landed_at").alias("__start"))
    delay = F.unix_micros("_landed_at") - F.unix_micros("__start")
    return (stamps.join(starts, RUN_KEYS, "inner")
            .groupBy("table", *RUN_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > hours * MICROS_PER_HOUR).alias("late"),
                 (F.max(delay) / MICROS_PER_HOUR).cast("double").alias("max_delay_hours")))


def out_of_scope(repos: DataFrame, pulls: DataFrame, children: dict[str, DataFrame],
                 repo_children: dict[str, DataFrame]) -> DataFrame:
    """Per landed table and crawl: landed rows whose repository (teams, PRs)
    or PR (details, reviews, comments) is outside the crawl's scope."""
    repos_in = scope_repo_names(repos)
    keys_in = scoped_pull_keys(repos, pulls)
    parts = []
    for name, df in repo_children.items():
        parts.append(df.join(repos_in, REPO_KEYS, "left_anti").select(
            F.lit(name).alias("table"), *RUN_KEYS, "id"))
    for name, df in children.items():
        parts.append(df.join(keys_in, PULL_KEYS, "left_anti").select(
            F.lit(name).alias("table"), *RUN_KEYS, "id"))
    return (_union(parts).groupBy("table", *RUN_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")))


def missing_details(repos: DataFrame, pulls: DataFrame, details: DataFrame) -> DataFrame:
    """In-scope PRs without any landed detail response."""
    prs = repo_pulls(repos, pulls).withColumn("_pull_number", F.col("number"))
    return (prs.join(details.select(*PULL_KEYS), PULL_KEYS, "left_anti")
            .select(*REPO_KEYS, "number", "id"))


def detail_disagreement(repos: DataFrame, pulls: DataFrame, details: DataFrame) -> DataFrame:
    """In-scope PRs whose detail differs from the list entry on title or state
    (exact comparison; two nulls agree)."""
    prs = repo_pulls(repos, pulls).select(
        *REPO_KEYS, "number", F.col("number").alias("_pull_number"),
        F.col("title").alias("list_title"), F.col("state").alias("list_state"))
    det = detail_per_pull(details).select(*PULL_KEYS, F.col("title").alias("detail_title"),
                                          F.col("state").alias("detail_state"))
    differs = (~F.col("list_title").eqNullSafe(F.col("detail_title"))
               | ~F.col("list_state").eqNullSafe(F.col("detail_state")))
    return (prs.join(det, PULL_KEYS, "inner").where(differs)
            .select(*REPO_KEYS, "number", "list_title", "detail_title", "list_state",
                    "detail_state"))


def page_shifts(pulls: DataFrame) -> DataFrame:
    """PRs listed at two or more distinct page positions within one crawl."""
    positions = pulls.select(*REPO_KEYS, "id", "_page", "_pos").distinct()
    return (positions.groupBy(*REPO_KEYS, "id")
            .agg(F.count(F.lit(1)).alias("positions"), F.min("_page").alias("first_page"),
                 F.max("_page").alias("last_page"))
            .where(F.col("positions") >= 2))


# Why a landed row cannot be placed, in the order the checks are reported.
REASONS = ("null_id", "null_context", "null_repo", "null_pull_number", "number_mismatch")
TABLES_WITH_REPO = ("team_list", "pull_list", "pull_detail", "review_list", "comment_list")
TABLES_WITH_PULL = ("pull_detail", "review_list", "comment_list")


def row_problems(table: str, df: DataFrame) -> Column:
    """Array of the reasons a row of landed ``table`` cannot be placed."""
    checks = [F.when(F.col("id").isNull(), F.lit("null_id")),
              F.when(F.col("_org").isNull() | F.col("_run").isNull(), F.lit("null_context"))]
    if table in TABLES_WITH_REPO:
        checks.append(F.when(F.col("_repo").isNull(), F.lit("null_repo")))
    if table in TABLES_WITH_PULL:
        checks.append(F.when(F.col("_pull_number").isNull(), F.lit("null_pull_number")))
    if table == "pull_detail":
        checks.append(F.when(~F.col("number").eqNullSafe(F.col("_pull_number")),
                             F.lit("number_mismatch")))
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def bad_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per landed row and reason it cannot be placed."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table"), "_org", "_run", "id",
                               F.explode(row_problems(name, df)).alias("reason")))
    return _union(parts)


def good_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows of landed ``table`` that pass every check, unchanged."""
    return df.where(F.size(row_problems(table, df)) == 0)


def login_renames(logins: DataFrame) -> DataFrame:
    """Accounts seen under two or more distinct logins (case matters), from
    (user_id, login) pairs; logins sorted in binary order."""
    pairs = logins.where(F.col("user_id").isNotNull() & F.col("login").isNotNull()).distinct()
    multi = (pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= 2))
    return (pairs.join(multi, "user_id", "left_semi").groupBy("user_id")
            .agg(F.array_sort(F.collect_list("login")).alias("logins"),
                 F.count(F.lit(1)).cast("int").alias("n")))


def membership_changes(members: DataFrame) -> DataFrame:
    """Members who joined or left between consecutive crawls r-1 and r of
    an organization, when both crawls listed members."""
    ids = members.select("_org", "_run", "id").distinct()
    runs = ids.select("_org", "_run").distinct()
    pairs = runs.join(runs.select("_org", (F.col("_run") + 1).alias("_run")), RUN_KEYS, "left_semi")
    now = ids.join(pairs, RUN_KEYS, "left_semi").withColumn("__now", F.lit(True))
    before = (ids.select("_org", (F.col("_run") + 1).alias("_run"), "id")
              .join(pairs, RUN_KEYS, "left_semi").withColumn("__before", F.lit(True)))
    both = now.join(before, [*RUN_KEYS, "id"], "full_outer")
    change = (F.when(F.col("__before").isNull(), F.lit("joined"))
              .when(F.col("__now").isNull(), F.lit("left")))
    return (both.select(*RUN_KEYS, F.col("id").alias("user_id"), change.alias("change"))
            .where(F.col("change").isNotNull()))


def entity_changes(older: dict[str, DataFrame], newer: dict[str, DataFrame]) -> DataFrame:
    """Per entity kind: ids only in the newer crawl (added), only in the older
    (removed_or_unseen), in both with any differing entity field (changed),
    or equal (same).  Context columns are ignored; nulls compare equal."""
    parts = []
    for kind, old in older.items():
        new = newer[kind]
        fields = [c for c in old.columns
                  if c not in CONTEXT_COLUMNS and c not in ("repo_seq", "repo_id")]
        a = old.select("_org", "id", row_digest(fields).alias("__old"))
        b = new.select("_org", "id", row_digest(fields).alias("__new"))
        status = (F.when(F.col("__old").isNull(), F.lit("added"))
                  .when(F.col("__new").isNull(), F.lit("removed_or_unseen"))
                  .when(F.col("__old") == F.col("__new"), F.lit("same"))
                  .otherwise(F.lit("changed")))
        parts.append(a.join(b, ["_org", "id"], "full_outer")
                     .select(F.lit(kind).alias("kind"), status.alias("status")))
    return _union(parts).groupBy("kind", "status").agg(F.count(F.lit(1)).alias("ids"))
