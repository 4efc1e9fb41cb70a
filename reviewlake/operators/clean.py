"""Cleaners: the fields each stored entity must not keep.

Each entity has its own rule, and user objects are cleaned differently
depending on where they appear (a member, a repository owner, a PR person,
a reviewer, a commenter, a merger).  A *sweep* removes every field of that
one object whose name contains ``_url`` (case-sensitive); it never descends
into nested objects.  Fields not named here are kept, so unknown fields
survive, and every cleaner is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.prune import URL_PATTERN, Rule, apply_rule, prune_value
from reviewlake.schemas import CONTEXT_COLUMNS

# Field names removed per entity and nested object (sweep: also remove every
# field whose name contains "_url" at that level).
MEMBER_TOP = ("node_id",)                                      # sweep
TEAM_TOP = ("node_id",)                                        # sweep
REPOSITORY_TOP = ("fork", "node_id", "size", "stargazers_count", "watchers",
                  "watchers_count")                            # sweep
REPOSITORY_OWNER = ("gravatar_id", "node_id", "url")           # sweep
PULL_TOP = ("_links", "active_lock_reason", "diff_url", "merge_commit_sha",
            "node_id")                                         # sweep
PULL_BASE = ("repo", "user")                                   # no sweep
PULL_HEAD = ("sha", "user")                                    # no sweep
PULL_HEAD_REPO = ("allow_forking", "archived", "created_at", "disabled", "fork", "forks",
                  "forks_count", "homepage", "pushed_at", "has_issues", "has_projects",
                  "has_downloads", "has_wiki", "has_pages", "is_template", "license",
                  "node_id", "open_issues", "open_issues_count", "owner", "size",
                  "stargazers_count", "topics", "updated_at", "visibility", "watchers",
                  "watchers_count")                            # sweep
PULL_PERSON = ("gravatar_id", "node_id", "type")               # sweep; user, assignee, assignees[], requested_reviewers[]
PULL_DIFF = ("_links", "active_lock_reason", "diff_url", "merge_commit_sha",
             "node_id")                                        # sweep, plus every key left on the PR
PULL_DIFF_MERGED_BY = ()                                       # sweep
REVIEW_TOP = ("node_id", "_links")                             # no sweep
REVIEW_USER = ("gravatar_id", "node_id", "type")               # sweep
COMMENT_TOP = ("_links", "diff_hunk", "html_url", "line", "node_id", "original_line",
               "original_position", "original_start_line", "position", "pull_request_url",
               "reactions", "side", "start_line", "start_side")  # no sweep
COMMENT_USER = ("gravatar_id", "node_id", "site_admin", "type", "url")  # sweep


def _keep_context(rule: Rule) -> Rule:
    """Context columns start with '_' and never contain '_url', but name-based
    rules must not touch them either."""
    rule.names = tuple(n for n in rule.names if n not in CONTEXT_COLUMNS)
    return rule


def member_rule() -> Rule:
    return _keep_context(Rule(MEMBER_TOP, URL_PATTERN))


def team_rule() -> Rule:
    return _keep_context(Rule(TEAM_TOP, URL_PATTERN))


def repository_rule() -> Rule:
    return Rule(REPOSITORY_TOP, URL_PATTERN, {"owner": Rule(REPOSITORY_OWNER, URL_PATTERN)})


def review_rule() -> Rule:
    return Rule(REVIEW_TOP, None, {"user": Rule(REVIEW_USER, URL_PATTERN)})


def comment_rule() -> Rule:
    return Rule(COMMENT_TOP, None, {"user": Rule(COMMENT_USER, URL_PATTERN)})


def pull_rule() -> Rule:
    def person():
        return Rule(PULL_PERSON, URL_PATTERN)

    return Rule(PULL_TOP, URL_PATTERN, {
        "base": Rule(PULL_BASE),
        "head": Rule(PULL_HEAD, None, {"repo": Rule(PULL_HEAD_REPO, URL_PATTERN)}),
        "user": person(),
        "assignee": person(),
        "assignees": person(),
        "requested_reviewers": person(),
    })


def clean_members(df: DataFrame) -> DataFrame:
    return apply_rule(df, member_rule())


def clean_teams(df: DataFrame) -> DataFrame:
    return apply_rule(df, team_rule())


def clean_repositories(df: DataFrame) -> DataFrame:
    return apply_rule(df, repository_rule())


def clean_reviews(df: DataFrame) -> DataFrame:
    return apply_rule(df, review_rule())


def clean_comments(df: DataFrame) -> DataFrame:
    return apply_rule(df, comment_rule())


def clean_pull_people(df: DataFrame) -> DataFrame:
    """The PR rule without the nested detail: top level, refs and people."""
    return apply_rule(df, pull_rule())


def clean_diff(diff, diff_type: T.StructType, pull_names) -> object:
    """Clean a PR's nested detail: its own denylist, every field the PR itself
    also has (compared by name, so the list response wins even when null),
    the sweep, and the sweep of ``merged_by``."""
    rule = Rule(tuple(PULL_DIFF) + tuple(pull_names), URL_PATTERN,
                {"merged_by": Rule(PULL_DIFF_MERGED_BY, URL_PATTERN)})
    return prune_value(diff, diff_type, rule)


def clean_pulls(df: DataFrame, diff_col: str = "diff") -> DataFrame:
    """Clean PRs that carry their detail as the struct column ``diff``."""
    names = [f.name for f in df.schema.fields if f.name != diff_col]
    out = clean_pull_people(df)
    if diff_col in df.columns:
        diff_type = df.schema[diff_col].dataType
        entity_names = [n for n in names if n not in CONTEXT_COLUMNS]
        cleaned = clean_diff(F.col(diff_col), diff_type, entity_names)
        rest = [F.col(f"`{c}`") for c in out.columns if c != diff_col]
        out = out.select(*rest, cleaned.alias(diff_col)) if cleaned is not None else out.select(*rest)
    return out
