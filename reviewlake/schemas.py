"""Declared schemas of the landed API responses.

Each landed table holds one row per listed item (or per detail response)
with the request's context columns in front.  The declared schemas name
the fields the jobs and cleaners rely on; ``widen`` adds whatever else a
landed file carries, so unknown fields survive cleaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Context columns: the request that produced a row, never part of an entity.
CONTEXT_COLUMNS = ("_org", "_run", "_repo", "_pull_number", "_page", "_pos", "_landed_at")

LONG, STR, BOOL, TS, INT = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.IntegerType()


def _fields(spec: str, types: dict) -> list[T.StructField]:
    """Build struct fields from 'name:type' pairs separated by commas."""
    out = []
    for item in spec.split(","):
        name, kind = item.strip().split(":")
        out.append(T.StructField(name, types[kind], True))
    return out


_BASIC = {"long": LONG, "str": STR, "bool": BOOL, "ts": TS, "int": INT}

USER = T.StructType(_fields(
    "id:long, login:str, node_id:str, gravatar_id:str, type:str, site_admin:bool, "
    "url:str, html_url:str, avatar_url:str", _BASIC))

LINKS = T.StructType([T.StructField("self", T.StructType([T.StructField("href", STR)]))])

REPO_FIELDS = _fields(
    "id:long, name:str, full_name:str, private:bool, language:str, url:str, html_url:str, "
    "node_id:str", _BASIC) + [
    T.StructField("owner", USER),
    T.StructField("license", T.StructType(_fields("key:str, node_id:str", _BASIC))),
    T.StructField("topics", T.ArrayType(STR)),
] + _fields(
    "visibility:str, homepage:str, size:long, fork:bool, forks:long, forks_count:long, "
    "stargazers_count:long, watchers:long, watchers_count:long, open_issues:long, "
    "open_issues_count:long, allow_forking:bool, archived:bool, disabled:bool, "
    "is_template:bool, has_issues:bool, has_projects:bool, has_downloads:bool, "
    "has_wiki:bool, has_pages:bool, created_at:ts, updated_at:ts, pushed_at:ts", _BASIC)
REPO = T.StructType(REPO_FIELDS)

TEAM_FIELDS = _fields(
    "id:long, name:str, permission:str, node_id:str, url:str, html_url:str, members_url:str",
    _BASIC) + [T.StructField("parent", T.StructType(_fields(
        "id:long, node_id:str, html_url:str", _BASIC)))]

REF = T.StructType(_fields("label:str, ref:str, sha:str", _BASIC) + [
    T.StructField("user", USER), T.StructField("repo", REPO)])

PULL_FIELDS = _fields(
    "id:long, number:long, state:str, title:str, url:str, html_url:str, diff_url:str, "
    "node_id:str", _BASIC) + [
    T.StructField("_links", LINKS),
] + _fields("active_lock_reason:str, merge_commit_sha:str", _BASIC) + [
    T.StructField("user", USER),
    T.StructField("assignee", USER),
    T.StructField("assignees", T.ArrayType(USER)),
    T.StructField("requested_reviewers", T.ArrayType(USER)),
    T.StructField("milestone", T.StructType(_fields("id:long, html_url:str", _BASIC))),
    T.StructField("head", REF),
    T.StructField("base", REF),
] + _fields("created_at:ts, closed_at:ts, merged_at:ts", _BASIC)

DETAIL_EXTRA_FIELDS = [T.StructField("merged", BOOL), T.StructField("merged_by", USER)] + _fields(
    "additions:long, deletions:long, changed_files:long", _BASIC)

REVIEW_FIELDS = _fields("id:long", _BASIC) + [T.StructField("user", USER)] + _fields(
    "state:str, body:str, submitted_at:ts, html_url:str, pull_request_url:str, node_id:str",
    _BASIC) + [T.StructField("_links", LINKS)]

COMMENT_FIELDS = _fields("id:long, pull_request_review_id:long", _BASIC) + [
    T.StructField("user", USER)] + _fields(
    "body:str, path:str, created_at:ts, url:str, html_url:str, pull_request_url:str, "
    "node_id:str", _BASIC) + [T.StructField("_links", LINKS)] + _fields(
    "diff_hunk:str, line:long, original_line:long, position:long, original_position:long, "
    "start_line:long, original_start_line:long, side:str, start_side:str", _BASIC) + [
    T.StructField("reactions", T.StructType([T.StructField("total_count", LONG)]))]


def _context(*names: str) -> list[T.StructField]:
    kinds = {"_org": STR, "_run": LONG, "_repo": STR, "_pull_number": LONG,
             "_page": INT, "_pos": INT, "_landed_at": TS}
    return [T.StructField(n, kinds[n], True) for n in names]


LANDED_SCHEMAS: dict[str, T.StructType] = {
    "member_list": T.StructType(_context("_org", "_run", "_page", "_pos", "_landed_at")
                                + list(USER.fields)),
    "repository_list": T.StructType(_context("_org", "_run", "_page", "_pos", "_landed_at")
                                    + REPO_FIELDS),
    "team_list": T.StructType(_context("_org", "_run", "_repo", "_page", "_pos", "_landed_at")
                              + TEAM_FIELDS),
    "pull_list": T.StructType(_context("_org", "_run", "_repo", "_page", "_pos", "_landed_at")
                              + PULL_FIELDS),
    "pull_detail": T.StructType(_context("_org", "_run", "_repo", "_pull_number", "_landed_at")
                                + PULL_FIELDS + DETAIL_EXTRA_FIELDS),
    "review_list": T.StructType(_context("_org", "_run", "_repo", "_pull_number", "_page", "_pos",
                                         "_landed_at") + REVIEW_FIELDS),
    "comment_list": T.StructType(_context("_org", "_run", "_repo", "_pull_number", "_page", "_pos",
                                          "_landed_at") + COMMENT_FIELDS),
}

LANDED_TABLES = tuple(LANDED_SCHEMAS)


def widen(declared: T.StructType, found: T.StructType) -> T.StructType:
    """Declared fields keep their declared types; fields only ``found`` has are
    appended, recursively inside structs and arrays of structs, so a schema
    declared for reading never loses keys the landed data carries."""
    found_by_name = {f.name: f for f in found.fields}
    fields = []
    for f in declared.fields:
        other = found_by_name.get(f.name)
        dtype = f.dataType
        if other is not None:
            dtype = _widen_type(dtype, other.dataType)
        fields.append(T.StructField(f.name, dtype, True))
    declared_names = {f.name for f in declared.fields}
    fields += [T.StructField(f.name, f.dataType, True) for f in found.fields
               if f.name not in declared_names]
    return T.StructType(fields)


def _widen_type(declared: T.DataType, found: T.DataType) -> T.DataType:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        return widen(declared, found)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(_widen_type(declared.elementType, found.elementType), True)
    return declared
