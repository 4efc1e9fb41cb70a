"""The six stored entities: what a store keyed by id holds after ingesting
landed crawls in run order.

Per organization and run, only in-scope rows count (private repositories
and their teams, PRs, details, reviews and comments).  Each entity (key
``_org, id``) keeps its in-scope copy from the highest run that has it: a
later run replaces a copy whole, and ids a later run lacks keep their
earlier copy.  Within one run, a team listed under several repositories
keeps the copy written last, from the repository visited last (oldest
``updated_at``, ties to the larger repository id); other copies within a run
are equal, and the first listed one is kept.

Everything here is lazy: callers that need two columns of one entity get a
plan that reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators import clean as C
from reviewlake.operators.latest import latest_run_copy
from reviewlake.operators.scope import (PULL_KEYS, filter_private, last_written_team,
                                        scoped_children, scoped_pulls, scoped_teams)
from reviewlake.schemas import CONTEXT_COLUMNS
from reviewlake.sources.landed import Landed

ENTITY_KINDS = ("member", "repository", "team", "pull", "review", "comment")
ENTITY_TABLES = {"member": "members", "repository": "repositories", "team": "teams",
                 "pull": "pulls", "review": "reviews", "comment": "comments"}
LISTED = ["_page", "_pos"]


class Entities:
    """Six entity DataFrames (in-scope copies, or stored copies), plus the
    in-scope details.  A table given as a zero-argument function is built on
    first use, so a report that needs three entities plans three."""

    FIELDS = ("members", "repositories", "teams", "pulls", "reviews", "comments", "details")

    def __init__(self, members=None, repositories=None, teams=None, pulls=None, reviews=None,
                 comments=None, details=None):
        given = dict(members=members, repositories=repositories, teams=teams, pulls=pulls,
                     reviews=reviews, comments=comments, details=details)
        self._values = {}
        self._loaders = {}
        for attr, value in given.items():
            if callable(value):
                self._loaders[attr] = value
            else:
                self._values[attr] = value

    def __getattr__(self, attr):
        if attr.startswith("_") or attr not in Entities.FIELDS:
            raise AttributeError(attr)
        if attr not in self._values:
            self._values[attr] = self._loaders.pop(attr)()
        return self._values[attr]

    def of(self, kind: str) -> DataFrame:
        return getattr(self, ENTITY_TABLES[kind])

    def items(self):
        return [(kind, self.of(kind)) for kind in ENTITY_KINDS]


def narrow_people(df: DataFrame, fields=("id", "login"), column: str = "user") -> DataFrame:
    """Replace the ``user`` object by one holding only ``fields`` (null when
    the user has no id).  Selecting nested fields this early lets Parquet
    read just them; a whole object would otherwise be carried through the
    keep-last shuffle."""
    slim = F.struct(*[F.col(f"{column}.{f}").alias(f) for f in fields])
    return df.withColumn(column, F.when(F.col(f"{column}.id").isNotNull(), slim))


def scoped_entities(landed: Landed, clean: bool = True, people=None) -> Entities:
    """All in-scope rows of every crawl, copies included, cleaned by rule.

    Teams carry ``repo_id``, ``repo_updated_at`` and ``repo_seq`` of the
    repository they were listed under; ``details`` holds in-scope detail
    rows, uncleaned, to be nested into their PR.  With ``people`` (field
    names), the authors of PRs, reviews and comments keep only those fields,
    for reports that count per contributor."""
    def build(entity, cleaner=None, authored=False):
        def make():
            df = entity()
            if clean and cleaner is not None:
                df = cleaner(df)
            if people and authored:
                df = narrow_people(df, people)
            return df
        return make

    return Entities(
        members=build(lambda: landed.members, C.clean_members),
        repositories=build(lambda: filter_private(landed.repositories), C.clean_repositories),
        teams=build(lambda: scoped_teams(landed.repositories, landed.teams), C.clean_teams),
        pulls=build(lambda: scoped_pulls(landed.repositories, landed.pulls), C.clean_pull_people,
                    authored=True),
        reviews=build(lambda: scoped_children(landed.repositories, landed.pulls, landed.reviews),
                      C.clean_reviews, authored=True),
        comments=build(lambda: scoped_children(landed.repositories, landed.pulls,
                                               landed.comments), C.clean_comments, authored=True),
        details=lambda: scoped_children(landed.repositories, landed.pulls, landed.details),
    )


def reduce_to_stored(scoped: Entities) -> Entities:
    """One copy per (_org, id): the highest run's, as described above."""
    return Entities(
        members=lambda: latest_run_copy(scoped.members, then=LISTED),
        repositories=lambda: latest_run_copy(scoped.repositories, then=LISTED),
        teams=lambda: latest_run_copy(scoped.teams, then=[*last_written_team(), *LISTED])
        .drop("repo_updated_at", "repo_id"),
        pulls=lambda: latest_run_copy(scoped.pulls, then=LISTED),
        reviews=lambda: latest_run_copy(scoped.reviews, then=LISTED),
        comments=lambda: latest_run_copy(scoped.comments, then=LISTED),
        details=lambda: scoped.details,
    )


def stored_entities(landed: Landed, clean: bool = True, people=None) -> Entities:
    """The stored copy of every entity after ingesting all runs of ``landed``
    (``people``: see ``scoped_entities``)."""
    return reduce_to_stored(scoped_entities(landed, clean, people))


def with_detail(pulls: DataFrame, details: DataFrame, pull_names=None, clean: bool = True,
                name: str = "diff") -> DataFrame:
    """Nest each PR's detail from the same run as the struct ``diff`` (null
    when none was landed), cleaned of every field the PR itself has.

    ``pull_names`` are the PR's own field names (default: the columns of
    ``pulls``); the list response wins, so those fields leave the detail.
    They are left out before the keep-last shuffle, so that the scan skips
    them."""
    names = pull_names if pull_names is not None else [
        c for c in pulls.columns if c not in CONTEXT_COLUMNS]
    entity = [c for c in details.columns if c not in CONTEXT_COLUMNS]
    if clean:
        entity = [c for c in entity if c not in names] or entity
    one = latest_run_copy(details, keys=PULL_KEYS, then=["_landed_at"])
    nested = one.select(*PULL_KEYS, F.struct(*[F.col(f"`{c}`") for c in entity]).alias(name))
    joined = (pulls.withColumn("_pull_number", F.col("number"))
              .join(nested, PULL_KEYS, "left"))
    if not clean:
        return joined
    cleaned = C.clean_diff(F.col(name), joined.schema[name].dataType, names)
    rest = [F.col(f"`{c}`") for c in joined.columns if c != name]
    return joined.select(*rest, cleaned.alias(name)) if cleaned is not None else joined.select(*rest)


def stored_pulls_with_detail(landed: Landed, stored: Entities | None = None) -> DataFrame:
    """Stored PRs with the detail of the run their stored copy came from."""
    stored = stored or stored_entities(landed)
    raw_names = [c for c in landed.pulls.columns if c not in CONTEXT_COLUMNS]
    return with_detail(stored.pulls, stored.details, pull_names=raw_names)


def stored_index(stored: Entities) -> DataFrame:
    """One row per stored entity: entity, _org, id, _run, _repo (null for
    members and repositories)."""
    parts = []
    for kind, df in stored.items():
        repo = F.col("_repo") if "_repo" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(kind).alias("entity"), "_org", "id", "_run",
                               repo.alias("_repo")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
