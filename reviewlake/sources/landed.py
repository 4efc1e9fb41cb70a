"""Read landed API responses.

Landed responses live under one root folder, one table per response kind
(``member_list``, ``repository_list``, ``team_list``, ``pull_list``,
``pull_detail``, ``review_list``, ``comment_list``), each a Parquet file or
folder named ``<table>.parquet``.  Reads use the declared schema widened by
whatever the files hold, so required fields have fixed types while unknown
fields are still carried through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.schemas import LANDED_SCHEMAS, widen


def landed_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, root: str, table: str, declared: bool = True,
                recursive: bool = False) -> DataFrame:
    """One landed table.  With ``declared`` the declared schema fixes the types
    of known fields; otherwise the files' own schema is used as is.  With
    ``recursive`` every file below the table folder is read, without
    interpreting sub-folders as partitions."""
    path = landed_path(root, table)
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if declared:
        reader = reader.schema(widen(LANDED_SCHEMAS[table], _found_schema(spark, path, recursive)))
    return reader.parquet(path)


def _found_schema(spark: SparkSession, path: str, recursive: bool):
    """Every field that any file under ``path`` has: a later crawl may bring
    fields that earlier ones lack."""
    return (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", str(recursive).lower())
            .parquet(path).schema)


class Landed:
    """The seven landed tables of one root, optionally limited to some runs.

    Tables are read on first use, so a job touching four tables lists and
    plans four."""

    TABLES = {
        "members": "member_list",
        "repositories": "repository_list",
        "teams": "team_list",
        "pulls": "pull_list",
        "details": "pull_detail",
        "reviews": "review_list",
        "comments": "comment_list",
    }

    def __init__(self, members=None, repositories=None, teams=None, pulls=None, details=None,
                 reviews=None, comments=None):
        given = dict(members=members, repositories=repositories, teams=teams, pulls=pulls,
                     details=details, reviews=reviews, comments=comments)
        self._values = {}
        self._loaders = {}
        for attr, value in given.items():
            if callable(value):
                self._loaders[attr] = value
            else:
                self._values[attr] = value

    def __getattr__(self, attr):
        if attr.startswith("_") or attr not in Landed.TABLES:
            raise AttributeError(attr)
        if attr not in self._values:
            self._values[attr] = self._loaders.pop(attr)()
        return self._values[attr]

    @classmethod
    def read(cls, spark: SparkSession, root: str, runs=None, orgs=None,
             declared: bool = True, recursive: bool = False) -> "Landed":
        """Read the seven tables (each when first used); ``runs``/``orgs``
        become filters that Parquet pushes down to row-group statistics."""
        def loader(table):
            return lambda: restrict(read_landed(spark, root, table, declared, recursive),
                                    runs=runs, orgs=orgs)
        return cls(**{attr: loader(table) for attr, table in cls.TABLES.items()})

    def map(self, fn) -> "Landed":
        """Apply ``fn(attr, df)`` to every table, lazily."""
        def loader(attr):
            return lambda: fn(attr, getattr(self, attr))
        return Landed(**{a: loader(a) for a in self.TABLES})

    def table(self, name: str) -> DataFrame:
        """Look up by landed table name (``pull_list``) or attribute (``pulls``)."""
        for attr, table in self.TABLES.items():
            if name in (attr, table):
                return getattr(self, attr)
        raise KeyError(name)


def restrict(df: DataFrame, runs=None, orgs=None) -> DataFrame:
    if runs is not None:
        runs = [runs] if isinstance(runs, int) else list(runs)
        df = df.where(F.col("_run").isin(runs))
    if orgs is not None:
        orgs = [orgs] if isinstance(orgs, str) else list(orgs)
        df = df.where(F.col("_org").isin(orgs))
    return df


def stream_landed(spark: SparkSession, root: str, table: str, max_files_per_trigger=None):
    """One landed table as a stream of arriving files, with the declared
    schema widened by the files already there.  A table folder is watched
    as is; a single ``<table>.parquet`` file is watched through its parent
    folder with a file-name filter."""
    from reviewlake.session import path_exists
    path = landed_path(root, table)
    found = _found_schema(spark, path, False)
    reader = spark.readStream.schema(widen(LANDED_SCHEMAS[table], found))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root.rstrip("/"))
