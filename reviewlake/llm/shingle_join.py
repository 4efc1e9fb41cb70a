"""Texts whose sets of word shingles are nearly the same, and the groups that
such links make.

A pair with a Jaccard similarity of the threshold or more differs in few
shingles.  When chance deals the shingles to parts, a part is the same in both
sets one time in five or more, but hardly ever in sets that only share a
passage: sets that share one of many parts are candidates.  Candidates that
hang together are then compared in tiles of similar set size, first by hashed
bitmaps, whose bit counts bound the overlap from above, then by their sorted
shingles."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from reviewlake.llm.columns import append_columns, utf8
from reviewlake.llm.words import mix, shingle_sets
from reviewlake.operators.graph import component_links
from reviewlake.session import new_output_dir

SHINGLE_WORDS = 5
PERCENT = 80
TILE_SETS = 2048
# Texts for each group of rows that one Python call gets.
TEXTS_TOGETHER = 20_000

# Largest set size, plus one, of each band.  A set's partners lie in its own
# band or the next ones.
_BANDS = [1, 2, 3, 4]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(_BANDS[-1] * 3 // 2)
_BANDS = np.array(_BANDS)


# Parts of a set that are compared; a link that shares none of them is missed.
# At the threshold that happens less than once in 50 million, above it less often.
PARTS = 80
# Differences for each part.  (1 - 1 / parts) ** differences stays above 0.2.
_SPREAD = 1.6
_SALTS = mix(np.arange(1, PARTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=4096)
def _plans(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(band, most differences) under which a set of ``size`` is filed: its own
    band, and those below in which a smaller partner may lie."""
    least, band = np.searchsorted(_BANDS, [-(-size * percent // 100), size], "right")
    return tuple((int(b), int(_BANDS[b] - 1) * (100 - percent) // percent) for b in range(least, band + 1))


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets with enough in common share at least one.

    With at most one difference these are the set and the set less each
    shingle.  Otherwise the shingles are dealt to parts, several times over if
    the set is small, and ``PARTS`` of these parts have a hash."""
    hashed, found = mix(shingles), []
    for band, differences in _plans(len(shingles), percent):
        name = mix(np.array([band], np.uint64) + np.uint64(1 << 40))
        if differences <= 1:
            whole = hashed.sum(dtype=np.uint64)
            parts = np.append(whole - hashed if differences else hashed[:0], whole)
        else:
            count = max(3, int(np.ceil(differences / _SPREAD)))
            deals = -(-PARTS // count)
            place = (mix(shingles + _SALTS[:deals, None]) % np.uint64(count)).astype(np.int64)
            place = (place + np.arange(deals)[:, None] * count).ravel()
            few = np.flatnonzero(place < PARTS)
            order = few[np.argsort(place[few], kind="stable")]
            starts = np.flatnonzero(np.diff(place[order], prepend=-1))
            parts = np.add.reduceat(hashed[order % len(hashed)], starts) + mix(place[order][starts].astype(np.uint64))
        found.append(mix(parts + name))
    return np.concatenate(found)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).astype(np.int64)[0])


def with_shingle_sets(df: DataFrame, text: str, words: int) -> DataFrame:
    """``df`` with ``n_shingles`` and ``set_id``, equal for equal sets and null
    for empty ones."""
    def make(column: pa.Array) -> list[pa.Array]:
        sets = [(len(s), _set_id(s) if len(s) else None) for s in shingle_sets(*utf8(column), words)]
        return [pa.array([n for n, _ in sets], pa.int64()), pa.array([i for _, i in sets], pa.int64())]

    return append_columns(df, text, [StructField("n_shingles", LongType(), False), StructField("set_id", LongType())],
                          make)


def _candidates(df: DataFrame, text: str, words: int, percent: int, parts: int) -> DataFrame:
    """Pairs (``src``, ``dst``) of set ids that join all sets that share a
    signature: for each of ``parts`` groups of signatures, every set with the
    smallest id that it reaches there."""
    packed = StructType([StructField("part", IntegerType()), StructField("signatures", BinaryType()),
                         StructField("sets", BinaryType())])

    def sign(batches):
        for batch in batches:
            signatures, owners, seen = [], [], set()
            for shingles in shingle_sets(*utf8(batch.column(0)), words):
                if len(shingles) and (own := _set_id(shingles)) not in seen:  # copies add nothing
                    seen.add(own)
                    signatures.append(part_signatures(shingles, percent))
                    owners.append(np.full(len(signatures[-1]), own))
            if not seen:
                continue
            signatures, owners = np.concatenate(signatures), np.concatenate(owners)
            part = (signatures % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(i, signatures[order[a:b]].tobytes(), owners[order[a:b]].tobytes())
                    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
            yield pa.RecordBatch.from_pydict(dict(zip(packed.names, (
                pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()),
                                               strict=True)), strict=True)))

    def meet(table: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(table["signatures"].to_pylist()), np.uint64)
        sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        order = np.argsort(signatures, kind="stable")
        signatures, sets = signatures[order], sets[order]
        starts = np.flatnonzero(np.diff(signatures, prepend=~signatures[:1]))
        sizes = np.diff(np.append(starts, len(sets)))
        shared = np.repeat(sizes > 1, sizes)
        found, who = np.unique(sets[shared], return_inverse=True)
        sizes = sizes[sizes > 1]
        starts = np.cumsum(sizes) - sizes
        # Near-copies share many signatures; here they make one link for each set.
        label, before = np.arange(len(found)), None
        while len(found) and not np.array_equal(label, before):
            before = label.copy()
            np.minimum.at(label, who, np.repeat(np.minimum.reduceat(label[who], starts), sizes))
            label = label[label]
        linked = found[label] != found
        return pa.table({"src": found[label][linked], "dst": found[linked]})

    return df.select(text).mapInArrow(sign, packed).groupBy("part").applyInArrow(meet, "src long, dst long")


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that links connect it to.

    Sets that are already connected are not compared with each other, so a
    tight group costs about one comparison for each member."""
    sizes = np.array([len(s) for s in sets])
    bits = 1 << int(np.clip(2 * sizes.max(), 64, 8192)).bit_length()
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for row, shingles in enumerate(sets):
        at = (shingles >> np.uint64(20)) % np.uint64(bits)
        np.bitwise_or.at(maps[row], (at // np.uint64(64)).astype(np.int64), np.uint64(1) << at % np.uint64(64))
    root, left = np.arange(len(sets)), np.arange(len(sets))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            one = reached.pop()
            both = sizes[one] + sizes[left]
            # 100 * common >= percent * (both - common)
            needed = -(-both * percent // (100 + percent))
            fits = left[np.minimum(sizes[one], sizes[left]) >= needed]
            needed = needed[np.minimum(sizes[one], sizes[left]) >= needed]
            only_one = np.bitwise_count(maps[one] & ~maps[fits]).sum(axis=1, dtype=np.int64)
            only_other = np.bitwise_count(maps[fits] & ~maps[one]).sum(axis=1, dtype=np.int64)
            close = np.minimum(sizes[one] - only_one, sizes[fits] - only_other) >= needed
            linked = []
            for other, least in zip(fits[close], needed[close], strict=True):
                at = np.searchsorted(sets[one], sets[other])
                at[at == sizes[one]] = 0
                if np.count_nonzero(sets[one][at] == sets[other]) >= least:
                    linked.append(other)
            root[linked] = first
            left = np.setdiff1d(left, linked, assume_unique=True)
            reached += linked
    return root


def shingle_components(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                       words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """For every row of ``df`` its id, ``n_shingles`` (distinct runs of
    ``words`` words, A-Z as a-z) and ``component_id``.

    Two texts link when their sets' Jaccard similarity is ``percent`` / 100 or
    more; ``component_id`` is the smallest id that links reach.  A text with
    fewer words is one shingle; one without words, or null, has none and stays
    alone.  Without rows the result is empty.  Other columns are ignored."""
    spark = df.sparkSession
    texts = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    path = new_output_dir(spark, "shingle-sets")
    with_shingle_sets(texts, "text", words).select("id", "n_shingles", "set_id").write.parquet(path)
    rows = spark.read.parquet(path)
    parts = max(8, -(-rows.count() // TEXTS_TOGETHER))
    # One text stands for all that have the same set.
    sets = (rows.where(F.col("set_id").isNotNull()).groupBy("set_id")
            .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles")))

    near = component_links(_candidates(texts, "text", words, percent, parts))
    members = (near.select(F.col("v").alias("set_id"), F.col("component").alias("cluster"))
               .unionByName(near.select(F.col("component").alias("set_id"), F.col("component").alias("cluster")).distinct())
               .join(sets, "set_id"))
    # Linked sizes lie in one band of this width or in two neighbours; a tile
    # holds two neighbours.
    band = F.floor(F.log("n_shingles") / float(np.log(100 / percent))).cast("int")
    banded = members.withColumn("band", F.explode(F.array(band, band - 1)))
    crowds = banded.groupBy("cluster", "band").agg(F.ceil(F.count(F.lit(1)) / TILE_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    parts = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tiles = (banded.join(crowds, ["cluster", "band"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "set_id", F.xxhash64("cluster", "band", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("tile")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("tile", "ascending"), ("set_id", "ascending")])
        sets_ = list(shingle_sets(*utf8(table["text"].combine_chunks()), words))
        tile, ids = table["tile"].to_numpy(), table["set_id"].to_numpy()
        starts = np.flatnonzero(np.diff(tile, prepend=~tile[:1]))
        roots = [ids[a:b][link_sets(sets_[a:b], percent)]
                 for a, b in zip(starts, np.append(starts[1:], len(tile)), strict=True)]
        root = np.concatenate(roots)
        return pa.table({"src": root[root != ids], "dst": ids[root != ids]})

    links = component_links(
        texts.join(tiles, "id").select("text", "set_id", "tile", F.pmod("tile", F.lit(parts)).alias("part"))
        .groupBy("part").applyInArrow(compare, "src long, dst long"))
    grouped = sets.join(links.withColumnRenamed("v", "set_id"), "set_id", "left").select(
        "set_id", "id", F.coalesce("component", "set_id").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_id", "component_id")
    return (rows.join(named, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their runs of four words."""
    return shingle_components(spark.read.parquet(f"{root}/documents.parquet"), words=4, percent=85)
