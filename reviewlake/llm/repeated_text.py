"""Removal of long strings that a document with a smaller id already holds.

Strings are ranked by prefixes of growing length, as in the construction of a
suffix array by prefix doubling: first by half of the length that counts, then
by all of it.  Each round Spark brings equal prefixes together, and only
positions that still share theirs with another document go on.  The first
round needs no more than the anchors of a text, positions that its content
chooses and of which every string of the full length holds one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from reviewlake.llm.words import mix

STRING_BYTES = 50
GROUP_BYTES = 24 << 20

_BYTES = np.random.default_rng(20_240_608).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes that start at each position."""
    def joined(first, second, size):  # first, then second, which has size bytes
        n = min(len(first), len(second))
        return first[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + second[:n]

    power, size, found, done = _BYTES[data], 1, None, 0
    while True:
        if length & size:
            found, done = (power, size) if found is None else (joined(found, power[done:], size), done + size)
        if done == length:
            return mix(found)
        power, size = joined(power, power[size:], size), 2 * size


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` neighbours; ``width - 1`` shorter."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    rest = width - size
    return best(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that have the smallest hash among some ``width`` neighbours.
    Equal strings have their anchors at the same places."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    most = _sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return np.flatnonzero(most == hashes)


def _packed(rows: list[tuple], schema: StructType) -> pa.Table:
    kinds = {IntegerType(): pa.int32(), BinaryType(): pa.binary()}
    return pa.table({f.name: pa.array([row[i] for row in rows], kinds[f.dataType]) for i, f in enumerate(schema)})


def _dealt(keys: np.ndarray, parts: int, group: int, columns: list[np.ndarray], schema: StructType) -> pa.Table:
    """A row for each of ``parts`` that a key falls to: the part, the group
    that sends it and the columns' bytes."""
    place = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(parts + 1))
    return _packed([(i, group, *(c[order[a:b]].tobytes() for c in columns))
                    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b], schema)


def _column(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _sender(table: pa.Table, column: str, size: int) -> np.ndarray:
    """The group that sent each entry of a packed column."""
    return np.repeat(table["group"].to_numpy(), [len(b) // size for b in table[column].to_pylist()])


def _by_group(group: np.ndarray, columns: list[np.ndarray], schema: StructType) -> pa.Table:
    """A row for each group: its number and its entries of the columns."""
    order = np.argsort(group, kind="stable")
    group, columns = group[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    return _packed([(int(group[a]), *(c[a:b].tobytes() for c in columns))
                    for a, b in zip(starts, np.append(starts, len(group))[1:], strict=True)], schema)


class RepeatedStrings:
    """The steps that run in tasks, for strings of ``length`` bytes."""

    EDGE = 1 << 62  # a missing id sorts last

    def __init__(self, length: int, parts: int, id_column: int, text: int):
        self.half, self.parts, self.id, self.text = length // 2, parts, id_column, text
        self.rest = length - self.half  # bytes of a string around its anchor
        self.length = length

    def _texts(self, table: pa.Table):
        # One text at a time: a group's texts are large together.
        for doc, text in zip(table.column(self.id).to_pylist(), table.column(self.text), strict=True):
            yield self.EDGE if doc is None else doc, np.frombuffer((text.as_py() or "").encode(), np.uint8)

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        hashes = string_hashes(data, self.half)
        at = anchors(hashes, self.rest + 1)
        return at, hashes[at]

    def send_halves(self, table: pa.Table) -> pa.Table:
        """The anchors' halves of a group of texts, each once, and whether more
        than one text of the group has it."""
        found = [np.unique(self._anchors(data)[1]) for _, data in self._texts(table)]
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        group = table["__group"][0].as_py()
        return _dealt(hashes, self.parts, group, [hashes, (counts > 1).astype(np.uint8)], HALVES)

    def shared_halves(self, table: pa.Table) -> pa.Table:
        """The halves that more than one text has, for each group that has them."""
        hashes, group = _column(table, "hashes", np.uint64), _sender(table, "hashes", 8)
        order = np.argsort(hashes, kind="stable")
        hashes, group, several = hashes[order], group[order], _column(table, "several", np.uint8)[order]
        starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        sizes = np.diff(np.append(starts, len(hashes)))
        shared = np.repeat((sizes > 1) | np.maximum.reduceat(several, starts).astype(bool), sizes)
        return _by_group(group[shared], [hashes[shared]], SHARED)

    def send_strings(self, table: pa.Table, shared: pa.Table) -> pa.Table:
        """What stands around each anchor whose half is shared.  Where texts of
        the group agree in that, only the one with the smallest id sends it;
        in the others all strings around the anchor are ``found`` already."""
        wanted = np.sort(_column(shared, "hashes", np.uint64))
        if not len(wanted) or not table.num_rows:
            return _packed([], STRINGS)
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for doc, data in self._texts(table):
            at, hashes = self._anchors(data)
            near = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            at, hashes = at[wanted[near] == hashes], hashes[wanted[near] == hashes]
            if len(at):
                padded = np.pad(data, self.rest)
                around = np.arange(self.rest)
                before = padded[at[:, None] + around]
                after = padded[at[:, None] + self.rest + self.half + around]
                room = np.stack([np.minimum(at, self.rest),
                                 np.minimum(len(data) - at - self.half, self.rest)], axis=1)
                for column, values in zip(columns, (
                        hashes, np.full(len(at), doc), at.astype(np.int32), np.hstack([before, after]),
                        room.astype(np.uint8)), strict=True):
                    column.append(values)
        if not columns[0]:
            return _packed([], STRINGS)
        joined, group = [np.concatenate(c) for c in columns], table["__group"][0].as_py()
        later = self._later(joined[0], joined[1], joined[3], joined[4])
        _, docs, at, _, room = (c[later] for c in joined)
        first, last = np.uint64(self.rest) - room[:, 1].astype(np.uint64), room[:, 0].astype(np.uint64)
        found = (np.uint64(2) << last) - (np.uint64(1) << first)  # each reach that the text has room for
        joined = [c[~later] for c in joined]
        sent = _dealt(joined[0], self.parts, group, [*joined, np.empty((len(joined[0]), 0))], STRINGS)
        if not len(docs):
            return sent
        return pa.concat_tables([sent, _packed(
            [(group, group, b"", docs.tobytes(), at.tobytes(), b"", b"", found.tobytes())], STRINGS)])

    def _later(self, hashes: np.ndarray, docs: np.ndarray, around: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Whether a text with a smaller id has the same around the same half."""
        width = around.shape[1] + 2
        words = np.zeros((len(docs), -(-width // 8) * 8), np.uint8)
        words[:, :width - 2], words[:, width - 2:width] = around, room
        keys = hashes
        for word in words.view(np.uint64).T:
            keys = mix(keys * np.uint64(_BASE) + word)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        least = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(docs))))
        later = np.empty(len(docs), bool)
        later[order] = docs[order] > least
        return later

    def earlier_strings(self, table: pa.Table) -> pa.Table:
        """For each anchor the strings around it, by the bytes before it, that
        also start in a text with a smaller id."""
        known = pc.greater(pc.binary_length(table["found"]), 0)
        settled, table = table.filter(known).select(FOUND.names), table.filter(pc.invert(known))
        hashes, docs = _column(table, "hashes", np.uint64), _column(table, "docs", np.int64)
        order = np.argsort(docs, kind="stable")
        hashes, docs = hashes[order], docs[order]
        around = _column(table, "around", np.uint8).reshape(-1, 2 * self.rest)[order]
        room = _column(table, "room", np.uint8).reshape(-1, 2)[order]
        after = np.zeros((self.rest + 1, len(docs)), np.uint64)
        for i in range(self.rest):
            after[i + 1] = after[i] * np.uint64(_BASE) + _BYTES[around[:, self.rest + i]]
        before = np.zeros(len(docs), np.uint64)
        found = np.zeros(len(docs), np.uint64)
        for reach in range(self.rest + 1):  # bytes of the string before the anchor
            rows = np.flatnonzero((room[:, 0] >= reach) & (room[:, 1] >= self.rest - reach))
            if len(rows):
                keys = mix(mix(before[rows]) + after[self.rest - reach][rows]) + hashes[rows]
                by = np.argsort(keys, kind="stable")
                starts = np.flatnonzero(np.diff(keys[by], prepend=~keys[by[:1]]))
                first = np.repeat(docs[rows[by[starts]]], np.diff(np.append(starts, len(by))))
                found[rows[by[first < docs[rows[by]]]]] |= np.uint64(1 << reach)
            if reach < self.rest:
                before += _BYTES[around[:, self.rest - 1 - reach]] * np.uint64(pow(_BASE, reach, 1 << 64))
        group, at = _sender(table, "docs", 8)[order], _column(table, "positions", np.int32)[order]
        some = found > 0
        return pa.concat_tables([settled, _by_group(group[some], [docs[some], at[some], found[some]], FOUND)])

    def remove(self, table: pa.Table, earlier: pa.Table) -> pa.Table:
        """The texts with the bytes that earlier strings cover taken out."""
        docs = _column(earlier, "docs", np.int64)
        order = np.argsort(docs, kind="stable")
        docs = docs[order]
        at, found = _column(earlier, "positions", np.int32)[order], _column(earlier, "found", np.uint64)[order]
        sizes, removed, spans, kept = [], [], [], []
        for doc, data in self._texts(table):
            a, b = np.searchsorted(docs, [doc, doc + 1])
            change = np.zeros(len(data) + 1, np.int32)
            for reach in range(self.rest + 1) if a < b else ():
                starts = at[a:b][found[a:b] >> np.uint64(reach) & np.uint64(1) > 0] - reach
                np.add.at(change, starts, 1)
                np.add.at(change, starts + self.length, -1)
            covered = np.cumsum(change[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(covered.sum()))
            spans.append(int(np.count_nonzero(np.diff(covered, prepend=False) & covered)))
            kept.append(data[~covered].tobytes())
        for name, values, kind in (("n_bytes", sizes, pa.int64()), ("n_removed", removed, pa.int64()),
                                   ("n_spans", spans, pa.int64()), ("kept", kept, pa.binary())):
            table = table.append_column(name, pa.array(values, kind))
        return table.drop_columns(["__group"])


def _fields(*names: str) -> StructType:
    return StructType([StructField(n, IntegerType() if n in ("part", "group") else BinaryType()) for n in names])


HALVES = _fields("part", "group", "hashes", "several")
SHARED = _fields("group", "hashes")
STRINGS = _fields("part", "group", "hashes", "docs", "positions", "around", "room", "found")
FOUND = _fields("group", "docs", "positions", "found")
RESULTS = [StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
           StructField("n_spans", LongType()), StructField("kept", BinaryType())]


def remove_repeats(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                   length: int = STRING_BYTES) -> DataFrame:
    """``df`` with what is left of each text, as UTF-8 bytes, once every byte
    is removed that a string of ``length`` bytes covers which also starts in a
    text with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``; columns of these names are replaced.  Texts are judged as they
    came, not by what is left of others.  A null text is empty; a null id
    counts as larger than any other.  Rows that repeat an id must repeat its
    text; they keep theirs."""
    names = {f.name for f in RESULTS}
    rows = df.select(*[c for c in df.columns if c.lower() not in names])
    size = rows.agg(F.sum(F.octet_length(text))).collect()[0][0] or 0
    parts = max(8, -(-size // GROUP_BYTES))
    grouped = rows.withColumn("__group", F.pmod(F.xxhash64(id_column), F.lit(parts)).cast("int"))
    lower = [c.lower() for c in rows.columns]
    steps = RepeatedStrings(length, parts, lower.index(id_column.lower()), lower.index(text.lower()))

    def send_halves(table: pa.Table) -> pa.Table:
        return steps.send_halves(table)

    def shared_halves(table: pa.Table) -> pa.Table:
        return steps.shared_halves(table)

    def send_strings(table: pa.Table, shared: pa.Table) -> pa.Table:
        return steps.send_strings(table, shared)

    def earlier_strings(table: pa.Table) -> pa.Table:
        return steps.earlier_strings(table)

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        return steps.remove(table, earlier)

    texts = grouped.groupBy("__group")
    shared = texts.applyInArrow(send_halves, HALVES).groupBy("part").applyInArrow(shared_halves, SHARED)
    strings = texts.cogroup(shared.groupBy("group")).applyInArrow(send_strings, STRINGS)
    earlier = strings.groupBy("part").applyInArrow(earlier_strings, FOUND)
    return texts.cogroup(earlier.groupBy("group")).applyInArrow(remove, StructType([*rows.schema.fields, *RESULTS]))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing strings of 50 bytes that earlier documents hold leaves of
    every document."""
    left = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
