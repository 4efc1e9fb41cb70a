"""Packing documents into training sequences of equal attention cost."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reviewlake.llm.columns import position
from reviewlake.llm.word_tokens import tokenizer_path, word_tokens

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
# Sequences that are filled side by side; bounds a task's memory.
POOL_SEQUENCES = 512
# Cost of a piece of n tokens: n for the layers that work token by token and
# n * n / QUADRATIC for attention among its own tokens.
QUADRATIC = 2048


def attention_cost(tokens: int) -> float:
    return tokens + tokens * tokens / QUADRATIC


class Packer:
    """Packs the documents of one task.  Pieces are (document number, start,
    end); ``sequences`` yields finished lists of them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pieces: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, document: int, length: int) -> list[list[tuple[int, int, int]]]:
        """Takes a document; returns the sequences that it fills alone."""
        whole = length - length % self.capacity
        if whole < length:
            self.pieces.append((document, whole, length))
            self.tokens += length - whole
        return [[(document, at, at + self.capacity)] for at in range(0, whole, self.capacity)]

    def balance(self, sizes: list[int]) -> list[list[tuple[int, int, int]]]:
        """Fills sequences of ``sizes`` tokens, no more in all than there are:
        the longest piece first, each into the cheapest sequence with room,
        cut where it is longer than that room.  What is left stays."""
        filled: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
        room = list(sizes)
        cheapest = [(0.0, i) for i in range(len(sizes))]
        left = []
        for document, start, end in sorted(self.pieces, key=lambda p: (p[1] - p[2], p)):
            while start < end and cheapest:
                cost, i = cheapest[0]
                cut = min(end, start + room[i])
                filled[i].append((document, start, cut))
                room[i] -= cut - start
                if room[i]:
                    heapq.heapreplace(cheapest, (cost + attention_cost(cut - start), i))
                else:
                    heapq.heappop(cheapest)
                start = cut
            if start < end:
                left.append((document, start, end))
        self.pieces, self.tokens = left, self.tokens - sum(sizes)
        return filled

    def pool(self) -> list[list[tuple[int, int, int]]]:
        """As many full sequences as the waiting pieces give."""
        return self.balance([self.capacity] * (self.tokens // self.capacity))

    def rest(self) -> list[list[tuple[int, int, int]]]:
        """The last pieces, in sequences whose lengths are powers of two."""
        return [*self.pool(), *self.balance([1 << b for b in reversed(range(self.tokens.bit_length()))
                                             if self.tokens >> b & 1])]


def pack_documents(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                   tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenizes every text, ends it with ``END_OF_DOCUMENT`` and packs all
    ids into sequences of ``capacity`` tokens.

    One row per piece: the id column, ``start`` (ids of the document before
    the piece), ``length``, ``ids`` (four little-endian bytes each),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is one end-of-document id; repeated rows are packed each.

    Each task packs the rows of its own partition, so nothing is shuffled and
    a task that runs again gives the same sequences.  A task's last tokens go
    into sequences whose lengths are powers of two, which need no padding."""
    with open(tokenizer or tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    source, key = position(df, text), position(df, id_column)
    id_field = df.schema[key]
    schema = StructType([id_field] + [
        StructField(name, BinaryType() if name == "ids" else LongType(), False)
        for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")])

    def run(batches):
        words, packer = word_tokens(definition), Packer(capacity)
        # Id, number of tokens, and the ids that wait, with the position of their first one.
        documents: dict[int, tuple[object, int, bytes, int]] = {}
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        number, sequence = 0, TaskContext.get().partitionId() << 33
        key_type = None

        def rows(sequences):
            nonlocal sequence
            columns: list[list] = [[] for _ in schema]
            for pieces in sequences:
                offset = 0
                for document, start, stop in pieces:
                    doc_id, tokens, ids, first = documents[document]
                    values = (doc_id, start, stop - start, ids[4 * (start - first):4 * (stop - first)], tokens,
                              sequence, offset)
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                    offset += stop - start
                sequence += 1
            kinds = [key_type] + [pa.binary() if f.name == "ids" else pa.int64() for f in schema[1:]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=schema.names)

        try:
            for batch in batches:
                key_type = batch.column(key).type
                for doc_id, ids in zip(batch.column(key), words.encode_all(batch.column(source)), strict=True):
                    ids += end
                    tokens = len(ids) // 4
                    documents[number] = (doc_id.as_py(), tokens, ids, 0)
                    if full := packer.add(number, tokens):
                        for at in range(0, len(full), POOL_SEQUENCES):
                            yield rows(full[at:at + POOL_SEQUENCES])
                        whole = len(full) * capacity  # only the rest of a long text waits
                        documents[number] = (doc_id.as_py(), tokens, ids[4 * whole:], whole)
                    number += 1
                    if packer.tokens >= POOL_SEQUENCES * capacity:
                        yield rows(packer.pool())
                        documents = {p[0]: documents[p[0]] for p in packer.pieces}
            if key_type is not None:
                yield rows(packer.rest())
        finally:
            words.forget()

    return df.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences, each piece's ids as a checksum."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
