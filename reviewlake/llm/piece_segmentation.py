"""Piece segmentation of texts: the vocabulary pieces of highest total score.

The best segmentation is a path over the characters of a text, found by
max-plus dynamic programming.  A giant text is cut into chunks.  Each chunk's
transfer matrix holds the best score from every way to enter it (the offset at
which its first piece starts) to every way to enter the next one.  Matrices
combine associatively, so a scan over them gives the scores with which every
chunk is entered, and then every chunk traces its own part of the path."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from reviewlake.llm.columns import append_columns
from reviewlake.llm.token_files import packed_tokens
from reviewlake.llm.word_tokens import tokenizer_path
from reviewlake.session import new_output_dir

SPACE = "▁"
CHUNK_CHARS = 1 << 15
# Chunks of long texts for each task.
CHUNKS_TOGETHER = 8
# A kept word takes about 250 bytes.
CACHED_WORDS = 500_000
SHORT_WORD = 32
# Characters of texts that are encoded together.
TOGETHER_CHARS = 1 << 21
# Words whose paths are found side by side; bounds the memory that takes.
TOGETHER_WORDS = 1 << 14
NEVER = -(1 << 60)

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
_CUT = re.compile(f"[^{SPACE}](?={SPACE})")


def _hash(text: str) -> int:
    value = 0
    for letter in text:
        value = (value + ord(letter) + 1) * int(_SPREAD) % (1 << 64)
    return value


def _split_words(text: str) -> list[str]:
    """Words with the spaces before them, and line breaks."""
    if text.startswith(" ") or "  " in text or "\n " in text or SPACE in text:
        return _WORD.findall(SPACE + text.replace(" ", SPACE))
    # Single spaces only, so plain splitting does, which is several times faster.
    words = (SPACE + text).replace(" ", f" {SPACE}").replace("\n", " \n ").split(" ")
    return [word for word in words if word] if "\n" in text else words


class Vocabulary:
    """Pieces of a SentencePiece model with whole-number scores.

    Pieces score as in the model.  Runs of spaces, which the model marks as
    unscored, take its lowest score, and a character without a piece is
    written as its UTF-8 bytes at a score below any piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        numbers = range(pieces.get_piece_size())
        self.text = [pieces.id_to_piece(i) for i in numbers]
        self.byte = {int(self.text[i][1:-1], 16): i for i in numbers if pieces.is_byte(i)}
        plain = [i for i in numbers if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        lowest = int(min(s for i in plain if (s := pieces.get_score(i)) > -1e8))
        self.pieces = {self.text[i]: (i, max(lowest, int(pieces.get_score(i)))) for i in plain}
        self.unknown = lowest - 10
        self.longest = max(map(len, self.pieces))
        self.raw = [text.encode() for text in self.text]
        for byte, i in self.byte.items():
            self.raw[i] = bytes([byte])
        self._words: dict[str, bytes] = {}
        # Hashes of all beginnings of pieces, with the score of those that are
        # pieces themselves; characters that are pieces.
        known = {text[:n]: (0, NEVER) for text in self.pieces for n in range(1, len(text))} | self.pieces
        hashes = {_hash(text): found for text, found in known.items()}
        self._prefixes = np.array(sorted(hashes), np.uint64)
        self._prefix_ids, self._prefix_scores = np.array([hashes[h] for h in sorted(hashes)]).T
        self._letters = frozenset(text for text in self.pieces if len(text) == 1)

    def forward(self, text: str, entry: Iterable[int]) -> tuple[list[int], list[int]]:
        """Best score of every prefix of ``text`` and where its last piece
        starts (-1: nowhere).  ``entry`` scores the first offsets; of equal
        scores the longest last piece wins."""
        best, start = [NEVER] * (len(text) + 1), [-1] * (len(text) + 1)
        best[:len(entry := list(entry))] = entry
        get, longest, unknown = self.pieces.get, self.longest, self.unknown
        for at in range(len(text)):
            base = best[at]
            if base <= NEVER // 2:
                continue
            for end in range(at + 1, min(at + longest, len(text)) + 1):
                known = get(text[at:end])
                score = base + (known[1] if known else unknown if end == at + 1 else NEVER)
                if score > best[end]:
                    best[end], start[end] = score, at
        return best, start

    def spell(self, text: str, start: list[int], end: int) -> list[int]:
        """Ids of the pieces that lead to ``end``."""
        ids: list[int] = []
        while start[end] >= 0:
            piece = text[start[end]:end]
            known = self.pieces.get(piece)
            ids += [known[0]] if known else [self.byte[b] for b in reversed(piece.encode())]
            end = start[end]
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, 32 bits each.  No piece holds a line break, or a space after
        another character, so each word, with the spaces before it, stands
        alone; the ids of words are kept for later texts, until ``forget``."""
        words = [_split_words(text) if text else [] for text in texts]
        distinct = set().union(*words)
        if len(self._words) + len(distinct) > CACHED_WORDS:
            self._words = {}
        self._learn([word for word in distinct if word not in self._words])
        return [b"".join(map(self._words.__getitem__, found)) for found in words]

    def forget(self) -> None:
        """Frees the memory of the kept words."""
        self._words = {}

    def _learn(self, words: list[str]) -> None:
        """Keeps the ids of ``words``."""
        short = []
        for word in words:
            if len(word) <= SHORT_WORD and self._letters.issuperset(word):
                short.append(word)
            else:
                self._words[word] = array("i", self.spell(word, self.forward(word, [0])[1], len(word))).tobytes()
        short.sort(key=len)
        for at in range(0, len(short), TOGETHER_WORDS):
            self._learn_short(short[at:at + TOGETHER_WORDS])

    def _learn_short(self, short: list[str]) -> None:
        """``forward`` and ``spell`` for many short words side by side."""
        lengths = np.array([len(word) for word in short])
        width = int(lengths.max())
        letters = np.array(short, f"<U{width}").view(np.uint32).reshape(len(short), width).astype(np.uint64)
        best = np.full((len(short), width + 1), NEVER, np.int64)
        start, piece = np.zeros((2, len(short), width + 1), np.int32)
        best[:, 0] = 0
        for at in range(width):
            rows = np.flatnonzero(lengths > at)
            hashes = np.zeros(len(rows), np.uint64)
            for end in range(at + 1, width + 1):
                long_enough = lengths[rows] >= end
                rows = rows[long_enough]
                hashes = (hashes[long_enough] + letters[rows, end - 1] + np.uint64(1)) * _SPREAD
                found = np.minimum(np.searchsorted(self._prefixes, hashes), len(self._prefixes) - 1)
                known = self._prefixes[found] == hashes
                rows, hashes, found = rows[known], hashes[known], found[known]
                if not len(rows):
                    break
                score = best[rows, at] + self._prefix_scores[found]
                better = score > best[rows, end]
                chosen = rows[better]
                best[chosen, end], start[chosen, end] = score[better], at
                piece[chosen, end] = self._prefix_ids[found[better]]
        piece, start = piece.tolist(), start.tolist()
        for word, ids, before in zip(short, piece, start, strict=True):
            end, found = len(word), []
            while end:
                found.append(ids[end])
                end = before[end]
            self._words[word] = array("i", found[::-1]).tobytes()

    def decode(self, ids: Iterable[int], first: bool = True) -> str:
        """The text of ``ids``; the ``first`` of a text start with a space that
        isn't its own."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        text = raw.decode("utf-8", "replace").replace(SPACE, " ")
        return text.removeprefix(" ") if first else text


@lru_cache(maxsize=1)
def shared_vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of this process.  A worker goes on to other tasks, so
    each task has to ``forget`` its words."""
    return Vocabulary(model)


def transfer(vocabulary: Vocabulary, text: str, length: int) -> np.ndarray:
    """Transfer matrix of a chunk: the best score from each offset at which it
    may be entered to each offset, counted from ``length``, at which its
    successor is.  ``text`` reaches past ``length`` by the longest piece."""
    states = vocabulary.longest
    # Past the first word start after all entries, every path is the same.
    cut = next((m.start() + 1 for m in _CUT.finditer(text, states, length)), None)
    matrix = np.full((states, states), NEVER, np.int64)
    tail = None
    for entry in range(min(states, len(text) + 1)):
        if cut is None:
            best, _ = vocabulary.forward(text[entry:], [0])
            out = best[max(0, length - entry):][:states]
            matrix[entry, max(0, entry - length):][:len(out)] = out
        else:
            head = vocabulary.forward(text[entry:cut], [0])[0][-1]
            tail = tail or vocabulary.forward(text[cut:], [0])[0][length - cut:][:states]
            matrix[entry, :len(tail)] = np.array(tail) + head
    return np.maximum(matrix, NEVER)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Transfer matrix (or entry scores) of two neighbours: a max-plus product."""
    return np.maximum((first[..., :, None] + second).max(axis=-2), NEVER)


def _entries(table: pa.Table) -> pa.Table:
    """Scores with which each chunk of one text is entered."""
    table = table.sort_by("chunk")
    states = int(len(table["matrix"][0].as_py()) ** 0.5)
    scores, found = np.array([0] + [NEVER] * (states - 1)), []
    for matrix in table["matrix"]:
        found.append(scores.tolist())
        scores = combine(scores, matrix.values.to_numpy().reshape(states, states))
    return pa.table({"row": table["row"], "chunk": table["chunk"], "entry": pa.array(found, pa.list_(pa.int64()))})


def _exits(table: pa.Table) -> pa.Table:
    """Where the path leaves each chunk of one text, from the last to the first."""
    table = table.sort_by([("chunk", "descending")])
    leave, found = 0, []
    for back in table["back"]:
        found.append(leave)
        leave = back[leave].as_py()
    return pa.table({"row": table["row"], "chunk": table["chunk"], "leave": pa.array(found, pa.int64())})


def _mapped(df: DataFrame, added: str, make) -> DataFrame:
    """``row``, ``chunk`` and a list of numbers that ``make`` finds for each row."""
    schema = StructType([StructField("row", LongType()), StructField("chunk", LongType()),
                         StructField(added, ArrayType(LongType()))])

    def run(batches):
        for batch in batches:
            values = pa.array([make(row) for row in batch.to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "chunk": batch["chunk"], schema.names[2]: values})

    return df.mapInArrow(run, schema)


def _segment_giants(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """Ids of the chunks of texts (``row``, ``text``) with spaces replaced."""
    characters = texts.agg(F.sum(F.length("text"))).collect()[0][0] or 0
    # A number given here stands; left alone, so few bytes would share one task.
    tasks = 1 + characters // (CHUNKS_TOGETHER * chunk_chars)

    def spread(chunks: DataFrame) -> DataFrame:
        return chunks.repartition(tasks, "row", "chunk")

    def vocabulary() -> Vocabulary:
        return shared_vocabulary(model)

    longest = shared_vocabulary(model).longest
    last = F.greatest(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars)).cast("long")
    chunks = spread(texts.select("row", "text", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk"))
              .select("row", "chunk",
                      F.expr(f"substring(text, int(chunk * {chunk_chars} + 1), {chunk_chars + longest})").alias("text"),
                      F.least(F.lit(chunk_chars), F.length("text") - F.col("chunk") * chunk_chars)
                      .cast("int").alias("length")))

    matrices = _mapped(chunks, "matrix",
                       lambda r: transfer(vocabulary(), r["text"], r["length"]).ravel().tolist())
    entries = matrices.groupBy("row").applyInArrow(_entries, "row long, chunk long, entry array<bigint>")
    entered = spread(chunks.join(entries, ["row", "chunk"]))

    def back(r) -> list[int]:
        _, start = vocabulary().forward(r["text"], r["entry"])
        found = []
        for leave in range(longest):
            end = min(r["length"] + leave, len(r["text"]))
            while start[end] >= 0:
                end = start[end]
            found.append(end)
        return found

    exits = (_mapped(entered, "back", back)
             .groupBy("row").applyInArrow(_exits, "row long, chunk long, leave long"))

    def ids(r) -> list[int]:
        end = r["length"] + r["leave"]
        return vocabulary().spell(r["text"], vocabulary().forward(r["text"], r["entry"])[1], end)

    return _mapped(spread(entered.join(exits, ["row", "chunk"])), "ids", ids)


def _model(path: str | None) -> bytes:
    with open(path or tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_pieces(df: DataFrame, id_column: str = "doc_id", text: str = "text", model: str | None = None,
                  chunk_chars: int = CHUNK_CHARS, join_parts: bool = False, packed: bool = False) -> DataFrame:
    """The ids of every whole text: the id column, ``part`` and ``ids``.

    Texts of up to two chunks have one part.  A longer one has a part for
    each chunk, in order; together they are the ids that the text would have
    in one piece, which ``join_parts`` makes of them.  Null and empty texts
    have no ids; repeated rows are each encoded.  ``packed`` ids are one
    binary value, as token files hold them."""
    content = _model(model)
    source = df.select(F.col(id_column), F.col(text).alias("text"))
    giant = F.coalesce(F.length("text"), F.lit(0)) > 2 * chunk_chars
    schema = StructType([source.schema[0], StructField("part", LongType(), False),
                         StructField("ids", BinaryType() if packed else ArrayType(IntegerType()))])

    def run(batches):
        vocabulary = shared_vocabulary(content)
        try:
            for batch in batches:
                size = max(1, batch.num_rows * TOGETHER_CHARS // max(1, batch.column(1).nbytes))
                for at in range(0, batch.num_rows, size):
                    group = batch.slice(at, size)
                    ids = vocabulary.encode([t or "" for t in group.column(1).to_pylist()])
                    ends = np.cumsum([0, *map(len, ids)]) // 4
                    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                     pa.array(np.frombuffer(b"".join(ids), np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [group.column(0), pa.array(np.zeros(len(ids), np.int64)),
                         packed_tokens(found) if packed else found], names=schema.names)
        finally:
            vocabulary.forget()

    # Written once, so that the row numbers outlive a lost executor.
    held = new_output_dir(df.sparkSession, "giant-texts")
    (source.where(giant).withColumn("row", F.monotonically_increasing_id())
     .withColumn("text", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))).write.parquet(held))
    giants = df.sparkSession.read.parquet(held)
    parts = _segment_giants(giants.select("row", "text"), content, chunk_chars)
    if join_parts:
        in_order = F.array_sort(F.collect_list(F.struct("chunk", F.col("ids").cast("array<int>").alias("ids"))))
        parts = parts.groupBy("row").agg(F.flatten(F.transform(in_order, lambda part: part["ids"])).alias("ids"),
                                         F.lit(0).cast("long").alias("chunk"))
    long = giants.drop("text").join(parts, "row").select(id_column, F.col("chunk").alias("part"),
                                                         F.col("ids").cast("array<int>"))
    if packed:
        long = append_columns(long, "ids", [schema["ids"]], lambda ids: [packed_tokens(ids)])
    return source.where(~giant).mapInArrow(run, schema).unionByName(long)


def decode_pieces(df: DataFrame, ids: str = "ids", part: str = "part", model: str | None = None) -> DataFrame:
    """``df`` with ``text``, the characters that ``ids`` stand for; the parts of
    a text, in order, make up the whole.  A character U+2581 comes back as
    the space that it means to the vocabulary."""
    content = _model(model)
    schema = StructType([*df.schema.fields, StructField("text", StringType())])

    def run(batches):
        vocabulary = shared_vocabulary(content)
        for batch in batches:
            texts = [vocabulary.decode(i.values.to_numpy().tolist() if i.is_valid else [], first=not p.as_py())
                     for i, p in zip(batch[ids], batch[part], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return df.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as vocabulary pieces, and the text that they decode to."""
    return decode_pieces(encode_pieces(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")))
