"""Flat token files: documents end to end, each closed by an end-of-document
id, with no index; and counting their tokens by a scan for that id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from reviewlake.llm.columns import append_columns

END_OF_DOCUMENT = 2
BLOCK_TOKENS = 1 << 20
TOKEN = np.dtype("<u2")


SEPARATOR = END_OF_DOCUMENT.to_bytes(TOKEN.itemsize, "little").decode()


def packed_tokens(ids: pa.Array) -> pa.Array:
    """Each list of ids as one binary value, in the form that token files have."""
    tokens = ids.flatten().to_numpy(zero_copy_only=False).astype(TOKEN)
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]) * TOKEN.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(tokens)]
                                 ).cast(pa.binary())


def write_token_files(documents: DataFrame, path: str, ids: str = "ids", id_column: str | None = None,
                      compression: str = "none") -> None:
    """Writes each row's ``ids`` (below 65,536, none of them the
    end-of-document id) and that id, as little-endian 16-bit numbers.  Null
    ids are those of an empty document.  Ids that are ``packed_tokens``
    already are written as they are.  ``compression`` is one of Spark's text
    writer.

    With an ``id_column`` of whole numbers the token files are in the folder
    ``kind=tokens``, and each has a file of the same name in ``kind=names``
    that lists its documents' ids in order, for ``count_named_documents``."""
    # The text writer copies bytes as they are, and its line separator is the
    # end-of-document id.
    name = F.lit(None) if id_column is None else F.col(id_column)
    lines = documents.select(F.col(ids).alias("tokens"), name.cast("string").alias("__name"))
    if not isinstance(lines.schema["tokens"].dataType, BinaryType):
        lines = append_columns(lines, "tokens", [StructField("tokens", BinaryType())],
                               lambda column: [packed_tokens(column)])
    lines = lines.withColumn("tokens", F.col("tokens").cast("string"))
    if id_column is None:
        lines.select("tokens").write.option("lineSep", SEPARATOR).text(path, compression=compression)
        return
    # One task writes both files, so they agree also when it is repeated.
    (lines.withColumn("row", F.monotonically_increasing_id())
     .select("row", F.explode(F.create_map(F.lit("tokens"), "tokens", F.lit("names"), "__name")).alias("kind", "value"))
     .sortWithinPartitions("kind", "row").select("kind", "value")
     .write.partitionBy("kind").option("lineSep", SEPARATOR).text(path, compression=compression))


def count_document_tokens(files: DataFrame, end_of_document: int = END_OF_DOCUMENT,
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of every document in flat token files, read as Spark's
    ``binaryFile`` does (``path``, ``content``).

    One row per document: ``path``, ``document`` (from 0 in its file),
    ``start`` (its first token's position) and ``tokens``, the
    end-of-document id not counted.  Tokens after the last such id are a
    document too; an empty file has none.

    Each block is searched for the id on its own and gives the lengths of the
    documents that end in it.  A running sum over the blocks' ends numbers
    them, and one over the tokens that blocks leave open completes the
    document that runs across."""
    blocks = StructType([StructField("path", StringType()), StructField("block", LongType()),
                         StructField("ends", ArrayType(LongType()))])

    def scan(batches):
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                tokens = np.frombuffer(content.as_buffer(), TOKEN)
                for at in range(0, len(tokens), block_tokens):
                    block = tokens[at:at + block_tokens]
                    ends = at + np.flatnonzero(block == end_of_document)
                    if at + len(block) == len(tokens) and tokens[-1] != end_of_document:
                        ends = np.append(ends, len(tokens))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), pa.array([at // block_tokens], pa.int64()),
                         pa.array([ends], pa.list_(pa.int64()))], names=blocks.names)

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = files.select("path", "content").mapInArrow(scan, blocks).select(
        "path", "ends", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)).alias("open"))
    return (stitched.select("path", "documents", "open", "ends", F.posexplode("ends").alias("i", "end"))
            .withColumn("start", F.coalesce(F.get("ends", F.col("i") - 1) + 1, "open"))
            .select("path", (F.col("documents") + F.col("i")).alias("document"), "start",
                    (F.col("end") - F.col("start")).alias("tokens")))


def count_named_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``count_document_tokens`` of the files that ``write_token_files`` wrote
    to ``path`` with an id column, and each document's id."""
    def files(kind: str) -> DataFrame:
        # Like ``binaryFile``, but compressed files come unpacked.
        whole = spark.read.text(f"{path}/kind={kind}", wholetext=True, pathGlobFilter="part-*")
        return whole.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("content"))

    file = F.substring_index("path", "/", -1).alias("file")
    listed = F.split(F.col("content").cast("string"), SEPARATOR)  # empty after the last separator
    names = (files("names").select(file, F.posexplode(F.slice(listed, F.lit(1), F.size(listed) - 1)))
             .select("file", F.col("pos").cast("long").alias("document"),
                     F.expr("try_cast(col AS bigint)").alias(id_column)))
    counts = count_document_tokens(files("tokens")).select("*", file)
    return counts.join(names, ["file", "document"]).select(id_column, "path", "document", "start", "tokens")
