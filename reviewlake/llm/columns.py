"""Arrow batches in and out of Spark: result columns beside a DataFrame's own."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def position(df: DataFrame, column: str) -> int:
    """Index of ``column`` (the first one of that name, case ignored)."""
    return [name.lower() for name in df.columns].index(column.lower())


def append_columns(df: DataFrame, column: str, fields: list[StructField],
                   make: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with ``fields`` computed from ``column``, one Arrow batch at a
    time.  Every other column is kept; one that has a result's name is
    replaced by the result."""
    source = position(df, column)
    new = {field.name.lower() for field in fields}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in new]
    schema = StructType([df.schema[i] for i in kept] + fields)
    names = schema.names

    def run(batches):
        for batch in batches:
            made = make(batch.column(source))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + made, names=names)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offset of each
    row's text in them (one more than there are rows).  A null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
