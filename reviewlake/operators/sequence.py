"""Row numbers and running totals within groups that may be very large.

A plain ``row_number().over(Window.partitionBy(group))`` sends a whole group
through one task.  Crawl order is defined per repository and per
organization, and one repository or organization may hold a large share of
all rows, so these helpers cut every group into slices by a column that leads
the order (a list's page, the day of an update):

1. number rows (or sum values) inside each (group, slice);
2. total each slice, and add the totals of the group's earlier slices, a
   table of one row per slice.

Slices come from the data, so every reading of the input cuts it alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE, _TOTAL, _BEFORE = "__slice", "__total", "__before"


def _with_earlier(df: DataFrame, group_cols: list[str], total: Column) -> DataFrame:
    """``df`` with the ``total`` of all earlier slices of each row's group."""
    earlier = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*group_cols, _SLICE).agg(total.alias(_TOTAL))
               .withColumn(_BEFORE, F.coalesce(F.sum(_TOTAL).over(earlier), F.lit(0))).drop(_TOTAL))
    return df.join(offsets, [*group_cols, _SLICE])


def sequence_number(df: DataFrame, group_cols: list[str], slices: Column, order_cols: list,
                    out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group, ordered
    by ``slices`` and then ``order_cols`` (column names or sort expressions).
    Rows equal on every order key get consecutive numbers in some order.
    Group columns and ``slices`` must not be null."""
    within = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    sliced = _with_earlier(df.withColumn(_SLICE, slices), group_cols, F.count(F.lit(1)))
    return (sliced.withColumn(out, (F.col(_BEFORE) + F.row_number().over(within)).cast("bigint"))
            .select(*df.columns, out))


def running_sum(df: DataFrame, group_cols: list[str], slices: Column, order_cols: list, value: str,
                out: str = "running") -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all rows before it
    in its group, in the order of ``sequence_number``."""
    within = (Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sliced = _with_earlier(df.withColumn(_SLICE, slices), group_cols, F.sum(value))
    return (sliced.withColumn(out, (F.col(_BEFORE) + F.sum(value).over(within)).cast("bigint"))
            .select(*df.columns, out))
