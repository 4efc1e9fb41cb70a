"""Numbering and running totals cut into slices agree with a single-machine
computation, whatever other columns the rows carry and however many
partitions they are dealt to."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlake.operators.sequence import running_sum, sequence_number


def brute_seq(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r[:3])
    out = {}
    for items in groups.values():
        for i, r in enumerate(sorted(items), 1):
            out.setdefault(r, []).append(i)
    return out


@pytest.mark.parametrize("partitions", [4, 16, 200])
def test_large_group_with_other_columns(spark, partitions):
    rng = random.Random(7)
    rows = [("hot", rng.randint(1, 300), rng.randint(0, 99), f"text {i}") for i in range(50_000)]
    rows += [(f"g{i}", rng.randint(1, 3), rng.randint(0, 5), None) for i in range(2000)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "g string, page int, pos int, extra string").repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        numbered = sequence_number(df, ["g"], F.col("page"), ["pos"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = {}
    for r in numbered:
        got.setdefault((r["g"], r["page"], r["pos"]), []).append(r["seq"])
    assert {k: sorted(v) for k, v in got.items()} == brute_seq(rows)
    assert sum(r["extra"] is not None for r in numbered) == 50_050


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 50)), min_size=1, max_size=60),
       st.integers(1, 20))
def test_running_sum_matches_cumulative_sum(spark, rows, width):
    keyed = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "g string, k int, v int")
    got = {(r["g"], r["k"]): r["running"]
           for r in running_sum(df, ["g"], F.floor(F.col("k") / width), ["k"], "v").collect()}
    want, totals = {}, {}
    for g, k, v in keyed:
        totals[g] = totals.get(g, 0) + v
        want[(g, k)] = totals[g]
    assert got == want
