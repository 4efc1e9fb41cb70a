"""Passages of benchmark items in a corpus, found by winnowing.

Of the word runs in every window, the one with the least hash is the window's
fingerprint.  Two equal windows have the same fingerprint, whatever surrounds
them, so every shared window shows up among the fingerprints that documents and
items share; each hit is then extended to the whole window around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import new_output_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW_WORDS = 10
RUN_WORDS = 5
# The bitmap that rules out most runs of a document before any join: this many
# whole numbers of 64 bits, however large the benchmark is.
BITMAP_LONGS = 1 << 13


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: letters and digits, A-Z as a-z.  Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.transform(F.array_remove(F.split(lowered, SEPARATORS), ""), lambda w: F.xxhash64(w))


def _runs(hashes: Column, length: int) -> Column:
    """A hash for each run of ``length`` words; the last ones are cut short."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, length))))


def _window(runs: Column, at: Column) -> Column:
    """The window that starts at word ``at``: its fingerprint and its own hash."""
    inside = [F.get(runs, at + j) for j in range(WINDOW_WORDS - RUN_WORDS + 1)]
    return F.struct(at.cast("int").alias("at"), F.lit(WINDOW_WORDS).alias("length"),
                    F.least(*inside).alias("fingerprint"),
                    F.xxhash64(inside[0], inside[-1]).alias("window"))


def _short_window(run: Column, at: Column, length: int) -> Column:
    return F.struct(at.cast("int").alias("at"), F.lit(length).alias("length"), run.alias("fingerprint"),
                    run.alias("window"))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of all items (``length``, ``fingerprint``,
    ``window``), each with the ids of the items that hold it, as strings."""
    last = F.size("hashes") - WINDOW_WORDS
    whole = F.array(*(_short_window(F.xxhash64(*(F.get("hashes", F.lit(j)) for j in range(n))), F.lit(0), n)
                      for n in range(1, WINDOW_WORDS)))
    windows = (F.when(last >= 0, _named(_runs(F.col("hashes"), RUN_WORDS), lambda runs: F.transform(
                   F.sequence(F.lit(0), last), lambda at: _window(runs, at))))
               .when(F.size("hashes") > 0, F.slice(whole, F.size("hashes"), 1)))
    return (items.select(F.col(item_id).cast("string").alias("item"), word_hashes(F.col(text)).alias("hashes"))
            .select("item", F.explode(windows).alias("w"))
            .groupBy("w.length", "w.fingerprint", "w.window").agg(F.collect_set("item").alias("items")))


def _bitmap(fingerprints: DataFrame) -> Column:
    """A constant array whose bits tell which fingerprints may exist."""
    rows = (fingerprints.groupBy(F.pmod("fingerprint", F.lit(BITMAP_LONGS)).cast("int").alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(fingerprint, 58) as int))")).alias("bits"))
            .collect())
    longs = [0] * BITMAP_LONGS
    for row in rows:
        longs[row["at"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, longs))), ",").cast("array<long>")  # folded to a constant


def _possible(bitmap: Column, runs: Column, until: Column) -> Column:
    """Positions up to ``until`` whose run may be a fingerprint of an item."""
    return F.filter(F.sequence(F.lit(0), until), lambda i: F.getbit(
        F.get(bitmap, F.pmod(F.get(runs, i), F.lit(BITMAP_LONGS)).cast("int")),
        F.shiftrightunsigned(F.get(runs, i), 58).cast("int")) == 1)


def _short_hits(hashes: Column, bitmap: Column, length: int) -> Column:
    """Runs of ``length`` words that may be a whole item."""
    return _named(_runs(hashes, length), lambda runs: F.transform(
        _possible(bitmap, runs, F.size(hashes) - length), lambda i: _short_window(F.get(runs, i), i, length)))


def _hits(hashes: Column, bitmap: Column, short_lengths: list[int]) -> Column:
    """A document's windows whose fingerprint an item may have."""
    last = F.size(hashes) - WINDOW_WORDS

    def around(runs: Column) -> Column:
        # A run is the fingerprint of those windows around it in which it is least.
        return F.flatten(F.transform(
            _possible(bitmap, runs, last + WINDOW_WORDS - RUN_WORDS),
            lambda i: F.filter(
                F.transform(F.sequence(F.greatest(i - (WINDOW_WORDS - RUN_WORDS), F.lit(0)), F.least(i, last)),
                            lambda at: _window(runs, at)),
                lambda w: w["fingerprint"] == F.get(runs, i))))

    found = [F.when(last >= 0, _named(_runs(hashes, RUN_WORDS), around))]
    for n in short_lengths:
        found.append(F.when(F.size(hashes) >= n, _short_hits(hashes, bitmap, n)))
    empty = F.array().cast("array<struct<at:int,length:int,fingerprint:bigint,window:bigint>>")
    return F.concat(*(F.coalesce(f, empty) for f in found))


def benchmark_hits(df: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every row of ``df`` its id, ``n_words``, ``n_hit`` (words inside a
    window of ten words that an item also has) and ``items`` (the ids of those
    items as strings, sorted).

    An item of fewer than ten words is one window.  Texts are compared word by
    word: letters and digits, A-Z as a-z.  A null or empty text has no words and
    no hits, and an item without words hits nothing.  Repeated rows each get
    their own result, repeated items count once, and an item without an id marks
    words but is not listed.  Without documents the result is empty; other
    columns are ignored."""
    spark = df.sparkSession
    path = new_output_dir(spark, "item-windows")
    item_windows(items, item_id, item_text).write.parquet(path)
    wanted = spark.read.parquet(path)
    lengths = sorted(r[0] for r in wanted.select("length").distinct().collect() if r[0] < WINDOW_WORDS)
    bitmap = _bitmap(wanted)

    path = new_output_dir(spark, "window-hits")
    both = _named(word_hashes(F.col(text)), lambda hashes: F.struct(
        F.size(hashes).cast("long").alias("n_words"), _hits(hashes, bitmap, lengths).alias("hits")))
    (df.select(F.col(id_column), both.alias("found")).select(id_column, "found.*")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    shared = (rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
              .join(wanted, ["length", "fingerprint", "window"])
              .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("at", "length"))).alias("spans"),
                                  F.collect_set("items").alias("items")))
    # Spans may overlap: each adds the words that lie beyond those before it.
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, x: F.struct(
        F.greatest(s["end"], x["at"] + x["length"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(s["end"], x["at"]))).alias("n")),
        lambda s: s["n"].cast("long"))
    hit = shared.select("row", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return (rows.select(id_column, "n_words", "row").join(hit, "row", "left")
            .select(id_column, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold ten or more words in a row of a benchmark item."""
    found = benchmark_hits(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
