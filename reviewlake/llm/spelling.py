"""Spelling variants: words that differ by one letter from a far more frequent
word.

Two disjoint bigrams of a word are its pivots.  One changed, added or missing
letter can't touch both, so a near word still has one of them, with all that
lies on the far side of the edit.  Bigrams are ordered from rare to frequent; of two near words,
the one whose three first bigrams end earlier in that order has a pivot among
the first bigrams of the other.  Only those few, rare bigrams are joined."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import new_output_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form is at least this many times as frequent as its variant.
TIMES = 5
# One in so many words of the corpus loses a letter.
MISSPELT = 199
# Bigram counts are kept for this many hashes, whatever the alphabet.
BINS = 1 << 14


def _bins(words: Column) -> Column:
    """The bin of each bigram of a word."""
    return F.transform(F.sequence(F.lit(1), F.length(words) - 1),
                       lambda i: F.pmod(F.hash(F.substr(words, i, F.lit(2))), F.lit(BINS)))


def _pivots(places: list[int], weights: list[int]) -> tuple[int, int]:
    """The two disjoint bigrams of least total weight, by dynamic programming
    over ``places`` in ascending order."""
    best, chosen = None, (places[0], places[-1])
    single, done = None, 0  # the lightest bigram that ends before the current one
    for i, place in enumerate(places):
        while places[done] <= place - 2:
            if single is None or weights[done] < weights[single]:
                single = done
            done += 1
        if single is not None and (best is None or weights[single] + weights[i] < best):
            best, chosen = weights[single] + weights[i], (places[single], place)
    return chosen


def _signatures(words: DataFrame) -> DataFrame:
    """For each word its first bigrams (by ``place``) in the order from
    rare to frequent, whether each is a pivot, and the letters it has as bits
    (``alphabet``)."""
    counts = words.select(F.explode(_bins(F.col("word"))).alias("bin")).groupBy("bin").count().collect()
    frequency = np.zeros(BINS, np.int64)
    for bin_, count in counts:
        frequency[bin_] = count

    def sign(batches):
        for batch in batches:
            found = []
            for word, bins in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams = [word[i:i + 2] for i in range(len(word) - 1)]
                order = [(int(frequency[b]), g) for b, g in zip(bins, grams, strict=True)]
                # Every place of the last bigram counts, so that equal ones don't hide a partner.
                last = sorted(order)[2]
                places = [i for i, rank in enumerate(order) if rank <= last]
                pivots = _pivots(places, [order[i][0] for i in places])
                alphabet = sum(1 << bit for bit in {ord(letter) % 63 for letter in word})
                found += [(word, i, len(word), i in pivots, alphabet) for i in places]
            columns = zip(*found, strict=True) if found else [[]] * 5
            types = (pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["word", "place", "letters", "pivot", "alphabet"])

    return words.select("word", _bins(F.col("word"))).mapInArrow(
        sign, "word string, place int, letters int, pivot boolean, alphabet long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``), in both directions, of different words in the
    column ``word`` that differ by exactly one added, missing or other letter.

    Words need four letters or more; shorter ones and nulls have no partner.
    Repeated words count once."""
    path = new_output_dir(words.sparkSession, "bigrams")
    _signatures(words.select("word").where(F.length("word") >= 4).distinct()).write.parquet(path)
    first = words.sparkSession.read.parquet(path)
    # The edit lies on one side of a pivot that survives, so the pivot and all on
    # its other side are equal, at the same distance from that end of the word.
    sides = F.array(
        F.struct(F.lit("left").alias("side"), F.substr("word", F.lit(1), F.col("place") + 2).alias("part")),
        F.struct(F.lit("right").alias("side"), F.substr("word", F.col("place") + 1).alias("part")))
    parts = first.select("word", "letters", "pivot", "alphabet", F.inline(sides))
    pivots = parts.where("pivot").select(F.col("word").alias("near"), F.col("alphabet").alias("other"), "side", "part", F.explode(
        F.array(F.col("letters") - 1, F.col("letters"), F.col("letters") + 1)).alias("letters"))
    # One edit changes two bits at most, which is quicker to see than the edit.
    alike = F.bit_count(F.col("alphabet").bitwiseXOR(F.col("other"))) <= 2
    pairs = (parts.join(pivots, ["part", "side", "letters"])
             .where(alike & (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "near"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """For each ``word`` the last word (``root``) on the way from form to form.
    The way to go doubles in every round."""
    spark, left = forms.sparkSession, None
    state = forms.select("word", F.col("form").alias("root"))
    while left != 0:
        path = new_output_dir(spark, "word-roots")
        state.write.parquet(path)
        known = spark.read.parquet(path)
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        left = known.join(ahead, "root", "left_semi").limit(1).count()
        state = known.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return known


def spelling_forms(words: DataFrame, times: int = TIMES) -> DataFrame:
    """For each row of ``words`` (``word``, ``n``: how often it occurs, one row
    for a word) its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the most frequent word (ties: the first in code-point order)
    that differs by one letter, if it is at least ``times`` as frequent; else it
    is null.  The root is where going from form to form ends, the word itself if
    it has no form.  Without words the result is empty."""
    path = new_output_dir(words.sparkSession, "word-counts")
    words.select("word", "n").write.parquet(path)
    counted = words.sparkSession.read.parquet(path)
    best = (near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")))
    path = new_output_dir(words.sparkSession, "word-forms")
    fits = -F.col("best.less") >= times * F.col("n")
    (counted.join(best, "word", "left")
     .select("word", F.when(fits, F.col("best.near")).alias("form"), "n",
             F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(fits, -F.col("best.less")).alias("form_n"))
     .write.parquet(path))
    forms = words.sparkSession.read.parquet(path)
    return (forms.join(_roots(forms.where(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def misspelt(word: Column, key: Column) -> Column:
    """``word`` less one letter for one in ``MISSPELT`` pairs of ``key`` and
    word, always the same ones: slips whose right spelling is known."""
    draw = F.crc32(F.concat(key.cast("string"), F.lit(":"), word).cast("binary"))
    at = (draw % F.length(word)).cast("int")
    return F.when(draw % MISSPELT == 0, F.concat(F.substr(word, F.lit(1), at), F.substr(word, at + 2))).otherwise(word)


def word_counts(df: DataFrame, text: str = "text", slips: str | None = None) -> DataFrame:
    """How often each word (letters, A-Z as a-z) of ``MIN_LETTERS`` or more occurs in all
    texts, if ``MIN_COUNT`` times or more: ``word``, ``n``.  With ``slips``, a
    column of keys, some words are ``misspelt``.  A null text has no words."""
    lowered = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    # A shorter word stays too short when it loses a letter.
    long_enough = F.filter(F.split(lowered, NO_LETTERS), lambda w: F.length(w) >= MIN_LETTERS)
    words = df.select(*([F.col(slips).alias("key")] if slips else []), F.explode(long_enough).alias("word"))
    if slips:
        words = words.select(misspelt(F.col("word"), F.col("key")).alias("word")).where(F.length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(word_counts(spark.read.parquet(f"{root}/documents.parquet"), slips="doc_id"))
