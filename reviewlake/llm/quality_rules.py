"""Quality of documents: countable rules, and how much a text's words look
like those of trusted documents rather than those of the whole corpus."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
BINS = 8192
# Trusted ids that are sent to every task, some 30 bytes each.
BROADCAST_IDS = 5_000_000
# A document is dropped when its mean log ratio lies this many standard
# deviations below the mean of trusted documents.
DEVIATIONS = 4


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")


def _removed(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of three words that occurs twice or more."""
    # The last two windows are shorter, so they equal no other.
    hashes = _named(tokens, lambda words_: F.transform(
        words_, lambda w, i: F.xxhash64(w, F.get(words_, i + 1), F.get(words_, i + 2))))
    # Most texts repeat no window, which is cheaper to see than where they do.
    return _named(hashes, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
                  .otherwise(_covered_words(found)))


def _covered_words(hashes: Column) -> Column:
    """Words in those windows whose hash occurs twice or more."""
    windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    # Sorted by content, a repeated window has an equal neighbour.
    def starts(found: Column) -> Column:
        return F.sort_array(F.filter(
            F.transform(found, lambda w, k: F.when(
                (w["hash"] == F.get(found, k - 1)["hash"]) | (w["hash"] == F.get(found, k + 1)["hash"]),
                w["at"])),
            lambda at: at.isNotNull()))

    # Each repeated window covers its words up to the next repeated one.
    return F.aggregate(
        _named(windows, starts), F.struct(F.lit(-9).alias("last"), F.lit(0).alias("n")),
        lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n")),
        lambda s: s["n"])


def with_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``words`` and the counts that the rules are about."""
    content = F.coalesce(F.col(text), F.lit(""))
    return (df.withColumn("words", words(F.col(text)))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.length(F.array_join("words", "")).cast("long"),
                "n_symbols": (F.length(content) - _removed(content, r"[#*$%&|<>]+")).cast("long"),
                "n_dup_lines": _duplicate_lines(content).cast("long"),
                "n_repeat_words": F.when(F.size("words") > 3, repeated_words(F.col("words")))
                                   .otherwise(0).cast("long")})
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def _bin(*values: Column) -> Column:
    return F.pmod(F.hash(*values), F.lit(BINS))


def _per_word(tokens: Column, use) -> Column:
    """``use`` of the bins of each word and of the pair that it starts."""
    return _named(tokens, lambda words_: F.transform(
        words_, lambda w, i: use(_bin(w), _bin(w, F.get(words_, i + 1)))))


def _count_bins(texts: DataFrame, tokens: Column, *by: str) -> list:
    """How often each bin occurs in ``texts``, for each value of ``by``."""
    return (texts.select(*by, F.explode(F.flatten(_per_word(tokens, F.array))).alias("bin"))
            .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n")).collect())


def log_ratios(trusted: list[int], everything: list[int]) -> list[float]:
    """Per bin, the log of its share among trusted texts over its share among
    all texts, one occurrence added to each."""
    shift = math.log((sum(everything) + BINS) / (sum(trusted) + BINS))
    return [round(math.log((t + 1) / (e + 1)) + shift, 5) for t, e in zip(trusted, everything, strict=True)]


def mean_log_ratio(tokens: Column, ratios: list[float]) -> Column:
    """Mean of ``ratios`` over a text's bins; null for a text without words."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")  # folded to a constant
    sums = _per_word(tokens, lambda word, pair: F.get(table, word) + F.get(table, pair))
    return F.try_divide(F.aggregate(sums, F.lit(0.0), lambda total, x: total + x), 2 * F.size(tokens))


def with_quality(df: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``df`` with the rules' counts, ``base_failed``, ``log_ratio`` and
    ``kept``.

    ``labels`` (``id_column``, ``quality``) names trusted documents by quality
    1.  All of them and all rows of ``df`` give the ratios.  The threshold
    follows from the mean and deviation of all trusted documents, each scored
    by ratios of the half that it is not in: ratios favour the texts that they
    were counted on.  A document is kept if the rules pass and its mean log
    ratio is not below the threshold.  Without trusted documents the rules
    alone decide.  Null texts have no words and fail the rules."""
    good = labels.where(F.col("quality") == 1).select(id_column).distinct()
    # Few enough ids go to the texts; the texts of a corpus are shuffled only for more.
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    half = F.pmod(F.xxhash64(id_column, F.lit("half")), F.lit(2)).cast("int")
    trusted = df.join(good, id_column, "left_semi").select(half.alias("half"), words(F.col(text)).alias("words"))
    everything, halves = [0] * BINS, ([0] * BINS, [0] * BINS)
    for row in _count_bins(df, words(F.col(text))):
        everything[row["bin"]] = row["n"]
    for row in _count_bins(trusted, F.col("words"), "half"):
        halves[row["half"]][row["bin"]] = row["n"]
    first, second = (log_ratios(counts, everything) for counts in halves)
    unseen = F.when(F.col("half") == 0, mean_log_ratio(F.col("words"), second)).otherwise(
        mean_log_ratio(F.col("words"), first))
    mean, deviation = (trusted.where(F.size("words") >= MIN_WORDS).select(unseen.alias("r"))
                       .agg(F.avg("r"), F.stddev_pop("r")).collect()[0])
    threshold = -math.inf if mean is None else mean - DEVIATIONS * deviation
    ratios = log_ratios([a + b for a, b in zip(*halves, strict=True)], everything)
    return (with_rules(df, text).withColumn("log_ratio", mean_log_ratio(F.col("words"), ratios)).drop("words")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("log_ratio") >= threshold, F.lit(False))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the verdict on every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    judged = with_quality(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "log_ratio")
