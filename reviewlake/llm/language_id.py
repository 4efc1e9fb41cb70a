"""Language of a text in two steps: its language family, then, within the
family, linear support vector machines that separate two languages each."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField

from reviewlake.llm.columns import append_columns, utf8

# Languages whose texts share much vocabulary and spelling.  A language that
# is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
FAMILY = {language: family for family, members in FAMILIES.items() for language in members}

UNDETERMINED = "und"
BINS = 8192
SAMPLE_PER_LANGUAGE = 400
# Texts of all languages together; with more than 60 languages each gives fewer.
SAMPLE_TEXTS = 60 * SAMPLE_PER_LANGUAGE
# So many that a hash draws some of every language.
LEAST_PER_LANGUAGE = 30

# Bytes as 6-bit letters: 0 between words, a-z, and the bytes of non-ASCII
# letters folded onto the rest.
_LETTER = np.zeros(256, np.uint32)
_LETTER[ord("a"):ord("z") + 1] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 37
# Bytes that are counted at once; bounds a task's memory.
_BLOCK_BYTES = 1 << 22


def _bins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bin of the three letters that start at each byte; ``BINS``, which
    carries no weight, where they are not within one text or all white."""
    letters = np.concatenate([_LETTER[data], np.zeros(2, np.uint32)])
    code = letters[:-2] << np.uint32(12) | letters[1:-1] << np.uint32(6) | letters[2:]
    found = (code * np.uint32(2654435761) >> np.uint32(19)).astype(np.int32)
    found[code == 0] = BINS
    ends = offsets[1:][np.diff(offsets) > 0]
    found[ends - 1] = BINS
    found[np.maximum(ends - 2, 0)] = BINS
    return found


# A bin that a text has and its share of the text's bins.
_SHARE = np.dtype([("bin", "<u2"), ("share", "<f4")])


def _profiles(column: pa.Array) -> list[bytes]:
    """The ``_SHARE`` of every bin that occurs, for each text."""
    data, offsets = utf8(pc.utf8_lower(column))
    profiles = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        found = _bins(data[start:end], np.array([0, end - start]))
        counts = np.bincount(found, minlength=BINS + 1)[:BINS]
        shares = np.empty(np.count_nonzero(counts), _SHARE)
        shares["bin"] = np.flatnonzero(counts)
        shares["share"] = counts[shares["bin"]] / max(1, counts.sum())
        profiles.append(shares.tobytes())
    return profiles


def _dense(profiles: list[bytes]) -> np.ndarray:
    """One row of ``BINS`` shares for each text."""
    dense = np.zeros((len(profiles), BINS), np.float32)
    for row, profile in zip(dense, profiles, strict=True):
        shares = np.frombuffer(profile, _SHARE)
        row[shares["bin"]] = shares["share"]
    return dense


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the machines; a positive margin speaks for the first of a
    machine's two names."""
    weights: np.ndarray  # (BINS + 1, machines)
    bias: np.ndarray
    family_pairs: tuple[tuple[str, str], ...]
    language_pairs: dict[str, tuple[tuple[str, str], ...]]
    only: dict[str, str]  # the language of a family that has just one

    def predict(self, column: pa.Array) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 where it
        is null or has no letter."""
        data, offsets = utf8(pc.utf8_lower(column))
        margins = self._margins(data, offsets)
        letters = np.array([bool(n) for n in _count_letters(data, offsets)], bool)
        wide = np.flatnonzero(~letters & (np.diff(offsets) > 0))
        for i in wide:  # no a-z: letters of other scripts, or none
            letters[i] = any(c.isalpha() for c in column[int(i)].as_py())
        first = len(self.family_pairs)
        families, certainty = _decide(margins[:, :first], self.family_pairs, next(iter(self._families())))
        languages = np.full(len(column), UNDETERMINED, object)
        score = np.zeros(len(column))
        for family in self._families():
            pairs = self.language_pairs.get(family, ())
            rows = letters & (families == family)
            chosen, sure = _decide(margins[rows, first:first + len(pairs)], pairs, self.only.get(family))
            languages[rows], score[rows] = chosen, sure * certainty[rows]
            first += len(pairs)
        return languages.tolist(), score.tolist()

    def _families(self) -> list[str]:
        return sorted({*self.language_pairs, *self.only})

    def _margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows = len(offsets) - 1
        sums, counts = np.zeros((rows, self.weights.shape[1])), np.zeros(rows)
        for start, end, first, last in _blocks(offsets):
            inside = np.clip(offsets[first:last + 1], start, end) - start
            # Two bytes more, so that three letters across the cut count once.
            found = _bins(data[start:end + 2], offsets[first:last + 1].clip(start, end + 2) - start)
            found = found[:end - start]
            filled = np.flatnonzero(np.diff(inside) > 0)
            if not len(filled):
                continue
            at = inside[filled]
            for machine in range(self.weights.shape[1]):
                sums[first + filled, machine] += np.add.reduceat(self.weights[found, machine], at)
            counts[first + filled] += np.add.reduceat((found < BINS).astype(np.float64), at)
        return sums / np.maximum(counts, 1)[:, None] + self.bias


def _blocks(offsets: np.ndarray):
    """(start, end, first text, last text + 1) of blocks of about _BLOCK_BYTES."""
    total = int(offsets[-1])
    for start in range(0, total, _BLOCK_BYTES):
        end = min(total, start + _BLOCK_BYTES)
        first = int(np.searchsorted(offsets, start, "right")) - 1
        yield start, end, first, int(np.searchsorted(offsets, end, "left"))


def _count_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Letters a-z of each text."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    for start, end, first, last in _blocks(offsets):
        inside = np.clip(offsets[first:last + 1], start, end) - start
        filled, block = np.flatnonzero(np.diff(inside) > 0), data[start:end]
        counts[first + filled] += np.add.reduceat((block >= 97) & (block <= 122), inside[filled], dtype=np.int64)
    return counts


def _decide(margins: np.ndarray, pairs, only: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most of ``pairs`` for each row, by the sum of its
    margins where wins are equal, with a score from its closest win."""
    if not pairs:
        return np.full(len(margins), only, object), np.ones(len(margins))
    names = sorted({name for pair in pairs for name in pair})
    points = np.zeros((len(margins), len(names)))
    closest = np.full((len(margins), len(names)), np.inf)
    for machine, pair in enumerate(pairs):
        for name, sign in zip(pair, (1, -1), strict=True):
            margin, i = sign * margins[:, machine], names.index(name)
            points[:, i] += (margin > 0) + np.tanh(margin) / (2 * len(pairs))
            closest[:, i] = np.minimum(closest[:, i], margin)
    best = points.argmax(axis=1)
    margin = closest[np.arange(len(margins)), best]
    return np.array(names, object)[best], 1 / (1 + np.exp(-3 * np.clip(margin, -20, 20)))


def _train_machine(x: np.ndarray, positive: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, both classes of equal weight,
    fitted by accelerated gradient descent."""
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())
    # Single precision throughout: a mixed product would copy x at every step.
    # The last weight is the bias.
    rate = 1 / (2 * float(share @ (np.einsum("ij,ij->i", x, x) + 1)) + 1e-4)
    weights = previous = np.zeros(x.shape[1] + 1)
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - previous)
        pull = share * y * np.maximum(0, 1 - y * (x @ ahead[:-1].astype(np.float32) + ahead[-1]))
        gradient = -2 * np.append(pull.astype(np.float32) @ x, pull.sum()) + 1e-4 * ahead
        previous, weights = weights, ahead - rate * gradient
    return weights[:-1], float(weights[-1])


def train(profiles: np.ndarray, languages: list[str]) -> LanguageModel:
    """Machines between every two families and every two languages of one
    family, from bin shares of labelled texts, which are scaled in place."""
    labels = np.array(languages, object)
    families = np.array([FAMILY.get(language, language) for language in languages], object)
    scale = 1 / np.sqrt(profiles.mean(axis=0) + 1e-5)
    x = np.multiply(profiles, scale, out=profiles)
    columns, biases = [], []

    def machines(names: np.ndarray) -> tuple[tuple[str, str], ...]:
        pairs = tuple(combinations(sorted({n for n in names if n is not None}), 2))
        for a, b in pairs:
            rows = (names == a) | (names == b)
            weights, bias = _train_machine(x[rows], names[rows] == a)
            columns.append(np.append(weights * scale, 0))
            biases.append(bias)
        return pairs

    family_pairs = machines(families)
    members = {family: sorted(set(labels[families == family])) for family in sorted(set(families))}
    language_pairs = {family: machines(np.where(families == family, labels, None))
                      for family, found in members.items() if len(found) > 1}
    return LanguageModel(np.array(columns).T.reshape(BINS + 1, len(columns)), np.array(biases), family_pairs, language_pairs,
                         {family: found[0] for family, found in members.items() if len(found) == 1})


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       id_column: str = "doc_id",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fits a model to a sample of about ``per_language`` texts of every value
    of ``lang``, chosen by a hash of the id; fewer of each where all would be
    more than ``SAMPLE_TEXTS``.  Only bin shares, at most ``BINS`` a text, reach
    the driver.  Texts that are null or without a letter teach nothing; if no
    other text names its language there is no model."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = (usable.groupBy(lang).count()
              .orderBy(F.desc("count"), lang).collect())
    if not counts:
        return None
    per_language = min(per_language, max(LEAST_PER_LANGUAGE, SAMPLE_TEXTS // len(counts)))
    draw = F.pmod(F.xxhash64(id_column), F.lit(1_000_003)) / 1_000_003
    chosen: Column = F.lit(False)
    for language, count in counts:
        chosen = chosen | ((F.col(lang) == language) & (draw < per_language / count))

    def share(column: pa.Array) -> list[pa.Array]:
        return [pa.array(_profiles(column), pa.binary())]

    sample = append_columns(usable.where(chosen).select(F.col(lang).alias("lang"), F.col(text).alias("text")),
                            "text", [StructField("profile", BinaryType(), False)], share)
    rows = sorted(sample.select("lang", "profile").collect())
    if not rows:
        return None
    return train(_dense([row.profile for row in rows]), [row.lang for row in rows])


def with_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text;
    ``und`` and 0 where it is null or has no letter, and everywhere without a
    model.  Without rows the result is empty."""
    fields = [StructField("lang_pred", StringType(), False), StructField("score", DoubleType(), False)]

    def make(column: pa.Array) -> list[pa.Array]:
        if model is None:
            languages, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
        else:
            languages, scores = model.predict(column)
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    return append_columns(df, text, fields, make)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that learned from two
    thirds of them; ``held_out`` marks the others."""
    documents = (spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
                 .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1))
    model = fit_language_model(documents.where(~F.col("held_out")))
    return with_language(documents.select("doc_id", "text", "held_out"), model).drop("text")
