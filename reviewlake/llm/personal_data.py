"""Personal data in texts: patterns propose spans, checksums confirm them and
the words before a span raise or lower its score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from reviewlake.llm.columns import append_columns

# Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")

# Score of a span by its pattern (and checksum) alone.  Base kinds are always
# reported; the others only from a score of 0.5, so an SSN-like number needs
# a context word.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "secret": 0.6}
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank"), "ssn": ("ssn", "social security"),
    "secret": ("token", "secret", "password", "key"),
}
CONTEXT_CHARS = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# An IP address or a card number lies inside one such run.
_NUMERIC = re.compile(r"[0-9][0-9 .-]{5,}+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?i)(?:token|secret|password|key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
                     r"([A-Za-z0-9_/+=-]{16,})")
_SECRET_WORDS = ("token", "secret", "password", "key")

Span = tuple[str, int, int, float]


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has remainder 1 as ISO 13616 asks."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # The characters before an @ are searched backwards from it: a pattern
    # tried from every character would take quadratic time on long runs.
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern matches and whose checksum or range holds."""
    for start, end in _emails(text):
        yield "email", start, end
    for run in _NUMERIC.finditer(text):
        for m in _IP.finditer(text, run.start(), run.end()):
            if all(len(part := g.lstrip("0")) <= 3 and int(part or 0) <= 255 for g in m.groups()):
                yield "ip", m.start(), m.end()
        for m in _CARD.finditer(text, run.start(), run.end()):
            if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                yield "card", m.start(), m.end()
        for m in _SSN.finditer(text, run.start(), run.end()):
            yield "ssn", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        # Upper-case words after the number look like more of its groups.
        found = m[0]
        while len(found) >= 15 and not mod97(found.replace(" ", "")):
            found = found.rpartition(" ")[0]
        if len(found) >= 15 and not text[max(0, m.start() - 1):m.start()].isalnum():
            yield "iban", m.start(), m.start() + len(found)
    folded = text.casefold()  # as the pattern, which ignores case
    if any(word in folded for word in _SECRET_WORDS):
        for m in _SECRET.finditer(text):
            if re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1]):
                yield "secret", m.start(1), m.end(1)


def find_spans(text: str | None) -> list[Span]:
    """(kind, start, end, score) of the personal data in ``text``, by start
    and then kind; offsets count code points and the end is exclusive.  Spans
    of different kinds may overlap.  A null text has none."""
    if not text:
        return []
    found = []
    for kind, start, end in _proposed(text):
        before = text[max(0, start - CONTEXT_CHARS):start].lower()
        near = any(word in before for word in CONTEXT[kind])
        score = min(1.0, SCORES[kind] + (0.2 if near else 0.0))
        if kind in BASE_KINDS or score >= 0.5:
            found.append((kind, start, end, round(score, 2)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPAN = StructType([StructField("kind", StringType(), False), StructField("start", IntegerType(), False),
                   StructField("end", IntegerType(), False), StructField("score", DoubleType(), False)])


def with_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``personal_data``, the spans of ``find_spans``, and
    ``redacted``, the text with each span replaced by its kind in angle
    brackets (overlapping spans by the kind of the first).  Null and empty
    texts have no spans and stay as they are; repeated rows are each
    answered."""
    fields = [StructField("personal_data", ArrayType(SPAN, False), False),
              StructField("redacted", StringType(), True)]

    def make(column: pa.Array) -> list[pa.Array]:
        spans, texts = [], []
        for text_ in column.to_pylist():
            found = find_spans(text_)
            spans.append([{"kind": k, "start": s, "end": e, "score": p} for k, s, e, p in found])
            texts.append(redact(text_, found) if found else text_)
        kind = pa.list_(pa.field("element", pa.struct([
            pa.field("kind", pa.string(), False), pa.field("start", pa.int32(), False),
            pa.field("end", pa.int32(), False), pa.field("score", pa.float64(), False)]), False))
        return [pa.array(spans, kind), pa.array(texts, pa.string())]

    return append_columns(df, text, fields, make)


def redact(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: spans per base kind, a digest of the
    base spans and all spans as text."""
    found = with_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("personal_data", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("personal_data", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))
