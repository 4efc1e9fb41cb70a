"""Corpus operators against plain definitions, on texts made up for the test
that include odd ones."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import personal_data, quality_rules, repeated_text, shingle_join
from reviewlake.llm.columns import utf8
from reviewlake.llm.words import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Texts with near and exact copies, shared passages, and odd rows."""
    rng = random.Random(11)
    vocabulary = ["the", "of", *("".join(rng.choices("abcdeéñ", k=rng.randint(2, 9))) for _ in range(400))]
    found = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 12, 60, 200]))) for _ in range(120)]
    for i in range(60):  # copies with up to three words changed
        words = rng.choice(found[:120]).split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        found.append(" ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=30))
    found += [f"{a}\n{passage}\n{a}\n{b}" for a, b in zip(found[:10], found[10:20])]
    found += [None, "", " \t\n", "a", "é" * 70, "ab" * 200, "x " * 300, found[0], found[0], found[5].upper()]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def frame(spark, texts):
    # Columns that share names with results are replaced or ignored.
    rows = [(i, t, "own", -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_shingles int").repartition(5)


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 50)])
def test_linked_texts(frame, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    smallest = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:  # labels travel along links until they rest
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.shingle_components(frame, words=words, percent=percent).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in sets}


def test_shingles_of_many_texts_take_little_memory():
    texts = ["", "One two three", *(f"{i} " + "some words and more " * 100 for i in range(6000)), "", "x " * 400_000]
    data, offsets = utf8(pa.array(texts))
    tracemalloc.start()
    sizes = [len(s) for s in shingle_sets(data, offsets, 4)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [0, 1, *[5] * 6000, 0, 1]
    assert peak < 8 * len(data)


def test_tight_group_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_SETS", 7)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*base[:40], f"x{i}", *base[40:]])) for i in range(60)]
    got = shingle_join.shingle_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_strings(frame, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[a:a + 50] for a in range(len(data) - 49)]
        covered = bytearray(len(data))
        for a, string in enumerate(own):
            if string in seen:
                covered[a:a + 50] = b"\1" * 50
        seen.update(own)
        want[i] = (len(data), sum(covered), len(re.findall(b"\1+", bytes(covered))),
                   bytes(c for c, gone in zip(data, covered) if not gone))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_text.remove_repeats(frame).collect()}
    assert got == want


def test_copies_in_a_group_send_their_strings_once():
    text = "".join(random.Random(2).choices("abcdef ", k=400))
    table = pa.table({"doc_id": range(40), "text": [text] * 40, "__group": pa.array([3] * 40, pa.int32())})
    steps = repeated_text.RepeatedStrings(50, 4, 0, 1)
    sent = steps.send_strings(table, steps.shared_halves(steps.send_halves(table))).to_pylist()
    assert {doc for row in sent if row["hashes"] for doc in np.frombuffer(row["docs"], np.int64)} == {0}


def test_rule_counts(frame, texts):
    for row in quality_rules.with_rules(frame).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), row.doc_id


def test_every_trusted_text_counts(spark):
    # Each made-up text has words of its own; the first 20 are trusted.
    texts = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(40)],
                                  "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int")
    for row in quality_rules.with_quality(texts, labels).collect():
        assert (row.log_ratio > 0) == (row.doc_id < 20), row.doc_id


def test_quality_tells_trusted_from_other_texts(spark):
    rng = random.Random(3)
    good, bad = ([f"{kind}{i}" for i in range(50)] for kind in ("good", "bad"))
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=80))) for i in range(200)] + [(200, None), (201, "few words")]
    labels = spark.createDataFrame([(i, 1) for i in range(1, 100, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.with_quality(
        spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert kept == {i: i % 2 == 1 and i < 200 for i in range(202)}


@pytest.mark.parametrize("text,spans", [
    # Numbers and names are made up.
    ("mail ann.b+c@mail.example.com.", "email:5:29"),
    ("a@b @x.y c@d.e@f.g", "email:9:14"),
    ("é 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8", "ip:2:12,ip:29:36,ip:37:44"),
    ("card 4539 5787-6362 1486 or 4539578763621487", "card:5:24"),
    ("call +1 (212) 555-0101 or +12", "phone:5:22"),
    ("IBAN DE89 3704 0044 0532 0130 00 ABC", "iban:5:32"),
    ("DE88370400440532013000", ""),
    ("123-45-6789", ""),
    ("ssn 123-45-6789", "ssn:4:15"),
    ('token = "abc123def456abc123def456"', "secret:9:33"),
    ("passWord=abc123def456abc123def456", "secret:9:33"),
    ("toKen: abc123def456abc123def456", "secret:7:31"),
    ("", ""), (None, ""),
])
def test_personal_data(text, spans):
    assert ",".join(f"{k}:{s}:{e}" for k, s, e, _ in personal_data.find_spans(text)) == spans


def test_personal_data_agrees_with_plain_patterns():
    rng = random.Random(5)
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in found.split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15)

    for _ in range(3000):
        text = "".join(rng.choices("0123456789.- +@a(é", weights=[3] * 10 + [6, 2, 2, 2, 2, 2, 1, 1], k=rng.randint(0, 90)))
        want = [(k, m.start(), m.end()) for k, p in kinds.items() for m in re.finditer(p, text) if holds(k, m[0])]
        got = [s[:3] for s in personal_data.find_spans(text) if s[0] in kinds]
        assert got == sorted(want, key=lambda s: (s[1], list(kinds).index(s[0]))), text


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.shingle_components(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert personal_data.with_personal_data(empty).count() == 0
    assert quality_rules.with_quality(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_redaction(spark):
    df = spark.createDataFrame([(1, "to a@b.c now", "x"), (2, None, "y")], "doc_id long, text string, redacted string")
    got = {r.doc_id: r.redacted for r in personal_data.with_personal_data(df).collect()}
    assert got == {1: "to <email> now", 2: None}


def test_digest_of_kept_bytes(spark, roots):
    rows = repeated_text.documents_without_repeats(spark, roots["sf0.001"]).collect()
    assert any(r.kept_sha256 == hashlib.sha256(b"").hexdigest() and r.n_removed == r.n_bytes for r in rows)
