"""Spelling variants against a plain comparison of all words; the words are
made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from reviewlake.llm.spelling import near_words, spelling_forms, word_counts


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _plain(counts, times):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def _words(rng, letters, size):
    """Words with many near ones and repeated bigrams."""
    found = {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(size)}
    for word in list(found):
        for _ in range(2):
            i = rng.randrange(len(word))
            found.add(word[:i] + rng.choice(["", rng.choice(letters), word[i] + rng.choice(letters)]) + word[i + 1:])
    return sorted(w for w in found if len(w) >= 4)


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefghijklmnopqrstuvwxyzàÿ"])
def test_forms_equal_a_plain_comparison(spark, letters):
    rng = random.Random(len(letters))
    counts = {w: rng.choice([5, 6, 25, 30, 150, 700, 4000]) for w in _words(rng, letters, 250)}
    words = spark.createDataFrame([(w, n, "own") for w, n in counts.items()], "word string, n long, root string")
    assert sorted((tuple(r) for r in spelling_forms(words).collect()), key=lambda r: r[0]) == _plain(counts, 5)


def test_odd_words(spark):
    words = spark.createDataFrame([("aaaa",), ("aaaa",), ("aaaaa",), ("ab",), ("abc",), ("",), (None,)], "word string")
    assert sorted(tuple(r) for r in near_words(words).collect()) == [("aaaa", "aaaaa"), ("aaaaa", "aaaa")]
    assert spelling_forms(words.selectExpr("word", "1L as n").where("false")).collect() == []


def test_word_counts(spark):
    rng = random.Random(4)
    vocabulary = ["Straße", "ÉTUDIER", "letters", "Letters", "short", "sevenxx", "a", "naïvely", "x×y÷zab", "日本語letters"]
    texts = [(i, rng.choice([" ", "-", "3", "\n"]).join(rng.choices(vocabulary, k=rng.choice([1, 8, 40])))) for i in range(900)]
    texts += [(900, None), (901, ""), (902, "..."), (903, "letters " * 5000), texts[0]]
    plain, slipped = Counter(), Counter()
    for doc_id, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            plain[word] += 1
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            slipped[word[:h % len(word)] + word[h % len(word) + 1:] if h % 199 == 0 else word] += 1
    df = spark.createDataFrame([(*t, "own") for t in texts], "doc_id long, text string, word string").repartition(3)
    for counts, found in ((plain, word_counts(df)), (slipped, word_counts(df, slips="doc_id"))):
        assert {r.word: r.n for r in found.collect()} == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
