"""Benchmark passages against a plain search, on texts made up for the test."""

import random
import re

from reviewlake.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(documents, items):
    result = []
    for doc_id, text in documents:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item_id)
        result.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(result, key=str)


def _found(spark, documents, items):
    docs = spark.createDataFrame([(*d, "own", 7) for d in documents], "doc_id long, text string, items string, n_hit int")
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    return sorted((tuple(r) for r in benchmark_hits(docs.repartition(3), bench).collect()), key=str)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["the", "Of", "ÉTÉ", "é", "4", *("".join(rng.choices("abcñ", k=rng.randint(1, 4))) for _ in range(60))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([10, 11, 25, 40])))) for i in range(25)]
    items += [(30, "only a few words"), (31, "one"), (32, "x " * 14), (33, None), (34, " -- "), (35, ""), items[2],
              (None, items[3][1]), (36, items[4][1])]
    documents = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 9, 10, 60]))
        for _ in range(rng.randint(0, 3)):  # pieces of items, some too short to count
            source = _words(rng.choice(items)[1])
            start = rng.randrange(len(source) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = source[start:start + rng.choice([9, 10, 12, 40])]
        documents.append((i, rng.choice([" ", ", ", "\n"]).join(words).title()))
    documents += [(200, None), (201, ""), (202, "..."), (203, "x " * 500), (204, "Only A FEW-words, one"),
                  (205, f"{items[0][1]} " * 300), documents[5], (5, items[1][1])]
    assert _found(spark, documents, items) == _plain(documents, items)


def test_nothing_to_compare(spark):
    assert _found(spark, [], [(1, "a b c")]) == []
    assert _found(spark, [(1, "a b c"), (2, None)], []) == [(1, 3, 0, []), (2, 0, 0, [])]
