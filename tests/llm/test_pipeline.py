"""Every stage of the corpus pipeline on odd rows; the texts are made up for
the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, redacted int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["the", "and", "with", *("".join(rng.choices("abcdefghilmnorst", k=rng.randint(2, 8))) for _ in range(500))]
    found = [" ".join(rng.choices(words, k=rng.choice([20, 80, 300]))) for _ in range(40)]
    found[30] = found[3] + " more"
    found[31] = found[4]
    found[32] = f"{found[32]} {' '.join(found[5].split()[:15])} {found[33]}"
    found[34] += " mail jo@example.org now"
    return found + [None, "", " \n ", "12 34", " ".join(rng.choices(words, k=60_000)), "é" * 100]


def _frame(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "made", None if t is None else len(t), "own", "own", 5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[:2]], SCHEMA).repartition(3)


def test_stages_on_odd_rows(spark, texts, tmp_path):
    docs = _frame(spark, texts)
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id: r.text for r in docs.collect()}
        stage(spark, docs, "").write.parquet(str(tmp_path / str(i)))
        left = spark.read.parquet(str(tmp_path / str(i)))
        if i < 4:
            assert left.columns == docs.columns and {r.kept for r in left.collect()} == {"own"}
            after = {r.doc_id: r.text for r in left.collect()}
        if i == 0:
            assert set(before) - set(after) == {40, 41, 42, 43}  # no letters
        elif i == 1:
            assert set(before) - set(after) == {30, 31}
        elif i == 2:
            assert set(before) - set(after) == {33}  # nothing is left of it
            assert {d for d in after if after[d] != before[d]} == {32}
        elif i == 3:
            assert {d for d in after if after[d] != before[d]} == {34} and "jo@example.org" not in after[34]
        else:
            assert {r.doc_id for r in left.collect()} == set(before)
        docs = left


def test_stages_on_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert docs.count() == 0


def test_documents_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "5", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_languages(spark, docs, "").count() == 2
