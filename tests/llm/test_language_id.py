"""Languages of texts that the model did not learn from."""

from reviewlake.llm import language_id


def test_held_out_accuracy(spark, roots):
    told = language_id.document_languages(spark, roots["sf0.01"])
    truth = spark.read.parquet(f"{roots['sf0.01']}/documents.parquet").select("doc_id", "lang")
    rows = told.where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # Sentences are made up for the test.
    rows = [(i, text, lang, "old") for i, (text, lang) in enumerate(
        [("the cat and the dog are here with that thing", "en"), ("der Hund und die Katze sind nicht hier", "de"),
         ("le chat et le chien sont dans la maison", "fr"), ("el perro y los gatos en la casa de ella", "es")] * 20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language_id.fit_language_model(labelled)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 + 3 !", "x"), (4, "THE DOG AND THE CAT", "x"),
                                 (5, "la casa de ella " * 9000, "x")], "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.with_language(odd, model).collect()}
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert (got[4][0], got[5][0]) == ("en", "es")


def test_every_labelled_language_is_learned(spark):
    # Languages are made up: each has one word of its own.
    words = {f"x{i:02}": f"{chr(97 + i % 26)}{chr(97 + i // 26)}" * 4 for i in range(62)}
    rows = [(i, f"{word} {word}", lang) for i, (lang, word) in enumerate(sorted(words.items()) * 2)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    told = language_id.with_language(labelled, language_id.fit_language_model(labelled)).collect()
    assert {r.lang_pred for r in told} == set(words)


def test_tables_without_usable_labels(spark):
    # Made up for the test.
    schema = "doc_id long, text string, lang string"
    for rows in ([], [(1, "some words", None)], [(1, "12 3", "en"), (2, None, "de"), (3, "", "fr")]):
        df = spark.createDataFrame(rows, schema)
        model = language_id.fit_language_model(df)
        assert model is None
        told = language_id.with_language(df, model).collect()
        assert [(r.lang_pred, r.score) for r in told] == [("und", 0.0)] * len(rows)
    one = spark.createDataFrame([(1, "some words", "en"), (2, "5", None)], schema)
    told = language_id.with_language(one, language_id.fit_language_model(one)).collect()
    assert [r.lang_pred for r in sorted(told)] == ["en", "und"]
