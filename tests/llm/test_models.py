"""Held-out accuracy of the two trained text models, and their odd inputs."""

import numpy as np

from radiolog.llm import byte_language, quality_model


def test_languages_of_documents_never_learned_from(spark, sf01):
    got = byte_language.document_languages(spark, sf01).filter("held_out")
    known = got.join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(known) > 200
    assert sum(r.lang == r.lang_pred for r in known) >= 0.98 * len(known)
    assert all(0 <= r.score <= 1 for r in known)


def test_languages_are_learned_from_whole_texts(spark):
    rows = [(lang, f"{i} " + "1234567890 " * 400 + words * 4000) for i in range(20) for lang, words in (("aa", "la le li "), ("bb", "tz sch k "))]
    model = byte_language.fit(spark.createDataFrame(rows, "lang string, text string"))
    texts = spark.createDataFrame([("aa", "le li la le"), ("bb", "k tz sch k tz")], "lang string, text string")
    assert all(r.lang == r.lang_pred and r.score > 0.8 for r in byte_language.predicted_languages(texts, model).collect())


def test_language_training_follows_the_gradient():
    """The loss falls on two invented languages of different letters."""
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list(a), 90)) for a in ("abc ", "xyz ") for _ in range(40)]
    model = byte_language.train([t.encode() for t in texts], ["a"] * 40 + ["x"] * 40, steps=200)
    data = np.frombuffer(b"abacabaxyzzyxz", dtype=np.uint8)
    assert (byte_language.document_scores(model, data, np.array([0, 7, 14])) > 0.9).tolist() == [[True, False], [False, True]]


def test_odd_texts_have_no_language(spark):
    rows = [(1, None, "en", 1), (2, "", "en", 2), (3, "12 %&", "en", 3), (4, "the and of " * 20_000, None, 4), (4, "a", "en", 4), (None, "é", "fr", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = byte_language.fit(df)
    got = {r.text: r.lang_pred for r in byte_language.predicted_languages(df, model).collect()}
    assert [got[t] for t in (None, "", "12 %&")] == ["und"] * 3 and got["é"] in ("en", "fr")
    assert byte_language.predicted_languages(df.limit(0), byte_language.fit(df.limit(0))).collect() == []
    assert {r.lang_pred for r in byte_language.predicted_languages(df, byte_language.fit(df.limit(0))).collect()} == {"und"}


def test_quality_of_documents_never_learned_from(spark, sf01):
    got = quality_model.document_quality(spark, sf01)
    known = got.filter("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert sum(r.quality == r.predicted for r in known) >= 0.95 * len(known) and len(known) > 50


def test_quality_tables_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.train(x, y)
    assert np.mean((model.score(x) > 0.5) == y) > 0.9 and (0, 1) in model.pairs


def test_quality_of_odd_texts_and_without_labels(spark):
    rows = [(1, None), (2, ""), (3, "\n"), (4, "word " * 30_000), (4, "word"), (None, "é")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (4, 0), (4, 1)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        model = quality_model.fit(df.select("doc_id", "text"), some)
        assert all(0 <= r.score <= 1 for r in quality_model.scored(df, model).collect())
        assert quality_model.scored(df.limit(0), model).collect() == []
