"""Held-out accuracy and odd texts of language identification."""

import numpy as np
from pyspark.sql import functions as F

from reelmart.llm.language import BUCKETS, LanguageModel, document_languages, predicted, softmax, subwords, train


def test_held_out_accuracy(spark, sf_dir):
    found = document_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").agg(F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                       F.min("score"), F.max("score")).first()
    assert held[0] > 100 and held[1] > 0.97 and 0 <= held[2] and held[3] <= 1


def test_odd_texts(spark):
    rows = [("the cat sat on the mat and that was that", "en"), ("der hund und die katze sind nicht hier", "de")] * 20
    labelled = spark.createDataFrame(rows + [(None, "en"), ("ninguno", None), ("123", "xx")], "text string, lang string")
    model = train(labelled)
    texts = [None, "", "12 !?", "a", "the cat", "katze und hund " * 5000, "漢"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in docs.select(predicted(docs["text"], model)).collect()]
    assert [r["lang"] for r in found[:3]] == ["und"] * 3 and [r["score"] for r in found[:3]] == [0.0] * 3
    assert found[4]["lang"] == "en" and found[5]["lang"] == "de"
    assert all(r["lang"] in ("en", "de") and 0 <= r["score"] <= 1 for r in found[3:])


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    docs = spark.createDataFrame([("some text",)], "text string")
    assert docs.select(predicted(docs["text"], train(empty))["lang"]).first()[0] == "und"
    assert empty.select(predicted(empty["text"], train(empty))).count() == 0


def test_a_text_is_the_average_of_its_sequences():
    rng = np.random.default_rng(3)
    model = LanguageModel(["de", "en", "fr"], rng.normal(0, 5, (BUCKETS, 3)).astype(np.float32), rng.normal(0, 1, 3), 0.0)
    for text in ("a", "the cat", "katze und hund " * 3000):
        expected = softmax(np.mean([model.table[s].astype(float) for s in subwords(text)], axis=0) + model.bias)
        language, score = model.predict(text)
        assert language == model.languages[expected.argmax()] and abs(score - expected.max()) < 1e-4
