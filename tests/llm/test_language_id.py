"""Language identification: held-out accuracy and odd texts."""

import os

from pyspark.sql import functions as F

from marquee.llm import language_id


def _predict(spark, docs, model):
    return docs.select("*", language_id.language_of(model, F.col("text"), docs).alias("p"))


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    model = language_id.train(docs.filter(~language_id.held_out(F.col("doc_id"))))
    unseen = _predict(spark, docs.filter(language_id.held_out(F.col("doc_id"))), model)
    right, n = unseen.filter("lang is not null").agg(F.avg((F.col("p.lang_pred") == F.col("lang")).cast("int")),
                                                     F.count("*")).first()
    assert n > 200 and right > 0.97


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, "the cat and", "en"),
            (4, "le chat et", "fr"), (5, None, "en"), (6, "x", None)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(train)
    texts = [None, "", "12 !?", "the dogs", "Les CHATS", "the " * 400_000, "日本語", "é"]
    got = _predict(spark, spark.createDataFrame(list(enumerate(texts)), "lang_pred long, text string"), model).collect()
    found = {r.text: (r.p.lang_pred, r.p.score) for r in got}
    assert found[None] == found[""] == found["12 !?"] == ("und", 0.0)
    assert found["the dogs"][0] == found["the " * 400_000][0] == "en" and found["Les CHATS"][0] == "fr"
    assert found["日本語"][0] in ("en", "fr") and all(0 <= s <= 1 for _, s in found.values())
    untrained = language_id.train(train.limit(0))
    assert {r.p.lang_pred for r in _predict(spark, train, untrained).collect()} == {"und"}
