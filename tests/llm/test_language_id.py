"""Language identification: held-out accuracy, unusual texts and independence from neighbours."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labtally.llm import language_id, queries

WORDS = {
    "en": "the of and with which there house light water through night always other",
    "de": "der und nicht über häuser licht wasser durch immer schön zwischen auch werden",
    "es": "el los que niño mañana agua siempre noche también casa porque donde",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Invented sentences of three languages."""
    rnd = random.Random(3)
    rows = [(i, lang := rnd.choice([*WORDS]), " ".join(rnd.choices(WORDS[lang].split(), k=rnd.randrange(1, 40)))) for i in range(600)]
    rows += [(1000, None, "the house"), (1001, "en", None), (1002, "en", ""), (None, "en", "the light of the night")]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("found", F.lit("x"))


@pytest.fixture(scope="module")
def model(docs):
    return language_id.fit(docs.where("doc_id is null or doc_id % 3 != 1"))


def test_held_out_texts(docs, model):
    seen = docs.where("doc_id % 3 = 1 and doc_id < 1000").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in seen]) > 0.97
    assert all(0 < r.p.score <= 1 for r in seen)
    assert (model.weights != 0).mean() < 0.05  # few n-grams have a weight


def test_texts_without_letters(spark, model):
    texts = [None, "", " \n", "12.5 %", "²", "_", "é", "THE HOUSE", "😀"[:0] + "😀"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(model.predict(F.col("text")).alias("p")).collect()
    assert [r.p.lang == "und" for r in rows] == [True] * 6 + [False, False, True]
    assert rows[7].p.lang == "en" and rows[0].p.score == 0


def test_blocks_do_not_change_scores(model, monkeypatch):
    """Long texts are read in parts, together with their neighbours."""
    texts = ["", "a", "der und " * 5000, None, "el niño", "the  --  house"]
    alone = np.concatenate([model.scores([t]) for t in texts])
    monkeypatch.setattr(language_id, "BLOCK", 1 << 10)
    assert np.allclose(model.scores(texts), alone, atol=1e-4)


def test_document_frequencies(spark):
    held, n = language_id.document_frequencies(spark.createDataFrame([("aa",), ("a",), ("b",), ("b",)], "text string").repartition(3))
    a, b, space = (int(language_id.ngram_blocks([c]).__next__()[0][0, at]) for c, at in (("a", 1), ("b", 1), ("a", 0)))
    assert n == 4 and (held[a], held[b], held[space]) == (2, 2, 4)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.fit(empty)
    assert model.languages == [] and empty.select(model.predict(F.col("text"))).count() == 0
    assert spark.createDataFrame([("word",)], "text string").select(model.predict(F.col("text")).alias("p")).first().p.lang == "und"


def test_query_over_documents(spark, small_dir):
    found = queries.language_predictions(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert found.count() == docs.count()
    checked = found.where("held_out").join(docs.where("lang is not null and text rlike '[a-z]{3}'"), "doc_id")
    assert checked.agg(F.avg(F.col("lang").eqNullSafe(F.col("lang_pred")).cast("int"))).first()[0] > 0.98
