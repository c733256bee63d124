"""Language mixtures on invented languages, whose words come from letters of their own."""

import numpy as np
from pyspark.sql import functions as F

from shopscore.llm import languages

LETTERS = {"aa": "aeiklmn", "bb": "oustrvd", "cc": "éàgpqhj"}
SCHEMA = "doc_id long, text string, lang string"


def _text(rng, lang, words):
    return " ".join("".join(rng.choice(list(LETTERS[lang]), rng.integers(2, 8))) for _ in range(words))


def _rows(rng):
    rows = [(i, _text(rng, lang, 30), None if i % 11 == 0 else lang)
            for i, lang in enumerate(sorted(LETTERS) * 60)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 - ... — %", "cc"), (903, "\n", None),
           (904, _text(rng, "bb", 20000), None), (905, rows[0][1].upper(), None)]
    return rows + odd


def test_held_out_documents_get_their_language(spark):
    rng = np.random.default_rng(4)
    docs = spark.createDataFrame(_rows(rng), SCHEMA).withColumn("score", F.lit("clash")).repartition(3)
    found = {r["doc_id"]: r for r in languages.predict_languages(docs).collect()}
    assert len(found) == 186
    for i in range(180):
        assert found[i]["lang_pred"] == sorted(LETTERS)[i % 3] and found[i]["score"] > 0.9
    assert all(tuple(found[i])[2:] == ("und", 0.0) for i in (900, 901, 902, 903))
    assert found[904]["lang_pred"] == "bb" and found[905]["lang_pred"] == "aa"
    assert {r["held_out"] for r in found.values()} == {True, False}


def test_mixture_shares_follow_the_words(spark):
    rng = np.random.default_rng(5)
    model = languages.learn_languages(spark.createDataFrame(_rows(rng), SCHEMA))
    mixed = _text(rng, "aa", 60) + " " + _text(rng, "cc", 40)
    borrowed = _text(rng, "aa", 60) + " " + _text(rng, "bb", 1)
    rows = spark.createDataFrame([(mixed,), (borrowed,)], "text string").select(
        languages.language_mixture(F.col("text"), model).alias("m"),
        languages.language_mixture(F.col("text"), model, penalty=50.0).alias("strict")).collect()
    assert rows[0]["m"]["lang"] == "aa" and set(rows[0]["m"]["languages"]) == {"aa", "cc"}
    assert abs(rows[0]["m"]["languages"]["aa"] - 0.6) < 0.05
    assert rows[1]["strict"]["languages"] == {"aa": 1.0}


def test_counts_equal_a_plain_count(spark):
    docs = spark.createDataFrame([("aa", "ab b"), ("aa", "ab"), ("bb", None)], "lang string, text string").repartition(2)
    counted = languages.count_letters(docs).collect()
    # Four cells for each of the letters and word ends: twice "ab ", once "b ".
    assert sum(r["n"] for r in counted) == 4 * (2 * 3 + 2) and {r["lang"] for r in counted} == {"aa"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], SCHEMA)
    assert [tuple(r)[2:] for r in languages.predict_languages(docs).collect()] == [("und", 0.0)]
    assert languages.predict_languages(docs.where("false")).count() == 0
