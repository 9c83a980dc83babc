import random

import numpy as np
from pyspark.sql import functions as F

from statloom.llm import language, queries

# Made-up syllables of two made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "é"], "bb": ["str", "ung", "che", "ß"]}


def test_held_out_accuracy(documents, stored, spark):
    rng = random.Random(2)
    truth = {i: rng.choice(["aa", "bb"]) for i in range(300)}
    texts = [" ".join("".join(rng.choice(SYLLABLES[truth[i]]) for _ in range(3)) for _ in range(rng.randint(3, 60))) for i in truth]
    docs = documents(texts + [None, "", "12 !?", "ka" * 200_000]).drop("lang")
    docs = docs.join(spark.createDataFrame(list(truth.items()), "doc_id long, lang string"), "doc_id", "left")
    got = {r["doc_id"]: r for r in queries.languages(spark, stored(documents=docs)).collect()}
    assert len(got) == 304 and all(0 <= r["score"] <= 1 for r in got.values())
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (300, 301, 302)] == [("und", 0.0)] * 3
    assert got[303]["lang_pred"] == "aa"
    held_out = [got[i]["lang_pred"] == truth[i] for i in truth if got[i]["held_out"]]
    assert len(held_out) > 40 and np.mean(held_out) > 0.98


def built(text):
    """A text's vector, letter by letter."""
    letters, vectors = language.letter_table(), language.letter_vectors()
    padded = [0, *(letters[ord(c)] for c in text), 0]
    return sum((vectors[0][a] * vectors[1][b] * vectors[2][c]).astype(float) for a, b, c in zip(padded, padded[1:], padded[2:]) if b)


def test_score_is_the_cosine_of_the_built_vectors(documents):
    docs = documents(["the cat and the dog sat there"])
    score = docs.select(language.learn(docs).identify(F.lit("the dog ate the cat, twice"))["score"]).first()[0]
    a, b = built("the dog ate the cat, twice"), built("the cat and the dog sat there")
    assert abs(score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-5


def test_a_rare_language_is_learned(documents):
    docs = documents(["ka lo mi"] * 60 + ["strung unche"]).withColumn("lang", F.when(F.col("doc_id") < 60, "aa").otherwise("bb"))
    assert language.learn(docs, sample=3).languages == ["aa", "bb"]


def test_nothing_to_learn_from(documents):
    docs = documents(["some text"])
    profiles = language.learn(docs.where("false"))
    assert docs.select(profiles.identify(docs["text"])["lang"]).first()[0] == "und"
