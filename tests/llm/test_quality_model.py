import random

import numpy as np

from statloom.llm import quality_model, queries


def made_up_corpus():
    """Good texts are plain words; bad ones carry symbols."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        bad = i % 3 == 0
        rows.append((i, " ".join(rng.choice(["ba", "do", "ki"]) * rng.randint(1, 3) + "$%" * bad for _ in range(rng.randint(5, 80)))))
        labels.append((i, int(not bad), 0))
    return rows, labels


def test_held_out_accuracy(documents, stored, spark):
    rows, labels = made_up_corpus()
    extra = [(400, None), (401, ""), (402, "x " * 2_000_000), (None, "ba do")]
    odd_labels = [(None, 1, 0), (5, None, 0), (77777, 1, 1)]
    tables = stored(documents=documents(rows + extra), labels=spark.createDataFrame(labels + odd_labels, "doc_id long, quality int, toxic int"))
    got = {r["doc_id"]: r for r in queries.quality_scores(spark, tables).collect()}
    assert len(got) == 404
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    held_out = [(got[i]["predicted"], q) for i, q, _ in labels if got[i]["held_out"]]
    assert 40 < len(held_out) < 120
    assert np.mean([p == q for p, q in held_out]) > 0.95


def test_long_texts_score_like_their_parts(documents):
    model = quality_model.QualityModel(np.random.default_rng(1).normal(size=2 * quality_model.BUCKETS), 0.1)
    docs = documents(["some words to score " * 40, "a b", None])
    whole = [r[0] for r in docs.select(model.score(docs["text"])).collect()]
    assert abs(whole[2] - 1 / (1 + np.exp(-0.1))) < 1e-12
    word, starts, run, at = quality_model.features(next(quality_model.blocks([b"ab cd", b"", b"ab"]))[2])
    assert starts.tolist() == [0, 3, 13] and word[0] == word[2] != word[1]
    assert at.tolist() == [0, 1, 2, 3, 4, 13, 14] and run[3] != run[5] == quality_model.features(b"ab\0\0\0\0")[2][0]


def test_no_labels_and_empty_table(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(["a b", None])
    assert [r[0] for r in docs.select(quality_model.fit(docs, labels).score(docs["text"])).collect()] == [0.5, 0.5]
    assert quality_model.fit(documents([]), labels).bias == 0
