"""The quality classifier: its parts against plain versions, and its verdict on held-out labels."""

import os

import numpy as np

from slotledger.llm import quality_classifier as classifier


def test_indicators_are_the_same_alone_and_together():
    texts = ["a b a b", "", "!!! A a", "x x x", "a b"]
    buckets, bounds = classifier.indicators(texts)
    for i, text in enumerate(texts):
        assert buckets[bounds[i]:bounds[i + 1]].tolist() == classifier.indicators([text])[0].tolist()
    assert np.diff(bounds).tolist() == [4, 0, 5, 2, 3]


def test_fit_reaches_the_least_loss():
    draw = np.random.default_rng(4)
    rows = [np.unique(draw.integers(0, 12, 4)) for _ in range(40)]
    good = np.array([0 in r or 1 in r for r in rows])
    good[:4] = ~good[:4]
    scale = draw.normal(size=12)
    limit = 0.5 / (2 * np.where(good, good.mean(), 1 - good.mean()))

    def loss(weights, bias):
        margins = np.array([scale[r] @ weights[r] / np.linalg.norm(scale[r]) + bias for r in rows])
        return (weights @ weights + bias**2) / 2 + limit @ np.maximum(0, 1 - np.where(good, 1, -1) * margins)

    weights, bias = classifier.fit_margins(rows, good, scale, penalty=0.5, epochs=400)
    best = loss(weights, bias)
    for _ in range(300):
        assert loss(weights + draw.normal(size=12) * 0.05, bias + draw.normal() * 0.05) >= best - 1e-6


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = classifier.document_quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    for label in (0, 1):
        assert (rows["predicted"] == label)[rows["quality"] == label].mean() > 0.97


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " \n", "good words here", "### $$$", "word " * 200_000]
    documents = spark.createDataFrame([(i, t, "clashes") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i != 4), None) for i in range(6)] + [(None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    for known, score in ((labels, None), (labels.where("quality = 1"), 1.0), (labels.where("quality = 0"), 0.0), (labels.limit(0), 0.5)):
        got = [r.score for r in classifier.with_quality(documents, classifier.learn(documents, known)).orderBy("doc_id").collect()]
        assert len(got) == 6 and all(0 <= s <= 1 for s in got) and got[0] == got[1] == got[2]
        assert score is None or np.allclose(got, score)
    model = classifier.learn(documents, labels)
    assert classifier.with_quality(documents.limit(0), model).columns == documents.columns
