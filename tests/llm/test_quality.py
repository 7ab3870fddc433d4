"""The classifier learns from document labels and judges documents it hasn't seen."""

import random

import numpy as np
import pytest

from ledgerloom.llm import quality


def made_up(n, seed):
    # Plain prose and junk (shouting, symbols, repeats), made up for the test.
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 9)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(20, 600))]
        good = i % 3 != 0
        if not good:
            kind = i % 9
            words = ([w.upper() + "!!" for w in words] if kind == 0 else
                     [w for w in words[:30] for _ in range(12)] if kind == 3 else [w + "$$$" for w in words])
        rows.append((i, " ".join(words), int(good)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up(600, 1) + [(10_000, None, 1), (10_001, "", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1)], "doc_id long, quality int")
    return quality.learn(docs, labels)


def test_unseen_documents(spark, model):
    rows = made_up(300, 2)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    scores = {r["doc_id"]: r["quality_score"] for r in quality.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows]) > 0.95


def test_odd_texts_have_scores(spark, model):
    rows = [(1, None), (2, ""), (3, "a"), (None, "é" * 3_000_000), (3, "a"), (4, " \n " * 5)]
    out = quality.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert len(out) == 6 and all(0 <= r["quality_score"] <= 1 for r in out)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.learn(docs, labels) is None
    assert [r["quality_score"] for r in quality.score(docs, None).collect()] == [0.5, 0.5]
    assert quality.score(docs.limit(0), None).count() == 0
    assert quality.keep_good(docs, None).count() == 2 and quality.keep_good(docs, None, 0.6).count() == 0


def test_features_do_not_depend_on_chunks():
    text = ("some words and more " * 400).encode()
    features, owner = quality.passage_features([text, b"", b"x"])
    assert owner.tolist() == [0] * 8 + [1, 2] and np.isfinite(features).all()
    again, _ = quality.passage_features([text[: 4 * quality.PASSAGE_BYTES]])
    assert np.allclose(again, features[:4])
