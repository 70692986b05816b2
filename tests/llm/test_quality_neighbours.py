"""Quality votes: against plain loops, on held-out documents, and on odd texts."""

import numpy as np
import pytest

from ratelab.llm import quality_neighbours as qn
from ratelab.llm.queries import quality_scores
from ratelab.sources.tables import read_table

DOCS = "doc_id long, text string, quality int, score string"
GOOD = "The boat left in the morning, and nobody saw it again until {}."
BAD = "BUY {} NOW!!! BUY BUY BUY $$$ 100% FREE!!!"


def test_quality_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    found = quality_scores(spark, tables)
    assert found.count() == read_table(spark, tables, "documents").count()
    rows = found.where("held_out").join(read_table(spark, tables, "labels"), "doc_id").collect()
    good, bad = [np.array([r.score for r in rows if r.quality == side]) for side in (1, 0)]
    assert np.mean([np.mean(bad < score) for score in good]) > 0.98
    assert np.mean(good >= qn.GOOD_FROM) > 0.99 and np.mean(bad >= qn.GOOD_FROM) < 0.05


def test_votes_equal_a_plain_search():
    texts = [(GOOD if k % 3 else BAD).format("x" * k) for k in range(60)]
    space = qn.fit(texts, [int(k % 3 > 0) for k in range(60)], 0.7)
    vectors = np.random.default_rng(2).normal(size=(20, qn.DIMENSIONS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for vector, score in zip(vectors, qn.vote(space, vectors)):
        near = sorted(((float(np.dot(vector, v)), g) for v, g in zip(space.vectors, space.good)), reverse=True)[: qn.NEIGHBOURS]
        weights = [(max(c, 0) ** qn.SHARPNESS, g) for c, g in near]
        plain = (sum(w * g for w, g in weights) + 0.7e-6) / (sum(w for w, _ in weights) + 1e-6)
        assert score == pytest.approx(plain, abs=1e-5)


def test_shapes():
    assert qn.shape("Été 2020 Was Was  now") == "uaa 0000 uaa =  aaa"
    assert qn.shape("Привет") == "aaaaaa" and qn.shape(None) == ""


def test_odd_texts_and_clashing_columns(spark):
    texts = [(GOOD if k % 2 else BAD).format(k) for k in range(80)] + [None, "", " ", "\x00", BAD.format(1) * 3000, GOOD.format(2) * 3000]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)] * 2 + [(None, "no id", 1, "x")], DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] + [(1, 0), (2, None)], "doc_id long, quality int")
    rows = qn.score_quality(docs, labels).collect()
    assert len(rows) == 2 * len(texts) + 1 and all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.predicted for r in rows}
    assert (scores[84], scores[85]) == (0, 1) and [scores[k] for k in range(2, 80)] == [0, 1] * 39


def test_labels_of_one_kind_and_none(spark):
    docs = spark.createDataFrame([(k, "some text", 1, "x") for k in range(9)], DOCS)
    labels = spark.createDataFrame([(k, 1) for k in range(9)], "doc_id long, quality int")
    assert {r.score for r in qn.score_quality(docs, labels).collect()} == {1.0}
    assert {r.score for r in qn.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert qn.score_quality(docs.limit(0), labels).count() == 0
