"""Gradients against finite differences, and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from voltstar.llm.quality import AttentionModel, document_quality, encode_passages, score_quality
from voltstar.sources.tables import read_table


def test_gradients_equal_finite_differences():
    rnd = np.random.default_rng(1)
    x, first, labels = rnd.normal(size=(9, 5)), np.array([0, 2, 3, 9]), np.array([1.0, 0, 1])
    model = AttentionModel(x, hidden=3)

    def loss():
        p = model._forward(x, first)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, first, labels).items():
        for at in np.ndindex(gradient.shape):
            old = model.weights[name][at]
            model.weights[name][at] = old + 1e-5
            high = loss()
            model.weights[name][at] = old - 1e-5
            assert abs((high - loss()) / 2e-5 - gradient[at]) < 1e-6
            model.weights[name][at] = old


def test_passages_do_not_depend_on_neighbours():
    texts = [None, "", " a ", "a a b b\nÉ!" * 100, "b", None]
    together, first = encode_passages(pa.array(texts))
    assert list(np.diff(first)) == [1, 1, 1, 7, 1, 1]
    alone = encode_passages(pa.array(["x", texts[4]]))[0]
    assert (alone[1] == together[first[4]]).all()


def test_held_out_documents(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    rows = document_quality(spark, source).where("held_out").join(read_table(spark, source, "labels"), "doc_id").collect()
    for label in (0, 1):
        own = [r for r in rows if r.quality == label]
        assert sum(r.predicted == label for r in own) >= 0.85 * len(own)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (2, "x " * 9000, 3), (2, "x", 4)], "doc_id long, text string, label int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    some = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int")
    assert [r.quality_score for r in score_quality(docs, none).collect()] == [0.5] * 4
    assert len(score_quality(docs, some).collect()) == 4
    assert score_quality(docs.where("false"), some).collect() == []
