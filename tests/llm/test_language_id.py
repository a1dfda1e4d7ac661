"""Languages of texts: held-out accuracy and texts mixed here."""

from __future__ import annotations

import os

from voltstar.llm.language_id import UNKNOWN, detect_languages, document_languages
from voltstar.sources.tables import read_table

ENGLISH = "The weather was good, so they went to the old harbour and looked at the ships that had come in during the night. "
GERMAN = "Das Wetter war gut, und so gingen sie zum alten Hafen und sahen die Schiffe an, die in der Nacht gekommen waren. "
DOCS = "doc_id long, lang string, text string"


def test_held_out_documents_are_recognised(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    found = document_languages(spark, source).join(read_table(spark, source, "documents").where("lang is not null"), "doc_id")
    right = {held: [r.lang_pred == r.lang for r in found.where(f"held_out = {held}").collect()] for held in (True, False)}
    assert len(right[True]) > 2000
    assert sum(right[True]) / len(right[True]) > 0.97


def test_shares_of_a_mixed_text_and_odd_rows(spark):
    labelled = spark.createDataFrame([(1, "en", ENGLISH), (2, "de", GERMAN), (3, None, "?"), (4, "en", None)], DOCS)
    texts = [ENGLISH, GERMAN, ENGLISH * 30 + GERMAN * 10, None, "", "12 + 3\n", "the " * 100_000, ENGLISH]
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in detect_languages(docs, labelled).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["en", "de", "en", UNKNOWN, UNKNOWN, UNKNOWN, "en", "en"]
    assert abs(got[2].languages["de"] - 0.25) < 0.05 and len(got[0].languages) == 1
    assert got[0][1:] == got[7][1:] and all(0 <= r.score <= 1 for r in got.values())


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, None, "Some words.")], DOCS)
    assert [(r.lang_pred, r.score) for r in detect_languages(docs, docs).collect()] == [(UNKNOWN, 0.0)]
    assert detect_languages(docs.limit(0), docs).collect() == []
